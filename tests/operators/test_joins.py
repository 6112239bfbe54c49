import random

import pytest
from pyspark.sql import functions as F

from dockpulse.operators.joins import skew_safe_join
from dockpulse.operators.text_search import substring_join
from tests.helpers import spark_settings, collect_tuples


@pytest.mark.usefixtures("at_any_size")
def test_skew_safe_join_matches_null_keys_and_keeps_unmatched_rows(frame):
    facts_df = frame(
        "name STRING, n INT", *zip(["hub"] * 30 + [None, "unknown"], range(32))
    )
    lookup_df = frame(
        "name STRING, label STRING", ("hub", "H"), (None, "N"), ("unused", "U")
    )
    labels = [
        label
        for _, label in collect_tuples(
            skew_safe_join(facts_df, lookup_df, ["name"]), "n", "label"
        )
    ]
    assert labels == ["H"] * 30 + ["N", None]


@pytest.mark.usefixtures("as_if_huge")
def test_skew_safe_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(9000).selectExpr("id", "if(id < 6000, 0, id) AS key")
    lookup_df = spark.range(9000).selectExpr("id AS key", "-id AS label")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = skew_safe_join(facts_df, lookup_df, ["key"])
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 3000


@pytest.mark.usefixtures("at_any_size")
def test_substring_join_matches_brute_force(frame):
    rng = random.Random(5)
    texts = [
        (n, n % 2, "".join(rng.choices("abé🚲%", k=rng.randrange(40))))
        for n in range(60)
    ]
    texts += [(60, 0, ""), (61, 0, "x" * 5000 + "end")]
    queries = {(area, text[3 : rng.randrange(30)]) for _, area, text in texts}
    queries |= {(0, "xend"), (1, "xend"), (0, "a" * 50), (2, "")}
    matches_df = substring_join(
        frame("area INT, needle STRING", *queries, *queries, (0, None)),
        frame("id INT, area INT, text STRING", *texts),
        ["area"],
        "id",
    )
    assert collect_tuples(matches_df, "id", "needle") == sorted(
        (n, substring)
        for n, area, text in texts
        for query_area, substring in queries
        if query_area == area and substring in text
    )
