import hashlib
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from dockpulse.llm import exact_dedup, golomb
from dockpulse.llm.exact_dedup import find_exact_duplicates, find_duplicate_candidates
from dockpulse.llm.queries import exact_duplicate_groups
from dockpulse.sql import build_sql
from tests.llm.texts import deduplicate_by_id, make_edge_case_rows, make_random_text


def brute_force_dedup(rows):
    texts = {
        i: re.sub("[\x20\x09-\x0d]+", " ", text)
        for i, text in deduplicate_by_id(rows).items()
    }
    for doc_id, text in texts.items():
        group = [other_id for other_id in texts if texts[other_id] == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield doc_id, min(group), len(group), doc_id == min(group), digest


@pytest.mark.parametrize(
    "values", [[], [0], [0, 0, 1], [5, 2**62], list(range(0, 9000, 7))]
)
def test_golomb_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_golomb_encoded_size_is_close_to_entropy():
    values = np.sort(np.random.default_rng(1).integers(10_000 * 2**10, size=10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 11.8


@pytest.mark.parametrize(
    "false_suspect_rate", [2**-10, 50], ids=["usual", "all collide"]
)
def test_matches_brute_force(corpus, false_suspect_rate):
    text_variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n b",
        "a\x0b\x0cb",
        " a b",
        "a b ",
        "A b",
        "a b",
    ]
    texts = [
        *text_variants,
        make_random_text(30_000, "long"),
        *["a third of all rows"] * 15,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    actual = find_exact_duplicates(corpus(rows), false_suspect_rate).collect()
    assert sorted(actual) == list(brute_force_dedup(rows))


def test_matches_brute_force_with_many_tasks_and_no_broadcast(
    corpus, as_if_huge, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "FINGERPRINTS_PER_TASK", 10)
    rows = [
        *make_edge_case_rows(),
        *((i, make_random_text(3, i % 70)) for i in range(100, 220)),
    ]
    assert sorted(find_exact_duplicates(corpus(rows)).collect()) == list(
        brute_force_dedup(rows)
    )


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    digest = F.sha2((F.col("id") % 19_900).cast("string"), 256).alias("text_sha256")
    digests_df = spark.range(20_000).select(F.col("id").alias("doc_id"), digest)
    candidate_ids = {
        row.doc_id
        for row in find_duplicate_candidates(digests_df, 20_000, 2**-10).collect()
    }
    duplicate_ids = {*range(100), *range(19_900, 20_000)}
    assert duplicate_ids <= candidate_ids
    assert len(candidate_ids - duplicate_ids) < 60


def test_empty_input(corpus):
    assert find_exact_duplicates(corpus([])).collect() == []


def test_query_matches_duckdb(spark, small_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
    expected = connection.sql(build_sql("exact_duplicate_groups")).fetchall()
    assert sorted(exact_duplicate_groups(spark, small_data).collect()) == sorted(
        expected
    )
