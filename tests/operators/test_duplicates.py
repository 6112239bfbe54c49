import pytest

from dockpulse.operators.duplicates import (
    assert_unique,
    deduplicate,
    duplicate_statistics,
    suggest_key,
)
from tests.helpers import get_physical_plan, collect_tuples


@pytest.fixture
def deliveries(frame):
    rows = [
        (1, "a", None),
        (2, "a", 15),
        (3, None, 20),
        (4, None, None),
        (5, "b", 30),
        (6, "a", None),
    ]
    return frame("row_no INT, ride_id STRING, seconds INT", *rows)


@pytest.mark.parametrize("kind", ["int", "string"])
@pytest.mark.parametrize(
    ("keep", "kept"), [("first", [1, 3, 5]), ("last", [4, 5, 6]), ("none", [5])]
)
def test_deduplicate_keeps_whole_rows_and_is_idempotent(deliveries, kind, keep, kept):
    deliveries = deliveries.withColumn("seconds", deliveries.seconds.cast(kind))
    deduped_df = deduplicate(deliveries, ["ride_id"], ["row_no"], keep)
    deduped_twice_df = deduplicate(deduped_df, ["ride_id"], ["row_no"], keep)
    expected = [row for row in collect_tuples(deliveries) if row[0] in kept]
    assert collect_tuples(deduped_df) == collect_tuples(deduped_twice_df) == expected
    pre_shuffle_plan = get_physical_plan(deduped_df).rpartition("Exchange")[2]
    assert "partial" in pre_shuffle_plan.lower()


def test_deduplicate_rejects_unknown_options_and_columns(deliveries):
    with pytest.raises(ValueError, match="keep must be"):
        deduplicate(deliveries, ["ride_id"], ["row_no"], keep="any")
    with pytest.raises(ValueError, match="bike_id"):
        deduplicate(deliveries, ["bike_id"], ["row_no"])


def test_assert_unique_raises_on_duplicate_keys(deliveries):
    assert assert_unique(deliveries, ["row_no"]).count() == 6
    with pytest.raises(Exception, match="repeated values left in ride_id"):
        assert_unique(deliveries, ["ride_id"]).count()


def test_duplicate_statistics(deliveries):
    assert duplicate_statistics(deliveries, ["ride_id"]).first()[:5] == (
        2,
        5,
        3,
        2.5,
        3,
    )
    assert duplicate_statistics(deliveries, ["row_no"]).first() == (
        0,
        0,
        0,
        None,
        None,
        0,
    )


@pytest.mark.parametrize(
    ("columns", "key"),
    [
        (
            ["id AS Start_Time", "id AS date_key", "id AS seconds"],
            ["date_key", "Start_Time"],
        ),
        ([f"id AS id{n}" for n in range(12)], [f"id{n}" for n in range(10)]),
        (
            ["string(id) AS note", "string(id % 2) AS colour", "id AS seconds"],
            ["colour"],
        ),
        (
            ["string(id) AS note", "id / 2 AS speed", "id AS seconds"],
            ["note", "seconds"],
        ),
        (["id / 2 AS speed", "id / 3 AS slope"], ["speed"]),
    ],
)
def test_suggest_key(spark, columns, key):
    assert suggest_key(spark.range(10).selectExpr(*columns)) == key
