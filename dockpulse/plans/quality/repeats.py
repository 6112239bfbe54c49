"""Duplicate detection and deduplication for trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.columns import union_all
from dockpulse.operators.duplicates import (
    assert_unique,
    deduplicate,
    duplicate_statistics,
    suggest_key,
)
from dockpulse.sources.tables import TRIP_COLUMNS, read_table

# Rule name -> (deduplication key, which duplicate to keep).
DEDUP_RULES = {
    "all_columns": (tuple(TRIP_COLUMNS), "first"),
    "keep_last": (("ride_id",), "last"),
    "keep_none": (("ride_id",), "none"),
}


def trip_dedup_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips retained by each of the three deduplication rules."""
    trips = read_table(spark, data_dir, "trips")
    output_columns = ["row_no", "ride_id", "stop_time"]

    def apply_rule(rule: str) -> DataFrame:
        key, keep = DEDUP_RULES[rule]
        deduplicated = deduplicate(
            trips.select(*dict.fromkeys([*output_columns, *key])), key, ["row_no"], keep
        )
        return assert_unique(deduplicated, key).select(
            F.lit(rule).alias("dedup_rule"), *output_columns
        )

    return union_all(map(apply_rule, DEDUP_RULES))


def trip_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate trips by all columns, by ride id and by an inferred key."""
    trips = read_table(spark, data_dir, "trips").drop("row_no")
    keys = {
        "all_columns": trips.columns,
        "ride_id": ["ride_id"],
        "auto": suggest_key(trips),
    }
    return union_all(
        duplicate_statistics(trips, key).select(
            F.lit(kind).alias("key_kind"),
            F.lit(",".join(key)).alias("key_columns"),
            "*",
        )
        for kind, key in keys.items()
    )
