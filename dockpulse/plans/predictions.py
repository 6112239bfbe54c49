"""Helpers for reading the prediction log, which may contain duplicate records."""

from pyspark.sql import DataFrame


def deduplicate_predictions(log_df: DataFrame) -> DataFrame:
    """Deduplicate by ``prediction_id``. Only columns used downstream are read and shuffled."""
    return log_df.dropDuplicates(["prediction_id"])


def scored_predictions(log_df: DataFrame) -> DataFrame:
    """Return deduplicated records that have both a prediction and a label."""
    return deduplicate_predictions(
        log_df.filter("actual IS NOT NULL AND predicted IS NOT NULL")
    )
