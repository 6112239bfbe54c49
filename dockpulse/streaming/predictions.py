"""Streaming monitoring of the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.times import day_of
from dockpulse.settings import Monitoring
from dockpulse.sources.tables import read_table_stream
from dockpulse.sources.workspace import Workspace
from dockpulse.streaming.runner import (
    upsert_aggregates,
    to_month_key,
    run_available_now,
)

_KEY_COLUMNS = ["area_id", "target_date"]
_MERGE_FUNCTIONS = {
    "n": F.sum,
    "minimum": F.min,
    "maximum": F.max,
    "total": F.sum,
    "negatives": F.sum,
    "out_of_range": F.sum,
}


def stream_prediction_range_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: Monitoring = Monitoring(),
) -> DataFrame:
    """Maintain daily per-area metrics on negative or implausibly high predictions.

    Duplicates can arrive arbitrarily late, so the state store retains every prediction id. The
    recommended session configuration keeps this state in RocksDB rather than in executor memory.
    """
    table = Workspace(spark, out_dir).table("prediction_ranges", split_by="month")
    predictions = (
        read_table_stream(spark, data_dir, "prediction_log", files_per_batch)
        .filter("predicted IS NOT NULL")
        .select(
            "prediction_id",
            "area_id",
            day_of("target_hour").alias("target_date"),
            "predicted",
        )
        .dropDuplicates(["prediction_id"])
    )

    def upsert_daily_stats(batch_df: DataFrame, batch_id: int) -> None:
        predicted = F.col("predicted")
        stats = batch_df.groupBy(*_KEY_COLUMNS).agg(
            F.count("*").alias("n"),
            F.min(predicted).alias("minimum"),
            F.max(predicted).alias("maximum"),
            F.sum(predicted).alias("total"),
            F.count_if(predicted < 0).alias("negatives"),
            F.count_if(~predicted.between(0, settings.max_plausible_rides)).alias(
                "out_of_range"
            ),
        )
        upsert_aggregates(
            table,
            stats,
            _KEY_COLUMNS,
            _MERGE_FUNCTIONS,
            to_month_key("target_date"),
            batch_id,
        )

    run_available_now(predictions, table, upsert_daily_stats)
    thresholds = settings.out_of_range_pct
    return table.read().selectExpr(
        *_KEY_COLUMNS,
        "n",
        "minimum",
        "maximum",
        "total / n AS mean",
        "negatives",
        "out_of_range",
        f"""CASE WHEN 100 * out_of_range >= {thresholds.critical} * n THEN 'critical'
                 WHEN 100 * out_of_range >= {thresholds.warning} * n THEN 'warning'
                 ELSE 'none'
            END AS severity""",
    )
