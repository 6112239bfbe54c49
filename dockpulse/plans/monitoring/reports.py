"""Tables derived from stored drift reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.ordering import top_k_per_group
from dockpulse.sources.feeds import filter_by_feed, parse_feed
from dockpulse.sources.tables import read_table


def drift_report_history(
    spark: SparkSession, data_dir: str, newest: int = 30
) -> DataFrame:
    """Summarize each area's latest reports. Unparseable reports leave gaps in ``recency``."""
    reports = filter_by_feed(
        read_table(spark, data_dir, "feed_documents"), "drift_report"
    )
    newest_first = [F.desc("fetched_at"), F.desc("document_id")]
    latest_reports = top_k_per_group(
        reports, ["area_id"], newest_first, newest, "recency"
    )
    return (
        parse_feed(latest_reports, "drift_report")
        .filter("body IS NOT NULL")
        .selectExpr(
            "area_id",
            "recency",
            "document_id",
            "body.report_date",
            "body.overall_status AS status",
            "coalesce(body.data_drift.drift_share, 0) AS drift_share",
            "coalesce(body.data_drift.n_drifted_features, 0) AS drifted_features",
            "coalesce(body.prediction_drift.drift_detected, false) AS prediction_drift",
            "coalesce(array_size(body.alerts), 0) AS alert_count",
        )
    )


def drift_report_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each report's features by descending drift score, without a shuffle."""
    sort_struct_expr = (
        "struct(0 - coalesce(e.value.drift_score, 0), e.key AS name, e.value AS test)"
    )
    sorted_features_expr = f"sort_array(transform(map_entries(body.data_drift.feature_details), e -> {sort_struct_expr}))"
    return (
        parse_feed(read_table(spark, data_dir, "feed_documents"), "drift_report")
        .selectExpr(
            "document_id", f"posexplode({sorted_features_expr}) AS (position, listed)"
        )
        .selectExpr(
            "document_id",
            "listed.name AS feature",
            "coalesce(listed.test.drift_detected, false) AS drift_detected",
            "coalesce(listed.test.drift_score, 0) AS drift_score",
            "coalesce(listed.test.stattest_name, '') AS test_name",
            "coalesce(listed.test.stattest_threshold, 0) AS threshold",
            "position + 1 AS place",
        )
    )
