"""Rate limiting for retraining triggered by drift reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.times import moment, add_hours
from dockpulse.operators.joins import skew_safe_join, total_bytes
from dockpulse.operators.lineage import checkpoint, checkpoint_with_metrics
from dockpulse.operators.ordering import fold_in_order
from dockpulse.settings import RetrainingLimits
from dockpulse.sources.feeds import parse_feed
from dockpulse.sources.tables import create_literal_df, read_table
from dockpulse.sources.workspace import Workspace

_REPORT_ORDER = ["fetched_at", "document_id"]
_EMPTY_HISTORY_EXPR = (
    "cast(array() AS ARRAY<STRUCT<fetched_at TIMESTAMP_NTZ, document_id BIGINT>>)"
)


def retrain_cooldown_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: RetrainingLimits = RetrainingLimits(),
) -> DataFrame:
    """Return each drift report's alert level and retraining decision under the rate limits.

    Each area's recent retraining history is saved as JSON.
    """
    alerts = checkpoint(
        parse_drift_alerts(read_table(spark, data_dir, "feed_documents"))
    )
    histories = granted_retrainings(
        alerts.filter("branch = 'critical' AND NOT is_drill"), limits
    )
    histories, metrics = checkpoint_with_metrics(histories, size=total_bytes(histories))
    recent_history_expr = (
        f"reverse(slice(reverse(history), 1, {limits.history_length})) AS retrainings"
    )
    Workspace(spark, out_dir).table("retraining_history", "json").write(
        histories.selectExpr("area_id", recent_history_expr)
    )

    history = F.coalesce("history", F.expr(_EMPTY_HISTORY_EXPR))
    prior_retrainings = F.filter(
        history, lambda retraining: retraining < F.struct(*_REPORT_ORDER)
    )
    decision = F.coalesce(
        F.when(F.col("branch") != "critical", "none").when(F.col("is_drill"), "demo"),
        _rejection_reason(F.col("earlier"), F.col("fetched_at"), limits),
        F.lit("retrain"),
    )
    return (
        skew_safe_join(alerts, histories, ["area_id"], "left", metrics["size"])
        .withColumn("earlier", prior_retrainings)
        .withColumn("decision", decision)
        .selectExpr(
            "document_id",
            "area_id",
            "fetched_at",
            "branch",
            "decision",
            "size(earlier) + bigint(decision = 'retrain') AS retrainings",
        )
    )


def request_retraining(
    workspace: Workspace,
    area_id: int,
    now: datetime,
    limits: RetrainingLimits = RetrainingLimits(),
) -> str:
    """Return 'cooldown', 'weekly_limit' or 'retrain' for a request, and record it if granted."""
    granted_table = workspace.table("granted_retrainings", "json")
    if granted_table.exists():
        history = F.sort_array(F.collect_list(F.struct("fetched_at")))
        area_retrainings = granted_table.read().filter(F.col("area_id") == area_id)
        if rejection_reason := area_retrainings.agg(
            _rejection_reason(history, moment(now), limits)
        ).first()[0]:
            return rejection_reason
    request_df = create_literal_df(
        workspace.spark, [(area_id, now)], "area_id BIGINT, fetched_at TIMESTAMP_NTZ"
    )
    granted_table.append(request_df)
    return "retrain"


def parse_drift_alerts(documents: DataFrame) -> DataFrame:
    """Extract the alert level (``branch``) and injected-drift flag from each parseable report."""
    reports = parse_feed(documents, "drift_report").filter("body IS NOT NULL")
    return reports.selectExpr(
        "area_id",
        *_REPORT_ORDER,
        """CASE WHEN body.overall_status = 'CRITICAL' OR body.recommended_action = 'retrain'
                THEN 'critical'
                WHEN body.overall_status = 'WARNING' THEN 'warning'
                ELSE 'healthy'
           END AS branch""",
        "(body.context.demo_mode AND body.context.drift_injected) <=> true AS is_drill",
    )


def granted_retrainings(requests: DataFrame, limits: RetrainingLimits) -> DataFrame:
    """Build each area's ``history`` of granted requests, rate-limited to a few per week.

    Rejected requests do not count toward the limits, so requests must be processed sequentially.
    """

    def append_if_granted(history: Column, request: Column) -> Column:
        is_granted = _rejection_reason(history, request["fetched_at"], limits).isNull()
        return F.when(is_granted, F.concat(history, F.array(request))).otherwise(
            history
        )

    return fold_in_order(
        requests,
        ["area_id"],
        _REPORT_ORDER,
        F.expr(_EMPTY_HISTORY_EXPR),
        append_if_granted,
        "history",
    )


def _rejection_reason(history: Column, now: Column, limits: RetrainingLimits) -> Column:
    """Return the reason to reject a request at ``now`` given ``history``, or null if allowed."""

    def retrained_within(hours: int, nth_last: int) -> Column:
        return F.try_element_at(history, F.lit(-nth_last))["fetched_at"] > add_hours(
            now, -hours
        )

    return F.when(retrained_within(limits.cooldown_hours, 1), "cooldown").when(
        retrained_within(7 * 24, limits.per_week), "weekly_limit"
    )
