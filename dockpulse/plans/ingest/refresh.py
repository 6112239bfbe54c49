"""Daily refresh: ingest every dataset and clean those that changed.

Each cleaned table records the raw table version it was built from. Staleness is determined from
that version rather than file timestamps, so a run after a crash resumes only the unfinished work.
"""

from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockpulse.plans.ingest.clean_years import store_clean_years
from dockpulse.plans.ingest.colleges import upsert_colleges
from dockpulse.plans.ingest.trip_store import ingest_new_archives, trip_store
from dockpulse.plans.ingest.weather import ingest_weather
from dockpulse.plans.quality.cleaning import store_clean_colleges, store_clean_weather
from dockpulse.session import map_concurrently
from dockpulse.sources.tables import create_literal_df, read_table
from dockpulse.sources.workspace import Table, Workspace


def _run_full_refresh(
    store: Callable[..., Table], raw: Table, workspace: Workspace
) -> Table:
    return store(raw.read(), workspace, raw_version=raw.version.number)


CLEANERS = {
    "trips": store_clean_years,
    "weather": partial(_run_full_refresh, store_clean_weather),
    "colleges": partial(_run_full_refresh, store_clean_colleges),
}


@dataclass(frozen=True)
class DatasetStatus:
    """Status of a dataset after a refresh, including why it was or was not cleaned.

    ``drift_due`` is true if this run read new archive records. ``drift_pending`` is also true if an
    earlier run read some but was interrupted before reporting them; use it to trigger monitoring.
    """

    dataset: str
    raw_rows: int
    clean_rows: int
    reason: str
    drift_due: bool
    drift_pending: bool
    archive_records: int
    last_collection: str
    last_cleaning: str | None


def daily_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest and clean trips, weather and colleges once, and return each dataset's status."""
    return create_literal_df(
        spark,
        map(astuple, refresh(spark, data_dir, Workspace(spark, out_dir))),
        """dataset STRING, raw_rows BIGINT, clean_rows BIGINT, reason STRING, drift_due BOOLEAN,
        drift_pending BOOLEAN, archive_records BIGINT, last_collection STRING,
        last_cleaning STRING""",
    )


def daily_refresh_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the refresh twice and report both outcomes to confirm that it is idempotent."""
    workspace = Workspace(spark, out_dir)
    runs = [refresh(spark, data_dir, workspace) for _ in range(2)]
    rows = [
        (
            second.dataset,
            second.raw_rows,
            second.clean_rows,
            first.reason,
            second.reason,
            first.drift_due,
            second.drift_due,
        )
        for first, second in zip(*runs)
    ]
    return create_literal_df(
        spark,
        rows,
        """dataset STRING, raw_rows BIGINT, clean_rows BIGINT, first_reason STRING,
        second_reason STRING, first_drift_due BOOLEAN, second_drift_due BOOLEAN""",
    )


def refresh(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> list[DatasetStatus]:
    """Ingest and clean trips, weather and colleges. New trips flag drift monitoring as due."""
    read_source = partial(read_table, spark, data_dir)

    def refresh_dataset(dataset: str) -> DatasetStatus:
        raw, drift_due = _ingest_dataset(dataset, read_source, workspace)
        return _clean_if_stale(dataset, raw, drift_due, workspace)

    return map_concurrently(spark, refresh_dataset, CLEANERS)


def _ingest_dataset(
    dataset: str, read_source: Callable[[str], DataFrame], workspace: Workspace
) -> tuple[Table, bool]:
    if dataset == "weather":
        return ingest_weather(read_source("weather_observations"), workspace), False
    if dataset == "colleges":
        return (
            upsert_colleges(
                read_source("feed_documents"), read_source("colleges"), workspace
            ),
            False,
        )
    _, summary = ingest_new_archives(
        read_source("trip_archives"), workspace, read_source("trips")
    )
    return trip_store(workspace), summary.rows_added > 0


def _clean_if_stale(
    dataset: str, raw: Table, drift_due: bool, workspace: Workspace
) -> DatasetStatus:
    collected_at = datetime.now(UTC).isoformat()
    raw_rows = raw.read().count()
    cleaned = workspace.table(f"cleaned/{dataset}")
    if not raw_rows:
        reason = "no_raw_data"
    elif not cleaned.exists():
        reason = "processed_missing"
    elif cleaned.version.notes.get("raw_version") != raw.version.number:
        reason = "raw_updated"
    else:
        reason = "up_to_date"
    if reason in ("processed_missing", "raw_updated"):
        cleaned = CLEANERS[dataset](raw, workspace)

    clean_rows = cleaned.read().count() if cleaned.exists() else 0
    ledger_count, reported_count = (
        _get_archive_record_counts(workspace) if dataset == "trips" else (0, 0)
    )
    drift_flags = (drift_due, ledger_count > reported_count)
    timestamps = (collected_at, cleaned.version.written_at)
    status = DatasetStatus(
        dataset, raw_rows, clean_rows, reason, *drift_flags, ledger_count, *timestamps
    )
    workspace.report(f"{dataset}_status", asdict(status))
    return status


def _get_archive_record_counts(workspace: Workspace) -> tuple[int, int]:
    """Return the ledger's total record count and the count reported by the last completed run."""
    ledger = workspace.table("ledger")
    ledger_count = (
        ledger.read().groupBy().sum("records").first()[0] if ledger.exists() else 0
    )
    try:
        return ledger_count, workspace.latest_report("trips_status").get(
            "archive_records", 0
        )
    except FileNotFoundError:
        return ledger_count, 0
