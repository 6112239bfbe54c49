"""Streaming job for station status polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.plans.fleet.status import is_scarce, latest_status
from dockpulse.sources.tables import read_table_stream
from dockpulse.sources.workspace import Workspace
from dockpulse.streaming.runner import run_available_now


def stream_latest_station_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of each station's latest status and write fleet totals for each batch.

    The state store holds one reading per station. A poll covers nearly all stations, so each batch
    overwrites the entire table.
    """
    workspace = Workspace(spark, out_dir)
    table = workspace.table("latest_station_status")
    latest = latest_status(
        read_table_stream(spark, data_dir, "station_status", files_per_batch)
    )
    latest = latest.withColumns(
        {
            "is_low": is_scarce("num_bikes_available"),
            "is_full": is_scarce("num_docks_available"),
        }
    )

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, totals = checkpoint_with_metrics(
            batch_df,
            stations=F.count("*"),
            total_bikes=F.expr("coalesce(sum(num_bikes_available), 0)"),
            total_docks=F.expr("coalesce(sum(num_docks_available), 0)"),
            low_stations=F.count_if("is_low"),
            full_stations=F.count_if("is_full"),
        )
        (workspace.folder / "fleet_totals").write_json(
            f"batch_{batch_id:09d}.json", totals
        )
        table.write(batch_df, batch=batch_id)

    run_available_now(latest, table, write_snapshot, output_mode="complete")
    return table.read()
