"""Bulk ingestion of trip archives and a report on their column layouts."""

import logging
from collections.abc import Callable, Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.functions.parsing import year_in_name
from dockpulse.sources.archives import (
    read_archive_headers,
    decode_archives,
    read_archive_folder,
)
from dockpulse.sources.tables import TRIP_COLUMNS, read_table
from dockpulse.sources.workspace import PARTITIONS_WRITTEN, Table, Workspace

log = logging.getLogger(__name__)

# Sentinel partition for per-archive results, written in the same pass as the year partitions.
_RESULTS = -1


def ingest_archive_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of zipped trip files into one typed table, partitioned by year."""
    return ingest_archives(
        read_archive_folder(spark, data_dir), Workspace(spark, out_dir)
    )


def ingest_archives(archives: DataFrame, workspace: Workspace) -> DataFrame:
    """Write all archive records, partitioned by the year in the archive name.

    Only the years present in the input are overwritten. One row per archive is appended to the read
    log. An unreadable archive or a failed partition write does not block the others.
    """
    year = year_in_name("archive_name")
    years = archives.agg(F.sort_array(F.collect_set(F.zeroifnull(year)))).first()[0]

    def decode_years(batch_years: list[int]) -> DataFrame:
        records = decode_archives(archives.filter(F.zeroifnull(year).isin(batch_years)))
        partition = F.when(F.col("record_no").isNull(), _RESULTS).otherwise(
            F.zeroifnull(year)
        )
        return records.withColumns({"year": year, "file_year": partition}).drop(
            "published_at"
        )

    table = workspace.table("archived_trips", split_by="file_year")
    for batch_years, succeeded in write_year_partitions(decode_years, years, table):
        if succeeded:
            log_df = table.read([_RESULTS]).withColumn(
                "success", F.col("error").isNull()
            )
        else:
            log_df = archives.withColumn("success", F.lit(False))
        log_df = log_df.filter(F.zeroifnull(year).isin(batch_years)).select(
            "archive_name", "success"
        )
        workspace.table("read_log", "csv").append(log_df)
    return archived_trips(workspace)


def archived_trips(workspace: Workspace) -> DataFrame:
    """Return all trips that ``ingest_archives`` has written to the workspace."""
    table = workspace.table("archived_trips")
    years = [year for year in map(int, table.version.parts) if year != _RESULTS]
    return table.read(years).select("archive_name", "record_no", "year", *TRIP_COLUMNS)


def write_year_partitions(
    load_years: Callable[[list[int]], DataFrame], years: list[int], table: Table
) -> Iterator[tuple[list[int], bool]]:
    """Write all years in one pass, falling back to one write per year on failure.

    Yields ``(years, succeeded)`` as each batch completes.
    """
    try:
        table.write(load_years(years), replacing=PARTITIONS_WRITTEN)
    except (Py4JJavaError, PySparkException):
        if len(years) <= 1:
            log.exception("could not store the trips of %s", years)
            yield years, False
        else:
            for year in years:
                yield from write_year_partitions(load_years, [year], table)
    else:
        yield years, True


def archive_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column header of each trip file as kept, merged, all-null or unnamed."""
    headers = read_archive_headers(read_table(spark, data_dir, "trip_archives"))
    target_window = Window.partitionBy("archive_name", "member_no", "target")
    status = (
        F.when(F.col("target").isNull(), "unnamed")
        .when(F.col("filled") == 0, "all_null")
        .when(F.count_if(F.col("filled") > 0).over(target_window) > 1, "merged")
        .otherwise("kept")
    )
    return headers.withColumn("status", status)
