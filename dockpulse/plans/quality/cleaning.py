"""Cleaning pipelines for the trip, weather and college datasets."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.columns import nan_to_null, require_columns
from dockpulse.operators.duplicates import assert_unique, deduplicate
from dockpulse.operators.joins import skew_safe_join, total_bytes
from dockpulse.operators.lineage import observe_metrics
from dockpulse.operators.missing import (
    count_missing,
    drop_incomplete_rows,
    fill_missing,
    is_complete,
    null_counts,
)
from dockpulse.operators.ordering import add_global_row_number
from dockpulse.plans.ingest.weather import WEATHER_COLUMNS, aggregate_daily_weather
from dockpulse.plans.rides import REQUIRED_RIDE_COLUMNS
from dockpulse.session import run_concurrently
from dockpulse.sources.tables import read_table
from dockpulse.sources.workspace import Table, Workspace

COLLEGE_MEASURES = (
    "latitude",
    "longitude",
    "x",
    "y",
    "cost",
    "numstudent",
    "numstudents13",
    "backuppowe",
)
SCHOOL_KEY = ("ref_id", "id1", "schoolid", "name", "address")


def trips_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fail_on_nulls: bool = False,
) -> DataFrame:
    """Assign station IDs by name, drop incomplete trips and keep the first record per ride."""
    trips = read_table(spark, data_dir, "trips", verify=True)
    return write_clean_trips(
        trips, Workspace(spark, out_dir), fail_on_nulls=fail_on_nulls
    ).read()


def weather_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate weather to one row per observed date and impute missing values with medians."""
    daily = aggregate_daily_weather(
        read_table(spark, data_dir, "weather_observations", verify=True)
    )
    return store_clean_weather(daily, Workspace(spark, out_dir)).read()


def colleges_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric values with medians and deduplicate colleges."""
    colleges = read_table(spark, data_dir, "colleges", verify=True)
    return store_clean_colleges(colleges, Workspace(spark, out_dir)).read()


def get_station_name_occurrences(
    trips: DataFrame, order: Sequence[str], *keep: Column
) -> DataFrame:
    """Return each station ``name`` occurrence with its ``role`` (0 start, 1 end) and ``position``."""
    position = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    exploded_names = F.posexplode(
        F.array("start_station_name", "end_station_name")
    ).alias("role", "name")
    return trips.select(*keep, position.alias("position"), exploded_names).filter(
        "name IS NOT NULL"
    )


def get_first_occurrences(occurrences: DataFrame, *by: str) -> DataFrame:
    """Return each name's first occurrence as a start station, falling back to end station.

    Can be reapplied to its own output to merge partial aggregates.
    """
    return occurrences.groupBy(*by, "name").agg(
        F.min("role").alias("role"),
        F.expr(
            "coalesce(min(position) FILTER (WHERE role = 0), min(position)) AS position"
        ),
    )


def assign_station_ids(occurrences: DataFrame) -> DataFrame:
    """Assign each ``name`` an ID (``number``) by first occurrence, with start stations first."""
    numbered_df, _ = add_global_row_number(
        get_first_occurrences(occurrences), ["role", "position"], "number"
    )
    return numbered_df.select("name", "number")


def clean_trips(
    trips: DataFrame,
    order: Sequence[str] = ("row_no",),
    station_ids: DataFrame | None = None,
    unique_ids: bool = False,
) -> DataFrame:
    """Keep the first complete record per ride and reassign station IDs by station name.

    Source IDs were reissued over the years while names were mostly stable, so they are replaced
    from the ``station_ids`` lookup, built from these trips with ``assign_station_ids`` by default.
    Set ``unique_ids`` if the input is already deduplicated by ride ID; only trips with a null ID
    are then shuffled and deduplicated.
    """
    require_columns(trips, ["ride_id", "start_station_id", "end_station_id", *order])
    complete_df = drop_incomplete_rows(trips, REQUIRED_RIDE_COLUMNS).drop(
        "start_station_id", "end_station_id"
    )
    dedup_candidates = (
        complete_df.filter("ride_id IS NULL") if unique_ids else complete_df
    )
    cleaned_df = assert_unique(
        deduplicate(dedup_candidates, ["ride_id"], order), ["ride_id"]
    )
    if unique_ids:
        cleaned_df = cleaned_df.unionByName(complete_df.filter("ride_id IS NOT NULL"))
    if station_ids is None:
        station_ids = assign_station_ids(get_station_name_occurrences(trips, order))
    lookup_bytes = station_ids.agg(total_bytes(station_ids)).first()[0]
    for role in ("start", "end"):
        join_key = f"{role}_station_name"
        cleaned_df = skew_safe_join(
            cleaned_df,
            station_ids.toDF(join_key, f"{role}_station_id"),
            [join_key],
            "left",
            lookup_bytes,
        )
    return cleaned_df.select(*trips.columns)


def clean_weather(daily: DataFrame) -> DataFrame:
    """Impute missing daily weather with medians; ``filled`` counts the imputed values per date.

    With only one row per date the table stays small, so the built-in median is safe.
    """
    measure_cols = list(WEATHER_COLUMNS.values())
    medians = daily.agg(
        F.struct(*(F.median(name).alias(name) for name in measure_cols))
    ).scalar()
    imputed_flags = (
        f"int({name} IS NULL AND medians.{name} IS NOT NULL)" for name in measure_cols
    )
    return daily.withColumn("medians", medians).selectExpr(
        "obs_date",
        *(f"coalesce({name}, medians.{name}) AS {name}" for name in measure_cols),
        f"{' + '.join(imputed_flags)} AS filled",
    )


def clean_colleges(colleges: DataFrame) -> DataFrame:
    """Impute missing values and keep the row with the lowest ``objectid`` per school.

    Medians are computed before deduplication.
    """
    require_columns(colleges, ["objectid", *SCHOOL_KEY, *COLLEGE_MEASURES])
    imputed_df = fill_missing(colleges, dict.fromkeys(COLLEGE_MEASURES, "median"))
    return deduplicate(imputed_df, SCHOOL_KEY, ["objectid"])


def write_clean_trips(
    trips: DataFrame, workspace: Workspace, fail_on_nulls: bool = False
) -> Table:
    """Write the cleaned trips with a report. With ``fail_on_nulls``, fail first if nulls remain."""
    require_columns(trips, REQUIRED_RIDE_COLUMNS)
    cleaned_df, stage_counts = run_concurrently(
        workspace.spark, lambda: clean_trips(trips), lambda: count_trips(trips)
    )
    if fail_on_nulls:
        count_missing(cleaned_df, fail=True)
    return write_cleaned_dataset(
        "trips", cleaned_df, stage_counts, workspace, raw_version=None
    )


def count_trips(trips: DataFrame) -> dict[str, int]:
    """Count all input trips (``read``) and those with every required value (``complete``)."""
    complete_count = F.count_if(is_complete(REQUIRED_RIDE_COLUMNS)).alias("complete")
    return (
        nan_to_null(trips)
        .agg(F.count("*").alias("read"), complete_count)
        .first()
        .asDict()
    )


def store_clean_weather(
    daily: DataFrame, workspace: Workspace, raw_version: int | None = None
) -> Table:
    """Write the cleaned weather with a report."""
    cleaned_df = assert_unique(clean_weather(daily), ["obs_date"])
    stage_counts = {"read": daily.count()}
    return write_cleaned_dataset(
        "weather", cleaned_df, stage_counts, workspace, raw_version=raw_version
    )


def store_clean_colleges(
    colleges: DataFrame, workspace: Workspace, raw_version: int | None = None
) -> Table:
    """Write the cleaned colleges with a report."""
    cleaned_df = assert_unique(clean_colleges(colleges), SCHOOL_KEY)
    stage_counts = {"read": colleges.count()}
    return write_cleaned_dataset(
        "colleges", cleaned_df, stage_counts, workspace, raw_version=raw_version
    )


def write_cleaned_dataset(
    dataset: str,
    cleaned_df: DataFrame,
    stage_counts: dict[str, int],
    workspace: Workspace,
    split_by: str | None = None,
    **options: Any,
) -> Table:
    """Write a cleaned dataset and report its row and null counts.

    ``options`` are passed to ``Table.write``.
    """
    table = workspace.table(f"cleaned/{dataset}", split_by=split_by)
    output_df = cleaned_df.drop(split_by) if split_by else cleaned_df
    cleaned_df, observation = observe_metrics(
        cleaned_df, rows=F.count("*"), nulls=null_counts(output_df)
    )
    table.write(cleaned_df, **options)
    written_count = observation.get["rows"]
    nulls_by_column = dict(zip(output_df.columns, observation.get["nulls"]))
    row_counts = {
        **stage_counts,
        "kept": written_count,
        "removed": stage_counts["read"] - written_count,
    }
    workspace.report(
        f"{dataset}_cleaning", {"rows": row_counts, "nulls_left": nulls_by_column}
    )
    return table
