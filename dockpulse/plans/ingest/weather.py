"""The daily weather table, built from observations that arrive in overlapping fetches."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.duplicates import deduplicate
from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.sources.tables import read_table
from dockpulse.sources.workspace import Table, Workspace

# Observation types to keep, mapped to their output columns.
WEATHER_COLUMNS = {"TMAX": "tmax", "TMIN": "tmin", "PRCP": "prcp"}

INGEST_END_DATE = date(2025, 12, 31)


def weather_daily_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge weather observations into one row per date, leaving existing dates unchanged."""
    observations = read_table(spark, data_dir, "weather_observations")
    return ingest_weather(observations, Workspace(spark, out_dir)).read()


def aggregate_daily_weather(observations: DataFrame) -> DataFrame:
    """Average each observation type per date, using the first fetch that covered the date."""
    valid_observations = observations.filter(
        F.col("value").isNotNull() & F.col("datatype").isin(*WEATHER_COLUMNS)
    )
    means = (
        F.avg(F.when(F.col("datatype") == datatype, F.col("value"))).alias(name)
        for datatype, name in WEATHER_COLUMNS.items()
    )
    per_fetch = valid_observations.groupBy("obs_date", "fetch_no").agg(*means)
    first_fetch = deduplicate(per_fetch, ["obs_date"], ["fetch_no"])
    return first_fetch.select("obs_date", *WEATHER_COLUMNS.values(), "fetch_no")


def ingest_weather(
    observations: DataFrame, workspace: Workspace, end_date: date = INGEST_END_DATE
) -> Table:
    """Insert dates missing from the weather table and report the next fetch's start date."""
    table = workspace.table("raw/weather", "csv")
    new_rows = aggregate_daily_weather(observations)
    if table.exists():
        new_rows = new_rows.join(table.read(), "obs_date", "left_anti")
    new_rows, metrics = checkpoint_with_metrics(
        new_rows, dates=F.count("*"), last=F.max("obs_date").cast("string")
    )
    last_dates = (metrics["last"], table.version.notes.get("last_date"))
    last_date = max(filter(None, last_dates), default=None)
    if metrics["dates"] or not table.exists():
        merged = table.read().unionByName(new_rows) if table.exists() else new_rows
        table.write(merged.orderBy("obs_date"), last_date=last_date)

    next_date = last_date and date.fromisoformat(last_date) + timedelta(days=1)
    workspace.report(
        "weather_collection",
        {
            "dates_added": metrics["dates"],
            "next_date": next_date,
            "up_to_date": bool(next_date and next_date > end_date),
        },
    )
    return table
