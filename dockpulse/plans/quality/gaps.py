"""Missing value imputation for the raw trips table."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators.missing import count_missing, fill_missing
from dockpulse.sources.tables import read_table
from dockpulse.sources.workspace import Workspace

TRIP_FILL_PLAN = {
    "start_station_name": "mode",
    "end_station_name": "mode",
    "user_type": "mode",
    "duration": "median",
    "start_station_latitude": "mean",
    "start_station_longitude": "mean",
    "end_station_latitude": "min",
    "end_station_longitude": "max",
}
BIRTH_YEAR_STRATEGIES = ("zero", "sum", "std", "var")


def fill_missing_by_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute trip columns with table-wide statistics, with one birth year column per strategy."""
    variants = {
        f"birth_year_{strategy}": strategy for strategy in BIRTH_YEAR_STRATEGIES
    }
    trips = read_table(spark, data_dir, "trips").selectExpr(
        "row_no", *TRIP_FILL_PLAN, *(f"birth_year AS {name}" for name in variants)
    )
    filled = fill_missing(trips, TRIP_FILL_PLAN | variants)
    row_count, remaining_nulls = count_missing(filled)
    Workspace(spark, out_dir).report(
        "trips_filling", {"rows": row_count, "nulls_left": remaining_nulls}
    )
    return filled


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill and backward-fill birth years and end station names in load order."""
    variants = [
        (name, direction)
        for name in ("birth_year", "end_station_name")
        for direction in ("forward", "backward")
    ]
    trips = read_table(spark, data_dir, "trips").selectExpr(
        "row_no", *(f"{name} AS {name}_{direction}" for name, direction in variants)
    )
    fill_plan = {
        f"{name}_{direction}": f"{direction}_fill" for name, direction in variants
    }
    return fill_missing(trips, fill_plan, order=["row_no"])
