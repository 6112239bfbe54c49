"""Schemas and readers for input tables, each a ``NAME.parquet`` file or directory in data_dir."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockpulse.operators.columns import nan_to_null, require_columns
from dockpulse.sources.storage import Folder

# Canonical schema that every trip file layout is normalized to.
TRIP_COLUMNS = {
    "ride_id": "STRING",
    "rideable_type": "STRING",
    "start_time": "TIMESTAMP_NTZ",
    "stop_time": "TIMESTAMP_NTZ",
    "start_station_id": "STRING",
    "start_station_name": "STRING",
    "end_station_id": "STRING",
    "end_station_name": "STRING",
    "start_station_latitude": "DOUBLE",
    "start_station_longitude": "DOUBLE",
    "end_station_latitude": "DOUBLE",
    "end_station_longitude": "DOUBLE",
    "user_type": "STRING",
    "duration": "DOUBLE",
    "bike_id": "STRING",
    "birth_year": "DOUBLE",
}

# Input features that clients send to the deployed demand model.
LOGGED_NUMERIC_FEATURES = (
    "temp_avg",
    "prcp",
    "rides_last_hour",
    "rides_rolling_3h",
    "duration_mean",
    "distance_mean",
    "member_ratio",
)
LOGGED_FLAG_FEATURES = (
    "is_weekend",
    "is_morning_rush",
    "is_evening_rush",
    "is_night",
    "is_midday",
    "is_rainy",
    "is_heavy_rain",
    "is_cold",
    "is_hot",
)

SCHEMAS = {
    "trips": "row_no BIGINT, "
    + ", ".join(f"{name} {dtype}" for name, dtype in TRIP_COLUMNS.items()),
    "trip_archives": "archive_name STRING, published_at TIMESTAMP_NTZ, content BINARY",
    "weather_observations": "obs_date DATE, datatype STRING, value DOUBLE, fetch_no INT",
    "colleges": """
        objectid BIGINT, ref_id BIGINT, id1 BIGINT, schoolid BIGINT, name STRING, address STRING,
        city STRING, latitude DOUBLE, longitude DOUBLE, x DOUBLE, y DOUBLE, cost DOUBLE,
        numstudent DOUBLE, numstudents13 DOUBLE, backuppowe DOUBLE""",
    "stations": """
        station_id STRING, name STRING, lat DOUBLE, lon DOUBLE, capacity INT, area_id BIGINT""",
    "station_status": """
        station_id STRING, polled_at TIMESTAMP_NTZ, num_bikes_available INT,
        num_docks_available INT, is_renting BOOLEAN, is_returning BOOLEAN""",
    "station_forecasts": """
        station_id STRING, issued_at TIMESTAMP_NTZ, forecast_time TIMESTAMP_NTZ,
        predicted_pickups DOUBLE, predicted_dropoffs DOUBLE""",
    "prediction_log": f"""
        prediction_id BIGINT, area_id BIGINT, target_hour TIMESTAMP_NTZ,
        {", ".join(f"{name} DOUBLE" for name in LOGGED_NUMERIC_FEATURES)},
        {", ".join(f"{name} INT" for name in LOGGED_FLAG_FEATURES)},
        predicted DOUBLE, baseline_predicted DOUBLE, actual DOUBLE""",
    "rider_requests": """
        request_id BIGINT, received_at TIMESTAMP_NTZ, kind STRING, area_id BIGINT,
        station_id STRING, for_time STRING, temperature DOUBLE, precipitation DOUBLE, lat DOUBLE,
        lon DOUBLE, search_text STRING""",
    "model_runs": """
        run_id BIGINT, area_id BIGINT, trained_on DATE, model_type STRING, test_r2 DOUBLE,
        test_mae DOUBLE, test_rmse DOUBLE, test_mape DOUBLE, baseline_issues INT,
        mitigated_issues INT""",
    "feed_documents": """
        document_id BIGINT, feed STRING, area_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING""",
    "stored_files": "path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, verify: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, converting NaN to null.

    Columns missing from the Parquet files are read as null; set ``verify`` to raise instead.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if verify:
        require_columns(spark.read.parquet(path), df.columns)
    return nan_to_null(df)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, processing the oldest files first."""
    path = f"{data_dir}/{name}.parquet"
    if not Folder(spark, path).exists():
        # The streaming file source only accepts a single file if the path is a glob pattern.
        path = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nan_to_null(reader.parquet(path))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
