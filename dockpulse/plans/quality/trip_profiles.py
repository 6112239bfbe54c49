"""Data profiling for the raw trips table, duplicates included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from dockpulse.functions.numeric import percent
from dockpulse.functions.times import month_start, seconds_between
from dockpulse.operators.columns import columns_of_type, union_all
from dockpulse.operators.lineage import checkpoint
from dockpulse.operators.ordering import add_global_row_number, top_k_per_group
from dockpulse.operators.profiling import (
    profile_columns,
    compute_correlations,
    get_top_values_by_column,
)
from dockpulse.operators.quantiles import describe, collect_quantiles
from dockpulse.operators.sampling import SEED, random_order, fraction_to_row_count
from dockpulse.plans.ingest.weather import aggregate_daily_weather
from dockpulse.plans.quality.cleaning import clean_colleges, clean_weather
from dockpulse.sources.tables import read_table

TOP_VALUES = 10
TOP_STATIONS = 10

# A sketch with 2**14 entries is exact up to that cardinality, with about 0.8% error above it.
_SKETCH_LOG_SIZE = 14


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and distinct values in each trip column."""
    return profile_columns(read_table(spark, data_dir, "trips").drop("row_no"))


def trip_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact percentiles for each numeric trip column."""
    trips = read_table(spark, data_dir, "trips")
    quantiles = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    summary = describe(trips, columns_of_type(trips, DoubleType), quantiles)
    return summary.select(
        "column_name", "n", "mean", "std", "minimum", *quantiles, "maximum"
    )


def trip_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values in each string column of the trips table."""
    trips = read_table(spark, data_dir, "trips")
    return get_top_values_by_column(
        trips, columns_of_type(trips, StringType), TOP_VALUES
    )


def trip_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded and elapsed durations that are non-positive or above the 99th percentile."""
    durations = read_table(spark, data_dir, "trips").select(
        F.col("duration").alias("recorded"),
        seconds_between("start_time", "stop_time").alias("elapsed"),
    )
    percentiles = collect_quantiles(
        durations, durations.columns, {"p01": 0.01, "p99": 0.99}
    )
    outlier_stats = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n"),
            *(
                F.lit(value).cast("double").alias(label)
                for label, value in bounds.items()
            ),
            F.count_if(F.col(measure) > bounds["p99"]).alias("above_p99"),
            F.count_if(F.col(measure) <= 0).alias("non_positive"),
        )
        for measure, bounds in percentiles.items()
    ]
    return durations.agg(F.array(*outlier_stats).alias("audits")).select(
        F.inline("audits")
    )


def trip_representation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of trips by user type, month, hour and top start station."""
    dimensions = read_table(spark, data_dir, "trips").selectExpr(
        "user_type",
        "string(month(start_time)) AS month",
        "string(hour(start_time)) AS hour",
        "start_station_name AS start_station",
    )
    counts = checkpoint(
        dimensions.unpivot([], dimensions.columns, "dimension", "slice")
        .filter("slice IS NOT NULL")
        .groupBy("dimension", "slice")
        .agg(F.count("*").alias("rides"))
    )
    rank_order = [F.desc("rides"), "slice"]
    station_counts = counts.filter("dimension = 'start_station'")
    time_counts = counts.filter("dimension IN ('month', 'hour')")
    ranked_user_types, _ = add_global_row_number(
        counts.filter("dimension = 'user_type'"), rank_order, "place"
    )
    ranked = union_all(
        [
            top_k_per_group(
                station_counts, ["dimension"], rank_order, TOP_STATIONS, "place"
            ),
            top_k_per_group(time_counts, ["dimension"], rank_order, 24, "place"),
            ranked_user_types,
        ]
    )
    dimension_totals = counts.groupBy("dimension").agg(
        F.sum("rides").alias("all_rides")
    )
    return ranked.join(F.broadcast(dimension_totals), "dimension").select(
        "dimension",
        "slice",
        "rides",
        percent("rides", "all_rides").alias("percent"),
        F.col("place").cast("int"),
    )


def approx_trip_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rides, stations and bikes per month and overall, shuffling only sketches.

    A theta sketch retains the smallest hashes, so its estimate depends only on the set of values.
    """
    columns = ["ride_id", "start_station_name", "end_station_name", "bike_id"]
    trips = read_table(spark, data_dir, "trips").withColumn(
        "month", month_start("start_time")
    )
    # Hash the values first because the sketch ignores empty strings.
    value_hash = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    monthly_sketches = (
        trips.unpivot("month", columns, "column_name", "value")
        .groupBy("month", "column_name")
        .agg(
            F.count("value").alias("non_null"),
            F.theta_sketch_agg(value_hash, _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_LOG_SIZE))
    return (
        monthly_sketches.withColumn(
            "period", F.expr("explode(array(left(string(month), 7), 'all'))")
        )
        .filter("period IS NOT NULL")
        .groupBy("period", "column_name")
        .agg(F.sum("non_null").alias("non_null"), estimate.alias("distinct_estimate"))
    )


def correlation_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric column correlations within the trip, college and weather datasets."""
    observations = read_table(spark, data_dir, "weather_observations")
    datasets = {
        "trips": read_table(spark, data_dir, "trips"),
        "colleges": clean_colleges(read_table(spark, data_dir, "colleges")),
        "weather": clean_weather(aggregate_daily_weather(observations)),
    }
    return union_all(
        compute_correlations(df, columns_of_type(df, DoubleType)).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name, df in datasets.items()
    )


def trip_seeded_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 50_000,
    share: float = 0.8,
    seed: int = SEED,
) -> DataFrame:
    """Draw two reproducible samples without replacement, by exact size and by exact fraction.

    Both take the first rows of the same seeded random ordering of the trips.
    """
    output_columns = ["row_no", "ride_id", "start_time", "user_type"]
    trips = read_table(spark, data_dir, "trips").select(*output_columns)
    shuffled, row_count = add_global_row_number(
        trips, random_order(["row_no"], seed), "draw_no"
    )
    return union_all(
        shuffled.filter(F.col("draw_no") <= sample_size).select(
            F.lit(name).alias("sample_name"), "draw_no", *output_columns
        )
        for name, sample_size in {
            "fixed": size,
            "fraction": fraction_to_row_count(row_count, share),
        }.items()
    )
