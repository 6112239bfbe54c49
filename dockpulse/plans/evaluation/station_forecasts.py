"""Evaluation of external station forecasts against actual pickups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.scores import ErrorMetrics
from dockpulse.functions.times import hour_start, moment
from dockpulse.operators.duplicates import deduplicate
from dockpulse.operators.ordering import add_global_row_number
from dockpulse.operators.quantiles import collect_quantiles
from dockpulse.plans.rides import rides
from dockpulse.sources.tables import read_table


def station_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by descending pickup forecast MAE, using the latest forecast for each hour."""
    key_cols = ["station_id", "forecast_time"]
    forecasts = read_table(spark, data_dir, "station_forecasts")
    forecasts = forecasts.filter("predicted_pickups IS NOT NULL")
    latest_forecasts = deduplicate(forecasts, key_cols, ["issued_at"], "last")

    # Trips outside the forecast period still affect deduplication, so only null their station ID.
    bound_exprs = (agg_fn("forecast_time").cast("string") for agg_fn in (F.min, F.max))
    forecast_period = forecasts.agg(*bound_exprs).first()
    pickup_hour = hour_start("start_time")
    station = F.when(
        pickup_hour.between(*map(moment, forecast_period)), F.col("start_station_id")
    )
    pickups = rides(
        read_table(spark, data_dir, "trips"),
        station.alias("station_id"),
        pickup_hour.alias("forecast_time"),
    )
    actuals = pickups.groupBy(*key_cols).agg(F.count("*").alias("actual"))

    errors = ErrorMetrics(predicted="predicted_pickups")
    scores = (
        latest_forecasts.join(actuals, key_cols, "left")
        .fillna(0, "actual")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n"),
            errors.mae().alias("mae"),
            F.stddev_samp(errors.absolute).alias("std_abs_error"),
            errors.bias().alias("bias"),
            errors.finite_r2(single_row=0.0).alias("r2"),
        )
    )
    ranked, _ = add_global_row_number(
        scores, [F.round("mae", 9).desc(), "station_id"], "worst_place"
    )
    medians = collect_quantiles(ranked, ["mae", "r2"], {"median": 0.5})
    return ranked.withColumns(
        {
            f"median_{name}": F.lit(stats["median"]).cast("double")
            for name, stats in medians.items()
        }
    )
