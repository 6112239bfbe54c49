"""Bias audit of demand model errors across time, weather and demand level slices.

Scored input rows contain ``target_hour``, ``actual``, ``predicted`` and the logged flags.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.numeric import holds, population_std
from dockpulse.functions.scores import ErrorMetrics
from dockpulse.functions.significance import f_tail
from dockpulse.operators.columns import alias_columns
from dockpulse.operators.lineage import checkpoint
from dockpulse.operators.ordering import top_k_per_group
from dockpulse.operators.quantiles import collect_quantiles
from dockpulse.plans.predictions import scored_predictions
from dockpulse.sources.tables import LOGGED_FLAG_FEATURES, read_table
from dockpulse.sources.workspace import Workspace

# Listed in priority order: the first flag that is set determines a row's period or weather.
PERIODS = ("midday", "night", "evening_rush", "morning_rush")
WEATHER_CONDITIONS = ("heavy_rain", "rainy", "hot", "cold")
INTERACTIONS = (
    "weekend+rainy",
    "weekday+morning_rush",
    "weekday+evening_rush",
    "weekend+night",
    "cold+rainy",
)
MIN_INTERACTION_ROWS = 11

TEMPORAL_DIMENSIONS = ("hour", "day_of_week", "month", "year")

MITIGATION_RECOMMENDATIONS = {
    "temporal": "Give the worst hours, days or months features of their own, or more weight.",
    "weather": "Describe the weather in more detail and give rare conditions more weight.",
    "demand": "Weight busy hours more, or fit them separately from quiet ones.",
    "general": "Look into the worst slice and check that training covers it well enough.",
}

# MAE ratio and p-value thresholds for flagging a disparity.
ADVERSE_WEATHER_RATIO = 1.2
DAY_TYPE_RATIO = 1.15
SIGNIFICANCE_LEVEL = 0.05


def forecast_bias_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors by time, period of day, weather, day type, demand level and interaction."""
    slices = compute_slice_metrics(
        scored_predictions(read_table(spark, data_dir, "prediction_log"))
    )
    return slices.filter("dimension != 'overall'")


def forecast_bias_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag dimensions with error disparities, recommend mitigations and write a JSON report."""
    scored = scored_predictions(read_table(spark, data_dir, "prediction_log"))
    flags, _ = audit_bias(scored, Workspace(spark, out_dir), "bias")
    return flags


def worst_forecast_slices(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the ``count`` highest-MAE slices per dimension with the direction of their bias."""
    slices = forecast_bias_slices(spark, data_dir)
    order_by = [F.round("mae", 9).desc(), "slice"]
    return top_k_per_group(slices, ["dimension"], order_by, count, "place").selectExpr(
        "dimension",
        "place",
        "slice",
        "n",
        "mae",
        "bias",
        "if(bias > 0, 'over', 'under') AS direction",
    )


def forecast_disparity_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for error disparities in adverse weather, by day type and between periods of the day."""
    return run_disparity_tests(
        scored_predictions(read_table(spark, data_dir, "prediction_log"))
    )


def compute_slice_metrics(scored: DataFrame) -> DataFrame:
    """Compute error metrics for every slice, including 'overall', in a single aggregation."""
    scored = checkpoint(
        scored.select("target_hour", "actual", "predicted", *LOGGED_FLAG_FEATURES)
    )
    probabilities = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    quartiles = collect_quantiles(scored, ["actual"], probabilities)["actual"]
    quartile_cases = (
        F.when(F.col("actual") <= bound, name) for name, bound in quartiles.items()
    )
    slice_exprs = [
        ("overall", F.lit("all")),
        ("hour", F.hour("target_hour")),
        ("day_of_week", F.weekday("target_hour")),
        ("month", F.month("target_hour")),
        ("year", F.year("target_hour")),
        ("period", _first_matching_flag(PERIODS, "off_peak")),
        ("weather", _first_matching_flag(WEATHER_CONDITIONS, "mild")),
        ("day_type", _first_matching_flag(["weekend"], "weekday")),
        ("demand", F.coalesce(*quartile_cases, F.lit("q4"))),
        *(
            ("interaction", F.when(_interaction_condition(name), name))
            for name in INTERACTIONS
        ),
    ]
    stack_args = (
        arg
        for name, value in slice_exprs
        for arg in (F.lit(name), value.cast("string"))
    )
    errors = ErrorMetrics()
    metric_exprs = {
        "n": F.count("*"),
        "mae": errors.mae(),
        "rmse": errors.rmse(),
        "r2": errors.finite_r2(),
        "mape": errors.mape(),
        "mean_actual": F.avg("actual"),
        "mean_predicted": F.avg("predicted"),
        "bias": errors.bias(),
        "std_residual": F.stddev_pop(errors.error),
    }
    return (
        scored.select(
            "*",
            F.stack(F.lit(len(slice_exprs)), *stack_args).alias("dimension", "slice"),
        )
        .filter("slice IS NOT NULL")
        .groupBy("dimension", "slice")
        .agg(*alias_columns(metric_exprs))
        .filter(f"dimension != 'interaction' OR n >= {MIN_INTERACTION_ROWS}")
    )


def flag_biased_dimensions(slices: DataFrame) -> DataFrame:
    """Flag dimensions whose slice MAEs have a high coefficient of variation.

    Temporal dimensions use higher thresholds because demand itself varies over time.
    """
    mean_mae = F.avg("mae")
    cv_expr = F.when(mean_mae == 0, 0.0).otherwise(
        F.try_divide(F.stddev_samp("mae"), mean_mae)
    )
    dimension_stats = (
        slices.filter("dimension != 'overall'")
        .groupBy("dimension")
        .agg(
            F.count("*").alias("slices"),
            F.expr("min_by(slice, struct(-mae, slice)) AS worst_slice"),
            F.expr("max(mae) - min(mae) AS mae_range"),
            cv_expr.alias("mae_cv"),
        )
    )
    dimension = F.col("dimension")
    mae_cv = F.zeroifnull("mae_cv")

    def when_temporal(value: object, default: object) -> Column:
        return F.when(dimension.isin(*TEMPORAL_DIMENSIONS), value).otherwise(default)

    flagged = mae_cv > when_temporal(0.3, 0.2)
    advice_key = F.when(
        dimension.isin(*MITIGATION_RECOMMENDATIONS), dimension
    ).otherwise("general")
    findings = {
        "issue": when_temporal("High Variability", "Performance Disparity"),
        "severity": F.when(mae_cv >= when_temporal(0.5, 0.4), "High").otherwise(
            "Medium"
        ),
        "advice": when_temporal("temporal", advice_key),
    }
    return dimension_stats.withColumns(
        {
            "flagged": flagged,
            **{name: F.when(flagged, expr) for name, expr in findings.items()},
        }
    )


def audit_bias(
    scored: DataFrame, workspace: Workspace, report_name: str
) -> tuple[DataFrame, int]:
    """Write a bias report and return the per-dimension flags and the flagged dimension count."""
    slices = checkpoint(compute_slice_metrics(scored))
    flags = checkpoint(flag_biased_dimensions(slices))
    overall = slices.filter("dimension = 'overall'").drop("dimension", "slice").first()
    findings = sorted(flags.filter("flagged").collect())
    workspace.report(
        report_name,
        {
            "overall": overall and overall.asDict(),
            "findings": [finding.asDict() for finding in findings],
            "advice": {
                finding.advice: MITIGATION_RECOMMENDATIONS[finding.advice]
                for finding in findings
            },
        },
    )
    return flags, len(findings)


def run_disparity_tests(scored: DataFrame) -> DataFrame:
    """Run two MAE ratio tests and a one-way ANOVA from a single aggregation by period."""
    errors = ErrorMetrics()
    cohorts = {
        "adverse": _first_matching_flag(WEATHER_CONDITIONS, "mild").isin(
            "heavy_rain", "cold"
        ),
        "weekend": holds("is_weekend"),
    }
    cohorts |= {"fair": ~cohorts["adverse"], "weekday": ~cohorts["weekend"]}
    period_stats = scored.groupBy(_first_matching_flag(PERIODS, "off_peak")).agg(
        F.count("*").alias("n"),
        errors.bias().alias("mean"),
        population_std(errors.error).alias("spread"),
        *(
            F.sum(F.when(cond, errors.absolute)).alias(name)
            for name, cond in cohorts.items()
        ),
        *(F.count_if(cond).alias(f"{name}_rows") for name, cond in cohorts.items()),
    )
    summary = period_stats.agg(
        *(
            F.expr(f"try_divide(sum({name}), sum({name}_rows)) AS {name}")
            for name in cohorts
        ),
        F.expr("count(*) - 1 AS between_freedom"),
        F.expr("sum(n) - count(*) AS within_freedom"),
        F.expr("sum(n * spread * spread) AS within"),
        F.expr(
            """aggregate(collect_list(struct(n, mean)), 0D, (squares, period) ->
                 squares + period.n * pow(period.mean - sum(n * mean) / sum(n), 2)) AS between"""
        ),
    )
    tests = summary.selectExpr(
        "*",
        f"""stack(3,
            'adverse_weather', try_divide(adverse, fair), {ADVERSE_WEATHER_RATIO}D,
            'weekday_weekend', if(weekend > weekday, try_divide(weekend, weekday),
                                  try_divide(weekday, weekend)), {DAY_TYPE_RATIO}D,
            'period_anova', try_divide(`between` * within_freedom, `within` * between_freedom), NULL
        ) AS (test_name, statistic, ratio_limit)""",
    )
    tail_probability = f_tail(
        F.col("statistic"), F.col("between_freedom"), F.col("within_freedom")
    )
    p_value = F.when(F.col("ratio_limit").isNull(), F.round(tail_probability, 6))
    return tests.withColumn("p_value", p_value).selectExpr(
        "test_name",
        "statistic",
        "p_value",
        f"coalesce(statistic > ratio_limit, p_value < {SIGNIFICANCE_LEVEL}, false) AS flagged",
    )


def _first_matching_flag(names: Sequence[str], default: str) -> Column:
    return F.coalesce(
        *(F.when(holds(f"is_{name}"), name) for name in names), F.lit(default)
    )


def _interaction_condition(interaction: str) -> Column:
    first, second = (
        ~holds("is_weekend") if name == "weekday" else holds(f"is_{name}")
        for name in interaction.split("+")
    )
    return first & second
