"""Detect drift in feature distributions between a baseline and later periods.

Rows have a ``period`` column that is null for the baseline. All features and periods are tested
together, using value counts rather than raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.significance import chi_square_tail, kolmogorov_tail
from dockpulse.operators.columns import unpivot_numeric
from dockpulse.operators.ordering import add_running_totals

# Added to every proportion to avoid log(0) for an empty bin or category.
SMOOTHING = 1e-10
PSI_BINS = 10

_TEST_KEY = ["period", "feature"]


def paired_counts(
    df: DataFrame, features: Sequence[str], periods: Sequence
) -> DataFrame:
    """Count ``baseline`` and ``current`` occurrences per period, feature and value.

    Nulls are kept with a count of 0, so that an all-null feature still appears in the output.
    """
    counts_df = (
        unpivot_numeric(df, features, keep=["period"], label="feature")
        .groupBy(*_TEST_KEY, "value")
        .agg(F.count("value").alias("n"))
    )
    all_periods = F.lit(list(periods)).cast(f"array<{dict(df.dtypes)['period']}>")
    in_baseline = F.col("period").isNull()
    comparison_periods = F.when(in_baseline, all_periods).otherwise(F.array("period"))
    return (
        counts_df.withColumns(
            {"in_baseline": in_baseline, "period": F.explode(comparison_periods)}
        )
        .groupBy(*_TEST_KEY, "value")
        .agg(
            F.expr("sum(if(in_baseline, n, 0)) AS baseline"),
            F.expr("sum(if(in_baseline, 0, n)) AS current"),
        )
    )


def counts_by_baseline(
    df: DataFrame, features: Sequence[str], baselines: Sequence
) -> DataFrame:
    """Like ``paired_counts``, but each ``period`` is a baseline and null marks the current rows."""
    counts_df = paired_counts(df, features, baselines)
    return counts_df.selectExpr(
        *_TEST_KEY, "value", "current AS baseline", "baseline AS current"
    )


def kolmogorov_smirnov(counts_df: DataFrame) -> DataFrame:
    """Compute the exact two-sample KS statistic and asymptotic p-value from ``paired_counts``."""
    cumulative_df = add_running_totals(
        counts_df,
        _TEST_KEY,
        ["value"],
        {f"{sample}_below": F.col(sample) for sample in ("baseline", "current")},
    )
    sample_sizes_df = cumulative_df.groupBy(*_TEST_KEY).agg(
        F.sum("baseline").alias("n_baseline"), F.sum("current").alias("n_current")
    )
    cdf_diff_expr = "abs(try_divide(baseline_below, n_baseline) - try_divide(current_below, n_current))"
    scale_expr = (
        "sqrt(try_divide(double(n_baseline) * n_current, n_baseline + n_current))"
    )
    return (
        cumulative_df.join(F.broadcast(sample_sizes_df), _TEST_KEY)
        .groupBy(*_TEST_KEY, "n_baseline", "n_current")
        .agg(F.expr(f"max({cdf_diff_expr}) AS statistic"))
        .withColumn(
            "p_value", F.round(kolmogorov_tail(F.expr(f"statistic * {scale_expr}")), 6)
        )
    )


def category_tests(counts_df: DataFrame) -> DataFrame:
    """Compute chi-square, its p-value and the Jensen-Shannon distance from ``paired_counts``.

    Intended for low-cardinality features. A category unseen in the baseline sets the p-value to 0.
    """
    test_window = Window.partitionBy(*_TEST_KEY)
    proportions_df = counts_df.withColumns(
        {
            "n_baseline": F.sum("baseline").over(test_window),
            "n_current": F.sum("current").over(test_window),
            "categories": F.count("value").over(test_window),
        }
    ).selectExpr(
        "*",
        "try_divide(baseline, n_baseline) * n_current AS expected",
        f"(try_divide(baseline, n_baseline) + {SMOOTHING}) / (1 + categories * {SMOOTHING}) AS p",
        f"(try_divide(current, n_current) + {SMOOTHING}) / (1 + categories * {SMOOTHING}) AS q",
    )
    stats_df = proportions_df.groupBy(
        *_TEST_KEY, "n_baseline", "n_current", "categories"
    ).agg(
        F.expr("sum(try_divide(pow(current - expected, 2), expected)) AS deviation"),
        F.expr("bool_or(baseline = 0 AND current > 0) AS unseen"),
        F.expr(
            "sum(p * ln(2 * p / (p + q)) + q * ln(2 * q / (p + q))) / 2 AS divergence"
        ),
    )
    is_testable = F.expr("n_baseline > 0 AND n_current > 0")
    has_unseen = F.col("unseen")
    tail_prob = chi_square_tail(F.col("deviation"), F.col("categories") - 1)
    p_value = (
        F.when(has_unseen, 0.0)
        .when(F.col("categories") == 1, 1.0)
        .otherwise(F.round(tail_prob, 6))
    )
    return stats_df.select(
        *_TEST_KEY,
        "n_baseline",
        "n_current",
        F.when(is_testable & ~has_unseen, F.col("deviation")).alias("chi_square"),
        F.when(is_testable, p_value).alias("p_value"),
        F.when(is_testable, F.expr("sqrt(greatest(divergence, 0))")).alias(
            "js_distance"
        ),
    )


def population_stability(
    df: DataFrame, features: Sequence[str], baseline_df: DataFrame
) -> DataFrame:
    """Compute the population stability index (PSI) and mean shift per feature and period.

    Equal-width bins span the feature's range in ``baseline_df``; out-of-range values get no bin.
    Only the minimum and maximum of ``baseline_df`` are used, so it may contain duplicate rows.
    """
    feature_ranges_df = (
        unpivot_numeric(baseline_df, features, label="feature")
        .groupBy("feature")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    bin_expr = f"""CASE WHEN value = high THEN {PSI_BINS - 1}
                        WHEN value >= low AND value < high
                        THEN least(floor({PSI_BINS} * (value - low) / (high - low)), {PSI_BINS - 1})
                   END AS bin"""
    proportion_exprs = ", ".join(
        f"try_divide(count_if(bin = {index}), count(value)) + {SMOOTHING}"
        for index in range(PSI_BINS)
    )
    histograms_df = (
        unpivot_numeric(df, features, keep=["period"], label="feature")
        .join(F.broadcast(feature_ranges_df), "feature", "left")
        .selectExpr("*", bin_expr)
        .groupBy(*_TEST_KEY)
        .agg(F.count("value"), F.avg("value"), F.expr(f"array({proportion_exprs})"))
        .toDF(*_TEST_KEY, "n", "mean", "raw")
        .selectExpr(
            *_TEST_KEY,
            """struct(n, mean,
                      transform(raw, share -> share / aggregate(raw, 0D, (a, b) -> a + b)) AS shares
               ) AS now""",
        )
    )
    baseline_stats = F.first(
        F.when(F.col("period").isNull(), F.col("now")), ignorenulls=True
    )
    return (
        histograms_df.withColumn(
            "before", baseline_stats.over(Window.partitionBy("feature"))
        )
        .filter("period IS NOT NULL")
        .selectExpr(
            *_TEST_KEY,
            "coalesce(before.n, 0) AS n_baseline",
            "now.n AS n_current",
            """aggregate(zip_with(before.shares, now.shares, (p, q) -> (q - p) * ln(q / p)),
                         0D, (a, b) -> a + b) AS psi""",
            """if(before.mean = 0, 0, 100 * abs(now.mean - before.mean) / abs(before.mean))
               AS mean_shift_pct""",
        )
    )
