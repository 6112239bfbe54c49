"""Audits of the college dataset for concentration by city and enrolment size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.numeric import percent
from dockpulse.operators.ordering import add_global_row_number
from dockpulse.operators.profiling import profile_columns
from dockpulse.operators.quantiles import aggregate_with_medians, describe
from dockpulse.sources.tables import read_table

# Enrolment buckets as (exclusive lower bound, inclusive upper bound).
SIZE_CLASSES = {
    "zero": (-1, 0),
    "small": (0, 1_000),
    "medium": (1_000, 5_000),
    "large": (5_000, 10_000),
    "very_large": (10_000, 50_000),
}


def college_concentration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's share of colleges and students, and count zero or missing enrolments."""
    colleges = read_table(spark, data_dir, "colleges").selectExpr(
        "city", "numstudent", "if(numstudent > 0, numstudent, NULL) AS enrolled"
    )
    total_colleges, total_students, max_colleges_per_city = (
        colleges.groupBy("city")
        .agg(F.count("*").alias("colleges"), F.sum("numstudent").alias("students"))
        .selectExpr(
            "sum(colleges)", "greatest(sum(students), 0)", "coalesce(max(colleges), 0)"
        )
        .first()
    )
    aggregations = {
        "colleges": F.count("*"),
        "students": F.zeroifnull(F.sum("numstudent")),
        "zero_students": F.count_if(F.col("numstudent") == 0),
        "missing_students": F.count_if(F.col("numstudent").isNull()),
        "nonzero_mean": F.avg("enrolled"),
    }
    city_stats = aggregate_with_medians(
        colleges,
        ["city"],
        aggregations,
        {"nonzero_median": "enrolled"},
        max_colleges_per_city,
    )
    rank_order = [F.desc("students"), F.asc_nulls_last("city")]
    ranked_cities, _ = add_global_row_number(city_stats, rank_order, "student_place")

    college_pct = percent("colleges", F.lit(total_colleges))
    student_pct = percent("students", F.lit(total_students))
    concentration = (
        F.when(college_pct > 30, "dominant")
        .when(college_pct > 20, "high")
        .otherwise("normal")
    )
    return ranked_cities.select(
        "city",
        "colleges",
        college_pct.alias("college_pct"),
        concentration.alias("concentration"),
        "students",
        student_pct.alias("student_pct"),
        (F.zeroifnull(student_pct) > 40).alias("student_dominant"),
        "student_place",
        "zero_students",
        "missing_students",
        "nonzero_mean",
        "nonzero_median",
    )


def college_size_by_city(
    spark: SparkSession, data_dir: str, cities: int = 8
) -> DataFrame:
    """Count colleges per size class for the top cities by number of colleges."""
    class_counts = (
        _count_in_size_class(name).alias(f"size_{name}") for name in SIZE_CLASSES
    )
    return (
        read_table(spark, data_dir, "colleges")
        .filter("city IS NOT NULL")
        .groupBy("city")
        .agg(F.count("*").alias("colleges"), *class_counts)
        .orderBy(F.desc("colleges"), "city")
        .limit(cities)
    )


def college_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of all colleges in each size class."""
    class_counts = (
        F.struct(F.lit(name), _count_in_size_class(name)) for name in SIZE_CLASSES
    )
    return (
        read_table(spark, data_dir, "colleges")
        .agg(F.count("*").alias("listed"), F.array(*class_counts).alias("classes"))
        .select("listed", F.inline("classes").alias("size_class", "colleges"))
        .select(
            "size_class", "colleges", percent("colleges", "listed").alias("college_pct")
        )
    )


def college_enrolment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for current and historical enrolment, excluding zeros."""
    enrolment_df = read_table(spark, data_dir, "colleges").selectExpr(
        *(
            f"if({name} > 0, {name}, NULL) AS {name}"
            for name in ("numstudent", "numstudents13")
        )
    )
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    summary_df = describe(enrolment_df, enrolment_df.columns, quantiles)
    return summary_df.select(
        "column_name", "n", "mean", "std", "minimum", *quantiles, "maximum"
    )


def college_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and distinct values per college column to show what cleaning will impute."""
    return profile_columns(read_table(spark, data_dir, "colleges").drop("objectid"))


def _count_in_size_class(size_class: str) -> Column:
    lower_bound, upper_bound = SIZE_CLASSES[size_class]
    return F.count_if(
        (F.col("numstudent") > lower_bound) & (F.col("numstudent") <= upper_bound)
    )
