"""Feature attribution for the demand model: permutation importance and Shapley values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.numeric import snap_to_zero
from dockpulse.operators.ordering import add_global_row_number
from dockpulse.operators.sampling import SEED, random_order
from dockpulse.operators.trees import GBTConfig, RandomForestConfig, build_feature_array
from dockpulse.plans.models.served import SERVED_MODEL
from dockpulse.plans.models.study import (
    EvaluationContext,
    build_evaluation_context_from_log,
    load_training_rows,
)
from dockpulse.session import get_shuffle_partitions
from dockpulse.settings import DateSplits
from dockpulse.sources.tables import create_literal_df
from dockpulse.sources.workspace import Workspace


def model_feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splits: DateSplits = DateSplits(),
    seed: int = SEED,
    model: GBTConfig | RandomForestConfig = SERVED_MODEL,
) -> DataFrame:
    """Rank features by permutation importance (drop in R2), alongside gain-based importance."""
    context = build_evaluation_context_from_log(
        model, data_dir, Workspace(spark, out_dir), splits
    )
    return compute_permutation_importance(context, seed=seed)


def model_shapley_attributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splits: DateSplits = DateSplits(),
    seed: int = SEED,
    model: GBTConfig | RandomForestConfig = SERVED_MODEL,
) -> DataFrame:
    """Rank features by their mean absolute Shapley contribution across all test predictions.

    Per-prediction contributions are saved as a table.
    """
    workspace = Workspace(spark, out_dir)
    context = build_evaluation_context_from_log(model, data_dir, workspace, splits)
    contributions = workspace.publish(
        "shapley_contributions",
        shapley_contributions(
            context, load_training_rows(spark, data_dir, splits), seed=seed
        ),
    )
    feature_stats = contributions.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("size"), F.avg("contribution").alias("mean")
    )
    ranked = sorted(feature_stats.collect(), key=lambda row: (-row.size, row.feature))
    total = sum(row.size for row in ranked) or 1.0
    return create_literal_df(
        spark,
        [
            (row.feature, context.size, row.size, row.mean, row.size / total, rank)
            for rank, row in enumerate(ranked, 1)
        ],
        """feature STRING, test_rows BIGINT, mean_abs_contribution DOUBLE, mean_contribution DOUBLE,
        share DOUBLE, place INT""",
    )


def compute_permutation_importance(
    context: EvaluationContext, num_repeats: int = 10, seed: int = SEED
) -> DataFrame:
    """Compute the drop in R2 when each feature in turn is permuted across the test rows.

    Each permutation is implemented as a join: the n-th row takes its value from the n-th row of a
    seeded random ordering. Rows whose value is unchanged add no error and are not rescored.
    """
    features = context.model.features
    spark = context.rows.sparkSession
    indexed_df, _ = add_global_row_number(
        context.rows.drop(*features), ["prediction_id"], "seat"
    )
    replicated_df = context.rows.selectExpr(
        "prediction_id",
        f"explode(sequence(1, {num_repeats})) AS shuffle",
        "inputs AS other",
    )
    sort_keys = ["shuffle", *random_order(["prediction_id", "shuffle"], seed)]
    permuted_df, _ = add_global_row_number(replicated_df, sort_keys, "seat")
    permuted_df = permuted_df.selectExpr(
        "shuffle", f"seat - (shuffle - 1) * {context.size}L AS seat", "other"
    )

    variants = (
        indexed_df.join(permuted_df, "seat")
        # Spark would optimise away a repartition on the join key alone and score all variants in
        # one or two tasks.
        .repartition(get_shuffle_partitions(spark), "seat", "shuffle").select(
            "*", F.posexplode(F.lit(list(features))).alias("changed", "feature")
        )
        # Always keep the first row so that a permutation that changes nothing is still counted.
        .filter("other[changed] != inputs[changed] OR seat = 1")
    )
    permuted_inputs = F.expr(
        "transform(inputs, (own, i) -> if(i = changed, other[i], own))"
    )
    mse_increase = (
        F.expr("sum(pow(predicted - actual, 2) - pow(baseline - actual, 2))")
        / context.size
    )
    feature_stats = (
        context.model.predict_from(variants, permuted_inputs)
        .groupBy("feature", "shuffle")
        .agg(F.try_divide(mse_increase, F.lit(context.actual_variance)).alias("drop"))
        .groupBy("feature")
        .agg(F.avg("drop").alias("mean"), F.stddev_pop("drop").alias("std"))
    )
    ranked = sorted(
        feature_stats.collect(), key=lambda row: (-(row.mean or 0), row.feature)
    )
    tree_importances = context.model.importances()
    return create_literal_df(
        spark,
        [
            (
                row.feature,
                context.size,
                context.baseline_r2,
                tree_importances[row.feature],
                row.mean,
                row.std,
                rank,
            )
            for rank, row in enumerate(ranked, 1)
        ],
        """feature STRING, test_rows BIGINT, baseline_r2 DOUBLE, tree_importance DOUBLE,
        permutation_mean DOUBLE, permutation_std DOUBLE, place INT""",
    )


def shapley_contributions(
    context: EvaluationContext,
    background: DataFrame,
    num_permutations: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each feature's Shapley ``contribution`` to each test prediction.

    Each sampled permutation starts from a random background row and replaces its feature values
    with the test row's one at a time, attributing each change in prediction to the replaced feature
    (Strumbelj and Kononenko, 2014). Every permutation is also evaluated in reverse (antithetic
    sampling), which cancels most of the sampling error. A row's contributions sum to its prediction
    minus the mean prediction of its sampled background rows. Features with the same value in both
    rows cause no change and are skipped.
    """
    features = context.model.features
    num_features = len(context.model.features)
    reference_df = background.select(
        "prediction_id", build_feature_array(features).alias("other")
    )
    reference_df, reference_count = add_global_row_number(
        reference_df, ["prediction_id"], "start"
    )
    sort_keys_expr = f"transform(sequence(0, {num_features - 1}), i -> struct(xxhash64(draw, i), i AS input))"
    coalitions = (
        context.rows.selectExpr(
            "*", f"explode(sequence(1, {num_permutations})) AS walk"
        )
        .selectExpr("*", f"xxhash64({seed}, prediction_id, walk) AS draw")
        .selectExpr("*", f"pmod(draw, {max(reference_count, 1)}) + 1 AS start")
        .join(reference_df.drop("prediction_id"), "start")
        .repartition(get_shuffle_partitions(background.sparkSession), "prediction_id")
        .selectExpr(
            "*",
            f"filter(array_sort({sort_keys_expr}).input, i -> inputs[i] != other[i]) forwards",
        )
        .selectExpr("*", "explode(array(forwards, reverse(forwards))) AS route")
        .selectExpr(
            "*", "transform(inputs, (own, i) -> array_position(route, i)) AS turn"
        )
        .selectExpr("*", "explode(sequence(0, size(route))) AS switched")
    )
    coalition_inputs = F.expr(
        "transform(inputs, (own, i) -> if(turn[i] <= switched, own, other[i]))"
    )
    # Add each coalition's prediction to the feature just replaced and subtract it from the next.
    marginal_terms_expr = """stack(2, get(route, switched - 1), predicted, get(route, switched), -predicted)
                AS (input, credit)"""
    zero_contributions = context.rows.selectExpr(
        "prediction_id", f"explode(sequence(0, {num_features - 1}))", "0D"
    )
    return (
        context.model.predict_from(coalitions, coalition_inputs)
        .selectExpr("prediction_id", marginal_terms_expr)
        .filter("input IS NOT NULL")
        .union(zero_contributions)
        .groupBy("prediction_id", "input")
        .agg(
            snap_to_zero(F.sum("credit") / (2 * num_permutations)).alias("contribution")
        )
        .select(
            "prediction_id",
            F.get(F.lit(list(features)), "input").alias("feature"),
            "contribution",
        )
    )
