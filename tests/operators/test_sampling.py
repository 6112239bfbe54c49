import pytest
from pyspark.sql import functions as F

from dockpulse.operators.sampling import (
    assign_expanding_window_folds,
    assign_random_folds,
    normal,
    fraction_to_row_count,
    ordered_train_test_split,
    uniform,
)
from tests.helpers import collect_tuples


def test_fraction_to_row_count_avoids_floating_point_error():
    assert [
        fraction_to_row_count(100, 0.29),
        fraction_to_row_count(4, 0.8),
        fraction_to_row_count(0, 0.8),
    ] == [29, 3, 0]


def test_uniform_and_normal_samples_have_expected_moments(spark):
    samples_df = spark.range(50_000).select(
        uniform(["id"]).alias("u"), normal(["id"]).alias("z")
    )
    moments_df = samples_df.agg(
        F.avg("u"), F.var_pop("u"), F.avg("z"), F.var_pop("z"), F.corr("u", "z")
    )
    assert list(moments_df.first()) == pytest.approx([0.5, 1 / 12, 0, 1, 0], abs=0.02)


def test_random_folds_are_balanced_and_deterministic_per_seed(spark):
    assignments = collect_tuples(assign_random_folds(spark.range(23), ["id"], 5))
    assert sorted(fold for _, fold in assignments) == sorted(
        [1, 2, 3, 4, 5] * 4 + [1, 2, 3]
    )
    assert (
        collect_tuples(assign_random_folds(spark.range(22, -1, -1, 3), ["id"], 5))
        == assignments
    )
    assert (
        collect_tuples(assign_random_folds(spark.range(23), ["id"], 5, seed=1))
        != assignments
    )


def test_ordered_splits(spark):
    split_df = ordered_train_test_split(spark.range(9), ["id"], 0.8)
    assert [is_train for _, is_train in collect_tuples(split_df)] == [True] * 7 + [
        False
    ] * 2
    folds_df = assign_expanding_window_folds(spark.range(8), ["id"], 2)
    assert collect_tuples(folds_df) == [(4, 1, 4), (5, 1, 4), (6, 2, 6), (7, 2, 6)]
    assert assign_expanding_window_folds(spark.range(2), ["id"], 2).isEmpty()
