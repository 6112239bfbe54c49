"""Deterministic random sampling and ordered splits.

Random values come from hashing a row's key with a seed. Unlike ``rand`` and ``sample``, this gives
a row the same value regardless of file layout or task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.operators.ordering import Order, add_global_row_number

SEED = 42


def random_order(key: Sequence[str], seed: int = SEED) -> Order:
    """Return a pseudorandom sort order, which has no ties as long as ``key`` is unique."""
    return [F.xxhash64(F.lit(seed), *key), *key]


def uniform(key: Sequence[Column | str], seed: int = SEED) -> Column:
    """Return a uniform sample from the open interval (0, 1), determined by the key and seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 12) + 0.5) / 2.0**52


def normal(key: Sequence[Column | str], seed: int = SEED) -> Column:
    """Return a standard normal sample (Box-Muller), determined by the key and seed."""
    bits = F.xxhash64(F.lit(seed), *key)
    uniform_sample = (F.shiftrightunsigned(bits, 32) + 0.5) * 2.0**-32
    angle = bits.bitwiseAND(2**32 - 1) * (2 * math.pi * 2.0**-32)
    return F.sqrt(-2.0 * F.log(uniform_sample)) * F.cos(angle)


def fraction_to_row_count(row_count: int, share: float) -> int:
    """Return ``row_count * share`` rounded down, without floating-point error."""
    return math.floor(row_count * Fraction(str(share)))


def ordered_train_test_split(
    df: DataFrame, order: Order, train_share: float
) -> DataFrame:
    """Mark the first ``train_share`` of the rows, rounded down, with ``is_train``."""
    numbered, row_count = add_global_row_number(df, order, "_position")
    is_train = F.col("_position") <= fraction_to_row_count(row_count, train_share)
    return numbered.withColumn("is_train", is_train).drop("_position")


def assign_random_folds(
    df: DataFrame, key: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Assign each row a random ``fold`` from 1 to ``num_folds``; sizes differ by at most one."""
    numbered, _ = add_global_row_number(df, random_order(key, seed), "fold")
    return numbered.withColumn("fold", F.expr(f"int((fold - 1) % {num_folds}) + 1"))


def assign_expanding_window_folds(
    df: DataFrame, order: Order, num_folds: int
) -> DataFrame:
    """Return the test rows for expanding-window validation, with ``fold`` and ``train_rows``.

    The rows are split into ``num_folds`` + 1 equal blocks. The first block also includes the
    remainder and is used only for training.
    """
    numbered, row_count = add_global_row_number(df, order, "_position")
    fold_size = row_count // (num_folds + 1)
    initial_train_size = row_count - num_folds * fold_size
    return (
        numbered.filter(F.col("_position") > initial_train_size)
        .withColumn(
            "fold",
            F.expr(
                f"int((_position - {initial_train_size} - 1) div {max(fold_size, 1)}) + 1"
            ),
        )
        .withColumn(
            "train_rows", F.expr(f"{initial_train_size}L + (fold - 1) * {fold_size}L")
        )
        .drop("_position")
    )
