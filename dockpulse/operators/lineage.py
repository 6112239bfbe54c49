"""Reliable checkpoints for results that are reused or that drive control flow."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from dockpulse.sources.storage import get_checkpoint_dir, generate_unique_name


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating lineage and resetting size statistics.

    Use this instead of ``checkpoint`` for iterative joins. A checkpoint keeps Spark's size
    estimate, which every join multiplies. After a few iterations the estimate has millions of
    digits, and query planning takes longer than execution.
    """
    path = f"{get_checkpoint_dir(df.sparkSession)}/{generate_unique_name(name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an observation of numeric or string metrics, set by its first action."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return df.observe(observation, *metric_exprs), observation


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute aggregate metrics in the same pass."""
    df, observation = observe_metrics(df, **metrics)
    return checkpoint(df), observation.get
