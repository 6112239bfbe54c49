"""Quantile binning of double arrays into one byte per feature for tree models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Number of rows sampled to compute bin edges, as in Spark ML's tree models.
_BIN_SAMPLE_ROWS = 10_000


def compute_bin_edges(
    df: DataFrame, num_rows: int, max_bins: int, seed: int
) -> list[list[float]]:
    """Compute the edges of up to ``max_bins`` bins per feature in ``_inputs`` from a row sample."""
    sample = (
        df.select("_inputs")
        .sample(min(1.0, _BIN_SAMPLE_ROWS / num_rows), seed)
        .toArrow()
    )
    return [
        _quantile_edges(values, max_bins)
        for values in _to_feature_matrix(sample["_inputs"])
    ]


def assign_bins(
    features: pa.Array | pa.ChunkedArray, bin_edges: list[list[float]]
) -> np.ndarray:
    """Return the bin index of each value as an array of shape (features, rows)."""
    return np.array(
        [*map(np.searchsorted, bin_edges, _to_feature_matrix(features))], "u1"
    )


def _quantile_edges(values: np.ndarray, max_bins: int) -> list[float]:
    """Return edges for roughly equal-frequency bins, each midway between two distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    steps = np.arange(max_bins - 1)
    if len(distinct) <= max_bins:
        return midpoints.tolist()
    edge_indices = np.searchsorted(
        counts.cumsum(), (steps + 1) * len(values) / max_bins
    )
    # When a frequent value spans several quantiles, shift the duplicate edges to the next values.
    edge_indices = np.maximum.accumulate(edge_indices - steps) + steps
    return midpoints[np.unique(np.minimum(edge_indices, len(midpoints) - 1))].tolist()


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(len(features), -1).T
