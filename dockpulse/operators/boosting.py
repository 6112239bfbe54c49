"""Gradient boosting with one aggregation over the rows per round.

Spark ML runs a job for every level of every tree, so job scheduling dominates a long fit.
Here the trees are *staggered* (pipelined): each aggregation starts a tree, adds a level to those in
progress and completes the oldest. A tree's final splits and all its leaf values use the residuals
of all earlier trees; its upper splits are chosen while the preceding few trees are still growing.

The rows stay in cached blocks on the executors, and only histograms by leaf and bin are collected.
The histogram sums are exact, so the model does not depend on the number of partitions.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.binning import assign_bins
from dockpulse.operators.workers import pre_pickle

BINS = 64

# Each task's histograms double in size with every tree level.
MAX_DEPTH = 10

# Rows per task: below the minimum, startup overhead dominates; above the maximum, caching is hard.
_MIN_ROWS = 75_000
_MOST_ROWS = 1_000_000
_BATCHES_PER_BLOCK = 5

# Bundling saves passes over the rows but adds histogram cells, each as costly as this many rows.
_ROWS_PER_CELL = 5

# Candidate limits on a bundle's cardinality; larger bundles would overflow the cache.
_BUNDLE_LIMITS = (1, 16, 64, 256, 512)

# Maximum number of task results merged by one reducer.
_FAN_IN = 32

# How often the cached residuals are updated, and how often a checkpoint truncates their lineage.
_ROUNDS_PER_UPDATE = 8
_ROUNDS_PER_CHECKPOINT = 128

# A row goes to node ``left`` if its feature's bin is at most ``bin``, otherwise to ``left + 1``.
# Leaves have ``left == 0``.
_NODE_DTYPE = np.dtype(
    [
        ("input", "<i4"),
        ("bin", "u1"),
        ("left", "<i2"),
        ("gain", "<f4"),
        ("value", "<f8"),
    ]
)

# Sentinel ``bin`` for a closed leaf, which has too few rows to split. All other leaves are open.
_CLOSED_LEAF = 255

Block = dict[str, np.ndarray]

# Columns that share a joint histogram, as a mapping from column index to cardinality.
Bundle = dict[int, int]

# The trees of one boosting round: one for each of the models that are fitted together.
Round = list[np.ndarray]


class BoostingParams(NamedTuple):
    """Boosting hyperparameters; ``choices`` is the number of features sampled for each split."""

    max_trees: int
    max_depth: int
    min_leaf: int
    rate: float
    row_share: float
    choices: int
    seed: int


class StaggeredTrees(NamedTuple):
    """A boosted tree ensemble whose prediction is the sum of its trees' leaf values."""

    borders: list[list[float]]
    trees: list[np.ndarray]

    @property
    def nodes(self) -> int:
        """The total number of nodes across all trees."""
        return sum(map(len, self.trees))

    @property
    def importances(self) -> list[float]:
        """Feature importances, as each feature's fraction of the total split gain."""
        nodes = np.concatenate(self.trees)
        gains = np.bincount(nodes["input"], nodes["gain"], len(self.borders))
        return (gains / (gains.sum() or 1)).tolist()

    def predict(self, rows: DataFrame, features: Column, output_col: str) -> DataFrame:
        """Add a prediction column computed from ``features``, an array of doubles."""
        borders, trees = self

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in batched(batches, _BATCHES_PER_BLOCK):
                yield pa.array(
                    _predict(trees, assign_bins(pa.chunked_array(block), borders))
                )

        return rows.withColumn(output_col, score(features))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        model = {
            "borders": self.borders,
            "trees": [tree.tobytes() for tree in self.trees],
        }
        schema = "borders ARRAY<ARRAY<DOUBLE>>, trees ARRAY<BINARY>"
        spark.createDataFrame([model], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StaggeredTrees":
        """Load a model written by ``save``."""
        borders, trees = spark.read.parquet(path).first()
        return cls(borders, [np.frombuffer(tree, _NODE_DTYPE) for tree in trees])


def fit_boosted_trees(
    rows: DataFrame,
    borders: list[list[float]],
    settings: BoostingParams,
    stops: Callable[[list[float]], object],
    refit: bool = False,
    at_once: int = 1,
) -> tuple[StaggeredTrees, list[float], list[float]]:
    """Fit boosted trees on ``_inputs``, ``_label`` and ``_weight``, excluding ``_held_out`` rows.

    Returns the model and the training and validation MSE of each round. Training stops early when
    ``stops`` is truthy for the validation errors. Without held-out rows both errors are the same.
    With ``refit``, the same jobs also fit a second model on all rows, which is returned instead.
    ``at_once`` is the number of concurrent fits sharing the cores.
    """
    train_stats = _compute_training_stats(rows)
    bin_counts = [len(edges) + 1 for edges in borders]
    sc = rows.sparkSession.sparkContext
    seed = settings.seed % 2**64
    cores = math.ceil(sc.defaultParallelism / at_once)
    num_partitions = max(
        2,
        min(train_stats["rows"] // _MIN_ROWS, cores),
        train_stats["rows"] // _MOST_ROWS,
    )
    train_stats["rows_per_task"] = train_stats["rows"] / num_partitions
    compute_stats = pre_pickle(
        partial(
            _compute_round_stats,
            sizes=bin_counts,
            measured=train_stats,
            share=settings.row_share,
        )
    )
    cached_rdds = [
        _build_blocks(rows, borders, 1 + refit, num_partitions).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
    ]
    completed = []
    growing = {}
    num_applied = 0
    train_errors = []
    val_errors = []
    try:
        for job in count(1):
            # The first tree has no shrinkage, so it must complete before the second one starts.
            if (completed or not growing) and len(completed) + len(
                growing
            ) < settings.max_trees:
                growing[job] = [np.zeros(1, _NODE_DTYPE)] * (1 + refit)
            stats_rdd = cached_rdds[-1].mapPartitions(
                partial(
                    compute_stats,
                    pending=completed[num_applied:],
                    growing=growing,
                    seed=seed,
                )
            )
            squared_errors, leaf_totals, *histogram_parts = stats_rdd.treeReduce(
                _merge_stats, math.ceil(math.log(num_partitions, _FAN_IN))
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if len(val_errors) < len(completed):
                train_sse, val_sse = squared_errors.sum(1).tolist()
                train_errors.append(train_sse / train_stats["fitted"])
                val_weight = train_stats["held_out"]
                val_errors.append(
                    val_sse / val_weight if val_weight else train_errors[-1]
                )
                if len(completed) == settings.max_trees or stops(val_errors):
                    return (
                        StaggeredTrees(
                            borders, [round_trees[-1] for round_trees in completed]
                        ),
                        train_errors,
                        val_errors,
                    )

            rng = np.random.default_rng([job, seed])
            feature_mask = (
                rng.random((len(bin_counts), len(leaf_totals))).argsort(0)
                < settings.choices
            )
            open_mask = np.hstack(
                [np.zeros(0, bool), *map(_open_leaf_mask, chain(*growing.values()))]
            )
            splits = np.zeros((len(leaf_totals), 3), _NODE_DTYPE)
            splits["bin"][:, 0], splits["value"][:, 0] = _CLOSED_LEAF, _mean(
                leaf_totals
            )
            splits[open_mask] = _best_splits(
                _to_dense(*histogram_parts),
                bin_counts,
                feature_mask[:, open_mask],
                settings,
            )
            for trees in growing.values():
                for model, tree in enumerate(trees):
                    tree_splits, splits = np.split(splits, [_count_leaves(tree)])
                    trees[model] = _apply_splits(tree, tree_splits)
            if oldest_round := growing.pop(job + 1 - settings.max_depth, None):
                completed.append(
                    [
                        _apply_shrinkage(tree, settings.rate) if completed else tree
                        for tree in oldest_round
                    ]
                )
            if len(completed) - num_applied == _ROUNDS_PER_UPDATE:
                update_block = partial(
                    pre_pickle(_update_residuals),
                    rounds=sc.broadcast(completed[num_applied:]),
                )
                cached_rdds.append(
                    cached_rdds[-1]
                    .map(update_block)
                    .persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                num_applied = len(completed)
                if num_applied % _ROUNDS_PER_CHECKPOINT == 0:
                    cached_rdds[-1].checkpoint()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _compute_training_stats(rows: DataFrame) -> dict[str, float]:
    stats = rows.selectExpr(
        "count(*) AS rows",
        "every((abs(_weight * _label) < double('inf') AND _weight >= 0) <=> true) AS valid",
        "some(_weight != 1) AS weighted",
        "count(*) * max(_weight) AS most_weight",
        "count(*) * max(_weight) * max(abs(_label)) AS most_residual",
        "double(sum(try_cast(if(_held_out, 0, _weight) AS DECIMAL(38, 18)))) AS fitted",
        "double(sum(try_cast(if(_held_out, _weight, 0) AS DECIMAL(38, 18)))) AS held_out",
    ).first()
    if not (stats.valid and stats.fitted):
        raise ValueError(
            "labels and weights must be finite, and weights not negative or all 0"
        )
    return stats.asDict()


def _build_blocks(
    rows: DataFrame, borders: list[list[float]], models: int, num_partitions: int
) -> RDD:
    """Pack rows into NumPy blocks. The ``_lot`` hash makes sampling independent of a row's task."""
    dtypes = {"_label": "<f8", "_weight": "<f8", "_held_out": "?", "_lot": "<u4"}

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)):
            serialized = {name: block[name].to_numpy().tobytes() for name in dtypes}
            bins = assign_bins(block["_inputs"], borders).tobytes()
            yield pa.RecordBatch.from_pylist([serialized | {"bins": bins}])

    def deserialize_block(serialized: Row) -> Block:
        block = {
            name: np.frombuffer(serialized[name], dtype)
            for name, dtype in dtypes.items()
        }
        block["bins"] = np.frombuffer(serialized.bins, "u1").reshape(len(borders), -1)
        block["residuals"] = np.tile(block.pop("_label"), (models, 1))
        return block

    repartitioned_df = rows.withColumn(
        "_lot", F.hash(F.monotonically_increasing_id())
    ).repartition(num_partitions)
    schema = ", ".join(f"{name} BINARY" for name in (*dtypes, "bins"))
    return repartitioned_df.mapInArrow(serialize_blocks, schema).rdd.map(
        deserialize_block
    )


def _update_residuals(block: Block, rounds: Broadcast) -> Block:
    return block | {"residuals": _compute_residuals(block, rounds.value)}


def _compute_residuals(block: Block, rounds: Sequence[Round]) -> np.ndarray:
    residuals = block["residuals"].copy()
    for model_residuals, trees in zip(residuals, zip(*rounds)):
        model_residuals -= _predict(trees, block["bins"])
    return residuals


def _compute_round_stats(
    blocks: Iterable[Block],
    pending: Sequence[Round],
    growing: dict[int, Round],
    sizes: list[int],
    measured: dict[str, float],
    share: float,
    seed: int,
) -> Iterator[tuple]:
    """Yield the first model's squared errors and the growing trees' leaf totals and histograms.

    Only open leaves get histograms. One complex channel accumulates weighted residuals (real) and
    weights (imaginary) together. Unless all weights are 1, a second channel counts rows. Features
    with few bins share a joint histogram, as do trees with few leaves; marginal sums separate them.
    """
    num_channels = 1 + measured["weighted"]
    rows_per_task = measured["rows_per_task"]
    open_masks = [[*map(_open_leaf_mask, trees)] for trees in growing.values()]
    leaf_cardinalities = [
        [int(mask.sum()) + 1 for mask in masks] for masks in zip(*open_masks)
    ]
    leaf_totals = [
        [np.zeros(len(mask) + 1, complex) for mask in masks] for masks in open_masks
    ]
    bundles_by_model = (
        _select_cheapest_bundles(cardinalities, rows_per_task / BINS)
        for cardinalities in leaf_cardinalities
    )
    tree_bundles = [
        (model, tree_bundle)
        for model, bundles in enumerate(bundles_by_model)
        for tree_bundle in bundles
    ]
    offsets = np.cumsum(
        [0, *(math.prod(tree_bundle.values()) for _, tree_bundle in tree_bundles)]
    )
    feature_bundles = _select_cheapest_bundles(
        sizes, rows_per_task * len(tree_bundles) / max(offsets[-1], 1)
    )
    bundle_histograms = [
        np.zeros((num_channels, math.prod(bundle.values()), offsets[-1]), complex)
        for bundle in feature_bundles
    ]
    squared_errors = np.zeros((2, 256))
    for block in blocks:
        bins = block["bins"]
        weights = block["_weight"]
        residuals = _compute_residuals(block, pending)
        squared_errors += _sum_by_exponent(
            weights * residuals[0] ** 2, block["_held_out"]
        )
        terms = np.ones((len(residuals), num_channels, len(weights)), complex)
        terms[:, 0].real = _quantize(weights * residuals, measured["most_residual"])
        terms[:, 0].imag = _quantize(weights, measured["most_weight"])
        leaf_ids = [[] for _ in leaf_cardinalities]
        for round_entry, *round_state in zip(growing.items(), open_masks, leaf_totals):
            for model, tree_state in enumerate(
                zip(
                    _assign_sampled_leaves(block, *round_entry, share, seed),
                    *round_state,
                )
            ):
                leaf_ids[model].append(
                    _reindex_open_leaves(*tree_state, terms[model, 0])
                )
        leaf_codes = [
            _encode_bundle(leaf_ids[model], tree_bundle) + offset
            for (model, tree_bundle), offset in zip(tree_bundles, offsets)
        ]
        base_indices, cell_indices = np.empty((2, len(weights)), int)
        for bundle, histogram in zip(feature_bundles, bundle_histograms):
            np.multiply(_encode_bundle(bins, bundle), offsets[-1], out=base_indices)
            for (model, _), codes in zip(tree_bundles, leaf_codes):
                np.add(base_indices, codes, out=cell_indices)
                for channel, term in zip(histogram, terms[model]):
                    np.add.at(channel.ravel(), cell_indices, term)

    feature_histograms = dict(
        chain.from_iterable(map(_marginal_sums, bundle_histograms, feature_bundles))
    )
    joint_histogram = np.concatenate(
        [feature_histograms[index] for index in range(len(sizes))], 1
    ).swapaxes(1, 2)
    tree_histograms = {
        (index, model): marginal[:, 1:].swapaxes(1, 2)
        for (model, tree_bundle), bundle_sums in zip(
            tree_bundles, np.split(joint_histogram, offsets[1:], 1)
        )
        for index, marginal in _marginal_sums(bundle_sums, tree_bundle)
    }
    sums = np.dstack(
        [
            np.zeros((num_channels, sum(sizes), 0)),
            *map(tree_histograms.get, sorted(tree_histograms)),
        ]
    )
    for (index, model), tree_histogram in tree_histograms.items():
        leaf_totals[index][model][1:][open_masks[index][model]] = tree_histogram[
            0, : sizes[0]
        ].sum(0)
    flat_leaf_totals = np.hstack(
        [np.zeros(0, complex), *(totals[1:] for totals in chain(*leaf_totals))]
    )
    yield squared_errors, flat_leaf_totals, *_to_sparse(sums)


def _reindex_open_leaves(
    seats: np.ndarray, opened: np.ndarray, leaf_totals: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Map leaf IDs to open-leaf IDs. Rows in closed leaves map to 0 and add to ``leaf_totals``."""
    if opened.all():
        return seats
    open_leaf_ids = (
        np.append(0, opened * opened.cumsum())
        .astype(seats.dtype)
        .take(seats, mode="clip")
    )
    closed_rows = np.flatnonzero((open_leaf_ids == 0) & (seats > 0))
    np.add.at(leaf_totals, seats.take(closed_rows), terms.take(closed_rows))
    return open_leaf_ids


def _assign_sampled_leaves(
    block: Block, start_job: int, trees: Round, share: float, seed: int
) -> list[np.ndarray]:
    """Return each row's leaf ID per model, or 0 for rows outside that tree's sample."""
    multiplier, increment = np.random.SeedSequence([0, start_job, seed]).generate_state(
        2
    )
    is_sampled = block["_lot"] * (multiplier | 1) + increment <= int(
        share * (2**32 - 1)
    )
    train_masks = is_sampled & ~block["_held_out"], is_sampled
    return [
        _find_leaves(tree, block["bins"]) * mask.view("u1")
        for tree, mask in zip(trees, train_masks)
    ]


def _select_cheapest_bundles(sizes: list[int], pass_cost: float) -> list[Bundle]:
    """Choose the bundling with the lowest total cost of cells and passes (``pass_cost`` rows each)."""

    def estimate_cost(bundles: list[Bundle]) -> float:
        return sum(
            pass_cost + _ROWS_PER_CELL * math.prod(bundle.values())
            for bundle in bundles
        )

    return min(
        (_bundle_features(sizes, limit) for limit in _BUNDLE_LIMITS), key=estimate_cost
    )


def _bundle_features(sizes: list[int], max_cardinality: int) -> list[Bundle]:
    """Pack columns of the given cardinalities into bundles of up to ``max_cardinality`` combinations."""
    bundles = []
    for index, size in sorted(enumerate(sizes), key=lambda column: -column[1]):
        first_fit = next(
            (
                bundle
                for bundle in bundles
                if math.prod(bundle.values()) * size <= max_cardinality
            ),
            {},
        )
        if not first_fit:
            bundles.append(first_fit)
        first_fit[index] = size
    return bundles


def _encode_bundle(columns: Sequence[np.ndarray], bundle: Bundle) -> np.ndarray:
    """Encode each row's values in the bundled columns as one mixed-radix integer."""
    first, *others = bundle
    code = columns[first].astype(
        np.min_scalar_type(math.prod(bundle.values())), copy=False
    )
    for index in others:
        code = code * bundle[index] + columns[index]
    return code


def _marginal_sums(
    sums: np.ndarray, bundle: Bundle
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each column's marginal sums. Axis 1 of ``sums`` is indexed by ``_encode_bundle`` codes."""
    *others, last = bundle
    for index in others:
        (num_channels, num_codes, width), size = sums.shape, bundle[index]
        sums = np.ascontiguousarray(sums).reshape(
            num_channels, size, num_codes // size, width
        )
        yield index, sums.sum(2)
        sums = sums.sum(1)
    yield last, sums


def _quantize(values: np.ndarray, max_sum: float) -> np.ndarray:
    """Round off low-order bits so that sums up to ``max_sum`` are exact in any order."""
    rounding_offset = math.ldexp(3.0, math.frexp(max_sum)[1] + 1)
    return values + rounding_offset - rounding_offset


def _sum_by_exponent(squared_errors: np.ndarray, held_out: np.ndarray) -> np.ndarray:
    """Sum training and validation errors by float32 exponent, which keeps float64 sums exact."""
    squared_errors = squared_errors.astype("f4")
    exponents = squared_errors.view("u4") >> 23 & 255
    return np.bincount(exponents + 256 * held_out, squared_errors, 512).reshape(2, 256)


def _to_sparse(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-empty cells' residuals (and weights, if any) and all cells' downcast row counts."""
    is_weighted = len(sums) > 1
    row_counts = sums[1].real if is_weighted else sums[0].imag
    row_counts = row_counts.astype(np.min_scalar_type(int(row_counts.max(initial=0))))
    nonempty_sums = sums[0].compress((row_counts > 0).ravel())
    return np.stack([nonempty_sums.real, nonempty_sums.imag][: len(sums)]), row_counts


def _to_dense(sums: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """Invert ``_to_sparse``. Input that is already dense is returned unchanged."""
    if rows is None:
        return sums
    dense = np.zeros((len(sums), *rows.shape), complex)
    nonempty_indices = np.flatnonzero(rows > 0)
    cells = dense[0].ravel()
    cells.real[nonempty_indices] = sums[0]
    if len(sums) > 1:
        cells.imag[nonempty_indices], dense[1].real = sums[1], rows
    else:
        dense[0].imag = rows
    return dense


def _merge_stats(one: tuple, other: tuple) -> tuple:
    return (
        one[0] + other[0],
        one[1] + other[1],
        _to_dense(*one[2:]) + _to_dense(*other[2:]),
    )


def _best_splits(
    sums: np.ndarray, sizes: list[int], offered: np.ndarray, settings: BoostingParams
) -> np.ndarray:
    """Return each leaf's highest-gain split as three nodes: parent, left child and right child."""
    leaves = np.arange(sums.shape[2])
    parent_sums = sums[0, : sizes[0]].sum(0)
    left_sums = np.zeros(len(leaves), complex)
    splits = np.zeros((len(leaves), 3), _NODE_DTYPE)
    left_counts = np.zeros(len(leaves))
    parents = splits[:, 0]
    parents["value"] = mean = _mean(parent_sums)
    # Start from a small tolerance, since rounding error can make equal residuals appear to differ.
    best_gain = 1e-20 * mean**2 * parent_sums.imag
    for feature, histogram in enumerate(np.split(sums, np.cumsum(sizes)[:-1], 1)):
        cumulative = histogram.cumsum(1)
        cum_residual = cumulative[0].real
        cum_weight = cumulative[0].imag.copy()
        cum_count = cumulative[1].real if len(cumulative) > 1 else cum_weight
        weight_product = cum_weight * (parent_sums.imag - cum_weight)
        is_valid = (
            np.minimum(cum_count, cum_count[-1] - cum_count) >= settings.min_leaf
        ) & (weight_product > 0)
        gains = (
            is_valid
            * (cum_residual - cum_weight * mean) ** 2
            / (weight_product + ~is_valid)
        )
        best_bin = gains.argmax(0)
        gain = gains[best_bin, leaves] * parent_sums.imag
        improved = np.flatnonzero((gain > best_gain) & offered[feature])
        best_gain[improved], left_sums[improved] = (
            gain[improved],
            cumulative[0, best_bin[improved], improved],
        )
        (
            parents["input"][improved],
            parents["bin"][improved],
            parents["gain"][improved],
        ) = (feature, best_bin[improved], gain[improved])
        left_counts[improved] = cum_count[best_bin[improved], improved]
    splits["value"][:, 1], splits["value"][:, 2] = _mean(left_sums), _mean(
        parent_sums - left_sums
    )
    child_counts = np.column_stack([left_counts, cum_count[-1] - left_counts])
    splits["bin"][:, 1:][child_counts < 2 * settings.min_leaf] = _CLOSED_LEAF
    return splits


def _mean(sums: np.ndarray) -> np.ndarray:
    return np.divide(sums.real, sums.imag, out=np.zeros(len(sums)), where=sums.imag > 0)


def _apply_splits(tree: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return the tree with updated leaf values and two children for each positive-gain split."""
    leaves = np.array(_ordered_leaves(tree))
    has_gain = splits["gain"][:, 0] > 0
    new_tree = np.concatenate([tree, splits[has_gain, 1:].ravel()], dtype=_NODE_DTYPE)
    new_tree[leaves] = splits[:, 0]
    new_tree["left"][leaves[has_gain]] = np.arange(len(tree), len(new_tree), 2)
    return new_tree


def _apply_shrinkage(tree: np.ndarray, rate: float) -> np.ndarray:
    """Apply the learning rate in place. As in Spark ML, it scales the gradient (twice the residual)."""
    tree["value"] *= 2 * rate
    tree["gain"] *= 4
    return tree


def _count_leaves(tree: np.ndarray) -> int:
    return (len(tree) + 1) // 2


def _open_leaf_mask(tree: np.ndarray) -> np.ndarray:
    """Return a left-to-right mask of the leaves that can still be split."""
    return tree["bin"][_ordered_leaves(tree)] != _CLOSED_LEAF


def _ordered_leaves(tree: np.ndarray) -> list[int]:
    """Return the node indices of the leaves from left to right."""
    left_children = tree["left"].tolist()
    stack = [0]
    leaves = []
    while stack:
        if left := left_children[node := stack.pop()]:
            stack += left + 1, left
        else:
            leaves.append(node)
    return leaves


def _find_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf ID (1-based, left to right), or a scalar for a single-leaf tree."""
    leaf_ids = np.arange(
        1, _count_leaves(tree) + 1, dtype=np.min_scalar_type(_count_leaves(tree))
    )
    return _traverse_subtree(tree.tolist(), 0, bins, iter(leaf_ids))


def _traverse_subtree(
    nodes: list[tuple], node: int, bins: np.ndarray, leaf_ids: Iterator
) -> np.ndarray:
    """Assign leaf IDs by vectorized byte comparisons, faster than per-row traversal in shallow trees."""
    feature, split_bin, left, _, _ = nodes[node]
    if not left:
        return next(leaf_ids)
    left_ids, right_ids = (
        _traverse_subtree(nodes, child, bins, leaf_ids) for child in (left, left + 1)
    )
    goes_right = (bins[feature] > split_bin).view("u1")
    if left_ids.ndim:
        return np.maximum(left_ids, goes_right * right_ids, out=left_ids)
    return (
        goes_right * (right_ids - left_ids) if right_ids.ndim else goes_right
    ) + left_ids


def _predict(trees: Iterable[np.ndarray], bins: np.ndarray) -> np.ndarray:
    predictions = np.zeros(bins.shape[1])
    for tree in trees:
        predictions += tree["value"][[0, *_ordered_leaves(tree)]].take(
            _find_leaves(tree, bins), mode="clip"
        )
    return predictions
