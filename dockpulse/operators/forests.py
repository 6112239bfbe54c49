"""Random forests too large for one machine, stored as a DataFrame of subtrees.

Spark ML shuffles a histogram for every node from every task and assembles all nodes on the driver.
Here only a tree's *trunk*, the few top nodes with very many rows, is trained that way. Rows are
then grouped by the trunk leaf they reach, and each group trains its own subtree, or *branch*.
Scoring works the same way: rows are cogrouped with the branches and the predictions are averaged.

The algorithm is standard: each tree takes its own Poisson bootstrap sample of all rows, and each
node picks the split that most reduces squared error over a random subset of the binned features.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import batched
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.binning import compute_bin_edges, assign_bins
from dockpulse.operators.lineage import checkpoint, checkpoint_with_metrics
from dockpulse.session import get_shuffle_partitions

# Number of bins per feature, as in Spark ML's random forests.
BINS = 32

# Maximum rows in one branch's group, and the target rows per task across all of its groups.
BRANCH_ROWS = 250_000
_ROWS_PER_TASK = 4_000_000

# Arrow batches per scoring block. All predictions for a block are averaged in one group.
_BATCHES_PER_BLOCK = 4

# Number of nodes whose splits are evaluated together, so their histograms stay in the CPU cache.
_NODE_BATCH_SIZE = 64

# A row goes to node ``left`` if its binned feature value is at most ``bin``, else to ``left + 1``.
# Leaves have ``left == 0``.
_NODE_DTYPE = np.dtype(
    {
        "names": ["input", "bin", "left", "depth", "draws", "gain", "value"],
        "formats": ["<i4", "u1", "<i4", "<i2", "<f4", "<f8", "<f8"],
    }
)

_BRANCH_SCHEMA = "tree LONG, branch LONG, nodes BINARY, gains ARRAY<DOUBLE>, added LONG"

Batches = Iterable[pa.RecordBatch]


class ForestParams(NamedTuple):
    """Forest hyperparameters. ``choices`` is the number of candidate features per split."""

    trees: int
    max_depth: int
    min_leaf: int
    choices: int
    seed: int


class BranchedForest(NamedTuple):
    """A fitted forest. ``branches`` holds subtree ``nodes``, keyed by ``tree`` and ``branch``."""

    borders: list[list[float]]
    trunks: list[np.ndarray]
    branches: DataFrame
    importances: list[float]
    nodes: int

    def predict(self, rows: DataFrame, features: Column, output_col: str) -> DataFrame:
        """Add a column with the mean tree prediction for ``features``, an array of doubles."""
        borders, trunks = self.borders, self.trunks

        def route_to_branches(batches: Batches) -> Batches:
            for block in map(
                pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)
            ):
                bins, ids = (
                    assign_bins(block["_inputs"], borders),
                    block["_row"].to_numpy(),
                )
                offsets = (ids - ids[0]).astype("<i4")
                for tree, trunk in enumerate(trunks):
                    chunks = [
                        {"tree": tree, "branch": branch, "block": ids[0]}
                        | {
                            "seats": _compress_array(offsets[row_idx]),
                            "bins": _compress_array(bins.take(row_idx, 1)),
                        }
                        for branch, row_idx in _group_rows_by_leaf(
                            trunk, bins, np.arange(len(ids))
                        )
                    ]
                    yield pa.RecordBatch.from_pylist(chunks)

        def predict_branch(
            key: tuple, chunks: pa.Table, branch_table: pa.Table
        ) -> pa.Table:
            tree, branch, _ = (part.as_py() for part in key)
            nodes = next(
                _decompress_arrays(branch_table["nodes"], _NODE_DTYPE),
                trunks[tree][[branch]],
            )
            parts = [
                part.reshape(len(borders), -1)
                for part in _decompress_arrays(chunks["bins"], "u1")
            ]
            chunk_predictions = []
            if parts:
                ends = np.cumsum([part.shape[1] for part in parts])
                values = nodes["value"][
                    _find_leaves(nodes, np.hstack(parts), np.arange(ends[-1]))
                ]
                chunk_predictions = [
                    _compress_array(part) for part in np.split(values, ends[:-1])
                ]
            row_keys = chunks.select(["block", "tree", "seats"])
            return row_keys.append_column(
                "votes", pa.array(chunk_predictions, pa.binary())
            )

        def average_predictions(tree_predictions: pa.Table) -> pa.Table:
            tree_predictions = tree_predictions.sort_by("tree")
            offsets = np.concatenate(
                [*_decompress_arrays(tree_predictions["seats"], "<i4")]
            )
            sums = np.bincount(
                offsets,
                np.concatenate([*_decompress_arrays(tree_predictions["votes"], "<f8")]),
            )
            ids = tree_predictions["block"][0].as_py() + np.arange(len(sums))
            return pa.table({"_row": ids, "_prediction": sums / len(trunks)})

        rows, metrics = checkpoint_with_metrics(
            rows.withColumn("_row", F.monotonically_increasing_id()), rows=F.count("*")
        )
        num_tasks = _task_count(
            rows.sparkSession, metrics["rows"] * len(trunks) + self.nodes
        )
        # Replicate each branch and salt its rows, so a hot branch is spread across tasks.
        num_salts = 1 + metrics["rows"] // _ROWS_PER_TASK
        group_keys = ("tree", "branch", "copy")
        branches = self.branches.selectExpr(
            "*", f"explode(sequence(0L, {num_salts - 1}L)) AS copy"
        )
        predictions = (
            rows.select("_row", features.alias("_inputs"))
            .mapInArrow(
                route_to_branches,
                "tree LONG, branch LONG, block LONG, seats BINARY, bins BINARY",
            )
            .selectExpr("*", f"pmod(xxhash64(block), {num_salts}) AS copy")
            .repartition(num_tasks, *group_keys)
            .groupBy(*group_keys)
            .cogroup(branches.repartition(num_tasks, *group_keys).groupBy(*group_keys))
            .applyInArrow(
                predict_branch, "block LONG, tree LONG, seats BINARY, votes BINARY"
            )
            .groupBy("block")
            .applyInArrow(average_predictions, "_row LONG, _prediction DOUBLE")
        )
        scored = rows.join(predictions.hint("merge"), "_row")
        return scored.withColumn(output_col, F.col("_prediction")).drop(
            "_row", "_prediction"
        )

    def cut_back(self, trees: int, max_depth: int) -> "BranchedForest":
        """Return the forest pruned to fewer or shallower trees.

        This is equivalent to retraining: each tree draws its own random numbers level by level,
        so later trees and deeper levels do not affect earlier ones.
        """
        num_features = len(self.borders)

        def prune_branches(batches: Batches) -> Batches:
            for batch in batches:
                keys = batch["tree"].to_pylist(), batch["branch"].to_pylist()
                for tree, branch, nodes in zip(
                    *keys, _decompress_arrays(batch["nodes"], _NODE_DTYPE)
                ):
                    if nodes["depth"][0] < max_depth:
                        pruned = _to_branch_table(
                            tree,
                            branch,
                            _prune_to_depth(nodes, max_depth),
                            num_features,
                        )
                        yield from pruned.to_batches()

        trunks = [_prune_to_depth(trunk, max_depth) for trunk in self.trunks[:trees]]
        branches = self.branches.filter(F.col("tree") < trees).mapInArrow(
            prune_branches, _BRANCH_SCHEMA
        )
        return _assemble_forest(self.borders, trunks, branches)

    def save(self, path: str) -> None:
        """Write the forest to a new directory."""
        self.branches.write.parquet(f"{path}/branches")
        model_row = (
            self.borders,
            [trunk.tobytes() for trunk in self.trunks],
            self.importances,
            self.nodes,
        )
        schema = "borders ARRAY<ARRAY<DOUBLE>>, trunks ARRAY<BINARY>, shares ARRAY<DOUBLE>, n LONG"
        self.branches.sparkSession.createDataFrame([model_row], schema).write.parquet(
            f"{path}/trunks"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BranchedForest":
        """Load a forest written by ``save``."""
        borders, trunks, importances, num_nodes = spark.read.parquet(
            f"{path}/trunks"
        ).first()
        trunks = [np.frombuffer(trunk, _NODE_DTYPE) for trunk in trunks]
        return cls(
            borders,
            trunks,
            spark.read.parquet(f"{path}/branches"),
            importances,
            num_nodes,
        )


def feature_subset_size(strategy: str, num_features: int, trees: int) -> int:
    """Return the number of features per split for a Spark ML ``featureSubsetStrategy``."""
    sizes = {
        "all": num_features,
        "sqrt": num_features**0.5,
        "log2": math.log2(num_features),
        "onethird": num_features / 3,
    }
    sizes["auto"] = sizes["all" if trees == 1 else "onethird"]
    if strategy.lower() in sizes:
        return max(1, math.ceil(sizes[strategy.lower()]))
    if strategy.isdigit() and int(strategy):
        return min(int(strategy), num_features)
    if not 0 < float(strategy) <= 1:
        raise ValueError(f"{strategy} is neither a number nor a share of the inputs")
    return math.ceil(float(strategy) * num_features)


def grow_forest(rows: DataFrame, size: int, growth: ForestParams) -> BranchedForest:
    """Fit a forest to ``size`` rows of ``_inputs`` (an array), ``_label`` and ``_weight``.

    Each partition is encoded as a block with one byte per feature value, which must fit in a
    task's memory. Training is deterministic given the same rows, partitioning and row order.
    """
    borders = compute_bin_edges(rows, size, BINS, growth.seed)

    def encode_partition(batches: Batches) -> Batches:
        bins, terms = [], []
        for batch in batches:
            block_id = batch["block"][0].as_py()
            bins.append(assign_bins(batch["_inputs"], borders))
            terms.append(
                np.stack([batch["_weight"].to_numpy(), batch["_label"].to_numpy()])
            )
        if bins:
            weight, label = np.hstack(terms)
            if not np.isfinite(weight * label).all() or weight.min() < 0:
                raise ValueError(
                    "labels and weights must be finite, and weights not negative"
                )
            terms = np.stack([weight, weight * label])
            block = {
                "block": block_id,
                "bins": _compress_array(np.hstack(bins)),
                "terms": _compress_array(terms),
            }
            rngs = (
                _make_rng(growth, 0, tree, block_id) for tree in range(growth.trees)
            )
            draws = [
                _compress_array(rng.poisson(size=len(label)).astype("u1"))
                for rng in rngs
            ]
            yield pa.RecordBatch.from_pylist([block | {"draws": draws}])

    with_block_id = rows.withColumn("block", F.spark_partition_id())
    schema = "block LONG, bins BINARY, terms BINARY, draws ARRAY<BINARY>"
    blocks = checkpoint(with_block_id.mapInArrow(encode_partition, schema))
    max_branch_rows = min(BRANCH_ROWS, size // 2)
    num_features = len(borders)
    trunks = _grow_trunks(blocks, num_features, max_branch_rows, growth)
    num_tasks = _task_count(rows.sparkSession, size * growth.trees)
    return _assemble_forest(
        borders,
        trunks,
        _grow_branches(
            blocks, trunks, num_features, max_branch_rows, growth, num_tasks
        ),
    )


def _assemble_forest(
    borders: list[list[float]], trunks: list[np.ndarray], branches: DataFrame
) -> BranchedForest:
    """Checkpoint the branches and build the model with its feature importances and node count."""
    branches, metrics = checkpoint_with_metrics(branches, nodes=F.sum("added"))
    num_features = len(borders)
    gains = np.array(
        [np.bincount(trunk["input"], trunk["gain"], num_features) for trunk in trunks]
    )
    sorted_gains = "sort_array(collect_list(struct(branch, gains))).gains"
    total_gains = F.aggregate(
        F.expr(sorted_gains),
        F.lit([0.0] * num_features),
        lambda acc, x: F.zip_with(acc, x, add),
    )
    for tree, branch_gains in branches.groupBy("tree").agg(total_gains).collect():
        gains[tree] += branch_gains
    importances = _shares(sum(map(_shares, gains))).tolist()
    num_nodes = sum(map(len, trunks)) + (metrics["nodes"] or 0)
    return BranchedForest(
        borders, trunks, branches.drop("gains", "added"), importances, num_nodes
    )


def _grow_trunks(
    blocks: DataFrame, num_features: int, max_branch_rows: int, growth: ForestParams
) -> list[np.ndarray]:
    """Split nodes with more than ``max_branch_rows`` samples, scanning the data once per level."""
    root = np.zeros(1, _NODE_DTYPE)
    root["draws"] = np.inf
    trunks = [root] * growth.trees

    def grow_level(depth: int, opened: dict[int, np.ndarray]) -> DataFrame:
        feature_subsets = {
            tree: _sample_features(
                _make_rng(growth, 1, tree, depth), len(nodes), num_features, growth
            )
            for tree, nodes in opened.items()
        }

        def build_partial_histograms(batches: Batches) -> Batches:
            for block, tree, bins, terms, draws in _iter_bootstrap_samples(
                batches, opened
            ):
                open_idx = _index_open_nodes(trunks[tree], opened[tree])
                sums = np.zeros((3, BINS, growth.choices, len(opened[tree])))
                sampled_rows = np.flatnonzero(draws > 0)
                for node, row_idx in _group_rows_by_leaf(
                    trunks[tree], bins, sampled_rows, open_idx >= 0
                ):
                    sampled_terms = terms.take(row_idx, 1, mode="clip")
                    sampled_terms *= draws.take(row_idx)
                    for candidate, feature in enumerate(
                        feature_subsets[tree][open_idx[node]]
                    ):
                        sums[:, :, candidate, open_idx[node]] = _sum_by_cell(
                            bins[feature].take(row_idx), sampled_terms, BINS
                        )
                record = {"tree": tree, "block": block, "sums": _compress_array(sums)}
                yield pa.RecordBatch.from_pylist([record])

        def merge_and_split(histograms: pa.Table) -> pa.Table:
            tree = histograms["tree"][0].as_py()
            sums = sum(_decompress_arrays(histograms.sort_by("block")["sums"], "<f8"))
            nodes = _split_nodes(
                trunks[tree], opened[tree], feature_subsets[tree], sums, growth
            )
            return pa.table({"tree": [tree], "nodes": [nodes.tobytes()]})

        histograms = blocks.mapInArrow(
            build_partial_histograms, "tree LONG, block LONG, sums BINARY"
        )
        return histograms.groupBy("tree").applyInArrow(
            merge_and_split, "tree LONG, nodes BINARY"
        )

    for depth in range(max(growth.max_depth, 1)):
        large_nodes = (
            np.flatnonzero((t["depth"] == depth) & (t["draws"] > max_branch_rows))
            for t in trunks
        )
        opened = {tree: nodes for tree, nodes in enumerate(large_nodes) if len(nodes)}
        if not opened:
            break
        for tree, nodes in grow_level(depth, opened).collect():
            trunks[tree] = np.frombuffer(nodes, _NODE_DTYPE)
    return trunks


def _grow_branches(
    blocks: DataFrame,
    trunks: list[np.ndarray],
    num_features: int,
    max_branch_rows: int,
    growth: ForestParams,
    num_tasks: int,
) -> DataFrame:
    """Group each tree's bootstrap sample by trunk leaf and train a subtree on each group."""

    def can_split(nodes: np.ndarray) -> np.ndarray:
        return (nodes["draws"] >= 2 * growth.min_leaf) & (
            nodes["depth"] < growth.max_depth
        )

    def route_to_branches(batches: Batches) -> Batches:
        for block, tree, bins, terms, draws in _iter_bootstrap_samples(
            batches, range(growth.trees)
        ):
            is_branch_root = can_split(trunks[tree]) & (
                trunks[tree]["draws"] <= max_branch_rows
            )
            chunks = [
                {
                    "tree": tree,
                    "branch": branch,
                    "block": block,
                    "bins": _compress_array(bins.take(row_idx, 1)),
                }
                | {
                    "terms": _compress_array(terms[-2:].take(row_idx, 1)),
                    "draws": _compress_array(draws.take(row_idx)),
                }
                for branch, row_idx in _group_rows_by_leaf(
                    trunks[tree], bins, np.flatnonzero(draws > 0), is_branch_root
                )
            ]
            if chunks:
                yield pa.RecordBatch.from_pylist(chunks)

    def grow_branch(key: tuple, chunks: pa.Table) -> pa.Table:
        (tree, branch), chunks = (part.as_py() for part in key), chunks.sort_by("block")
        bins = np.hstack(
            [
                part.reshape(num_features, -1)
                for part in _decompress_arrays(chunks["bins"], "u1")
            ]
        )
        terms = np.hstack(
            [part.reshape(2, -1) for part in _decompress_arrays(chunks["terms"], "<f8")]
        )
        terms = _prepend_counts(terms) * np.concatenate(
            [*_decompress_arrays(chunks["draws"], "u1")]
        )
        nodes = trunks[tree][[branch]]
        rng = _make_rng(growth, 2, tree, branch)
        row_idx = np.arange(bins.shape[1])
        opened = np.zeros(1, int)
        open_idx = np.zeros_like(row_idx)
        while len(opened):
            feature_subsets = _sample_features(rng, len(opened), num_features, growth)
            first_child = len(nodes)
            sums = _build_histograms(bins, terms, row_idx, open_idx, feature_subsets)
            nodes = _split_nodes(nodes, opened, feature_subsets, sums, growth)
            child_idx = _route_to_children(nodes[opened], bins, row_idx, open_idx)
            opened = first_child + np.flatnonzero(can_split(nodes[first_child:]))
            open_idx = _index_open_nodes(nodes, opened).take(child_idx)
            if len(active := np.flatnonzero(open_idx >= 0)) < len(row_idx):
                row_idx = row_idx.take(active)
                open_idx = open_idx.take(active)
                terms = terms.take(active, 1)
        return _to_branch_table(tree, branch, nodes, num_features)

    chunk_schema = (
        "tree LONG, branch LONG, block LONG, bins BINARY, terms BINARY, draws BINARY"
    )
    return (
        blocks.mapInArrow(route_to_branches, chunk_schema)
        .repartition(num_tasks, "tree", "branch")
        .groupBy("tree", "branch")
        .applyInArrow(grow_branch, _BRANCH_SCHEMA)
    )


def _to_branch_table(
    tree: int, branch: int, nodes: np.ndarray, num_features: int
) -> pa.Table:
    gains = np.bincount(nodes["input"], nodes["gain"], num_features)
    fields = {"nodes": _compress_array(nodes), "gains": gains, "added": len(nodes) - 1}
    return pa.Table.from_pylist([{"tree": tree, "branch": branch} | fields])


def _prune_to_depth(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Drop nodes deeper than ``depth`` and turn the nodes at that depth into leaves."""
    pruned = nodes.compress(nodes["depth"] <= depth)
    for field in ("input", "bin", "left", "gain"):
        pruned[field][pruned["depth"] == depth] = 0
    return pruned


def _iter_bootstrap_samples(blocks: Batches, trees: Iterable[int]) -> Iterator[tuple]:
    """Yield the binned features, per-row statistics and bootstrap counts per block and tree."""
    for batch in blocks:
        arrays = (
            _decompress_arrays(batch["bins"], "u1"),
            _decompress_arrays(batch["terms"], "<f8"),
            batch["draws"],
        )
        for block, bins, terms, draws in zip(batch["block"].to_pylist(), *arrays):
            terms = _prepend_counts(terms.reshape(2, -1))
            bins = bins.reshape(-1, terms.shape[1])
            for tree in trees:
                yield block, tree, bins, terms, next(
                    _decompress_arrays(draws.values.slice(tree, 1), "u1")
                )


def _prepend_counts(terms: np.ndarray) -> np.ndarray:
    """Prepend row counts to the weights and weighted labels, unless all weights are already 1."""
    return (
        terms if (terms[0] == 1).all() else np.vstack([np.ones(terms.shape[1]), terms])
    )


def _sum_by_cell(cells: np.ndarray, terms: np.ndarray, size: int) -> list[np.ndarray]:
    """Sum the sample counts, weights and weighted labels in each of ``size`` histogram cells."""
    cells = cells.astype(int, copy=False)
    sums = [np.bincount(cells, term, size) for term in terms]
    return [sums[0], *sums[-2:]]


def _build_histograms(
    bins: np.ndarray,
    terms: np.ndarray,
    row_idx: np.ndarray,
    open_idx: np.ndarray,
    feature_subsets: np.ndarray,
) -> np.ndarray:
    """Sum ``terms`` into histograms indexed by statistic, bin, candidate feature and node.

    ``open_idx`` gives the open node of each row in ``row_idx``.
    """
    num_nodes = len(feature_subsets)
    cells = np.empty_like(row_idx)
    sums = np.empty((3, BINS, feature_subsets.shape[1], num_nodes))
    for candidate, feature_offsets in enumerate(feature_subsets.T * bins.shape[1]):
        feature_offsets.take(open_idx, out=cells, mode="clip")
        cells += row_idx
        np.multiply(bins.take(cells, mode="clip"), np.int64(num_nodes), out=cells)
        cells += open_idx
        for histogram, cell_sums in zip(
            sums, _sum_by_cell(cells, terms, BINS * num_nodes)
        ):
            histogram[:, candidate] = cell_sums.reshape(BINS, num_nodes)
    return sums


def _best_splits(
    cumulative: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best flat (bin, candidate) index and gain from cumulative histograms."""
    left = cumulative.reshape(3, -1, cumulative.shape[-1])
    right = (cumulative[:, -1:] - cumulative).reshape(left.shape)
    weight = cumulative[1, -1, 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[1] * right[1] / weight * (left[2] / left[1] - right[2] / right[1]) ** 2
        )
        gains = np.fmax(gains * (np.minimum(left[0], right[0]) >= min_leaf), 0)
    return gains.argmax(0), gains.max(0)


def _split_nodes(
    nodes: np.ndarray,
    opened: np.ndarray,
    feature_subsets: np.ndarray,
    sums: np.ndarray,
    growth: ForestParams,
) -> np.ndarray:
    """Split each open node with positive gain and return the new tree. Overwrites ``sums``."""
    cumulative = sums.reshape(3, BINS, -1, len(opened))
    for bin_idx in range(1, BINS):
        cumulative[:, bin_idx] += cumulative[:, bin_idx - 1]
    node_batches = np.split(
        cumulative, range(_NODE_BATCH_SIZE, len(opened), _NODE_BATCH_SIZE), 3
    )
    batch_splits = (
        _best_splits(np.ascontiguousarray(batch), growth.min_leaf)
        for batch in node_batches
    )
    best, gains = map(np.concatenate, zip(*batch_splits))
    _, weight, label_sum = cumulative[:, -1, 0]
    # Use a tolerance, since floating-point error can give identical labels a tiny gain.
    has_gain = gains > 1e-20 * label_sum**2 / weight
    open_idx = np.flatnonzero(has_gain & (nodes["depth"][opened] < growth.max_depth))
    (bin_idx, candidate), parents = (
        np.divmod(best[open_idx], feature_subsets.shape[1]),
        opened[open_idx],
    )
    left = cumulative[:, bin_idx, candidate, open_idx]

    children = np.zeros((len(open_idx), 2), _NODE_DTYPE)
    for child, stats in zip(
        children.T, (left, cumulative[:, -1, candidate, open_idx] - left)
    ):
        child["depth"], child["draws"] = nodes["depth"][parents] + 1, stats[0]
        child["value"] = stats[2] / stats[1]
    updated = np.concatenate([nodes.view("u1"), children.ravel().view("u1")]).view(
        _NODE_DTYPE
    )
    updated["value"][opened], updated["bin"][opened] = label_sum / weight, BINS
    updated["input"][parents], updated["bin"][parents] = (
        feature_subsets[open_idx, candidate],
        bin_idx,
    )
    updated["gain"][parents] = gains[open_idx]
    updated["left"][parents] = len(nodes) + 2 * np.arange(len(open_idx))
    return updated


def _route_to_children(
    nodes: np.ndarray, bins: np.ndarray, row_idx: np.ndarray, at: np.ndarray
) -> np.ndarray:
    """Return each row's child index given its current node in ``at``, or 0 if that is a leaf."""
    feature_offsets = nodes["input"] * np.int64(bins.shape[1])
    goes_right = bins.take(feature_offsets.take(at) + row_idx) > nodes["bin"].take(at)
    return nodes["left"].astype(int).take(at) + goes_right


def _find_leaves(
    nodes: np.ndarray, bins: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Return the leaf index for each row in ``row_idx``."""
    node_idx = np.zeros_like(row_idx)
    active = np.arange(len(row_idx))
    is_internal = nodes["left"] > 0
    while len(active := active[is_internal[node_idx[active]]]):
        node_idx[active] = _route_to_children(
            nodes, bins, row_idx[active], node_idx[active]
        )
    return node_idx


def _group_rows_by_leaf(
    nodes: np.ndarray,
    bins: np.ndarray,
    row_idx: np.ndarray,
    leaf_mask: np.ndarray | bool = True,
) -> Iterator[tuple]:
    """Yield (leaf index, row indices) for each non-empty leaf selected by ``leaf_mask``."""
    splits = nodes[["input", "bin", "left"]].tolist()
    has_selected_leaf = (leaf_mask & (nodes["left"] == 0)).tolist()
    for node, (_, _, left) in reversed([*enumerate(splits)]):
        if left:
            has_selected_leaf[node] = (
                has_selected_leaf[left] or has_selected_leaf[left + 1]
            )
    stack = [(0, row_idx)] if has_selected_leaf[0] and len(row_idx) else []
    while stack:
        node, row_idx = stack.pop()
        feature, split_bin, left = splits[node]
        if not left:
            yield node, row_idx
            continue
        goes_right = bins[feature].take(row_idx, mode="clip") > split_bin
        for child, row_mask in ((left, ~goes_right), (left + 1, goes_right)):
            if has_selected_leaf[child] and row_mask.any():
                stack.append((child, row_idx.compress(row_mask)))


def _index_open_nodes(nodes: np.ndarray, opened: np.ndarray) -> np.ndarray:
    """Return each node's index in ``opened`` (the nodes awaiting a split), or -1 if absent."""
    open_idx = np.full(len(nodes), -1)
    open_idx[opened] = np.arange(len(opened))
    return open_idx


def _sample_features(
    random: np.random.Generator, nodes: int, num_features: int, growth: ForestParams
) -> np.ndarray:
    return random.random((nodes, num_features)).argsort(1)[:, : growth.choices]


def _make_rng(growth: ForestParams, *stream_key: int) -> np.random.Generator:
    return np.random.default_rng([*stream_key, growth.seed % 2**64])


def _shares(gains: np.ndarray) -> np.ndarray:
    return gains / (gains.sum() or 1)


def _task_count(spark: SparkSession, rows: int) -> int:
    return max(get_shuffle_partitions(spark), rows // _ROWS_PER_TASK)


def _compress_array(values: np.ndarray) -> bytes:
    """Compress with zstd. Bins use few bits per byte, which the shuffle codec does not exploit."""
    return values.nbytes.to_bytes(8) + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def _decompress_arrays(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> Iterator[np.ndarray]:
    for data in column.to_pylist():
        yield np.frombuffer(
            pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), dtype
        )
