import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockpulse.llm.embedding_dedup import find_embedding_duplicates, spherical_k_means
from dockpulse.llm.queries import embedding_duplicate_groups
from tests.helpers import read_table_rows
from tests.llm.texts import find_connected_components

VECTORS_SCHEMA = "vec_id LONG, label INT, embedding ARRAY<DOUBLE>"


def brute_force_dedup(rows, threshold):
    unit_vectors = [
        (vec_id, (label, len(vector)), np.array(vector) / math.hypot(*vector))
        for vec_id, label, vector in rows
        if label is not None and vector and None not in vector
        if 0 < math.hypot(*vector) < math.inf
    ]
    candidate_pairs = ((a, b) for a, b in combinations(unit_vectors, 2) if a[1] == b[1])
    edges = [(a[0], b[0]) for a, b in candidate_pairs if a[2] @ b[2] >= threshold]
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    roots = find_connected_components([row[0] for row in rows], edges)
    return sorted(
        (vec_id, degrees[vec_id], root, root == vec_id)
        for vec_id, root in roots.items()
    )


def test_spherical_k_means_recovers_centroids():
    vectors = np.tile(np.eye(3), (50, 1)) + np.random.default_rng(1).normal(
        0, 0.05, (150, 3)
    )
    centroids = spherical_k_means(vectors / np.linalg.norm(vectors, axis=1)[:, None], 3)
    assert centroids == pytest.approx(np.eye(3), abs=0.03)


@pytest.mark.usefixtures("at_any_size")
def test_counts_each_edge_once_across_cells_and_blocks(frame):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=4) + rng.normal(0, 0.1, (150, 4))
    vectors = [
        *rng.normal(size=(300, 4)).tolist(),
        *cluster.tolist(),
        *[cluster[0].tolist()] * 30,
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0],
        [1e300] * 2,
    ]
    vectors += [*edge_cases, *edge_cases, [2.0], [1.0, 1.0]]
    rows = [(i, i % 2, vector) for i, vector in enumerate(vectors)]
    rows += [(-1, None, [1.0]), (-2, None, [1.0])]
    vectors_df = frame(VECTORS_SCHEMA, *rows, rows[7], (None, 0, [1.0])).withColumn(
        "cell", F.lit("in the way")
    )
    actual = find_embedding_duplicates(
        vectors_df, 0.98, block_vectors=25, sample_vectors=200
    ).collect()
    assert sorted(actual) == brute_force_dedup(rows, 0.98)


def test_recall_with_low_border_share(frame):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 64)).repeat(2, axis=0) + rng.normal(
        0, 0.13, (800, 64)
    )
    rows = [(i, 0, vector) for i, vector in enumerate(vectors.tolist())]
    result_df = find_embedding_duplicates(
        frame(VECTORS_SCHEMA, *rows), 0.98, 64, 100, border_share=0.3
    )
    expected_links = sum(n_links for _, n_links, *_ in brute_force_dedup(rows, 0.98))
    assert (
        0.97 * expected_links
        <= result_df.groupBy().sum("n_links").first()[0]
        <= expected_links
    )


@pytest.mark.parametrize("rows", [[], [(1, 1, None)]])
def test_empty_input_or_null_embedding(frame, rows):
    assert find_embedding_duplicates(
        frame(VECTORS_SCHEMA, *rows)
    ).collect() == brute_force_dedup(rows, 0.98)


def test_query_has_full_recall(spark, small_data):
    embeddings = read_table_rows(small_data, "embeddings")
    rows = [(row["vec_id"], row["label"], row["embedding"]) for row in embeddings]
    actual = embedding_duplicate_groups(spark, small_data).collect()
    assert sorted(actual) == brute_force_dedup(rows, 0.98)
