import random
from itertools import combinations

import pytest

from dockpulse.llm import jaccard_join, prefix_index
from dockpulse.llm.jaccard_join import jaccard_components
from dockpulse.llm.queries import near_duplicate_components
from tests.llm.texts import (
    deduplicate_by_id,
    make_edge_case_rows,
    make_random_text,
    find_connected_components,
)


def brute_force_clusters(texts, width, threshold_pct):
    def build_shingles(words):
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        return {tuple(words[start : start + width]) for start in starts}

    shingles = {
        doc_id: build_shingles(text.encode().lower().split())
        for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    roots = find_connected_components(shingles, edges)
    return sorted((doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles)


def make_near_duplicates():
    """Generate near-duplicates through successive small edits, so many pairs are near any threshold."""
    rng, texts = random.Random(2), []
    for seed in range(25):
        versions = [make_random_text(rng.choice([4, 12, 30, 60, 150]), seed).split()]
        for _ in range(150 if seed == 1 else 12):
            words = list(rng.choice(versions))
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = make_random_text(
                rng.randrange(3), rng.random()
            ).split()
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        "Two WORDS",
        "two\twords ",
        "É b",
        "é b",
        make_random_text(30_000, "long") + " and more",
    ]
    rng.shuffle(texts)
    return [*make_edge_case_rows(), *enumerate(texts, 100)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_matches_brute_force(corpus, width, percent):
    rows = make_near_duplicates()
    actual = jaccard_components(corpus(rows), width, percent).collect()
    assert sorted(actual) == brute_force_clusters(
        deduplicate_by_id(rows), width, percent
    )


def test_matches_brute_force_with_split_posting_lists_and_small_blocks(
    corpus, as_if_huge, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_BLOCK", 2000)
    monkeypatch.setattr(prefix_index, "ENTRIES_PER_LIST", 8)
    rows = make_near_duplicates()
    actual = jaccard_components(corpus(rows), 2, 85, sketch_slots=512).collect()
    assert sorted(actual) == brute_force_clusters(deduplicate_by_id(rows), 2, 85)


def test_prefix_index_finds_pairs_at_threshold_without_pivots(corpus, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_VOTES_FOR_PIVOT", 99)
    word_counts = [
        (n_shared, a, b)
        for n_shared in range(1, 40)
        for a in range(4)
        for b in range(a + 1)
    ]
    texts = [
        " ".join(
            [f"{pair}-{n}" for n in range(n_shared)]
            + [f"{pair}{side}{n}" for n in range(n_unique)]
        )
        for pair, (n_shared, a, b) in enumerate(word_counts)
        for side, n_unique in (("a", a), ("b", b))
    ]
    actual = jaccard_components(corpus(enumerate(texts)), width=1, percent=90).collect()
    assert sorted(actual) == brute_force_clusters(dict(enumerate(texts)), 1, 90)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_input_or_blank_texts(corpus, rows):
    assert sorted(jaccard_components(corpus(rows)).collect()) == [
        (i, 0, i) for i, _ in rows
    ]


def test_query_matches_brute_force(spark, tiny_data, sample_texts):
    actual = near_duplicate_components(spark, tiny_data).collect()
    assert sorted(actual) == brute_force_clusters(sample_texts, 3, 90)
