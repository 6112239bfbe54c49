import zlib

import pytest

from dockpulse.llm.quality import (
    fit_bradley_terry,
    rank_by_labels,
    score_by_quantile,
    extract_text_features,
)
from dockpulse.llm.queries import quality_scores
from tests.helpers import read_table_rows
from tests.llm.texts import deduplicate_by_id, make_edge_case_rows, make_random_text

LABELS_SCHEMA = "doc_id LONG, quality INT"


def test_learns_full_ranking_from_adjacent_pairs(corpus, frame):
    words = make_random_text(100, 1).split()
    texts = [
        " ".join([word + "#" for word in words[:n]] + words[n:])
        for n in range(0, 100, 5)
    ]
    features_df = extract_text_features(corpus(enumerate(texts)))
    pairs_df = frame(
        "winner LONG, loser LONG", *((n, n + 1) for n in range(0, 20, 2)), (None, 77)
    )
    scored_df = score_by_quantile(
        features_df, fit_bradley_terry(features_df, pairs_df), drop_share=0.25
    )
    ranked_rows = scored_df.sort("strength", ascending=False).collect()
    assert [(row.doc_id, row.kept) for row in ranked_rows] == [
        (n, n < 15) for n in range(20)
    ]


def test_scores_edge_case_rows(corpus, frame):
    rows = [
        *make_edge_case_rows(),
        *(
            (n, make_random_text(60, n) if n % 3 else "BUY!! " * n)
            for n in range(100, 160)
        ),
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(100, 130)] + [
        (None, 1),
        (0, None),
        (102, 1),
    ]
    scored_df = rank_by_labels(corpus(rows), frame(LABELS_SCHEMA, *labels))
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert sorted(scores) == list(deduplicate_by_id(rows))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1]
    holdout_ids = range(130, 160)
    assert max(scores[n] for n in holdout_ids if n % 3 == 0) < min(
        scores[n] for n in holdout_ids if n % 3
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_keeps_all_documents_with_equal_scores_without_preference_pairs(
    corpus, frame, rows
):
    scored_df = rank_by_labels(
        corpus(rows), frame(LABELS_SCHEMA, (1, 0)), cut_score=0.3
    )
    assert sorted(scored_df.collect()) == [
        (doc_id, 0.0, 0.3, True) for doc_id, _ in rows
    ]


def test_held_out_accuracy(spark, small_data):
    scored_by_id = {
        row.doc_id: row for row in quality_scores(spark, small_data).collect()
    }
    assert len(scored_by_id) == len(read_table_rows(small_data, "documents"))
    for doc_id, row in scored_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    labels = [
        row
        for row in read_table_rows(small_data, "labels")
        if scored_by_id[row["doc_id"]].held_out
    ]
    n_correct = sum(
        scored_by_id[row["doc_id"]].predicted == row["quality"] for row in labels
    )
    assert n_correct / len(labels) >= 0.95
