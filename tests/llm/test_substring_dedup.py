import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from dockpulse.llm import substring_dedup
from dockpulse.llm.parcels import deserialize_records
from dockpulse.llm.queries import repeated_passage_removal
from dockpulse.llm.substring_dedup import find_repeated_spans, remove_spans
from dockpulse.llm.suffix_array import RANK_DTYPE, suffix_ranks
from tests.llm.texts import deduplicate_by_id, make_edge_case_rows, make_random_text


def brute_force_duplicate_spans(texts, window_size):
    def iter_windows(data):
        return (
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        )

    counts = Counter(
        window for text in texts.values() for window in iter_windows(text.encode())
    )
    spans = {}
    for doc_id, text in texts.items():
        duplicate_mask = bytearray(len(text.encode()))
        for start, window in enumerate(iter_windows(text.encode())):
            if counts[window] > 1:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans[doc_id] = [run.span() for run in re.finditer(b"x+", duplicate_mask)]
    return {doc_id: doc_spans for doc_id, doc_spans in spans.items() if doc_spans}


def make_overlapping_texts(window_size):
    """Generate texts with overlapping excerpts of one source, many about one window long."""
    rng = random.Random(window_size)
    source = make_random_text(15 * window_size, "source")

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[
            start : start
            + rng.choice(
                [
                    window_size - 1,
                    window_size,
                    window_size + 1,
                    window_size + 9,
                    3 * window_size,
                ]
            )
        ]

    texts = [
        sample_excerpt() + make_random_text(rng.randrange(9), seed) + sample_excerpt()
        for seed in range(60)
    ]
    texts += [sample_excerpt()] * 40 + [
        f"{seed} {source[: 2 * window_size]}{seed}" for seed in range(40)
    ]
    full_text = make_random_text(window_size, "whole")
    texts += [
        full_text,
        full_text[: window_size // 2],
        full_text[window_size // 2 : window_size + 5],
    ]
    texts += [
        "a" * window_size,
        "b" * (window_size + 1),
        "\0" * 3 * window_size,
        "😀" * window_size,
        "😁" + "ab " * window_size,
    ]
    return [
        *make_edge_case_rows(),
        *enumerate(texts, 100),
        (999, make_random_text(30_000, "long")[5000:90_000]),
    ]


def test_suffix_ranks_follow_lexicographic_order(frame):
    rng = random.Random(1)
    strings = [[rng.randint(1, 2) for _ in range(length)] for length in range(28)]
    strings += [[1] * 27] * 9 + [[2**62, 256, 1, 32]]
    strings_df = frame("string LONG, symbols ARRAY<LONG>", *enumerate(strings))
    batches = suffix_ranks(strings_df, sum(map(len, strings)), depth=27).toArrow()
    ranked_suffixes = sorted(
        (rank, strings[string_id][offset:])
        for row_index, string_id in enumerate(batches["bucket"].to_pylist())
        for offset, rank in deserialize_records(
            batches.slice(row_index, 1), RANK_DTYPE
        ).tolist()
    )
    assert len({rank for rank, _ in ranked_suffixes}) == len(ranked_suffixes)
    expected = sorted(
        string[start:] for string in strings for start in range(len(string))
    )
    assert [suffix for _, suffix in ranked_suffixes] == expected


@pytest.mark.parametrize("size", [24, 400])
def test_matches_brute_force(corpus, size):
    rows = make_overlapping_texts(size)
    assert dict(
        find_repeated_spans(corpus(rows), size).collect()
    ) == brute_force_duplicate_spans(deduplicate_by_id(rows), size)


def test_matches_brute_force_with_small_chunks_and_no_broadcast(
    corpus, as_if_huge, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 150)
    rows = make_overlapping_texts(100)
    assert dict(
        find_repeated_spans(corpus(rows), 100).collect()
    ) == brute_force_duplicate_spans(deduplicate_by_id(rows), 100)


def test_merges_ranks_from_many_tasks_into_one_batch_per_string(frame, monkeypatch):
    strings = [[1 + string_id * i % 7 for i in range(60)] for string_id in range(12)]
    strings_df = frame("string LONG, symbols ARRAY<LONG>", *enumerate(strings))
    monkeypatch.setattr("dockpulse.llm.parcels.DIRECT_SENDERS", 1)
    batches = suffix_ranks(strings_df, 12 * 60, depth=3).toArrow()
    assert sorted(batches["bucket"].to_pylist()) == list(range(12))
    assert len(set(deserialize_records(batches, RANK_DTYPE)["rank"])) == 12 * 60


def test_multistage_shuffle_bounds_batch_count_and_preserves_spans(corpus, monkeypatch):
    original_upheld_spans = substring_dedup._upheld_spans
    batch_counts = []

    def upheld_spans_spy(batches_df, n_buckets, min_bytes):
        batch_counts.append(
            (batches_df.count(), n_buckets * batches_df.rdd.getNumPartitions())
        )
        return original_upheld_spans(batches_df, n_buckets, min_bytes)

    monkeypatch.setattr(substring_dedup, "_upheld_spans", upheld_spans_spy)
    monkeypatch.setattr("dockpulse.llm.parcels.DIRECT_SENDERS", 1)
    text = make_random_text(30_000, "long")[5000:90_000]
    rows = [(doc_id, text) for doc_id in range(60)]
    spans = dict(find_repeated_spans(corpus(rows).coalesce(1)).collect())
    assert spans == dict.fromkeys(range(60), [(0, len(text.encode()))])
    assert all(
        n_batches <= n_task_bucket_pairs
        for n_batches, n_task_bucket_pairs in batch_counts
    )


def test_empty_input(corpus):
    assert find_repeated_spans(corpus([])).collect() == []


def test_remove_spans_handles_split_multibyte_characters(frame):
    schema = "text STRING, spans ARRAY<STRUCT<start: LONG, stop: LONG>>"
    df = frame(schema, ("aé-èb", [(2, 5)]), ("untouched", None))
    cleaned_cols = [
        remove_spans(df.text, df.spans, whole_chars) for whole_chars in (False, True)
    ]
    assert df.select(*cleaned_cols).collect() == [
        ("aèb".encode(), b"ab"),
        (b"untouched", b"untouched"),
    ]


def test_query_matches_brute_force(spark, tiny_data, sample_texts):
    spans = brute_force_duplicate_spans(sample_texts, 400)
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        remaining = bytearray(text.encode())
        doc_spans = spans.get(doc_id, [])
        n_bytes = len(text.encode())
        for start, stop in reversed(doc_spans):
            del remaining[start:stop]
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining),
                len(doc_spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert sorted(repeated_passage_removal(spark, tiny_data).collect()) == expected
