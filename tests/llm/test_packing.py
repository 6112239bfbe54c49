import zlib
from itertools import accumulate

import numpy as np
import pytest

from dockpulse.llm.packing import assemble_sequences, pack_documents
from dockpulse.llm.queries import packed_pieces
from tests.helpers import group_rows, collect_dicts
from tests.llm.texts import (
    deduplicate_by_id,
    make_edge_case_rows,
    make_random_text,
    unpack_token_ids,
)


def get_contiguous_size(pieces, offset_col):
    pieces = sorted(pieces, key=lambda piece: piece[offset_col])
    *offsets, size = accumulate((piece["length"] for piece in pieces), initial=0)
    assert [piece[offset_col] for piece in pieces] == offsets
    return size


def test_packs_documents_into_expected_layout(corpus):
    lengths = {1: 22, 2: 12, 3: 4, 4: 7, 5: 3, 6: 4}
    docs_df = corpus(
        [(doc_id, " a" * (length - 1)) for doc_id, length in lengths.items()]
    )
    packed_df = pack_documents(docs_df, 0, tiers=(4, 8, 16), step_tokens=16)
    layout_df = packed_df.select(
        "step_id", "tier", "sequence_id", "offset", "doc_id", "start", "length"
    )
    assert sorted(layout_df.collect()) == [
        (0, 4, 0, 0, 3, 0, 4),
        (1, 8, 1, 0, 1, 16, 6),
        (1, 8, 1, 6, 5, 1, 2),
        (1, 8, 2, 0, 4, 0, 7),
        (1, 8, 2, 7, 5, 0, 1),
        (2, 16, 3, 0, 2, 0, 12),
        (2, 16, 3, 12, 6, 0, 4),
        (3, 16, 4, 0, 1, 0, 16),
    ]


def test_packs_each_token_exactly_once(corpus, tokenizer, as_if_huge):
    rows = [
        *make_edge_case_rows(3000),
        *((i, make_random_text(i % 40, i)) for i in range(100, 380)),
    ]
    packed_df = pack_documents(
        corpus(rows), 0, (8, 16, 64), step_tokens=256, pool_pieces=100
    )
    pieces = collect_dicts(packed_df.sort("doc_id", "start"))
    pieces_by_doc = group_rows(pieces, "doc_id")
    assert list(pieces_by_doc) == list(deduplicate_by_id(rows))
    for doc_id, text in deduplicate_by_id(rows).items():
        group, ids = pieces_by_doc[doc_id], [*tokenizer.encode(text).ids, 0]
        assert unpack_token_ids(b"".join(piece["ids"] for piece in group)) == ids
        assert {
            get_contiguous_size(group, "start"),
            *(piece["doc_tokens"] for piece in group),
        } == {len(ids)}

    pieces_by_sequence = group_rows(
        sorted(pieces, key=lambda piece: piece["offset"]), "sequence_id"
    )
    sequences = collect_dicts(
        assemble_sequences(packed_df, pad_id=9).sort("sequence_id")
    )
    assert [sequence["sequence_id"] for sequence in sequences] == list(
        range(len(pieces_by_sequence))
    )
    for sequence in sequences:
        group = pieces_by_sequence[sequence["sequence_id"]]
        padding = [9] * (sequence["tier"] - get_contiguous_size(group, "offset"))
        assert (
            unpack_token_ids(sequence["ids"])
            == unpack_token_ids(b"".join(p["ids"] for p in group)) + padding
        )
    assert (
        sum(sum(sequence["lengths"]) < sequence["tier"] for sequence in sequences) <= 3
    )

    step_tiers = [
        [s["tier"] for s in step] for step in group_rows(sequences, "step_id").values()
    ]
    assert all(len(set(tiers)) == 1 for tiers in step_tiers)
    assert sum(sum(tiers) != 256 for tiers in step_tiers) <= 3


def test_empty_input(corpus):
    assert pack_documents(corpus([]), 0).collect() == []


def test_rejects_tier_that_does_not_divide_step_size(corpus):
    with pytest.raises(ValueError, match="divide"):
        pack_documents(corpus([]), 0, tiers=(100,))


def test_query_checksums_and_padding(spark, tiny_data, sample_texts, tokenizer):
    pieces = collect_dicts(packed_pieces(spark, tiny_data))
    for doc_id, group in group_rows(pieces, "doc_id").items():
        ids = np.array([*tokenizer.encode(sample_texts[doc_id]).ids, 0], "<u4")
        assert get_contiguous_size(group, "start") == len(ids)
        assert all(
            p["ids_crc32"] == zlib.crc32(ids[p["start"] :][: p["length"]])
            for p in group
        )
    sizes = [
        get_contiguous_size(group, "offset")
        for group in group_rows(pieces, "sequence_id").values()
    ]
    assert sum(size not in (128, 256, 512, 1024) for size in sizes) <= 1
