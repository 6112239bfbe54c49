import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from dockpulse.llm import range_coder
from dockpulse.llm.queries import stored_token_ids
from dockpulse.llm.token_store import (
    decode_block,
    encode_block,
    read_token_store,
    write_token_store,
)
from tests.llm.texts import deduplicate_by_id, make_edge_case_rows, unpack_token_ids


def bits_per_id(ids):
    compressed = range_coder.compress(ids)
    assert np.array_equal(range_coder.decompress(compressed), ids)
    return 8 * len(compressed) / max(len(ids), 1)


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 40_000])
@pytest.mark.parametrize("alphabet", [1, 3, range_coder.MAX_ALPHABET])
def test_range_coder_round_trip(count, alphabet):
    bits_per_id(np.random.default_rng(count).integers(alphabet, size=count))


def test_range_coder_uses_each_context_order():
    rng = np.random.default_rng(1)
    skewed_ids = 1000 * rng.geometric(0.5, 200_000)
    assert bits_per_id(skewed_ids) < 2.5
    first_order_ids = np.tile(rng.permutation(250), 800)
    assert bits_per_id(first_order_ids) < 1
    # Every pair of 61 ids occurs once per period, so an order-1 context cannot predict the next id.
    second_order_ids = np.tile(
        np.outer(np.arange(1, 61), np.arange(61)).ravel() % 61, 60
    )
    assert bits_per_id(second_order_ids) < 1.5


def test_rejects_corrupted_block():
    block = bytearray(encode_block(np.array([7]), np.arange(100), np.array([100])))
    block[-9] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        decode_block(bytes(block))


def test_store_round_trip(spark, corpus, tokenizer, out_dir, at_any_size):
    rows = make_edge_case_rows()
    write_token_store(corpus(rows), out_dir, end_id=2, block_ids=20)
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text).ids, 2]
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    actual = sorted(read_token_store(spark, out_dir).collect())
    assert [(r.doc_id, r.start, unpack_token_ids(r.ids)) for r in actual] == list(
        zip(tokens_by_doc, starts, tokens_by_doc.values())
    )

    files = sorted(Path(out_dir).glob("*.parquet"))
    blocks = [
        block for file in files for block in pq.read_table(file)["block"].to_pylist()
    ]
    assert len(blocks) > 4
    assert [doc_id for block in blocks for doc_id in decode_block(block)[0]] == list(
        tokens_by_doc
    )


def test_empty_input(spark, corpus, out_dir):
    write_token_store(corpus([]), out_dir, end_id=2)
    assert read_token_store(spark, out_dir).collect() == []


def test_query_offsets_and_checksums(spark, tiny_data, sample_texts, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*tokenizer.encode(text).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_token_ids(spark, tiny_data).collect()) == expected
