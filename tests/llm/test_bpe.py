from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockpulse.llm import tokenizing
from dockpulse.llm.batches import list_column
from dockpulse.llm.bpe import decode_documents, encode_documents, encode_texts
from dockpulse.llm.queries import bpe_round_trip
from dockpulse.llm.tokenizing import WordEncoder, build_library_encoder
from dockpulse.llm.vocabulary import Vocabulary, read_tokenizer
from tests.llm.texts import make_edge_case_rows, make_random_text, unpack_token_ids

TEXT_FRAGMENTS = [*"aab.,'sé1 \n\t  <", " ", ".\n", "<|endoftext|>", "'re"]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=6
)


@pytest.fixture(scope="module", params=["pair index", "library"])
def encoder(request):
    vocabulary = Vocabulary.parse(read_tokenizer())
    if request.param == "library":
        return build_library_encoder(read_tokenizer(), vocabulary)
    return WordEncoder(vocabulary, lambda texts: encode_texts(texts, vocabulary))


def assert_matches_reference_tokenizer(encoder, tokenizer, texts):
    actual = list_column(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert_matches_reference_tokenizer(encoder, tokenizer, texts)


def test_words_are_reencoded_when_cache_limit_is_exceeded(
    encoder, tokenizer, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 20)
    for seed in (1, 2, 1):
        assert_matches_reference_tokenizer(
            encoder, tokenizer, [make_random_text(300, seed)]
        )


def test_round_trip_preserves_edge_case_rows(corpus, tokenizer):
    rows = make_edge_case_rows()
    actual = decode_documents(encode_documents(corpus(rows))).collect()
    expected = [
        (doc_id, tokenizer.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert sorted(
        repr((r.doc_id, unpack_token_ids(r.ids), r.text)) for r in actual
    ) == sorted(map(repr, expected))


def test_decoding_arbitrary_ids_matches_reference_tokenizer(frame, tokenizer):
    id_sequences = [tokenizer.encode("😀 ok").ids[1:], [64, 99_999, 50_256], []]
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes())
        for doc_id, ids in enumerate(id_sequences)
    ]
    decoded_df = decode_documents(
        frame("doc_id LONG, ids BINARY", *rows, (9, None))
    ).sort("doc_id")
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert [row.text for row in decoded_df.collect()] == [*expected, ""]


def test_empty_input(corpus):
    assert decode_documents(encode_documents(corpus([]))).collect() == []


def test_rejects_tokenizer_with_normalizer():
    tokenizer_json = read_tokenizer().replace(
        '"normalizer":null', '"normalizer":{"type":"Lowercase"}'
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        Vocabulary.parse(tokenizer_json)


def test_query_digests(spark, tiny_data, sample_texts, tokenizer):
    expected = [
        (doc_id, len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for doc_id, text in sample_texts.items()
        for ids in [np.array(tokenizer.encode(text).ids, "<u4")]
    ]
    assert sorted(bpe_round_trip(spark, tiny_data).collect()) == sorted(expected)
