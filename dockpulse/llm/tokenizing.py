"""Text tokenization with a per-task cache, so each distinct word is encoded once.

Between operators, a row's token ids are *packed* into a binary value of little-endian unsigned
32-bit integers, which Spark can copy, slice and hash without processing individual ids.
"""

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dockpulse.llm.batches import (
    Ragged,
    binary_column,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    translate,
)
from dockpulse.llm.vocabulary import Vocabulary

TOKEN_DTYPE = np.dtype("<u4")
TEXT_CHUNK_BYTES = 2**22
REMEMBERED_WORDS = 2**19

_SPACE = ord(" ")
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 64


class WordEncoder:
    """Tokenizes text columns, calling ``encode_texts`` only for words that are not cached.

    Texts are split only where a byte-level BPE always splits, regardless of context: at a space
    followed by visible text, at a full stop or comma after a letter, and after a single line
    break. The ids are therefore identical to those from encoding the whole text. ``encode_texts``
    must return the concatenated token ids of its inputs.
    """

    def __init__(
        self, vocabulary: Vocabulary, encode_texts: Callable[[list[str]], np.ndarray]
    ):
        self._encode_texts = encode_texts
        self._token_sizes = np.diff(flatten_bytes(vocabulary.tokens)[1])
        self._opens_word = np.arange(256) > _SPACE
        self._opens_word[_MULTIBYTE_SPACE_LEAD_BYTES] = False
        self._opens_word[[text.encode()[0] for text in vocabulary.added]] = False
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, TOKEN_DTYPE)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the concatenated token ids and the offsets of each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._word_starts(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        num_cached = len(self._words)
        words = pa.concat_arrays([self._words, binary_column(data, word_offsets)])
        words = words.dictionary_encode()
        new_ids, new_offsets = self._encode_words(words.dictionary[num_cached:])
        ids = np.concatenate([self._ids, new_ids])
        offsets = np.concatenate([self._offsets, len(self._ids) + new_offsets[1:]])
        self._words = words.dictionary[:REMEMBERED_WORDS]
        self._offsets = offsets[: REMEMBERED_WORDS + 1]
        self._ids = ids[: self._offsets[-1]]

        word_indices = words.indices[num_cached:].to_numpy().astype(np.int64)
        sizes = np.diff(offsets)[word_indices]
        first_words = np.searchsorted(word_offsets, text_offsets)
        return (
            ids[concat_ranges(offsets[word_indices], sizes)],
            sizes_to_offsets(sizes)[first_words],
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        can_start_word = translate(data, self._opens_word)
        is_letter = (data | 0x20) - ord("a") < 26
        is_punct = (data == ord(".")) | (data == ord(","))
        starts = np.zeros(len(data) + 2, bool)
        starts[:-3] = (data[:-1] == _SPACE) & can_start_word[1:]
        starts[1:-2] |= is_letter[:-1] & is_punct[1:]
        starts[2:-2] |= is_punct[:-2] & (data[1:-1] == ord("\n")) & can_start_word[2:]
        # Clear positions next to text boundaries, where the rules read bytes from an adjacent text.
        starts[offsets - 1] = starts[offsets + 1] = False
        return starts

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words in concatenated runs, recovering per-word offsets from token byte lengths."""
        data, offsets = flatten_bytes(words)
        is_run_start = ~self._word_starts(data, offsets)[offsets]
        is_run_start[::_WORDS_PER_CALL] = True
        runs = binary_column(data, offsets[is_run_start]).cast(pa.string())
        ids = self._encode_texts(runs.to_pylist()).astype(TOKEN_DTYPE)
        return ids, np.searchsorted(sizes_to_offsets(self._token_sizes[ids]), offsets)


def build_library_encoder(tokenizer_json: str, vocabulary: Vocabulary) -> WordEncoder:
    """Build an encoder backed by ``tokenizers``, without special tokens, truncation or padding."""
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[str]) -> np.ndarray:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_DTYPE
        )

    return WordEncoder(vocabulary, encode_texts)


def append_end_id(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> Ragged:
    """Append ``end_id`` to each row's token ids."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
