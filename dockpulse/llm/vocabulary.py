"""Byte-level BPE vocabularies, read from the JSON files of the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

DEFAULT_FILE = "byte_bpe_50k.json"

# Tokenizer files map these bytes to their own code points, and all others to U+0100 onwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

    The contents are serialized with the tasks, so executors do not need a copy of the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        "utf-8"
    )


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: id-to-bytes and byte-to-id mappings, added tokens and merges by rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    added: dict[str, int]
    merges: np.ndarray

    @classmethod
    def parse(cls, tokenizer_json: str) -> "Vocabulary":
        """Parse tokenizer JSON. Each merge becomes a row of (left id, right id, merged id)."""
        spec = json.loads(tokenizer_json)
        _require_plain_byte_level(spec)
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE}
        char_to_byte |= {
            chr(0x100 + index): byte for index, byte in enumerate(non_printable)
        }

        ids = spec["model"]["vocab"]
        raw_merges = spec["model"]["merges"]
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = {
            ids[text]: bytes(map(char_to_byte.get, text))
            for text in ids
            if text not in added
        }
        tokens |= {token_id: text.encode() for text, token_id in added.items()}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls(
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.binary(),
            ),
            np.array(
                [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
            ),
            added,
            np.array(merges, np.int64).reshape(-1, 3),
        )


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(set(token["content"]) & set(" .,") for token in added)
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves the text as it is"
        )
