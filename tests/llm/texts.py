"""Synthetic edge-case texts and pure-Python test helpers."""

import random

import numpy as np

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "trailing spaces  ",
    "  leading spaces",
    "it's they're I'll don'T 'tis",
    "one.\nTwo,\nthree.\n\nFour \nfive.\n six.\n",
    "\nafter a full stop.",
    "\nx",
    "tabs\tand\r\nbreaks\x0b\x0c    wide 　 \x85 \x1c \x00 \x7f",
    "before  <|endoftext|>  after.\n<|endoftext|><|endoftext|> <|endoftext",
    "aaaaaaaaa ========== ........ 00000000000 ababababa",
    "naïve Größe 漢字かな 😀😀 é ٣٤٥ ½",
    "newly assigned letters: a\u088f's \ua7ce's 1\U000323b0's",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "start length ids count size kept score part row spans left family".split()
)

# A null id, a duplicate row, and one id with two conflicting texts and a null.
EDGE_CASE_ID_ROWS = [
    (None, "no id"),
    (-5, "twice"),
    (-5, "twice"),
    (-4, "b"),
    (-4, "a"),
    (-4, None),
]


def make_random_text(n_words, seed):
    """Generate random words from a vocabulary large enough that unrelated texts share no phrase."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vel or in dé ba zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(long_text_words=30_000):
    return [
        *enumerate([*EDGE_CASE_TEXTS, make_random_text(long_text_words, "long")]),
        *EDGE_CASE_ID_ROWS,
    ]


def deduplicate_by_id(rows):
    """Map each non-null id to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
