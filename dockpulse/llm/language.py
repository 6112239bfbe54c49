"""Bayesian language identification combining text with page metadata.

    P(language | all)  ∝  P(text | language) · P(declared | language) · P(language | host)

The text likelihood comes from a byte trigram model. The accuracy of the language declared in markup
is estimated from the corpus. The host prior is the language distribution of the host's other texts,
smoothed towards that of its domain, then its top-level domain (TLD), then the corpus; the prior for
a country-code TLD favours that country's language. The ``und`` class has a uniform trigram
distribution and covers unknown languages.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.batches import (
    Batches,
    Ragged,
    split_batches,
    flatten_bytes,
    flatten_lists,
    list_column,
    numbers,
    row_sums,
    translate,
)
from dockpulse.llm.corpus import text_or_empty
from dockpulse.operators.joins import skew_safe_join
from dockpulse.operators.lineage import checkpoint_with_metrics

UNDETERMINED = "und"
MAX_LANGUAGES = 200
MIN_CONFIDENCE = 0.5
# Pseudo-count, in documents, for the parent level's prior; odds boost for a country's language.
SMOOTHING_DOCUMENTS, COUNTRY_ODDS = 20.0, 10.0

# Selected country-code TLDs, grouped by primary language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_SLOT_BITS = 16
_SMOOTHING_WEIGHT = 0.1
_HOST_LEVELS = ("suffix", "domain", "host")
_CASE_FOLD_TABLE = np.array(
    [ord(c.lower()) if c.isalpha() else 0 for c in map(chr, range(128))], np.uint8
)
_CASE_FOLD_TABLE = np.append(_CASE_FOLD_TABLE, np.arange(128, 256, dtype=np.uint8))
_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,9};"


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios relative to ``und`` for each language and trigram hash slot."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def classes(self) -> tuple[str, ...]:
        """The languages followed by ``und``, in the order used by all per-class arrays."""
        return (*self.languages, UNDETERMINED)


def fit_text_model(labelled: DataFrame) -> TextModel:
    """Fit a trigram model per ``lang`` on the full ``text``, ignoring unlabelled rows."""

    def count_trigrams(batches: Batches) -> Batches:
        totals = defaultdict(int)
        for chunk in split_batches(batches, "text"):
            languages = chunk["lang"].dictionary_encode()
            for code, language in enumerate(languages.dictionary.to_pylist()):
                texts = chunk["text"].filter(languages.indices.to_numpy() == code)
                totals[language] += np.bincount(
                    _hash_trigrams(texts)[0], minlength=2**_SLOT_BITS
                )
        for language, counts in totals.items():
            slots = np.flatnonzero(counts[1:]) + 1
            labels = pa.repeat(language, len(slots))
            yield pa.record_batch({"lang": labels, "slot": slots, "n": counts[slots]})

    counts, metrics = checkpoint_with_metrics(
        labelled.select(F.lower("lang").alias("lang"), _padded_text())
        .filter(F.col("lang") != UNDETERMINED)
        .mapInArrow(count_trigrams, "lang STRING, slot LONG, n LONG")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n")),
        languages=F.approx_count_distinct("lang"),
    )
    if metrics["languages"] > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    labels, slots, slot_counts = numbers(counts.toArrow(), "lang", "slot", "n")
    languages, lang_indices = np.unique(labels, return_inverse=True)
    frequencies = np.zeros((len(languages), 2**_SLOT_BITS))
    frequencies[lang_indices, slots] = (
        slot_counts / np.bincount(lang_indices, slot_counts)[lang_indices]
    )
    ratios = (1 - _SMOOTHING_WEIGHT) * frequencies * 2**_SLOT_BITS + _SMOOTHING_WEIGHT
    ratios[:, 0] = 1
    # Each byte appears in three trigrams, so divide by 3 to count its evidence only once.
    return TextModel(tuple(languages), (np.log(ratios) / 3).astype(np.float32))


def extract_page_evidence(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys plus ``text``, ``host`` and ``declared`` parsed from ``url`` and ``html``."""
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    lang_pattern = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
    return pages.select(
        *keys,
        F.regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
        host.alias("host"),
        F.regexp_extract("html", lang_pattern, 1).alias("declared"),
    )


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Return evidence for plain documents, with ``source`` as the host and no declared language."""
    host = F.col("source").cast("string").alias("host")
    return docs.select(
        "doc_id", "text", host, F.lit(None).cast("string").alias("declared")
    )


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("doc_id",),
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each row's keys, predicted ``language``, posterior ``confidence`` and ``accepted``.

    The full text is scored. A row is accepted if it contains letters and a known language reaches
    ``min_confidence``. A null or empty text is classified from the other evidence, but is never
    accepted. A null, empty or unknown ``host`` or ``declared`` is ignored. Ties go to the language
    that sorts first. Each input row produces one output row, so null and duplicate keys are
    preserved and empty input produces empty output.
    """
    prob_sums = F.array(
        *(F.sum(F.col("beliefs")[i]) for i in range(len(model.classes)))
    )
    declared_pos = F.array_position(F.lit(list(model.classes)), F.col("declared"))
    declared_prob = F.when(
        declared_pos < len(model.classes), F.get("beliefs", declared_pos - 1)
    )
    scored, metrics = checkpoint_with_metrics(
        _score_texts(evidence, model, keys),
        declarations=F.count_if(declared_prob.isNotNull() & F.col("has_text")),
        true_declarations=F.zeroifnull(F.sum(declared_prob)),
        beliefs=prob_sums,
    )
    corpus_counts = np.array([(total or 0) + 1 for total in metrics["beliefs"]])
    declared_accuracy = (metrics["true_declarations"] + 1) / (
        metrics["declarations"] + 2
    )

    enriched = scored
    for level in _HOST_LEVELS:
        level_sums = (
            scored.filter(F.col(level).isNotNull())
            .groupBy(level)
            .agg(prob_sums.alias("sums"))
        )
        # Treat a row with a null key at this level as its own group.
        level_columns = {f"{level}_beliefs": F.coalesce("sums", "beliefs")}
        enriched = (
            skew_safe_join(enriched, level_sums, [level])
            .withColumns(level_columns)
            .drop("sums")
        )

    def predict_batches(batches: Batches) -> Batches:
        for batch in batches:
            posteriors = _compute_posteriors(
                batch, model, corpus_counts, declared_accuracy
            )
            labels = pa.array(model.classes).take(posteriors.argmax(axis=1))
            columns = {"language": labels, "confidence": posteriors.max(axis=1)}
            yield pa.record_batch(
                {"keys": batch["keys"], "has_text": batch["has_text"]} | columns
            )

    passthrough_schema = scored.select("keys", "has_text").schema.toDDL()
    is_identified = F.col("has_text") & (F.col("language") != UNDETERMINED)
    accepted = (is_identified & (F.col("confidence") >= min_confidence)).alias(
        "accepted"
    )
    predictions = enriched.mapInArrow(
        predict_batches, f"{passthrough_schema}, language STRING, confidence DOUBLE"
    )
    return predictions.select("keys.*", "language", "confidence", accepted)


def _score_texts(
    evidence: DataFrame, model: TextModel, keys: Sequence[str]
) -> DataFrame:
    """Replace each text with its log-likelihood ratios and text-only class probabilities."""

    def score_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text"):
            slots, offsets = _hash_trigrams(chunk["text"])
            has_text = row_sums(slots > 0, offsets, bool)
            logits = [
                row_sums(log_ratios.take(slots), offsets, np.float32)
                for log_ratios in model.log_ratios
            ]
            logits = np.column_stack([*logits, np.zeros(len(chunk))])
            row_offsets = len(model.classes) * np.arange(len(chunk) + 1)
            scores = {
                "has_text": has_text,
                "logs": list_column(logits.ravel(), row_offsets),
                "beliefs": list_column(
                    (has_text[:, None] * _softmax(logits)).ravel(), row_offsets
                ),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in chunk.column_names[:-1]} | scores
            )

    host = F.nullif(F.lower("host"), F.lit(""))
    # The registered domain is the last two labels, or three for suffixes such as co.uk.
    domain = F.regexp_substr(
        host, F.lit(r"[^.]+\.(?:(?:ac|com?|edu|gov|net|org)\.\w\w|[^.]+)$")
    )
    features = evidence.select(
        F.struct(*keys).alias("keys"),
        F.substring_index(domain, ".", -1).alias("suffix"),
        domain.alias("domain"),
        host.alias("host"),
        F.lower("declared").alias("declared"),
        _padded_text(),
    )
    score_schema = "has_text BOOLEAN, logs ARRAY<DOUBLE>, beliefs ARRAY<DOUBLE>"
    return features.mapInArrow(
        score_batches, f"{features.drop('text').schema.toDDL()}, {score_schema}"
    )


def _compute_posteriors(
    batch: pa.RecordBatch,
    model: TextModel,
    corpus_counts: np.ndarray,
    declared_accuracy: float,
) -> np.ndarray:
    """Compute each row's posterior class probabilities given all the evidence."""

    def get_class_matrix(name: str) -> np.ndarray:
        return flatten_lists(batch[name])[0].reshape(-1, len(model.classes))

    suffixes, declared = numbers(batch, "suffix", "declared")
    suffix_matches = [
        np.isin(suffixes, COUNTRY_SUFFIXES.get(name, ())) for name in model.classes
    ]
    odds = corpus_counts * np.where(np.column_stack(suffix_matches), COUNTRY_ODDS, 1)
    for level in _HOST_LEVELS:
        leave_one_out_counts = np.maximum(
            get_class_matrix(f"{level}_beliefs") - get_class_matrix("beliefs"), 0
        )
        odds = leave_one_out_counts + SMOOTHING_DOCUMENTS * odds / odds.sum(
            axis=1, keepdims=True
        )
    for i, language in enumerate(model.languages):
        odds[declared == language, i] *= declared_accuracy / (
            (1 - declared_accuracy) / len(model.classes)
        )
    return _softmax(get_class_matrix("logs") + np.log(odds))


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _padded_text() -> Column:
    return F.concat(F.lit(" "), text_or_empty(), F.lit(" ")).alias("text")


def _hash_trigrams(padded_texts: pa.Array) -> Ragged:
    """Hash the byte trigram centred on each letter; all other bytes map to slot 0."""
    data, offsets = flatten_bytes(padded_texts)
    folded = np.pad(translate(data, _CASE_FOLD_TABLE), 1).astype(np.uint32)
    trigrams = (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) * (folded[1:-1] > 0)
    return (trigrams * np.uint32(0x9E3779B1) >> 32 - _SLOT_BITS).astype(
        np.int64
    ), offsets
