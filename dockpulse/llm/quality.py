"""Document quality scoring with a Bradley-Terry model trained on preference pairs.

A document's *strength* is a weighted sum of features of its full text. The probability that one
document is preferred to another is the logistic function of their difference in strength, so the
weights are fitted by logistic regression on feature differences, without an intercept. Strength is
only a ranking; the filtering threshold is a quantile of strength over the whole corpus.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.batches import (
    Batches,
    split_batches,
    flatten_bytes,
    row_sums,
    translate,
)
from dockpulse.llm.corpus import select_document_texts
from dockpulse.llm.hashing import SpanHasher, shingle_sets
from dockpulse.operators.joins import skew_safe_join
from dockpulse.operators.lineage import checkpoint, checkpoint_with_metrics
from dockpulse.operators.ordering import add_global_row_number
from dockpulse.operators.quantiles import collect_quantiles

PAIRS_PER_DOCUMENT = 4
REGULARIZATION = 1e-4
PAIRS_PER_TASK = 100_000

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".?",
    "pauses": ",;:",
    "exclamations": "!",
    "rules": "|_=~",
    "symbols": "#$%&*+<>@^{}",
    "breaks": "\n",
}
QUALITY_FEATURES = (
    *_CHARACTER_CLASSES,
    *("stutter", "repeated_words", "repeated_phrases", "word_length", "length"),
)


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return a checkpointed DataFrame of ``doc_id`` and the ``QUALITY_FEATURES``.

    Features depend only on the document's full text. Null text is treated as empty, with all
    features 0. Rows with a null ``doc_id`` are dropped, and documents are deduplicated by
    ``doc_id``, keeping the maximum text. Empty input returns an empty DataFrame.
    """

    def featurize(batches: Batches) -> Batches:
        hasher = SpanHasher()
        for chunk in split_batches(batches, "text"):
            features = _compute_features(chunk["text"], hasher)
            yield pa.record_batch({"doc_id": chunk["doc_id"]} | features).select(
                ["doc_id", *QUALITY_FEATURES]
            )

    schema = ", ".join(
        ["doc_id LONG", *(f"{name} DOUBLE" for name in QUALITY_FEATURES)]
    )
    return checkpoint(select_document_texts(docs).mapInArrow(featurize, schema))


def fit_bradley_terry(features: DataFrame, preferences: DataFrame) -> dict[str, float]:
    """Fit feature weights on all pairs of ``winner`` and ``loser`` document ids.

    Pairs that reference an unknown document are ignored, and duplicate pairs count each time they
    occur. If there are no pairs, all weights are 0.
    """
    vectors = features.select("doc_id", F.array(*QUALITY_FEATURES))
    pairs = preferences.select("winner", "loser")
    for side in ("winner", "loser"):
        pairs = pairs.join(vectors.toDF(side, f"of_{side}"), side)
    # Spark ML needs both classes. Swapping a pair and flipping its label leaves the loss unchanged.
    label = F.pmod(F.xxhash64("winner", "loser"), F.lit(2))
    sign = 2 * label - 1
    difference = F.zip_with(
        "of_winner", "of_loser", lambda winner, loser: sign * (winner - loser)
    )
    examples, metrics = checkpoint_with_metrics(
        pairs.select(
            label.alias("label"), array_to_vector(difference).alias("features")
        ),
        pairs=F.count("*"),
    )
    if not metrics["pairs"]:
        return dict.fromkeys(QUALITY_FEATURES, 0.0)
    regression = LogisticRegression(
        fitIntercept=False, regParam=REGULARIZATION, tol=1e-5
    )
    model = regression.fit(
        examples.coalesce(math.ceil(metrics["pairs"] / PAIRS_PER_TASK))
    )
    return dict(zip(QUALITY_FEATURES, model.coefficients.toArray().tolist()))


def score_by_quantile(
    features: DataFrame,
    weights: dict[str, float],
    drop_share: float,
    cut_score: float = 0.5,
) -> DataFrame:
    """Score documents, returning ``doc_id``, ``strength``, ``score`` and ``kept``.

    The threshold is the exact ``drop_share`` quantile of all strengths, and ``kept`` is true for
    documents at or above it. The score, from 0 to 1, is the probability of being preferred to a
    fixed baseline, calibrated so that a document at the threshold scores ``cut_score``.
    """
    strengths = _compute_strengths(features, weights)
    shortfall = _strength_quantile(strengths, drop_share) - F.col("strength")
    score = cut_score / (cut_score + (1 - cut_score) * F.exp(shortfall))
    return strengths.withColumn("score", score).withColumn(
        "kept", F.col("score") >= cut_score
    )


def rank_by_labels(
    docs: DataFrame, labels: DataFrame, cut_score: float = 0.5
) -> DataFrame:
    """Train on 0/1 ``quality`` labels for a subset, then score all with ``score_by_quantile``.

    The labelled subset may have a different class balance from the corpus. Its share of 0 labels
    therefore selects a strength quantile within the subset, and the share to drop is the fraction
    of all documents below that strength.

    Null labels are ignored, and an id with conflicting labels counts as 0. Unless both classes are
    present, all documents are kept. See ``extract_text_features`` for null and duplicate handling.
    """
    doc_labels, counts = checkpoint_with_metrics(
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good")),
        good=F.count_if("good"),
        bad=F.count_if(~F.col("good")),
    )
    features = extract_text_features(docs)
    weights = fit_bradley_terry(
        features, _sample_preference_pairs(doc_labels, counts["good"] >= counts["bad"])
    )
    strengths = _compute_strengths(features, weights)
    labelled, metrics = checkpoint_with_metrics(
        strengths.join(doc_labels, "doc_id"),
        poor=F.expr("coalesce(avg(int(NOT good)), 0D)"),
    )
    below_threshold = F.col("strength") < _strength_quantile(labelled, metrics["poor"])
    drop_share = strengths.agg(F.avg(below_threshold.cast("int"))).first()[0] or 0.0
    return score_by_quantile(features, weights, drop_share, cut_score)


def _compute_strengths(features: DataFrame, weights: dict[str, float]) -> DataFrame:
    strength = sum(F.col(name) * weight for name, weight in weights.items())
    return features.select("doc_id", strength.alias("strength"))


def _strength_quantile(strengths: DataFrame, quantile: float) -> float:
    return (
        collect_quantiles(strengths, ["strength"], {"cut": round(quantile, 6)})[
            "strength"
        ]["cut"]
        or 0.0
    )


def _sample_preference_pairs(doc_labels: DataFrame, majority_label: bool) -> DataFrame:
    """Pair each majority-class document with ``PAIRS_PER_DOCUMENT`` minority-class samples."""
    minority = doc_labels.filter(F.col("good") != majority_label).select(
        F.col("doc_id").alias("rival")
    )
    numbered_minority, count = add_global_row_number(minority, ["rival"], "number")
    row_numbers = [
        F.expr(f"pmod(xxhash64(doc_id, {n}), {max(count, 1)}) + 1")
        for n in range(PAIRS_PER_DOCUMENT)
    ]
    majority = doc_labels.filter(F.col("good") == majority_label)
    samples = majority.withColumn("number", F.explode(F.array(row_numbers)))
    pairs = skew_safe_join(samples, numbered_minority, ["number"], "inner")
    column_order = ["doc_id", "rival"] if majority_label else ["rival", "doc_id"]
    return pairs.select(*column_order).toDF("winner", "loser")


def _compute_features(texts: pa.Array, hasher: SpanHasher) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    hashes, word_offsets = words = hasher.words(texts)
    n_words = np.diff(word_offsets)
    equals_previous = np.diff(hashes, prepend=np.uint64(0), append=np.uint64(0)) == 0
    equals_previous[word_offsets] = False

    counts = {
        name: row_sums(
            translate(data, np.isin(np.arange(256), [*chars.encode()])), offsets
        )
        for name, chars in _CHARACTER_CLASSES.items()
    }
    counts["stutter"] = row_sums(equals_previous[:-1], word_offsets)
    for name, width in (("repeated_words", 1), ("repeated_phrases", 3)):
        counts[name] = np.maximum(
            n_words - width + 1 - np.diff(shingle_sets(words, width)[1]), 0
        )
    # Rates are per word. Smoothing the denominator avoids extreme values for very short texts.
    rates = {name: np.log1p(count / (n_words + 5)) for name, count in counts.items()}
    word_length = np.log1p(np.diff(offsets) / (n_words + 1))
    return rates | {"word_length": word_length, "length": np.log1p(n_words)}
