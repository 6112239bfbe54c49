"""Substring join using an n-gram index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.operators.joins import skew_safe_join
from dockpulse.operators.lineage import checkpoint
from dockpulse.session import get_shuffle_partitions

# Sizes are in UTF-8 bytes, which can be sliced in constant time regardless of text length.
NGRAM_SIZES = (0, 1, 2, 3, 4, 8, 16)


def substring_join(
    search_terms: DataFrame, texts: DataFrame, by: Sequence[str], key: str
) -> DataFrame:
    """Join each distinct ``needle`` to the ``texts`` rows in its group whose ``text`` contains it.

    Each search term is compared only with the texts in its group that share its rarest n-gram.
    Any text containing the term also contains that n-gram, so no matches are missed. ``key`` must
    be a unique column of ``texts``.
    """
    sizes = F.lit(list(NGRAM_SIZES))
    max_ngram_size = F.array_max(
        F.filter(sizes, lambda size: size <= F.octet_length("needle"))
    )
    term_ngrams = (
        search_terms.select(*by, "needle")
        .filter("needle IS NOT NULL")
        .distinct()
        .withColumns({"bytes": F.col("needle").cast("binary"), "size": max_ngram_size})
        .select(*by, "needle", _explode_ngram_hashes())
    )
    text_ngrams = (
        texts.repartition(get_shuffle_partitions(texts.sparkSession), key)
        .withColumns({"bytes": F.col("text").cast("binary"), "size": F.explode(sizes)})
        .filter("size <= length(bytes)")
        .select(*by, key, _explode_ngram_hashes())
    )
    join_keys = [*by, "gram"]
    ngram_index = checkpoint(
        skew_safe_join(
            text_ngrams, term_ngrams.select(*join_keys).distinct(), join_keys, "inner"
        )
    )
    rarest_ngrams = (
        term_ngrams.join(ngram_index.groupBy(*join_keys).count(), join_keys, "left")
        .groupBy(*by, "needle")
        .agg(F.min_by("gram", F.zeroifnull("count")).alias("gram"))
    )
    candidates = skew_safe_join(ngram_index, rarest_ngrams, join_keys, "inner").select(
        key, "needle"
    )
    return candidates.join(texts, key).filter("contains(text, needle)")


def _explode_ngram_hashes() -> Column:
    """Explode ``bytes`` into the distinct hashes of its n-grams of length ``size``.

    Hash collisions only add candidates to check; they do not affect the join result.
    """
    starts = "sequence(1, length(bytes) - size + 1)"
    hashes = f"transform({starts}, start -> xxhash64(substr(bytes, start, size)))"
    return F.expr(f"explode_outer(array_distinct({hashes})) AS gram")
