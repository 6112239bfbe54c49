"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is written to Parquet before the next one starts.
All stages except the last preserve the input columns, regardless of their names. Every stage drops
rows with a null ``doc_id``, deduplicates by id (keeping the row with the greatest text), treats
null text as empty, never truncates input text, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.corpus import (
    new_shared_path,
    deduplicate_by_id,
    read_corpus_table,
    checkpoint_with_broadcast_hint,
    text_or_empty,
)
from dockpulse.llm.exact_dedup import find_exact_duplicates
from dockpulse.llm.jaccard_join import jaccard_components
from dockpulse.llm.language import (
    extract_document_evidence,
    fit_text_model,
    identify_languages,
)
from dockpulse.llm.packing import pack_documents
from dockpulse.llm.substring_dedup import find_repeated_spans, remove_spans

SHINGLE_WORDS, SIMILARITY_PERCENT = 5, 80
# Small enough to detect a repeated 50-word passage even when the words are short.
PASSAGE_BYTES = 200
END_ID = 0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    A null ``lang`` or ``source`` does not cause a document to be dropped. If there are no language
    labels to classify against, all documents are kept.
    """
    docs = deduplicate_by_id(docs)
    model = fit_text_model(docs)
    if not model.languages:
        return docs
    return _exclude_documents(
        docs,
        identify_languages(extract_document_evidence(docs), model).filter(
            "NOT accepted"
        ),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the lowest id."""
    docs = deduplicate_by_id(docs)
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates. Empty texts are always kept."""
    docs = deduplicate_by_id(docs)
    components = jaccard_components(docs, SHINGLE_WORDS, SIMILARITY_PERCENT)
    return _exclude_documents(docs, components.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages from each text and recompute ``n_chars``.

    Documents reduced to whitespace are dropped. Documents without repeats are unchanged.
    """
    docs = deduplicate_by_id(docs)
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    with_spans = rows.join(find_repeated_spans(docs, PASSAGE_BYTES), "doc_id", "left")
    remaining_text = remove_spans(
        text_or_empty("row.text"), F.col("spans"), whole_characters=True
    )
    updated_row = F.col("row").withField("text", F.col("left"))
    if "n_chars" in docs.columns:
        n_chars = F.length("left").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    # Drop documents by emitting no rows from inline; a filter would evaluate remove_spans twice.
    rows = F.when(F.col("spans").isNull(), F.array("row"))
    rows = rows.when(F.col("left").rlike(r"\S"), F.array(updated_row))
    return with_spans.withColumn("left", remaining_text.cast("string")).select(
        F.inline(rows)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their segments, including ids, into training sequences."""
    return pack_documents(docs, END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage to a new directory named after it."""
    base_dir = out_dir or new_shared_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    return docs.join(
        checkpoint_with_broadcast_hint(excluded.select("doc_id")), "doc_id", "left_anti"
    ).to(docs.schema)
