"""Queries that run the operators on a data directory's tables, reporting large values as hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.bpe import encode_and_decode
from dockpulse.llm.chat import format_conversations, extract_loss_text, parse_turns
from dockpulse.llm.corpus import (
    select_document_texts,
    new_shared_path,
    read_corpus_table,
)
from dockpulse.llm.embedding_dedup import find_embedding_duplicates
from dockpulse.llm.exact_dedup import find_exact_duplicates
from dockpulse.llm.jaccard_join import jaccard_components
from dockpulse.llm.language import (
    extract_document_evidence,
    fit_text_model,
    identify_languages,
    extract_page_evidence,
)
from dockpulse.llm.packing import pack_documents
from dockpulse.llm.quality import rank_by_labels
from dockpulse.llm.substring_dedup import find_repeated_spans, remove_spans
from dockpulse.llm.token_store import read_token_store, write_token_store
from dockpulse.llm.tokenizing import TOKEN_DTYPE


def stored_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write documents to a token store, read it back and return a summary per document."""
    path = out_dir or new_shared_path(spark, "token_store")
    write_token_store(read_corpus_table(spark, data_dir, "documents"), path, end_id=2)
    tokens = read_token_store(spark, path)
    return tokens.select(
        "doc_id", "start", _n_tokens(), F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1024 tokens and return each piece's position."""
    pieces = pack_documents(read_corpus_table(spark, data_dir, "documents"), end_id=0)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width=3, percent=90
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a threshold of 0.3, holding out 20% of ids from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = rank_by_labels(
        read_corpus_table(spark, data_dir, "documents"), labels, cut_score=0.3
    )
    predicted = F.col("kept").cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "strength"
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document (``doc_id``) and web page (``page_id``)."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pages = extract_page_evidence(
        read_corpus_table(spark, data_dir, "pages"), ["page_id"]
    )
    evidence = extract_document_evidence(documents).unionByName(
        pages, allowMissingColumns=True
    )
    return identify_languages(
        evidence, fit_text_model(documents), ["doc_id", "page_id"]
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of 0.98 or more."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes and summarize the result per document."""
    texts = select_document_texts(read_corpus_table(spark, data_dir, "documents"))
    texts_with_spans = texts.join(
        find_repeated_spans(texts, min_bytes=400), "doc_id", "left"
    )
    n_removed = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
    )
    return texts_with_spans.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.zeroifnull(n_removed).alias("n_removed"),
        F.zeroifnull(F.array_size("spans")).cast("long").alias("n_spans"),
        F.sha2(remove_spans(F.col("text"), F.col("spans")), 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning hashes of its token ids and decoded text."""
    decoded = encode_and_decode(read_corpus_table(spark, data_dir, "documents"))
    return decoded.select(
        "doc_id",
        _n_tokens(),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def audit_chat_formatting(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning hashes of the parsed turns and loss text."""
    parts = format_conversations(turns).withColumn("turns", parse_turns("text"))
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    parsed_part = F.struct(
        "part",
        F.array_join(lines, "").alias("lines"),
        extract_loss_text("text", "loss_spans").alias("loss"),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
    )
    loss_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _n_tokens() -> Column:
    return F.expr(f"length(ids) div {TOKEN_DTYPE.itemsize}").alias("n_tokens")
