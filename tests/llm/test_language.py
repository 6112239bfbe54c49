"""Tests for language identification. All URLs and pages here are synthetic."""

import re

import pytest

from dockpulse.llm.language import (
    extract_document_evidence,
    fit_text_model,
    identify_languages,
    extract_page_evidence,
)
from dockpulse.llm.queries import corpus_languages
from tests.helpers import read_table_rows

LANGUAGE_SIGNALS_SCHEMA = (
    "doc_id LONG, text STRING, host STRING, declared STRING, suffix STRING"
)
# Both texts have the same letter count and last word, so that word alone is ambiguous.
ENGLISH = "the quick brown fox hotel"
GERMAN = "ich sehe zwei Pferd hotel"
EITHER = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    rows = [("en", ENGLISH), ("DE", GERMAN), (None, "unlabelled"), ("fr", None)]
    return fit_text_model(spark.createDataFrame(rows, "lang STRING, text STRING"))


def test_each_signal_resolves_ambiguous_text(frame, model, at_any_size):
    background_rows = [
        (GERMAN, "a.wald.test", "de"),
        (ENGLISH, "a.wood.test", "en"),
    ] * 60
    background_rows += [(ENGLISH, "en.wald.test", "en")] * 20 + [
        (GERMAN, "de.wood.test", "de")
    ] * 20
    cases = [
        ((EITHER, None, "de"), "de", True),
        ((EITHER, None, "EN"), "en", True),
        ((EITHER, "example.at", None), "de", True),
        ((EITHER, "example.co.uk", ""), "en", True),
        ((EITHER, "new.wald.test", None), "de", True),
        ((EITHER, "new.wood.test", "xx"), "en", True),
        ((EITHER, "en.wald.test", None), "en", True),
        ((ENGLISH * 20_000, "a.wald.test", "de"), "en", True),
        (("совсем другой язык", "a.wood.test", None), "und", False),
        (("12 34 !!", None, "en"), "en", False),
        ((None, "a.wald.test", None), "de", False),
    ]
    rows = [(None, *signals, "x") for signals in background_rows]
    rows += [(doc_id, *signals, "x") for doc_id, (signals, *_) in enumerate(cases)]
    actual = (
        identify_languages(frame(LANGUAGE_SIGNALS_SCHEMA, *rows), model)
        .sort("doc_id")
        .collect()
    )
    assert all(0 < row.confidence <= 1 for row in actual)
    assert [(row.language, row.accepted) for row in actual[len(background_rows) :]] == [
        c[1:] for c in cases
    ]


def test_extracts_text_host_and_declared_language_from_pages(frame):
    html = "<HTML id=a LANG='de-AT'><script>'</p>'</script><!-- x --><nav>Home</nav>Text&amp;<b"
    rows = (1, "http://u@A.test:80/x", html), (2, None, None)
    pages_df = frame("id LONG, url STRING, html STRING", *rows)
    first, second = extract_page_evidence(pages_df, ["id"]).collect()
    assert (first.text.split(), first.host, first.declared) == (
        ["Text", "<b"],
        "A.test",
        "de",
    )
    assert second == (2, None, None, None)


def test_empty_input_and_untrained_model(frame, model):
    assert identify_languages(frame(LANGUAGE_SIGNALS_SCHEMA), model).collect() == []
    untrained_model = fit_text_model(frame("lang STRING, text STRING"))
    result_df = identify_languages(
        frame(LANGUAGE_SIGNALS_SCHEMA, (1, ENGLISH, None, "en", None)), untrained_model
    )
    assert result_df.collect() == [(1, "und", 1.0, False)]


def test_identifies_100_languages(frame):
    rows = [(n, chr(0x4E00 + 70 * n) * 20, f"l{n}", "one.test") for n in range(100)]
    docs_df = frame("doc_id LONG, text STRING, lang STRING, source STRING", *rows)
    result_df = identify_languages(
        extract_document_evidence(docs_df), fit_text_model(docs_df)
    )
    assert result_df.filter("accepted AND language = 'l' || doc_id").count() == 100


def test_held_out_accuracy(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    holdout_df = docs_df.filter("doc_id % 4 = 0")
    model = fit_text_model(docs_df.filter("doc_id % 4 > 0"))
    predictions = (
        identify_languages(extract_document_evidence(holdout_df), model)
        .join(holdout_df, "doc_id")
        .collect()
    )
    assert (
        sum(row.accepted and row.language == row.lang for row in predictions)
        / len(predictions)
        >= 0.95
    )


def test_query_covers_documents_and_pages(spark, tiny_data, sample_texts):
    predictions = corpus_languages(spark, tiny_data).collect()
    pages = {row["page_id"]: row["html"] for row in read_table_rows(tiny_data, "pages")}
    assert len(predictions) == len(pages) + len(sample_texts)
    assert {row.doc_id for row in predictions if row.accepted} == {*sample_texts, None}
    declared = {
        page_id: re.search('lang="(..)', html)[1] for page_id, html in pages.items()
    }
    assert sum(
        row.language == declared.get(row.page_id) for row in predictions
    ) >= 0.95 * len(pages)
