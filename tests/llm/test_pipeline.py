import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import group_rows, collect_dicts
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    deduplicate_by_id,
    make_edge_case_rows,
    make_random_text,
    unpack_token_ids,
)

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, frame, tokenizer, tmp_path, out_dir):
    passage = make_random_text(55, "passage")
    texts = {n: make_random_text(200, n) for n in range(10)}
    texts |= {
        10: "1234 !!",
        11: None,
        12: texts[0].replace(" ", "  "),
        13: texts[1] + " ka lo",
    }
    texts |= {
        14: f"{make_random_text(99, 14)}({passage})",
        15: f"[{passage}]{make_random_text(99, 15)}",
        16: passage,
    }
    rows = [(n, text, "xx", "web", len(text or "")) for n, text in texts.items()]
    frame(DOCUMENTS_SCHEMA, *rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = collect_dicts(
        corpus_pipeline.run(spark, str(tmp_path), out_dir).sort("doc_id", "start")
    )

    for name, dropped_ids in zip(STAGES, [{10, 11}, {12}, {13}, {16}]):
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        stage_rows = sorted(spark.read.parquet(f"{out_dir}/{name}").collect())
        assert [row.doc_id for row in stage_rows] == list(texts)
    texts = {n: text.replace(passage, "") for n, text in texts.items()}
    assert stage_rows == [
        (n, text, "xx", "web", len(text)) for n, text in texts.items()
    ]
    tokens_by_doc = {
        n: b"".join(p["ids"] for p in group)
        for n, group in group_rows(pieces, "doc_id").items()
    }
    assert {
        n: tokenizer.decode(unpack_token_ids(ids)[:-1])
        for n, ids in tokens_by_doc.items()
    } == texts


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows(spark, frame, name):
    dropped_ids = {"language_id": {0, 1, 2}, "exact_dedup": {1}}.get(name, set())
    rows = make_edge_case_rows(3000)
    labelled_rows = [
        (n, text, None if n in (0, None) else f"own{n}", None, None) for n, text in rows
    ]
    docs_df = frame(DOCUMENTS_SCHEMA, *labelled_rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )
    result_df = STAGES[name](spark, docs_df, "unused")
    output_rows = collect_dicts(result_df)
    assert {row["doc_id"] for row in output_rows} == set(
        deduplicate_by_id(rows)
    ) - dropped_ids
    if name != "packing":
        input_rows = collect_dicts(docs_df)
        assert result_df.dtypes == docs_df.dtypes
        assert len(output_rows) == len(deduplicate_by_id(rows)) - len(dropped_ids)
        assert all(row in input_rows for row in output_rows)


def test_empty_input(spark, frame, tmp_path):
    frame(DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
