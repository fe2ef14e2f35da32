"""Test each corpus pipeline stage. The low-quality text and the credential are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from fleetledger.sources.workspace import materialize
from tests.llm.corpus import make_documents, generate_text

PASSAGE = generate_text(1000, 60)
CLEAN_DOCS = {n: generate_text(n, 150) for n in range(60)}
LOW_QUALITY_DOCS = {
    100 + n: "### ".join(generate_text(100 + n, 150).split()) for n in range(30)
}
INJECTED_DOCS = {
    200: f"{generate_text(200, 100)}\n{PASSAGE}",
    201: f"{PASSAGE}\n{generate_text(201, 100)}",
    202: CLEAN_DOCS[1],
    203: f"changed {CLEAN_DOCS[2]}",
    204: f"{generate_text(204, 150)} password: correct-horse-battery",
    205: generate_text(205, 9000),
    None: generate_text(206, 150),
}


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_changes_only_targeted_documents(spark, data_dir):
    rows = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        (3, CLEAN_DOCS[3]),
        (300, None),
        (301, ""),
    ]
    extra_columns = ["score", "secrets", "removed_lines", "original", "row"]
    docs = make_documents(spark, rows, *extra_columns).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )
    after_line_dedup = CLEAN_DOCS | INJECTED_DOCS | {201: generate_text(201, 100)}
    del after_line_dedup[202]
    after_near_dedup = {
        doc_id: text for doc_id, text in after_line_dedup.items() if doc_id != 203
    }
    after_redaction = after_near_dedup | {
        204: f"{generate_text(204, 150)} password: [SECRET]"
    }
    expected = [
        (CLEAN_DOCS | INJECTED_DOCS, 1),
        (after_line_dedup, 1),
        (after_near_dedup, 0),
        (after_redaction, 0),
    ]

    input_dtypes = docs.dtypes
    for (_, stage), (texts, duplicate_count) in zip(corpus_pipeline.STAGES, expected):
        docs = materialize(stage(spark, docs, data_dir))
        actual = docs.collect()
        assert (
            docs.dtypes == input_dtypes and len(actual) == len(texts) + duplicate_count
        )
        assert {row.doc_id: row.text for row in actual} == texts
        assert all(
            row.n_chars == len(row.text) and list(row[2:7]) == extra_columns
            for row in actual
        )
    pieces = corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == after_redaction.keys()


def test_empty_corpus_produces_no_sequences(spark, data_dir):
    make_documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
