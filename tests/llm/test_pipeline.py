"""Tests for the corpus pipeline. All documents, including the low-quality ones, are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linebook.llm.frames import store
from linebook.llm.quality import score_quality
from linebook.llm.queries import QUALITY_THRESHOLD, train_quality_model
from tests.llm.corpus import edge_case_rows, generate_prose, with_clashing_columns
from tests.support.frames import assert_rows_equal, make_dataframe, write_parquet_file

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = generate_prose(500, 60)
ITEM = generate_prose(501, 20)

TEXTS = {seed: generate_prose(seed, 100 + seed) for seed in range(100)}
LOW_QUALITY_TEXTS = {
    seed: "### ".join(generate_prose(seed, 80).upper().split())
    for seed in range(100, 130)
}
INJECTED_TEXTS = {
    200: TEXTS[5].replace(" ", "  ", 1),
    201: f"{generate_prose(201, 70)}\n{PASSAGE} {generate_prose(301, 40)}",
    202: f"{PASSAGE} {generate_prose(202, 90)}",
    203: f"{generate_prose(203, 70)} {ITEM} {generate_prose(303, 40)}",
}


def to_document_rows(rows) -> list[tuple]:
    return [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in rows
    ]


@pytest.fixture
def folder(spark, tmp_path):
    write_parquet_file(
        tmp_path / "documents.parquet",
        to_document_rows((TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).items()),
        DOCUMENTS_SCHEMA,
    )
    labels = [(doc_id, int(doc_id in TEXTS)) for doc_id in range(10, 125)]
    write_parquet_file(
        tmp_path / "labels.parquet", labels, "doc_id bigint, quality int"
    )
    write_parquet_file(
        tmp_path / "benchmark.parquet", [(0, ITEM)], "item_id bigint, text string"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    high_quality = TEXTS | INJECTED_TEXTS
    deduplicated = {
        doc_id: text for doc_id, text in high_quality.items() if doc_id != 200
    }
    passages_removed = {
        doc_id: text.replace(f"{PASSAGE} ", "") for doc_id, text in deduplicated.items()
    }
    decontaminated = {
        doc_id: text for doc_id, text in passages_removed.items() if doc_id != 203
    }

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        (high_quality, deduplicated, passages_removed, decontaminated),
    ):
        docs = store(stage(spark, docs, folder), name)
        assert_rows_equal(docs, to_document_rows(expected.items()))
    assert_rows_equal(
        corpus_pipeline.run(spark, folder),
        corpus_pipeline.pack_sequences(spark, docs, folder).collect(),
    )


def test_quality_filter_scores_new_documents_using_stored_training_data(spark, folder):
    rows = [
        (900, TEXTS[0]),
        (901, LOW_QUALITY_TEXTS[129]),
        (10, LOW_QUALITY_TEXTS[128]),
        (110, TEXTS[1]),
        (None, TEXTS[2]),
    ] * 2
    docs = with_clashing_columns(
        make_dataframe(
            spark, to_document_rows([*rows, (902, None), (903, "")]), DOCUMENTS_SCHEMA
        )
    )
    filtered_docs = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert filtered_docs.dtypes == docs.dtypes and filtered_docs.filter(
        "n_chars IS NULL"
    ).count() in (0, 2)
    assert_rows_equal(
        filtered_docs.filter("n_chars > 0").select("doc_id"),
        [(900,), (110,), (None,)] * 2,
    )


def test_failed_run_resumes_from_incomplete_stage(
    spark, folder, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, folder):
        return docs.withColumn(
            "text", F.raise_error("stopped for the test").cast("string")
        )

    argv = [folder, str(tmp_path / "output")]
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [stages[0], (stages[1][0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(stages[0][0], failing_stage), stages[1]]
    )
    corpus_pipeline.main(argv)
    assert (
        capsys.readouterr().out
        == "quality_classifier: 104 rows\nsimhash_near_dedup: 103 rows\n"
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_handles_edge_case_rows_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(doc_id and doc_id * 10, text) for doc_id, text in edge_case_rows()]
    docs = with_clashing_columns(
        make_dataframe(spark, to_document_rows(rows), DOCUMENTS_SCHEMA)
    )
    result = stage(spark, docs, folder)
    dropped_ids = {"simhash_near_dedup": {1010, 1020}, "substring_dedup": {1050}}.get(
        name, set()
    )
    if name == "quality_classifier":
        scored = score_quality(docs, train_quality_model(spark, folder)).collect()
        dropped_ids = {doc_id for doc_id, _ in rows} - {
            row.doc_id for row in scored if row.score >= QUALITY_THRESHOLD
        }
        assert dropped_ids.isdisjoint({1030, 1050, 1060, None})
    result_rows = result.collect()
    assert {row.doc_id for row in result_rows} == {
        doc_id for doc_id, _ in rows
    } - dropped_ids
    if name != "packing":
        assert result.dtypes == docs.dtypes and set(result_rows) <= set(docs.collect())
    assert_rows_equal(
        stage(spark, make_dataframe(spark, [], DOCUMENTS_SCHEMA), folder), []
    )
