"""End-to-end tests for the five-stage pipeline, using a corpus with one test case per stage."""

import random

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows, random_text


def write_data_folder(spark, folder, rows, question="no such words"):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(
            [(1, 1, 0)], "doc_id long, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, question)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), docs.columns


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(11)
    texts = {n: random_text(rng, 200) for n in range(1, 7)} | {
        7: random_text(rng, 30_000)
    }
    passage = f"<{random_text(rng, 60)}>"
    question = random_text(rng, 12)
    rows = [
        (1, texts[1]),
        (1, texts[1]),
        (2, texts[1].replace(" ", "  ")),
        (None, texts[2]),
    ]
    rows += [
        (3, texts[3] + passage),
        (4, passage + texts[4]),
        (5, f"{texts[5]} {question}"),
    ]
    rows += [(6, passage), (7, texts[7]), (8, "spam " * 100), *edge_case_rows(100)]
    folder, columns = write_data_folder(spark, tmp_path, rows, question)

    pieces = corpus_pipeline.run(spark, folder, str(tmp_path / "out"))
    outputs = [
        spark.read.parquet(f"{folder}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(output.columns == columns for output in outputs[:-1])
    rows_by_stage = [
        sorted(output.collect(), key=lambda row: row.doc_id or 0)
        for output in outputs[:-1]
    ]
    assert [[row.doc_id for row in stage_rows] for stage_rows in rows_by_stage] == [
        [None, 1, 1, 2, 3, 4, 5, 6, 7],
        [None, 1, 3, 4, 5, 6, 7],
        [None, 1, 3, 4, 5, 7],
        [None, 1, 3, 4, 7],
    ]
    assert [(row.text, row.n_chars, row.key) for row in rows_by_stage[-1]] == [
        (texts[n], len(texts[n]), "key") for n in (2, 1, 3, 4, 7)
    ]
    assert {row.doc_id for row in pieces.collect()} == {None, 1, 3, 4, 7}


def test_resumes_after_failure_and_recomputes_when_input_changes(
    spark, tmp_path, monkeypatch
):
    folder, _ = write_data_folder(spark, tmp_path, [(1, "a"), (2, "b"), (3, "c")])
    stage_calls = []

    def make_stage(name, condition):
        def filter_docs(_spark, docs, _folder):
            stage_calls.append(name)
            return docs.filter(condition)

        return name, filter_docs

    def run_pipeline(last_condition):
        stages = [make_stage("first", "doc_id > 1"), make_stage("last", last_condition)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        output = corpus_pipeline.run(spark, folder, str(tmp_path / "out"))
        return sorted(row.doc_id for row in output.collect())

    with pytest.raises(PySparkException):
        run_pipeline("assert_true(doc_id < 3) IS NULL")
    assert run_pipeline("doc_id != 3") == run_pipeline("doc_id != 3") == [2]
    assert stage_calls == ["first", "last", "last"]

    documents(spark, [(4, "d")]).write.parquet(
        f"{folder}/documents.parquet", mode="append"
    )
    assert run_pipeline("doc_id != 3") == [2, 4]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, [])[0]
    ).isEmpty()
