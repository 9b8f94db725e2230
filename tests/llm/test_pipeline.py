"""The corpus pipeline on made-up documents: each stage's decision takes effect."""

import os

import pytest

import corpus_pipeline
from flowscope.llm.pieces import decode_tokens, default_model


def test_stages_on_stored_documents(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        sizes.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
            before = docs
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] == sizes[5] > 0.5 * sizes[0]
    assert docs.filter("not same").count() == 0
    back = {r.doc_id: r.text for r in decode_tokens(docs, default_model()).collect()}
    assert back == {r.doc_id: r.text for r in before.collect()}


def test_one_row_of_each_document_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, "b"), (1, text, "a"), (1, text, "a"), (2, text, "c"), (3, "other words", "d"), (None, "x", "e"), (None, "x", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [tuple(r) for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, text, "a"), (3, "other words", "d"), (None, "x", "e"), (None, "x", "e")], key=str)


# Names that the stages use themselves, and one that SQL would have to quote.
CLASHING = "doc_id long, text string, score string, row int, number int, n_hit string, `my col` string"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_clashing_columns_and_empty_tables(spark, data_dir, name, stage):
    folder = os.path.join(data_dir, "sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    text = spark.read.parquet(f"{folder}/documents.parquet").filter("length(text) > 500").first().text
    rows = [(i, t, "a", 7, 8, "b", "c") for i, t in [(1, text), (2, None), (3, ""), (None, item)]]
    got = stage(spark, spark.createDataFrame(rows, CLASHING), folder)
    assert got.columns == ["doc_id", "text", "score", "row", "number", "n_hit", "my col"]
    kept = got.collect()
    assert {tuple(r)[2:] for r in kept} <= {("a", 7, 8, "b", "c")}
    assert (None in [r.doc_id for r in kept]) == (name != "benchmarks") or name == "quality"
    assert stage(spark, spark.createDataFrame([], CLASHING), folder).count() == 0
