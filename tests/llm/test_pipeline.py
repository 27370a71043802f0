import pytest

from loglens.config import run_folder

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def stages(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        path = run_folder(spark, "stage")
        stage(spark, docs, "").write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        yield name, before, docs


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    source = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = {}
    for name, before, after in stages(spark, source):
        rows[name] = after.count()
        if name != "training sequences":
            assert after.columns == source.columns
        if name == "known language":
            assert rows[name] >= 0.99 * before.count()
    assert rows["without near copies"] < rows["unrepeated lines"]
    assert rows["training sequences"] > rows["mixed sources"]


def test_stages_accept_odd_and_empty_tables(spark, odd_docs, no_docs):
    extra = odd_docs.selectExpr("*", "'x' AS row", "1 AS score", "'y' AS doc", "2 AS component", "'z' AS mix_source")
    for docs in (extra, no_docs):
        for name, before, after in stages(spark, docs):
            if name != "training sequences":
                assert after.columns == docs.columns
            assert (after.count() == 0) == (docs is no_docs)


def test_copies_leave_no_empty_documents(spark, make_docs):
    docs = make_docs(["a\nb\nc", "a\nb\nc", "one line", "one line", "", None, "a\nb\nc\nd"])
    kept = corpus_pipeline.unrepeated_lines(spark, docs, "").select("doc_id", "text").collect()
    assert {r.doc_id: r.text for r in kept} == {0: "a\nb\nc", 2: "one line", 4: "", 5: None, 6: "d"}
