"""The five stages on made-up documents: what each removes, and that it leaves the rest alone."""

import random

import pytest
from conftest import data_dir

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").where("length(text) > 400").limit(60)
    return spark.createDataFrame(table.collect(), table.schema)


def test_odd_rows_pass_every_stage(spark, docs):
    extra = [(None, docs.first().text + " more", "en", "a", 1), (None, None, None, None, None), (1, "", "en", None, 0), (1, "12 ...", None, "a", 6), (10**6, "one", "en", "a", 3)]
    rows = docs.union(spark.createDataFrame(extra, SCHEMA)).union(docs.limit(5))
    for name, function in corpus_pipeline.STAGES:
        rows = spark.createDataFrame(function(spark, rows, data_dir("sf0.001")).collect(), None if name == "write_tokens" else rows.schema)
        assert rows.count() > 0
        assert name == "write_tokens" or rows.columns == docs.columns


def test_documents_without_labels_stay(spark):
    rows = [(1, "some words", None, "a", 10), (2, "12 ...", None, "a", 6), (3, None, None, "a", 0), (4, "ж", None, "a", 1)]
    kept = stage("identify_language")(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 4]


def test_one_of_each_group_stays(spark, docs):
    draw = random.Random(1)
    texts = [" ".join(f"w{draw.randint(0, 9999)}" for _ in range(300)) for _ in range(4)]
    rows = [(5, texts[0], "en", "a", 1), (3, texts[0], "en", "a", 1), (3, texts[1], "en", "a", 1), (3, texts[1], "en", "b", 1), (None, texts[2], "en", "a", 1), (None, texts[3], "en", "a", 1), (9, texts[3].upper(), "en", "a", 1)]
    got = stage("drop_near_copies")(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, texts.index(r.text.lower())) for r in got) == [(0, 2), (3, 0), (3, 1), (9, 3)]


def test_no_documents(spark):
    rows = spark.createDataFrame([], SCHEMA)
    for _, function in corpus_pipeline.STAGES:
        assert function(spark, rows, data_dir("sf0.001")).count() == 0
