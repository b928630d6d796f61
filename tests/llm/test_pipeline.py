"""The corpus stages one after the other, on made-up documents with odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import ODD
from tests.llm.test_text_models import prose


@pytest.fixture()
def corpus(spark, make_docs, tmp_dir):
    """Two languages, every tenth document toxic, the first ones copied, and odd rows; with columns that stages use themselves."""
    rows = [(i, prose(("aa", "bb")[i % 2], i) + (" you idiot" if i % 10 == 0 else " you see"), ("aa", "bb")[i % 2], f"src{i % 3}") for i in range(100, 500)]
    docs = make_docs(rows + [(1000 + i, *row[1:]) for i, row in enumerate(rows[:50])] + ODD)
    docs = docs.withColumns({c: F.lit("own") for c in ("toxicity", "lang_pred", "lang_bits", "epoch", "content", "row")})
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(100, 500)], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    return tmp_dir


def test_stages(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, corpus), "stage")
        assert docs.columns == columns and docs.filter("toxicity = 'own' and lang_pred = 'own' and epoch = 'own'").count() == docs.count()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert set(range(100, 500)) <= kept["language"] and not {1, 2, 3} & kept["language"]
    assert {i for i in kept["toxicity"] if i and 100 <= i < 500} == {i for i in range(100, 500) if i % 10}
    assert not {i for i in kept["near copies"] if i and i >= 1000} and len([i for i in kept["near copies"] if i and 100 <= i < 500]) == 360
    assert kept["mix"] < kept["near copies"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept["mix"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), corpus).count() == 0
