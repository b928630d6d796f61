import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType()),
                   StructField("source", StringType()), StructField("component", StringType())])


@pytest.fixture()
def make_docs(spark):
    """Documents from (id, text[, lang, source]); ``component`` is a column of no concern to any operator."""
    def make(rows):
        return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "own") for r in rows], DOCS)

    return make


#: Made up for the tests: null, empty, blank, repeated and very long texts, a repeated id and no id.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (4, "another text"), (None, "no id here at all"),
       (5, "a long text of few words " * 4000), (6, "x" * 50_000), (7, "Ünïcödé 漢字 🙂 ends")]
