"""Url verdicts, mixing, sharding and nearest neighbours."""

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm.mixing import mix_sources, share_budget
from cohortlens.llm.neighbours import nearest_neighbours
from cohortlens.llm.sharding import shard_rows, write_shards
from cohortlens.llm.url_filter import add_domains, host_reputation, judge_urls
from tests.llm.conftest import ODD


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    urls = {"http://Example.COM/en/1?x": "example.com/en/", "https://www.example.com/en/2": "www.example.com/en/",
            "http://notexample.com/en/": "com/", "ftp://a.b.net/es/#t": "net/es/", "http://a.net/fr/": None, "http://a.com": None,
            "no scheme.com/": None, None: None, "": None, "http://a.com/x://b.net/es/": "com/"}
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    judged = {r.url: r for r in judge_urls(pages, spark.createDataFrame([], "host string, good int"), rules).collect()}
    assert {u: r.rule for u, r in judged.items()} == urls
    assert judged["http://Example.COM/en/1?x"].verdict == "block" and judged["http://a.net/fr/"].verdict == "allow"
    assert (judged[None].host, judged[None].path) == ("", "")


def test_reputation_shrinks_towards_the_domain(spark):
    record = {"a.bad.net": (0, 40), "b.bad.net": (1, 40), "good.org": (60, 60), "x.good.org": (1, 1)}
    rows = [(h, int(i < good)) for h, (good, n) in record.items() for i in range(n)] + [("good.org", None)]
    hosts = spark.createDataFrame([(h,) for h in [*record, "new.bad.net", "new.good.org"]], "host string")
    found = {r.host: r for r in host_reputation(hosts, spark.createDataFrame(rows, "host string, good int")).collect()}
    assert found["new.bad.net"].reputation < 0.3 < 0.7 < found["new.good.org"].reputation
    assert found["a.bad.net"].at_most < 0.5 and found["good.org"].labelled == 60


def test_registered_domains(spark):
    domains = {"new.bad.com.tw": "bad.com.tw", "a.b.co.il:80": "b.co.il", "x.y.edu.au": "y.edu.au", "a.b.example.com": "example.com",
               "com.tw": "com.tw", "a.b.c.ck": "b.c.ck", "a.www.ck": "www.ck", "a.b.nosuchsuffix": "b.nosuchsuffix", "": ""}
    hosts = spark.createDataFrame([(h,) for h in domains], "host string")
    assert {r.host: r.domain for r in add_domains(hosts).collect()} == domains
    assert {r.domain for r in add_domains(hosts.filter("host = 'a.b.example.com'"), ["b.example.com"]).collect()} == {"a.b.example.com"}
    record = [(h, good) for h, good in (("a.bad.com.tw", 0), ("www.good.com.tw", 1)) for _ in range(60)]
    pages = spark.createDataFrame([("http://new.bad.com.tw/",), ("http://new.good.com.tw/",)], "url string")
    judged = judge_urls(pages, spark.createDataFrame(record, "host string, good int"), [])
    shares = {r.host: r.reputation for r in judged.collect()}
    assert shares["new.bad.com.tw"] < 0.3 < 0.7 < shares["new.good.com.tw"]


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([(["x", "a"], 10), (["x", "b"], 1000), (["y", "a"], 1000), (["y", None], 1000)],
                                   "path array<string>, capacity long")
    got = dict(map(tuple, share_budget(leaves, {("x",): 1, ("y",): 1}, 400, 2).collect()))
    assert got == {'["x","a"]': 10, '["x","b"]': 190, '["y","a"]': 100, '["y",null]': 100}
    got = dict(map(tuple, share_budget(leaves, {("y",): 0.0}, 5000, 2).collect()))
    assert got == {'["x","a"]': 10, '["x","b"]': 1000}


def test_mix_fills_budgets_in_epochs(make_docs):
    docs = make_docs([(i, "word " * 20, "aa" if i < 100 else "bb", "s") for i in range(1000)])
    mixed = mix_sources(docs, [F.col("lang")], {("aa",): 0.25, ("bb",): 0.75}, 1.0, max_epochs=3)
    sizes = dict(map(tuple, mixed.groupBy("lang").count().collect()))
    assert abs(sizes["aa"] - 250) <= 1 and abs(sizes["bb"] - 750) <= 1
    assert mixed.groupBy("doc_id", "epoch").count().filter("count > 1").isEmpty()
    assert mix_sources(make_docs(ODD), [F.col("lang")], {}, 1.0).count() >= len(ODD) - 3  # texts without tokens may stay out
    assert mix_sources(make_docs([]), [F.col("lang")], {}, 1.0).count() == 0


def test_only_oversized_shards_split(spark):
    rows = [(i, i % 7) for i in range(500)] + [(1000, 2)] * 300 + [(None, 5)] * 50 + [(2000, 999), (2001, None)]
    out = shard_rows(spark.createDataFrame(rows, "k long, size long").repartition(5), "k", "size", 100)
    assert out.count() == len(rows)
    shards = out.groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    assert all(r["size"] is None or r["size"] <= 100 or r["n"] == 1 for r in shards)
    names = sorted(r["shard"] for r in shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert shard_rows(spark.createDataFrame(rows[:9], "k long, size long"), "k", "size", 100).filter("shard <> ''").count() == 0
    assert shard_rows(spark.createDataFrame([], "k long, size long"), "k", "size", 100).count() == 0


def test_written_shards_hold_all_rows_in_a_file_each(make_docs, tmp_path):
    docs = make_docs(ODD + [(i, f"text {i}") for i in range(100, 160)]).withColumn("size", F.octet_length("text"))
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    for limit in (40, 10**9):
        written = write_shards(shard_rows(docs, "doc_id", "size", limit), f"{tmp_path}/shards")
        assert rows(written.drop("shard")) == rows(docs)
        files = written.select("shard", F.input_file_name().alias("file")).distinct().collect()
        assert len(files) == len({f.shard for f in files}) == len({f.file for f in files})
        assert (len(files) > 1) == (limit == 40)
    assert write_shards(shard_rows(docs.limit(0), "doc_id", "size", 40), f"{tmp_path}/none").count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.RandomState(5)
    x = rng.standard_normal((900, 16))
    x[100:180] = x[99]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (None, x[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, every=50, k=5, cell_vectors=64).collect()
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    for q in range(0, 900, 50):
        scores = (unit @ unit[q]).round(12)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and all(abs(r.score - scores[r.id]) < 1e-9 for r in own)
        hits += len(set(best) & {r.id for r in own})
    assert len(found) == 90 and hits >= 81
    assert [r.id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 100] == [99, 101, 102, 103, 104]
    assert nearest_neighbours(table.filter("vec_id < 3")).count() == 2
    assert nearest_neighbours(table.limit(0)).count() == 0
