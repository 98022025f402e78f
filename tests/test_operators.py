"""Distributed operators against brute force on inputs built here (made up for the test)."""

import random

from pyspark.sql import functions as F

from graphloom.operators.graph import connected_components, top_k_per_group
from graphloom.operators.identity import assign_dense_ids, first_occurrences, lookup_split_hot, rank_within
from graphloom.operators.writer_hook import index_feed, write_with


def test_dense_ids_are_exact_and_repeatable(spark):
    keys = [f"k{i:05d}" for i in random.Random(7).sample(range(100000), 3000)]
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    a = {r.key: r.vid for r in assign_dense_ids(df, ["key"], "vid", 100).collect()}
    b = {r.key: r.vid for r in assign_dense_ids(df.repartition(3), ["key"], "vid", 100).collect()}
    assert sorted(a.values()) == list(range(100, 3100))
    assert a == b
    assert [a[k] for k in sorted(keys)] == list(range(100, 3100))


def test_rank_within_groups(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2, 3, 3, 3, 3]), i) for i in rng.sample(range(10000), 2000)]  # group 3 is hot
    df = spark.createDataFrame(rows, "g long, r long").repartition(5)
    got = {(x.g, x.r): x.pos for x in rank_within(df, "g", "r", "pos").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for pos, r in enumerate(sorted(r for gg, r in rows if gg == g)):
            want[(g, r)] = pos
    assert got == want


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(1, 301))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    edges += [(i, i + 1) for i in range(100, 160)]  # a long chain
    edges += [(5, n) for n in range(200, 260)]      # a hub
    ndf = spark.createDataFrame([(n,) for n in nodes], "vertex_id long")
    edf = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex_id: r.component for r in connected_components(ndf, edf).collect()}
    assert got == _brute_components(nodes, edges)


def test_top_k_per_group_matches_sorting(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b"]), i, float(rng.randint(0, 50))) for i in range(500)]  # many ties
    df = spark.createDataFrame(rows, "g string, id long, total double")
    got = sorted((r.g, r.rank, r.id) for r in top_k_per_group(df, ["g"], [F.col("total").desc(), F.col("id")], 7, "id", 4).collect())
    want = []
    for g in ("a", "b"):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:7]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_hot_key_lookup_equals_plain_join(spark):
    rows = [("hot", i) for i in range(900)] + [(f"k{i % 50}", i) for i in range(900, 1000)]
    big = spark.createDataFrame(rows, "key string, rid long")
    lookup = big.groupBy("key").agg(F.count(F.lit(1)).alias("uses")).withColumn("val", F.length("key"))
    got = sorted(tuple(r) for r in lookup_split_hot(big, lookup, ["key"], "uses").select("key", "rid", "val").collect())
    want = sorted(tuple(r) for r in big.join(lookup.drop("uses"), "key").select("key", "rid", "val").collect())
    assert got == want


def test_first_occurrence_supplies_properties(spark):
    df = spark.createDataFrame([("u", 3, "late"), ("u", 1, "early"), ("v", 2, "only")], "k string, o long, p string")
    got = {r.k: (r.p, r.n) for r in first_occurrences(df, ["k"], F.col("o"), ["p"], "n").collect()}
    assert got == {"u": ("early", 2), "v": ("only", 1)}


def test_writer_hook_keeps_every_response(spark):
    docs = spark.createDataFrame([(1, "g", 10, "a"), (2, "g", 10, "b")], "record_id long, graph_name string, batch_id long, who string")

    def writer(doc):
        if doc["who"] == "b":
            raise RuntimeError("refused")  # a writer failure, made up for the test
        return {"result": '{"id-a": 7}'}

    responses = write_with(docs, writer)
    got = {r.record_id: (r.ok, r.result) for r in responses.collect()}
    assert got == {1: (True, '{"id-a": 7}'), 2: (False, None)}
    assert [tuple(r) for r in index_feed(responses).select("graph_name", "identity", "vertex_id", "batch_id").collect()] == [("g", "id-a", 7, 10)]
