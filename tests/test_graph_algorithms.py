"""Iterative graph algorithms against brute-force versions on small made-up graphs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.operators.graph_algorithms import _cut, connected_components, label_propagation, pagerank


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    ids = [f"U{i:03d}" for i in range(60)]
    # A long path (many rounds without pointer jumping) plus random chords and isolated pairs.
    edges = [(ids[i], ids[i + 1]) for i in range(0, 25)]
    edges += [tuple(sorted(rng.sample(ids[30:50], 2))) for _ in range(12)]
    edges += [("U055", "U056"), ("U058", "U057")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.id: r.component for r in connected_components(df).collect()}
    assert got == _components(edges)


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("d", "c", 5), ("b", "e", 1)]
    got = {r.id: r.rank for r in pagerank(spark.createDataFrame(edges, "source string, target string, weight long")).collect()}
    nodes = sorted({x for e in edges for x in e[:2]})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[ix[t], ix[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(10000):
        dangling = r[out == 0].sum()
        nxt = 0.15 / n + 0.85 * (m @ np.divide(r, out, out=np.zeros(n), where=out > 0) + dangling / n)
        if np.abs(nxt - r).max() <= 1e-12:
            r = nxt
            break
        r = nxt
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert got[v] == pytest.approx(r[ix[v]], abs=1e-8)


def test_label_propagation_settles_on_dense_groups(spark):
    # Two made-up cliques joined by one weak edge.
    left = [("a", "b", 5), ("a", "c", 5), ("b", "c", 5)]
    right = [("x", "y", 5), ("x", "z", 5), ("y", "z", 5)]
    df = spark.createDataFrame(left + right + [("c", "x", 1)], "a string, b string, weight long")
    got = {r.id: r.community for r in label_propagation(df).collect()}
    assert got["a"] == got["b"] == got["c"]
    assert got["x"] == got["y"] == got["z"]
    assert got["a"] != got["x"]


def test_pagerank_without_edges_is_empty(spark):
    assert pagerank(spark.createDataFrame([], "source string, target string, weight long")).collect() == []


def test_unfinished_components_and_ranks_are_errors(spark):
    chain = spark.createDataFrame([(i, i + 1, 1.0) for i in range(30)], "a long, b long, weight double")
    with pytest.raises(RuntimeError, match="not settled after 1 rounds"):
        connected_components(chain, max_rounds=1)
    with pytest.raises(RuntimeError, match="not settled after 1 rounds"):
        pagerank(chain.withColumnsRenamed({"a": "source", "b": "target"}), max_rounds=1)


def test_packing_a_rounds_values_keeps_its_work_spread(spark):
    work = spark.range(0, 1000, 1, 8).withColumn("task", F.spark_partition_id())
    packed = _cut(work, 1000)
    assert packed.rdd.getNumPartitions() == 1
    assert packed.select("task").distinct().count() == 8


def test_pagerank_computes_its_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(target):
        seen.add(1)
        return target

    edges = spark.createDataFrame([("a", "b", 3), ("b", "c", 1), ("c", "a", 2)], "source string, target string, weight long")
    assert pagerank(edges.withColumn("target", F.udf(count)("target"))).count() == 3
    assert seen.value == 3
