"""Operators on vectors and whole tables, and the corpus pipeline."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollcall.llm import queries
from rollcall.llm.graph import connected
from rollcall.llm.neighbours import nearest_neighbours
from rollcall.llm.shards import assign_shards
from rollcall.llm.near_duplicates import near_duplicates
from rollcall.llm.repeated_bytes import remove_repeats
from rollcall.llm.repeated_sentences import remove_repeated_sentences


def test_connected_components(spark, out_dir):
    rng = random.Random(1)
    edges = [(k, k + 1) for k in range(30)] + [(100, rng.randint(101, 140)) for _ in range(40)] + [(200, 200)]
    root = {n: n for e in edges[:-1] for n in e}
    for _ in root:
        for a, b in edges[:-1]:
            root[a] = root[b] = min(root[a], root[b])
    got = [tuple(r) for r in connected(spark.createDataFrame(edges, "a long, b long"), out_dir + "/links").collect()]
    assert sorted(got) == sorted(root.items())


def test_neighbours_of_a_small_table_are_exact(spark):
    rng = np.random.default_rng(2)
    vectors = {k: [float(x) for x in rng.normal(size=4).astype(np.float32)] for k in range(60)}
    vectors |= {k: vectors[0] for k in range(60, 90)}  # a common vector: ties go to the smaller id
    odd = {90: None, 91: [0.0] * 4, 92: [math.nan, 1.0, 1.0, 1.0], 93: [1.0, None, 1.0, 1.0], 94: [1.0]}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<float>").withColumn("id", F.lit("x"))
    got = defaultdict(list)
    for r in nearest_neighbours(table, "vec_id", "embedding", F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert set(got) == {k for k in vectors if k % 5 == 0}
    for k, found in got.items():
        exact = sorted((math.dist(vectors[k], v), j) for j, v in vectors.items() if j != k)[:10]
        assert [j for j, _ in found] == [j for _, j in exact]
        assert np.allclose([s for _, s in found], [s for s, _ in exact])


def test_neighbours_recall(spark, tmp_path):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(3000, 16)).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id long, embedding array<float>")
    found = defaultdict(set)
    for r in nearest_neighbours(table, "vec_id", "embedding", F.col("vec_id") % 100 == 0, probes=6).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for k in range(0, 3000, 100):
        distance = ((data - data[k]) ** 2).sum(axis=1)
        distance[k] = np.inf
        hits += len(found[k] & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 300


def test_shards_fit_and_are_stable(spark):
    rng = random.Random(4)
    rows = [(k, "x" * rng.randint(0, 300)) for k in range(2000)] + [(7, "y" * 100)] * 900 + [(None, None), (5000, "z" * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("prefix", F.lit("x"))
    got = assign_shards(docs, "doc_id", "text", 5000).collect()
    assert len(got) == len(rows)
    size, count = defaultdict(int), defaultdict(int)
    for r in got:
        size[r.shard] += r.n_bytes
        count[r.shard] += 1
    assert all(n <= 5000 or count[s] == 1 for s, n in size.items())
    names = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    again = assign_shards(docs.where("doc_id <> 7").orderBy(F.rand(1)), "doc_id", "text", 5000)
    other = assign_shards(docs.where("doc_id <> 7"), "doc_id", "text", 5000)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, other.collect()))


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats, remove_repeated_sentences, assign_shards])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").collect() == []


def test_pipeline_stages_take_effect(spark, small_dir):
    docs = queries.read(spark, small_dir, "documents")
    passage = queries.read(spark, small_dir, "benchmark").first()["text"]
    text = docs.where("text is not null and length(text) > 600").first()["text"]
    key = "AKIA" + "Z8" * 8  # made up for the test
    # Rows made up for the test: no letters, a copy of another document, a benchmark passage, a credential.
    extra = [(-4, "12345 !!!"), (-3, text), (-2, f"{passage} {passage}"), (-1, f"{passage[:20]} {key}"), (None, None)]
    rows = spark.createDataFrame([(k, t, None, None, len(t or "")) for k, t in extra], docs.schema)
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs if name != "language" else docs.union(rows), None
        docs = stage(spark, before, small_dir)
        if name != "tokens":
            assert docs.columns == before.columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        left = {r["doc_id"]: r for r in docs.collect()}
        assert -4 not in left and None not in left
        if name == "near duplicates":
            assert sum(r["text"] == text for r in left.values()) == 1
        if name == "benchmark passages":
            assert -2 not in left and len(left) > 100
        if name == "credentials":
            assert key not in left[-1]["text"] and "[access]" in left[-1]["text"]


def test_different_texts_with_one_id_are_kept(spark, small_dir):
    # Rows made up for the test, with names that the stage uses inside.
    a, b, c = (" ".join(f"{letter}{k}" for k in range(30)) for letter in "abc")
    rows = [(1, a), (1, b), (1, b), (2, a), (None, c), (None, c), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_key", F.lit("x")).withColumn("doc", F.lit("y"))
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, small_dir)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted([(1, a), (1, b), (None, c), (3, None)], key=str)
