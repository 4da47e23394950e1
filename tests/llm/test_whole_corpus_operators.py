"""Exact copies, the manifest and the ranked search, each against a plain loop over small built tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollcall.llm import queries
from rollcall.llm.exact_duplicates import exact_duplicates
from rollcall.llm.lexical_search import search_documents

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def odd_documents() -> list[tuple]:
    """Long runs of one source, sources of one row, copies in other cases, nulls, other scripts and a long text."""
    texts = [None, "", "Ünï Code ÀB", "ünï code Àb", "same Text", "SAME text", "日本語 one two", "x", "one " * 40_000, "\x00a"]
    rows = [(k, texts[k % 10] if k % 3 else f"word{k} one two TWO {k % 7}", "en" if k % 4 else None, "big", k) for k in range(300)]
    rows += [(1000 + k, f"Two words {k}", None, f"s{k}", None) for k in range(19)]
    return rows + [(2000, "alone", "de", None, 5), (2001, "alone", "de", "", 5), (-5, "Alone", "de", "é", 5)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(odd_documents(), DOCS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    items = [("a", "One TWO one"), ("b", None), ("c", ""), ("d", "日本語; unseen"), ("e", "word3 alone words"), ("f", "the same text")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_exact_copies(spark, corpus):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_documents():
        groups[sha((text or "").translate(LOWER))].append(doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), key) for key, ids in groups.items() for i in ids}
    found = queries.exact_copies(spark, corpus)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert set(map(tuple, found.collect())) == expected


def test_one_row_of_each_group_of_copies_stays(spark):
    rows = [(7, "A")] * 5 + [(None, "a"), (None, "b"), (None, "b"), (3, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(1)).withColumn("row", F.lit(2))
    found = exact_duplicates(docs, "doc_id", "text").collect()
    assert len(found) == len(rows)
    assert sorted((r.digest, r.keep_id, r.group_size) for r in found if r.kept) == sorted([(sha("a"), 7, 6), (sha("b"), None, 2), (sha("c"), 3, 1)])


def hash_tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``level`` and, for each of its nodes, the digests left and right of the path."""
    steps = [[] for _ in level]
    below = [[k] for k in range(len(level))]
    while len(level) > 1:
        for k in range(len(level)):
            start = k - k % 16
            for leaf in below[k]:
                steps[leaf].append(("".join(level[start:k]), "".join(level[k + 1 : start + 16])))
        runs = range(0, len(level), 16)
        below = [sum(below[k : k + 16], []) for k in runs]
        level = [sha("".join(level[k : k + 16])) for k in runs]
    return level[0], steps


def test_manifest(spark, corpus):
    def leaf(doc_id, text, lang, source, n_chars):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    sources = defaultdict(list)
    for row in sorted(odd_documents(), key=lambda r: r[0]):
        sources[row[3]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [hash_tree([leaf(*r) for r in sources[s]]) for s in names]
    root, top_steps = hash_tree([subroot for subroot, _ in trees])
    expected = set()
    for name, (subroot, steps), above in zip(names, trees, top_steps):
        for row, own in zip(sources[name], steps):
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1] is not None
            node = leaf(row[0], row[1].translate(LOWER), *row[2:]) if changed else leaf(*row)
            for left, right in own + above:
                node = sha(left + node + right)
            beside = "".join(left + right for left, right in own + above)
            expected.add((row[0], leaf(*row), subroot, root, sha(beside), node, node == root))
    found = queries.manifest_check(spark, corpus)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert set(map(tuple, found.collect())) == expected
    assert {r[-1] for r in expected} == {True, False}


def ranked_by_a_loop(docs: list[tuple], items: list[tuple], best: int = 20) -> set[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counts = {doc_id: Counter(terms(text)) for doc_id, text, *_ in docs}
    counts = {k: c for k, c in counts.items() if c}
    total = sum(c.total() for c in counts.values())
    holders = Counter(term for c in counts.values() for term in c)
    expected = set()
    for item, text in items:
        scores = Counter()
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[term] + 1)))
            for doc_id, c in counts.items():
                level = 75 + 25 * c.total() * len(counts) // total
                scores[doc_id] += weight * (10**9 * c[term] // (1000 * c[term] + 12 * level))
        order = sorted((-score, doc_id) for doc_id, score in scores.items() if score > 0)
        expected |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(order[:best], 1)}
    return expected


def test_ranked_search(spark, corpus):
    items = [tuple(r) for r in queries.read(spark, corpus, "benchmark").collect()]
    found = queries.passages_search(spark, corpus)
    assert [(f.name, f.dataType.simpleString()) for f in found.schema][1:] == [("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    expected = ranked_by_a_loop(odd_documents(), items)
    assert len({r[0] for r in expected}) == 4
    assert set(map(tuple, found.collect())) == expected


def test_ranked_search_in_blocks_of_queries(spark):
    docs = [(k, f"a{k % 9} b{k % 4} c " * (k % 3 + 1)) for k in range(200)]
    items = [(k, f"a{k} b{k % 4} c c") for k in range(12)]
    table = spark.createDataFrame(docs, "id long, text string").withColumn("score", F.lit("x")).repartition(7)
    found = search_documents(table, "id", "text", spark.createDataFrame(items, "id int, text string"), "id", "text", best=5, block_bytes=40)
    assert set(map(tuple, found.collect())) == ranked_by_a_loop(docs, items, 5)


def test_empty_tables(spark, corpus, tmp_path):
    for name, schema in {"documents": DOCS, "benchmark": "item_id string, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.exact_copies, queries.manifest_check, queries.passages_search):
        assert query(spark, str(tmp_path)).collect() == []
    docs, items = (queries.read(spark, str(p), n) for p, n in ((corpus, "documents"), (tmp_path, "benchmark")))
    assert search_documents(docs, "doc_id", "text", items, "item_id", "text").collect() == []


def test_languages_of_held_out_documents(spark, sf_dir):
    found = queries.document_language(spark, sf_dir)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    true = queries.read(spark, sf_dir, "documents").where(r"lang is not null and text rlike '\\p{L}{3}'").select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in found.where("held_out").join(true, "doc_id").collect()]
    assert len(right) > 150 and sum(right) >= 0.95 * len(right)
