"""Rank all documents for each of a set of queries by the terms that they share.

The search runs in reverse: the queries are indexed, and the documents stream by.
An inverted index from terms to queries goes to every task. The first pass counts,
in each document, the terms that any query has; from these come the statistics of
the corpus. The second pass sends the term counts of each document through the
index and keeps the best documents of each query in a heap of fixed size. At last
the heaps of all tasks are merged.

Documents are never shuffled, and a task holds one batch and its heaps. Queries are
indexed in blocks of about ``BLOCK_BYTES`` of text, one after the other, so neither
the driver nor a task ever holds them all.

Terms are runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased.
They are told apart by a 64-bit hash and their length: among 10^10 different terms, one
is taken for one of 10,000 query terms with a chance of about 1 in 200,000.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.hashing import LOWER, SliceHash, batch_texts, pieces, word_table, words
from rollcall.sources.sinks import new_run_dir, write_snapshot

BEST = 20
BLOCK_BYTES = 4 << 20
# Scores that are held at once while documents stream by.
SCORES = 1 << 20

TERM_BYTES = word_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

# A term's weight is this many times its logarithmic rarity, rounded down.
WEIGHT_SCALE = 1000
# The two settings of BM25: b = 0.25 in percent, k1 = 1.2 in tenths.
LENGTH_PERCENT = 25
SATURATION = 12
# A term's gain is at most a million.
GAIN_SCALE = 1_000_000_000


@dataclass
class TermIndex:
    """The inverted index of a block of queries. Terms are numbered in the order of their hashes."""

    queries: list
    hashes: np.ndarray
    lengths: np.ndarray
    first: np.ndarray  # per term, its first posting
    query: np.ndarray  # per posting, the query and how often it has the term
    repeats: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> TermIndex:
        queries = list(dict.fromkeys(ids))
        number = {q: k for k, q in enumerate(queries)}
        hashes, lengths, row = term_hashes(*batch_texts(pa.array(texts, pa.large_string())))
        known, one, term = np.unique(hashes, return_index=True, return_inverse=True)
        query = np.array([number[i] for i in ids], np.int64)[row]
        postings, repeats = np.unique(term * max(1, len(queries)) + query, return_counts=True)
        term, query = np.divmod(postings, max(1, len(queries)))
        return cls(queries, known, lengths[one], np.searchsorted(term, np.arange(len(known) + 1)), query, repeats)

    def find(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the terms are indexed, and their numbers."""
        if not len(self.hashes):
            return np.zeros(len(hashes), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = (self.hashes[at] == hashes) & (self.lengths[at] == lengths)
        return known, at[known]


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, length in bytes and row of every term."""
    start, end, first = words(data, offsets, TERM_BYTES)
    return SliceHash(LOWER[data]).slices(start, end), end - start, np.repeat(np.arange(len(offsets) - 1), np.diff(first))


def query_blocks(queries: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[TermIndex]:
    table = queries.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    total = table.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes)
    for k in range(n):
        rows = table.where(F.pmod(F.xxhash64("id"), F.lit(n)) == k).collect()
        yield TermIndex.of([r["id"] for r in rows], [r["text"] for r in rows])


def count_terms(docs: DataFrame, id_col: str, text_col: str, index: TermIndex) -> DataFrame:
    """(id, n_terms, terms, counts): the length of each document in terms, and its indexed terms."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("struct<n_terms:long,terms:array<int>,counts:array<int>>")
    def count(column: pa.Array) -> pa.Array:
        lengths, terms, counts, sizes = [], [], [], [np.zeros(1, np.int64)]
        width = max(1, len(shared.value.hashes))
        for _, _, data, offsets in pieces(column):
            hashes, length, row = term_hashes(data, offsets)
            known, term = shared.value.find(hashes, length)
            pairs, n = np.unique(row[known] * width + term, return_counts=True)
            row_of, term = np.divmod(pairs, width)
            lengths.append(np.bincount(row, minlength=len(offsets) - 1))
            sizes.append(np.bincount(row_of, minlength=len(offsets) - 1))
            terms.append(term)
            counts.append(n)
        none = np.zeros(0, np.int64)
        ends = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([none, *v]), pa.int32())) for v in (terms, counts)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([none, *lengths]), pa.int64()), *lists], names=["n_terms", "terms", "counts"])

    return docs.select(F.col(id_col).cast("long").alias("id"), count(F.col(text_col)).alias("c")).select("id", "c.*")


class Heaps:
    """The best documents of every query seen so far: higher scores first, then smaller ids."""

    def __init__(self, n_queries: int, best: int):
        self.best = best
        self.heaps = [[] for _ in range(n_queries)]
        # What a document must beat: at first any score above 0.
        self.score = np.zeros(n_queries, np.int64)
        self.id = np.full(n_queries, np.iinfo(np.int64).min)

    def update(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in documents with their scores for every query."""
        better = (scores > self.score) | ((scores == self.score) & (ids[:, None] < self.id))
        for row, query in zip(*(k.tolist() for k in np.nonzero(better))):
            heap, entry = self.heaps[query], (int(scores[row, query]), -int(ids[row]))
            if len(heap) < self.best:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.best:
                self.score[query], self.id[query] = heap[0][0], -heap[0][1]

    def table(self) -> pa.RecordBatch:
        rows = [(query, -id_, score) for query, heap in enumerate(self.heaps) for score, id_ in heap]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query", "id", "score"])


def best_in_task(counted: DataFrame, index: TermIndex, weights: np.ndarray, n_docs: int, total_terms: int, best: int) -> DataFrame:
    """(query, id, score): the best documents of each query within each task."""
    shared = counted.sparkSession.sparkContext.broadcast((index, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        n_queries = len(index.queries)
        heaps = Heaps(n_queries, best)
        step = max(1, SCORES // max(1, n_queries))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                ids, length = (part[c].to_numpy(zero_copy_only=False) for c in ("id", "n_terms"))
                level = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * n_docs // max(1, total_terms)
                row = np.repeat(np.arange(len(part)), np.diff(part["terms"].offsets.to_numpy()))
                term, count = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                gain = weights[term] * (GAIN_SCALE * count // (1000 * count + SATURATION * level[row]))
                # From each term of a document to all queries that have it.
                n = np.diff(index.first)[term]
                posting = np.arange(n.sum()) + np.repeat(index.first[term] - np.cumsum(n) + n, n)
                scores = np.zeros(len(part) * n_queries, np.int64)
                np.add.at(scores, np.repeat(row, n) * n_queries + index.query[posting], np.repeat(gain, n) * index.repeats[posting])
                heaps.update(ids, scores.reshape(len(part), n_queries))
        yield heaps.table()

    return counted.where("id is not null and n_terms > 0").mapInArrow(search, "query long, id long, score long")


def ranked(rows: DataFrame, keys: list[str], best: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search_documents(
    docs: DataFrame, id_col: str, text_col: str, queries: DataFrame, query_id_col: str, query_text_col: str, best: int = BEST, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(query_id, rank, id, score): the ``best`` documents of every query, by Okapi BM25 in whole numbers.

    Only scores above 0 count, so a query may have fewer documents, or none. Equal
    scores go to the smaller id. Ids of documents are integers; a document without an
    id counts in the statistics but is never found, and one listed twice may be found
    twice. Query rows with the same id form one query. Null and empty texts have no terms.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "lexical-search")
    query_id = queries.schema[query_id_col].dataType.simpleString()
    results = spark.createDataFrame([], f"query_id {query_id}, rank int, id long, score long")
    for k, index in enumerate(query_blocks(queries, query_id_col, query_text_col, block_bytes)):
        counted = write_snapshot(count_terms(docs, id_col, text_col, index), f"{folder}/terms-{k}")
        n_docs, total_terms = counted.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.sum("n_terms")).first()
        holders = np.zeros(len(index.hashes), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weights = np.array([math.floor(WEIGHT_SCALE * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        found = best_in_task(counted, index, weights, n_docs, total_terms or 0, best)
        # Heaps of groups of tasks are merged first, so no query gathers those of all tasks.
        found = ranked(found.withColumn("group", F.spark_partition_id() % 64), ["query", "group"], best)
        names = spark.createDataFrame(list(enumerate(index.queries)), f"query long, query_id {query_id}")
        merged = ranked(found.drop("rank", "group"), ["query"], best).join(F.broadcast(names), "query")
        results = results.union(write_snapshot(merged.select("query_id", "rank", "id", "score"), f"{folder}/best-{k}"))
    return results
