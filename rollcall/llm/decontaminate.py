"""Find passages of benchmark items in training documents.

Each task cuts its documents into shards and sorts the suffixes of a shard by
their first words: a suffix array of the training text. Every suffix of every
benchmark item is then looked up in it by binary search. Hits at successive
words are joined to the longest passage, with its place in the document and the
place in one item where it begins; all items that share words are listed apart,
so a prompt that thousands of items open with costs no more than any other text.

The benchmark is searched in blocks of ``BLOCK_BYTES`` of text at most. Neither
the driver nor a task holds more than one. Documents are never shuffled for a
single block. With several, the matches of each block are written first and
then joined to the documents by a digest of the text.

A match has ``WINDOW`` words or more; an item with fewer words matches as a
whole. Items and documents without words (null or empty texts too) match
nothing. Repeated items are reported once per item id. A very long document is
a shard of its own; memory grows with its length only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.hashing import LOWER, U64, SliceHash, batch_texts, mix, pieces, word_table, words
from rollcall.sources.sinks import new_run_dir, write_snapshot

WINDOW = 10
BLOCK_BYTES = 8 << 20

# Words are runs of digits, letters and all characters beyond ASCII.
WORD_BYTES = word_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

PASSAGES = "array<struct<start:int,end:int,item:string,item_start:int>>"
FOUND = f"struct<passages:{PASSAGES},items:array<string>>"
_PASSAGE = [pa.field("start", pa.int32()), pa.field("end", pa.int32()), pa.field("item", pa.string()), pa.field("item_start", pa.int32())]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word and, per row, the index of its first word."""
    lower = LOWER[data]
    start, end, first = words(lower, offsets, WORD_BYTES)
    return SliceHash(lower).slices(start, end), first


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every run, one run after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class TestSuffixes(NamedTuple):
    """The distinct beginnings of all suffixes of a block of items, as sortable byte strings.

    ``item`` and ``item_start`` give one place of each. Beginnings that occur in
    the same items share a ``group``, whose items are
    ``members[bounds[group]:bounds[group + 1]]``.
    """

    __test__ = False

    items: list[str]
    vocabulary: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_start: np.ndarray
    group: np.ndarray
    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, items: list[str], texts: list[str | None], window: int) -> TestSuffixes:
        hashes, first = word_hashes(*batch_texts(pa.array(texts, pa.large_string())))
        vocabulary, ids = np.unique(hashes, return_inverse=True)
        count = np.diff(first)
        length = np.minimum(count, window)
        suffixes = np.where(count > 0, count - length + 1, 0)
        item = np.repeat(np.arange(len(items)), suffixes)
        item_start = runs(np.zeros(len(items), np.int64), suffixes)
        length = length[item]
        at = (first[item] + item_start)[:, None] + np.arange(window)
        known = np.arange(window) < length[:, None]
        word = np.concatenate([ids + 1, np.zeros(window, np.int64)])[at]
        low = sortable(np.where(known, word, 0))
        high = sortable(np.where(known, word, 0xFFFFFFFF))
        order = np.lexsort([item_start, item, high, low])
        new = np.ones(len(order), bool)
        new[1:] = (low[order][1:] != low[order][:-1]) | (high[order][1:] != high[order][:-1])
        one = order[new]
        group, members, bounds = item_groups(np.cumsum(new) - 1, item[order])
        return cls(items, vocabulary, low[one], high[one], length[one], item[one], item_start[one], group, members, bounds)


def item_groups(test: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tests with equal sets of items get one group: the group of each test, and the items of all groups with their bounds."""
    new = np.ones(len(test), bool)
    new[1:] = (test[1:] != test[:-1]) | (item[1:] != item[:-1])
    test, item = test[new], item[new]
    begin = np.flatnonzero(np.diff(test, prepend=-1))
    size = np.diff(np.append(begin, len(test)))
    if not len(begin):
        return begin, item, np.zeros(1, np.int64)
    key = mix(np.add.reduceat(mix(item.astype(U64) + U64(1)), begin) + size.astype(U64))
    _, one, group = np.unique(key, return_index=True, return_inverse=True)
    return group, item[runs(begin[one], size[one])], np.concatenate([[0], np.cumsum(size[one])])


def sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def shard_hits(tests: TestSuffixes, hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where tests occur in a shard, as indexes of words and of tests, by word and then the longest first."""
    none = np.zeros(0, np.int64)
    if not len(hashes) or not len(tests.low):
        return none, none
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = np.minimum(np.searchsorted(tests.vocabulary, hashes), len(tests.vocabulary) - 1)
    # One empty place after each document keeps matches inside it.
    text = np.zeros(len(hashes) + len(first) + window, np.int64)
    place = np.arange(len(hashes)) + row
    text[place] = np.where(tests.vocabulary[found] == hashes, found + 1, 0)

    # A suffix that meets a word unknown to the items too soon matches none of them.
    gaps = np.flatnonzero(text == 0)
    room = gaps[np.searchsorted(gaps, place)] - place
    able = np.flatnonzero(room >= tests.length.min())
    suffixes = sortable(text[place[able][:, None] + np.arange(window)])
    order = np.argsort(suffixes, kind="stable")
    suffixes, able = suffixes[order], able[order]

    begin = np.searchsorted(suffixes, tests.low, "left")
    count = np.maximum(np.searchsorted(suffixes, tests.high, "right") - begin, 0)
    test, word = np.repeat(np.arange(len(count)), count), able[runs(begin, count)]
    order = np.lexsort([-tests.length[test], word])
    return word[order], test[order]


def shard_passages(tests: TestSuffixes, word: np.ndarray, test: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hits at successive words of a document as one passage: rows (document, start, end, item, item start)."""
    longest = np.diff(word, prepend=-1) > 0
    word, test = word[longest], test[longest]
    document = np.searchsorted(first, word, "right") - 1
    new = (np.diff(word, prepend=-2) != 1) | (np.diff(document, prepend=-1) != 0)
    start = np.flatnonzero(new)
    end = np.maximum.reduceat(word + tests.length[test], start) if len(start) else start
    document, base = document[start], first[document[start]]
    return np.column_stack([document, word[start] - base, end - base, tests.item[test[start]], tests.item_start[test[start]]])


def shard_items(tests: TestSuffixes, word: np.ndarray, test: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The distinct rows (document, item) of all hits."""
    n_groups, n_items = max(1, len(tests.bounds) - 1), max(1, len(tests.items))
    document = np.searchsorted(first, word, "right") - 1
    pairs = np.unique(document * n_groups + tests.group[test])
    document, group = pairs // n_groups, pairs % n_groups
    size = np.diff(tests.bounds)[group]
    both = np.unique(np.repeat(document, size) * n_items + tests.members[runs(tests.bounds[group], size)])
    return np.column_stack([both // n_items, both % n_items])


def match_column(column: pa.Array, tests: TestSuffixes, window: int) -> pa.Array:
    passages, items = [np.zeros((0, 5), np.int64)], [np.zeros((0, 2), np.int64)]
    for done, _, data, offsets in pieces(column):
        hashes, first = word_hashes(data, offsets)
        hits = shard_hits(tests, hashes, first, window)
        passages.append(shard_passages(tests, *hits, first) + [done, 0, 0, 0, 0])
        items.append(shard_items(tests, *hits, first) + [done, 0])
    names = pa.array(tests.items, pa.string())

    def lists(rows: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[:, 0], np.arange(len(column) + 1)), pa.int32()), values)

    places, found = np.concatenate(passages), np.concatenate(items)
    start, end, item_start = (pa.array(places[:, k], pa.int32()) for k in (1, 2, 4))
    each = pa.StructArray.from_arrays([start, end, names.take(pa.array(places[:, 3])), item_start], fields=_PASSAGE)
    return pa.StructArray.from_arrays([lists(places, each), lists(found, names.take(pa.array(found[:, 1])))], names=["passages", "items"])


def find_passages(docs: DataFrame, text_col: str, items: DataFrame, item_id: str, item_text: str, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc, found) for every row of ``docs``: the row itself, and its ``passages`` by start with the distinct ``items`` they come from."""
    table = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).where("item is not null and text is not null")
    n = -(-(table.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) or 1

    def search(text: Column, block: int) -> Column:
        rows = table.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block).collect()
        tests = TestSuffixes.of([r["item"] for r in rows], [r["text"] for r in rows], window)

        @F.arrow_udf(FOUND)
        def match(column: pa.Array) -> pa.Array:
            return match_column(column, tests, window)

        return match(text)

    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    if n == 1:
        return rows.select("doc", search(F.col("text"), 0).alias("found"))
    key, folder, found = F.sha2("text", 256).alias("text_key"), new_run_dir(docs.sparkSession, "passages"), None
    for block in range(n):
        hits = rows.select(key, search(F.col("text"), block).alias("f")).where(F.size("f.passages") > 0).select("text_key", "f.*")
        hits = write_snapshot(hits.dropDuplicates(["text_key"]), f"{folder}/block-{block}")
        found = hits if found is None else found.union(hits)
    both = found.groupBy("text_key").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("passages", "items")])
    both = both.select("text_key", F.struct(F.array_sort("passages").alias("passages"), F.array_distinct("items").alias("items")).alias("found"))
    nothing = F.struct(F.array().cast(PASSAGES).alias("passages"), F.array().cast("array<string>").alias("items"))
    return rows.select("doc", key).join(both, "text_key", "left").select("doc", F.coalesce("found", nothing).alias("found"))


def count_words(text: Column) -> Column:
    """How many words, as passages count them, a text has; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")), F.lit(0)).cast("long")


def covered_words(passages: Column) -> Column:
    """How many words of the text lie inside a passage; ``passages`` are sorted by start."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("to"))
    return F.aggregate(
        passages,
        zero,
        lambda done, m: F.struct(
            (done["n"] + F.greatest(m["end"] - F.greatest(m["start"], done["to"]), F.lit(0))).alias("n"),
            F.greatest(done["to"], m["end"]).alias("to"),
        ),
        lambda done: done["n"],
    )
