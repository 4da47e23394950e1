"""Remove sentences that repeat a longer passage of an earlier document.

Spans of consecutive sentences are slid over every text: from each sentence
onwards, and up to each sentence, the fewest that together have ``SPAN_WORDS``
words. Their words are
hashed and joined over all documents. The first occurrence (by id, then place)
stays, and every sentence inside any later one is removed. Short sentences that
are merely common never form a span of their own.

Scripts without spaces have no words to count, so their characters count as parts
of a word. Thai and Lao have no full stops either; there a space ends a sentence.

Case and punctuation between words do not matter. Null texts stay null and empty ones empty.
Identical rows count as one document, so they lose the same sentences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.hashing import LOWER, SliceHash, pieces, word_table, words
from rollcall.llm.spans import cut, recurring
from rollcall.sources.sinks import new_run_dir, write_snapshot

SPAN_WORDS = 25
WORD_BYTES = word_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
ENDS = np.isin(np.arange(256), list(b".!?\n"))
# Full stops, question and exclamation marks of other scripts.
OTHER_ENDS = "。！？．｡؟۔।॥።፧។။։།"
_END_CODES = np.array([int.from_bytes(c.encode().ljust(3, b"\0"), "big") for c in OTHER_ENDS])

# Quarters of a word by the first two bytes of a character: two Chinese or Japanese characters count as a word, or four
# of Thai, Lao, Tibetan, Burmese and Khmer.
WORD = 4
QUARTERS = np.zeros(1 << 16, np.uint8)
for _low, _high, _quarters in (
    (0xE381, 0xE383, 2),
    (0xE390, 0xE9BF, 2),
    (0xEFA4, 0xEFAB, 2),
    (0xF0A0, 0xF0B3, 2),
    (0xE0B8, 0xE0BF, 1),
    (0xE180, 0xE182, 1),
    (0xE19E, 0xE19F, 1),
):
    QUARTERS[_low : _high + 1] = _quarters
THAI_LAO = (0xE0B8, 0xE0BB)

SPANS = "array<struct<span:long,start:int,end:int>>"


def plain_ends(data: np.ndarray) -> np.ndarray:
    """``data`` with ASCII full stops in place of every byte of ``OTHER_ENDS``."""
    at = np.flatnonzero(data >= 0xD6)  # no mark begins with a lower byte
    if not len(at):
        return data
    padded = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.int64)
    two = (padded[at] << 16) | (padded[at + 1] << 8)
    short = padded[at] < 0xE0
    marks = np.isin(np.where(short, two, two | padded[at + 2]), _END_CODES)
    out = data.copy()
    for k in (0, 1):
        out[at[marks] + k] = ord(".")
    out[at[marks & ~short] + 2] = ord(".")
    return out


def word_sizes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quarters that each word counts, a whole word at least, and whether it ends in Thai or Lao."""
    if data.max() < 0xE0:
        return np.full(len(start), WORD), np.zeros(len(start), bool)
    pairs = np.zeros(len(data), np.int64)
    pairs[:-1] = (data[:-1].astype(np.int64) << 8) | data[1:]
    sums = np.concatenate([[0], np.cumsum(QUARTERS[pairs], dtype=np.int64)])
    last = pairs[np.maximum(end - 3, 0)]
    return np.maximum(sums[end] - sums[start], WORD), (end - start >= 3) & (last >= THAI_LAO[0]) & (last <= THAI_LAO[1])


def sentence_spans(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(row, hash, start, end) of every span; places are bytes of the row."""
    data = plain_ends(data)
    lower = LOWER[data]
    start, end, first = words(lower, offsets, WORD_BYTES)
    n = len(start)
    none = np.zeros(0, np.int64)
    if not n:
        return none, none, none, none
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    stops = np.concatenate([[0], np.cumsum(ENDS[data])])
    opens = np.ones(n + 1, bool)
    size, thai_lao = word_sizes(data, start, end)
    opens[1:n] = (stops[start[1:]] > stops[end[:-1]]) | (row[1:] != row[:-1]) | thai_lao[:-1]
    sentence = np.flatnonzero(opens)  # first word of each sentence, and the end
    before = np.concatenate([[0], np.cumsum(size)])[sentence]
    last = np.searchsorted(before, before[:-1] + least * WORD)
    onwards = last < len(sentence)
    top = np.searchsorted(before, before[1:] - least * WORD, "right") - 1
    up_to = top >= 0
    begin = np.concatenate([sentence[:-1][onwards], sentence[top[up_to]]])
    after = np.concatenate([sentence[last[onwards]], sentence[1:][up_to]])
    begin, after = np.divmod(np.unique(begin * (n + 1) + after), n + 1)
    inside = row[begin] == row[after - 1]
    begin, after = begin[inside], after[inside]
    content = SliceHash(SliceHash(lower).slices(start, end)).slices(begin, after)
    # A span reaches to the next sentence, or to the end of the text.
    base = offsets[row[begin]]
    more = after < first[row[begin] + 1]
    reach = np.where(more, start[np.minimum(after, n - 1)], offsets[row[begin] + 1])
    return row[begin], content.view(np.int64), start[begin] - base, reach - base


def span_column(column: pa.Array, least: int) -> pa.Array:
    parts = [(none := np.zeros(0, np.int64), none, none, none)]
    for top, _, data, offsets in pieces(column):
        row, *rest = sentence_spans(data, offsets, least)
        parts.append((row + top, *rest))
    row, span, start, end = (np.concatenate(c) for c in zip(*parts, strict=True))
    bounds = pa.array(np.searchsorted(row, np.arange(len(column) + 1)), pa.int32())
    fields = [pa.array(span), pa.array(start, pa.int32()), pa.array(end, pa.int32())]
    return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, names=["span", "start", "end"]))


def remove_repeated_sentences(docs: DataFrame, id_col: str, text_col: str, span_words: int = SPAN_WORDS) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, text) for every row, with the text that stays."""

    @F.arrow_udf(SPANS)
    def find_spans(column: pa.Array) -> pa.Array:
        return span_column(column, span_words)

    table = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))
    folder = new_run_dir(docs.sparkSession, "repeated-sentences")
    spans = table.select("id", "row", F.inline(find_spans("text")))
    again = write_snapshot(recurring(spans, "span"), f"{folder}/spans")
    place = F.struct("id", "row", "start")
    first = again.groupBy("span").agg(F.min(place).alias("first"))
    later = again.join(first, "span").where(place > F.col("first")).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    out = table.join(later, "row", "left").select("id", "text", cut(F.col("text"), F.col("spans")).alias("c"))
    kept = F.when(F.col("text").isNotNull(), F.col("c.kept").cast("string"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return out.select(F.col("id").alias(id_col), n_bytes.alias("n_bytes"), "c.n_removed", "c.n_spans", kept.alias("text"))
