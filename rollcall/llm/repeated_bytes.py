"""Remove every passage of a given length that also starts somewhere else.

Suffixes are ordered only through their first ``length`` bytes, by radix passes
over ever longer digits; equal groups after the last pass are exactly the
repeated windows. Most suffixes leave after the first pass:

1. The first digit of a window is its anchor: the 50 bytes in it with the
   smallest hash. Neighbouring windows share an anchor, so a run of about 75
   windows is one row, and anchors that occur once end here.
2. The second digit is the text under all windows of a run. Runs with equal
   text repeat as a whole.
3. Only runs whose anchor also occurs in other surroundings are ordered by
   whole windows: next to each other in one task, or as single rows where an
   anchor is too common for that.

Texts are known by a 64-bit hash, so copies share their spans. Null texts are
empty. A text shorter than ``length`` keeps all its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.hashing import SliceHash, batch_texts, pieces
from rollcall.llm.spans import cut, recurring
from rollcall.sources.sinks import new_run_dir, write_snapshot

LENGTH = 200
ANCHOR = 50
GROUP_RUNS = 20_000

RUNS = "array<struct<anchor:long,content:long,start:int,windows:int>>"


def lowest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(row, anchor hash, content hash, start, windows) of each run of windows with one anchor."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = SliceHash(data)
    grams = hashes.windows(anchor)
    lowest = lowest_within(grams, length - anchor + 1)
    at = np.arange(len(lowest))
    row = np.searchsorted(offsets, at, "right") - 1
    fits = at + length <= offsets[row + 1]
    # A run ends where another anchor takes over, its own anchor drops out, or the text ends.
    new = np.ones(len(at), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (grams[: len(at) - 1] == lowest[:-1]) | (fits[1:] != fits[:-1]) | (row[1:] != row[:-1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(at))
    start, end = start[fits[start]], end[fits[start]]
    content = hashes.slices(start, end - 1 + length)
    return row[start], lowest[start].view(np.int64), content.view(np.int64), start - offsets[row[start]], end - start


def run_column(column: pa.Array, length: int, anchor: int) -> pa.Array:
    parts = []
    for first, _, data, offsets in pieces(column):
        row, *rest = window_runs(data, offsets, length, anchor)
        parts.append((row + first, *rest))
    row, anchors, content, start, windows = (np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 5
    bounds = pa.array(np.searchsorted(row, np.arange(len(column) + 1)), pa.int32())
    fields = [pa.array(anchors), pa.array(content), pa.array(start, pa.int32()), pa.array(windows, pa.int32())]
    return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, names=["anchor", "content", "start", "windows"]))


def window_hashes(runs: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every window of the runs: its run, its place in the text and its hash."""
    data, offsets = batch_texts(runs["passage"].combine_chunks())
    windows = runs["windows"].to_numpy()
    run = np.repeat(np.arange(len(windows)), windows)
    step = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = offsets[run] + step
    return run, runs["start"].to_numpy()[run] + step, SliceHash(data).slices(at, at + length)


def repeated_spans(docs: DataFrame, text_col: str, folder: str, length: int = LENGTH, anchor: int = ANCHOR, group_runs: int = GROUP_RUNS) -> DataFrame:
    """(text_key, spans): the repeated bytes of every distinct text that has some."""

    @F.arrow_udf(RUNS)
    def find_runs(column: pa.Array) -> pa.Array:
        return run_column(column, length, anchor)

    def compare(runs: pa.Table) -> pa.Table:
        """Spans of the windows that two runs of a group share."""
        run, at, hashes = window_hashes(runs, length)
        _, same, count = np.unique(hashes, return_inverse=True, return_counts=True)
        found = (count[same] > 1) & (runs["copies"].to_numpy() == 1)[run]
        run, at = run[found], at[found]
        new = np.ones(len(run), bool)
        new[1:] = (run[1:] != run[:-1]) | (at[1:] != at[:-1] + 1)
        start = np.flatnonzero(new)
        last = np.append(start[1:], len(run)) - 1 if len(start) else start
        return pa.table({
            "text_key": runs["text_key"].to_numpy()[run[start]],
            "start": pa.array(at[start], pa.int32()),
            "end": pa.array(at[last] + length, pa.int32()),
        })

    def single(batches):
        for batch in batches:
            runs = pa.Table.from_batches([batch])
            run, at, hashes = window_hashes(runs, length)
            yield pa.record_batch({
                "window": hashes.view(np.int64), "text_key": runs["text_key"].to_numpy()[run],
                "start": pa.array(at, pa.int32()), "copies": runs["copies"].to_numpy()[run],
            })

    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("binary").alias("text"))
    runs = texts.select("text_key", F.inline(find_runs("text")))
    again = write_snapshot(
        recurring(runs, "anchor", F.min("content").alias("low"), F.max("content").alias("high")).drop("copies"), f"{folder}/runs"
    )
    span = [F.col("start"), (F.col("start") + F.col("windows") + (length - 1)).alias("end")]

    mixed = again.where("low <> high")
    contents = mixed.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "windows")).alias("one")
    )
    crowds = contents.groupBy("anchor").agg(F.count("*").alias("crowd"))
    contents = write_snapshot(contents.join(crowds, "anchor").select("anchor", "content", "copies", "crowd", "one.*"), f"{folder}/contents")
    whole = mixed.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"])

    wanted = contents.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "content", "copies", "crowd", "start", "windows")).alias("runs"))
    passages = (
        texts.join(wanted, "text_key")
        .select("text_key", "text", F.explode("runs").alias("run"))
        .select("text_key", "run.*", F.substring("text", F.col("run.start") + 1, F.col("run.windows") + (length - 1)).alias("passage"))
    )
    passages = write_snapshot(passages, f"{folder}/passages").dropDuplicates(["anchor", "content"])
    near = passages.where(F.col("crowd") <= group_runs).groupBy("anchor").applyInArrow(compare, "text_key long, start int, end int")
    windows = passages.where(F.col("crowd") > group_runs).mapInArrow(single, "window long, text_key long, start int, copies long")
    far = recurring(windows.withColumnRenamed("copies", "own"), "window").where("own = 1")

    found = (
        again.where("low = high").select("text_key", *span)
        .union(whole.select("text_key", *span))
        .union(near)
        .union(far.select("text_key", "start", (F.col("start") + length).alias("end")))
    )
    return found.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str, text_col: str, length: int = LENGTH, anchor: int = ANCHOR, group_runs: int = GROUP_RUNS) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row; ``kept`` are the bytes that stay."""
    folder = new_run_dir(docs.sparkSession, "repeated-bytes")
    spans = repeated_spans(docs, text_col, folder, length, anchor, group_runs)
    table = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), F.xxhash64(text_col).alias("text_key"))
    out = table.join(spans, "text_key", "left").select("id", F.octet_length("text").cast("long").alias("n_bytes"), cut(F.col("text"), F.col("spans")).alias("c"))
    return out.select(F.col("id").alias(id_col), "n_bytes", "c.n_removed", "c.n_spans", "c.kept")
