"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles. In each of ``TREES`` independent
trees its smallest tokens under ``TOKENS`` hash functions lead to a node, so
documents with a Jaccard similarity s meet with probability s per token. Nodes
that fit into one block are compared exhaustively on the full sets. Larger ones
are first compared in blocks that share some members, which ties large groups of
copies together. Where that leaves a node in several parts, as with pages that
share a template, every part but the largest is compared with all others, block
by block. So every pair that meets in a node is compared or already linked.

With three tokens and twelve trees, a pair at similarity 0.85 meets nowhere with
probability 0.00001, one at 0.8 with 0.0002. The work for pages of one template
grows with the square of their number.

Exact copies are one set and are never paired. A document with fewer words
than a shingle is one shingle. One without words (or text) has an empty set
and no links. Repeated ids are treated as separate documents with one name.
Identical 64-bit keys of different sets are as unlikely as 1 in 2^64 a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.graph import connected
from rollcall.llm.hashing import LOWER, U64, SliceHash, mix, pieces, word_table, words
from rollcall.sources.sinks import new_run_dir, write_snapshot

TREES = 12
TOKENS = 3
NODE_SETS = 400
NODE_SHINGLES = 4_000_000
SHARED_SETS = 16
# Most sets and shingles on each side when the parts of a node are compared.
SIDE_SETS = 1000
SIDE_SHINGLES = NODE_SHINGLES // 2

# Everything but white space.
WORD_BYTES = word_table((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))

_SEEDS = mix(np.arange(1, 2 * TREES * TOKENS + 1, dtype=U64)).reshape(-1, 2)
SKETCH = "struct<n_shingles:long,set_key:long,tokens:array<long>>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all rows, sorted within a row, and the bounds of the rows."""
    lower = LOWER[data]
    start, end, first = words(lower, offsets, WORD_BYTES)
    count = np.diff(first)
    row = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(start))
    stop = np.minimum(at + width, first[row + 1])
    keep = (stop - at == width) | (at == first[row])
    hashes = SliceHash(SliceHash(lower).slices(start, end)).slices(at[keep], stop[keep])
    row = row[keep]
    order = np.lexsort([hashes, row])
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(count) + 1))


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One key per set, whatever the order of its members."""
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(hashes ^ U64(0x5851F42D4C957F2D)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(U64)).view(np.int64)


def sketches(column: pa.Array, width: int) -> pa.Array:
    sizes, keys, tokens = [], [], []
    for _, _, data, offsets in pieces(column):
        hashes, bounds = shingle_sets(data, offsets, width)
        size = np.diff(bounds)
        full = bounds[:-1][size > 0]
        chosen = np.zeros((len(size), TREES), U64)
        for k, (add, times) in enumerate(_SEEDS):
            if len(full):
                lowest = np.minimum.reduceat((hashes ^ add) * (times | U64(1)), full)
                chosen[size > 0, k // TOKENS] = mix(chosen[size > 0, k // TOKENS] ^ lowest)
        sizes.append(size)
        keys.append(set_keys(hashes, bounds))
        tokens.append(chosen.view(np.int64))
    none = np.zeros(0, np.int64)
    size = np.concatenate([*sizes, none])
    flat = pa.array(np.concatenate([*(t.ravel() for t in tokens), none]))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * TREES, pa.int32()), flat)
    key = pa.array(np.concatenate([*keys, none]), mask=size == 0)
    return pa.StructArray.from_arrays([pa.array(size), key, lists], names=["n_shingles", "set_key", "tokens"])


def links(keys: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest key that it reaches by links inside the block."""
    codes = np.unique(hashes, return_inverse=True)[1]
    size = np.diff(bounds)
    root = keys.copy()
    open_sets = np.ones(len(keys), bool)
    marked = np.zeros(len(codes) + 1, bool)
    for k in np.argsort(keys, kind="stable"):
        if not open_sets[k]:
            continue
        open_sets[k] = False
        todo = [k]
        while todo and open_sets.any():
            i = todo.pop()
            own = codes[bounds[i] : bounds[i + 1]]
            marked[own] = True
            common = np.add.reduceat(marked[codes], bounds[:-1], dtype=np.int64)
            marked[own] = False
            near = np.flatnonzero(open_sets & (100 * common >= percent * (size + size[i] - common)))
            root[near] = keys[k]
            open_sets[near] = False
            todo.extend(near.tolist())
    return root


def part_links(parts: np.ndarray, source: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of ``parts`` that the ``source`` sets link with others; no more than it takes to join them."""
    codes = np.unique(hashes, return_inverse=True)[1]
    size = np.diff(bounds)
    names, part = np.unique(parts, return_inverse=True)
    marked = np.zeros(len(codes) + 1, bool)
    found = []
    for i in np.flatnonzero(source):
        other = part != part[i]
        if not other.any():
            break
        own = codes[bounds[i] : bounds[i + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[codes], bounds[:-1], dtype=np.int64)
        marked[own] = False
        near = other & (100 * common >= percent * (size + size[i] - common))
        for p in np.unique(part[near]):
            found.append((int(names[part[i]]), int(names[p])))
            part[part == p] = part[i]
    return found


def shared_nodes(members: DataFrame) -> DataFrame:
    """``members`` (set_key, n_shingles, tree, node) of nodes with several sets, with the node's size."""
    nodes = (
        members.groupBy("node")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"), F.bit_xor(F.xxhash64("set_key")).alias("who"))
        .where("n > 1")
        .groupBy("n", "who")  # the same sets often meet in several trees
        .agg(F.min_by(F.struct("node", "total"), "node").alias("one"))
        .select("one.*", "n")
    )
    return members.join(nodes, "node")


def n_blocks(n: str, total: str, most_sets: int, most_shingles: int) -> Column:
    return F.ceil(F.greatest(F.col(n) / most_sets, F.col(total) / most_shingles)).cast("int")


def blocks_of(nodes: DataFrame) -> DataFrame:
    """(node, block, set_key): which sets are to be compared with each other."""
    shared = F.pmod(F.xxhash64("set_key", "node"), F.col("n")) < SHARED_SETS
    own = F.array(F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    return nodes.withColumn("blocks", n_blocks("n", "total", NODE_SETS, NODE_SHINGLES)).select(
        "node", "set_key", F.explode(F.when(shared, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)).alias("block")
    )


def open_parts(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """(node, set_key, root, rest, main, is_main) for nodes of several blocks that links have not tied into one part yet.

    ``root`` names the part of a set. The largest part of a node lies in
    ``main`` blocks, all others in ``rest`` blocks.
    """
    large = nodes.where(n_blocks("n", "total", NODE_SETS, NODE_SHINGLES) > 1).select("node", "set_key", "n_shingles", "n", "total")
    parts = large.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    sizes = parts.groupBy("node", "n", "total", "root").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    largest = (
        sizes.groupBy("node", "n", "total")
        .agg(F.max(F.struct("sets", "shingles", "root")).alias("top"))
        .where(F.col("top.sets") < F.col("n"))
        .select("node", "top.*", (F.col("n") - F.col("top.sets")).alias("n"), (F.col("total") - F.col("top.shingles")).alias("total"))
        .select(
            "node",
            F.col("root").alias("largest"),
            n_blocks("n", "total", SIDE_SETS, SIDE_SHINGLES).alias("rest"),
            n_blocks("sets", "shingles", SIDE_SETS, SIDE_SHINGLES).alias("main"),
        )
    )
    joined = parts.select("node", "set_key", "root").join(largest, "node")
    return joined.select("node", "set_key", "root", "rest", "main", (F.col("root") == F.col("largest")).alias("is_main"))


def block_pairs(parts: DataFrame) -> DataFrame:
    """(node, one, two, set_key, root, source): the sets of every two blocks, but for two of the largest part."""
    key = F.xxhash64("set_key", F.lit(1))
    own = F.when(F.col("is_main"), F.col("rest") + F.pmod(key, F.col("main"))).otherwise(F.pmod(key, F.col("rest"))).cast("int")
    last = F.when(F.col("is_main"), F.col("rest")).otherwise(F.col("rest") + F.col("main")) - 1
    each = parts.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), last))).where("own <> with")
    return each.select(
        "node", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("two"), "set_key", "root", (F.col("own") < F.col("with")).alias("source")
    )


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, width: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if their shingle sets overlap by ``percent`` of their
    union or more. ``component_id`` is the smallest id that links lead to,
    ``kept`` marks the document with that id. A row without id takes part
    only as a copy of others.
    """

    @F.arrow_udf(SKETCH)
    def sketch(column: pa.Array) -> pa.Array:
        return sketches(column, width)

    @F.arrow_udf("struct<set_key:long,shingles:binary>")
    def full_set(column: pa.Array) -> pa.Array:
        keys, sets = [], []
        for _, _, data, offsets in pieces(column):
            hashes, bounds = shingle_sets(data, offsets, width)
            keys.append(set_keys(hashes, bounds))
            sets.extend(hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])), pa.array(sets, pa.binary())], names=["set_key", "shingles"]
        )

    def all_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = block["shingles"].to_pylist()
        return np.frombuffer(b"".join(sets), U64), np.concatenate([[0], np.cumsum([len(x) // 8 for x in sets])])

    def compare(block: pa.Table) -> pa.Table:
        keys = block["set_key"].to_numpy()
        root = links(keys, *all_shingles(block), percent)
        return pa.table({"a": keys, "b": root}).filter(pa.array(keys != root))

    def compare_parts(block: pa.Table) -> pa.Table:
        found = part_links(block["root"].to_numpy(), block["source"].to_numpy(), *all_shingles(block), percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    folder = new_run_dir(docs.sparkSession, "near-duplicates")
    table = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = write_snapshot(table.select("id", sketch("text").alias("s")).select("id", "s.*"), f"{folder}/sketches")
    sets = write_snapshot(
        rows.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("tokens").alias("tokens")),
        f"{folder}/sets",
    )
    members = sets.select("set_key", "n_shingles", F.posexplode("tokens").alias("tree", "token")).select(
        "set_key", "n_shingles", "tree", F.xxhash64("tree", "token").alias("node")
    )
    nodes = write_snapshot(shared_nodes(members), f"{folder}/nodes")
    wanted = nodes.select("set_key").distinct().join(sets.select("set_key", "first_id"), "set_key")
    texts = table.join(wanted.select(F.col("first_id").alias("id"), F.col("set_key").alias("wanted")), "id")
    full = write_snapshot(texts.select("wanted", full_set("text").alias("s")).where("wanted = s.set_key").select("s.*"), f"{folder}/full")

    edges = blocks_of(nodes).join(full, "set_key").groupBy("node", "block").applyInArrow(compare, "a long, b long")
    roots = write_snapshot(connected(edges, f"{folder}/first"), f"{folder}/roots-1").withColumnRenamed("node", "set_key")
    parts = write_snapshot(open_parts(nodes, roots), f"{folder}/parts")
    if not parts.isEmpty():
        more = block_pairs(parts).join(full, "set_key").groupBy("node", "one", "two").applyInArrow(compare_parts, "a long, b long")
        edges = roots.select(F.col("set_key").alias("a"), F.col("root").alias("b")).union(more)
        roots = write_snapshot(connected(edges, f"{folder}/second"), f"{folder}/roots-2").withColumnRenamed("node", "set_key")
    firsts = roots.join(sets.select("set_key", "first_id"), "set_key")
    lowest = firsts.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = (
        sets.select("set_key", "first_id")
        .join(roots.join(lowest, "root").select("set_key", "component_id"), "set_key", "left")
        .select("set_key", F.coalesce("component_id", "first_id").alias("component_id"))
    )
    out = rows.select("id", "n_shingles", "set_key").join(components, "set_key", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
