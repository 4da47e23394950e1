"""Approximate nearest neighbours with learned partitions.

A bounded sample of vectors is linked to its nearest neighbours, and that graph
is cut into cells of equal size with few links between them. A small classifier
learns the cell of a vector. Every vector of the table is then indexed under
its most probable cell, and a query is compared, exactly and in double
precision, with all vectors of its ``PROBES`` most probable cells.

Cells are searched in chunks of bounded size. Of equal vectors only the
smallest ids can be among the nearest, so a vector that is very common costs no
more than others. Null or zero vectors, vectors with null or non-finite
components, and those of another length than most take no part. A table
smaller than two cells of sample rows is searched whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.sources.sinks import new_run_dir, write_snapshot

# The sample that the partitioning is learned from: rows at most, and rows per cell.
SAMPLE_ROWS = 8192
CELL_SAMPLE = 256
# Cells to search, of 32 for a full sample. Vectors spread evenly over a sphere of 64 dimensions need this
# many for a recall above 0.9; clustered ones reach it with far fewer.
PROBES = 26
GRAPH_LINKS = 10
CHUNK_ROWS = 20_000


def nearest_links(vectors: np.ndarray, links: int) -> np.ndarray:
    """The nearest other sample rows of every sample row, by brute force in blocks."""
    square = (vectors**2).sum(axis=1)
    out = []
    for a in range(0, len(vectors), 1024):
        distance = square - 2 * vectors[a : a + 1024] @ vectors.T
        distance[np.arange(len(distance)), np.arange(a, a + len(distance))] = np.inf
        out.append(np.argpartition(distance, links, axis=1)[:, :links])
    return np.concatenate(out)


def balanced_cells(graph: np.ndarray, levels: int, rng: np.random.Generator) -> np.ndarray:
    """Halve the graph ``levels`` times at the median of a smooth function on its nodes.

    Averaging over neighbours again and again leaves values that change slowly
    along the links, so a cut at the median crosses few of them.
    """
    cell = np.zeros(len(graph), np.int64)
    for _ in range(levels):
        halves = np.zeros_like(cell)
        for c in np.unique(cell):
            own = np.flatnonzero(cell == c)
            same = (cell[graph[own]] == c).astype(np.float64)
            place = np.zeros(len(graph), np.int64)
            place[own] = np.arange(len(own))
            near = place[graph[own]]
            value = rng.normal(size=len(own))
            for _ in range(60):
                spread = np.bincount(near.ravel(), (same * value[:, None]).ravel(), len(own))
                value = value + (same * value[near]).sum(axis=1) + spread
                value /= 1 + same.sum(axis=1) + np.bincount(near.ravel(), same.ravel(), len(own))
                value -= value.mean()
                value /= np.abs(value).max() or 1
            halves[own[np.argsort(value, kind="stable")[len(own) // 2 :]]] = 1
        cell = 2 * cell + halves
    return cell


class Partitions(NamedTuple):
    """A classifier with one hidden layer from vectors to cells."""

    scale: float
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, hidden: int = 128, rounds: int = 40, seed: int = 7) -> Partitions:
        levels = max(0, int(np.log2(max(1, len(vectors) / CELL_SAMPLE))))
        rng = np.random.default_rng(seed)
        width = vectors.shape[1] if len(vectors) else 1
        scale = float(np.sqrt((vectors**2).mean())) if len(vectors) else 1.0
        x = vectors / scale
        w = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, (hidden, 2**levels)), np.zeros(2**levels)]
        if levels == 0:
            return cls(scale, *w)
        graph = nearest_links(x, GRAPH_LINKS)
        cells = balanced_cells(graph, levels, rng)
        # A row should lead to the cells of its neighbours too.
        target = np.zeros((len(x), 2**levels))
        np.add.at(target, (np.arange(len(x))[:, None], np.column_stack([cells, cells[graph]])), 1 / (1 + GRAPH_LINKS))
        mean, square, step = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w], 0
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
                step += 1
                middle = np.maximum(x[rows] @ w[0] + w[1], 0)
                p = softmax(middle @ w[2] + w[3]) - target[rows]
                back = (p @ w[2].T) * (middle > 0)
                grads = [x[rows].T @ back, back.sum(axis=0), middle.T @ p, p.sum(axis=0)]
                for k, g in enumerate(grads):
                    g = g / len(rows)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    w[k] -= 0.002 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return cls(scale, *w)

    def probable(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable cells of every vector, most probable first."""
        scores = np.maximum(vectors / self.scale @ self.inner + self.inner_bias, 0) @ self.outer + self.outer_bias
        return np.argsort(-scores, axis=1, kind="stable")[:, :count]


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def valid_vectors(table: DataFrame) -> DataFrame:
    """Rows (id, vector) that can be searched: finite, not zero, and of the usual length."""

    def finite(x: Column) -> Column:
        return F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))

    good = table.where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    usual = good.agg(F.mode(F.size("vector"), True)).first()[0]
    return good.where(F.size("vector") == F.lit(usual))


def nearest_neighbours(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 10, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` nearest rows found for every row where ``is_query`` holds.

    Nearest first by Euclidean distance, equal distances by id; a row is not
    its own neighbour.
    """
    folder = new_run_dir(vectors.sparkSession, "neighbours")
    table = valid_vectors(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    sample = table.select("vector").orderBy(F.xxhash64("id", "vector")).limit(SAMPLE_ROWS).collect()
    model = Partitions.fit(np.array([r["vector"] for r in sample], np.float64))
    n_cells = len(model.outer_bias)

    @F.arrow_udf("array<int>")
    def cells(column: pa.Array) -> pa.Array:
        found = model.probable(matrix(column), probes) if len(column) else np.zeros((0, 1))
        return pa.array(found.tolist(), pa.list_(pa.int32()))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(rows):
            own, ids = matrix(rows["vector"]), rows["id"].to_numpy()
            square = (own**2).sum(axis=1)
            keys, asked = queries["vector_key"].to_numpy(), matrix(queries["vector"])
            for key, q in zip(keys, asked, strict=True):
                rough = square - 2 * own @ q
                most = min(k + 1, len(rough)) - 1
                # All within rounding of the last place are measured exactly.
                near = np.flatnonzero(rough <= np.partition(rough, most)[most] + 1e-9 * (1 + square.max() + q @ q))
                score = np.sqrt(((own[near] - q) ** 2).sum(axis=1))
                best = np.lexsort([ids[near], score])[: k + 1]
                out.append((np.full(len(best), key), ids[near][best], score[best]))
        keys, ids, scores = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"vector_key": keys, "id": pa.array(ids, pa.int64()), "score": scores})

    key = F.xxhash64("vector").alias("vector_key")
    same = Window.partitionBy("vector").orderBy("id")
    firsts = table.select("id", "vector").withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    index = write_snapshot(firsts.select("id", "vector", cells("vector")[0].alias("cell")), f"{folder}/index")
    sizes = {r["cell"]: r["n"] for r in index.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    chunks = F.array(*[F.lit(-(-sizes.get(c, 0) // CHUNK_ROWS)) for c in range(n_cells)])

    asks = table.where("asks").select("id", key, "vector")
    queries = asks.groupBy("vector_key").agg(F.any_value("vector").alias("vector"))
    routed = (
        queries.select("vector_key", "vector", F.explode(cells("vector")).alias("cell"))
        .where(chunks[F.col("cell")] > 0)
        .select("vector_key", "vector", "cell", F.explode(F.sequence(F.lit(0), chunks[F.col("cell")] - 1)).alias("chunk"))
    )
    rows = index.withColumn("chunk", F.pmod(F.xxhash64("id"), chunks[F.col("cell")]).cast("int"))
    found = routed.groupBy("cell", "chunk").cogroup(rows.groupBy("cell", "chunk")).applyInArrow(search, "vector_key long, id long, score double")
    order = Window.partitionBy("vector_key").orderBy("score", "id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    pairs = asks.select(F.col("id").alias("query_id"), "vector_key").join(best, "vector_key").where("query_id <> id")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
