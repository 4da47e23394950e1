"""A manifest of a dataset as a tree of digests, with a proof for every record.

Each record is a leaf. The leaves of one source, by id, form a tree: every
``FAN_OUT`` digests in a row are hashed together, level by level, until one is
left. These subroots form one more tree, whose root stands for the whole
dataset. From a record, the digests beside its path and the root alone, anyone
can tell whether the record is still the one that was listed.

Each level is one window over its nodes: lag and lead columns at fixed offsets
give a node the others of its run, and the first node of a run hashes its parent.
Runs have ``FAN_OUT`` nodes at most, so a source with a third of all records is
spread over all tasks like any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.ranking import rank_rows
from rollcall.sources.sinks import new_run_dir, write_snapshot

FAN_OUT = 16
# Nodes that share a window while parents are hashed: whole runs, so that small windows don't set the pace.
STRETCH = FAN_OUT * 256
# The run of a node that is alone on its level; such nodes are the roots of their trees.
NO_RUN = -1


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to along ``steps``."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def merkle_manifest(docs: DataFrame, id_col: str, source_col: str, leaf: Column, extra: Column) -> DataFrame:
    """(id, leaf, extra, steps, subroot, root) for every row of ``docs``.

    ``steps`` lists, from the leaf up to the root, the digests to the ``left`` and
    to the ``right`` of the path, each joined to one string; :func:`fold` goes along
    them. ``extra`` is any further column to keep, such as the digest of a received copy.

    Sources are ordered by the bytes of their text, null first, and are taken as
    text. Leaves are ordered by id, null first; rows that repeat an id are ordered by
    their digest. A tree of one leaf has that leaf as its root. An empty table gives
    no rows.
    """
    folder = new_run_dir(docs.sparkSession, "manifest")
    # A text that is never null and sorts as the sources do.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    leaves = write_snapshot(
        docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"), extra.alias("extra")), f"{folder}/leaves"
    )
    ranked = rank_rows(leaves, ["tree"], [F.col("id"), F.col("digest")], f"{folder}/ranked-leaves")
    levels = hash_levels(numbered(ranked), f"{folder}/level")

    tops = levels[0].where("n = 1").select("tree", "digest")
    for level in levels[1:]:
        tops = tops.union(level.where("n = 1").select("tree", "digest"))
    tops = write_snapshot(tops, f"{folder}/subroots").select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    ranked = rank_rows(tops, ["tree"], [F.col("source")], f"{folder}/ranked-subroots")
    top_levels = hash_levels(numbered(ranked), f"{folder}/top-level")

    end = top_levels[-1].select(
        "tree", F.lit(NO_RUN).cast("long").alias("run"), F.array().cast("array<struct<left:string,right:string>>").alias("steps"),
        F.col("digest").alias("root"), F.lit("").alias("subroot"),
    )
    subroots = write_snapshot(
        steps_to(top_levels, end).select(F.col("source").alias("tree"), F.lit(NO_RUN).cast("long").alias("run"), "steps", "root", F.col("digest").alias("subroot")),
        f"{folder}/subroot-steps",
    )
    return steps_to(levels, subroots).select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "extra", "steps", "subroot", "root")


def numbered(ranked: DataFrame) -> DataFrame:
    """Nodes with their place on their level (``at``, from 0) and the nodes of that level (``n``)."""
    return ranked.withColumn("at", F.col("rank") - 1).withColumnRenamed("group_size", "n").drop("rank")


def parent_of() -> Column:
    return F.expr(f"at div {FAN_OUT}")


def siblings(window: Window) -> tuple[Column, Column]:
    """The digests before and after a node within its run; ``window`` holds whole runs, by place."""
    slot = F.col("at") % FAN_OUT
    length = F.least(F.lit(FAN_OUT), F.col("n") - F.col("at") + slot)
    left = [F.when(slot >= k, F.lag("digest", k).over(window)) for k in range(FAN_OUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(window)) for k in range(1, FAN_OUT)]
    return F.concat_ws("", *left), F.concat_ws("", *right)


def hash_levels(nodes: DataFrame, path: str) -> list[DataFrame]:
    """``nodes`` and every level above them, up to a single node a tree."""
    levels = [nodes]
    largest = nodes.agg(F.max("n")).first()[0] or 0
    while largest > 1:
        window = Window.partitionBy("tree", F.expr(f"at div {STRETCH}")).orderBy("at")
        first = levels[-1].where("n > 1").select("tree", "at", "n", "digest", siblings(window)[1].alias("right")).where(F.col("at") % FAN_OUT == 0)
        parents = first.select(
            "tree", parent_of().alias("at"), F.expr(f"(n + {FAN_OUT - 1}) div {FAN_OUT}").alias("n"), F.sha2(F.concat("digest", "right"), 256).alias("digest")
        )
        levels.append(write_snapshot(parents, f"{path}-{len(levels)}"))
        largest = math.ceil(largest / FAN_OUT)
    return levels


def steps_to(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest level with the steps of each node; ``ends`` has those of each tree's root.

    Nodes and the steps of their parents are joined by run, and the same shuffle serves the window.
    """
    above = None
    for level in reversed(levels):
        parents = ends if above is None else ends.unionByName(
            above.select("tree", F.col("at").alias("run"), "steps", "root", "subroot")
        )
        run = F.when(F.col("n") > 1, parent_of()).otherwise(NO_RUN)
        nodes = level.withColumn("run", run).join(parents, ["tree", "run"])
        left, right = siblings(Window.partitionBy("tree", "run").orderBy("at"))
        own = nodes.withColumn("own", F.struct(left.alias("left"), right.alias("right")))
        above = own.withColumn("steps", F.when(F.col("n") > 1, F.concat(F.array("own"), "steps")).otherwise(F.col("steps"))).drop("own", "run")
    return above
