"""Exact copies of texts, also where one text holds a third of all rows.

Equal texts have equal digests. A frequent-items sketch (Misra-Gries counters,
merged over all tasks) names the digests with very many copies. Their exact
sizes and the rows that stay come from an aggregation that each task does for
itself first. These few winners are broadcast, so rows of large groups are
settled where they are read. Only the other digests are shuffled, and none of
those groups is large. A digest that the sketch misses or names needlessly
changes the cost, never the result.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.letters import lower_ascii
from rollcall.sources.sinks import new_run_dir, write_snapshot

# Counters of the sketch: a digest with more than about 4 / COUNTERS of all rows is always found.
COUNTERS = 1 << 14
# Most digests whose winners are broadcast.
FREQUENT = 2000


def exact_duplicates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, digest, keep_id, group_size, kept) for every row of ``docs``.

    Texts are equal if they differ at most in the case of A-Z; null is the empty
    text. One row of each group stays: that with the largest id, and any one of
    those that repeat this id. A null id is smaller than all others. ``digest``
    is the SHA-256 of the text in lower case.
    """
    folder = new_run_dir(docs.sparkSession, "exact-duplicates")
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = write_snapshot(
        docs.select(
            F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("number")).alias("row"),
            F.sha2(lower_ascii(text), 256).alias("digest"),
        ),
        f"{folder}/digests",
    )
    frequent = digests.select(F.explode(F.expr(f"approx_top_k(digest, {FREQUENT}, {COUNTERS})")).alias("f")).select(
        F.col("f.item").alias("digest")
    )
    winners = write_snapshot(
        digests.join(F.broadcast(frequent), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("row").alias("winner"), F.count(F.lit(1)).alias("group_size")),
        f"{folder}/winners",
    )
    settled = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(winners), "digest", "left_anti").select(
        "digest", "row", F.max("row").over(group).alias("winner"), F.count(F.lit(1)).over(group).alias("group_size")
    )
    return settled.select(rest.columns).union(rest).select(
        F.col("row.id").alias(id_col),
        "digest",
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("row.number") == F.col("winner.number")).alias("kept"),
    )
