"""Deal documents to shards of bounded size by extendible hashing.

A shard is a prefix of hash bits. The directory starts short, and only buckets
above the byte limit split on another bit, until every shard fits. The same id
therefore goes to the same shard whatever the order of the rows. Bits come
from the id first; rows that share an id and are still too many for one shard
are told apart by bits of their row number.

A single document above the limit has a shard of its own. Null texts have 0
bytes; null ids are one more id. All work is done by built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sources.sinks import new_run_dir, write_snapshot

SHARD_BYTES = 32 << 20
# Bits that one pass over the sizes looks ahead, beyond those that all shards need.
SPARE_BITS = 8
ID_ROUNDS = 2


def assign_shards(docs: DataFrame, id_col: str, text_col: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(id, n_bytes, shard) for every row; ``shard`` is the text of its hash bits."""
    folder = new_run_dir(docs.sparkSession, "shards")
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.monotonically_increasing_id().alias("number"),
        F.lit("").alias("prefix"),
    )
    rows = write_snapshot(rows, f"{folder}/rows")
    done = None
    for round_ in range(100):
        total = rows.groupBy("prefix").agg(F.sum("n_bytes").alias("n")).agg(F.max("n")).first()[0] or 0
        bits = min(40, max(0, math.ceil(math.log2(max(1, total / shard_bytes)))) + SPARE_BITS)
        word = F.xxhash64("id", F.lit(round_)) if round_ < ID_ROUNDS else F.xxhash64("number", F.lit(round_))
        fine = F.shiftrightunsigned(word, 64 - bits).alias("fine")
        sizes = rows.groupBy("prefix", fine).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        # Each fine bucket adds to all shorter prefixes of its bits; the shortest that fits is its shard.
        buckets = sizes.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
        buckets = buckets.withColumn("head", F.expr(f"shiftright(fine, {bits} - depth)"))
        fits = (
            buckets.groupBy("prefix", "depth", "head")
            .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n"))
            .where((F.col("n_bytes") <= shard_bytes) | (F.col("n") == 1))
            .select("prefix", "depth", "head")
        )
        directory = buckets.join(fits, ["prefix", "depth", "head"]).groupBy("prefix", "fine").agg(F.min("depth").alias("depth"))
        found = rows.withColumn("fine", fine).join(directory, ["prefix", "fine"], "left")
        all_bits = F.lpad(F.bin("fine"), bits, "0")
        own = F.concat("prefix", F.substring(all_bits, F.lit(1), F.coalesce("depth", F.lit(bits))))
        dealt = write_snapshot(
            found.select("id", "n_bytes", "number", own.alias("prefix"), F.col("depth").isNull().alias("open")), f"{folder}/round-{round_}"
        )
        fit = dealt.where("not open").select(F.col("id").alias(id_col), "n_bytes", F.col("prefix").alias("shard"))
        done = fit if done is None else done.union(fit)
        rows = dealt.where("open").drop("open")
        if rows.isEmpty():
            return done
    raise RuntimeError("some rows could not be told apart")
