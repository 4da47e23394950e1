"""Streams over arrivals: period statistics as periods close, and late-arrival monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall import schemas
from rollcall.functions.joins import broadcast_if_small
from rollcall.functions.schedule import RECURRING
from rollcall.operators.stats import STATS_COLS
from rollcall.streaming.admission import ATTENDANCE_LOG
from rollcall.streaming.common import event_time, read_log, wall_clock, with_batch, write_batch

# How long after a period's end check-ins are still counted. Clients that were offline deliver up to three days late.
LATENESS = "4 days"
LATE_AFTER_S = 600

ARRIVAL_LOG = with_batch(
    T.StructType([f for f in schemas.ATTEMPTS.fields if f.name in ("attempt_id", "ts", "received_at")]),
    ("arrival_date", T.DateType()),
)

# Window arguments per grain: tumbling days, and 7-day windows shifted to start on Mondays
# (1970-01-01 was a Thursday).
_WINDOWS = {"day": ("1 day", "1 day", "0 days"), "week": ("7 days", "7 days", "4 days")}


def start_period_stats(spark: SparkSession, run: str, activities: DataFrame, grain: str,
                       available_now: bool = True, lateness: str = LATENESS):
    """Day or week statistics of recurring activities, emitted once the watermark closes a period.

    Reads the attendance log of the admission stream, keeps recurring
    activities (a stream-static join against a size-checked broadcast) and
    aggregates per event-time window with a watermark on the check-in time,
    in append mode: each period is written once, ``lateness`` after its end. A
    batch of the log that is written again after a failure arrives here as new
    files; its check-ins are told by their attempt and counted once.
    Check-ins that arrive later still, such as a backfill of old files, are not
    counted here; the statistics jobs over the whole log count them.
    """
    length, slide, start = _WINDOWS[grain]
    recurring = broadcast_if_small(activities.filter(F.col("type_id") == RECURRING).select("checkin_id"))
    att = spark.readStream.schema(ATTENDANCE_LOG).parquet(f"{run}/attendance")
    agg = (
        att.join(recurring, "checkin_id", "left_semi")
        .select("checkin_id", "user_id", "check_time", "attempt_id", event_time("check_time").alias("event_ts"))
        .withWatermark("event_ts", lateness)
        .dropDuplicatesWithinWatermark(["attempt_id"])
        .groupBy(F.window("event_ts", length, slide, start).alias("w"), "checkin_id", "user_id")
        .agg(F.count(F.lit(1)).alias("checkin_count"), F.max("check_time").alias("last_checkin_time"))
    )
    days = 1 if grain == "day" else 7
    rows = agg.select(
        "checkin_id",
        "user_id",
        F.lit(grain).alias("period_type"),
        F.to_date(wall_clock(F.col("w.start"))).alias("period_start"),
        F.date_add(F.to_date(wall_clock(F.col("w.start"))), days - 1).alias("period_end"),
        "checkin_count",
        "last_checkin_time",
    ).select(*STATS_COLS)
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{run}/period_stats/{grain}")
        .option("checkpointLocation", f"{run}/_checkpoints/period_stats_{grain}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_period_stats(spark: SparkSession, run: str, grain: str) -> DataFrame:
    return read_log(spark, f"{run}/period_stats/{grain}", schemas.PERIOD_STATS)


def arrivals_writer(run: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().withColumn("arrival_date", F.to_date("received_at"))
        write_batch(rows, f"{run}/arrivals", batch_id, ["arrival_date"])

    return process


def start_late_arrivals(spark: SparkSession, attempts_path: str, run: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Log the id and the two times of every attempt that lands, by arrival date.

    Files may land in any order: nothing is judged late and dropped. A batch
    only appends to the log, so its cost does not grow with the history.
    :func:`read_late_arrivals` counts.
    """
    reader = spark.readStream.schema(schemas.ATTEMPTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(attempts_path).select("attempt_id", "ts", "received_at")
    writer = stream.writeStream.foreachBatch(arrivals_writer(run)).option(
        "checkpointLocation", f"{run}/_checkpoints/late_arrivals"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_late_arrivals(spark: SparkSession, run: str) -> DataFrame:
    """Per arrival day: distinct attempts, those more than ten minutes late, and the worst delay.

    A redelivered attempt counts once, on the day of its first arrival.
    """
    first = read_log(spark, f"{run}/arrivals", ARRIVAL_LOG).groupBy("attempt_id").agg(
        F.min("received_at").alias("received_at"), F.min_by("ts", "received_at").alias("ts")
    )
    delay = F.timestamp_diff("SECOND", F.col("ts"), F.col("received_at"))
    return first.groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count(F.when(delay > LATE_AFTER_S, F.lit(1))).alias("late"),
        F.max(delay).alias("max_delay_s"),
    )
