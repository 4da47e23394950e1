"""Continuous admission of check-in attempts and the live views fed by it.

``start_admission`` reads attempts as they land and judges each micro-batch
with the same ladder as the batch job. Across batches the first *arrival*
wins a slot: an attempt is a duplicate if an attempt that passed the roster
check arrived earlier, by ``(received_at, attempt_id)``, in this batch or an
earlier one. Earlier batches are consulted through the attendance log they
wrote (one row per accepted slot), so an accepted attempt stays accepted.

Logs written under the run folder:

* ``verdicts/day=<date of ts>/batch_id=<n>``: one row per distinct attempt;
* ``attendance/occurrence=<date>/batch_id=<n>``: accepted attempts.

Partitioning by date lets each batch's look-ups (redelivered ids by ``ts``
day, taken slots by occurrence) prune to the days the batch touches through
dynamic partition pruning, instead of reading the whole history.

The live views (``start_headcount``, ``start_verdict_counts``) read those
logs as file streams. For each later batch they recompute the keys it touched
from the committed log, so a replayed upstream batch, which rewrites its
files, can never be counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall import schemas
from rollcall.functions.joins import broadcast_if_small
from rollcall.functions.schedule import ONE_OFF
from rollcall.operators.admission import (
    ACCEPTED,
    DUPLICATE,
    SLOT,
    check_members,
    decide_slots,
    screen_proofs,
)
from rollcall.streaming.common import BATCH, latest_per_key, read_log, with_batch, write_batch

VERDICT_ROW = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("checkin_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("way_id", T.LongType()),
        T.StructField("list_id", T.LongType()),
        T.StructField("type_id", T.LongType()),
        T.StructField("occurrence", T.DateType()),
        T.StructField("verdict", T.StringType()),
    ]
)
VERDICT_LOG = with_batch(VERDICT_ROW, ("day", T.DateType()))
ATTENDANCE_ROW = T.StructType([f for f in schemas.ATTENDANCE.fields if f.name != "occurrence"])
ATTENDANCE_LOG = with_batch(ATTENDANCE_ROW, ("occurrence", T.DateType()))

HEADCOUNT_ROW = T.StructType(
    [
        T.StructField("checkin_id", T.LongType()),
        T.StructField("occurrence", T.DateType()),
        T.StructField("checked", T.LongType()),
    ]
)
VERDICT_COUNT_ROW = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("way_id", T.LongType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("attempts", T.LongType()),
    ]
)
WINDOW = "10 minutes"
# Most distinct dates one micro-batch may touch for its look-ups to be pruned by date.
DATE_BOUND = 100_000


def judge_batch(batch: DataFrame, activities: DataFrame, memberships: DataFrame, seen: DataFrame | None = None,
                taken: DataFrame | None = None) -> DataFrame:
    """Verdicts of one micro-batch given the ids already judged and the slots already taken, if there are any.

    Look-ups of earlier batches join on the logs' date partition columns
    (``day``, ``occurrence``), so dynamic partition pruning reads only the
    days this batch touches.
    """
    screened = screen_proofs(batch, activities)
    if seen is not None:
        # Semi-joining a log with the batch's (few) dates lets dynamic partition
        # pruning skip every other date folder of the log. The dates come from
        # cheap inputs: the batch's own ts dates, and for occurrences also the
        # start dates of one-off activities, a superset bounded by the calendar.
        days = broadcast_if_small(batch.select(F.to_date("ts").alias("day")).distinct(), DATE_BOUND)
        seen_here = seen.select("attempt_id", "day").join(days, "day", "left_semi").distinct()
        screened = screened.withColumn("day", F.to_date("ts")).join(seen_here, ["attempt_id", "day"], "left_anti").drop("day")
    judged = decide_slots(check_members(screened, memberships), "received_at")
    if taken is not None:
        one_off_days = activities.filter(F.col("type_id") == ONE_OFF).select(F.to_date("start_time").alias("occurrence"))
        occurrences = broadcast_if_small(
            batch.select(F.to_date("ts").alias("occurrence")).unionByName(one_off_days).distinct(), DATE_BOUND
        )
        held = taken.select(*SLOT).join(occurrences, "occurrence", "left_semi").distinct().withColumn("_taken", F.lit(True))
        late = (F.col("verdict") == ACCEPTED) & F.col("_taken").isNotNull()
        judged = judged.join(held, SLOT, "left").withColumn(
            "verdict", F.when(late, F.lit(DUPLICATE)).otherwise(F.col("verdict"))
        )
    return judged.select(*[f.name for f in VERDICT_ROW.fields])


def admission_writer(activities: DataFrame, memberships: DataFrame, run: str):
    """The ``foreachBatch`` function of the admission stream."""
    verdict_root = f"{run}/verdicts"
    attendance_root = f"{run}/attendance"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = ()
        if batch_id > 0:
            earlier = (
                read_log(spark, verdict_root, VERDICT_LOG, before=batch_id),
                read_log(spark, attendance_root, ATTENDANCE_LOG, before=batch_id),
            )
        verdicts = judge_batch(batch, activities, memberships, *earlier)
        write_batch(verdicts.withColumn("day", F.to_date("ts")), verdict_root, batch_id, ["day"])
        written = read_log(spark, verdict_root, VERDICT_LOG).filter(F.col(BATCH) == int(batch_id))
        accepted = written.filter(F.col("verdict") == ACCEPTED).select(
            "checkin_id", "user_id", "occurrence", F.col("ts").alias("check_time"), "attempt_id"
        )
        # Read by day, and an occurrence is the day of its attempts or close to it.
        write_batch(accepted, attendance_root, batch_id, ["occurrence"], clustered=True)

    return process


def start_admission(spark: SparkSession, attempts_path: str, activities: DataFrame, memberships: DataFrame,
                    run: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the admission stream over the attempt files at ``attempts_path``."""
    reader = spark.readStream.schema(schemas.ATTEMPTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(attempts_path)
    writer = stream.writeStream.foreachBatch(admission_writer(activities, memberships, run)).option(
        "checkpointLocation", f"{run}/_checkpoints/admission"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_verdicts(spark: SparkSession, run: str) -> DataFrame:
    return read_log(spark, f"{run}/verdicts", VERDICT_LOG).drop(BATCH, "day")


def read_attendance(spark: SparkSession, run: str) -> DataFrame:
    return read_log(spark, f"{run}/attendance", ATTENDANCE_LOG).drop(BATCH)


def count_heads(attendance: DataFrame, touched: DataFrame) -> DataFrame:
    """Checked-in members of the ``touched`` occurrences. The log has one row per slot, so no user is there twice."""
    return (
        attendance.join(touched, ["checkin_id", "occurrence"], "left_semi")
        .groupBy("checkin_id", "occurrence")
        .agg(F.count(F.lit(1)).alias("checked"))
    )


def headcount_writer(run: str):
    out_root = f"{run}/headcount"

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = broadcast_if_small(batch.select("checkin_id", "occurrence").dropDuplicates())
        write_batch(count_heads(read_attendance(batch.sparkSession, run), touched), out_root, batch_id)

    return process


def start_headcount(spark: SparkSession, run: str, available_now: bool = True):
    """Live checked-in count per (activity, occurrence) from the attendance log."""
    stream = spark.readStream.schema(ATTENDANCE_LOG).parquet(f"{run}/attendance")
    writer = stream.writeStream.foreachBatch(headcount_writer(run)).option(
        "checkpointLocation", f"{run}/_checkpoints/headcount"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def verdict_window(ts_col: str = "ts"):
    return F.window(F.col(ts_col), WINDOW)


def count_verdicts(verdicts: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """Attempts per window, method and verdict, in the ``touched`` windows if given. The log has one row per attempt.

    Counts are made first, so that only they are matched with the windows.
    """
    if touched is not None:
        days = broadcast_if_small(touched.select("day").dropDuplicates(), DATE_BOUND)
        verdicts = verdicts.join(days, "day", "left_semi")
    counts = verdicts.groupBy(verdict_window().start.alias("window_start"), "way_id", "verdict").agg(
        F.count(F.lit(1)).alias("attempts")
    )
    if touched is not None:
        counts = counts.join(touched.select("window_start").dropDuplicates(), "window_start", "left_semi")
    return counts.withColumn("window_end", F.timestamp_add("MINUTE", F.lit(10), F.col("window_start"))).select(
        *[f.name for f in VERDICT_COUNT_ROW.fields]
    )


def verdict_counts_writer(run: str):
    out_root = f"{run}/verdict_counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            # The first batch is the whole log, so every window is counted from it.
            write_batch(count_verdicts(batch), out_root, batch_id)
            return
        # Used three times below, and small: one row per window.
        touched = batch.select(verdict_window().start.alias("window_start"), "day").dropDuplicates().persist()
        try:
            write_batch(count_verdicts(read_verdicts_with_day(batch.sparkSession, run), touched), out_root, batch_id)
        finally:
            touched.unpersist()

    return process


def read_verdicts_with_day(spark: SparkSession, run: str) -> DataFrame:
    return read_log(spark, f"{run}/verdicts", VERDICT_LOG).drop(BATCH)


def start_verdict_counts(spark: SparkSession, run: str, available_now: bool = True):
    """Live verdict counts per ten-minute window of ``ts`` and method, from the verdict log."""
    # A batch is read with all columns of the stream, so only those that are counted are kept.
    stream = spark.readStream.schema(VERDICT_LOG).parquet(f"{run}/verdicts").select("ts", "way_id", "verdict", "day")
    writer = stream.writeStream.foreachBatch(verdict_counts_writer(run)).option(
        "checkpointLocation", f"{run}/_checkpoints/verdict_counts"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_latest(spark: SparkSession, root: str, row: T.StructType, keys: list[str]) -> DataFrame:
    """Final view of an update log: the latest emitted row of every key."""
    return latest_per_key(read_log(spark, root, with_batch(row)), keys).select(*[f.name for f in row.fields])
