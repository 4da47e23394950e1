"""Watch arriving attempts for people who guess codes.

Each batch adds its code attempts to a log, and writes all runs of the people it
touched anew. A late attempt can therefore join two runs that were reported
apart, and the final view does not depend on how the stream was cut. The log
has one narrow row for each wrong code and each right one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall import schemas
from rollcall.operators.guessing import PERSON, code_tries, guessing_runs
from rollcall.streaming.common import BATCH, latest_per_key, read_log, with_batch, write_batch

GAP_S = 600
MIN_FAILURES = 3

_TRY = [("attempt_id", "long"), ("ts", "timestamp_ntz"), ("code", "string"), ("is_right", "boolean")]
_RUN = [("first_ts", "timestamp_ntz"), ("last_ts", "timestamp_ntz"), ("failures", "long"), ("codes", "long"), ("solved", "boolean")]


def person_row(fields: list[tuple[str, str]]) -> T.StructType:
    row = T.StructType().add("checkin_id", "long").add("user_id", "long")
    for name, kind in fields:
        row.add(name, kind)
    return row


TRY_LOG = with_batch(person_row(_TRY), ("day", T.DateType()))
RUN_ROW = person_row(_RUN)


def guessing_writer(activities: DataFrame, run: str, gap_s: int, min_failures: int):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark, root = batch.sparkSession, f"{run}/code_tries"
        write_batch(code_tries(batch, activities).withColumn("day", F.to_date("ts")), root, batch_id, ["day"])
        log = read_log(spark, root, TRY_LOG, before=batch_id + 1)
        touched = log.filter(F.col(BATCH) == int(batch_id)).select(*PERSON).distinct()
        theirs = log.drop(BATCH, "day").join(touched, PERSON, "left_semi")
        write_batch(guessing_runs(theirs, gap_s, min_failures), f"{run}/guessing_runs", batch_id)

    return process


def start_code_guessing(spark: SparkSession, attempts_path: str, activities: DataFrame, run: str, gap_s: int = GAP_S,
                        min_failures: int = MIN_FAILURES, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Report runs of wrong codes after each batch; :func:`read_code_guessing` gives those that hold now."""
    reader = spark.readStream.schema(schemas.ATTEMPTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        reader.parquet(attempts_path)
        .writeStream.foreachBatch(guessing_writer(activities, run, gap_s, min_failures))
        .option("checkpointLocation", f"{run}/_checkpoints/code_guessing")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_code_guessing(spark: SparkSession, run: str) -> DataFrame:
    return latest_per_key(read_log(spark, f"{run}/guessing_runs", with_batch(RUN_ROW)), PERSON).select(*RUN_ROW.names)
