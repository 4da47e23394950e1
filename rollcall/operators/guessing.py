"""People who try one wrong code after another on an activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.schedule import is_open_at
from rollcall.operators.admission import METHOD_CODE, activity_side, code_ok

PERSON = ["checkin_id", "user_id"]


def code_tries(attempts: DataFrame, activities: DataFrame) -> DataFrame:
    """Wrong codes sent while the activity was open, and right ones sent at any time; copies of an attempt stay.

    Right codes are secret and not carried along: ``code`` is null where ``is_right``.
    """
    tries = attempts.filter(F.col("way_id") == METHOD_CODE).select("attempt_id", *PERSON, "ts", "code")
    judged = tries.join(activity_side(activities), "checkin_id").withColumn("is_right", code_ok(F.col("code"), F.col("a_code")))
    shown = F.when(~F.col("is_right"), F.col("code")).alias("code")
    return judged.filter(F.col("is_right") | is_open_at(F.col("ts"), prefix="a_")).select("attempt_id", *PERSON, "ts", shown, "is_right")


def guessing_runs(tries: DataFrame, gap_s: int, min_failures: int) -> DataFrame:
    """Runs of at least ``min_failures`` wrong codes, each at most ``gap_s`` seconds after the one before.

    ``solved`` tells whether the right code followed within ``gap_s`` seconds of
    the last wrong one. Equal tries of one second are counted before the rows of
    a person are sorted; both windows share one shuffle.
    """

    def after_gap(t: Column) -> Column:
        return F.timestamp_add("SECOND", F.lit(int(gap_s)), t)

    moments = tries.distinct().groupBy(*PERSON, "ts", "code", "is_right").agg(F.count(F.lit(1)).alias("n"))
    forward = Window.partitionBy(*PERSON).orderBy("ts")
    backward = Window.partitionBy(*PERSON).orderBy(F.col("ts").desc())
    right_at = F.min(F.when(F.col("is_right"), F.col("ts"))).over(backward.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    wrong = moments.withColumn("right_at", right_at).filter(~F.col("is_right"))
    goes_on = F.coalesce(F.col("ts") <= after_gap(F.lag("ts").over(forward)), F.lit(False))
    runs = wrong.withColumn("starts", (~goes_on).cast("long")).withColumn(
        "run", F.sum("starts").over(forward.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    solved = F.coalesce(F.col("right_at") <= after_gap(F.col("ts")), F.lit(False))
    return (
        runs.groupBy(*PERSON, "run")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("n").alias("failures"),
            F.count_distinct("code").alias("codes"),
            F.max_by(solved, "ts").alias("solved"),
        )
        .filter(F.col("failures") >= int(min_failures))
        .drop("run")
    )
