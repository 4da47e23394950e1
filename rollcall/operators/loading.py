"""Tables screened against the constraints of the schema, one after the other.

Parquet enforces nothing, so a load has to. Each table is tested against what
the tables before it kept: a row that refers to a row left out is left out too.
Loading the kept rows again therefore leaves nothing out.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.maintenance import broken_rules
from rollcall.schemas import TEXT_LIMITS

# Added by the screening: the first test that a row failed, or null.
REASON = "reason"


def first_failure(**failed: Column) -> Column:
    """The name of the first condition that holds; null conditions don't."""
    return F.coalesce(*[F.when(condition, F.lit(name)) for name, condition in failed.items()])


def too_long(table: str) -> Column:
    """Whether any text of a row is over its limit."""
    over = [F.coalesce(F.length(c) > limit, F.lit(False)) for (t, c), limit in TEXT_LIMITS.items() if t == table]
    return reduce(Column.__or__, over)


def flagged(df: DataFrame, kept: DataFrame, on: list[str], flag: str) -> DataFrame:
    """``df`` plus ``flag``: true where ``kept`` has the row's ``on`` values, else null."""
    return df.join(kept.select(*on).distinct().withColumn(flag, F.lit(True)), on, "left")


def screen_users(users: DataFrame, _: dict[str, DataFrame]) -> DataFrame:
    """Of the users whose names are equal ignoring case, only that with the lowest id stays."""
    rows = users.withColumn("_name", F.lower("username")).withColumn("_long", too_long("users"))
    owners = rows.filter(~F.col("_long")).groupBy("_name").agg(F.min("user_id").alias("_owner"))
    return rows.join(owners, "_name", "left").withColumn(
        REASON, first_failure(too_long=F.col("_long"), duplicate_name=F.col("user_id") != F.col("_owner"))
    )


def screen_rosters(rosters: DataFrame, _: dict[str, DataFrame]) -> DataFrame:
    return rosters.withColumn(REASON, first_failure(too_long=too_long("rosters")))


def screen_memberships(memberships: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """Repeated rows are merged first."""
    rows = flagged(memberships.distinct(), kept["rosters"], ["list_id"], "_roster")
    return flagged(rows, kept["users"], ["user_id"], "_user").withColumn(
        REASON, first_failure(orphan_roster=F.col("_roster").isNull(), orphan_user=F.col("_user").isNull())
    )


def screen_activities(activities: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    return flagged(activities, kept["rosters"], ["list_id"], "_roster").withColumn(
        REASON,
        first_failure(
            too_long=too_long("activities"), orphan_roster=F.col("_roster").isNull(), invalid=F.size(broken_rules()) > 0
        ),
    )


def screen_records(records: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    rows = flagged(records, kept["activities"], ["checkin_id"], "_activity")
    return flagged(rows, kept["memberships"], ["list_id", "user_id"], "_member").withColumn(
        REASON, first_failure(orphan_activity=F.col("_activity").isNull(), orphan_membership=F.col("_member").isNull())
    )


def screen_period_stats(period_stats: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    return flagged(period_stats, kept["activities"], ["checkin_id"], "_activity").withColumn(
        REASON, first_failure(orphan_activity=F.col("_activity").isNull())
    )


# In the order of loading: each function takes its table and the tables kept so far.
SCREENS: dict[str, Callable[[DataFrame, dict[str, DataFrame]], DataFrame]] = {
    "users": screen_users,
    "rosters": screen_rosters,
    "memberships": screen_memberships,
    "activities": screen_activities,
    "records": screen_records,
    "period_stats": screen_period_stats,
}
