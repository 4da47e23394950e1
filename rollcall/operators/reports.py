"""Reports over the stored tables: member lists, counts, cards, per-user lists.

Paging is per key on a total order (id as the tie-break), through
:func:`rollcall.functions.paging.page_by`, whose rank filter lets Spark keep
only the top ranks of every key before the shuffle. Names are looked up only
for the rows that survive paging. That join is left to adaptive execution,
which broadcasts the page once its real size is known; an explicit size
check there would compute the whole paging pipeline twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.joins import broadcast_if_small
from rollcall.functions.paging import page_by
from rollcall.functions.schedule import ONE_OFF, RECURRING, is_open_at
from rollcall.operators.records import distinct_members


def names_of(users: DataFrame, ids: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(id_col, name_col) for the users whose ids appear in ``ids[id_col]``.

    For ``ids`` read straight from a table: the size check reads at most its
    bound of rows, and ``users`` is then filtered while it is scanned.
    """
    wanted = broadcast_if_small(ids.select(F.col(id_col).alias("user_id")).dropDuplicates())
    return users.select("user_id", "username").join(wanted, "user_id", "left_semi").select(
        F.col("user_id").alias(id_col), F.col("username").alias(name_col)
    )


def known_members(memberships: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (list_id, user_id) whose user exists."""
    return distinct_members(memberships).join(users.select("user_id"), "user_id", "left_semi")


def checked_pairs(records: DataFrame) -> DataFrame:
    """(checkin_id, user_id) with a record flagged checked."""
    return records.filter(F.col("is_checked") == 1).select("checkin_id", "user_id").dropDuplicates()


def _with_usernames(paged: DataFrame, users: DataFrame, cols: list[str]) -> DataFrame:
    return paged.join(users.select("user_id", "username"), "user_id", "left").select(*cols)


def _with_author_names(paged: DataFrame, users: DataFrame) -> DataFrame:
    authors = users.select(F.col("user_id").alias("author_id"), F.col("username").alias("author_name"))
    return paged.join(authors, "author_id", "left")


def unchecked_members(activities, memberships, records, users, page: int = 1, size: int = 10) -> DataFrame:
    """Per activity, a page of members without a checked record, by user id."""
    act = broadcast_if_small(activities.select("checkin_id", "list_id"))
    pairs = (
        known_members(memberships, users)
        .join(act, "list_id")
        .join(checked_pairs(records), ["checkin_id", "user_id"], "left_anti")
    )
    paged = page_by(pairs, ["checkin_id"], [F.col("user_id")], page, size)
    return _with_usernames(paged, users, ["checkin_id", "user_id", "username", "rank"])


def checked_members(activities, memberships, records, users, page: int = 1, size: int = 10) -> DataFrame:
    """Per activity, a page of current members with a checked record, by user id."""
    act = broadcast_if_small(activities.select("checkin_id", "list_id"))
    pairs = checked_pairs(records).join(act, "checkin_id").join(
        known_members(memberships, users), ["list_id", "user_id"], "left_semi"
    )
    paged = page_by(pairs, ["checkin_id"], [F.col("user_id")], page, size)
    return _with_usernames(paged, users, ["checkin_id", "user_id", "username", "rank"])


def attendance_counts(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Per activity: distinct users checked and unchecked in the stored records."""
    per = (
        records.select("checkin_id", "user_id", "is_checked")
        .dropDuplicates()
        .groupBy("checkin_id")
        .agg(
            F.count(F.when(F.col("is_checked") == 1, F.lit(1))).alias("checked_count"),
            F.count(F.when(F.col("is_checked") == 0, F.lit(1))).alias("unchecked_count"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        activities.select("checkin_id")
        .join(per, "checkin_id", "left")
        .select(
            "checkin_id",
            F.coalesce(F.col("checked_count"), zero).alias("checked_count"),
            F.coalesce(F.col("unchecked_count"), zero).alias("unchecked_count"),
        )
    )


def schedule_fields() -> list[Column]:
    """The schedule of an activity, by the fields of its own type only; the others are null."""
    own = {ONE_OFF: ("start_time", "duration_minutes"), RECURRING: ("start_date", "end_date", "daily_deadline_s")}
    return [F.when(F.col("type_id") == t, F.col(c)).alias(c) for t, columns in own.items() for c in columns]


def member_lists(activities, memberships, records, users) -> DataFrame:
    """(checkin_id, user_id, checked) for every activity and known member of its roster."""
    act = broadcast_if_small(activities.select("checkin_id", "list_id"))
    checked = checked_pairs(records).withColumn("checked", F.lit(True))
    return (
        known_members(memberships, users)
        .join(act, "list_id")
        .join(checked, ["checkin_id", "user_id"], "left")
        .select("checkin_id", "user_id", F.coalesce("checked", F.lit(False)).alias("checked"))
    )


def activity_pages(activities, records, users, ranked: DataFrame, size: int, page: int | None = None) -> DataFrame:
    """The activity document, cut into pages of ``size`` members of each list.

    ``ranked`` is :func:`member_lists` with the ``rank`` of each member in their list. Without ``page``, each
    activity has all pages of its longer list, and at least the first.
    """
    number = (F.floor((F.col("rank") - 1) / size) + 1).cast("int")
    shown = ranked if page is None else ranked.filter(F.col("rank").between((page - 1) * size + 1, page * size))
    names = users.select("user_id", F.col("username").alias("user_name"))

    def members(checked: bool) -> Column:
        chosen = F.collect_list(F.when(F.col("checked") == checked, F.struct("rank", "user_id", "user_name")))
        return F.transform(F.array_sort(chosen), lambda m: F.struct(m["user_id"], m["user_name"]))

    pages = (
        shown.join(names, "user_id")
        .groupBy("checkin_id", number.alias("page"))
        .agg(members(True).alias("checked_members"), members(False).alias("un_checked_members"))
    )
    empty = F.array().cast("array<struct<user_id:bigint,user_name:string>>")
    return (
        activities.join(attendance_counts(activities, records), "checkin_id")
        .join(pages, "checkin_id", "left")
        .select(
            "checkin_id",
            F.coalesce("page", F.lit(page or 1)).alias("page"),
            "type_id",
            "way_id",
            "title",
            "content",
            "create_time",
            "update_time",
            *schedule_fields(),
            "checked_count",
            F.col("unchecked_count").alias("un_checked_count"),
            F.coalesce("checked_members", empty).alias("checked_members"),
            F.coalesce("un_checked_members", empty).alias("un_checked_members"),
        )
    )


def activity_cards(activities, users, activity_types, methods, rosters) -> DataFrame:
    """Per activity: display names and only its own type's schedule fields; never the code."""
    acts = activities.drop("code")
    authors = names_of(users, acts, "author_id", "author_name")
    # activity_types and methods are fixed seed tables of a handful of rows.
    types = broadcast_if_small(activity_types.select("type_id", "type_name"), 10_000)
    ways = broadcast_if_small(methods.select("way_id", "way_name"), 10_000)
    lists = rosters.select("list_id", "list_name").join(
        broadcast_if_small(acts.select("list_id").dropDuplicates()), "list_id", "left_semi"
    )
    return (
        acts.join(authors, "author_id", "left")
        .join(types, "type_id", "left")
        .join(ways, "way_id", "left")
        .join(lists, "list_id", "left")
        .select(
            "checkin_id",
            "title",
            "content",
            "author_name",
            "type_name",
            "way_name",
            "list_name",
            "create_time",
            "update_time",
            *schedule_fields(),
        )
    )


def pending_activities(activities, memberships, records, users, as_of: Column,
                       page: int = 1, size: int = 10) -> DataFrame:
    """Per user, a page of open activities of their rosters not yet checked, newest first."""
    open_acts = broadcast_if_small(
        activities.filter(is_open_at(as_of)).select("checkin_id", "list_id", "title", "author_id", "create_time")
    )
    pairs = (
        known_members(memberships, users)
        .join(open_acts, "list_id")
        .join(checked_pairs(records), ["checkin_id", "user_id"], "left_anti")
    )
    paged = page_by(pairs, ["user_id"], [F.col("create_time").desc_nulls_last(), F.col("checkin_id")], page, size)
    return _with_author_names(paged, users).select(
        "user_id", "checkin_id", "title", "author_name", "create_time", "rank"
    )


def created_activities(activities, rosters, page: int = 1, size: int = 10) -> DataFrame:
    """Per author, a page of their activities in any status, by checkin id, with the roster name."""
    paged = page_by(
        activities.select("author_id", "checkin_id", "title", "list_id", "status"),
        ["author_id"],
        [F.col("checkin_id")],
        page,
        size,
    )
    lists = rosters.select("list_id", "list_name")
    return paged.join(lists, "list_id", "left").select("author_id", "checkin_id", "title", "list_name", "status", "rank")


def checkin_history(activities, records, memberships, users, page: int = 1, size: int = 10) -> DataFrame:
    """Per user, a page of checked activities on rosters they still belong to, latest first."""
    act = broadcast_if_small(activities.select("checkin_id", "list_id", "title", "author_id"))
    pairs = (
        records.filter(F.col("is_checked") == 1)
        .groupBy("checkin_id", "user_id")
        .agg(F.max("check_time").alias("check_time"))
        .join(act, "checkin_id")
        .join(distinct_members(memberships), ["list_id", "user_id"], "left_semi")
    )
    paged = page_by(pairs, ["user_id"], [F.col("check_time").desc_nulls_last(), F.col("checkin_id")], page, size)
    return _with_author_names(paged, users).select(
        "user_id", "checkin_id", "title", "author_name", "check_time", "rank"
    )


def stats_report(period_stats: DataFrame, users: DataFrame, period_type: str = "week") -> DataFrame:
    """Stored statistics of one period type, as stored, with user names."""
    rows = period_stats.filter(F.col("period_type") == F.lit(period_type))
    return rows.join(users.select("user_id", "username"), "user_id", "left").select(
        "checkin_id", "user_id", "username", "period_type", "period_start", "period_end",
        "checkin_count", "last_checkin_time",
    )


def roster_counts(rosters: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per roster: distinct members recomputed from memberships, 0 when none."""
    sizes = distinct_members(memberships).groupBy("list_id").agg(F.count(F.lit(1)).alias("n"))
    return rosters.select("list_id").join(sizes, "list_id", "left").select(
        "list_id", F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("member_count")
    )


def member_count_drift(rosters: DataFrame, memberships: DataFrame) -> DataFrame:
    """Rosters whose stored counter differs from the true member count."""
    actual = roster_counts(rosters, memberships).withColumnRenamed("member_count", "actual")
    return (
        rosters.select("list_id", F.col("member_count").alias("stored"))
        .join(actual, "list_id")
        .filter(~F.col("stored").eqNullSafe(F.col("actual")))
        .select("list_id", "stored", "actual", (F.col("stored") - F.col("actual")).alias("diff"))
    )


def rosters_by_author(rosters, memberships, page: int = 1, size: int = 10) -> DataFrame:
    """Per author, a page of rosters with true member counts, oldest first."""
    counts = roster_counts(rosters, memberships)
    full = rosters.select("author_id", "list_id", "list_name", "create_time").join(counts, "list_id")
    paged = page_by(full, ["author_id"], [F.col("create_time").asc_nulls_first(), F.col("list_id")], page, size)
    return paged.select("author_id", "list_id", "list_name", "member_count", "create_time", "rank")


def roster_members(rosters, memberships, users, page: int = 1, size: int = 10) -> DataFrame:
    """Per roster, a page of its known members by user id."""
    pairs = known_members(memberships, users).join(rosters.select("list_id"), "list_id", "left_semi")
    paged = page_by(pairs, ["list_id"], [F.col("user_id")], page, size)
    return _with_usernames(paged, users, ["list_id", "user_id", "username", "rank"])


def email_owners(users: DataFrame) -> DataFrame:
    """Per lower-case email: the lowest user id holding it, its name, and how many share it."""
    held = users.filter(F.col("email").isNotNull() & (F.col("email") != "")).select(
        F.lower("email").alias("email"), "user_id", "username"
    )
    return held.groupBy("email").agg(
        F.min("user_id").alias("user_id"),
        F.min_by("username", "user_id").alias("username"),
        F.count(F.lit(1)).alias("accounts"),
    )


def lookup_users(users: DataFrame, references: DataFrame) -> DataFrame:
    """Resolve referenced user ids to their account.

    ``references``: (user_id, source) rows, one per reference. One row per
    distinct referenced id: username and email (null when unknown), ``found``,
    the number of references and the sorted list of sources that hold them.
    """
    per_id = references.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("references"), F.array_sort(F.collect_set("source")).alias("sources")
    )
    known = users.select("user_id", "username", "email").withColumn("found", F.lit(True))
    return per_id.join(known, "user_id", "left").select(
        "user_id",
        "username",
        "email",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "references",
        "sources",
    )
