"""Jobs about persons: merging their accounts, and exporting what is held about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import persons
from rollcall.sources.sinks import export_json, new_run_dir, write_snapshot
from rollcall.sources.tables import Tables, table_path


def account_merge_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Make one of all accounts that share an email, in all tables; the records of those that took in another.

    The merged tables are under ``tables/<table>.parquet`` in the run folder, which can be read like any data folder,
    and ``merged`` maps each merged account to the kept one.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "account_merge_run", out_dir)
    merged = write_snapshot(persons.merged_accounts(t.users), f"{run}/merged")
    owners = merged.select(F.col("kept_id").alias("user_id"), "accounts").distinct()
    tables = {name: persons.renamed(t.read(name), column, merged) for name, column in persons.PERSON_COLUMNS.items()}
    tables["users"] = t.users.join(merged, "user_id", "left_anti").select(*t.users.columns)
    tables["memberships"] = tables["memberships"].distinct()
    tables["records"] = persons.merge_records(tables["records"], owners)
    tables["period_stats"] = persons.merge_stats(tables["period_stats"], owners)
    written = {name: write_snapshot(df, table_path(f"{run}/tables", name)) for name, df in tables.items()}
    return written["records"].join(owners, "user_id").select("checkin_id", "user_id", "is_checked", "check_time", "accounts")


def personal_data_export(spark: SparkSession, data_dir: str, user_id: int | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Everything the tables hold about each person, or about one; also written as one JSON document per person."""
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "personal_data_export", out_dir)
    names = {"users"} | {table for table, _, _ in persons.LISTS.values()}
    found = write_snapshot(persons.personal_data({name: t.read(name) for name in names}, user_id), f"{run}/persons")
    export_json(found, f"{run}/documents")
    return found


# ---------------------------------------------------------------------------
# The same results in plain SQL.
# ---------------------------------------------------------------------------

ACCOUNT_MERGE_RUN_SQL = """
WITH e AS (SELECT user_id, min(user_id) OVER w AS kept, count(*) OVER w AS accounts FROM users
           WHERE email IS NOT NULL AND email <> '' WINDOW w AS (PARTITION BY lower(email))),
r AS (SELECT r.checkin_id, e.kept AS user_id, r.is_checked, r.check_time, e.accounts,
             max(r.is_checked) OVER (PARTITION BY r.checkin_id, e.kept) AS best
      FROM records r JOIN e ON e.user_id = r.user_id WHERE e.accounts > 1)
SELECT checkin_id, user_id, best AS is_checked, max(check_time) FILTER (WHERE is_checked = best) AS check_time, accounts
FROM r GROUP BY checkin_id, user_id, best, accounts
"""


def _list_sql(table: str, person: str, fields: list[str]) -> str:
    shown = f"({', '.join(fields)})" if len(fields) > 1 else fields[0]
    return (f"COALESCE((SELECT list(x ORDER BY x NULLS LAST) FROM (SELECT DISTINCT {shown} AS x FROM {table}"
            f" WHERE {person} = ids.user_id)), [])")


PERSONAL_DATA_EXPORT_SQL = f"""
WITH ids AS (
  SELECT user_id FROM users UNION
  {" UNION ".join(f"SELECT {person} FROM {table} WHERE {person} IS NOT NULL" for table, person, _ in persons.LISTS.values())})
SELECT ids.user_id, u.username, u.email,
       {", ".join(f"{_list_sql(*parts)} AS {name}" for name, parts in persons.LISTS.items())}
FROM ids LEFT JOIN users u ON u.user_id = ids.user_id
"""
