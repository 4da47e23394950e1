"""Small hand-built tables for tests, written as a data folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = schemas.TABLES[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def write_tables(spark: SparkSession, tables: dict[str, list[dict]], root: str | None = None) -> str:
    """Write every table (empty when not given) under a fresh folder; return the folder."""
    root = root or tempfile.mkdtemp(prefix="rollcall-data-")
    for name in schemas.TABLES:
        frame(spark, name, tables.get(name, [])).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet")
        )
    return root


def one_off(checkin_id: int, list_id: int, start: str, minutes: int, way_id: int = 1, **extra) -> dict:
    row = dict(checkin_id=checkin_id, author_id=1, title=f"A{checkin_id}", content="c", list_id=list_id, type_id=1,
               way_id=way_id, status=1, start_time=ts(start), duration_minutes=minutes)
    row.update(extra)
    return row


def recurring(checkin_id: int, list_id: int, start: str, end: str, deadline_s: int, way_id: int = 2, **extra) -> dict:
    row = dict(checkin_id=checkin_id, author_id=1, title=f"R{checkin_id}", content="c", list_id=list_id, type_id=2,
               way_id=way_id, status=1, start_date=d(start), end_date=d(end), daily_deadline_s=deadline_s)
    row.update(extra)
    return row


def attempt(attempt_id: int, checkin_id: int, user_id: int, at: str, way_id: int, received: str | None = None,
            **proof) -> dict:
    row = dict(attempt_id=attempt_id, checkin_id=checkin_id, user_id=user_id, ts=ts(at), way_id=way_id,
               received_at=ts(received or at))
    row.update(proof)
    return row
