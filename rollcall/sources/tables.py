"""Typed scans of the attendance tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files). Reads use the explicit schemas of
:mod:`rollcall.schemas`, so Catalyst prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder (or file) as a stream of Parquet files, with the table's schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class Tables:
    """Lazy, typed access to every table of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def with_frames(self, **frames: DataFrame) -> Tables:
        """The same tables, but with ``frames`` in place of those of their names."""
        other = Tables(self.spark, self.data_dir)
        other.__dict__.update({**self.__dict__, **frames})
        return other

    @cached_property
    def users(self) -> DataFrame:
        return self.read("users")

    @cached_property
    def activity_types(self) -> DataFrame:
        return self.read("activity_types")

    @cached_property
    def methods(self) -> DataFrame:
        return self.read("methods")

    @cached_property
    def rosters(self) -> DataFrame:
        return self.read("rosters")

    @cached_property
    def memberships(self) -> DataFrame:
        return self.read("memberships")

    @cached_property
    def activities(self) -> DataFrame:
        return self.read("activities")

    @cached_property
    def records(self) -> DataFrame:
        return self.read("records")

    @cached_property
    def period_stats(self) -> DataFrame:
        return self.read("period_stats")

    @cached_property
    def attempts(self) -> DataFrame:
        return self.read("attempts")

    @cached_property
    def change_requests(self) -> DataFrame:
        return self.read("change_requests")
