"""Tables stored in buckets, so that joins on their keys don't move them.

Rows with the same keys lie in the same bucket, sorted. A join of two tables with
the same buckets reads them side by side without a shuffle, and a smaller frame is
shuffled to the buckets of a stored table, which stays where it is. This pays off
for tables that are joined again and again, such as the attempts and the records
of members, both by activity and user.

A bucketed table is known to the session's catalog only. Another session opens the
files that an earlier one wrote with :func:`open_bucketed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUCKETS = 64
# The keys by which each table is joined most.
BUCKET_KEYS = {
    "attempts": ["checkin_id", "user_id"],
    "records": ["checkin_id", "user_id"],
    "memberships": ["list_id", "user_id"],
}


def write_bucketed(df: DataFrame, path: str, table: str, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Write ``df`` to the new folder ``path`` as the catalog table ``table``; return a frame that reads it.

    Each bucket is written by one task, as one file.
    """
    rows = df.repartition(buckets, *keys).sortWithinPartitions(*keys)
    rows.write.format("parquet").mode("errorifexists").bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def open_bucketed(spark: SparkSession, path: str, table: str, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Make the files of :func:`write_bucketed` known to this session as ``table``; ``keys`` and ``buckets`` as then."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    by = ", ".join(keys)
    spark.sql(
        f"CREATE TABLE {table} ({fields}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS "
        "LOCATION :path", {"path": path}
    )
    return spark.table(table)
