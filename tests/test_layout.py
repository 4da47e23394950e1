"""Tables stored in buckets are joined where they lie."""

from __future__ import annotations

from pyspark.sql import functions as F

from rollcall.plans import maintenance
from rollcall.sources.layout import BUCKET_KEYS, open_bucketed
from rollcall.sources.tables import Tables


def test_stored_tables_are_joined_without_a_shuffle(spark, small_dir, out_dir):
    report = {r.table_name: r for r in maintenance.bucket_layout_run(spark, small_dir, 4, out_dir + "/run").collect()}
    t = Tables(spark, small_dir)
    assert {name: r.rows for name, r in report.items()} == {name: t.read(name).count() for name in BUCKET_KEYS}
    assert all(r.largest_bucket < r.rows for r in report.values())

    keys = BUCKET_KEYS["records"]
    attempts, records = (open_bucketed(spark, f"{out_dir}/run/{name}", f"stored_{name}", keys, 4) for name in ("attempts", "records"))
    joined = attempts.hint("merge").join(records, keys)
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == t.attempts.join(t.records, keys).count()

    # Only the smaller side moves, to the buckets of the stored one.
    new = t.attempts.filter(F.col("way_id") == 1).hint("merge").join(records, keys)
    assert new._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
