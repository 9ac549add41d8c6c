"""Frame helpers against brute force, and plan shapes: pushdown, pruning, bounded tails."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakehold.operators import  keyed
from lakehold.plans import sales_tables as T


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_read_prunes_partitions(spark, small_dir, tmp_path):
    table = T.bulk_load(spark, T.read_sale_feed(spark, small_dir), str(tmp_path / "t"))
    out = T.read_snapshot_range(spark, table, dt.date(2024, 4, 1), dt.date(2024, 4, 3))
    plan = _plan(out)
    assert "PartitionFilters: [isnotnull(sale_date" in plan
    assert out.where(~F.col("sale_date").between(dt.date(2024, 4, 1), dt.date(2024, 4, 3))).count() == 0


def _exchanges(df):
    return _plan(df).count("Exchange hashpartitioning")


def test_upsert_merge_lays_out_files_in_the_same_shuffle(spark, small_dir):
    from lakehold.operators import keyed

    rows = T.keyed_rows(T.read_sale_feed(spark, small_dir))
    spec = T.SALES_SPEC
    files = {"sale_date=2024-03-01": 2}
    slotted = keyed.with_file_slot(rows, spec, files).repartition(spec.partition, keyed._SALT)
    merged = keyed.latest(slotted, spec, "batch_no", extra_keys=(keyed._SALT,))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert _exchanges(merged) == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_change_log_shuffles_once(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert _exchanges(T.change_log(T.read_sale_feed(spark, small_dir))) == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_reports_broadcast_the_city_dimension_after_aggregating(spark, small_dir):
    from lakehold.plans import sales_reports

    plan = _plan(sales_reports.unknown_city_refs(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_stored_keys_are_not_broadcast(spark, scratch, monkeypatch):
    spec = keyed.KeyedSpec("k", "d", "o", StructType.fromDDL("k BIGINT, d DATE, o INT"), key_scope="table")
    rows = spark.range(5).selectExpr("id as k", "date'2024-01-01' as d", "1 as o")
    keyed.insert_absent(spark, rows, f"{scratch}/table", spec)
    plans, insert = [], keyed.insert
    monkeypatch.setattr(keyed, "insert", lambda s, batch, *a, **b: (plans.append(batch._jdf.queryExecution().toString()), insert(s, batch, *a, **b))[1])
    keyed.insert_absent(spark, rows.union(rows.selectExpr("k + 3", "d", "o").where("k > 1")), f"{scratch}/table", spec)
    assert "SortMergeJoin" in plans[0] and "BroadcastHashJoin" not in plans[0]
    assert keyed.read_snapshot(spark, f"{scratch}/table", spec).count() == 8
