"""Streams fed in two waves with a stop between them give the batch results."""

import os

from pyspark.sql import functions as F

from helpers import rows_of
from lakehold.operators import keyed
from lakehold.plans import sales_tables as T
from lakehold.sources.readers import CSV_TEXT_OPTIONS
from lakehold.streaming import sales_stream


def _deliver_csv(spark, rows, landing, name, mtime):
    staged = f"{landing}-staging/{name}"
    rows.coalesce(1).write.options(**CSV_TEXT_OPTIONS).option(
        "timestampFormat", sales_stream.UPLOAD_TIMESTAMP_FORMAT).csv(staged)
    part = [p for p in os.listdir(staged) if p.startswith("part-")][0]
    target = os.path.join(landing, f"{name}.csv")
    os.rename(os.path.join(staged, part), target)
    os.utime(target, (mtime, mtime))


def test_upsert_stream_with_restart_equals_the_keyed_snapshot(spark, small_dir, tmp_path):
    feed = T.read_sale_feed(spark, small_dir)
    days = T.load_days(feed)[:10]
    feed = feed.where(F.col("batch_no").isin(days))
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    for i, day in enumerate(days[:5]):
        _deliver_csv(spark, feed.where(F.col("batch_no") == day), landing, f"d{day:04d}", 1_700_000_000 + i)
    sales_stream.upsert_stream(spark, landing, table, checkpoint, max_files_per_trigger=2)
    for i, day in enumerate(days[5:]):
        _deliver_csv(spark, feed.where(F.col("batch_no") == day), landing, f"d{day:04d}", 1_700_000_100 + i)
    sales_stream.upsert_stream(spark, landing, table, checkpoint, max_files_per_trigger=3)
    assert rows_of(keyed.read_snapshot(spark, table, T.SALES_SPEC)) == rows_of(T.snapshot_of_feed(feed))


def test_closed_windows_drop_what_comes_too_late(spark, small_dir, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    row = T.read_sale_feed(spark, small_dir).where("sale_ts is not null and currency = 'EUR'").limit(1)
    # Made-up sale times. After the first, the watermark stands at 9 March 12:00.
    times = ["2024-03-10 12:00", "2024-03-09 13:30", "2024-03-08 10:00", "2024-03-20 00:00", "2024-03-20 00:00"]
    for i, time in enumerate(times):
        sale = row.withColumn("sale_ts", F.lit(time).cast("timestamp")).withColumn("amount", F.lit(float(i)))
        _deliver_csv(spark, sale, landing, f"w{i}", 1_700_000_000 + i)
        sales_stream.closed_windows_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)
    rows = spark.read.parquet(out).select(F.date_format("window_start", "dd HH").alias("at"), "total_amount").collect()
    assert sorted(map(tuple, rows)) == [("09 13", 1.0), ("10 12", 0.0)]


def test_running_totals_count_exact_repeats_once(spark, small_dir, tmp_path):
    from lakehold.functions.columns import normalized_code

    feed = T.read_sale_feed(spark, small_dir)
    days = T.load_days(feed)[:6]
    feed = feed.where(F.col("batch_no").isin(days))
    # Deliver one day twice: every row of it arrives again as an exact repeat.
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    for i, day in enumerate(days + days[:1]):
        _deliver_csv(spark, feed.where(F.col("batch_no") == day), landing, f"d{i:04d}", 1_700_000_000 + i)
        if i == 2:
            sales_stream.city_totals_stream(spark, landing, out, checkpoint, max_files_per_trigger=2)
    sales_stream.city_totals_stream(spark, landing, out, checkpoint, max_files_per_trigger=2)
    got = sales_stream.latest_epoch(spark, out, sales_stream.CITY_TOTALS_SCHEMA)
    want = feed.distinct().groupBy("city_id", normalized_code("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("total_amount"))
    assert rows_of(got) == rows_of(want)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != sales_stream.ROCKSDB_PROVIDER


def test_hourly_windows_match_their_statement(spark, small_dir, tmp_path):
    from conftest import duck_views
    from helpers import assert_same

    feed = T.read_sale_feed(spark, small_dir)
    days = T.load_days(feed)
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    half = len(days) // 2
    for part, chosen in enumerate((days[:half], days[half:])):
        _deliver_csv(spark, feed.where(F.col("batch_no").isin(chosen)), landing, f"part{part}", 1_700_000_000 + part)
        sales_stream.hourly_windows_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)
    got = sales_stream.latest_epoch(spark, out, sales_stream.HOURLY_SCHEMA)
    assert_same(got, duck_views(small_dir), sales_stream.HOURLY_WINDOWS_SQL)


def test_micro_batches_follow_the_bytes_and_windows_have_few_state_partitions(spark, small_dir, tmp_path, monkeypatch):
    feed = T.read_sale_feed(spark, small_dir).where("batch_no <= 3")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for day in T.load_days(feed):
        _deliver_csv(spark, feed.where(F.col("batch_no") == day), landing, f"d{day}", 1_700_000_000 + day)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        for limit, epochs in ((sales_stream.BATCH_BYTES, 1), (1, len(T.load_days(feed)))):
            monkeypatch.setattr(sales_stream, "BATCH_BYTES", limit)
            out, checkpoint = str(tmp_path / f"out{limit}"), str(tmp_path / f"checkpoint{limit}")
            sales_stream.hourly_windows_stream(spark, landing, out, checkpoint)
            assert len([d for d in os.listdir(out) if d.startswith("epoch=")]) == epochs
            assert len([d for d in os.listdir(f"{checkpoint}/state/0") if d.isdigit()]) == 16
            found = sales_stream.latest_epoch(spark, out, sales_stream.HOURLY_SCHEMA)
            assert found.groupBy().sum("n_rows").first()[0] == feed.where("sale_ts is not null").count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
