"""Sales jobs against their DuckDB statements on the smallest tables, plus brute-force checks."""

import glob
import inspect
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import duck_views
from helpers import assert_same, rows_of
from lakehold.operators import keyed
from lakehold.paths import HadoopPaths
from lakehold.plans import sales_reports as R
from lakehold.plans import sales_tables as T

CASES = [
    (T.keyed_upsert_sales, T.KEYED_SNAPSHOT_SQL),
    (T.upsert_incoming_wins, T.INCOMING_WINS_SNAPSHOT_SQL),
    (T.upsert_table_scope, T.TABLE_SCOPE_SNAPSHOT_SQL),
    (T.merge_on_read_snapshot, T.KEYED_SNAPSHOT_SQL),
    (T.initial_load_keeps_all, T.KEYED_ROWS_SQL),
    (T.snapshot_as_of_batch, T.SNAPSHOT_AS_OF_MIDDLE_DAY_SQL),
    (T.latest_row_per_key_per_batch, T.LATEST_PER_DAY_SQL),
    (T.derive_record_key, T.RECORD_KEY_SQL),
    (T.partition_layout_counts, T.PARTITION_LAYOUT_SQL),
    (T.read_snapshot_date_range, T.SNAPSHOT_DATE_RANGE_SQL),
    (T.withdraw_load_days, T.WITHDRAWN_SALES_SQL),
    (R.daily_city_sales_sql, R.DAILY_CITY_SALES_SQL),
    (R.top_cities_by_amount, R.TOP_CITIES_SQL),
    (R.country_month_rollup, R.COUNTRY_MONTH_ROLLUP_SQL),
    (R.restated_sales_report, R.RESTATED_SALES_SQL),
    (R.store_daily_totals, R.STORE_DAILY_TOTALS_SQL),
    (R.snapshot_partition_stats, R.SNAPSHOT_PARTITION_STATS_SQL),
    (R.late_arrival_report, R.LATE_ARRIVAL_SQL),
    (R.corrected_sales_report, R.CORRECTED_SALES_SQL),
    (R.unknown_city_refs, R.UNKNOWN_CITY_REFS_SQL),
    (R.repeated_feed_rows, R.REPEATED_FEED_ROWS_SQL),
    (R.load_report_per_file, R.LOAD_REPORT_SQL),
    (R.profile_sale_feed, R.PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_statement(spark, small_dir, job, sql):
    # Days are committed one by one in test_replay_by_day_equals_one_load; here a month at a time is quicker.
    options = {"days_per_commit": 30} if "days_per_commit" in inspect.signature(job).parameters else {}
    assert_same(job(spark, small_dir, **options), duck_views(small_dir), sql)


def test_replay_by_day_equals_one_load(spark, small_dir, scratch):
    feed = T.read_sale_feed(spark, small_dir).where("batch_no <= 12")
    by_day = T.replay_feed(spark, feed, f"{scratch}/by-day")
    at_once = T.bulk_load(spark, feed, f"{scratch}/at-once")
    assert len(HadoopPaths(spark, by_day).list_names(f"{by_day}/{keyed.BOOKKEEPING}/commits")) == len(T.load_days(feed))
    assert rows_of(keyed.read_snapshot(spark, by_day, T.SALES_SPEC)) == rows_of(keyed.read_snapshot(spark, at_once, T.SALES_SPEC))
    quarantined = T.read_quarantine(spark, by_day)
    assert rows_of(quarantined) == rows_of(feed.where(F.col("sale_id").isNull()))


def test_reports_made_before_others_keep_their_own_rows(spark, small_dir, scratch):
    feed, cities = T.read_sale_feed(spark, small_dir), R.read_cities(spark, small_dir)
    tables, reports = [], []
    for last in (5, 40):
        path = T.bulk_load(spark, feed.where(F.col("batch_no") <= last), f"{scratch}/upto-{last}/table")
        tables.append(T.register_keyed_table(spark, path, name=f"{T.own_name(path)}_{uuid.uuid4().hex[:8]}"))
        reports.append(R.daily_city_sales(spark, tables[-1], cities))
    counts = [report.agg(F.sum("n_sales")).first()[0] for report in reports]
    assert counts == [T.snapshot_of_feed(feed, upto_day=last).count() for last in (5, 40)]
    with pytest.raises(ValueError):
        T.register_keyed_table(spark, path, name=tables[0].split(".")[1])


def test_change_log_matches_replaying_days_one_by_one(spark, small_dir, scratch):
    feed = T.read_sale_feed(spark, small_dir)
    days = T.load_days(feed)[:12]
    feed = feed.where(F.col("batch_no").isin(days))
    table = f"{scratch}/replay"
    expected = []
    before = {}
    for day in days:
        T.apply_load_day(spark, feed, table, day)
        after = {(r["sale_date"], r["sale_id"]): r for r in keyed.read_snapshot(spark, table, T.SALES_SPEC).collect()}
        for ident, row in after.items():
            if ident not in before:
                expected.append((day, *ident, "insert", None, row["amount"]))
            elif before[ident] != row:
                expected.append((day, *ident, "update", before[ident]["amount"], row["amount"]))
        before = after
    log = T.change_log(feed)
    got = log.select("batch_no", "sale_date", "sale_id", "change", F.col("prev.amount"), F.col("best.amount"))
    got_rows = [tuple(r) for r in got.collect()]
    assert len(got_rows) == len(expected)
    assert set(got_rows) == set(expected)
    metrics = {r["batch_no"]: r for r in T.upsert_batch_metrics(spark, small_dir).collect()}
    for kind, column in (("insert", "n_inserted"), ("update", "n_updated")):
        for day in days:
            assert metrics[day][column] == sum(e[0] == day and e[3] == kind for e in expected)


def test_rerunning_a_day_changes_nothing(spark, small_dir, scratch):
    feed = T.read_sale_feed(spark, small_dir)
    first = T.load_days(feed)[0]
    table = f"{scratch}/daily"
    T.apply_load_day(spark, feed, table, first)
    snap = rows_of(keyed.read_snapshot(spark, table, T.SALES_SPEC))
    assert T.apply_load_day(spark, feed, table, first)["already_applied"]
    assert rows_of(keyed.read_snapshot(spark, table, T.SALES_SPEC)) == snap


def test_upsert_batch_metrics_add_up(spark, small_dir):
    metrics = T.upsert_batch_metrics(spark, small_dir)
    feed = T.read_sale_feed(spark, small_dir)
    assert metrics.agg(F.sum("n_rows")).first()[0] == feed.count()
    snapshot_rows = T.snapshot_of_feed(feed).count()
    assert metrics.agg(F.sum("n_inserted")).first()[0] == snapshot_rows
    assert metrics.where(F.col("n_ignored") < 0).count() == 0


def test_rejected_rows_add_up_to_the_upsert_metrics(spark, small_dir):
    metrics = {r["batch_no"]: r["n_quarantined"] + r["n_ignored"] for r in T.upsert_batch_metrics(spark, small_dir).collect()}
    rejected = T.quarantine_by_reason(spark, small_dir).collect()
    counts = Counter()
    for row in rejected:
        assert row["n_rows"] >= row["n_files"] >= 1
        counts[row["batch_no"]] += row["n_rows"]
    assert counts == {day: n for day, n in metrics.items() if n}
    assert {r["reason"] for r in rejected} == {"missing_key", "repeat", "superseded", "outdated"} or len(rejected) < 100


def test_version_history_gives_every_earlier_snapshot(spark, small_dir):
    feed = T.read_sale_feed(spark, small_dir)
    history = T.sale_version_history(spark, small_dir, last_day=15).persist()
    for day in (1, 7, 15):
        then = history.where((F.col("batch_no") <= day) & (F.col("replaced_in_batch").isNull() | (F.col("replaced_in_batch") > day)))
        assert rows_of(then.select(*T.SALE_COLUMNS)) == rows_of(T.snapshot_of_feed(feed, upto_day=day))
    assert history.where("version_no > 1").count() > 0


def test_approximate_answers_stay_within_their_bounds(spark, small_dir):
    con = duck_views(small_dir)
    exact = dict(con.execute(
        "SELECT sale_date, count(DISTINCT sale_id) FROM sale_feed GROUP BY sale_date").fetchall())
    for r in R.approx_distinct_sales_per_day(spark, small_dir).collect():
        want = exact[r["sale_date"]]
        assert abs(r["approx_sales"] - want) <= 0.02 * want
    prof = {r["column_name"]: r for r in R.profile_sale_feed(spark, small_dir).collect()}
    for r in R.approx_distinct_profile(spark, small_dir).collect():
        want = prof[r["column_name"]]["n_distinct"]
        assert abs(r["approx_distinct"] - want) <= 0.05 * want
    snap = T.snapshot_of_feed(T.read_sale_feed(spark, small_dir)).where(F.col("amount").isNotNull())
    for r in R.approx_amount_quantiles(spark, small_dir).collect():
        from lakehold.functions.columns import normalized_code

        group = snap.where(normalized_code("currency").eqNullSafe(F.lit(r["currency"])))
        amounts = sorted(x[0] for x in group.select("amount").collect())
        n = len(amounts)
        assert r["n"] == n
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert value in amounts
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_stamp_is_one_value_per_run(spark, small_dir):
    stamped = T.stamp_rows_with_load_time(spark, small_dir)
    assert stamped.select("load_ts", "load_date").distinct().count() == 1
    fixed = T.stamp_rows_with_load_time(spark, small_dir, as_of="2024-06-01 23:30:00+00:00")
    row = fixed.select("load_ts", "load_date").distinct().collect()
    assert len(row) == 1 and str(row[0]["load_date"]) == "2024-06-01"


def test_compaction_job_matches_snapshot(spark, small_dir):
    assert_same(T.compact_keyed_table(spark, small_dir), duck_views(small_dir), T.KEYED_SNAPSHOT_SQL)


def test_catalog_registration_counts_partitions(spark, small_dir):
    got = {r["partition_name"]: r["n_rows"] for r in T.register_keyed_table_in_catalog(spark, small_dir).collect()}
    want = dict(duck_views(small_dir).execute(
        "SELECT 'sale_date=' || coalesce(CAST(sale_date AS VARCHAR), '__HIVE_DEFAULT_PARTITION__'), count(*) "
        f"FROM ({T.KEYED_SNAPSHOT_SQL}) GROUP BY ALL").fetchall())
    assert got == want


def test_a_stopped_load_is_read_repaired_and_reported(spark, small_dir, scratch, monkeypatch):
    feed = T.read_sale_feed(spark, small_dir).where("batch_no <= 6")
    table, days = f"{scratch}/table", T.load_days(feed)

    def stop(*_):
        raise InterruptedError("stands for a run that is killed")

    for day in days:
        with monkeypatch.context() as patch:
            if day in (3, days[-1]):
                patch.setattr(HadoopPaths, "move", stop)
                with pytest.raises(InterruptedError):
                    T.apply_load_day(spark, feed, table, day)
            else:
                T.apply_load_day(spark, feed, table, day)
        assert rows_of(keyed.read_snapshot(spark, table, T.SALES_SPEC)) == rows_of(T.snapshot_of_feed(feed, upto_day=day))
    for _ in range(2):
        T.recover_stopped_loads(spark, table)
        repairs, want = rows_of(T.read_repairs(spark, table)), []
        for day in (3, days[-1]):
            stored = T.snapshot_of_feed(feed, upto_day=day).collect()
            dates = {r["sale_date"] for r in feed.where(f"batch_no = {day} and sale_id is not null").collect()}
            for date in dates:
                rows = [r["batch_no"] == day for r in stored if r["sale_date"] == date]
                want.append((day, date, len(rows), sum(rows)))
        assert sorted(map(str, repairs)) == sorted(map(str, want))
        assert not keyed.stopped_commits(HadoopPaths(spark, table), table)


def test_withdrawn_days_leave_the_table_as_if_never_loaded(spark, small_dir, scratch):
    feed = T.read_sale_feed(spark, small_dir)
    # Three made-up sales of one date that only day 44 brought, so that their partition ends up empty.
    lone = feed.where("sale_id is not null").limit(3).withColumns(
        {"sale_date": F.to_date(F.lit("2019-01-01")), "batch_no": F.lit(44)}
    )
    feed.unionByName(lone).write.parquet(f"{scratch}/feed")
    feed = spark.read.parquet(f"{scratch}/feed")
    table = T.bulk_load(spark, feed, f"{scratch}/table")
    dirs = [d for d in os.listdir(table) if "=" in d]
    before = {d: sorted(os.listdir(f"{table}/{d}")) for d in dirs}
    held = {str(r[0]) for r in keyed.read_snapshot(spark, table, T.SALES_SPEC).where("batch_no between 40 and 46").select("sale_date").collect()}
    changes = T.withdraw_days(spark, feed, table, 40, 46)
    assert changes.where("change = 'removed' and sale_date = '2019-01-01'").count() == lone.select("sale_id").distinct().count()
    want = rows_of(T.snapshot_of_feed(feed.where("batch_no not between 40 and 46")))
    assert rows_of(keyed.read_snapshot(spark, table, T.SALES_SPEC)) == want
    assert not os.path.exists(f"{table}/sale_date=2019-01-01")
    kept = [d for d in dirs if d.removeprefix("sale_date=") not in held and "HIVE" not in d]
    assert kept and all(sorted(os.listdir(f"{table}/{d}")) == before[d] for d in kept)
    assert T.withdraw_days(spark, feed, table, 40, 46).count() == 0
    assert rows_of(keyed.read_snapshot(spark, table, T.SALES_SPEC)) == want


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"on_conflict": "incoming"},
        {"key_scope": "table"},
    ],
)
def test_a_replay_keeps_no_copies_of_partitions_that_it_wrote(spark, small_dir, scratch, changes):
    feed = T.read_sale_feed(spark, small_dir).where("batch_no <= 10")
    spec = T.SALES_SPEC.with_options(**changes)
    table = T.replay_feed(spark, feed, f"{scratch}/table", spec)
    assert not glob.glob(f"{table}/{keyed.BOOKKEEPING}/retired/*/sale_date=*")
    assert rows_of(keyed.read_snapshot(spark, table, spec)) == rows_of(T.snapshot_of_feed(feed, spec))


def test_a_history_stores_each_replaced_row_once(spark, small_dir, scratch):
    feed = T.read_sale_feed(spark, small_dir).where("batch_no <= 15")
    table = T.replay_feed(spark, feed, f"{scratch}/table", keep_versions=True)
    put_aside = keyed.read_put_aside(spark, [f"{table}/{keyed.BOOKKEEPING}/retired"], T.SALES_SPEC)
    assert put_aside.count() == T.read_version_history(spark, table).where("replaced_in_batch is not null").count() > 0


def test_a_run_keeps_no_copies_of_its_stopped_loads(spark, small_dir, scratch, monkeypatch):
    feed = T.read_sale_feed(spark, small_dir).where("batch_no <= 5")
    table = f"{scratch}/table"
    replaced = keyed.ReplacedCopies(spark, table, T.SALES_SPEC)

    def stop(*_):
        raise InterruptedError("stands for a run that is killed")

    for day in T.load_days(feed):
        with monkeypatch.context() as patch:
            if day == 3:
                patch.setattr(HadoopPaths, "move", stop)
                with pytest.raises(InterruptedError):
                    T.apply_load_day(spark, feed, table, day, replaced=replaced)
            else:
                T.apply_load_day(spark, feed, table, day, replaced=replaced)
    assert not glob.glob(f"{table}/{keyed.BOOKKEEPING}/retired/*/sale_date=*")
    assert rows_of(keyed.read_snapshot(spark, table, T.SALES_SPEC)) == rows_of(T.snapshot_of_feed(feed))


def test_large_copies_do_not_wait_in_a_history(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(keyed.ReplacedCopies, "WAITING_BYTES", 1)
    feed = T.read_sale_feed(spark, small_dir).where("batch_no <= 5")
    table = f"{scratch}/table"
    replaced = keyed.ReplacedCopies(spark, table, T.SALES_SPEC, keep_versions=True)
    for day in T.load_days(feed):
        T.apply_load_day(spark, feed, table, day, replaced=replaced)
        copies = glob.glob(f"{table}/{keyed.BOOKKEEPING}/retired/*/sale_date=*")
        assert all("-versions/" in path for path in copies)
    put_aside = keyed.read_put_aside(spark, [f"{table}/{keyed.BOOKKEEPING}/retired"], T.SALES_SPEC)
    assert put_aside.count() == T.read_version_history(spark, table).where("replaced_in_batch is not null").count() > 0


def test_profile_reads_each_column_by_itself(spark, small_dir):
    plan = R.profile_sale_feed(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan
    assert plan.count("FileScan parquet") == len(T.SALE_COLUMNS)
