"""Jobs that keep the keyed sales table current, and the reads built on it.

The sales feed arrives as load days (``batch_no``). The keyed table stores one
row per identity ``(sale_date, sale_id)``, partitioned by ``sale_date``, and
keeps the newest version by ``updated_at``; at equal ``updated_at`` the later
load day wins, then the later ``loaded_at``, then the greater row. Rows without
a ``sale_id`` never enter the table; they are set aside in a quarantine folder
per load day.

Because the winner is a total order, the snapshot after load day D equals the
newest row per identity among all feed rows of days up to D. Jobs that only
need the snapshot (reports, change logs, as-of reads) compute it that way in a
single shuffle instead of replaying every day against storage.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakehold.functions.columns import partition_path, record_key
from lakehold.operators import keyed
from lakehold.operators.catalog import create_database, register_partitioned_table
from lakehold.operators.keyed import KeyedSpec
from lakehold.paths import HadoopPaths
from lakehold.workspace import new_run_dir

# The sales feed's columns, in table order.
SALE_SCHEMA = StructType(
    [
        StructField("sale_id", LongType()),
        StructField("sale_ts", TimestampType()),
        StructField("sale_date", DateType()),
        StructField("updated_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
        StructField("batch_no", IntegerType()),
        StructField("city_id", LongType()),
        StructField("store_code", StringType()),
        StructField("product", StringType()),
        StructField("quantity", IntegerType()),
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("note", StringType()),
        StructField("source_file", StringType()),
    ]
)
SALE_COLUMNS = SALE_SCHEMA.fieldNames()

SALES_SPEC = KeyedSpec(
    key="sale_id",
    partition="sale_date",
    ordering="updated_at",
    schema=SALE_SCHEMA,
    batch="batch_no",
    tiebreak=("loaded_at",),
)


def read_sale_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales feed table, columns in table order."""
    return spark.read.parquet(f"{data_dir}/sale_feed.parquet").select(*SALE_COLUMNS)


def load_days(feed: DataFrame) -> list[int]:
    """The feed's load days in ascending order (one value per day, so a short list)."""
    return [r[0] for r in feed.select("batch_no").distinct().orderBy("batch_no").collect()]


def keyed_rows(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("sale_id").isNotNull())


def write_once(spark: SparkSession, df: DataFrame, target: str, partition_by: str | None = None) -> bool:
    """Write ``df`` as Parquet at ``target`` unless a complete copy is already there.

    Spark writes into a fresh sibling folder which is then moved into place, so
    ``target`` either holds a whole result or nothing.
    """
    fs = HadoopPaths(spark, target)
    if fs.exists(target):
        return False
    attempt = f"{target}.attempt-{uuid.uuid4().hex[:8]}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(attempt)
    fs.rename(attempt, target)
    return True


def quarantine_path(table: str, commit_id: str) -> str:
    """Folder of a commit's rejected rows (for the daily job, one load day's)."""
    return f"{table}/{keyed.BOOKKEEPING}/quarantine/{commit_id}"


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Every rejected row of every commit of the table."""
    root = f"{table}/{keyed.BOOKKEEPING}/quarantine"
    if not HadoopPaths(spark, root).exists(root):
        return spark.createDataFrame([], SALE_SCHEMA)
    return spark.read.schema(SALE_SCHEMA).option("recursiveFileLookup", "true").parquet(root)


def apply_load_day(
    spark: SparkSession,
    feed: DataFrame,
    table: str,
    day: int,
    spec: KeyedSpec = SALES_SPEC,
    replaced: keyed.ReplacedCopies | None = None,
) -> dict:
    """Validate one load day and upsert it into the keyed table at ``table``.

    Rows with a null ``sale_id`` go to the day's quarantine folder. The commit
    id is derived from the day, so running a day again is a no-op, and a run
    that stopped during its write is completed by the next run, which also
    reports it (:func:`read_repairs`). One small aggregate finds both the partitions the day touches and its keyless rows.
    ``replaced`` is for runs of several days, see :func:`upsert_load_days`.
    """
    return upsert_load_days(spark, feed, table, [day], spec, replaced=replaced)


def upsert_load_days(
    spark: SparkSession,
    feed: DataFrame,
    table: str,
    days: list[int],
    spec: KeyedSpec = SALES_SPEC,
    summary: list[Row] | None = None,
    replaced: keyed.ReplacedCopies | None = None,
) -> dict:
    """Upsert a run of consecutive load days as one commit.

    The winner order includes the load day, so one commit of days a..b leaves
    exactly the rows that applying a, a+1, ..., b one at a time would.
    ``summary`` is :func:`load_summary` of these days, if it is known already.
    A run of many commits passes the same ``replaced`` to all of them, so that
    partitions which it writes and replaces again don't pile up.
    """
    first, last = min(days), max(days)
    commit_id = f"load-days-{first:06d}-{last:06d}"
    if keyed.is_committed(spark, table, commit_id):
        return {"commit": commit_id, "partitions": [], "already_applied": True}
    finished = recover_stopped_loads(spark, table, spec)
    if replaced:
        replaced.add_finished(finished)
        replaced.begun.add(commit_id)
    rows = feed.where(F.col("batch_no").between(first, last))
    summary = load_summary(rows, spec) if summary is None else summary
    if any(r["keyless"] for r in summary):
        # One folder per commit; the rows keep their load day in batch_no.
        write_once(spark, rows.where(F.col(spec.key).isNull()), quarantine_path(table, commit_id))
    touched: dict[str, int] = {}
    for r in summary:
        if r["keyed"]:
            touched[r["dir"]] = touched.get(r["dir"], 0) + r["keyed"]
    report = keyed.upsert(spark, keyed_rows(rows), table, spec, commit_id=commit_id, touched=touched)
    if replaced:
        replaced.add(report)
    return report


REPAIR_SCHEMA = "batch_no INT, sale_date DATE, n_rows BIGINT, n_from_batch BIGINT"


def recover_stopped_loads(spark: SparkSession, table: str, spec: KeyedSpec = SALES_SPEC) -> dict[str, list[str]]:
    """Finish load runs that stopped during their write, and store a report of each repaired partition.

    Returns the partitions of each commit that this finished.

    The report is stored first: readers see a stopped run's rows already, and
    a recovery that stops itself is repeated by the next one. Without stopped
    runs, nothing happens.
    """
    fs = HadoopPaths(spark, table)
    for intent in keyed.stopped_commits(fs, table):
        days = re.fullmatch(r"load-days-(\d+)-(\d+)", intent["commit"])
        if not days:
            continue
        first, last = map(int, days.groups())
        touched = keyed.read_snapshot(spark, table, spec).where(partition_path(spec.partition).isin(intent["partitions"]))
        report = touched.groupBy(F.lit(last).alias("batch_no"), F.col(spec.partition).alias("sale_date")).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(spec.batch).between(first, last)).alias("n_from_batch"),
        )
        write_once(spark, report.coalesce(1), f"{table}/{keyed.BOOKKEEPING}/repairs/{intent['commit']}")
    return keyed.finish_stopped_commits(fs, table)


def read_repairs(spark: SparkSession, table: str) -> DataFrame:
    """Every partition that recoveries have repaired: its rows right afterwards, and those that the stopped days brought."""
    root = f"{table}/{keyed.BOOKKEEPING}/repairs"
    names = [name for name in HadoopPaths(spark, root).list_names(root) if ".attempt-" not in name]
    if not names:
        return spark.createDataFrame([], REPAIR_SCHEMA)
    return spark.read.schema(REPAIR_SCHEMA).parquet(*[f"{root}/{name}" for name in names])


def load_summary(feed: DataFrame, spec: KeyedSpec = SALES_SPEC) -> list[Row]:
    """Rows with and without a key for each partition and load day: bounded by the calendar, not by the row count."""
    has_key = F.col(spec.key).isNotNull()
    counts = F.count_if(has_key).alias("keyed"), F.count_if(~has_key).alias("keyless")
    return feed.groupBy(partition_path(spec.partition).alias("dir"), "batch_no").agg(*counts).collect()


def replay_feed(
    spark: SparkSession,
    feed: DataFrame,
    table: str,
    spec: KeyedSpec = SALES_SPEC,
    days_per_commit: int = 1,
    keep_versions: bool = False,
) -> str:
    """Apply every load day of ``feed`` in ascending order, ``days_per_commit`` days per commit.

    One aggregate over the feed finds what all days touch, so each commit costs
    one merge. To build a table from a long history, :func:`bulk_load` is faster.
    Partitions that the run has written and replaced again are deleted; their
    replaced rows stay if the table is to ``keep_versions``.
    """
    replaced = keyed.ReplacedCopies(spark, table, spec, keep_versions)
    by_day: dict[int, list[Row]] = {}
    for row in load_summary(feed, spec):
        by_day.setdefault(row["batch_no"], []).append(row)
    days = sorted(by_day)
    for i in range(0, len(days), days_per_commit):
        run = days[i : i + days_per_commit]
        summary = [row for day in run for row in by_day[day]]
        upsert_load_days(spark, feed, table, run, spec, summary, replaced)
    replaced.free()
    return table


def bulk_load(spark: SparkSession, feed: DataFrame, table: str, spec: KeyedSpec = SALES_SPEC) -> str:
    """Build the keyed table from all load days in one commit.

    Equal, row for row, to applying the days one by one (the merge is
    associative), with one shuffle and one write instead of one per day.
    """
    return replay_feed(spark, feed, table, spec, days_per_commit=1 << 30)


def snapshot_of_feed(feed: DataFrame, spec: KeyedSpec = SALES_SPEC, upto_day: int | None = None) -> DataFrame:
    """The keyed table's rows after ``upto_day`` (all days when None), computed in one shuffle."""
    rows = keyed_rows(feed)
    if upto_day is not None:
        rows = rows.where(F.col("batch_no") <= upto_day)
    return keyed.latest(rows, spec)


# --- DuckDB statements of the results (tables registered as views by name) ---

_ROW = ", ".join(SALE_COLUMNS)
_ROW_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in SALE_COLUMNS)

KEYED_SNAPSHOT_SQL = f"""
SELECT {_ROW} FROM sale_feed WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_date, sale_id
    ORDER BY updated_at DESC NULLS LAST, batch_no DESC NULLS LAST, loaded_at DESC NULLS LAST, {_ROW_DESC}) = 1
"""

INCOMING_WINS_SNAPSHOT_SQL = f"""
SELECT {_ROW} FROM sale_feed WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_date, sale_id
    ORDER BY batch_no DESC NULLS LAST, updated_at DESC NULLS LAST, loaded_at DESC NULLS LAST, {_ROW_DESC}) = 1
"""

TABLE_SCOPE_SNAPSHOT_SQL = f"""
SELECT {_ROW} FROM sale_feed WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_id
    ORDER BY updated_at DESC NULLS LAST, batch_no DESC NULLS LAST, loaded_at DESC NULLS LAST, {_ROW_DESC}) = 1
"""

SNAPSHOT_AS_OF_MIDDLE_DAY_SQL = f"""
SELECT {_ROW} FROM sale_feed
WHERE sale_id IS NOT NULL
  AND batch_no <= (SELECT (min(batch_no) + max(batch_no)) // 2 FROM sale_feed)
QUALIFY row_number() OVER (PARTITION BY sale_date, sale_id
    ORDER BY updated_at DESC NULLS LAST, batch_no DESC NULLS LAST, loaded_at DESC NULLS LAST, {_ROW_DESC}) = 1
"""

KEYED_ROWS_SQL = f"SELECT {_ROW} FROM sale_feed WHERE sale_id IS NOT NULL"

LATEST_PER_DAY_SQL = f"""
SELECT {_ROW} FROM sale_feed WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_no, sale_date, sale_id
    ORDER BY updated_at DESC NULLS LAST, loaded_at DESC NULLS LAST, {_ROW_DESC}) = 1
"""

RECORD_KEY_SQL = """
SELECT sale_id, sale_date, CAST(sale_id AS VARCHAR) AS record_key,
       'sale_date=' || coalesce(CAST(sale_date AS VARCHAR), '__HIVE_DEFAULT_PARTITION__') AS partition_path
FROM sale_feed WHERE sale_id IS NOT NULL
"""

PARTITION_LAYOUT_SQL = """
SELECT 'sale_date=' || coalesce(CAST(sale_date AS VARCHAR), '__HIVE_DEFAULT_PARTITION__') AS partition_dir,
       count(*) AS n_rows
FROM sale_feed GROUP BY ALL
"""

SNAPSHOT_DATE_RANGE_SQL = f"""
WITH span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sale_feed),
snap AS ({KEYED_SNAPSHOT_SQL})
SELECT snap.* FROM snap, span
WHERE sale_date BETWEEN lo + CAST((hi - lo) // 3 AS INTEGER) AND hi - CAST((hi - lo) // 3 AS INTEGER)
"""


WITHDRAWN_SALES_SQL = f"""
WITH before AS ({KEYED_SNAPSHOT_SQL}),
after AS ({KEYED_SNAPSHOT_SQL.replace("WHERE", "WHERE batch_no NOT BETWEEN 40 AND 46 AND", 1)})
SELECT before.sale_date, before.sale_id, CASE WHEN after.sale_id IS NULL THEN 'removed' ELSE 'restored' END AS change,
       before.amount AS old_amount, after.amount AS new_amount, after.batch_no AS new_batch_no
FROM before LEFT JOIN after ON before.sale_id = after.sale_id AND before.sale_date IS NOT DISTINCT FROM after.sale_date
WHERE before.batch_no BETWEEN 40 AND 46
"""

SNAPSHOT_PARTITION_COUNTS_SQL = f"""
SELECT 'sale_date=' || coalesce(CAST(sale_date AS VARCHAR), '__HIVE_DEFAULT_PARTITION__') AS partition_name,
       count(*) AS n_rows
FROM ({KEYED_SNAPSHOT_SQL}) GROUP BY ALL
"""


# --- registered jobs -------------------------------------------------------


def keyed_upsert_sales(spark: SparkSession, data_dir: str, days_per_commit: int = 1) -> DataFrame:
    """Upsert the feed's load days in ascending order into a new keyed table; read it back by path."""
    table = f"{new_run_dir(spark, 'keyed-sales')}/table"
    replay_feed(spark, read_sale_feed(spark, data_dir), table, days_per_commit=days_per_commit)
    return keyed.read_snapshot(spark, table, SALES_SPEC)


def daily_batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily entry point for every load day in order, running the last day twice.

    The second run of the last day must change nothing; the result is the
    snapshot after the last day.
    """
    table = f"{new_run_dir(spark, 'daily-sales')}/table"
    feed = read_sale_feed(spark, data_dir)
    days, replaced = load_days(feed), keyed.ReplacedCopies(spark, table, SALES_SPEC)
    for day in days:
        apply_load_day(spark, feed, table, day, replaced=replaced)
    if days:
        again = apply_load_day(spark, feed, table, days[-1])
        if not again["already_applied"]:
            raise AssertionError("rerunning a load day rewrote the table")
    return keyed.read_snapshot(spark, table, SALES_SPEC)


def upsert_incoming_wins(spark: SparkSession, data_dir: str, days_per_commit: int = 1) -> DataFrame:
    """Upsert in load-day order where a later load day always replaces the stored row."""
    spec = SALES_SPEC.with_options(on_conflict="incoming")
    table = f"{new_run_dir(spark, 'incoming-wins')}/table"
    replay_feed(spark, read_sale_feed(spark, data_dir), table, spec, days_per_commit)
    return keyed.read_snapshot(spark, table, spec)


def upsert_table_scope(spark: SparkSession, data_dir: str, days_per_commit: int = 1) -> DataFrame:
    """Upsert in load-day order with ``sale_id`` unique across the table.

    A correction that moves a sale to another date removes it from its old
    partition, and a partition left empty disappears.
    """
    spec = SALES_SPEC.with_options(key_scope="table")
    table = f"{new_run_dir(spark, 'table-scope')}/table"
    replay_feed(spark, read_sale_feed(spark, data_dir), table, spec, days_per_commit)
    return keyed.read_snapshot(spark, table, spec)


def day_runs(days: list[int], days_per_commit: int) -> list[tuple[int, int]]:
    """Consecutive runs of load days, at most ``days_per_commit`` per run."""
    return [(days[i], days[min(i + days_per_commit, len(days)) - 1]) for i in range(0, len(days), days_per_commit)]


def initial_load_keeps_all(spark: SparkSession, data_dir: str, days_per_commit: int = 1) -> DataFrame:
    """Insert every keyed row day by day without looking up keys; duplicates remain."""
    table = f"{new_run_dir(spark, 'initial-load')}/table"
    feed = read_sale_feed(spark, data_dir)
    for first, last in day_runs(load_days(feed), days_per_commit):
        rows = keyed_rows(feed.where(F.col("batch_no").between(first, last)))
        keyed.insert(spark, rows, table, SALES_SPEC, commit_id=f"load-days-{first:06d}-{last:06d}")
    return keyed.read_snapshot(spark, table, SALES_SPEC)


def merge_on_read_snapshot(spark: SparkSession, data_dir: str, days_per_commit: int = 1) -> DataFrame:
    """Append the days' rows, each tagged with its load day, and merge only when reading.

    Stored rows are never rewritten; appending one day or a run of days per
    commit gives the same stored rows.
    """
    table = f"{new_run_dir(spark, 'merge-on-read')}/table"
    feed = read_sale_feed(spark, data_dir)
    for first, last in day_runs(load_days(feed), days_per_commit):
        rows = keyed_rows(feed.where(F.col("batch_no").between(first, last)))
        keyed.insert(
            spark, rows, table, SALES_SPEC, commit_id=f"load-days-{first:06d}-{last:06d}",
            extra={"_batch": F.col("batch_no").cast("long")},
        )
    return keyed.merge_on_read(spark, table, SALES_SPEC, tag="_batch")


def snapshot_as_of(spark: SparkSession, data_dir: str, day: int) -> DataFrame:
    """The keyed table as it stood after load day ``day``."""
    return snapshot_of_feed(read_sale_feed(spark, data_dir), SALES_SPEC, upto_day=day)


def snapshot_as_of_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table after the middle load day of the feed."""
    feed = read_sale_feed(spark, data_dir)
    lo, hi = feed.agg(F.min("batch_no"), F.max("batch_no")).first()
    return snapshot_of_feed(feed, SALES_SPEC, upto_day=(lo + hi) // 2)


def change_log(feed: DataFrame, spec: KeyedSpec = SALES_SPEC) -> DataFrame:
    """Per load day, the identities the day inserted or changed, with old and new rows.

    The best row of each (identity, day) is compared with the best row of all
    earlier days for that identity (a running maximum over a window per
    identity), which is exactly the stored row before the day was applied.
    An identity holds one sale's versions, so no window partition is large.
    """
    # Hash-partition once by identity: both the per-day aggregate and the window
    # over the identity's days then run without another shuffle.
    rows = keyed_rows(feed).repartition(*spec.identity)
    ranked = keyed._winner_struct(spec, spec.batch)
    per_day = rows.groupBy(*spec.identity, spec.batch).agg(F.max(ranked).alias("best"))
    earlier = Window.partitionBy(*spec.identity).orderBy(spec.batch).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_prev = per_day.withColumn("prev", F.max("best").over(earlier))
    payload = [c for c in spec.columns]
    same = F.struct(*[F.col(f"best.{c}") for c in payload]).eqNullSafe(
        F.struct(*[F.col(f"prev.{c}") for c in payload])
    )
    change = (
        F.when(F.col("prev").isNull(), F.lit("insert"))
        .when((F.col("best") > F.col("prev")) & ~same, F.lit("update"))
    )
    return with_prev.withColumn("change", change).where(F.col("change").isNotNull())


def batch_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identities each load day inserted into or changed in the keyed table."""
    log = change_log(read_sale_feed(spark, data_dir))
    return log.select(
        F.col("batch_no"),
        F.col("sale_date"),
        F.col("sale_id"),
        F.col("change"),
        F.col("prev.amount").alias("old_amount"),
        F.col("best.amount").alias("new_amount"),
    )


def upsert_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows received, quarantined, inserted, updated and ignored."""
    feed = read_sale_feed(spark, data_dir)
    received = feed.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("sale_id").isNull()).alias("n_quarantined"),
    )
    changes = change_log(feed).groupBy("batch_no").agg(
        F.count_if(F.col("change") == "insert").alias("n_inserted"),
        F.count_if(F.col("change") == "update").alias("n_updated"),
    )
    out = received.join(changes, "batch_no", "left").fillna(0, ["n_inserted", "n_updated"])
    return out.select(
        "batch_no",
        "n_rows",
        "n_quarantined",
        "n_inserted",
        "n_updated",
        (F.col("n_rows") - F.col("n_quarantined") - F.col("n_inserted") - F.col("n_updated")).alias("n_ignored"),
    )


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day, the rows that the daily job did not store, by the rule that rejected them.

    ``missing_key``: no sale id; ``repeat``: a further copy of a row of the same
    day; ``superseded``: another row of the day won the identity; ``outdated``:
    the table held a newer version. Copies are counted first, so the windows see
    each distinct version once. Rows without an id are also set aside in a
    quarantine folder for each load day.
    """
    spec, feed = SALES_SPEC, read_sale_feed(spark, data_dir)
    has_key = F.col(spec.key).isNotNull()
    quarantine = f"{new_run_dir(spark, 'rejected-sales')}/quarantine"
    feed.where(~has_key).withColumn("load_day", F.col(spec.batch)).write.partitionBy("load_day").parquet(quarantine)
    rows = feed.groupBy(*SALE_COLUMNS).agg(F.count("*").alias("copies"))
    versions = rows.where(has_key).withColumn("version", keyed._winner_struct(spec, spec.batch))
    of_day = Window.partitionBy(*spec.identity, spec.batch).orderBy(F.desc("version"))
    before = Window.partitionBy(*spec.identity).orderBy(spec.batch).rangeBetween(Window.unboundedPreceding, -1)
    judged = versions.withColumn("place", F.row_number().over(of_day)).withColumn("held", F.max("version").over(before))
    lost = F.when(F.col("place") > 1, "superseded").when(F.col("version") < F.col("held"), "outdated")
    rejected = (
        rows.where(~has_key).select(spec.batch, F.lit("missing_key").alias("reason"), "copies", "source_file")
        .union(versions.where("copies > 1").select(spec.batch, F.lit("repeat"), F.col("copies") - 1, "source_file"))
        .union(judged.select(spec.batch, lost, F.lit(1), "source_file").where(lost.isNotNull()))
    )
    return rejected.groupBy(spec.batch, "reason").agg(
        F.sum("copies").alias("n_rows"), F.count_distinct("source_file").alias("n_files")
    )


def read_version_history(spark: SparkSession, table: str, spec: KeyedSpec = SALES_SPEC) -> DataFrame:
    """Every version that a keyed table has stored, with the batch that replaced it.

    Read from what commits have put aside, whole partitions or only the rows
    replaced, and the current partitions. In whole ones, a version is found as
    often as its partition was replaced; it is kept once.
    """
    current = keyed.read_snapshot(spark, table, spec)
    retired = f"{table}/{keyed.BOOKKEEPING}/retired"
    rows = current
    if any(HadoopPaths(spark, table).list_names(f"{retired}/{name}") for name in HadoopPaths(spark, table).list_names(retired)):
        rows = keyed.read_put_aside(spark, [retired], spec).union(current)
    of_identity = Window.partitionBy(*spec.identity).orderBy(spec.batch)
    return rows.distinct().select(
        *spec.columns,
        F.row_number().over(of_identity).alias("version_no"),
        F.lead(spec.batch).over(of_identity).alias("replaced_in_batch"),
    )


def sale_version_history(spark: SparkSession, data_dir: str, last_day: int | None = None) -> DataFrame:
    """Apply the load days one by one, up to ``last_day``, and read every version the table has held."""
    feed = read_sale_feed(spark, data_dir)
    if last_day is not None:
        feed = feed.where(F.col("batch_no") <= last_day)
    table = f"{new_run_dir(spark, 'history')}/table"
    return read_version_history(spark, replay_feed(spark, feed, table, keep_versions=True))


def withdraw_days(
    spark: SparkSession, feed: DataFrame, table: str, first: int, last: int, spec: KeyedSpec = SALES_SPEC
) -> DataFrame:
    """Take load days ``first`` to ``last`` back out of the table, as if they had never been loaded.

    Where a withdrawn row is stored, the newest version of its sale among the
    feed's other days takes its place, whether that was displaced or had lost
    when it came; without one, the sale is removed. Only partitions with such
    rows are rewritten. Returns what has changed, stored before the table is
    touched. Once withdrawn, the days leave nothing to withdraw again. They
    stay recorded as loaded, so corrected rows must come in a new load day.
    """
    recover_stopped_loads(spark, table, spec)
    day, report = F.col(spec.batch), f"{table}/{keyed.BOOKKEEPING}/withdrawn/{first}-{last}-{uuid.uuid4().hex[:8]}"
    stored = keyed.read_snapshot(spark, table, spec)
    gone = stored.where(day.between(first, last)).select(*spec.identity, F.struct(*spec.columns).alias("old"))
    others = keyed.latest(keyed_rows(feed.where(~day.between(first, last))), spec)
    # Null partition values are equal here, so they are compared by their directory.
    where = partition_path(spec.partition).alias("_dir")
    others = others.select(where, F.col(spec.key).alias("_key"), F.struct(*spec.columns).alias("new"))
    same = (F.col("_dir") == F.col("_of")) & (F.col("_key") == F.col(spec.key))
    gone.withColumn("_of", partition_path(spec.partition)).join(others, same, "left").select("_of", "old", "new").write.parquet(report)
    changes = spark.read.parquet(report)
    dirs = [r[0] for r in changes.select("_of").distinct().collect()]  # one for each day of sales
    if dirs:
        kept = keyed.read_partitions(spark, table, spec, dirs).where(~day.between(first, last))
        keyed.replace_partitions(spark, kept.unionByName(changes.where("new is not null").select("new.*")), table, spec, dirs)
    return changes.select(
        f"old.{spec.partition}", f"old.{spec.key}",
        F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("change"),
        F.col("old.amount").alias("old_amount"), F.col("new.amount").alias("new_amount"),
        F.col(f"new.{spec.batch}").alias("new_batch_no"),
    )


def withdraw_load_days(spark: SparkSession, data_dir: str, first: int = 40, last: int = 46) -> DataFrame:
    """Load all days, take a faulty week back out, and return every sale that this changed."""
    feed = read_sale_feed(spark, data_dir)
    table = bulk_load(spark, feed, f"{new_run_dir(spark, 'withdraw')}/table")
    return withdraw_days(spark, feed, table, first, last)


def latest_row_per_key_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each load day, the newest row per identity, as an upsert keeps before merging."""
    rows = keyed_rows(read_sale_feed(spark, data_dir))
    per_day = SALES_SPEC.with_options(key_scope="partition")
    winner = F.max(keyed._winner_struct(per_day, "batch_no")).alias("_winner")
    best = rows.groupBy("batch_no", "sale_date", "sale_id").agg(winner)
    return best.select(*[F.col(f"_winner.{c}").alias(c) for c in SALE_COLUMNS])


def derive_record_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed row's record key and Hive-style partition path."""
    rows = keyed_rows(read_sale_feed(spark, data_dir))
    return rows.select(
        "sale_id",
        "sale_date",
        record_key("sale_id", "sale_id").alias("record_key"),
        partition_path("sale_date").alias("partition_path"),
    )


def partition_layout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole feed partitioned by sale date and count the rows stored per directory."""
    target = f"{new_run_dir(spark, 'partition-layout')}/sale_feed"
    feed = read_sale_feed(spark, data_dir)
    # Rebalanced on the partition column: a few files per directory, large dates split.
    feed.hint("rebalance", "sale_date").write.partitionBy("sale_date").parquet(target)
    stored = spark.read.schema(SALE_SCHEMA).option("basePath", target).parquet(target)
    directory = F.regexp_extract(F.input_file_name(), r"/(sale_date=[^/]+)/[^/]+$", 1)
    return stored.groupBy(directory.alias("partition_dir")).agg(F.count(F.lit(1)).alias("n_rows"))


def compact_keyed_table(spark: SparkSession, data_dir: str, target_file_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Build the keyed table, compact every partition into files near the target size, read it back."""
    table = f"{new_run_dir(spark, 'compact')}/table"
    replay_feed(spark, read_sale_feed(spark, data_dir), table, days_per_commit=30)
    report = keyed.compact(spark, table, SALES_SPEC, target_file_bytes)
    grew = [d for d, n in report["files_after"].items() if n > report["files_before"].get(d, 0)]
    if grew:
        raise AssertionError(f"compaction added files in {grew[:3]}")
    return keyed.read_snapshot(spark, table, SALES_SPEC)


def read_snapshot_range(spark: SparkSession, table: str, first, last) -> DataFrame:
    """Snapshot rows with ``first <= sale_date <= last``; only those partitions are read."""
    snap = keyed.read_snapshot(spark, table, SALES_SPEC)
    return snap.where(F.col("sale_date").between(F.lit(first), F.lit(last)))


def read_snapshot_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed table and read the middle third of its sale-date span."""
    feed = read_sale_feed(spark, data_dir)
    table = bulk_load(spark, feed, f"{new_run_dir(spark, 'date-range')}/table")
    lo, hi = feed.agg(F.min("sale_date"), F.max("sale_date")).first()
    third = dt.timedelta(days=(hi - lo).days // 3)
    return read_snapshot_range(spark, table, lo + third, hi - third)


def register_keyed_table(
    spark: SparkSession, table_path: str, database: str = "sales_db", name: str = "sales_keyed", replace: bool = False
) -> str:
    """Register a keyed table stored by path as a catalog table with its partitions.

    A name that another table has already is an error, unless it is to ``replace`` that entry; the
    other table's files stay.
    """
    recover_stopped_loads(spark, table_path)
    create_database(spark, database)
    qualified = f"{database}.{name}"
    register_partitioned_table(spark, qualified, table_path, SALE_SCHEMA, "sale_date", replace)
    return qualified


def own_name(table_path: str) -> str:
    """A catalog name for the table of one run, from the name of the run's folder."""
    return f"sales_{table_path.rstrip('/').split('/')[-2].replace('-', '_')}"


def register_keyed_table_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the keyed sales table and count its rows per stored partition in SQL.

    The table is registered after the first half of the load days and again
    after the rest, so the second registration must show the new partitions.
    """
    feed = read_sale_feed(spark, data_dir)
    table = f"{new_run_dir(spark, 'catalog-keyed')}/table"
    days = load_days(feed)
    middle = days[len(days) // 2]
    bulk_load(spark, feed.where(F.col("batch_no") < middle), table)
    register_keyed_table(spark, table, replace=True)
    bulk_load(spark, feed.where(F.col("batch_no") >= middle), table)
    name = register_keyed_table(spark, table, replace=True)
    return spark.sql(
        f"""
        SELECT concat('sale_date=', coalesce(CAST(sale_date AS STRING), '__HIVE_DEFAULT_PARTITION__'))
                 AS partition_name,
               count(*) AS n_rows
        FROM {name}
        GROUP BY sale_date
        """
    )


def stamp_rows_with_load_time(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every feed row with the run's load timestamp and its UTC date."""
    from lakehold.operators.frames import stamp_load_time

    return stamp_load_time(read_sale_feed(spark, data_dir), as_of)
