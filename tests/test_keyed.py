"""Keyed tables: conflict rules, restarts, partition layout and agreement between write paths."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from lakehold.operators import keyed
from lakehold.paths import HadoopPaths

SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("date", DateType()),
        StructField("timestamp", TimestampType()),
        StructField("payload", StringType()),
    ]
)
SPEC = keyed.KeyedSpec(key="id", partition="date", ordering="timestamp", schema=SCHEMA)


def _ts(hour):
    return dt.datetime(2024, 5, 22, hour, 0)


def _d(day):
    return dt.date(2024, 5, day)


BATCH_1 = [
    (1, _d(21), _ts(10), "a"),
    (2, _d(21), _ts(10), "b"),
    (3, _d(21), _ts(10), "c"),
    (4, _d(20), _ts(10), "d"),
    (6, _d(19), _ts(10), "f"),
]
BATCH_2 = [
    (1, _d(21), _ts(11), "a1"),
    (1, _d(21), _ts(12), "a2"),
    (2, _d(21), _ts(9), "b-late"),
    (3, _d(21), _ts(10), "c-tie"),
    (4, _d(22), _ts(11), "d-moved"),
    (5, _d(22), _ts(11), "e"),
]

EXPECTED = {
    ("partition", "newest"): ["a2", "b", "c-tie", "d", "d-moved", "e", "f"],
    ("partition", "incoming"): ["a2", "b-late", "c-tie", "d", "d-moved", "e", "f"],
    ("table", "newest"): ["a2", "b", "c-tie", "d-moved", "e", "f"],
    ("table", "incoming"): ["a2", "b-late", "c-tie", "d-moved", "e", "f"],
}


def _payloads(df):
    return sorted(r["payload"] for r in df.collect())


@pytest.mark.parametrize("scope,conflict", sorted(EXPECTED))
def test_conflict_rules_read_back_from_disk(spark, scratch, scope, conflict):
    spec = SPEC.with_options(key_scope=scope, on_conflict=conflict)
    path = os.path.join(scratch, "t")
    keyed.upsert(spark, spark.createDataFrame(BATCH_1, SCHEMA), path, spec, commit_id="b1")
    keyed.upsert(spark, spark.createDataFrame(BATCH_2, SCHEMA), path, spec, commit_id="b2")
    spark.catalog.clearCache()
    assert _payloads(keyed.read_snapshot(spark, path, spec)) == EXPECTED[(scope, conflict)]


def test_untouched_partition_keeps_its_files(spark, scratch):
    path = os.path.join(scratch, "t")
    keyed.upsert(spark, spark.createDataFrame(BATCH_1, SCHEMA), path, SPEC, commit_id="b1")
    folder = os.path.join(path, "date=2024-05-19")
    before = {n: os.stat(os.path.join(folder, n)).st_mtime_ns for n in os.listdir(folder)}
    keyed.upsert(spark, spark.createDataFrame(BATCH_2, SCHEMA), path, SPEC, commit_id="b2")
    after = {n: os.stat(os.path.join(folder, n)).st_mtime_ns for n in os.listdir(folder)}
    assert before == after


def test_table_scope_drops_emptied_partition(spark, scratch):
    spec = SPEC.with_options(key_scope="table")
    path = os.path.join(scratch, "t")
    keyed.upsert(spark, spark.createDataFrame(BATCH_1, SCHEMA), path, spec, commit_id="b1")
    keyed.upsert(spark, spark.createDataFrame(BATCH_2, SCHEMA), path, spec, commit_id="b2")
    assert not os.path.exists(os.path.join(path, "date=2024-05-20"))
    assert os.path.isdir(os.path.join(path, "date=2024-05-22"))


def test_repeated_commit_is_a_no_op(spark, scratch):
    path = os.path.join(scratch, "t")
    keyed.upsert(spark, spark.createDataFrame(BATCH_1, SCHEMA), path, SPEC, commit_id="b1")
    again = keyed.upsert(spark, spark.createDataFrame(BATCH_2, SCHEMA), path, SPEC, commit_id="b1")
    assert again["already_applied"]
    assert _payloads(keyed.read_snapshot(spark, path, SPEC)) == ["a", "b", "c", "d", "f"]


class Stop(Exception):
    """Stands for a run that is killed."""


def _stopping(monkeypatch, after):
    """Let ``after`` file-system changes happen, then fail every further one."""
    left = [after]
    for name in ("move", "rename", "mkdirs", "write_text"):
        real = getattr(HadoopPaths, name)

        def change(self, *args, real=real):
            if left[0] <= 0:
                raise Stop
            left[0] -= 1
            return real(self, *args)

        monkeypatch.setattr(HadoopPaths, name, change)


def _stopped_at_each_change(monkeypatch, scratch, prepare, stopped, resume, check, states):
    """Stop ``stopped`` after 0, 1, 2, ... file-system changes, each time on a new table, until it gets through.

    Whenever it stops, the table must read as one of ``states``: without the stopped run or with all of it.
    """
    for after in range(100):
        path = os.path.join(scratch, f"t{after}")
        prepare(path)
        with monkeypatch.context() as patch:
            _stopping(patch, after)
            try:
                stopped(path)
                through = True
            except Stop:
                through = False
        assert _payloads(keyed.read_snapshot(SparkSession.active(), path, SPEC)) in states
        resume(path)
        check(path)
        if through:
            return after
    raise AssertionError("it never got through")


@pytest.mark.parametrize("next_batch_first", [False, True])
def test_an_upsert_stopped_anywhere_loses_nothing(spark, scratch, monkeypatch, next_batch_first):
    spec = SPEC.with_options(key_scope="table")
    batches = [spark.createDataFrame(rows, SCHEMA).coalesce(1) for rows in (BATCH_1, BATCH_2, [(7, _d(23), _ts(9), "g"), (6, _d(21), _ts(12), "f-moved")])]

    def apply(path, *numbers):
        for number in numbers:
            keyed.upsert(spark, batches[number], path, spec, commit_id=f"b{number}")

    def check(path):
        rows = keyed.read_snapshot(spark, path, spec).collect()
        assert sorted(r["payload"] for r in rows) == ["a2", "b", "c-tie", "d-moved", "e", "f-moved", "g"]
        assert not os.path.exists(os.path.join(path, "date=2024-05-19"))

    order = (2, 1) if next_batch_first else (1, 2)
    changes = _stopped_at_each_change(
        monkeypatch, scratch, lambda path: apply(path, 0), lambda path: apply(path, 1), lambda path: apply(path, *order), check,
        states=[["a", "b", "c", "d", "f"], EXPECTED[("table", "newest")]],
    )
    assert changes >= 6  # new, existing and emptied partitions each take moves


def test_inserts_and_compactions_stopped_anywhere_lose_nothing(spark, scratch, monkeypatch):
    first, second = (spark.createDataFrame(rows, SCHEMA).coalesce(1) for rows in (BATCH_1, BATCH_2))

    def check(path):
        assert keyed.read_snapshot(spark, path, SPEC).count() == len(BATCH_1 + BATCH_2)

    def insert(path):
        keyed.insert(spark, second, path, SPEC, commit_id="b2")

    def prepare(path):
        keyed.insert(spark, first, path, SPEC, commit_id="b1")

    def both(path):
        prepare(path)
        insert(path)

    def compact(path):
        keyed.compact(spark, path, SPEC)

    one, two = (sorted(row[3] for row in rows) for rows in (BATCH_1, BATCH_1 + BATCH_2))
    _stopped_at_each_change(monkeypatch, os.path.join(scratch, "insert"), prepare, insert, insert, check, [one, two])
    _stopped_at_each_change(monkeypatch, os.path.join(scratch, "compact"), both, compact, compact, check, [two])


def test_null_key_fails_and_leaves_table_unchanged(spark, scratch):
    path = os.path.join(scratch, "t")
    keyed.upsert(spark, spark.createDataFrame(BATCH_1, SCHEMA), path, SPEC, commit_id="b1")
    bad = spark.createDataFrame([(None, _d(21), _ts(13), "x")], SCHEMA)
    with pytest.raises(Exception):
        keyed.upsert(spark, bad, path, SPEC, commit_id="bad")
    assert _payloads(keyed.read_snapshot(spark, path, SPEC)) == ["a", "b", "c", "d", "f"]


def test_schema_mismatch_is_an_error(spark, scratch):
    other = spark.createDataFrame([(1, "x")], "id long, payload string")
    with pytest.raises(ValueError):
        keyed.upsert(spark, other, os.path.join(scratch, "t"), SPEC)


def test_initial_load_keeps_duplicates_and_merge_on_read_equals_upsert(spark, scratch):
    both = BATCH_1 + BATCH_2
    ins = os.path.join(scratch, "insert")
    keyed.insert(spark, spark.createDataFrame(BATCH_1, SCHEMA), ins, SPEC, "b1", extra={"_batch": F.lit(1).cast("long")})
    keyed.insert(spark, spark.createDataFrame(BATCH_2, SCHEMA), ins, SPEC, "b2", extra={"_batch": F.lit(2).cast("long")})
    assert keyed.read_snapshot(spark, ins, SPEC).count() == len(both)
    merged = keyed.merge_on_read(spark, ins, SPEC, tag="_batch")
    assert _payloads(merged) == EXPECTED[("partition", "newest")]


def test_latest_does_not_depend_on_partitioning(spark):
    rows = spark.createDataFrame(BATCH_1 + BATCH_2, SCHEMA).withColumn("b", F.lit(1))
    one = keyed.latest(rows.coalesce(1), SPEC, "b")
    many = keyed.latest(rows.repartition(7, "payload"), SPEC, "b")
    assert sorted(one.collect()) == sorted(many.collect())


def test_equal_rows_collapse_and_nulls_rank_lowest(spark):
    rows = [
        (9, _d(21), None, "none"),
        (9, _d(21), _ts(8), "x"),
        (9, _d(21), _ts(8), "x"),
        (9, _d(21), _ts(8), None),
    ]
    out = keyed.latest(spark.createDataFrame(rows, SCHEMA).withColumn("b", F.lit(1)), SPEC, "b").collect()
    assert [r["payload"] for r in out] == ["x"]


def test_compaction_keeps_rows_and_reduces_files(spark, scratch):
    path = os.path.join(scratch, "t")
    many = spark.createDataFrame([(i, _d(20 + i % 2), _ts(10), f"p{i}") for i in range(200)], SCHEMA)
    keyed.upsert(spark, many.repartition(16), path, SPEC, commit_id="b1")
    before = sorted(keyed.read_snapshot(spark, path, SPEC).collect())
    report = keyed.compact(spark, path, SPEC, target_file_bytes=1 << 30)
    assert all(n == 1 for n in report["files_after"].values())
    assert sorted(keyed.read_snapshot(spark, path, SPEC).collect()) == before


def test_upsert_reads_only_the_partitions_it_touches(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "t")
    keyed.upsert(spark, spark.createDataFrame(BATCH_1, SCHEMA), path, SPEC, commit_id="b1")
    read = []
    real_read = keyed.read_partitions

    def recording(spark_, path_, spec_, dirs):
        read.extend(dirs)
        return real_read(spark_, path_, spec_, dirs)

    monkeypatch.setattr(keyed, "read_partitions", recording)
    only_21 = [(1, _d(21), _ts(12), "a2")]
    keyed.upsert(spark, spark.createDataFrame(only_21, SCHEMA), path, SPEC, commit_id="b2")
    assert read == ["date=2024-05-21"]


def test_a_large_partition_is_split_over_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "TARGET_FILE_BYTES", 4096)
    path = os.path.join(scratch, "t")
    hot = [(i, _d(21), _ts(10), "x" * 40) for i in range(2000)]
    cold = [(i, _d(20), _ts(10), "y") for i in range(3)]
    # Adaptive execution would merge this small shuffle into one task; at scale it merges only up to
    # the advisory partition size. Turned off here to see how the rows are spread.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed.upsert(spark, spark.createDataFrame(hot + cold, SCHEMA), path, SPEC, commit_id="b1")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hot_files = [n for n in os.listdir(os.path.join(path, "date=2024-05-21")) if n.endswith(".parquet")]
    cold_files = [n for n in os.listdir(os.path.join(path, "date=2024-05-20")) if n.endswith(".parquet")]
    assert len(hot_files) > 1 and len(cold_files) == 1
    assert keyed.read_snapshot(spark, path, SPEC).count() == 2003


def test_an_upsert_leaves_no_shuffle_files(spark, scratch):
    def shuffled():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {path for path in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in path}

    earlier = shuffled()
    for batch in (BATCH_1, BATCH_2):
        keyed.upsert(spark, spark.createDataFrame(batch, SCHEMA), f"{scratch}/table", SPEC.with_options(key_scope="table"))
    until = time.monotonic() + 10  # files are deleted in the background
    while shuffled() - earlier and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - earlier
