"""Keyed, partitioned tables on plain Parquet: upsert, insert, merge-on-read and snapshots.

A keyed table is a directory of Hive-style partitions (``sale_date=2024-03-01``)
plus a bookkeeping folder ``_lakehold`` that Spark's file listing ignores. A
:class:`KeyedSpec` names the record key, the partition column and the ordering
column that decides which version of a row is newest.

Which row wins is one total order, so merging is associative: applying batches
one at a time, or several at once, or merging only at read time all give the
same rows. Within that order the ordering column comes first, then the batch
(a later batch wins a tie), then the caller's tie-break columns, then the whole
row compared column by column with nulls lowest, so the result never depends on
how the input happens to be split.

Upsert is copy-on-write by partition. It reads only the partitions a batch
touches, merges them with the batch in one shuffle on the identity, writes the
merged partitions to a staging folder and then swaps whole partition
directories in. What is to be moved is written to an intent file first, and
moving that file to the commits is what completes a commit. So an intent file
that is still there belongs to a run that stopped. Its staged data is complete,
so readers take it as if it had been moved, and every upsert, insert and
compaction finishes such runs before it does anything else. A table takes one
writer at a time. A commit id that is already recorded makes the run a no-op. Replaced partition directories are
moved to ``_lakehold/retired/<commit>`` rather than deleted; a run of many commits can free those that it
wrote itself (:class:`ReplacedCopies`).
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakehold.functions.columns import partition_path
from lakehold.paths import HadoopPaths
from lakehold.workspace import freed_shuffles

BOOKKEEPING = "_lakehold"
_INCOMING = "_lakehold_incoming"
_SALT = "_lakehold_file"

# Files are sized from stored bytes plus incoming rows at this many bytes per row.
TARGET_FILE_BYTES = 128 * 1024 * 1024
ESTIMATED_ROW_BYTES = 200


@dataclass(frozen=True)
class KeyedSpec:
    """How a keyed table identifies, partitions and orders its rows.

    ``key_scope`` is ``"partition"`` (identity is partition value plus key) or
    ``"table"`` (the key alone; a row whose partition changes leaves its old
    partition). ``on_conflict`` is ``"newest"`` (greater ordering value wins) or
    ``"incoming"`` (a later batch always wins).
    """

    key: str
    partition: str
    ordering: str
    schema: StructType
    batch: str | None = None
    tiebreak: tuple[str, ...] = ()
    key_scope: str = "partition"
    on_conflict: str = "newest"
    columns: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "columns", tuple(self.schema.fieldNames()))
        if self.key_scope not in ("partition", "table"):
            raise ValueError(f"key_scope must be partition or table, not {self.key_scope}")
        if self.on_conflict not in ("newest", "incoming"):
            raise ValueError(f"on_conflict must be newest or incoming, not {self.on_conflict}")

    @property
    def identity(self) -> list[str]:
        if self.key_scope == "table":
            return [self.key]
        return [self.partition, self.key]

    def with_options(self, **changes) -> "KeyedSpec":
        fields = dict(
            key=self.key,
            partition=self.partition,
            ordering=self.ordering,
            schema=self.schema,
            batch=self.batch,
            tiebreak=self.tiebreak,
            key_scope=self.key_scope,
            on_conflict=self.on_conflict,
        )
        fields.update(changes)
        return KeyedSpec(**fields)


def _winner_struct(spec: KeyedSpec, batch_col: str | None) -> Column:
    """Struct whose maximum is the winning row: ranking fields first, then the row."""
    ordering = F.col(spec.ordering)
    rank = [ordering, F.col(batch_col)] if batch_col else [ordering]
    if spec.on_conflict == "incoming" and batch_col:
        rank = [F.col(batch_col), ordering]
    rank += [F.col(c) for c in spec.tiebreak]
    fields = [r.alias(f"_rank{i}") for i, r in enumerate(rank)]
    fields += [F.col(c).alias(c) for c in spec.columns]
    return F.struct(*fields)


def latest(df: DataFrame, spec: KeyedSpec, batch_col: str | None = None, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Newest row per identity, by the spec's total order.

    One hash shuffle on the identity. The aggregate runs partially before the
    shuffle, so a key with many versions (or a skewed partition value) is
    reduced on the map side instead of being gathered into one task.
    ``extra_keys`` are columns that are functions of the identity; grouping by
    them too lets an existing partitioning on them be reused.
    """
    batch_col = batch_col or spec.batch
    winner = F.max(_winner_struct(spec, batch_col)).alias("_winner")
    merged = df.groupBy(*spec.identity, *extra_keys).agg(winner)
    return merged.select(*[F.col(f"_winner.{c}").alias(c) for c in spec.columns])


def conform(df: DataFrame, spec: KeyedSpec) -> DataFrame:
    """Check that a batch carries exactly the table's columns and put them in table order."""
    names = df.columns
    if sorted(names) != sorted(spec.columns):
        raise ValueError(
            f"batch columns {names} differ from the table's columns {list(spec.columns)}"
        )
    out = []
    for f in spec.schema.fields:
        actual = df.schema[f.name].dataType
        if actual != f.dataType:
            raise ValueError(f"column {f.name} is {actual.simpleString()}, table has {f.dataType.simpleString()}")
        out.append(F.col(f.name))
    return df.select(*out)


def reject_null_keys(df: DataFrame, spec: KeyedSpec) -> DataFrame:
    """Fail the query on a row with a null record key."""
    key = F.col(spec.key)
    guard = F.when(key.isNull(), F.raise_error(F.lit(f"null record key {spec.key}")))
    return df.where(guard.isNull())


def read_snapshot(spark: SparkSession, path: str, spec: KeyedSpec) -> DataFrame:
    """Current rows of a keyed table, read by path, user columns in table order."""
    return read_stored(spark, path, spec.schema).select(*spec.columns)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All stored rows of a keyed table, with what a stopped run was about to move into it."""
    fs = HadoopPaths(spark, path)
    stopped = stopped_commits(fs, path)
    if not stopped:
        if not table_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    folders, outdated = {}, set()
    for intent in stopped:
        waiting = [d for d in fs.list_names(intent["staging"], dirs_only=True) if "=" in d]
        folders[intent["staging"]] = waiting
        outdated |= {d for d in intent.get("replaced", []) if d in waiting or d not in intent["filled"]}
    folders[path] = [d for d in fs.list_names(path, dirs_only=True) if "=" in d and d not in outdated]
    rows = spark.createDataFrame([], schema)
    for base, dirs in folders.items():
        if dirs:
            found = spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{d}" for d in dirs])
            rows = rows.unionByName(found)
    return rows


def table_exists(spark: SparkSession, path: str) -> bool:
    fs = HadoopPaths(spark, path)
    return fs.exists(f"{path}/{BOOKKEEPING}/commits") or bool(stopped_commits(fs, path))


def is_committed(spark: SparkSession, path: str, commit_id: str) -> bool:
    return HadoopPaths(spark, path).exists(f"{path}/{BOOKKEEPING}/commits/{commit_id}.json")


def _partition_dirs(df: DataFrame, spec: KeyedSpec) -> dict[str, int]:
    """Row count per partition directory name of a frame.

    The result is bounded by the number of partition values a batch can carry
    (for a date partition, the days it spans), never by its row count.
    """
    rows = df.groupBy(partition_path(spec.partition).alias("d")).count().collect()
    return {r["d"]: r["count"] for r in rows}


def files_per_partition(fs: HadoopPaths, path: str, incoming: dict[str, int], stored: list[str]) -> dict[str, int]:
    """How many files each rewritten partition gets: stored bytes plus incoming rows, over the target size."""
    out = {}
    for d in set(incoming) | set(stored):
        nbytes = incoming.get(d, 0) * ESTIMATED_ROW_BYTES
        if d in stored:
            nbytes += fs.content_summary(f"{path}/{d}")[1]
        out[d] = max(1, -(-nbytes // TARGET_FILE_BYTES))
    return out


def with_file_slot(df: DataFrame, spec: KeyedSpec, files: dict[str, int], by: tuple[str, ...] = ()) -> DataFrame:
    """Add which output file of its partition a row goes to: a hash of its key modulo the partition's file count.

    Rows of one identity always get the same slot, so shuffling on
    (partition, slot) also groups every identity; a large partition is spread
    over as many tasks as it has files. ``by`` names other columns to hash.
    """
    several = [(d, n) for d, n in sorted(files.items()) if n > 1]
    if not several:
        return df.withColumn(_SALT, F.lit(0).cast("long"))
    # From an Arrow table, so that Spark knows its size.
    names, numbers = zip(*several)
    counts = df.sparkSession.createDataFrame(pa.table({f"{_SALT}_dir": names, f"{_SALT}_files": numbers}))
    joined = df.join(counts, partition_path(spec.partition) == F.col(f"{_SALT}_dir"), "left")
    slot = F.pmod(F.xxhash64(*(by or (spec.key,))), F.coalesce(f"{_SALT}_files", F.lit(1)))
    return joined.withColumn(_SALT, slot).drop(f"{_SALT}_dir", f"{_SALT}_files")


def write_partitions(df: DataFrame, spec: KeyedSpec, files: dict[str, int], target: str, laid_out: bool = False) -> None:
    """Write rows partitioned by the spec's partition column, ``files[d]`` files per directory.

    ``laid_out`` says the rows are already hash-partitioned on (partition, file slot).
    """
    if not laid_out:
        df = with_file_slot(df, spec, files).repartition(spec.partition, _SALT)
    df.drop(_SALT).write.partitionBy(spec.partition).parquet(target)


def read_partitions(spark: SparkSession, path: str, spec: KeyedSpec, dirs: list[str]) -> DataFrame:
    """Rows of the named partition directories only; the rest of the table is not even listed."""
    df = spark.read.schema(spec.schema).option("basePath", path).parquet(*[f"{path}/{d}" for d in dirs])
    return df.select(*spec.columns)


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    spec: KeyedSpec,
    commit_id: str | None = None,
    touched: dict[str, int] | None = None,
) -> dict:
    """Merge ``batch`` into the keyed table at ``path``; the first call creates it.

    ``touched`` maps the batch's partition directory names to its row counts
    when the caller already knows them; otherwise one small aggregate finds
    them. Returns a small report: the commit id, the partitions rewritten, and
    whether the commit had already been applied. A null record key fails the
    run before anything is written.
    """
    commit_id = commit_id or uuid.uuid4().hex
    fs = HadoopPaths(spark, path)
    meta = f"{path}/{BOOKKEEPING}"
    if fs.exists(f"{meta}/commits/{commit_id}.json"):
        return {"commit": commit_id, "partitions": [], "already_applied": True}
    finished = finish_stopped_commits(fs, path)
    if commit_id in finished:
        return {"commit": commit_id, "partitions": finished[commit_id], "already_applied": False}
    with freed_shuffles(spark):
        return _merge(spark, batch, path, spec, commit_id, touched)


def _merge(
    spark: SparkSession, batch: DataFrame, path: str, spec: KeyedSpec, commit_id: str, touched: dict[str, int] | None
) -> dict:
    """The commit of an upsert to a table without stopped runs."""
    fs, meta = HadoopPaths(spark, path), f"{path}/{BOOKKEEPING}"
    batch = reject_null_keys(conform(batch, spec), spec)
    exists = table_exists(spark, path)
    incoming = dict(touched) if touched is not None else _partition_dirs(batch, spec)
    if exists and spec.key_scope == "table":
        # Partitions holding an older row of a batch key are rewritten too, so the row leaves them.
        stored_keys = read_snapshot(spark, path, spec).select(spec.partition, spec.key)
        holding = stored_keys.join(batch.select(spec.key).distinct(), spec.key, "left_semi")
        for d in _partition_dirs(holding, spec):
            incoming.setdefault(d, 0)
    touched = sorted(incoming)
    if not touched:
        return {"commit": commit_id, "partitions": [], "already_applied": False}

    # Without a batch column, stored rows rank below incoming ones at equal ordering.
    batch_col = spec.batch or _INCOMING
    rows_in = batch if spec.batch else batch.withColumn(_INCOMING, F.lit(1))
    merged_input = rows_in
    present = set(fs.list_names(path, dirs_only=True)) if exists else set()
    stored = [d for d in touched if d in present]
    if stored:
        current = read_partitions(spark, path, spec, stored)
        if spec.batch is None:
            current = current.withColumn(_INCOMING, F.lit(0))
        merged_input = current.unionByName(rows_in)
    files = files_per_partition(fs, path, incoming, stored)
    if spec.key_scope == "partition":
        # One shuffle on (partition, file slot) serves both the merge and the file layout.
        slotted = with_file_slot(merged_input, spec, files).repartition(spec.partition, _SALT)
        merged, laid_out = latest(slotted, spec, batch_col, extra_keys=(_SALT,)), True
    else:
        # A key may move between partitions, so the merge shuffles on the key alone.
        merged, laid_out = latest(merged_input, spec, batch_col), False

    attempt = f"{meta}/staging/{commit_id}/{uuid.uuid4().hex[:8]}"
    write_partitions(merged, spec, files, attempt, laid_out)
    _commit(fs, path, {"commit": commit_id, "partitions": touched, "staging": attempt, "replaced": stored})
    return {"commit": commit_id, "partitions": touched, "already_applied": False}


class ReplacedCopies:
    """Partitions that a run of many commits has written and replaced again; it deletes them.

    Otherwise such a run keeps a copy of each partition for every commit that touched it. What was
    stored before the run stays. With ``keep_versions``, the rows that are no longer in the table are
    kept, beside what single commits put aside; copies then wait for COMMITS_AT_ONCE commits, or until
    they take WAITING_BYTES.
    """

    COMMITS_AT_ONCE = 10
    WAITING_BYTES = 128 * 1024 * 1024

    def __init__(self, spark: SparkSession, path: str, spec: KeyedSpec, keep_versions: bool = False):
        self.spark, self.path, self.spec, self.keep_versions = spark, path, spec, keep_versions
        self.written: set[str] = set()
        self.copies: dict[str, list[str]] = {}
        self.waiting_bytes = 0
        self.begun: set[str] = set()

    def add(self, report: dict) -> None:
        """Take in an upsert that this run has made, by the upsert's report."""
        fs, retired = HadoopPaths(self.spark, self.path), f"{self.path}/{BOOKKEEPING}/retired/{report['commit']}"
        self.begun.discard(report["commit"])
        self.copies[retired] = [d for d in fs.list_names(retired, dirs_only=True) if d in self.written]
        self.written.update(report["partitions"])
        if self.keep_versions:
            self.waiting_bytes += sum(fs.content_summary(f"{retired}/{d}")[1] for d in self.copies[retired])
            if len(self.copies) < self.COMMITS_AT_ONCE and self.waiting_bytes < self.WAITING_BYTES:
                return
        self.free()

    def add_finished(self, finished: dict[str, list[str]]) -> None:
        """Take in those commits that this run began, that stopped, and that have been finished since."""
        for commit_id in sorted(self.begun & set(finished)):
            self.add({"commit": commit_id, "partitions": finished[commit_id]})

    def free(self) -> None:
        fs = HadoopPaths(self.spark, self.path)
        copies = [f"{retired}/{d}" for retired, dirs in self.copies.items() for d in dirs]
        if copies and self.keep_versions:
            present = set(fs.list_names(self.path, dirs_only=True))
            stored = sorted({d for dirs in self.copies.values() for d in dirs} & present)
            rows = read_put_aside(self.spark, copies, self.spec).withColumn("_stored", F.lit(False))
            if stored:
                current = read_partitions(self.spark, self.path, self.spec, stored)
                rows = rows.unionByName(current.withColumn("_stored", F.lit(True)))
            rows = rows.groupBy(*self.spec.columns).agg(F.max("_stored").alias("_stored")).where("not _stored")
            target = f"{max(self.copies)}-versions"
            with freed_shuffles(self.spark):
                rows.drop("_stored").repartition(self.spec.partition).write.partitionBy(self.spec.partition).parquet(target)
        for copy in copies:
            fs.remove(copy)
        self.copies, self.waiting_bytes = {}, 0


def read_put_aside(spark: SparkSession, paths: list[str], spec: KeyedSpec) -> DataFrame:
    """All rows of the replaced partitions at or below ``paths``."""
    stored = StructType([f for f in spec.schema.fields if f.name != spec.partition])
    files = spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(*paths)
    value = F.regexp_extract("_metadata.file_path", rf"/{spec.partition}=([^/]*)/[^/]*$", 1)
    value = F.when(value != "__HIVE_DEFAULT_PARTITION__", value).cast(spec.schema[spec.partition].dataType)
    return files.withColumn(spec.partition, value).select(*spec.columns)


def commits(spark: SparkSession, path: str) -> list[str]:
    """Ids of the table's completed commits."""
    names = HadoopPaths(spark, path).list_names(f"{path}/{BOOKKEEPING}/commits")
    return [name.removesuffix(".json") for name in names if name.endswith(".json")]


def changed_partitions(spark: SparkSession, path: str, spec: KeyedSpec, commit_id: str, brought: Column) -> list[str]:
    """Directory names of the partitions in which a commit added, changed or removed rows.

    An upsert also rewrites partitions whose stored rows all win; these don't
    count. ``brought`` tells the commit's own rows from all others. Where a later
    commit has replaced such a row, the partition is among that one's instead.
    """
    fs, meta = HadoopPaths(spark, path), f"{path}/{BOOKKEEPING}"
    record = json.loads(fs.read_text(f"{meta}/commits/{commit_id}.json"))
    if "replaced" not in record:
        return record["partitions"]
    present = set(fs.list_names(path, dirs_only=True))
    written = [d for d in record["partitions"] if d in present]
    if not written:
        return []
    own = read_partitions(spark, path, spec, written).where(brought)
    where = partition_path(spec.partition).alias("dir")
    found = own.select(where)
    retired = f"{meta}/retired/{commit_id}"
    if spec.key_scope == "table" and record["replaced"]:
        # A row that came to another partition has left its old one.
        before = read_partitions(spark, retired, spec, record["replaced"]).select(spec.key, where)
        found = found.union(before.join(own.select(spec.key), spec.key, "left_semi").select("dir"))
    return sorted(r["dir"] for r in found.distinct().collect())  # bounded by the partitions that the commit wrote


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, spec: KeyedSpec, dirs: list[str]) -> None:
    """Make ``rows`` all that the named partition directories hold; one left without rows disappears.

    Other partitions keep their files.
    """
    fs, commit_id = HadoopPaths(spark, path), f"replace-{uuid.uuid4().hex}"
    attempt = f"{path}/{BOOKKEEPING}/staging/{commit_id}/data"
    stored = sorted(set(dirs) & set(fs.list_names(path, dirs_only=True)))
    write_partitions(rows, spec, files_per_partition(fs, path, {}, stored), attempt)
    _commit(fs, path, {"commit": commit_id, "partitions": dirs, "staging": attempt, "replaced": stored})


def _commit(fs: HadoopPaths, path: str, intent: dict) -> None:
    """Record what a commit moves, then move it."""
    intent["filled"] = [d for d in fs.list_names(intent["staging"], dirs_only=True) if "=" in d]
    fs.write_text(f"{path}/{BOOKKEEPING}/intents/{intent['commit']}.json", json.dumps(intent))
    _finish(fs, path, intent)


def _finish(fs: HadoopPaths, path: str, intent: dict) -> None:
    """Move staged data into the table and complete the commit; safe to repeat after a stop at any point.

    With ``replaced`` in the intent, whole partition directories are swapped:
    those named there are retired, and only while their staged copy still waits
    or if the merge left them empty. Without it, files are added to partitions.
    Each folder involved is listed once.
    """
    commit_id, staging, meta = intent["commit"], intent["staging"], f"{path}/{BOOKKEEPING}"
    waiting = {d for d in fs.list_names(staging, dirs_only=True) if "=" in d}
    if "replaced" in intent:
        retired = f"{meta}/retired/{commit_id}"
        fs.mkdirs(retired)
        gone, filled = set(fs.list_names(retired, dirs_only=True)), set(intent["filled"])
        for d in intent["replaced"]:
            if d not in gone and (d in waiting or d not in filled):
                fs.move(f"{path}/{d}", f"{retired}/{d}")
        for d in sorted(waiting):
            fs.move(f"{staging}/{d}", f"{path}/{d}")
    else:
        for d in sorted(waiting):
            for name in fs.list_names(f"{staging}/{d}"):
                fs.rename(f"{staging}/{d}/{name}", f"{path}/{d}/{commit_id}-{name}")
    fs.rename(f"{meta}/intents/{commit_id}.json", f"{meta}/commits/{commit_id}.json")


def finish_stopped_commits(fs: HadoopPaths, path: str) -> dict[str, list[str]]:
    """Complete the commits of runs that stopped during their moves: commit id to partitions."""
    finished = {}
    for intent in stopped_commits(fs, path):
        _finish(fs, path, intent)
        finished[intent["commit"]] = intent["partitions"]
    return finished


def stopped_commits(fs: HadoopPaths, path: str) -> list[dict]:
    """What runs that stopped during their moves had yet to do, as they recorded it."""
    intents = f"{path}/{BOOKKEEPING}/intents"
    return [json.loads(fs.read_text(f"{intents}/{name}")) for name in fs.list_names(intents) if name.endswith(".json")]


def insert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    spec: KeyedSpec,
    commit_id: str | None = None,
    extra: dict[str, Column] | None = None,
) -> bool:
    """Append a batch without looking up existing keys: duplicates stay.

    ``extra`` adds bookkeeping columns (such as a batch tag) to the stored rows.
    The batch is written to staging first and its files are moved into the
    table's partitions at commit, so a stopped run never leaves half a batch and
    a repeated commit id is skipped. Returns False when the commit was already
    applied.
    """
    commit_id = commit_id or uuid.uuid4().hex
    fs = HadoopPaths(spark, path)
    meta = f"{path}/{BOOKKEEPING}"
    if fs.exists(f"{meta}/commits/{commit_id}.json"):
        return False
    if commit_id in finish_stopped_commits(fs, path):
        return True
    rows = reject_null_keys(conform(batch, spec), spec)
    if extra:
        rows = rows.withColumns(extra)
    attempt = f"{meta}/staging/{commit_id}/{uuid.uuid4().hex[:8]}"
    # Rebalance: rows of a partition value go to the same tasks, and adaptive
    # execution splits a large partition value and merges small ones, so each
    # directory gets a few files of about the advisory size.
    rows.hint("rebalance", spec.partition).write.partitionBy(spec.partition).parquet(attempt)
    dirs = [d for d in fs.list_names(attempt, dirs_only=True) if "=" in d]
    _commit(fs, path, {"commit": commit_id, "partitions": dirs, "staging": attempt})
    return True


def insert_absent(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    spec: KeyedSpec,
    commit_id: str | None = None,
) -> bool:
    """Append only the batch rows whose identity the table does not hold yet (first copy wins).

    To look the identities up, only the partitions the batch touches are read,
    or the keys of the whole table if those identify its rows.
    """
    commit_id = commit_id or uuid.uuid4().hex
    if is_committed(spark, path, commit_id):
        return False
    fs = HadoopPaths(spark, path)
    if commit_id in finish_stopped_commits(fs, path):
        return True
    if not table_exists(spark, path):
        return insert(spark, batch, path, spec, commit_id=commit_id)
    if spec.key_scope == "table":
        known = read_snapshot(spark, path, spec)
    else:
        present = set(fs.list_names(path, dirs_only=True))
        stored = [d for d in _partition_dirs(batch, spec) if d in present]
        known = read_partitions(spark, path, spec, stored) if stored else spark.createDataFrame([], spec.schema)
    # Merged in a shuffle: a broadcast would send all the table's keys through the driver for every batch.
    known = known.select(*[F.col(c).alias(f"_known_{c}") for c in spec.identity]).hint("merge")
    same = [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in spec.identity]
    return insert(spark, batch.join(known, same, "left_anti"), path, spec, commit_id=commit_id)


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All stored rows of an append-only table, bookkeeping columns included."""
    return read_stored(spark, path, schema)


def merge_on_read(spark: SparkSession, path: str, spec: KeyedSpec, tag: str = "_batch") -> DataFrame:
    """Read an append-only table of tagged batches, merged to the newest row per identity."""
    schema = StructType(spec.schema.fields + [StructField(tag, LongType(), True)])
    stored = read_appended(spark, path, schema)
    return latest(stored, spec, tag)


def compact(
    spark: SparkSession,
    path: str,
    spec: KeyedSpec,
    target_file_bytes: int = 128 * 1024 * 1024,
    commit_id: str | None = None,
) -> dict:
    """Rewrite every partition of a keyed table into files near ``target_file_bytes``.

    The number of output files per partition comes from the partition's stored
    size, read from file-system metadata, so a large partition is still written
    by many tasks. Rows are not changed; directories keep their names.
    """
    fs = HadoopPaths(spark, path)
    finish_stopped_commits(fs, path)
    dirs = [d for d in fs.list_names(path, dirs_only=True) if d.startswith(f"{spec.partition}=")]
    sizes = {d: fs.content_summary(f"{path}/{d}")[1] for d in dirs}
    files_per_dir = {d: max(1, -(-nbytes // target_file_bytes)) for d, nbytes in sizes.items()}
    before = {d: len(data_files(fs, f"{path}/{d}")) for d in dirs}
    # Spread each partition over its own number of writer tasks: hash of the row modulo its file count.
    rows = with_file_slot(read_snapshot(spark, path, spec), spec, files_per_dir, spec.columns)
    commit_id = commit_id or f"compact-{uuid.uuid4().hex[:8]}"
    meta = f"{path}/{BOOKKEEPING}"
    attempt = f"{meta}/staging/{commit_id}/{uuid.uuid4().hex[:8]}"
    rows.repartition(spec.partition, _SALT).drop(_SALT).write.partitionBy(spec.partition).parquet(attempt)
    _commit(fs, path, {"commit": commit_id, "partitions": dirs, "staging": attempt, "replaced": dirs})
    after = {d: len(data_files(fs, f"{path}/{d}")) for d in dirs}
    return {"files_before": before, "files_after": after}


def data_files(fs: HadoopPaths, folder: str) -> list[str]:
    """Names of the data files in one partition directory (hidden and marker files excluded)."""
    return [n for n in fs.list_names(folder) if not n.startswith((".", "_"))]
