"""Streaming jobs over the sales upload folder.

Upload files land in a folder; each job reads them with Spark's file stream
source and a fixed schema (no inference on a stream), and keeps its progress
in a checkpoint folder. Running a job again with the same checkpoint resumes
after the last file it finished: no file is skipped or read twice.

Sinks are idempotent per micro-batch: ``foreachBatch`` derives each commit
from the batch id, so a micro-batch that is retried after a failure finds its
commit already recorded and changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.columns import normalized_code
from lakehold.operators import keyed
from lakehold.paths import HadoopPaths
from lakehold.plans.sales_tables import SALE_COLUMNS, SALE_SCHEMA, SALES_SPEC, keyed_rows, write_once
from lakehold.sources.readers import CSV_TEXT_OPTIONS

UPLOAD_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# What a micro-batch reads unless its number of files is given, so that many small files don't make many batches.
BATCH_BYTES = 256 * 1024 * 1024


def read_upload_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales upload CSV files arriving in ``landing``, parsed with the feed's schema.

    A micro-batch takes ``max_files_per_trigger`` files, or else BATCH_BYTES of them.
    """
    reader = spark.readStream.schema(SALE_SCHEMA).options(**CSV_TEXT_OPTIONS)
    reader = reader.option("timestampFormat", UPLOAD_TIMESTAMP_FORMAT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.csv(landing)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


class disk_state_store:
    """Run streams started inside the block with the RocksDB state store, then restore the setting.

    State lives in RocksDB on executor disks and is checkpointed, instead of
    in executor memory, so state that grows with the data does not have to
    fit in the heap.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self):
        self.previous = self.spark.conf.get(_PROVIDER_CONF, None)
        self.spark.conf.set(_PROVIDER_CONF, ROCKSDB_PROVIDER)
        return self

    def __exit__(self, *exc):
        if self.previous is None:
            self.spark.conf.unset(_PROVIDER_CONF)
        else:
            self.spark.conf.set(_PROVIDER_CONF, self.previous)
        return False


# Hourly windows hold a row for each hour and currency. Every partition of a state costs a few files per micro-batch.
WINDOW_STATE_PARTITIONS = 16


@contextmanager
def few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Start streams with at most WINDOW_STATE_PARTITIONS partitions of state, then restore the setting.

    A checkpoint keeps the number that it began with.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(previous), WINDOW_STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def upsert_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Upsert every arriving upload file into the keyed table at ``table``.

    Each micro-batch is one commit named after its batch id; rows without a
    ``sale_id`` go to a quarantine folder for that micro-batch.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        commit_id = f"stream-{batch_id:08d}"
        if keyed.is_committed(spark, table, commit_id):
            return
        # Read the micro-batch's files once for the quarantine, the partition summary and the merge.
        rows = batch.select(*SALE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keyless = rows.where(F.col("sale_id").isNull())
            write_once(spark, keyless, f"{table}/{keyed.BOOKKEEPING}/quarantine/stream-batch-{batch_id:08d}")
            keyed.upsert(spark, keyed_rows(rows), table, SALES_SPEC, commit_id=commit_id)
        finally:
            rows.unpersist()

    stream = read_upload_stream(spark, landing, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(merge), checkpoint)


def _write_epochs(out: str):
    """``foreachBatch`` sink that writes each micro-batch's result once, to ``out/epoch=<id>``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.sparkSession, batch, f"{out}/epoch={batch_id:08d}")

    return sink


def latest_epoch(spark: SparkSession, out: str, schema) -> DataFrame:
    """The result table as of the last finished micro-batch of a complete-mode job."""
    epochs = [d for d in HadoopPaths(spark, out).list_names(out, dirs_only=True) if d.startswith("epoch=")]
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/{max(epochs)}")


CITY_TOTALS_SCHEMA = "city_id BIGINT, currency STRING, n_rows BIGINT, total_amount DOUBLE"


def city_totals_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Running count and amount per city and currency; a row identical to an earlier one counts once.

    The exact-repeat check keeps every distinct row seen in the state store,
    because a repeat may arrive arbitrarily late; the totals are written in
    complete mode after every micro-batch.
    """
    rows = read_upload_stream(spark, landing, max_files_per_trigger).dropDuplicates(SALE_COLUMNS)
    totals = rows.groupBy("city_id", normalized_code("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("total_amount")
    )
    with disk_state_store(spark):
        _run(totals.writeStream.outputMode("complete").foreachBatch(_write_epochs(out)), checkpoint)


HOURLY_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, currency STRING, n_rows BIGINT, total_amount DOUBLE"


def _hourly(rows: DataFrame) -> DataFrame:
    sold = rows.where(F.col("sale_ts").isNotNull())
    agg = sold.groupBy(F.window("sale_ts", "1 hour"), normalized_code("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("total_amount")
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "currency",
        "n_rows",
        "total_amount",
    )


def hourly_windows_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Count and amount per UTC hour of sale time and currency; late rows still update their hour."""
    hourly = _hourly(read_upload_stream(spark, landing, max_files_per_trigger))
    with few_state_partitions(spark):
        _run(hourly.writeStream.outputMode("complete").foreachBatch(_write_epochs(out)), checkpoint)


def closed_windows_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    lateness: str = "1 day",
    max_files_per_trigger: int | None = None,
) -> None:
    """Hourly windows that close ``lateness`` behind the newest sale time seen.

    In append mode a window is written once, when the watermark passes its
    end, and its state is dropped; rows arriving for a closed window are
    discarded. State stays bounded by the windows still open.
    """
    rows = read_upload_stream(spark, landing, max_files_per_trigger).withWatermark("sale_ts", lateness)
    hourly = _hourly(rows)
    query = hourly.writeStream.outputMode("append").format("parquet").option("path", out)
    with few_state_partitions(spark):
        _run(query, checkpoint)


# --- DuckDB statements of the final results (feed registered as view sale_feed) ---

CITY_TOTALS_SQL = r"""
SELECT city_id, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency,
       count(*) AS n_rows, sum(amount) AS total_amount
FROM (SELECT DISTINCT * FROM sale_feed) GROUP BY ALL
"""

HOURLY_WINDOWS_SQL = r"""
SELECT date_trunc('hour', sale_ts) AS window_start, date_trunc('hour', sale_ts) + INTERVAL 1 HOUR AS window_end,
       upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency,
       count(*) AS n_rows, sum(amount) AS total_amount
FROM sale_feed WHERE sale_ts IS NOT NULL GROUP BY ALL
"""
