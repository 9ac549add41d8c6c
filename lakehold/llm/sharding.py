"""Shuffle a corpus of any size into shards, in two passes.

The first pass scatters rows by seeded hashes into buckets that fit in memory; the second shuffles
each bucket (numpy's Fisher-Yates) and writes it. A shard is the sequence of its buckets.

A row's shard follows from its key and the number of shards alone: each shard draws a hash for the
key, and the highest wins. With one more shard, rows move only into the new one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.workspace import new_run_dir

#: Bytes of text that a bucket holds on average.
BUCKET_BYTES = 32 << 20
#: What a row takes besides its text.
ROW_BYTES = 16


def size_of(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_BYTES


def shard_of(key: Column, shards: int, seed: int = 0) -> tuple[Column, Column]:
    """The shard of a key among `shards`, and among one more."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.xxhash64(F.lit(seed), shard, key))
    best = F.array_max(draws)
    shard = (F.array_position(draws, best) - 1).cast("int")
    return shard, F.when(F.xxhash64(F.lit(seed), F.lit(shards), key) > best, F.lit(shards)).otherwise(shard)


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Write all rows to `path`, shuffled into shards 0 to `shards` - 1, and return them.

    The files hold, in a folder for each shard, `bucket`, `place` (a row's place in its bucket) and
    `document`, a struct of all columns of `docs`, so that no name can clash. Reading a shard's rows
    by bucket and place gives its shuffled order; the returned rows have that place counted through
    the shard as `slot`, from 0 without gaps, besides `shard`, `grown_shard` and `document`.

    Rows with equal keys share a shard; rows without a key count as having one key. The same rows and
    seed give the same shards and order, whatever the partitions, except among rows equal in key and
    text. A null text has no bytes. An empty table gives no rows.
    """
    key, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`")
    total = docs.agg(F.sum(size_of(text))).first()[0] or 0
    buckets = max(1, -(-total // (BUCKET_BYTES * shards)))
    shard, grown = shard_of(key, shards, seed)
    tie = F.xxhash64(F.lit(seed + 1), key, text)
    document = F.struct(*[f"`{name}`" for name in docs.columns]).alias("document")
    scattered = docs.select(document, tie.alias("tie"), shard.alias("shard"), grown.alias("grown_shard"))
    scattered = scattered.withColumn("bucket", F.pmod("tie", F.lit(buckets)).cast("int"))

    def shuffled(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.take(np.argsort(rows["tie"].to_numpy(), kind="stable"))
        order = np.random.default_rng([seed, *(part.as_py() for part in group)]).permutation(len(rows))
        return rows.take(order).drop_columns(["tie"]).append_column("place", pa.array(np.arange(len(rows)), pa.int64()))

    schema = scattered.drop("tie").withColumn("place", F.lit(0).cast("bigint")).schema
    scattered.groupBy("shard", "bucket").applyInArrow(shuffled, schema).write.partitionBy("shard").parquet(path)
    return read_shards(docs.sparkSession, path, schema)


def read_shards(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The rows that `write_shards` wrote, each with its slot in its shard."""
    stored = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    sizes = sizes.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    # One small row for each bucket. Without the hint, Spark may shuffle all texts for this join.
    placed = stored.join(F.broadcast(sizes), ["shard", "bucket"])
    return placed.select("shard", (F.col("before") + F.col("place")).alias("slot"), "grown_shard", "document")


def shard_corpus(docs: DataFrame, shards: int) -> DataFrame:
    """Write `docs` as shuffled shards to a new folder and return where each row went, without its text."""
    path = new_run_dir(docs.sparkSession, "shards")
    text = F.col("document.text")
    return write_shards(docs, path, shards).select(
        "document.doc_id",
        size_of(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )
