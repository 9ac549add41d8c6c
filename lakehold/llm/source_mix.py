"""Mix the sources of a corpus to target weights, spread evenly over shards.

The documents of a source are laid end to end in random order, twice if need be, and the mix takes
words from the start of that line until the source's target is met. So every document is taken whole,
once, twice or not at all, but for one that the target ends in.

The line is cut into blocks, and shards get blocks by a splitting tree: the blocks of all sources are
split between the first and the second half of the shards as if all were shuffled and dealt out, which
is one draw from the multivariate hypergeometric distribution, and each half is split again. Every
shard ends with a fixed number of blocks and an exact quota from each source. A random permutation of
a source's blocks, computed and never stored, says which ones they are; they can't overlap. Last, each
shard is sorted at random.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.text_arrays import mixed
from lakehold.operators.running import with_running_total
from lakehold.workspace import new_run_dir

#: Blocks that a shard is made of, about; the more, the closer a shard's sources are to the whole mix.
SHARD_BLOCKS = 1000

WORD = r"[^\x20\x09-\x0D]+"


def target_words(sizes: Sequence[int], weights: Sequence[int], share: Fraction, most: int) -> list[Fraction]:
    """Split `share` of all words by weight; what exceeds `most` times a source's size goes to the others."""
    left, open_, targets = share * sum(sizes), set(range(len(sizes))), [Fraction(0)] * len(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = Fraction(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def split_quotas(blocks: np.ndarray, shards: int, seed: int = 0) -> np.ndarray:
    """How many blocks of each source every shard gets: one row for each shard, with sums at most one apart."""
    quotas = np.zeros((shards, len(blocks)), np.int64)
    room = np.diff(int(blocks.sum()) * np.arange(shards + 1) // shards)

    def split(counts: np.ndarray, first: int, last: int) -> None:
        if last - first == 1:
            quotas[first] = counts
            return
        middle = (first + last) // 2
        draw = np.random.default_rng([seed, first, last])
        half = draw.multivariate_hypergeometric(counts, room[first:middle].sum(), method="marginals")
        split(half, first, middle)
        split(counts - half, middle, last)

    split(blocks.astype(np.int64), 0, shards)
    return quotas


def permuted(values: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Where numbers below `count` go in a random permutation of them all.

    Halves of the bits are mixed into each other in turn (a Feistel network), which permutes the
    numbers below a power of four; those that land at `count` or above go on until they don't.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask, values = (np.uint64(1) << half) - np.uint64(1), values.astype(np.uint64)
    todo = np.arange(len(values))
    while len(todo):
        left, right = values[todo] >> half, values[todo] & mask
        for turn in range(4):
            key = np.uint64((seed * 4 + turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
            left, right = right, left ^ (mixed(right + key) & mask)
        values[todo] = (left << half) | right
        todo = todo[values[todo] >= count]
    return values.astype(np.int64)


def _with_shard(pieces: DataFrame, blocks: np.ndarray, quotas: np.ndarray, seed: int) -> DataFrame:
    """Add the shard of each piece from its `number` (the source's) and `block`."""
    ends = np.cumsum(quotas, axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, block = (batch.column(name).to_numpy() for name in ("number", "block"))
            shard = np.zeros(len(number), np.int32)
            for source in np.unique(number).tolist():
                of = number == source
                place = permuted(block[of], int(blocks[source]), seed + source)
                shard[of] = np.searchsorted(ends[:, source], place, "right")
            yield batch.append_column("shard", pa.array(shard))

    schema = pieces.withColumn("shard", F.lit(0)).schema
    return pieces.mapInArrow(run, schema)


def write_mix(
    docs: DataFrame,
    path: str,
    shards: int,
    weights: Sequence[int] = (5, 2, 1),
    share: Fraction = Fraction(3, 2),
    most: int = 2,
    seed: int = 0,
    columns: Sequence[str] = ("doc_id",),
) -> tuple[DataFrame, DataFrame]:
    """Mix `docs` (with `doc_id`, `text` and `source`) into shards; return the mix and all documents.

    `weights` go to the sources in the order of their names, null last, over and over. The mix takes
    `share` of all words, and no source more than `most` times. Its size table goes through the driver:
    a row for each source, and a number for each source and shard.

    The mix, stored in `path`, has a row for each time that a document is taken: `shard`, `turn` (sorts a
    shard at random), `key`, `words` and `row`. Only the first `words` words of a document are meant. The
    documents have `key`, `row` (a struct of `columns`), `size`, `source`, `source_size` and `target`.
    Texts without words, null ones included, are never taken. The same documents and seed give the same
    mix, whatever the partitions, but for repeated ids, which may trade places. An empty table gives no rows.
    """
    spark, key = docs.sparkSession, F.monotonically_increasing_id().alias("key")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
    turn = F.xxhash64(F.lit(seed), "doc_id").alias("line")
    row = F.struct(*[f"`{name}`" for name in columns]).alias("row")
    docs.select(key, "source", size, turn, row).write.parquet(f"{path}/documents")
    stored = spark.read.parquet(f"{path}/documents")
    totals = {r["source"]: r["size"] for r in stored.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    sizes = [totals[name] for name in names]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(names))], share, most)
    words = [round(target) for target in targets]
    block = max(1, sum(words) // (SHARD_BLOCKS * shards))
    blocks = np.array([-(-count // block) for count in words], np.int64)
    sources = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "number": pa.array(range(len(names)), pa.int32()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "limit": pa.array(words, pa.int64()),
        }
    )
    lines = with_running_total(stored, f"{path}/lines", "source", ["line"], "size")
    lines = lines.join(spark.createDataFrame(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name", "total")
    start = F.col("before") + F.col("time") * F.col("source_size")
    pieces = (
        lines.withColumn("time", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
        .select("key", "row", "number", "line", "time", "size", "limit", start.alias("start"))
        .where("size > 0 and start < limit")
        .select(
            "key", "row", "number", F.xxhash64(F.lit(seed + 1), "line", "time").alias("turn"),
            F.least(F.col("size"), F.col("limit") - F.col("start")).alias("words"),
            F.floor(F.col("start") / block).alias("block"),
        )
    )
    mix = _with_shard(pieces, blocks, split_quotas(blocks, shards, seed), seed).select("shard", "turn", "key", "words", "row")
    mix.write.parquet(f"{path}/dealt")
    dealt = spark.read.parquet(f"{path}/dealt").repartitionByRange("shard", "turn").sortWithinPartitions("shard", "turn")
    dealt.write.parquet(f"{path}/mix")
    known = lines.select("key", "row", "size", "source", "source_size", "target")
    return spark.read.parquet(f"{path}/mix"), known


def mixed_words(docs: DataFrame, shards: int) -> DataFrame:
    """Mix `docs` into a new folder and return how much of each document was taken."""
    mix, known = write_mix(docs, new_run_dir(docs.sparkSession, "mix"), shards)
    taken = mix.groupBy("key").agg(F.sum("words").alias("taken"))
    taken = known.join(taken, "key", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return taken.select("row.doc_id", "size", "source_size", "target", "taken", "source")
