"""Near-duplicate documents by MinHash signatures, Bayesian pruning and an exact check.

A document is its set of five-word shingles. Documents with equal sets form a class, of which one
goes on. Signatures are cut into bands; classes that agree in a band are candidates. Pairs of
candidates compare their signatures batch by batch and are given up once the posterior probability
of reaching the similarity is low; what is left is confirmed on the whole sets.

Only components are wanted, so not all candidates are listed as pairs: each class is paired with the
smallest one of each of its buckets. Where these links leave a bucket in several components, a task
compares the bucket's sets in memory and returns a component for each class, not its pairs. Together
that finds the same components as all pairs of candidates would.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.components import connected_components
from lakehold.llm.text_arrays import Texts, mixed, sequence_hashes, slices, whole
from lakehold.workspace import new_run_dir

SHINGLE_WORDS = 5
#: Least percentage of the union of two sets that they must share.
SIMILARITY = 75
#: With 24 bands of 4 hashes, a pair of the least similarity shares no band once in 9,000 times.
BANDS, BAND_HASHES = 24, 4
#: Hashes compared at once, and the posterior probability below which a pair is given up.
BATCH_HASHES, MISSED = 16, 1e-4

#: Classes, and shingles, of one bucket that a task holds at most, about; larger buckets are cut into
#: blocks, and every two blocks meet in a task.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 300_000

_ROW_BITS = np.uint64(14)
_VALUE_BITS = np.uint64(50)
_HASHES = BANDS * BAND_HASHES


def shingles(texts: pa.Array) -> np.ndarray:
    """The distinct shingles of up to 16,384 texts, sorted: a text's row in the upper 14 bits, a hash below.

    A text with fewer than five words has one shingle, the sequence of all its words.
    """
    found = Texts(texts, lower=True)
    words, row = found.hashes(), found.row_of_words().astype(np.uint64)
    full = whole(found.first, SHINGLE_WORDS)
    keys = [(row[full] << _VALUE_BITS) | (sequence_hashes(words, SHINGLE_WORDS)[full] >> _ROW_BITS)]
    counts = np.diff(found.first)
    for size in range(1, SHINGLE_WORDS):
        rows = np.flatnonzero(counts == size)
        if len(rows):
            hashes = mixed(sequence_hashes(words, size)[found.first[rows]] + np.uint64(size))
            keys.append((rows.astype(np.uint64) << _VALUE_BITS) | (hashes >> _ROW_BITS))
    keys = np.sort(np.concatenate(keys))
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def _sketches(docs: DataFrame) -> DataFrame:
    """For each (id, text): set size, two hashes of the set, and its signature of 16-bit hashes, band by band."""
    rng = np.random.default_rng(1)
    factors = rng.integers(0, 1 << 31, _HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, _HASHES, np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = shingles(batch.column(1))
            row = (keys >> _VALUE_BITS).astype(np.int64)
            sizes = np.bincount(row, minlength=batch.num_rows)
            some = np.flatnonzero(sizes)
            signature = np.zeros((batch.num_rows, _HASHES), np.uint16)
            sets = np.zeros((2, batch.num_rows), np.uint64)
            if len(some):
                first = np.searchsorted(row, some)
                values = mixed(keys << _ROW_BITS)
                sets[0, some], sets[1, some] = np.add.reduceat(values, first), np.add.reduceat(mixed(values), first)
                short = (values >> np.uint64(32)).astype(np.uint32)
                for i in range(_HASHES):
                    least = np.minimum.reduceat(short * factors[i] + shifts[i], first)
                    # The smallest hashes are small numbers, which differ in their low bits.
                    signature[some, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * _HASHES * 2
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(signature)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes.astype(np.int64)),
                    *(pa.array(part.view(np.int64)) for part in sets),
                    pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers),
                ],
                ["id", "n_shingles", "set_a", "set_b", "signature"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_shingles bigint, set_a bigint, set_b bigint, signature binary"
    return docs.select("id", "text").mapInArrow(run, schema)


def least_matches(similarity: float, missed: float = MISSED) -> list[tuple[int, int]]:
    """After how many hashes how many must agree for the similarity to stay possible.

    With every similarity equally likely at first, the chance of at least `similarity` after m of n
    hashes agreed is that of at most m successes in n + 1 trials that each succeed so often.
    """
    steps = []
    for n in range(BATCH_HASHES, _HASHES + 1, BATCH_HASHES):
        chance, m = 0.0, -1
        while chance < missed:
            m += 1
            chance += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        steps.append((n, m))
    return steps


def _promising(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures leave the similarity possible."""
    steps = least_matches(SIMILARITY / 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, _HASHES) for column in batch.columns[2:]
            )
            alive, matches, done = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64), 0
            for n, least in steps:
                matches[alive] += (left[alive, done:n] == right[alive, done:n]).sum(axis=1)
                alive, done = alive[matches[alive] >= least], n
            yield pa.RecordBatch.from_arrays([c.take(pa.array(alive)) for c in batch.columns[:2]], ["a", "b"])

    signature = sketches.select("id", "signature")
    joined = pairs.join(signature.toDF("a", "left"), "a").join(signature.toDF("b", "right"), "b")
    return joined.select("a", "b", "left", "right").mapInArrow(run, pairs.schema)


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, 2), 3):
            left, right = shingles(batch.column(2)), shingles(batch.column(3))
            both = np.sort(np.concatenate([left, right]))
            shared = both[1:][both[1:] == both[:-1]]
            common, total = (
                np.bincount((keys >> _VALUE_BITS).astype(np.int64), minlength=batch.num_rows) for keys in (shared, both)
            )
            linked = pa.array((common > 0) & (100 * common >= SIMILARITY * (total - common)))
            yield pa.RecordBatch.from_arrays([c.filter(linked) for c in batch.columns[:2]], ["a", "b"])

    joined = pairs.join(docs.toDF("a", "left"), "a").join(docs.toDF("b", "right"), "b")
    return joined.select("a", "b", "left", "right").mapInArrow(run, pairs.schema)


def _linked_rows(keys: np.ndarray, rows: int) -> np.ndarray:
    """For each of `rows` sets (as `shingles` gives them), the first row that links lead to."""
    row, values = (keys >> _VALUE_BITS).astype(np.int64), keys << _ROW_BITS
    sizes = np.bincount(row, minlength=rows)
    _, column, places = np.unique(values, return_inverse=True, return_counts=True)
    often = places > 1
    number = np.cumsum(often) - 1
    row, column = row[often[column]], number[column[often[column]]]
    common = np.zeros((rows, rows), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(often.sum()), 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        has = np.zeros((rows, 4096), np.float32)
        has[row[part], column[part] - first] = 1
        common += has @ has.T
    linked = (common > 0) & (100 * common >= SIMILARITY * (sizes[:, None] + sizes - common))
    np.fill_diagonal(linked, True)
    label = np.arange(rows)
    while True:
        least = np.array([label[near].min() for near in linked]) if rows else label
        if np.array_equal(least, label):
            return label
        label = least


def _linked_in_buckets(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that join the classes of each bucket (`band`, `id`, `n_shingles`) which links lead to."""
    rows, words = F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = members.groupBy("band").agg(F.greatest(rows, words).cast("int").alias("blocks"))
    placed = members.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("id", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def run(rows: pa.Table) -> pa.Table:
        ids = rows["id"].combine_chunks()
        first = pa.array(_linked_rows(shingles(rows["text"].combine_chunks()), len(rows)))
        found = pa.table({"a": ids, "b": ids.take(first)})
        return found.filter(pc.not_equal(found["a"], found["b"]))

    kind = docs.schema["id"].dataType.simpleString()
    return placed.join(docs, "id").groupBy("band", "low", "high").applyInArrow(run, f"a {kind}, b {kind}").distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's id, `n_shingles`, `component_id` and `kept`.

    Documents are linked if they share at least SIMILARITY percent of the union of their shingles;
    `component_id` is the smallest id that links lead to. One row of each component has `kept`.
    Texts without a word, null ones included, have no shingle and no links. Rows that
    repeat an id are each judged by their own text. Rows without an id have no component and are kept.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "near-duplicates")

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    sketches = stored("sketches", _sketches(docs))
    known = sketches.where("n_shingles > 0 and id is not null")
    classes = known.groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    firsts = known.join(classes.select("set_a", "set_b", "first"), ["set_a", "set_b"]).where("id = first")
    width = BAND_HASHES * 2
    bands = [F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(BANDS)]
    banded = firsts.select("id", "n_shingles", F.explode(F.array(*bands)).alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last")
    members = stored("members", banded.join(hubs.select("band", "hub"), "band"))

    pairs = members.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    promising = stored("promising", _promising(pairs, known))

    def texts_of(ids: DataFrame, name: str) -> DataFrame:
        """The texts that a step compares, set apart once, so that it doesn't move all the others."""
        return stored(f"texts-{name}", docs.join(stored(f"ids-{name}", ids.distinct()), "id").select("id", "text"))

    ends = promising.select(F.col("a").alias("id")).union(promising.select("b"))
    links = stored("links", _confirmed(promising, texts_of(ends, "pairs")))
    tied = stored("tied", connected_components(links))

    labelled = members.join(tied.withColumnRenamed("node", "id"), "id", "left")
    labelled = labelled.select("band", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    ends = F.min("component").alias("low"), F.max("component").alias("high")
    split = labelled.groupBy("band").agg(*ends).where("low != high")
    labelled = stored("split", labelled.join(split.select("band"), "band").select("band", "id", "n_shingles"))
    more = stored("more", _linked_in_buckets(labelled, texts_of(labelled.select("id"), "buckets")))
    if not more.isEmpty():
        tied = stored("all", connected_components(links.union(more)))

    found = classes.join(tied.withColumnRenamed("node", "first"), "first", "left")
    found = found.select("set_a", "set_b", F.coalesce("component", "first").alias("component_id"))
    rows = sketches.select("id", "n_shingles", "set_a", "set_b")
    linked = rows.where("n_shingles > 0").join(found, ["set_a", "set_b"], "left")
    linked = linked.select("id", "n_shingles", "component_id")
    alone = rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.col("component_id"))
    return linked.union(alone).select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    Of rows that repeat an id one stays, too. Rows without an id all stay.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "dropped")
    groups = near_duplicate_groups(docs, id_column, text_column)
    groups.where("not kept").select(id_column).distinct().write.parquet(f"{path}/copies")
    known = docs.where(F.col(f"`{id_column}`").isNotNull()).groupBy(f"`{id_column}`").count()
    known.where("count > 1").select(id_column).write.parquet(f"{path}/repeated")
    copies, repeated = (spark.read.parquet(f"{path}/{name}") for name in ("copies", "repeated"))
    left = docs.join(copies, id_column, "left_anti").select(*[f"`{name}`" for name in docs.columns])
    if repeated.isEmpty():
        return left
    single = left.join(repeated, id_column, "left_semi").dropDuplicates([id_column])
    return left.join(repeated, id_column, "left_anti").unionByName(single).select(*[f"`{name}`" for name in docs.columns])
