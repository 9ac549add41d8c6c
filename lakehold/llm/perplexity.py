"""Quality rules: counts that any prose should keep to, and a band of perplexity for each language.

The language model is a modified Kneser-Ney model of the five-byte sequences of all texts. Spark
counts them; the model is a few sorted arrays of sequences with their probabilities. It holds every
sequence that occurs: a large one goes to the workers in parts, each in a pass over the texts. Texts that
surprise the model much more than others of their language are noise, those that hardly surprise it
are repetition. Surprise is measured by the byte and by the word, as signs strewn between words make
the bytes more regular but the words dearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.llm.text_arrays import Texts, sequence_hashes, slices, whole
from lakehold.workspace import new_run_dir

ORDER = 5
#: Values of two bytes.
PAIRS = 1 << 16
#: Sequences of one order in one part of the model, about. This bounds what a worker holds at a time.
PART_SEQUENCES = 4_000_000
#: Bytes of text whose sequences are counted at once.
COUNTED_BYTES = 4_000_000
#: A text is kept from so many interquartile ranges below its language's median to so many above.
#: Short texts vary more, so the range widens with the root of how much shorter than usual they are.
BELOW, ABOVE = 2.5, 2.5
MEASURES = ["per_byte", "per_word"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Percentage of words in repeated three-word sequences at most.
MOST_REPEATED = 50

_BYTE = np.uint64(8)


def _sequences(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All five-byte sequences as numbers, and for each text where its own begin; they don't reach over its end."""
    size = int(texts.offsets[-1])
    found = np.zeros(size, np.uint64)
    for i in range(ORDER):
        found = (found << _BYTE) | texts.data[i : i + size]
    inside = np.diff(texts.offsets)
    left = np.repeat(texts.offsets[1:], inside) - np.arange(size)
    counts = np.maximum(inside - ORDER + 1, 0)
    return found[left >= ORDER], np.concatenate([[0], np.cumsum(counts)])


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _counted(docs: DataFrame) -> DataFrame:
    """`gram` and `n`, how often it occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.empty(0, np.uint64), np.empty(0, np.int64)
        keys, counts = empty
        for batch in slices(batches, 0, COUNTED_BYTES):
            more = np.unique(_sequences(Texts(batch.column(0)))[0], return_counts=True)
            keys, counts = _merged(np.append(keys, more[0]), np.append(counts, more[1]))
            if len(keys) > PART_SEQUENCES:
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], ["gram", "n"])
                keys, counts = empty
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], ["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


@dataclass
class Order:
    """Sequences of one length, in ascending order, with the logarithms of their probabilities.

    `left` is what each of `contexts` leaves to shorter sequences, as a logarithm, too.
    """

    grams: np.ndarray
    scores: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


@dataclass
class Part:
    """The orders of a model for sequences whose third and fourth of five bytes, as a number, lie in `pairs`.

    All that the probability of a sequence's last byte depends on is in the same part.
    """

    pairs: range
    orders: list[Order]

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Those of the sequences in this part, and 0 for all others."""
        pair = (grams >> _BYTE) & np.uint64(PAIRS - 1)
        own = (pair >= self.pairs.start) & (pair < self.pairs.stop)
        found = np.zeros(len(grams))
        found[own] = log_probabilities(self.orders, grams[own])
        return found


def _discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more are lowered by, from how many sequences occur 1 to 4 times."""
    n = [max(counts_of_counts.get(i, 0), 1) for i in range(5)]
    ratio = n[1] / (n[1] + 2 * n[2])
    found = [i - (i + 1) * ratio * n[i + 1] / n[i] for i in (1, 2, 3)]
    return np.array([0.0, *(min(max(d, 0.1), i - 0.1) for i, d in enumerate(found, 1))])


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def fit_model(docs: DataFrame) -> Iterator[Part]:
    """The parts of the model of all texts in column `text`, each with the shortest sequences first.

    The longest sequences count by how often they occur, shorter ones by how many different bytes
    precede them.
    """
    path = new_run_dir(docs.sparkSession, "perplexity")
    _counted(docs).write.parquet(f"{path}/{ORDER}")
    for size in range(ORDER - 1, 0, -1):
        longer = docs.sparkSession.read.parquet(f"{path}/{size + 1}")
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1)).alias("gram")
        longer.groupBy(suffix).agg(F.count("*").alias("n")).write.parquet(f"{path}/{size}")
    tables, discounts = [], []
    for size in range(1, ORDER + 1):
        table = docs.sparkSession.read.parquet(f"{path}/{size}").withColumn("context", F.shiftright("gram", 8))
        few = table.where("n <= 4").groupBy("n").count()
        tables.append(table.withColumn("pair", F.col("context").bitwiseAND(F.lit(PAIRS - 1))))
        discounts.append(_discounts(dict(few.collect())))
    for pairs in _divided(tables[-1]):
        orders: list[Order] = []
        for size, (table, discount) in enumerate(zip(tables, discounts), 1):
            if size > 2 and len(pairs) < PAIRS:  # shorter ones are few, and are in every part
                table = table.where(F.col("pair").between(pairs.start, pairs.stop - 1))
            orders.append(_fitted(table, discount, orders))
        yield Part(pairs, orders)


def _divided(longest: DataFrame) -> list[range]:
    """Ranges of pairs with about PART_SEQUENCES of the longest sequences each."""
    if longest.count() <= PART_SEQUENCES:
        return [range(PAIRS)]
    sizes = np.zeros(PAIRS, np.int64)
    for pair, count in longest.groupBy("pair").count().collect():
        sizes[pair] = count
    before = np.maximum(np.cumsum(sizes) - 1, 0)  # pairs ahead of the first sequence belong to its part
    edges = np.flatnonzero(np.diff(before // PART_SEQUENCES)) + 1
    return [range(int(a), int(b)) for a, b in zip([0, *edges], [*edges, PAIRS])]


def _fitted(table: DataFrame, discounts: np.ndarray, shorter: list[Order]) -> Order:
    """The sequences of `table` with their probabilities, given the orders of shorter ones."""
    sums = table.groupBy("context").agg(F.sum("n").alias("total"))
    rows = table.join(sums, "context").select("gram", "n", "total").toArrow()
    order = np.argsort(rows["gram"].to_numpy())
    grams, counts, totals = (rows[name].to_numpy()[order] for name in ("gram", "n", "total"))
    grams = grams.astype(np.uint64)
    own = (counts - discounts[np.minimum(counts, 3)]) / np.maximum(totals, 1)
    contexts, first = np.unique(grams >> _BYTE, return_index=True)
    left = np.maximum(1 - np.add.reduceat(own, first), 1e-9) if len(first) else own
    lower = np.exp(log_probabilities(shorter, grams & np.uint64((1 << 8 * len(shorter)) - 1)))
    scores = np.log(own + _looked_up(contexts, left, grams >> _BYTE, 1.0) * lower)
    return Order(grams, scores.astype(np.float32), contexts, np.log(left).astype(np.float32))


def log_probabilities(model: list[Order], grams: np.ndarray) -> np.ndarray:
    """Of each sequence's last byte after the others; `grams` are as long as the model's last order."""
    if not model:
        return np.full(len(grams), -np.log(256.0))
    order = model[-1]
    found = _looked_up(order.grams, order.scores, grams, np.nan)
    missing = np.flatnonzero(np.isnan(found))
    if len(missing):
        rare = grams[missing]
        shorter = log_probabilities(model[:-1], rare & np.uint64((1 << 8 * (len(model) - 1)) - 1))
        found[missing] = shorter + _looked_up(order.contexts, order.left, rare >> _BYTE, 0.0)
    return found


def _repeated_words(texts: Texts) -> np.ndarray:
    """For each text, the words in three-word sequences that it has twice or more."""
    row, full = texts.row_of_words(), whole(texts.first, 3)
    keys = (sequence_hashes(texts.hashes(), 3)[full] >> np.uint64(14)) | (row[full].astype(np.uint64) << np.uint64(50))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(full)[counts[which] > 1]
    repeated = np.zeros(len(row) + 2, bool)
    for i in range(3):
        repeated[starts + i] = True
    return np.bincount(row[repeated[: len(row)]], minlength=len(texts.first) - 1)


def _repeated_lines(texts: Texts) -> list[int]:
    """For each text, the lines with a word that equal an earlier one."""
    data, found = texts.data.tobytes(), []
    for start, end in zip(texts.offsets.tolist(), texts.offsets[1:].tolist()):
        lines = [line for line in data[start:end].split(b"\n") if line and not line.isspace()]
        found.append(len(lines) - len(set(lines)))
    return found


def measure_texts(docs: DataFrame, path: str) -> DataFrame:
    """Counts, and the logarithm of perplexity by the byte and by the word, for each (id, lang, text) row.

    Texts of fewer than five bytes or without a word have none. Each part of the model adds its share to
    the perplexities; the shares are kept in tables below `path`, by a digest of the text.
    """
    spark, digest = docs.sparkSession, F.md5(F.coalesce("text", F.lit(""))).alias("digest")
    rows = docs.select(F.struct("id", digest).alias("id"), "lang", "text")
    texts = docs.select(digest.alias("id"), F.lit(None).cast("string").alias("lang"), "text")
    for number, part in enumerate(fit_model(docs)):
        if number == 0 and len(part.pairs) == PAIRS:
            return _measured(docs, spark.sparkContext.broadcast(part))
        shared = spark.sparkContext.broadcast(part)
        if number == 0:
            _measured(rows, shared).write.parquet(f"{path}/rows")
        else:
            shares = _measured(texts, shared).select("id", *MEASURES).dropDuplicates(["id"])
            shares.write.mode("append").parquet(f"{path}/shares")
        shared.destroy()  # on the driver, too, where the parts would add up
    shares = spark.read.parquet(f"{path}/shares").groupBy(F.col("id").alias("digest"))
    shares = shares.agg(*[F.sum(name).alias(f"more_{name}") for name in MEASURES])
    rows = spark.read.parquet(f"{path}/rows").select("id.*", "lang", *COUNTS, *MEASURES)
    whole_sums = {name: F.col(name) + F.col(f"more_{name}") for name in MEASURES}
    return rows.join(shares, "digest").withColumns(whole_sums).select("id", "lang", *COUNTS, *MEASURES)


def _measured(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Counts, and the share of one part of the model in the perplexities."""
    symbols = np.zeros(256, np.int64)
    symbols[[ord(symbol) for symbol in SYMBOLS]] = 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            texts = Texts(batch.column(2))
            characters = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
            signs = np.append(0, np.cumsum(symbols[texts.data]))
            lengths = np.append(0, np.cumsum(characters[texts.ends] - characters[texts.starts]))
            grams, first = _sequences(texts)
            sums = np.append(0, np.cumsum(shared.value.log_probabilities(grams)))
            surprise, size, words = -np.diff(sums[first]), np.diff(first), np.diff(texts.first)
            none = (size == 0) | (words == 0)
            by = [pa.array(surprise / np.maximum(count, 1), mask=none) for count in (size, words)]
            counts = [
                words, np.diff(lengths[texts.first]), np.diff(signs[texts.offsets]),
                np.array(_repeated_lines(texts), np.int64), _repeated_words(texts),
            ]
            columns = [*batch.columns[:2], *map(pa.array, counts), *by]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang", *COUNTS, *MEASURES])

    kind = docs.schema["id"].dataType.simpleString()
    numbers = [f"{name} bigint" for name in COUNTS] + [f"{name} double" for name in MEASURES]
    schema = ", ".join([f"id {kind}", "lang string", *numbers])
    return docs.select("id", "lang", "text").mapInArrow(run, schema)


def judge_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """Every row's id, counts, `base_failed`, perplexities (as logarithms) and `kept`.

    A text fails the base rules with fewer than LEAST_WORDS words or more than MOST_REPEATED percent
    of them in repeated three-word sequences. Others are kept if both perplexities lie in the bands
    of their language, which such texts set; rows without a language have bands of their own. A null
    text counts as empty and fails.
    """
    spark = docs.sparkSession
    columns = zip((id_column, text_column, lang_column), ("id", "text", "lang"))
    docs = docs.select(*[F.col(f"`{column}`").alias(name) for column, name in columns])
    path = new_run_dir(spark, "quality")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measure_texts(docs, path).withColumn("base_failed", failed).write.parquet(f"{path}/measured")
    measured = spark.read.parquet(f"{path}/measured")

    def quartiles(column: str) -> Column:
        return F.percentile_approx(column, [0.25, 0.5, 0.75], 10_000).alias(f"of_{column}")

    bands = measured.where("not base_failed").groupBy(F.col("lang").alias("of"))
    bands = bands.agg(*map(quartiles, [*MEASURES, "n_words"]))
    judged = measured.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
    wider = F.greatest(F.lit(1.0), F.sqrt(F.col("of_n_words")[1] / F.greatest("n_words", F.lit(1))))

    def inside(column: str) -> Column:
        low, median, high = (F.col(f"of_{column}")[i] for i in range(3))
        width = (high - low) * wider
        return F.coalesce(F.col(column).between(median - BELOW * width, median + ABOVE * width), F.lit(False))

    kept = ~F.col("base_failed") & inside("per_byte") & inside("per_word")
    bands = [f"of_{name}" for name in [*MEASURES, "n_words"]]
    return judged.withColumn("kept", kept).drop("of", "lang", *bands).withColumnRenamed("id", id_column)
