"""Phrases whose words occur together far more often than by chance.

Phrases are counted as stripes: each prefix keys a counter of the words that follow it. All stripes of
a prefix go to one task, which merges them word by word; those of very common prefixes are dealt to
many tasks by the word that follows. The merged stripes give all that is needed of a phrase: its
extensions, its parts' counts, and the most frequent longer phrase around it.

Phrases are counted by length. One can only be frequent if those without its first and without its
last word are, so longer ones are only counted where both may be. Tasks tell by a filter of fixed size
that holds the frequent phrases one word shorter. It never misses one; if it holds so many that it lets
others pass, these are counted too and found to be rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehold.llm.text_arrays import Texts, sequence_hashes, slices
from lakehold.workspace import new_run_dir

#: Bytes of text whose phrases are counted together.
BLOCK_BYTES = 8 << 20
#: Words of a phrase at most.
MOST_WORDS = 5
#: Bytes of the filter, a power of two.
FILTER_BYTES = 16 << 20
#: Tasks that share a prefix that begins at least one in COMMON of all words' phrases.
PARTS = 1024
COMMON = 1000

# Letters A to Z in lower case, and every sign that ends a piece of text as a line feed.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\x0b\x0c\r")] = 10


def _plain(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("").cast(pa.large_string())
    data = texts.buffers()[2]
    data = _PLAIN[np.frombuffer(data, np.uint8)] if data else np.empty(0, np.uint8)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, texts.buffers()[1], pa.py_buffer(data)], offset=texts.offset)


def _places(phrases: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte and bit of hashed phrases in a filter of `size` bytes."""
    at = (phrases >> np.uint64(3)) & np.uint64(size - 1)
    return at.astype(np.int64), np.uint8(1) << (phrases & np.uint64(7)).astype(np.uint8)


def _filter(stripes: DataFrame, length: int) -> np.ndarray:
    """The filter that holds all phrases of `stripes`. Each part of it is put together by one task."""
    size, part_size = FILTER_BYTES, min(FILTER_BYTES, 1 << 18)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts(_phrases(batch.column(0), batch.column(1)))
            at, bit = _places(sequence_hashes(texts.hashes(), length)[texts.first[:-1]], size)
            columns = [pa.array(at // part_size), pa.array((at % part_size).astype(np.int32)), pa.array(bit.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "at", "bit"])

    def part(rows: pa.Table) -> pa.Table:
        held = np.zeros(part_size, np.uint8)
        held[rows["at"].to_numpy()] = rows["bits"].to_numpy()
        return pa.table({"part": rows["part"][:1], "held": [held.tobytes()]})

    bits = stripes.select("prefix", "next").mapInArrow(places, "part bigint, at int, bit int")
    bits = bits.groupBy("part", "at").agg(F.bit_or("bit").alias("bits"))
    held = np.zeros(size, np.uint8)
    for row in bits.groupBy("part").applyInArrow(part, "part bigint, held binary").collect():
        held[row["part"] * part_size : (row["part"] + 1) * part_size] = np.frombuffer(row["held"], np.uint8)
    return held


def _phrases(prefixes: pa.Array, nexts: pa.Array) -> pa.Array:
    return pc.if_else(pc.equal(prefixes, ""), nexts, pc.binary_join_element_wise(prefixes, nexts, " "))


def _starts(texts: Texts, words: np.ndarray, length: int, held: np.ndarray | None) -> np.ndarray:
    """Words that a phrase of `length` words starts with, within a piece, and whose shorter phrases are held."""
    if length == 1:
        return np.arange(len(words))
    breaks = np.append(0, np.cumsum(texts.data == 10))
    piece = breaks[texts.starts] + texts.row_of_words()
    at, bit = _places(sequence_hashes(words, length - 1), len(held))
    known = held[at] & bit > 0
    inner = max(len(words) - length + 1, 0)
    return np.flatnonzero((piece[:inner] == piece[length - 1 :]) & known[:inner] & known[1 : inner + 1])


def _stripes(docs: DataFrame, length: int, known: Broadcast | None) -> DataFrame:
    """Stripes of the phrases of `length` words in (lang, text) rows, a few for each prefix and block of text."""
    parts = np.uint64(PARTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, common = known.value if known else (None, None)
        for batch in slices(batches, size=BLOCK_BYTES):
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                texts = Texts(_plain(batch.column(1).filter(pc.equal(langs, lang))))
                words = texts.hashes()
                start = _starts(texts, words, length, held)
                if not len(start):
                    continue
                _, first, counts = np.unique(sequence_hashes(words, length)[start], return_index=True, return_counts=True)
                start = start[first]
                part = (words[start + length - 1] % parts).astype(np.int32)
                prefix = sequence_hashes(words, length - 1)[start] if length > 1 else np.zeros(len(start), np.uint64)
                if length > 1:
                    part[~np.isin(prefix, common)] = 0
                order = np.lexsort((part, prefix))
                start, part, prefix, counts = start[order], part[order], prefix[order], counts[order]
                new = np.flatnonzero(np.append(True, (np.diff(part) != 0) | (prefix[1:] != prefix[:-1])))
                ends = pa.array(np.append(new, len(start)).astype(np.int32))
                data = texts.data.tobytes()
                before = [_words(texts, data, start[new] + i) for i in range(length - 1)]
                columns = {
                    "lang": pa.array([lang]).take(pa.array(np.zeros(len(new), np.int32))),
                    "prefix": pc.binary_join_element_wise(*before, " ") if before else pa.array([""] * len(new)),
                    "part": pa.array(part[new]),
                    # As one text, which takes half the room of a list; no word has a space.
                    "nexts": pc.binary_join(pa.ListArray.from_arrays(ends, _words(texts, data, start + length - 1)), " "),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, "lang string, prefix string, part int, nexts string, counts array<int>")


def _words(texts: Texts, data: bytes, places: np.ndarray) -> pa.Array:
    spans = zip(texts.starts[places].tolist(), texts.ends[places].tolist())
    return pa.array([data[start:end] for start, end in spans], pa.binary()).cast(pa.string())


def _common(stripes: DataFrame, words: int, length: int) -> np.ndarray:
    """Hashes of phrases that at least one in COMMON words begins: no more than COMMON."""
    rows = stripes.where(F.col("count") >= max(1, words // COMMON)).select("prefix", "next").collect()
    texts = Texts(pa.array([f"{row['prefix']} {row['next']}" for row in rows], pa.string()))
    return sequence_hashes(texts.hashes(), length)[texts.first[:-1]]


def count_phrases(docs: DataFrame, path: str, least: int) -> DataFrame:
    """Every phrase of 1 to MOST_WORDS words that occurs at least `least` times in the texts of a language.

    `docs` has `lang` and `text`, without nulls. Returns `lang`, `prefix`, `next` (the last word), `length`,
    `count` and `words`, which is how many words the language has in all. Counts are exact. The counts are
    written to `path`.
    """
    spark, docs = docs.sparkSession, docs.select("lang", "text")
    known, found = None, []
    for length in range(1, MOST_WORDS + 1):
        stripes = _stripes(docs, length, known).repartition("lang", "prefix", "part")
        cells = stripes.select("lang", "prefix", "part", F.inline(F.arrays_zip(F.split("nexts", " "), "counts")).alias("next", "n"))
        cells = cells.groupBy("lang", "prefix", "part", "next").agg(F.sum("n").alias("count")).drop("part")
        # All words are kept, as their counts add up to the size of the language.
        cells.where(F.col("count") >= (1 if length == 1 else least)).write.parquet(f"{path}/length-{length}")
        merged = spark.read.parquet(f"{path}/length-{length}")
        if length == 1:
            sizes = merged.groupBy("lang").agg(F.sum("count").alias("words"))
            words = sizes.agg(F.sum("words")).first()[0] or 0
            merged = merged.where(F.col("count") >= least)
        found.append(merged.withColumn("length", F.lit(length)))
        if length < MOST_WORDS:
            known = spark.sparkContext.broadcast((_filter(merged, length), _common(merged, words, length)))
    return reduce(DataFrame.union, found).join(sizes, "lang")


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def find_collocations(docs: DataFrame, path: str | None = None, least: int = 100, best: int = 2000) -> DataFrame:
    """The phrases of each language that most exceed what their parts' counts would give by chance.

    A phrase has 2 to MOST_WORDS words within a piece of text and occurs `a` >= `least` times. It is cut
    where chance explains it best: `l` and `r` are the counts of its parts, `n` is the number of words, and
    `score` is 1000 * a * n / (l * r), rounded down. Phrases that only occur within a longer one are left
    out. Returns the `best` of each language by score, then count, then text. Letters A to Z count as
    lower case. A null text has no words, a null language counts as `und`; repeated rows count each time.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    path = path or new_run_dir(docs.sparkSession, "phrases")
    stripes = count_phrases(docs, path, least)
    phrase = F.when(F.col("length") == 1, F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    stripes = stripes.select("lang", phrase.alias("phrase"), "prefix", "length", F.col("count").alias("a"), F.col("words").alias("n"))
    words, of_length = F.split("phrase", " "), F.col("length")
    longer = stripes.where("length > 1")
    # The most frequent extension to the right is the largest cell of a phrase's own stripe.
    around = longer.select("lang", F.col("prefix").alias("phrase"), "a").union(
        longer.select("lang", _part(words, F.lit(2), of_length - 1).alias("phrase"), "a")
    )
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    alone = longer.drop("prefix").join(around, ["lang", "phrase"], "left").where("most is null or most < a").drop("most")
    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), of_length - 1)))
    cuts = cuts.withColumn("first", _part(words, F.lit(1), F.col("k"))).withColumn("rest", _part(words, F.col("k") + 1, of_length - F.col("k")))
    counts = stripes.select("lang", "phrase", "a")
    cuts = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Up to 38 digits, more than counts of a trillion trillion words could need.
    a, n, l, r = (F.col(name).cast("decimal(17,0)") for name in ("a", "n", "l", "r"))
    scored = cuts.withColumn("above", (a * n * 1000).cast("decimal(38,0)")).withColumn("below", (l * r).cast("decimal(38,0)"))
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    scored = scored.groupBy("lang", "phrase", "a", "n").agg(lowest)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = scored.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
