"""Passages that occur more than once in a corpus, found by factoring texts against each other.

As in Relative Lempel-Ziv parsing, the corpus is its own reference, but texts aren't parsed greedily:
equal blocks and windows are counted, which finds the same passages. The reference is indexed
in blocks cut by content: among the eight-word sequences inside every window, the one with the
smallest hash is the window's anchor, and a block is a run of windows with one anchor. Equal windows
have equal anchors wherever they stand, so looking a block's anchor up finds all places that it can
match.

Where a block occurs again as a whole, all its windows are repeated: consecutive ones are a factor
of the text, however long. Only where texts begin to differ, at the boundaries of factors, does an
anchor come with different blocks, and there the windows are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.text_arrays import Texts, sequence_hashes, slices, whole

#: Words of a repeated passage at least.
WINDOW_WORDS = 35
ANCHOR_WORDS = 8


def _blocks(texts: Texts, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position of the first word, number of windows and anchor of every block.

    A window's anchor is the leftmost of the smallest, and a block ends where that moves on, so that
    a word repeated over and over gives a block for each window.
    """
    windows = np.flatnonzero(whole(texts.first, WINDOW_WORDS))
    if not len(windows):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    least, place = sequence_hashes(words, ANCHOR_WORDS), np.arange(len(words))
    reach, span = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while reach < span:  # the smallest of `reach` sequences, doubled until they span a window
        step = min(reach, span - reach)
        smaller = np.flatnonzero(least[step:] < least[:-step])
        least[smaller], place[smaller] = least[smaller + step], place[smaller + step]
        reach += step
    place = place[windows]
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (np.diff(windows) > 1)]))
    return windows[first], np.diff(np.append(first, len(windows))), least[windows[first]]


def _indexed(docs: DataFrame) -> DataFrame:
    """The blocks of every text: `anchor`, `block` (a hash of its windows), `key`, `start` and `windows`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column(1))
            words = texts.hashes()
            first, windows, anchors = _blocks(texts, words)
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(sequence_hashes(words, WINDOW_WORDS), out=sums[1:])
            row = np.searchsorted(texts.first, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors.view(np.int64)),
                    pa.array((sums[first + windows] - sums[first]).view(np.int64)),
                    batch.column(0).take(pa.array(row)),
                    pa.array((first - texts.first[row]).astype(np.int32)),
                    pa.array(windows.astype(np.int32)),
                ],
                ["anchor", "block", "key", "start", "windows"],
            )

    return docs.select("key", "text").mapInArrow(run, "anchor bigint, block bigint, key bigint, start int, windows int")


def _windows(marked: DataFrame) -> DataFrame:
    """`window` (a hash), `key` and `start` of each window in the marked blocks of (key, text, marks, ...) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column(1))
            hashes = sequence_hashes(texts.hashes(), WINDOW_WORDS)
            row, start = _marked_windows(batch.column(2))
            found = hashes[texts.first[row] + start].view(np.int64)
            columns = [pa.array(found), batch.column(0).take(pa.array(row)), pa.array(start.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["window", "key", "start"])

    return marked.mapInArrow(run, "window bigint, key bigint, start int")


def _marked_windows(marks: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and first word of all windows in lists of (start, windows)."""
    flat, row = marks.flatten(), pc.list_parent_indices(marks).to_numpy()
    start, count = (flat.field(i).to_numpy().astype(np.int64) for i in range(2))
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(row, count), np.repeat(start, count) + within


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Each `key` of (key, text, ...) rows with `marks`: runs of windows, as (start, windows), that occur elsewhere too.

    Runs of one key don't overlap. Keys without any are left out.
    """
    blocks = _indexed(docs)
    ends = F.min("block").alias("low"), F.max("block").alias("high")
    places = blocks.groupBy("anchor").agg(F.count("*").alias("places"), *ends)
    places = places.where("places > 1").select("anchor", (F.col("low") == F.col("high")).alias("alike"))
    found = blocks.join(places, "anchor").select("key", "start", "windows", "alike")
    mark = F.struct("start", "windows")
    differing = found.where("not alike").groupBy("key").agg(F.collect_list(mark).alias("marks"))
    # All columns stay, so that Spark can use one shuffle of the texts for this join and the caller's.
    others = [name for name in docs.columns if name not in ("key", "text")]
    windows = _windows(docs.join(differing, "key").select("key", "text", "marks", *others))
    often = windows.groupBy("window").agg(F.count("*").alias("places")).where("places > 1").select("window")
    single = windows.join(often, "window").select("key", "start", F.lit(1).alias("windows"))
    runs = found.where("alike").select("key", "start", "windows").union(single)
    return runs.groupBy("key").agg(F.collect_list(mark).alias("marks"))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's id, `n_words`, `n_removed` and `kept_text`, its words without repeated passages.

    A word goes if it is in a sequence of WINDOW_WORDS words that also starts at another place, in
    the same text or any other; every copy goes, the first included. The kept words are joined by
    single spaces. Texts with fewer words keep them all; a null text has none. Equal rows count as
    copies of each other.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"))
    docs = docs.select(F.xxhash64("id", "text").alias("key"), "text", "id")
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column(1))
            row, start = _marked_windows(batch.column(2))
            edges = np.zeros(len(texts.starts) + 1, np.int64)
            np.add.at(edges, texts.first[row] + start, 1)
            np.add.at(edges, texts.first[row] + start + WINDOW_WORDS, -1)
            gone = np.cumsum(edges[:-1]) > 0
            data, kept = texts.data.tobytes(), []
            for i in range(batch.num_rows):
                words = slice(texts.first[i], texts.first[i + 1])
                left = np.flatnonzero(~gone[words]) + texts.first[i]
                places = zip(texts.starts[left].tolist(), texts.ends[left].tolist())
                kept.append(b" ".join([data[start:end] for start, end in places]))
            counts = np.diff(texts.first), np.diff(np.append(0, np.cumsum(gone))[texts.first])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"],
            )

    marked = docs.join(repeated_windows(docs), "key", "left").select("id", "text", "marks")
    cleaned = marked.mapInArrow(run, f"id {kind}, n_words bigint, n_removed bigint, kept_text string")
    return cleaned.withColumnRenamed("id", id_column)


def passage_digests(docs: DataFrame) -> DataFrame:
    """Word counts and a digest of what is left of every document."""
    left = F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", left)
