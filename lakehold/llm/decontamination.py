"""Find benchmark items in documents, also with some words changed, added or left out.

An item that may have n edits is cut into n + 1 pieces of equal length. Each edit spoils one piece at
most, so every passage within the edits has one of them word for word, and none is missed. Pieces are
looked up at every word of the documents; where one occurs, the edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.text_arrays import Texts, sequence_hashes, slices, whole
from lakehold.workspace import new_run_dir

#: Edits allowed, as a share of an item's words.
EDITS = 0.15
#: Bytes of item text that are looked for in one pass over the documents.
BLOCK_BYTES = 20_000_000

_LETTERS = np.ones(256, bool)
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = False
#: Signs beyond ASCII: Latin ones, dashes, quotes and dots, and those of East Asian texts.
_SIGNS = "[\u00a1\u00a7\u00ab\u00b4\u00b6\u00b7\u00bb\u00bf\u2010-\u205e\u3001-\u3003\u3008-\u3011\uff01-\uff0f\uff1a-\uff1f]"
_TABLE_SHIFT = np.uint64(64 - 20)


def most_edits(size: int) -> int:
    """Edits allowed in an item of `size` words."""
    return int(EDITS * size)


def _words(texts: pa.Array) -> tuple[Texts, np.ndarray]:
    """Texts with the hashes of their words, without case and the signs around them."""
    found = Texts(pc.replace_substring_regex(pc.utf8_lower(texts), _SIGNS, "'"))
    found.strip(_LETTERS)
    return found, found.hashes()


@dataclass
class Pieces:
    """Pieces of one length, in the order of their hashes: the items they are from, and where they begin there.

    `table` tells by the first bits of a hash whether any piece may have it.
    """

    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    table: np.ndarray


class ItemIndex:
    """The pieces of items, for one pass over the documents."""

    def __init__(self, ids: list, texts: list[str]):
        found, words = _words(pa.array(texts, pa.string()))
        self.items = [(i, words[a:b]) for i, a, b in zip(ids, found.first, found.first[1:]) if b > a]
        places: dict[int, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(self.items):
            pieces = most_edits(len(item)) + 1
            length = len(item) // pieces
            places.setdefault(length, []).extend((k, i * len(item) // pieces) for i in range(pieces))
        edges = np.cumsum([0, *(len(item) for _, item in self.items)])
        words = np.concatenate([item for _, item in self.items]) if self.items else words
        self.pieces: dict[int, Pieces] = {}
        for length, of_length in places.items():
            items, offsets = np.array(of_length, np.int64).T
            hashes = sequence_hashes(words, length)[edges[items] + offsets]
            order = np.argsort(hashes)
            table = np.zeros(1 << 20, bool)
            table[hashes >> _TABLE_SHIFT] = True
            self.pieces[length] = Pieces(hashes[order], items[order], offsets[order], table)

    def candidates(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Row, item number and the word that the item would begin at, for each piece in the texts."""
        for length, pieces in self.pieces.items():
            if len(words) < length:
                continue
            hashes = sequence_hashes(words, length)
            at = np.flatnonzero(pieces.table[hashes >> _TABLE_SHIFT] & whole(first, length))
            low, high = (np.searchsorted(pieces.hashes, hashes[at], side) for side in ("left", "right"))
            for place, start, end in zip(*(values[high > low].tolist() for values in (at, low, high))):
                row = int(np.searchsorted(first, place, "right")) - 1
                for k, offset in zip(pieces.items[start:end].tolist(), pieces.offsets[start:end].tolist()):
                    yield row, k, place - offset

    def search(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item number, first and last word (exclusive, within the text) and edits of each passage found."""
        seen: set[tuple[int, int, int]] = set()
        found: set[tuple[int, int, int, bool]] = set()
        for row, k, at in self.candidates(words, first):
            if (row, k, at) in seen:
                continue
            seen.add((row, k, at))
            passage = self.verified(words, int(first[row]), int(first[row + 1]), k, at)
            if passage:
                ends = {(row, k, passage[0], False), (row, k, passage[1], True)}
                if found.isdisjoint(ends):
                    yield row, k, *passage
                found |= ends

    def verified(self, words: np.ndarray, low: int, high: int, k: int, start: int) -> tuple[int, int, int] | None:
        """The closest passage to item k near `start`, in words from `low`, if few enough edits make it the item."""
        item = self.items[k][1]
        size, most = len(item), most_edits(len(item))
        if start >= low and start + size <= high and np.array_equal(words[start : start + size], item):
            return start - low, start - low + size, 0
        begin, end = max(low, start - most), min(high, start + size + most)
        text = words[begin:end]
        if np.isin(item, text).sum() < size - most:
            return None
        edits, start, end = closest_passage(item.tolist(), text.tolist())
        return (begin - low + start, begin - low + end, edits) if edits <= most else None


def closest_passage(item: list, text: list) -> tuple[int, int, int]:
    """The fewest edits (of whole words) that make a passage of `text` equal `item`, with its start and end."""
    row = [(0, i) for i in range(len(text) + 1)]
    for word in item:
        above, row = row, [(row[0][0] + 1, row[0][1])]
        for i, other in enumerate(text):
            changed = above[i][0] + (word != other), above[i][1]
            left_out = above[i + 1][0] + 1, above[i + 1][1]
            added = row[i][0] + 1, row[i][1]
            row.append(min(changed, left_out, added))
    end = min(range(len(row)), key=lambda i: row[i][0])
    return row[end][0], row[end][1], end


def find_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each passage of `docs` that is an item of `items` (item_id, text) with at most EDITS of its words edited.

    Returns the id column, `item_id`, `start` and `end` (in words, end exclusive) and `edits`. Case
    and signs around words, however many, don't count. Null texts and items without a word match nothing; items of a
    few words allow no edits. The items go to the workers in blocks of BLOCK_BYTES, each of which takes a
    pass.
    """
    items = items.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    columns = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    kinds = columns.schema["id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"id {kinds[0]}, item_id {kinds[1]}, start int, end int, edits int"
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().toArrow()
        part = columns.mapInArrow(_searcher(rows), schema)
        found = part if found is None else found.union(part)
    return found.withColumnRenamed("id", id_column)


def _searcher(rows: pa.Table):
    kind, rows = rows.schema.field("item_id").type, [column.to_pylist() for column in rows.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(*rows) if rows[0] else None
        for batch in slices(batches) if index else ():
            texts, words = _words(batch.column(1))
            found = list(index.search(words, texts.first))
            row, item, *places = zip(*found) if found else [()] * 5
            ids = pa.array([index.items[k][0] for k in item], kind)
            columns = [batch.column(0).take(pa.array(row, pa.int64())), ids, *(pa.array(p, pa.int32()) for p in places)]
            if found:
                yield pa.RecordBatch.from_arrays(columns, ["id", "item_id", "start", "end", "edits"])

    return run


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of `docs` in which no item is found; rows without an id are kept.

    Items of very few words can stand in a text by chance, and count all the same.
    """
    path = new_run_dir(docs.sparkSession, "contaminated")
    find_items(docs, items, id_column).select(id_column).distinct().write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    return docs.join(found, id_column, "left_anti").select(*[f"`{name}`" for name in docs.columns])
