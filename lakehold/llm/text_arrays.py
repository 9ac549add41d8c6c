"""Words of many texts at once, as numpy arrays over Arrow's text buffers.

A word is a run of bytes other than the space and the control characters from tab to carriage
return. Words and word sequences are compared by 64-bit hashes; among a billion different ones, two
share a hash with a probability of about three in a hundred.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a single longer text is handled alone.
SLICE_BYTES = 500_000
#: Texts handled at once at most.
SLICE_ROWS = 1 << 14

_BREAK = np.zeros(256, bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTOR, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all the others; no two become equal."""
    values = values ^ (values >> np.uint64(32))
    values *= _STEP
    values ^= values >> np.uint64(29)
    values *= _FACTOR
    return values ^ (values >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, which bounds the memory that arrays take."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(sizes, dtype=np.int64) - sizes) // size + np.arange(len(sizes)) // SLICE_ROWS
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()  # else a worker keeps the most it has ever held


class Texts:
    """The words of an array of texts; a null text has none.

    `starts` and `ends` are byte positions of words in `data`, `first[i]` to `first[i + 1]` are the
    words of text i, and `offsets` are the byte positions of texts.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.fill_null("").cast(pa.large_string())
        raw = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8)[raw[0] : raw[-1]] if data else np.empty(0, np.uint8)
        self.offsets = raw - raw[0]
        size = len(data)
        self.data = np.zeros(size + 8, np.uint8)  # room to read eight bytes from any position
        self.data[:size] = _LOWER[data] if lower else data
        inside = np.zeros(size + 2, bool)
        inside[1:-1] = ~_BREAK[data]
        starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < size)]
        starts[edges] = inside[edges + 1]
        ends[edges - 1] = inside[edges]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def trim(self, letters: np.ndarray, signs: int = 3) -> None:
        """Leave up to `signs` bytes that aren't letters off both ends of each word, which keeps one byte at least."""
        for _ in range(signs):
            self.starts = self.starts + ((self.ends > self.starts + 1) & ~letters[self.data[self.starts]])
            self.ends = self.ends - ((self.ends > self.starts + 1) & ~letters[self.data[self.ends - 1]])

    def strip(self, letters: np.ndarray) -> None:
        """Leave all bytes that aren't letters off both ends of each word; of a word without letters, the first byte stays."""
        places = np.append(np.flatnonzero(letters[self.data[: self.offsets[-1]]]), len(self.data))
        first = places[np.searchsorted(places, self.starts)]
        last = places[np.searchsorted(places, self.ends) - 1]
        some = first < self.ends
        self.starts, self.ends = np.where(some, first, self.starts), np.where(some, last, self.starts) + 1

    def row_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """A hash of each word, or of each of the given byte ranges."""
        starts, ends = (self.starts, self.ends) if starts is None else (starts, ends)
        eight = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        left = ends - starts
        found = mixed(left.astype(np.uint64) + _STEP)
        todo, at = np.flatnonzero(left > 0), starts
        while len(todo):
            rest = left[todo]
            value = eight[at[todo]]
            short = np.minimum(rest, 8).astype(np.uint64)
            value &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * short)
            found[todo] = mixed((found[todo] * _FACTOR) ^ mixed(value + _STEP))
            left, at = left - 8, at + 8
            todo = todo[rest > 8]
        return found


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every `length` consecutive words, as many as there are words.

    Those near the end of the array, or that reach into the next text, mean nothing; see `whole`.
    """
    total, done = np.zeros(len(words), np.uint64), 0
    power, size, factor = words, 1, _FACTOR
    while size <= length:
        if length & size:
            total = total * factor
            total[: len(words) - done] += power[done:]
            done += size
        if size * 2 <= length:
            doubled = power * factor
            doubled[: max(len(words) - size, 0)] += power[size:]
            power = doubled
            factor = np.uint64(int(factor) * int(factor) & 0xFFFFFFFFFFFFFFFF)
        size *= 2
    return mixed(total)


def whole(first: np.ndarray, length: int) -> np.ndarray:
    """For each word whether `length` words from it on lie in its text; `first` as in Texts."""
    last = np.repeat(first[1:], np.diff(first))
    return np.arange(first[-1]) + length <= last
