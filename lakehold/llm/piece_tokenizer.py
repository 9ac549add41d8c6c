"""Exact encoding and decoding of texts with a SentencePiece BPE model.

A merge-type vocabulary has exactly one segmentation in which every two neighbouring tokens are
compatible, that is, merging their joined text from single characters gives the same two tokens
back. The encoder searches for it from the left: it takes the longest vocabulary entry at each
position (found by an Aho-Corasick pass), checks it against the token before, falls back to shorter
entries, and steps back where none fits, never entering a position twice once it has failed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Spaces with the letters, or with the signs and digits, that follow them. No entry of a vocabulary
#: that was trained on text split by white space and script reaches over the end of such a chunk, so
#: each is encoded alone. The encoder refuses a model for which that doesn't hold.
OTHER = r"\x00-\x40\x5b-\x60\x7b-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u206f"
CHUNK = re.compile(rf"{SPACE}*(?:[^{OTHER}{SPACE}]+|[{OTHER}]+)|{SPACE}+")
#: Chunks and token pairs that a worker remembers. Chunks not met again among so many are forgotten.
CACHED_CHUNKS = 150_000
LONGEST_CACHED = 40
CACHED_PAIRS = 200_000
#: Tokens in one Arrow batch of results, so that long documents don't pile up in memory.
TOKENS_PER_BATCH = 2_000_000


class PieceEncoder:
    """Encodes text to the ids that the sentencepiece library gives, without begin or end ids.

    The model must be of type BPE with byte fallback, identity normalisation and a leading space
    added to each text. Anything else is refused when the encoder is made.
    """

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = {
            i
            for i in range(library.get_piece_size())
            if library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)
        }
        self.ids = {library.id_to_piece(i): i for i in range(library.get_piece_size()) if i not in special}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(library.is_byte(i) for i in self.byte_ids):
            raise ValueError("the model has no byte fallback")
        if not all(CHUNK.fullmatch(piece) for piece in self.ids):
            raise ValueError("the model has entries that reach over a space or from letters to signs")
        if library.normalize(" ﬁ  x") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}x":
            raise ValueError("the model normalises its input")
        reachable = [piece for piece in self.ids if len(piece) == 1 or self.merged(piece) == [piece]]
        self.matcher = ahocorasick.Automaton()
        for piece in reachable:
            self.matcher.add_word(piece, (len(piece) - 1, piece))
        self.matcher.make_automaton()
        entries = set(reachable)
        self.shorter = {
            piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in entries), None)
            for piece in reachable
        }
        self.pairs: dict[tuple[str, str], bool] = {}
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.chunks: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours from single characters on, best score first, leftmost among equals."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def segmented(self, chunk: str) -> list[int]:
        """The ids of the compatible segmentation of a text whose characters are all in the vocabulary."""
        if chunk in self.shorter:
            return [self.ids[chunk]]
        shorter, pairs = self.shorter, self.pairs
        size = len(chunk)
        longest: list[str | None] = [None] * (size + 1)
        for end, (before, piece) in self.matcher.iter(chunk):
            longest[end - before] = piece  # ends come in order, so the last is the longest
        failed = 0  # one bit for each position
        tokens: list[str] = []
        at, last, piece = 0, "", longest[0]
        while at < size:
            while piece is not None:
                pair = last, piece
                fits = pairs[pair] if pair in pairs else self.compatible(pair)
                if fits and not failed >> at + len(piece) & 1:
                    break
                piece = shorter[piece]
            if piece is not None:
                tokens.append(piece)
                at += len(piece)
                last, piece = piece, longest[at]
                continue
            if not tokens:
                raise ValueError(f"no compatible segmentation of {chunk[:80]!r}")
            failed |= 1 << at
            piece = tokens.pop()
            at -= len(piece)
            last, piece = tokens[-1] if tokens else "", shorter[piece]
        return [self.ids[piece] for piece in tokens]

    def compatible(self, pair: tuple[str, str]) -> bool:
        """Whether merging the joined text of two tokens gives the same two; nothing precedes the first token."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        fits = self.pairs[pair] = not pair[0] or self.merged(pair[0] + pair[1]) == [*pair]
        return fits

    def chunk_ids(self, chunk: str) -> tuple[int, ...]:
        ids = self.older.get(chunk) or self.new_ids(chunk)
        if len(chunk) <= LONGEST_CACHED:
            if len(self.chunks) >= CACHED_CHUNKS:
                self.chunks, self.older = {}, self.chunks
            self.chunks[chunk] = ids
        return ids

    def new_ids(self, chunk: str) -> tuple[int, ...]:
        if self.characters.issuperset(chunk):
            return tuple(self.segmented(chunk))
        found: list[int] = []
        start = 0
        for i, character in enumerate(chunk):
            if character not in self.characters:
                found += self.segmented(chunk[start:i]) if i > start else []
                found += [self.byte_ids[byte] for byte in character.encode()]
                start = i + 1
        if start < len(chunk):
            found += self.segmented(chunk[start:])
        return tuple(found)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        if text:
            for chunk in CHUNK.findall(SPACE + text.replace(" ", SPACE)):
                ids += self.chunks.get(chunk) or self.chunk_ids(chunk)
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids) if ids else ""


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PieceEncoder:
    """One encoder for each worker process, kept from task to task."""
    return PieceEncoder(model)


def encode_and_decode(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's token ids, and the text that those ids decode to.

    Returns one row for every input row: the id column, `ids` (array of int) and `decoded`. A null
    or empty text has no ids and decodes to an empty text. Other columns are ignored.

    `model` is the content of the model file (under a megabyte), which goes to the workers with the
    function. Texts are encoded where they are read: nothing is shuffled.
    """
    fields = [(id_column, docs.schema[id_column].dataType.simpleString()), ("ids", "array<int>"), ("decoded", "string")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            start, waiting, ids, sizes, decoded = 0, 0, [], [], []
            keys, texts = batch.column(0), batch.column(1)
            for row in range(batch.num_rows):
                found = encoder.encode(texts[row].as_py() or "")
                ids.append(pa.array(found, pa.int32()))
                sizes.append(len(found))
                decoded.append(encoder.decode(found))
                waiting += len(found)
                if waiting >= TOKENS_PER_BATCH or row == batch.num_rows - 1:
                    yield _result(keys.slice(start, row + 1 - start), ids, sizes, decoded, fields)
                    start, waiting, ids, sizes, decoded = row + 1, 0, [], [], []

    columns = [F.col(f"`{id_column}`"), F.col(f"`{text_column}`").cast("string")]
    return docs.select(*columns).mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in fields))


def _result(keys, ids, sizes, decoded, fields) -> pa.RecordBatch:
    offsets = [0]
    for size in sizes:
        offsets.append(offsets[-1] + size)
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays(ids))
    return pa.RecordBatch.from_arrays([keys, lists, pa.array(decoded, pa.string())], [name for name, _ in fields])


def token_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Token count of every document, with SHA-256 digests of its ids and of the decoded text."""
    coded = encode_and_decode(docs, model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
