import random
import re

import numpy as np
import pyarrow as pa

from lakehold.llm import text_arrays

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_words_and_sequences_equal_plain_python():
    rng = random.Random(5)
    parts = ["a", "B", "é", "😀", " ", "\n", "\t", "\x0b", "\x85", "\xa0", "longer-than-eight-bytes", "a" * 17, "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(400)] + [None, "", " ", "x"]
    words = [WORD.findall(text or "") for text in texts]
    found = text_arrays.Texts(pa.array(texts).slice(0))
    data = found.data.tobytes()
    flat = [data[start:end].decode() for start, end in zip(found.starts, found.ends)]
    assert flat == [word for text in words for word in text]
    assert list(np.diff(found.first)) == list(map(len, words))
    hashes = found.hashes()
    assert len({*zip(flat, hashes.tolist())}) == len({*flat}) == len({*hashes.tolist()})
    for length in (1, 2, 3, 5, 7, 35):
        keep = text_arrays.whole(found.first, length)
        plain = [" ".join(text[i : i + length]) for text in words for i in range(len(text) - length + 1)]
        got = text_arrays.sequence_hashes(hashes, length)[keep].tolist()
        assert len(plain) == len(got)
        assert len({*zip(plain, got)}) == len({*plain}) == len({*got})


def test_slices_keep_all_rows():
    texts = [None, "a" * 9_000_000, "", "b" * 10, "c" * 4_000_000, None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(texts)], ["id", "text"])
    parts = list(text_arrays.slices(iter([batch, batch.slice(0, 0)])))
    assert [i for part in parts for i in part.column(0).to_pylist()] == list(range(6))
    assert len(parts) > 2
    assert list(text_arrays.Texts(batch.column(1).slice(2, 2)).first) == [0, 0, 1]
