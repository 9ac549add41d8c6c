import hashlib
import os
import random

import pytest

from lakehold.llm import jobs, piece_tokenizer


@pytest.fixture(scope="module")
def encoder():
    return piece_tokenizer.PieceEncoder(jobs.tokenizer_model())


def test_ids_equal_the_library_on_made_up_texts(encoder):
    rng = random.Random(7)
    signs = " " * 8 + "abcdefgint the\n\t▁éß中😀\x00<0x41>_1²٣,."
    pieces = list(encoder.shorter)
    for _ in range(3000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, 60)))
        joined = "".join(rng.choice(pieces) for _ in range(4)).replace("▁", " ")
        assert encoder.encode(text) == encoder.library.encode(text)
        assert encoder.encode(joined) == encoder.library.encode(joined)


@pytest.mark.parametrize("text", ["", " ", " " * 40_000, "a" * 40_000, "中" * 999, "</s><s><unk>", "\n\n"])
def test_odd_texts(encoder, text):
    ids = encoder.encode(text)
    assert ids == encoder.library.encode(text)
    assert encoder.decode(ids) == encoder.library.decode(encoder.library.encode(text))


def test_documents_equal_the_library(spark, small_dir, encoder):
    docs = jobs.read_documents(spark, small_dir)
    rows = {r["doc_id"]: r for r in jobs.encode_corpus(spark, small_dir).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = encoder.library.encode(text)
        assert rows[doc_id]["n_tokens"] == len(ids)
        assert rows[doc_id]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[doc_id]["decoded_sha256"] == hashlib.sha256(encoder.library.decode(ids).encode()).hexdigest()


def test_null_repeated_and_extra_columns(spark):
    rows = [(1, None, "x"), (1, "a b", "y"), (1, "a b", "y"), (None, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    got = piece_tokenizer.encode_and_decode(docs, jobs.tokenizer_model()).collect()
    assert sorted((r["decoded"], len(r["ids"])) for r in got) == [("", 0), ("", 0), ("a b", 2), ("a b", 2)]
    assert piece_tokenizer.token_digests(docs.limit(0), jobs.tokenizer_model()).count() == 0
