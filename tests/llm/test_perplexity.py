import os
import re
from collections import Counter

import numpy as np

from lakehold.llm import jobs, perplexity

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(character in "#*$%&|<>" for character in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def counts(row):
    return tuple(row[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))


def test_documents_keep_clean_prose(spark):
    texts = {r["doc_id"]: r["text"] for r in jobs.read_documents(spark, DATA).collect()}
    rows = jobs.judge_corpus_quality(spark, DATA).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, *_, repeated = found = plain_counts(texts[row["doc_id"]])
        assert counts(row) == found
        assert row["base_failed"] == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (row["kept"] and row["base_failed"])
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{DATA}/labels.parquet").collect()}
    judged = [(labels.get(row["doc_id"]), row["kept"]) for row in rows if not row["base_failed"]]
    assert np.mean([kept for quality, kept in judged if quality == 1]) > 0.98
    assert np.mean([kept for quality, kept in judged if quality == 0]) < 0.7


def test_probabilities_sum_to_one(spark, monkeypatch):
    docs = spark.createDataFrame([("abracadabra " * 5,), ("a bad cab",), (None,), ("é",)], "text string")
    found = []
    for most in (1000, 12):
        monkeypatch.setattr(perplexity, "PART_SEQUENCES", most)
        parts = list(perplexity.fit_model(docs))
        assert (len(parts) > 1) == (most == 12)
        for context in (b"abra", b"zzzz", b" bad"):
            grams = np.array([int.from_bytes(context + bytes([last])) for last in range(256)], np.uint64)
            found.append(sum(part.log_probabilities(grams) for part in parts))
            assert abs(np.exp(found[-1]).sum() - 1) < 0.01
    assert np.allclose(found[:3], found[3:])


def test_verdicts_dont_depend_on_the_size_of_parts(spark, small_dir, monkeypatch):
    docs = jobs.read_documents(spark, small_dir)
    docs = docs.union(docs.limit(5))
    found = []
    for most in (4_000_000, 20_000):
        monkeypatch.setattr(perplexity, "PART_SEQUENCES", most)
        rows = perplexity.judge_quality(docs).collect()
        found.append(sorted((r["doc_id"], r["kept"], round(r["per_byte"] or 0, 4), round(r["per_word"] or 0, 3)) for r in rows))
    assert len(found[0]) == docs.count()
    assert found[0] == found[1]


def test_every_part_has_sequences(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "PART_SEQUENCES", 12)
    docs = spark.createDataFrame([("abracadabra " * 5,), ("a bad cab",)], "text string")
    parts = list(perplexity.fit_model(docs))
    assert len(parts) > 1
    assert all(len(part.orders[-1].grams) for part in parts)
    assert [part.pairs.start for part in parts[1:]] == [part.pairs.stop for part in parts[:-1]]


def test_empty_texts_among_prose_fail(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, prose, "en"), (2, "", "en"), (3, None, "en")], "doc_id bigint, text string, lang string")
    assert {r["doc_id"]: r["kept"] for r in perplexity.judge_quality(docs).collect()} == {1: True, 2: False, 3: False}


def test_odd_rows(spark):
    texts = [None, "", "\n\n", "a\n a\na\na ", "x" * 300_000, "é é é é", "same line\nsame line\n \n "]
    docs = spark.createDataFrame([(i, text, None, 1) for i, text in enumerate(texts)], "doc_id bigint, text string, lang string, kept int")
    rows = perplexity.judge_quality(docs).collect()
    assert {row["doc_id"]: counts(row) for row in rows} == {i: plain_counts(text) for i, text in enumerate(texts)}
    assert not any(row["kept"] for row in rows)
    assert perplexity.judge_quality(docs.limit(0)).count() == 0
