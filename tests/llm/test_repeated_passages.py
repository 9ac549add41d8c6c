import hashlib
import random
import re
from collections import Counter

from lakehold.llm import jobs, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SIZE = repeated_passages.WINDOW_WORDS


def plain(texts):
    """Words, removed words and digest of what is left of each text, by counting all windows."""
    words = [WORD.findall(text or "") for text in texts]
    seen = Counter(tuple(text[i : i + SIZE]) for text in words for i in range(len(text) - SIZE + 1))
    for text in words:
        gone = set()
        for i in range(len(text) - SIZE + 1):
            if seen[tuple(text[i : i + SIZE])] > 1:
                gone.update(range(i, i + SIZE))
        left = " ".join(word for i, word in enumerate(text) if i not in gone)
        yield len(text), len(gone), hashlib.sha256(left.encode()).hexdigest()


def check(rows, docs):
    want = sorted((str(key), *found) for (key, _), found in zip(docs, plain([text for _, text in docs])))
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows) == want


def test_documents_equal_counting_all_windows(spark, small_dir):
    docs = [(r["doc_id"], r["text"]) for r in jobs.read_documents(spark, small_dir).collect()]
    check(jobs.remove_corpus_repeats(spark, small_dir).collect(), docs)


def test_made_up_texts_equal_counting_all_windows(spark):
    rng = random.Random(2)
    word = lambda: rng.choice("abcdefghij") + rng.choice("abcdefghij")
    passages = [[word() for _ in range(size)] for size in (34, 35, 36, 50, 90, 200)]
    texts = []
    for _ in range(300):
        parts = [[word() for _ in range(rng.randint(0, 50))], rng.choice(passages)[rng.randint(0, 20) :], [word()] * rng.choice([0, 0, 3, 80])]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", " \t "]).join(w for part in parts for w in part))
    texts += [None, "", " ", "é " * 35, "ß " * 36, texts[0], "x" * 100_000, " ".join(map(str, range(60_000)))]
    docs = [(i, text) for i, text in enumerate(texts)] + [(0, texts[0]), (None, texts[3]), (5, None), (5, "other")]
    frame = spark.createDataFrame([(*row, 1) for row in docs], "doc_id bigint, text string, key int")
    check(repeated_passages.passage_digests(frame).collect(), docs)
    assert repeated_passages.passage_digests(frame.limit(0)).count() == 0
