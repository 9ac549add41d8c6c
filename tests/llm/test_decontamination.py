import random

import pyarrow as pa

from lakehold.llm import decontamination, jobs


def found(docs, items):
    return {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.find_items(docs, items).collect()}


def test_documents_with_whole_items_are_found(spark, small_dir):
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in jobs.read_documents(spark, small_dir).collect()}
    rows = jobs.find_leaked_items(spark, small_dir).collect()
    exact = {(i, k) for i, text in texts.items() for k, item in items.items() if item in text}
    assert exact and exact <= {(r["doc_id"], r["item_id"]) for r in rows}
    assert {(r["doc_id"], r["item_id"]) for r in rows if r["edits"] == 0} >= exact
    assert len({r["doc_id"] for r in rows}) < 0.2 * len(texts)


def test_edited_items_reach_the_recall_and_stay_within_the_edits(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    items = {k: [word() for _ in range(rng.randint(14, 60))] for k in range(40)}
    texts, near, far = {}, set(), set()
    for i in range(1000):
        k = i % 40
        passage = list(items[k])
        edits = rng.choice([0, int(0.15 * len(passage)), len(passage) // 2])
        for at in rng.sample(range(len(passage)), edits):
            passage[at] = rng.choice([[], [word()], [passage[at], word()]])
        flat = [w for part in passage for w in (part if isinstance(part, list) else [part])]
        before, after = ([word() for _ in range(rng.randint(0, 80))] for _ in range(2))
        texts[i] = " ".join([*before, *(w.upper() + "," for w in flat), *after])
        (near if edits <= int(0.15 * len(items[k])) else far).add((i, k))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = found(docs, spark.createDataFrame([(k, "\n".join(item)) for k, item in items.items()], "item_id bigint, text string"))
    assert len(near & got.keys()) >= 0.99 * len(near)
    assert not got.keys() - near - far and len(far & got.keys()) < 0.02 * len(far)
    assert all(edits <= 0.15 * len(items[k]) for (_, k), edits in got.items())


def test_no_passage_within_the_edits_is_missed():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    for size in [1, 2, 5, 7, 8, 10, 13, 15, 20, 27, 40, 60]:
        items = [[word() for _ in range(size)] for _ in range(20)]
        index = decontamination.ItemIndex(list(range(20)), [" ".join(item) for item in items])
        texts = []
        for i in range(400):
            passage = [[w] for w in items[i % 20]]
            for at in rng.sample(range(size), int(0.15 * size)):
                passage[at] = rng.choice([[], [word()], [*passage[at], word()]])
            texts.append(" ".join([word(), *sum(passage, []), word()]))
        found, words = decontamination._words(pa.array(texts))
        got = [(row, k) for row, k, *_ in index.search(words, found.first)]
        assert {(i, i % 20) for i in range(400)} <= set(got)
        assert len(got) < 410


def test_case_and_signs_around_words_dont_count(spark):
    items = spark.createDataFrame([(1, "Über den Wolken?"), (2, "ÉCOLE “normale” supérieure…")], "item_id int, text string")
    texts = ["so: »ÜBER den wolken?!...?!« ja", "l’ ——école normale, (((supérieure)))!!!!", "über die Wolken", "=" * 300_000 + " x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert found(docs, items) == {(0, 1): 0, (1, 2): 0}


def test_odd_rows(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, item, 0), (1, item, 0), (2, None, 0), (3, "", 0), (None, item, 0), (4, "a short item", 0), (5, "x" * 200_000 + " " + item, 0)],
        "doc_id bigint, text string, item_id int",
    )
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, ""), (10, "a short item")], "item_id bigint, text string")
    rows = decontamination.find_items(docs, items).collect()
    assert sorted(str(tuple(r)) for r in rows) == sorted(["(1, 7, 0, 10, 0)"] * 2 + ["(None, 7, 0, 10, 0)", "(4, 10, 0, 3, 0)", "(5, 7, 1, 11, 0)"])
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 2, 3]
    assert decontamination.find_items(docs, items.limit(0)).count() == 0
    assert decontamination.find_items(docs.limit(0), items).count() == 0


def test_closest_passage():
    assert decontamination.closest_passage([1, 2, 3, 4], [9, 1, 2, 4, 9]) == (1, 1, 4)
