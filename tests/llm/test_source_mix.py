import re
from collections import Counter
from fractions import Fraction

import numpy as np

from lakehold.llm import source_mix


def plain_targets(sizes, weights, total, most):
    """Pour out the total in small portions by weight until every source is full or nothing is left."""
    found = [0.0] * len(sizes)
    while total > 1e-6:
        open_ = [i for i in range(len(sizes)) if found[i] < most * sizes[i] - 1e-9]
        unit = min([total / sum(weights[i] for i in open_)] + [(most * sizes[i] - found[i]) / weights[i] for i in open_])
        for i in open_:
            found[i] += unit * weights[i]
        total -= unit * sum(weights[i] for i in open_)
    return found


def test_targets_equal_pouring_by_weight():
    draw = np.random.default_rng(4)
    for _ in range(50):
        sizes = draw.integers(0, 1000, 9).tolist()
        weights = [(5, 2, 1)[i % 3] for i in range(9)]
        found = source_mix.target_words(sizes, weights, Fraction(3, 2), 2)
        assert sum(found) == Fraction(3, 2) * sum(sizes)
        assert np.allclose([float(f) for f in found], plain_targets(sizes, weights, 1.5 * sum(sizes), 2), atol=1e-3)


def test_quotas_and_permutations_are_exact():
    blocks = np.array([700, 20, 0, 4000, 1])
    quotas = source_mix.split_quotas(blocks, 37, 5)
    assert quotas.sum(axis=0).tolist() == blocks.tolist() and np.ptp(quotas.sum(axis=1)) <= 1 and quotas.min() >= 0
    for count in (1, 2, 3, 16, 17, 1000):
        assert sorted(source_mix.permuted(np.arange(count), count, 3)) == list(range(count))
    assert np.corrcoef(np.arange(1000), source_mix.permuted(np.arange(1000), 1000, 3))[0, 1] < 0.2


def test_the_mix_meets_every_target_and_agrees_when_run_again(spark, scratch):
    # Invented documents: one source with most of them, some small ones, null and empty texts.
    rows = [(i, " ".join(["w"] * (i % 23)), "web" if i % 3 else ["a", "é", None, "b"][i // 3 % 4], i) for i in range(900)]
    rows += [(None, "x y", "web", 0), (5000, None, "c", 0), (5001, " \n", "a", 0), (7, "1 2 3", "b", 7), (7, "1 2 3", "b", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, key int")
    mix, known = source_mix.write_mix(docs, scratch + "/one", 6, columns=["doc_id", "key"])
    dealt, documents = mix.collect(), {r["key"]: r for r in known.collect()}
    assert sorted(str(tuple(r["row"])) for r in documents.values()) == sorted(str((r[0], r[3])) for r in rows)
    sizes, taken, of_source = Counter(), Counter(), Counter()
    for row in rows:
        sizes[row[2]] += len(re.findall(source_mix.WORD, row[1] or ""))
    for row in dealt:
        taken[row["key"]] += row["words"]
        of_source[documents[row["key"]]["source"]] += row["words"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = [(5, 2, 1)[i % 3] for i in range(len(names))]
    want = dict(zip(names, plain_targets([sizes[n] for n in names], weights, 1.5 * sum(sizes.values()), 2)))
    for row in documents.values():
        assert row["source_size"] == sizes[row["source"]] and abs(row["target"] - want[row["source"]]) < 0.01
        assert abs(of_source[row["source"]] - row["target"]) <= 0.5 and taken[row["key"]] <= 2 * row["size"]
    whole = sum(taken[k] in (0, r["size"], 2 * r["size"]) for k, r in documents.items())
    assert whole >= len(documents) - len(names)
    assert {r["shard"] for r in dealt} == set(range(6))
    again, _ = source_mix.write_mix(docs.repartition(5), scratch + "/two", 6, columns=["doc_id", "key"])
    assert sorted(str((r[0], r[1], r[3], r[4])) for r in again.collect()) == sorted(str((r[0], r[1], r[3], r[4])) for r in dealt)
    assert source_mix.mixed_words(docs.limit(0), 4).count() == 0
