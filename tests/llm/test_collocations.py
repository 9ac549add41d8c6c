import random
import re
from collections import Counter

from lakehold.llm import collocations


def expected(rows, least, best):
    counts = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        n = sum(count for phrase, count in found.items() if len(phrase) == 1)
        held = {p for p, a in found.items() if len(p) > 1 and a >= least}
        covered = set()
        for longer in held:
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    if found[longer] >= found[longer[i : i + size]]:
                        covered.add(longer[i : i + size])
        scored = []
        for phrase in held - covered:
            a, cuts = found[phrase], []
            for k in range(1, len(phrase)):
                l, r = found[phrase[:k]], found[phrase[k:]]
                cuts.append((1000 * a * n // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), a, l, r, n, score))
        for rank, (_, _, phrase, a, l, r, n, score) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), a, l, r, n, score))
    return sorted(out)


def test_phrases_equal_those_counted_by_hand(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 3000)
    draw = random.Random(2)
    words = ["new", "York", "city", "a", "a", "the", "é", "naïve", "x\x01y", "of", "rain"]
    rows = []
    for i in range(400):  # invented texts of few words, so that many phrases repeat
        text = "".join(draw.choice(words) + draw.choice([" ", "  ", "\t", " ", ". ", "\n", ", New York City "]) for _ in range(draw.randrange(40)))
        rows.append((draw.choice(["en", "en", "de", None]), text))
    rows += [("en", None), ("fr", ""), (None, " ,. "), ("en", "a " * 3000), ("de", "z")]
    docs = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], "lang string, text string, count int")
    for least, best, size in ((5, 60, 1 << 20), (1, 10_000, 1 << 20), (5, 60, 4)):  # the last filter is nearly full
        monkeypatch.setattr(collocations, "FILTER_BYTES", size)
        monkeypatch.setattr(collocations, "COMMON", 1000 if least > 1 else 20)
        found = collocations.find_collocations(docs.repartition(4), least=least, best=best)
        assert sorted(map(tuple, found.collect())) == expected(rows, least, best)
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_scores_of_very_large_counts_are_exact(spark, monkeypatch):
    a, n, l, r = 9_999_999_999_999, 99_999_999_999_999, 10_000_000_000_019, 99_999_999_999_971
    rows = [("en", "", "x", 1, l, n), ("en", "", "y", 1, r, n), ("en", "x", "y", 2, a, n)]
    stripes = spark.createDataFrame(rows, "lang string, prefix string, next string, length int, count bigint, words bigint")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: stripes)
    found = collocations.find_collocations(spark.createDataFrame([("en", "")], "lang string, text string"))
    assert tuple(found.first()) == ("en", 1, "x y", a, l, r, n, 1000 * a * n // (l * r))
