import hashlib
import random
import re

from lakehold.llm import jobs, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True,
        "ip": all(int(part) <= 255 for part in found.split(".")) if kind == "ip" else None,
        "card": 13 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain_spans(text):
    """Spans of the four kinds by a plain search."""
    return [
        (kind, m.start(), m.end())
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]


def written(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def check(rows, texts):
    for row in rows:
        spans = plain_spans(texts[row["doc_id"]])
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(s[0] == kind for s in spans) for kind in PATTERNS]
        assert row["base_sha256"] == hashlib.sha256(written(spans).encode()).hexdigest()
        assert row["spans"].startswith(written(spans))


def test_documents_equal_a_plain_search(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in jobs.read_documents(spark, small_dir).collect()}
    rows = jobs.find_corpus_personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts)
    check(rows, texts)


def test_made_up_texts_equal_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["a@b.cd", "x.y@z-1.example.com_q@w.io", "1.2.3.4", "0255.1.1.1.9", "999.1.1.1", "4111 1111-1111 1111", "é😀", "@", ".", "+", "-"]
    parts += ["+49 (30) 123 456-78", "12", "4111111111111111", " ", "\n", "٣", "99999999999.1.1.1", "%"]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for i in range(1500)}
    texts |= {-1: None, -2: "", -3: "1.2.3.4 " * 3000, -4: "7" * 30_000, -5: "a" * 30_000, -6: "1 " * 30_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    check(personal_data.personal_data_digests(docs).collect(), texts)


def test_checksum_and_context_decide_on_further_kinds(spark):
    """The numbers are public examples, not anyone's."""
    rows = [
        (1, "IBAN GB82 WEST 1234 5698 7654 32.", "iban:5:32"),
        (2, "IBAN GB82 WEST 1234 5698 7654 33.", ""),
        (3, "her SSN: 219-09-9999", "ssn:9:20"),
        (4, "part 219-09-9999 is out", ""),
    ]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id bigint, text string")
    assert {r["doc_id"]: r["spans"] for r in personal_data.personal_data_digests(docs).collect()} == {i: s for i, _, s in rows}


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "to a@b.cd and c@d.ef, 999.1.1.1 or 1.2.3.4", "k"), (1, None, "k"), (None, "", None), (2, "no data", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, email string")
    got = personal_data.redact_personal_data(docs)
    assert got.columns == docs.columns
    assert [r["text"] for r in got.collect()] == ["to [email] and [email], 999.1.1.1 or [ip]", None, "", "no data"]
    assert personal_data.redact_personal_data(docs.limit(0)).count() == 0


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers, followed by capitals, digits or nothing.
    texts = ["IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "konto GB82WEST12345698765432 OK 12", "compte FR14 2004 1010 0505 0001 3M02 606"]
    rows = [(i, text) for i, text in enumerate([*texts, "IBAN DE89 3704 0044 0532 0130 01 BIC COBADEFFXXX"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = [r["text"] for r in personal_data.redact_personal_data(docs).orderBy("doc_id").collect()]
    assert all(number not in text for number, text in zip(("DE89", "GB82", "FR14"), left))
    assert "BIC COBADEFFXXX" in left[0] and "OK 12" in left[1] and "0130 01" in left[3]


def test_redaction_leaves_other_columns_alone(spark):
    # The address is made up for the test.
    docs = spark.createDataFrame([("write to a.b@example.org now", 1, 2, 3)], "text string, _found int, _gaps int, found_ int")
    assert [tuple(r) for r in personal_data.redact_personal_data(docs).collect()] == [("write to [email] now", 1, 2, 3)]
