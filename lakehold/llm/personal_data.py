"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything here is a column expression, so texts are searched where they are read and never leave
the JVM. Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A found text needs this score. A pattern alone gives a kind's own score, a word of its context
#: within NEARBY characters adds CONTEXT_SCORE.
LEAST_SCORE = 0.5
CONTEXT_SCORE = 0.3
NEARBY = 40
#: Positions are summed up in runs of so many matches, which keeps the work in proportion to the text.
RUN = 500


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _octets(found: Column) -> Column:
    """Every part of a dotted number is at most 255, leading zeros allowed."""
    return F.forall(F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)


def _luhn(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _mod97(found: Column) -> Column:
    """The check of international account numbers: the first four signs go last, A to Z count as 10 to 35."""
    account = F.replace(found, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substring(account, 5, 34), F.substring(account, 1, 4)), "")
    rest = F.aggregate(
        signs,
        F.lit(0),
        lambda rest, sign: F.when(sign == "", rest).otherwise(
            F.when(sign < "A", rest * 10 + F.ascii(sign) - 48).otherwise(rest * 100 + F.ascii(sign) - 55) % 97
        ),
    )
    return rest == 1


@dataclass(frozen=True)
class Kind:
    name: str
    #: Java pattern. Possessive repeats and the looks behind let it give up on a run of signs at once.
    pattern: str
    score: float
    confirm: Callable[[Column], Column] = lambda found: F.lit(True)
    #: A text without this sign isn't searched.
    needs: str = ""
    context: list[str] = field(default_factory=list)


#: Characters of an account number (IBAN) by country. Without them, a number would run on into capitals behind it.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_OF_KNOWN_LENGTH = "|".join(
    rf"(?:{countries.replace(' ', '|')})..(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items()
)

KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.7,
        needs="@",
        context=["mail", "contact", "write"],
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        _octets,
        needs=".",
        context=["ip", "host", "server", "address"],
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, _luhn, context=["card", "visa", "karte", "carte", "tarjeta"]),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.6,
        lambda found: F.length(_digits(found)).between(9, 15),
        needs="+",
        context=["phone", "tel", "call", "mobile"],
    ),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_OF_KNOWN_LENGTH}|.{{4}}(?: ?[A-Z0-9]){{11,30}})(?![A-Za-z0-9])",
        0.7,
        _mod97,
        context=["iban", "account", "konto", "compte", "cuenta"],
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.3,
        needs="-",
        context=["ssn", "social security"],
    ),
]
#: These kinds are told by their pattern and checksum alone, so their context never drops a span.
BASE_KINDS = ["email", "ip", "card", "phone"]


def _matches(text: Column, kind: Kind) -> Column:
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(F.contains(text, F.lit(kind.needs)), found) if kind.needs else found


def _judged(kind: Kind, found: Column, before: Column, after: Column) -> Column:
    """The score of a match, or null if its check fails or it scores too low."""
    near = F.lower(F.concat_ws(" ", F.right(before, F.lit(NEARBY)), F.left(after, F.lit(NEARBY))))
    context = F.rlike(near, F.lit("|".join(rf"\b{word}" for word in kind.context)))
    score = F.when(context, kind.score + CONTEXT_SCORE).otherwise(kind.score)
    return F.when(kind.confirm(found) & (score >= LEAST_SCORE), score)


def _spans(kind: Kind, matches: Column, gaps: Column) -> Column:
    """Spans of one kind from its matches and the texts between them."""
    steps = F.transform(
        matches,
        lambda found, i: F.struct(
            F.length(F.get(gaps, i)).alias("gap"),
            F.length(found).alias("size"),
            _judged(kind, found, F.get(gaps, i), F.get(gaps, i + 1)).alias("score"),
        ),
    )
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / RUN).cast("int")), lambda i: i * RUN + 1)
    span = "struct<start:int,end:int,score:double>"

    def placed(steps: Column) -> Column:
        lengths = F.transform(
            runs,
            lambda first: F.aggregate(F.slice(steps, first, F.lit(RUN)), F.lit(0), lambda at, s: at + s["gap"] + s["size"]),
        )
        return F.flatten(
            F.transform(
                runs,
                lambda first, i: F.aggregate(
                    F.slice(steps, first, F.lit(RUN)),
                    F.struct(
                        F.aggregate(F.slice(lengths, F.lit(1), i), F.lit(0), lambda at, n: at + n).alias("at"),
                        F.array().cast(f"array<{span}>").alias("spans"),
                    ),
                    lambda done, s: F.struct(
                        (done["at"] + s["gap"] + s["size"]).alias("at"),
                        F.concat(
                            done["spans"],
                            F.array(
                                F.struct(
                                    (done["at"] + s["gap"]).alias("start"),
                                    (done["at"] + s["gap"] + s["size"]).alias("end"),
                                    s["score"].alias("score"),
                                )
                            ),
                        ).alias("spans"),
                    ),
                    lambda done: done["spans"],
                ),
            )
        )

    found = F.transform(
        F.filter(placed(steps), lambda s: s["score"].isNotNull()),
        lambda s: F.struct(F.lit(kind.name).alias("kind"), s["start"], s["end"], s["score"]),
    )
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(F.size(matches) > 0, found).otherwise(empty)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The spans of personal data in every document.

    Returns one row for every input row: the id column and `personal_data`, an array of (kind,
    start, end, score) ordered by KINDS and then by start. A null or empty text has none. Spans of
    one kind don't overlap, those of two kinds may. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    found = found.select("id", "text", *[_matches(text, kind).alias(kind.name) for kind in KINDS])
    gaps = {k.name: F.when(F.size(k.name) > 0, F.split(text, k.pattern, -1)).alias(f"{k.name}_gaps") for k in KINDS}
    found = found.select("id", *gaps, *gaps.values())
    spans = [_spans(kind, F.col(kind.name), F.col(f"{kind.name}_gaps")) for kind in KINDS]
    return found.select(F.col("id").alias(id_column), F.concat(*spans).alias("personal_data"))


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with each found text replaced by its kind in brackets, as in [email].

    Kinds are replaced one after the other, in the order of KINDS. A null text stays null.
    """
    columns = [f"`{name}`" for name in docs.columns]
    longest = max(map(len, docs.columns))
    found, gaps = "found".ljust(longest + 1, "_"), "gaps".ljust(longest + 1, "_")  # longer than any column's name
    for kind in KINDS:
        text = F.col(f"`{text_column}`")
        marked = docs.withColumn(found, _matches(text, kind))
        marked = marked.withColumn(gaps, F.when(F.size(found) > 0, F.split(text, kind.pattern, -1)))
        replaced = F.when(F.col(gaps).isNotNull(), _redacted(kind, found, gaps)).otherwise(text)
        docs = marked.withColumn(text_column, replaced).select(*columns)
    return docs


def _redacted(kind: Kind, matches: str, gaps: str) -> Column:
    """The text put together again from the columns of matches and of the text between them."""

    def part(gap: Column, i: Column) -> Column:
        found = F.coalesce(F.get(matches, i), F.lit(""))
        judged = _judged(kind, found, gap, F.coalesce(F.get(gaps, i + 1), F.lit("")))
        return F.concat(gap, F.when((found != "") & judged.isNotNull(), F.lit(f"[{kind.name}]")).otherwise(found))

    return F.array_join(F.transform(gaps, part), "")


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Counts of the kinds told by pattern and checksum, a digest of their spans, and all spans as text."""
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"].isin(BASE_KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(docs).select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )
