"""Scalar column expressions. They stay inside Spark's generated code: no Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directory name that Hive-style partitioning gives a null partition value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_code(c: Column | str) -> Column:
    """Code text with surrounding white space removed and letters upper-cased.

    Used for currencies (``eur`` and ``EUR `` are ``EUR``) and store codes.
    Null stays null.
    """
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant cut down to the start of its UTC hour."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def record_key(c: Column | str, name: str = "record key") -> Column:
    """The record key as plain decimal text; a null key fails the query."""
    c = _col(c)
    return F.when(c.isNull(), F.raise_error(F.lit(f"null {name}"))).otherwise(
        c.cast("string")
    )


def partition_path(name: str, c: Column | str | None = None) -> Column:
    """Hive-style directory name ``name=value``; null values get the default name."""
    value = _col(c if c is not None else name).cast("string")
    return F.concat(F.lit(f"{name}="), F.coalesce(value, F.lit(DEFAULT_PARTITION)))


def hidden_path(rel_path: Column | str) -> Column:
    """True when any component of a ``/``-separated relative path starts with a dot."""
    return _col(rel_path).rlike(r"(^|/)\.")


def top_component(rel_path: Column | str) -> Column:
    """First component of a relative path."""
    return F.split_part(_col(rel_path), F.lit("/"), F.lit(1))


def extension_of(rel_path: Column | str) -> Column:
    """Lower-cased text after the last dot of the file name; empty when there is none."""
    name = F.regexp_extract(_col(rel_path), r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))


def json_value_type(variant: Column) -> Column:
    """JSON type name of a VARIANT value: array, boolean, null, number, object or string."""
    t = F.schema_of_variant(variant)
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )
