"""Column expressions shared by the jobs; all built from pyspark.sql.functions."""

from lakehold.functions.columns import (
    extension_of,
    hidden_path,
    json_value_type,
    normalized_code,
    partition_path,
    record_key,
    top_component,
    utc_date,
    utc_hour,
)

__all__ = [
    "extension_of",
    "hidden_path",
    "json_value_type",
    "normalized_code",
    "partition_path",
    "record_key",
    "top_component",
    "utc_date",
    "utc_hour",
]
