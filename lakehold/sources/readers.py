"""Readers. Each returns a lazy DataFrame; nothing is collected to the driver.

Paths may be bare (resolved against the cluster's default file system) or
carry a scheme such as ``file://`` or ``hdfs://``; Hadoop's file-system layer
resolves them.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from lakehold.operators.json_lines import is_blank, is_json_object
from lakehold.paths import HadoopPaths
from lakehold.workspace import shared_root

# CSV dialect for text that must survive a round trip: RFC 4180 quoting (a quote
# inside a field is doubled), white space is kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The same for files whose fields may hold line breaks. Such a file can't be split, so one task reads it.
CSV_TEXT_OPTIONS = {**CSV_OPTIONS, "multiLine": "true"}


def read_csv(
    spark: SparkSession,
    uri: str,
    infer: bool = True,
    schema: StructType | str | None = None,
    multi_line: bool = False,
    **options,
) -> DataFrame:
    """CSV with a header. Types are inferred from all rows unless a schema is given.

    Inference costs an extra pass over the data; pass ``schema`` for large
    inputs. Set ``multi_line`` if fields can hold line breaks; without it, large
    files are read by several tasks.
    """
    reader = spark.read.options(**{**(CSV_TEXT_OPTIONS if multi_line else CSV_OPTIONS), **options})
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(uri)


def read_csv_strings(spark: SparkSession, uri: str, **options) -> DataFrame:
    """CSV with a header and no inference: every column is a string."""
    return read_csv(spark, uri, infer=False, **options)


def with_inferred_types(texts: DataFrame) -> DataFrame:
    """Give every text column the narrowest type that all its values fit; without any value it stays text.

    Columns of other types stay as they are. One aggregate over stored rows, where the CSV reader's own inference would
    parse the files a second time (with line breaks in fields, file by file).
    """
    day = r"^\d{4}-\d{2}-\d{2}$"
    kinds = ["int", "bigint", "double", "boolean", "date", "timestamp"]
    names, fits = [name for name, kind in texts.dtypes if kind == "string"], []
    for name in names:
        value = F.col(f"`{name}`")
        for kind in kinds:
            parsed = F.when(value.rlike(day), value).try_cast(kind) if kind == "date" else value.try_cast(kind)
            fits.append(F.bool_and(F.when(value.isNotNull(), parsed.isNotNull())))
    found = iter(texts.agg(*[fit.alias(str(i)) for i, fit in enumerate(fits)]).first())
    types = {name: next((k for k, fit in [(k, next(found)) for k in kinds] if fit), "string") for name in names}
    return texts.withColumns({name: F.col(f"`{name}`").cast(kind) for name, kind in types.items()})


def read_json_lines(
    spark: SparkSession,
    uri: str,
    schema: StructType | str | None = None,
    corrupt_column: str = "_corrupt_record",
    recursive: bool = True,
) -> DataFrame:
    """One JSON object per line; any other line keeps its whole text in ``corrupt_column``, the last column.

    Blank lines are skipped. With ``recursive`` every file below ``uri`` is read,
    however deep (upload folders are named by date, not ``column=value``).
    """
    option = "true" if recursive else "false"
    if schema is None:
        inferred = spark.read.option("recursiveFileLookup", option).option("columnNameOfCorruptRecord", corrupt_column).json(uri).schema
        schema = StructType([f for f in inferred.fields if f.name != corrupt_column])
    lines = spark.read.option("recursiveFileLookup", option).text(uri)
    lines = lines.where(~is_blank(F.col("value"))).select("value", is_json_object(F.col("value")).alias("good"))
    record = F.from_json(F.when(F.col("good"), F.col("value")), schema).alias("record")
    return lines.select(record, F.when(~F.col("good"), F.col("value")).alias(corrupt_column)).select("record.*", corrupt_column)


def read_format(spark: SparkSession, uri: str, fmt: str, **options) -> DataFrame:
    """Read ``uri`` in one of csv, json, parquet or orc."""
    if fmt == "csv":
        return read_csv_strings(spark, uri, **{"multi_line": True, **options})
    if fmt == "json":
        return read_json_lines(spark, uri)
    return spark.read.options(**options).format(fmt).load(uri)
def ship_side_file(spark: SparkSession, local_path: str) -> str:
    """Make a file that only the driver can see readable by every executor.

    The file is shipped with ``addFile`` under a name unique to this call (a
    second file with the same base name would otherwise fail that and every
    later job of the session). In local mode the shipped copy is read directly;
    on a cluster it is also staged into the shared working folder, because a
    scan needs one path that the driver and all executors resolve alike.
    Returns the path to read.
    """
    unique = f"{uuid.uuid4().hex[:12]}-{os.path.basename(local_path)}"
    holder = tempfile.mkdtemp(prefix="lakehold-ship-")
    shipped = os.path.join(holder, unique)
    shutil.copyfile(local_path, shipped)
    spark.sparkContext.addFile(shipped)
    if spark.sparkContext.master.startswith("local"):
        return "file://" + SparkFiles.get(unique)
    target = f"{shared_root(spark)}/lakehold-side-files/{unique}"
    fs = HadoopPaths(spark, target)
    jvm = spark._jvm
    fs._fs.copyFromLocalFile(jvm.org.apache.hadoop.fs.Path("file://" + shipped), jvm.org.apache.hadoop.fs.Path(target))
    return target


def read_side_file(spark: SparkSession, local_path: str, **csv_options) -> DataFrame:
    """Ship a driver-local CSV file and read it with a header and inferred types."""
    return read_csv(spark, ship_side_file(spark, local_path), infer=True, **csv_options)


_PANDAS_DTYPES = {
    LongType: "Int64",
    IntegerType: "Int32",
    ShortType: "Int16",
    ByteType: "Int8",
    DoubleType: "Float64",
    FloatType: "Float32",
    BooleanType: "boolean",
    StringType: "string",
}


def from_pandas(spark: SparkSession, pdf: pd.DataFrame, schema: StructType) -> DataFrame:
    """Turn a small driver-side pandas frame into a distributed table.

    Columns are first converted to pandas' nullable types, so a missing number
    or text becomes null (never NaN or the text ``nan``) and an integer column
    with gaps stays an integer. The conversion goes through Arrow.
    """
    frame = pdf.copy()
    for f in schema.fields:
        dtype = _PANDAS_DTYPES.get(type(f.dataType))
        if dtype is not None:
            frame[f.name] = frame[f.name].astype(dtype)
    conf = "spark.sql.execution.arrow.pyspark.enabled"
    previous = spark.conf.get(conf, "false")
    spark.conf.set(conf, "true")
    try:
        return spark.createDataFrame(frame[schema.fieldNames()], schema=schema)
    finally:
        spark.conf.set(conf, previous)
