"""A table of the rows in a lake's CSV files, kept current from the files that a sync changes.

Data files end in ``.csv``, in any case, and have no header; files and folders
that start with a dot don't count. A good line has five fields: an id, a label,
a name, an amount with two decimals, and a day. Each stored row names its file
and line, so a file's rows can be replaced without reading any other file. Other
lines that aren't empty are stored beside them, as the table's quarantine.

Files are dealt to a fixed number of partitions by a hash of their path, and only
partitions with changed files are rewritten. What a sync is about to copy is
stored before it starts, so a run that stops is made up for by the next one.
"""

from __future__ import annotations

import io
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from lakehold.functions.columns import partition_path
from lakehold.operators import file_tree, keyed
from lakehold.paths import HadoopPaths
from lakehold.plans.sales_tables import write_once

PARTITIONS = 64
LINES_PER_BATCH = 10_000

COLUMNS = ["rel_path", "line_no", "id", "label", "name", "amount", "day"]
SPEC = keyed.KeyedSpec(
    key="rel_path",
    partition="bucket",
    ordering="line_no",
    schema=StructType(
        [
            StructField("bucket", IntegerType()),
            StructField("rel_path", StringType()),
            StructField("line_no", LongType()),
            StructField("id", LongType()),
            StructField("label", StringType()),
            StructField("name", StringType()),
            StructField("amount", DoubleType()),
            StructField("day", DateType()),
            StructField("bad_line", StringType()),
        ]
    ),
)

# The table after a sync, in DuckDB SQL over the two listings of files with their content.
DATA_ROWS_SQL = r"""
WITH lake AS (
    SELECT rel_path, content FROM source_files WHERE NOT is_dir
    UNION ALL
    SELECT rel_path, content FROM lake_files
    WHERE NOT is_dir AND rel_path NOT IN (SELECT rel_path FROM source_files WHERE NOT is_dir)
),
files AS (
    SELECT rel_path, string_split(try(decode(content)), chr(10)) AS lines FROM lake
    WHERE lower(rel_path) LIKE '%.csv' AND NOT regexp_matches(rel_path, '(^|/)\.')
),
numbered AS (SELECT rel_path, unnest(range(1, len(lines) + 1)) AS line_no, lines FROM files),
fields AS (SELECT rel_path, line_no, string_split(lines[line_no], ',') AS f FROM numbered)
SELECT rel_path, line_no, TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS label, f[3] AS name,
       TRY_CAST(f[4] AS DOUBLE) AS amount, TRY_CAST(f[5] AS DATE) AS day
FROM fields
WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+\.[0-9]{2}')
  AND regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[5] AS DATE) IS NOT NULL
"""


def _read_lines(root: str):
    filesystem, join = file_tree._filesystem, file_tree._join

    def run(batches):
        import pandas as pd

        fs, base = filesystem(root)
        for pdf in batches:
            for rel_path in pdf["rel_path"]:
                try:
                    stream = io.BufferedReader(fs.open_input_file(join(base, rel_path)))
                except FileNotFoundError:  # it could not be copied, which the next sync tries again
                    continue
                with stream:
                    lines, first = [], 1
                    for line in stream:
                        lines.append(line.removesuffix(b"\n").decode("utf-8", "replace"))
                        if len(lines) == LINES_PER_BATCH:
                            yield pd.DataFrame({"rel_path": rel_path, "line_no": range(first, first + len(lines)), "line": lines})
                            lines, first = [], first + len(lines)
                    if lines:
                        yield pd.DataFrame({"rel_path": rel_path, "line_no": range(first, first + len(lines)), "line": lines})

    return run


def _parse(lines: DataFrame) -> DataFrame:
    """Lines with their fields, or with themselves as ``bad_line``; empty ones are left out."""
    field = F.split("line", ",", -1)
    number, amount, day = (F.get(field, F.lit(i)) for i in (0, 3, 4))
    good = (
        (F.size(field) == 5)
        & number.rlike(r"^[0-9]+\z") & number.try_cast("bigint").isNotNull()
        & amount.rlike(r"^[0-9]+\.[0-9]{2}\z")
        & day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & day.try_cast("date").isNotNull()
    )
    values = {
        "id": number.try_cast("bigint"), "label": F.get(field, F.lit(1)), "name": F.get(field, F.lit(2)),
        "amount": amount.try_cast("double"), "day": day.try_cast("date"),
    }
    values = [F.when(good, value).alias(name) for name, value in values.items()]
    return lines.where("line != ''").select("rel_path", "line_no", *values, F.when(~good, F.col("line")).alias("bad_line"))


def _is_data_file():
    return ~F.col("is_dir") & F.lower("rel_path").endswith(".csv")


def _bucket():
    return F.pmod(F.xxhash64("rel_path"), F.lit(PARTITIONS)).cast("int").alias("bucket")


def _replace_files(spark: SparkSession, lake_root: str, files: DataFrame, table: str) -> None:
    """Read the named files again and put their rows in place of those that the table has of them."""
    dirs = [r[0] for r in files.select(_bucket()).distinct().select(partition_path("bucket")).collect()]
    lines = file_tree._spread(files.select("rel_path")).mapInPandas(
        _read_lines(lake_root), "rel_path STRING, line_no BIGINT, line STRING"
    )
    rows = _parse(lines).select(_bucket(), "*")
    stored = sorted(set(dirs) & set(HadoopPaths(spark, table).list_names(table, dirs_only=True)))
    if stored:
        others = keyed.read_partitions(spark, table, SPEC, stored).join(files.select("rel_path"), "rel_path", "left_anti")
        rows = rows.unionByName(others)
    keyed.replace_partitions(spark, rows, table, SPEC, dirs)


def load_lake_files(spark: SparkSession, lake_root: str, table: str) -> None:
    """Build the table from all data files of the lake."""
    files = file_tree.list_tree(spark, lake_root).where(_is_data_file())
    _replace_files(spark, lake_root, files, table)


def sync_and_load(spark: SparkSession, source_root: str, lake_root: str, table: str) -> int:
    """Sync the lake with the source tree, then read the data files that were missing or modified; returns how many.

    Nothing in the lake is deleted. Without changes, the table keeps all its files.
    """
    fs, changes = HadoopPaths(spark, table), f"{table}/{keyed.BOOKKEEPING}/changes"
    keyed.finish_stopped_commits(fs, table)
    src, dst = file_tree.list_pair(spark, source_root, lake_root)
    write_once(spark, file_tree.diff(spark, source_root, lake_root, src, dst), f"{changes}/{uuid.uuid4().hex}")
    # Also those of runs that stopped before they had loaded what they copied.
    open_changes = [name for name in fs.list_names(changes) if ".attempt-" not in name]
    plan = spark.read.parquet(*[f"{changes}/{name}" for name in open_changes])
    plan = plan.where(F.col("status").isin("missing", "modified", "created")).dropDuplicates(["rel_path"])
    file_tree.apply_plan(spark, source_root, lake_root, plan).write.parquet(f"{table}/{keyed.BOOKKEEPING}/copied/{uuid.uuid4().hex}")
    files = plan.where(_is_data_file())
    count = files.count()
    if count:
        _replace_files(spark, lake_root, files, table)
    for name in open_changes:
        fs.rename(f"{changes}/{name}", f"{table}/{keyed.BOOKKEEPING}/loaded/{name}")
    return count


def read_rows(spark: SparkSession, table: str) -> DataFrame:
    """The good lines of all data files."""
    return keyed.read_snapshot(spark, table, SPEC).where("bad_line is null").select(*COLUMNS)


def read_bad_lines(spark: SparkSession, table: str) -> DataFrame:
    """The quarantine: ``rel_path``, ``line_no`` and ``bad_line``."""
    return keyed.read_snapshot(spark, table, SPEC).where("bad_line is not null").select("rel_path", "line_no", "bad_line")
