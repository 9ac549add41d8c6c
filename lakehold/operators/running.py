"""Running totals over tables of any size, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(rows: DataFrame, path: str, within: str, order: list[str], amount: str) -> DataFrame:
    """Add what `amount` sums to over the earlier rows of the same group (`before`) and over the group (`total`).

    Groups are rows with the same `within`, null included; `order` sorts each group, nulls first.
    The sorted rows are written to `path`, in parts of about equal size whatever the groups are;
    totals of whole parts are then added to those within a part. So a group may hold any share of
    all rows. Rows that are equal in `order` are told apart by where they were read.

    `amount` must not be null. An empty table gives no rows. `rows` should come from stored files, as
    Spark reads them twice: first to find the bounds of the parts.
    """
    keys = [within, *order, "_tie"]
    placed = rows.withColumn("_tie", F.monotonically_increasing_id())
    placed = placed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
    placed = placed.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    placed.write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    sums = stored.groupBy(F.col(within).alias("_group"), F.col("_part").alias("_of")).agg(F.sum(amount).alias("_sum"))
    group = Window.partitionBy("_group")
    earlier = group.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_group", "_of", F.sum("_sum").over(earlier).alias("_parts"), F.sum("_sum").over(group).alias("total"))
    above = Window.partitionBy(within, "_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return (
        stored.withColumn("_rows", F.sum(amount).over(above))
        .join(sums, F.col(within).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn("before", F.coalesce("_parts", zero) + F.coalesce("_rows", zero))
        .drop("_group", "_of", "_parts", "_rows", "_part", "_at")
    )
