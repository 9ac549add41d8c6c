"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.workspace import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (the smallest node that can be reached) of all nodes in `links`.

    `links` has two columns of ids, in any order. Each round ties every node's larger neighbours to
    its smallest one, then its smaller ones, until nothing changes; the rounds needed grow with the
    logarithm of the longest path. Each round is written to the shared folder, so the work survives
    lost executors and no plan grows long. A node with very many links is split by Spark's skew join.
    """
    spark = links.sparkSession
    path = new_run_dir(spark, "components")
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node != to").distinct()
    before, step = None, 0
    while True:
        links.write.parquet(f"{path}/{step}")
        links = spark.read.parquet(f"{path}/{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select("node", F.col("to").alias("component")).union(links.select("to", "to").distinct())
        before = state
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        tied = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        tied = tied.where("node != to").distinct()
        least = tied.groupBy("node").agg(F.min("to").alias("least"))
        joined = tied.join(least, "node")
        links = joined.where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = links.union(least.select("node", "least")).distinct()
        step += 1
