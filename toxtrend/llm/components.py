"""Connected components of a link table, by stars.

Two steps alternate: every node hands its larger neighbours to its smallest one, then its smaller
neighbours.  Each step keeps the components and never adds links; after a few rounds each
component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """One step over links (a > b); ``larger`` picks the neighbours that are handed over."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    smallest = both.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
    handed = both.join(smallest, "a")
    if larger:
        moved = handed.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = handed.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            smallest.select("a", F.col("root").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node that has a link.

    ``links`` has two columns of one orderable type, in either direction, with repeats and loops
    allowed.  Each round is written to ``folder``, which cuts the lineage.
    """
    spark = links.sparkSession
    x, y = links.columns
    links = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b").distinct()
    before, number = None, 0
    while True:
        links.write.parquet(f"{folder}/round-{number}")
        links = spark.read.parquet(f"{folder}/round-{number}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, number = state, number + 1
        links = _hand_over(_hand_over(links, larger=True), larger=False)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
