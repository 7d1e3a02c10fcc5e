"""Connected groups of linked ids, computed as repeated grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlab.session import new_run_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _toward_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each neighbour of a node to the least id among the node and its neighbours.

    ``larger_only`` moves the neighbours above the node, otherwise the node and
    those below it. Alternating the two turns every group into a star around
    its least id.
    """
    near = _both_ways(links) if larger_only else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = near.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select("b", F.col("least"))
    else:
        moved = moved.select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least"))
    return (moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def least_linked(links: DataFrame) -> DataFrame:
    """For links (a, b) between long ids: each linked id as ``a`` with the least id of its group as ``b``.

    The least ids themselves have no row. Every step is written to the shared
    work folder, which cuts the lineage; only counts and checksums of links
    reach the driver.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "linked")
    step, before = 0, None
    links = links.select("a", "b").where("a != b")
    while True:
        links.write.parquet(f"{run}/{step}")
        links = spark.read.parquet(f"{run}/{step}")
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links
        before, step = mark, step + 1
        links = _toward_least(_toward_least(links, larger_only=True), larger_only=False)
