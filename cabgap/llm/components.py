"""Connected components of a large graph by alternating stars.

Each round links every node to the smallest node in its neighbourhood, first over its
larger neighbours, then over its smaller ones, until every component is a star around
its smallest node. A round is two aggregations and two joins; no component is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgap.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
            .union(least))


def components(edges: DataFrame) -> DataFrame:
    """``edges`` has two bigint columns; the result has node and root, the smallest
    node that it reaches, for every node with an edge to another one."""
    a, b = edges.columns
    stars = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "edges")
    before = None
    while True:
        mark = stars.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b")).distinct()
        before = mark
        stars = stored(_small_star(_large_star(stars).distinct()).distinct(), "edges")
