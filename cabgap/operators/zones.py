"""Neighbouring lots joined into zones: a range join of boxes, then connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_FT = 500.0


def neighbours(boxes: DataFrame, reach: float) -> DataFrame:
    """Pairs (a, b) of lots, a < b, where the box of one, grown by ``reach`` feet on every
    side, meets the box of the other.

    Both boxes are spread over the grid cells they cover, so the range join is an equi-join.
    A pair counts only in the cell that holds the lower left corner of the two boxes'
    overlap, and so appears once.
    """
    def cells(lo: Column, hi: Column) -> Column:
        return F.explode(F.sequence(F.floor(lo / CELL_FT), F.floor(hi / CELL_FT)))

    def spread(name: str, grown: float) -> DataFrame:
        box = boxes.select(F.col("bbl").alias(name), *[(F.col(c) - grown).alias(f"{name}_{c}") for c in ("xmin", "ymin")],
                           *[(F.col(c) + grown).alias(f"{name}_{c}") for c in ("xmax", "ymax")])
        return (box.withColumn("cx", cells(F.col(f"{name}_xmin"), F.col(f"{name}_xmax")))
                .withColumn("cy", cells(F.col(f"{name}_ymin"), F.col(f"{name}_ymax"))))

    pairs = spread("a", reach).join(spread("b", 0.0), ["cx", "cy"])
    return pairs.where(
        (F.col("a") < F.col("b"))
        & (F.col("a_xmin") <= F.col("b_xmax")) & (F.col("b_xmin") <= F.col("a_xmax"))
        & (F.col("a_ymin") <= F.col("b_ymax")) & (F.col("b_ymin") <= F.col("a_ymax"))
        & (F.col("cx") == F.floor(F.greatest("a_xmin", "b_xmin") / CELL_FT))
        & (F.col("cy") == F.floor(F.greatest("a_ymin", "b_ymin") / CELL_FT))).select("a", "b")


def connect(nodes: DataFrame, pairs: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``bbl`` and ``zone``, the least bbl that it reaches over ``pairs``, for each of ``nodes``.

    Randomised contraction: in each round every node merges into the one of its neighbourhood
    that comes first in an order drawn anew, and the pairs between merged nodes remain. A
    constant share of the nodes goes in each round, however long a chain of lots is, so the
    number of rounds grows with the logarithm of the lots. ``save`` stores a table under a
    name and reads it back, so that no round repeats the earlier ones.
    """
    merged = nodes.select("bbl", F.col("bbl").alias("into"))
    left = save(pairs, "pairs_0")
    turn = 0
    while not left.isEmpty():
        turn += 1
        both = left.union(left.select("b", "a"))

        def drawn(c: str) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), F.col(c)), F.col(c).alias("node"))

        first = save(both.groupBy("a").agg(F.min(drawn("b")).alias("other"))
                     .select(F.col("a").alias("old"), F.least("other", drawn("a"))["node"].alias("new")), f"merges_{turn}")
        merged = save(merged.join(first, merged["into"] == first["old"], "left")
                      .select("bbl", F.coalesce("new", "into").alias("into")), f"merged_{turn}")
        left = save(left.join(first.select(F.col("old").alias("a"), F.col("new").alias("new_a")), "a")
                    .join(first.select(F.col("old").alias("b"), F.col("new").alias("new_b")), "b")
                    .where("new_a != new_b")
                    .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(),
                    f"pairs_{turn}")
    least = merged.groupBy("into").agg(F.min("bbl").alias("zone"))
    return merged.join(least, "into").select("bbl", "zone")
