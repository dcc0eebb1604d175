"""Descriptive statistics over lot-level measures.

Inputs here are one row per lot (bounded by the lot map, about 860,000 lots
for New York, however many pings feed them), so exact percentiles are
affordable: ``percentile`` keeps a map of distinct values per group. For
event-level measures use ``percentile_approx``, which merges fixed-size
sketches map-side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgap.operators.lots import with_one_row


def percentiles(df: DataFrame, column: str, ps: Sequence[float], exact: bool = True,
                accuracy: int = 10000) -> DataFrame:
    """One row per p with the (exact, interpolated, or approximate) percentile.

    No rows when the column has no non-null value.
    """
    arr = F.array(*[F.lit(float(p)) for p in ps])
    values = (F.percentile(F.col(column), arr) if exact
              else F.percentile_approx(F.col(column), arr, accuracy))
    agg = df.agg(values.alias("v"), F.count(F.col(column)).alias("n"))
    return (agg.where(F.col("n") > 0)
            .select(F.explode(F.arrays_zip(arr.alias("p"), F.col("v").alias("value"))).alias("z"))
            .select(F.col("z.p").alias("p"), F.col("z.value").alias("value")))


def summary_stats(df: DataFrame, column: str, by: str | None = None) -> DataFrame:
    """count, mean, std (sample), min, q1, median, q3, max per group (or overall)."""
    c = F.col(column)
    q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    aggs = [F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
            F.min(c).alias("min"), q.alias("_q"), F.max(c).alias("max")]
    grouped = df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)
    return grouped.select(*([by] if by else []), "count", "mean", "std", "min",
                          F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                          F.col("_q")[2].alias("q3"), "max")


def box_stats(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the box) and outlier counts.

    Equal values are counted first, and the counts are joined with the quartiles once: a
    value beyond a whisker lies beyond the fence behind it, so one pass finds both.
    """
    by = list(by)
    c, n = F.col(column), F.col("n")
    counted = df.where(c.isNotNull()).groupBy(*by, column).agg(F.count(F.lit(1)).alias("n"))
    quart = (counted.groupBy(*by)
             .agg(F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), n).alias("_q"))
             .select(*by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3")))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    low, high = c < F.col("q1") - reach, c > F.col("q3") + reach
    return (counted.join(quart, by, "inner")
            .groupBy(*by, "q1", "median", "q3")
            .agg(F.min(F.when(~low, c)).alias("whisker_lo"), F.max(F.when(~high, c)).alias("whisker_hi"),
                 F.sum(F.when(low | high, n).otherwise(0)).alias("outliers")))


def histogram(df: DataFrame, column: str, bins: int = 10, by: str | None = None) -> DataFrame:
    """Equal-width bins from min to max, left-closed, the last bin also closed.

    A constant column is widened to min - 0.5 .. max + 0.5. Empty bins appear
    with n = 0; a group without values has no rows.
    """
    keys = [by] if by else []
    c = F.col(column)
    vals = df.where(c.isNotNull()).select(*keys, c.cast("double").alias("v"))
    rng = vals.groupBy(*keys).agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    rng = rng.select(*keys,
                     F.when(F.col("mx") > F.col("mn"), F.col("mn")).otherwise(F.col("mn") - 0.5).alias("lo0"),
                     F.when(F.col("mx") > F.col("mn"), F.col("mx")).otherwise(F.col("mx") + 0.5).alias("hi0"))
    width = (F.col("hi0") - F.col("lo0")) / bins
    idx = F.least(F.floor((F.col("v") - F.col("lo0")) / width).cast("int") + 1, F.lit(bins))
    counts = (vals.join(rng, keys, "inner") if keys else with_one_row(vals, rng)) \
        .groupBy(*keys, idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(*keys, "lo0", "hi0", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    w = (F.col("hi0") - F.col("lo0")) / bins
    return out.select(*keys, F.col("bin").cast("int"),
                      (F.col("lo0") + (F.col("bin") - 1) * w).alias("lo"),
                      (F.col("lo0") + F.col("bin") * w).alias("hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def gaussian_density(df: DataFrame, column: str, points: int = 100) -> DataFrame:
    """Kernel density on an evenly spaced grid, bandwidth h = s n^(-1/5).

    Every value adds its kernel to each grid point through a generator (no
    join), and the 100 sums are combined map-side. No rows if n < 2 or s = 0.
    """
    c = F.col(column)
    vals = df.where(c.isNotNull()).select(c.alias("v"))
    stats = vals.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                     F.min("v").alias("mn"), F.max("v").alias("mx"))
    stats = (stats.where((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .withColumn("a", F.col("mn") - 3 * F.col("h"))
             .withColumn("b", F.col("mx") + 3 * F.col("h")))
    step = (F.col("b") - F.col("a")) / (points - 1)
    spread = with_one_row(vals, stats).select(
        "v", "n", "h", "a", "b", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    x = F.col("a") + F.col("j") * step
    kern = F.exp(-F.pow((x - F.col("v")) / F.col("h"), 2) / 2)
    sums = spread.groupBy("j", "n", "h", "a", "b").agg(F.sum(kern).alias("k"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return sums.select(F.col("j").cast("int"), x.alias("x"), (F.col("k") / norm).alias("density"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: n_rows and the number of nulls (NaN and '' count as present)."""
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[F.struct(F.lit(c.lower()).alias("column_name"),
                                           F.col(f"nulls_{i}").alias("nulls"))
                                  for i, c in enumerate(columns)])).alias("s")
    return agg.select("n_rows", stacked).select(
        F.col("s.column_name").alias("column_name"), F.col("n_rows").cast("bigint"),
        F.col("s.nulls").cast("bigint").alias("nulls"))
