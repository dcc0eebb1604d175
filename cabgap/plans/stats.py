"""Distribution reports over the lot unmet ratio and other lot measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.operators import stats
from cabgap.operators.lots import ratio_band, ratio_bucket
from cabgap.plans.lot_hours import LOT_HOURS_CTES, total_metrics
from cabgap.plans.lot_study import (LOT_DIMENSION_CTES, lot_dimension,
                                    overall_bucket_rows)

RATIO_PS = (0.66, 0.90, 0.95, 0.99)
APPROX_PS = (0.33, 0.66, 0.90, 0.95, 0.99)


def ratio_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated percentiles of the lot unmet ratio."""
    return stats.percentiles(total_metrics(spark, data_dir), "unmet_ratio", RATIO_PS)


def approx_ratio_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy of n) from mergeable sketches."""
    return stats.percentiles(total_metrics(spark, data_dir), "unmet_ratio", APPROX_PS,
                             exact=False, accuracy=accuracy)


def summary_stats_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the ratio, overall and per bucket."""
    t = total_metrics(spark, data_dir).where(F.col("unmet_ratio").isNotNull())
    t = t.withColumn("bucket", ratio_bucket(F.col("unmet_ratio")).cast("string"))
    groups = t.select(F.explode(F.array(F.lit("all"), F.col("bucket"))).alias("grp"), "unmet_ratio")
    return stats.summary_stats(groups, "unmet_ratio", by="grp")


def borough_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers per borough for log supply, unmet ratio and lot area."""
    dim = lot_dimension(spark, data_dir).select("bbl", "borough", "lot_area")
    free = F.col("free_minutes")
    lots = total_metrics(spark, data_dir).join(dim, "bbl", "inner").withColumn("log_total", F.when(free > 0, F.ln(free)))
    values = (lots.unpivot("borough", ["log_total", "unmet_ratio", "lot_area"], "measure", "value")
              .where(F.col("value").isNotNull() & F.col("borough").isNotNull()))
    return stats.box_stats(values, "value", ["measure", "borough"])


def ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the ratio, over all lots and within each band."""
    t = total_metrics(spark, data_dir).where(F.col("unmet_ratio").isNotNull())
    t = t.withColumn("band", ratio_band(F.col("unmet_ratio")))
    scoped = t.select(F.explode(F.array(F.lit("all"), F.concat(F.lit("band"), F.col("band"))))
                      .alias("scope"), "unmet_ratio")
    return stats.histogram(scoped, "unmet_ratio", 10, by="scope")


def land_use_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of land-use codes over the mapped lots of the overall study."""
    lots = overall_bucket_rows(spark, data_dir).select("bbl")
    codes = lots.join(lot_dimension(spark, data_dir).select("bbl", "land_use"), "bbl", "inner")
    return stats.histogram(codes, "land_use", 10)


def ratio_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the ratio on a 100-point grid."""
    return stats.gaussian_density(total_metrics(spark, data_dir), "unmet_ratio", 100)


# DuckDB statements.
_W = f"WITH {LOT_HOURS_CTES}, {LOT_DIMENSION_CTES}"

RATIO_PERCENTILES_SQL = f"{_W} " + " UNION ALL ".join(
    f"SELECT {p}::DOUBLE AS p, quantile_cont(unmet_ratio, {p}) AS value FROM total_metrics "
    f"WHERE unmet_ratio IS NOT NULL HAVING count(*) > 0" for p in RATIO_PS)

SUMMARY_STATS_BY_BUCKET_SQL = f"""{_W}, g AS (
  SELECT 'all' AS grp, unmet_ratio FROM total_metrics WHERE unmet_ratio IS NOT NULL
  UNION ALL SELECT CAST(CASE WHEN unmet_ratio <= 1 THEN 1 WHEN unmet_ratio <= 2 THEN 2 ELSE 3 END AS VARCHAR),
                   unmet_ratio FROM total_metrics WHERE unmet_ratio IS NOT NULL)
SELECT grp, count(*) AS count, avg(unmet_ratio) AS mean, stddev_samp(unmet_ratio) AS std, min(unmet_ratio) AS min,
       quantile_cont(unmet_ratio, 0.25) AS q1, quantile_cont(unmet_ratio, 0.5) AS median,
       quantile_cont(unmet_ratio, 0.75) AS q3, max(unmet_ratio) AS max FROM g GROUP BY grp"""

RATIO_HISTOGRAM_SQL = f"""{_W}, v AS (
  SELECT 'all' AS scope, unmet_ratio AS v FROM total_metrics WHERE unmet_ratio IS NOT NULL
  UNION ALL SELECT 'band' || CAST(CASE WHEN unmet_ratio <= 0.5 THEN 1 WHEN unmet_ratio <= 1 THEN 2
                                        WHEN unmet_ratio <= 3 THEN 3 ELSE 4 END AS VARCHAR), unmet_ratio
  FROM total_metrics WHERE unmet_ratio IS NOT NULL),
r AS (SELECT scope, CASE WHEN max(v) > min(v) THEN min(v) ELSE min(v) - 0.5 END AS lo0,
             CASE WHEN max(v) > min(v) THEN max(v) ELSE max(v) + 0.5 END AS hi0 FROM v GROUP BY scope),
b AS (SELECT scope, lo0, hi0, unnest(generate_series(1, 10)) AS bin FROM r),
c AS (SELECT v.scope, least(CAST(floor((v.v - r.lo0) / ((r.hi0 - r.lo0) / 10)) AS INTEGER) + 1, 10) AS bin,
             count(*) AS n FROM v JOIN r USING (scope) GROUP BY ALL)
SELECT b.scope, b.bin, b.lo0 + (b.bin - 1) * (b.hi0 - b.lo0) / 10 AS lo, b.lo0 + b.bin * (b.hi0 - b.lo0) / 10 AS hi,
       coalesce(c.n, 0) AS n FROM b LEFT JOIN c USING (scope, bin)"""

RATIO_DENSITY_SQL = f"""{_W}, v AS (SELECT unmet_ratio AS v FROM total_metrics WHERE unmet_ratio IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx FROM v),
h AS (SELECT n, sd * pow(n, -0.2) AS h, mn - 3 * sd * pow(n, -0.2) AS a, mx + 3 * sd * pow(n, -0.2) AS b
      FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT unnest(generate_series(0, 99)) AS j, n, h, a, b FROM h)
SELECT j, a + j * (b - a) / 99 AS x, sum(exp(-pow((a + j * (b - a) / 99 - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY j, n, h, a, b"""

LAND_USE_HISTOGRAM_SQL = f"""{_W}, v AS (SELECT d.land_use::DOUBLE AS v FROM overall o JOIN lot_dim d USING (bbl)
                                    WHERE d.land_use IS NOT NULL),
r AS (SELECT CASE WHEN max(v) > min(v) THEN min(v) ELSE min(v) - 0.5 END AS lo0,
             CASE WHEN max(v) > min(v) THEN max(v) ELSE max(v) + 0.5 END AS hi0 FROM v HAVING count(*) > 0),
b AS (SELECT lo0, hi0, unnest(generate_series(1, 10)) AS bin FROM r),
c AS (SELECT least(CAST(floor((v.v - r.lo0) / ((r.hi0 - r.lo0) / 10)) AS INTEGER) + 1, 10) AS bin, count(*) AS n
      FROM v, r GROUP BY ALL)
SELECT b.bin, b.lo0 + (b.bin - 1) * (b.hi0 - b.lo0) / 10 AS lo, b.lo0 + b.bin * (b.hi0 - b.lo0) / 10 AS hi,
       coalesce(c.n, 0) AS n FROM b LEFT JOIN c USING (bin)"""

BOROUGH_BOX_STATS_SQL = f"""{_W}, ls AS (
SELECT bbl, sum(CASE WHEN fleet = 'tpep' THEN coalesce(free_minutes, 0) ELSE 0 END)
          + sum(CASE WHEN fleet = 'lpep' THEN coalesce(free_minutes, 0) ELSE 0 END) AS total_free
FROM lot_hours GROUP BY bbl),
v AS (SELECT 'log_total' AS measure, d.borough, CASE WHEN total_free > 0 THEN ln(total_free) END AS value
      FROM ls JOIN lot_dim d USING (bbl)
      UNION ALL SELECT 'unmet_ratio', d.borough, t.unmet_ratio FROM total_metrics t JOIN lot_dim d USING (bbl)
      UNION ALL SELECT 'lot_area', d.borough, d.lot_area FROM total_metrics t JOIN lot_dim d USING (bbl)),
vv AS (SELECT * FROM v WHERE value IS NOT NULL AND borough IS NOT NULL),
q AS (SELECT measure, borough, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM vv GROUP BY ALL),
w AS (SELECT measure, borough, q1, median, q3,
             min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
             max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
      FROM vv JOIN q USING (measure, borough) GROUP BY ALL)
SELECT w.*, (SELECT count(*) FROM vv WHERE vv.measure = w.measure AND vv.borough = w.borough
             AND (vv.value < w.whisker_lo OR vv.value > w.whisker_hi)) AS outliers FROM w"""
