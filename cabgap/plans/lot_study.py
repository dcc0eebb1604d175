"""Lot-level studies: the lot dimension, enrichment, buckets, rankings and land use.

Everything here starts from lot metrics (one row per lot and segment) or
lot supply, so inputs are bounded by the lot map rather than by the feeds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.functions.geo import multipolygon_wkt
from cabgap.operators import lots as L
from cabgap.operators import metrics
from cabgap.plans.common import export_csv, inputs, write_and_read, write_table
from cabgap.plans.lot_hours import (LOT_HOURS_CTES, WAV_LOT_METRICS_SQL, lot_hours,
                                    lot_metrics_rows, total_metrics, wav_lot_metrics)
from cabgap.session import output_path

HIGH_DEMAND_BOROUGHS = ("MN", "BK", "BX", "QN")


def lot_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lot dimension computed in the plan (not written)."""
    shapes, attributes, codes = inputs(spark, data_dir, "tax_lots", "lot_attributes",
                                       "land_use_codes")
    stacked = L.stack_boroughs({"all": attributes})
    return L.lot_dimension(shapes, stacked, codes)


def lot_dimension_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the lot dimension (shape, borough, land use, areas, label) and return it."""
    return write_and_read(spark, lot_dimension(spark, data_dir), "lot_dimension", path=out)


def enriched_totals(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    """Total lot metrics joined to the lot dimension."""
    return L.enrich(total_metrics(spark, data_dir, hours_table=hours_table), lot_dimension(spark, data_dir),
                    ("borough", "land_use", "land_use_desc", "lot_area", "bldg_area", "geometry"))


def enrich_lots(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    """Every lot-segment metric row with its lot attributes; unknown lots dropped."""
    return L.enrich(lot_metrics_rows(spark, data_dir, hours_table=hours_table), lot_dimension(spark, data_dir)).select(
        "bbl", "segment", "demand", "free_minutes", "unmet_ratio", "borough", "land_use",
        "land_use_desc", "lot_area", "bldg_area")


def lot_supply(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    return metrics.lot_supply(lot_hours(spark, data_dir, hours_table=hours_table))


def log_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot supply with natural logs of each column, null where the value is 0."""
    s = lot_supply(spark, data_dir)

    def log(c: str):
        return F.when(F.col(c) > 0, F.ln(F.col(c)))

    return s.select("bbl", "tpep_free", "lpep_free", "total_free", log("total_free").alias("log_total"),
                    log("tpep_free").alias("log_tpep"), log("lpep_free").alias("log_lpep"))


def active_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows with both demand and free minutes."""
    return metrics.active(total_metrics(spark, data_dir))


def _top_active(spark: SparkSession, data_dir: str, min_demand: int, k: int) -> DataFrame:
    top = metrics.top_by_ratio(active_lots(spark, data_dir), min_demand, k)
    return top.select(F.col("rank").cast("int"), "bbl", "demand", "free_minutes", "unmet_ratio")


def unmet_hotspots(spark: SparkSession, data_dir: str, min_demand: int = 5, k: int = 20) -> DataFrame:
    """The k active lots with the most pickups per free minute, among demand > min_demand."""
    return _top_active(spark, data_dir, min_demand, k)


def top_unmet_active_lots(spark: SparkSession, data_dir: str, min_demand: int = 100,
                          k: int = 20) -> DataFrame:
    """The 20 active lots with the highest unmet ratio among those with over 100 pickups."""
    return _top_active(spark, data_dir, min_demand, k)


def ratio_buckets(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    """Total rows with bucket 1 served, 2 strained, 3 unmet."""
    return total_metrics(spark, data_dir, hours_table=hours_table).withColumn("bucket", L.ratio_bucket(F.col("unmet_ratio")))


def ratio_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows with four right-closed bands; band 4 is the outlier list."""
    t = total_metrics(spark, data_dir).withColumn("band", L.ratio_band(F.col("unmet_ratio")))
    return t.withColumn("outlier", F.col("band") == 4)


def overall_bucket_rows(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    return L.tertiles(total_metrics(spark, data_dir, hours_table=hours_table), "unmet_ratio")


def overall_buckets(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    """Every lot labelled Top/Middle/Bottom third by ratio, cuts from active lots.

    Also exports the Manhattan lots with their labels as CSV.
    """
    rows = overall_bucket_rows(spark, data_dir, hours_table=hours_table).select("bbl", "demand", "free_minutes",
                                                       "unmet_ratio", "spatial_bkt")
    saved = write_and_read(spark, rows, "overall_buckets")
    dim = lot_dimension(spark, data_dir)
    manhattan = saved.join(dim.where(F.col("borough") == "MN").select("bbl"), "bbl", "inner")
    export_csv(manhattan, output_path(spark, "overall_buckets_mn_csv"))
    return saved


def select_lots(spark: SparkSession, data_dir: str, borough: str = "MN", bucket: int = 3) -> DataFrame:
    """Enriched lots of one borough in one ratio bucket."""
    e = enriched_totals(spark, data_dir).withColumn("bucket", L.ratio_bucket(F.col("unmet_ratio")))
    return (e.where((F.col("borough") == borough) & (F.col("bucket") == bucket))
            .select("bbl", "borough", "demand", "free_minutes", "unmet_ratio", "bucket"))


def distinct_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null borough codes of the lot dimension."""
    return lot_dimension(spark, data_dir).select("borough").where(F.col("borough").isNotNull()).distinct()


def lot_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot present in every segment: free minutes and unmet ratio of each.

    Ratios and supply need different columns of lot_hours, so Spark would match the points
    and count the hours for each. Both start from one saved table instead.
    """
    table = spark.conf.get("cabgap.lot_hours.table", None)
    if not table:
        table = output_path(spark, f"lot_scorecard/{uuid.uuid4().hex}/lot_hours")
        write_table(lot_hours(spark, data_dir), table)
    m = lot_metrics_rows(spark, data_dir, hours_table=table)
    seg = F.col("segment")
    wide = m.groupBy("bbl").agg(
        F.count_if(seg == "tpep").alias("has_t"), F.count_if(seg == "lpep").alias("has_l"),
        F.count_if(seg == "total").alias("has_all"),
        F.max(F.when(seg == "tpep", F.col("unmet_ratio"))).alias("tpep_ratio"),
        F.max(F.when(seg == "lpep", F.col("unmet_ratio"))).alias("lpep_ratio"),
        F.max(F.when(seg == "total", F.col("unmet_ratio"))).alias("total_ratio"))
    wide = wide.where((F.col("has_t") > 0) & (F.col("has_l") > 0) & (F.col("has_all") > 0))
    out = (wide.join(lot_supply(spark, data_dir, hours_table=table), "bbl", "inner")
           .join(lot_dimension(spark, data_dir).select("bbl", "borough"), "bbl", "inner"))
    return out.select("bbl", "borough", "tpep_free", "lpep_free", "total_free", "tpep_ratio",
                      "lpep_ratio", "total_ratio")


def demand_vs_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 demand against log10 free minutes per lot and segment, mapped lots only."""
    m = metrics.active(lot_metrics_rows(spark, data_dir))
    dim = lot_dimension(spark, data_dir).select("bbl")
    return m.join(dim, "bbl", "left_semi").select(
        "bbl", "segment", F.log10("free_minutes").alias("log_free"),
        F.log10("demand").alias("log_demand"))


def lots_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched lots per borough, land use and ratio bucket, ranked most frequent first."""
    e = enriched_totals(spark, data_dir)
    stacked = e.select(F.explode(F.array(
        F.struct(F.lit("borough").alias("category"), F.col("borough").alias("value")),
        F.struct(F.lit("land_use").alias("category"), F.col("land_use").cast("string").alias("value")),
        F.struct(F.lit("bucket").alias("category"),
                 L.ratio_bucket(F.col("unmet_ratio")).cast("string").alias("value")))).alias("c"))
    counts = (stacked.select("c.category", "c.value").where(F.col("value").isNotNull())
              .groupBy("category", "value").agg(F.count(F.lit(1)).alias("lots")))
    from pyspark.sql import Window
    w = Window.partitionBy("category").orderBy(F.col("lots").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def top_supply_lots(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top five lots by free minutes per borough, for yellow, green and total supply.

    Also exports the list with WKT outlines as CSV.
    """
    s = lot_supply(spark, data_dir).join(
        lot_dimension(spark, data_dir).select("bbl", "borough", "geometry"), "bbl", "inner")
    s = s.where(F.col("borough").isNotNull())
    long = s.select("bbl", "borough", "geometry", F.explode(F.array(
        F.struct(F.lit("tpep").alias("segment"), F.col("tpep_free").alias("free_minutes")),
        F.struct(F.lit("lpep").alias("segment"), F.col("lpep_free").alias("free_minutes")),
        F.struct(F.lit("total").alias("segment"), F.col("total_free").alias("free_minutes")))).alias("m"))
    long = long.select("bbl", "borough", "geometry", "m.segment", "m.free_minutes")
    top = L.top_per_group(long, ["segment", "borough"], "free_minutes", k)
    top = top.select("segment", "borough", F.col("rank").cast("int"), "bbl", "free_minutes", "geometry")
    saved = write_and_read(spark, top, "top_supply_lots")
    export_csv(saved.select("segment", "borough", "rank", "bbl", "free_minutes",
                            multipolygon_wkt(F.col("geometry")).alias("wkt")),
               output_path(spark, "top_supply_lots_csv"))
    return saved


def top_unmet_enriched_lots(spark: SparkSession, data_dir: str, min_demand: int = 233,
                            k: int = 50) -> DataFrame:
    """The 50 mapped lots with the highest ratio among those with over 233 pickups;
    lots with demand but no supply come first."""
    labels = overall_bucket_rows(spark, data_dir).select("bbl", "spatial_bkt")
    e = enriched_totals(spark, data_dir)
    top = metrics.top_by_ratio(e, min_demand, k, nulls_first=True)
    return top.join(labels, "bbl", "left").select(
        F.col("rank").cast("int"), "bbl", "borough", "demand", "free_minutes", "unmet_ratio",
        "spatial_bkt", "geometry")


def map_layers_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot outlines as WKT with free minutes, ratio and bucket; written as a table and
    exported from it as CSV, with the land-use label list beside it."""
    e = enriched_totals(spark, data_dir)
    layer = e.select("bbl", "borough", multipolygon_wkt(F.col("geometry")).alias("wkt"),
                     "free_minutes", "unmet_ratio",
                     L.ratio_bucket(F.col("unmet_ratio")).alias("bucket"))
    saved = write_and_read(spark, layer, "map_layer")
    export_csv(saved, output_path(spark, "map_layer_csv"))
    (codes,) = inputs(spark, data_dir, "land_use_codes")
    export_csv(codes.select("land_use", "land_use_desc"), output_path(spark, "map_layer_land_use_csv"))
    return saved


def borough_ratio_summary(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    """Demand, free minutes and ratio of sums per borough and segment, mapped lots only."""
    e = enrich_lots(spark, data_dir, hours_table=hours_table).where(F.col("borough").isNotNull())
    g = e.groupBy("borough", "segment").agg(
        F.count(F.lit(1)).alias("lots"), F.sum("demand").cast("bigint").alias("demand"),
        F.sum("free_minutes").cast("bigint").alias("free_minutes"))
    return g.withColumn("unmet_ratio", metrics.ratio(F.col("demand"), F.col("free_minutes")))


def land_use_ratio_profile(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    """Lots, demand, free minutes and ratio of sums per land-use code."""
    e = enriched_totals(spark, data_dir, hours_table=hours_table)
    g = e.groupBy("land_use").agg(
        F.max("land_use_desc").alias("land_use_desc"), F.count(F.lit(1)).alias("lots"),
        F.sum("demand").cast("bigint").alias("demand"),
        F.sum("free_minutes").cast("bigint").alias("free_minutes"))
    return g.withColumn("unmet_ratio", metrics.ratio(F.col("demand"), F.col("free_minutes")))


def borough_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots, mean demand and exact 99th-percentile demand per borough."""
    e = enriched_totals(spark, data_dir).where(F.col("borough").isNotNull())
    return e.groupBy("borough").agg(
        F.count(F.lit(1)).alias("lots"), F.avg("demand").alias("mean_demand"),
        F.percentile(F.col("demand"), F.lit(0.99)).alias("p99_demand"))


def high_demand_lots(spark: SparkSession, data_dir: str,
                     boroughs: tuple[str, ...] = HIGH_DEMAND_BOROUGHS,
                     cutoffs: dict[str, float] | None = None) -> DataFrame:
    """Enriched lots whose demand is above their borough's cut-off (p99 by default)."""
    e = enriched_totals(spark, data_dir).where(F.col("borough").isin(*boroughs))
    if cutoffs is None:
        cuts = borough_demand_stats(spark, data_dir).select("borough",
                                                            F.col("p99_demand").alias("cut"))
    else:
        cuts = spark.createDataFrame([(b, float(v)) for b, v in cutoffs.items()], "borough string, cut double")
    return (e.join(cuts, "borough", "inner").where(F.col("demand") > F.col("cut"))
            .select("bbl", "borough", "demand", "free_minutes", "unmet_ratio", "land_use",
                    "lot_area", "bldg_area"))


def building_area_vs_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-demand lots: ratio against log10 building area, with label and use group."""
    h = high_demand_lots(spark, data_dir).where(
        F.col("land_use").isNotNull() & F.col("lot_area").isNotNull()
        & F.col("bldg_area").isNotNull() & (F.col("bldg_area") != 0))
    (codes,) = inputs(spark, data_dir, "land_use_codes")
    labelled = h.join(F.broadcast(codes.select("land_use", "land_use_desc")), "land_use", "inner")
    return labelled.select(
        "bbl", "borough", "unmet_ratio", "land_use", "land_use_desc",
        F.log10("bldg_area").alias("bldg_area_log"),
        F.when(F.col("land_use") < 7, "1-6").otherwise("7-11").alias("use_group"))


def lot_area_vs_ratio(spark: SparkSession, data_dir: str, exclude: tuple[int, ...] = (7, 9)) -> DataFrame:
    """High-demand lots: ratio against lot area, all land uses and without 7 and 9."""
    h = high_demand_lots(spark, data_dir).where(
        F.col("land_use").isNotNull() & F.col("lot_area").isNotNull()
        & F.col("bldg_area").isNotNull() & (F.col("lot_area") != 0))
    cols = ["bbl", "lot_area", "unmet_ratio", "land_use"]
    both = h.select(F.explode(F.array(F.lit("all"), F.lit("no_7_9"))).alias("variant"), *cols)
    return both.where((F.col("variant") == "all") | ~F.col("land_use").isin(*exclude))


def wav_tertile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAV lots labelled Top/Middle/Bottom third by ratio, demand and free minutes,
    each with cuts over all lots; each measure's labels exported with outlines."""
    w = wav_lot_metrics(spark, data_dir)
    long = w.select("bbl", "demand", "free_minutes", F.explode(F.array(
        F.struct(F.lit("ratio").alias("measure"), F.col("unmet_ratio").alias("value")),
        F.struct(F.lit("demand").alias("measure"), F.col("demand").cast("double").alias("value")),
        F.struct(F.lit("free").alias("measure"), F.col("free_minutes").cast("double").alias("value")))
    ).alias("m")).select("bbl", "demand", "free_minutes", "m.measure", "m.value")
    p = F.percentile(F.col("value"), F.array(F.lit(0.33), F.lit(0.66)))
    cuts = long.groupBy("measure").agg(p.alias("_p")).select(
        "measure", F.col("_p")[0].alias("p33"), F.col("_p")[1].alias("p66"))
    active = (F.col("demand") > 0) & (F.col("free_minutes") > 0)
    labelled = long.join(F.broadcast(cuts), "measure", "inner").select(
        "measure", "bbl", "value", L.tertile_label(F.col("value"), active, F.col("p33"),
                                                   F.col("p66")).alias("spatial_bkt"))
    saved = write_and_read(spark, labelled, "wav_tertile_buckets")
    shapes = lot_dimension(spark, data_dir).select("bbl", multipolygon_wkt(F.col("geometry")).alias("wkt"))
    for m in ("ratio", "demand", "free"):
        export_csv(saved.where(F.col("measure") == m).join(shapes, "bbl", "inner"),
                   output_path(spark, f"wav_tertiles_{m}_csv"))
    return saved


def time_window_buckets(spark: SparkSession, data_dir: str, day_type: int = 2, first_hour: int = 20,
                        last_hour: int = 23, year: int = 2015) -> DataFrame:
    """Lots labelled Top/Middle/Bottom third by ratio within one weekly time window."""
    lh = lot_hours(spark, data_dir)
    ts = F.col("hour_ts")
    weekend = F.weekday(ts) >= 5
    in_type = weekend if day_type == 2 else ~weekend
    win = lh.where((F.year(ts) == year) & in_type & F.hour(ts).between(first_hour, last_hour))
    sums = win.groupBy("bbl").agg(
        F.sum(F.coalesce("demand", F.lit(0))).cast("bigint").alias("demand"),
        F.sum(F.coalesce("free_minutes", F.lit(0))).cast("bigint").alias("free_minutes"))
    sums = sums.withColumn("unmet_ratio", metrics.ratio(F.col("demand"), F.col("free_minutes")))
    labelled = L.tertiles(sums, "unmet_ratio").select("bbl", "demand", "free_minutes",
                                                      "unmet_ratio", "spatial_bkt")
    saved = write_and_read(spark, labelled, "time_window_buckets")
    shapes = lot_dimension(spark, data_dir).select("bbl", multipolygon_wkt(F.col("geometry")).alias("wkt"))
    export_csv(saved.join(shapes, "bbl", "inner"), output_path(spark, "time_window_buckets_csv"))
    return saved


def invalid_lot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute rows carrying a negative lot key."""
    (attributes,) = inputs(spark, data_dir, "lot_attributes")
    return attributes.where(F.col("bbl") < 0)


def invalid_lot_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot shapes with faults: empty, short or open rings, non-finite vertices."""
    from cabgap.functions.timeparse import is_finite
    (shapes,) = inputs(spark, data_dir, "tax_lots")
    g = F.col("geometry")
    rings = F.flatten(g)
    empty = (F.size(g) == 0) | F.exists(g, lambda p: F.size(p) == 0)
    short = F.exists(rings, lambda r: F.size(r) < 4)
    opened = F.exists(rings, lambda r: (F.size(r) > 0) & ~(F.get(r, 0) == F.get(r, F.size(r) - 1)))
    bad_vertex = F.exists(F.flatten(rings), lambda v: (F.size(v) != 2) | ~is_finite(F.get(v, 0))
                          | ~is_finite(F.get(v, 1)))
    faults = F.concat_ws(",", F.when(empty, "empty"), F.when(short, "short"),
                         F.when(opened, "open"), F.when(bad_vertex, "nonfinite"))
    out = shapes.select("bbl", "feature_no", faults.alias("faults"),
                        F.size(F.flatten(rings)).cast("bigint").alias("n_vertices"))
    return out.where(F.col("faults") != "")


def lot_attribute_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the lot attribute table."""
    from cabgap.operators.stats import null_counts
    (attributes,) = inputs(spark, data_dir, "lot_attributes")
    return null_counts(attributes, ["bbl", "borough", "land_use", "lot_area", "bldg_area", "num_floors"])


# DuckDB statements over the same tables.

LOT_DIM_CTES = """
attr1 AS (SELECT * FROM (SELECT bbl, borough, land_use, lot_area, bldg_area, row_number() OVER (
            PARTITION BY bbl ORDER BY land_use NULLS LAST, lot_area NULLS LAST, bldg_area NULLS LAST,
            borough NULLS LAST) AS rn FROM lot_attributes) WHERE rn = 1),
lot_dim AS (SELECT s.bbl, s.feature_no, a.borough, a.land_use, c.land_use_desc, a.lot_area, a.bldg_area, s.geometry
            FROM tax_lots s LEFT JOIN attr1 a USING (bbl) LEFT JOIN land_use_codes c ON c.land_use = a.land_use)
"""

LOT_DIMENSION_CTES = LOT_DIM_CTES + """,
enriched AS (SELECT t.*, d.borough, d.land_use, d.land_use_desc, d.lot_area, d.bldg_area, d.geometry
             FROM total_metrics t JOIN lot_dim d USING (bbl)),
bucketed AS (SELECT *, CASE WHEN unmet_ratio <= 1 THEN 1 WHEN unmet_ratio <= 2 THEN 2 ELSE 3 END AS bucket
             FROM total_metrics),
active AS (SELECT * FROM total_metrics WHERE demand > 0 AND free_minutes > 0),
cuts AS (SELECT quantile_cont(unmet_ratio, 0.33) AS p33, quantile_cont(unmet_ratio, 0.66) AS p66 FROM active),
overall AS (SELECT t.bbl, t.demand, t.free_minutes, t.unmet_ratio,
            CASE WHEN t.demand > 0 AND t.free_minutes > 0 AND round(t.unmet_ratio, 9) >= round(p66, 9) THEN 'Top33_P'
                 WHEN t.demand > 0 AND t.free_minutes > 0 AND round(t.unmet_ratio, 9) >= round(p33, 9) THEN 'Middle33_P'
                 ELSE 'Bottom33_P' END AS spatial_bkt FROM total_metrics t, cuts),
bstats AS (SELECT borough, count(*) AS lots, avg(demand) AS mean_demand, quantile_cont(demand, 0.99) AS p99_demand
           FROM enriched WHERE borough IS NOT NULL GROUP BY borough),
high AS (SELECT e.bbl, e.borough, e.demand, e.free_minutes, e.unmet_ratio, e.land_use, e.lot_area, e.bldg_area
         FROM enriched e JOIN bstats b USING (borough)
         WHERE e.borough IN ('MN', 'BK', 'BX', 'QN') AND e.demand > b.p99_demand)
"""

_W = f"WITH {LOT_HOURS_CTES}, {LOT_DIMENSION_CTES}"

LOT_DIMENSION_SQL = f"WITH {LOT_DIM_CTES} SELECT * FROM lot_dim"
ENRICH_LOTS_SQL = f"""{_W}
SELECT m.bbl, m.segment, m.demand, m.free_minutes, m.unmet_ratio, d.borough, d.land_use, d.land_use_desc,
       d.lot_area, d.bldg_area FROM lot_metrics_r m JOIN lot_dim d USING (bbl)"""
LOG_SUPPLY_SQL = f"""{_W}, ls AS (
SELECT bbl, sum(CASE WHEN fleet = 'tpep' THEN coalesce(free_minutes, 0) ELSE 0 END)::BIGINT AS tpep_free,
       sum(CASE WHEN fleet = 'lpep' THEN coalesce(free_minutes, 0) ELSE 0 END)::BIGINT AS lpep_free
FROM lot_hours GROUP BY bbl)
SELECT bbl, tpep_free, lpep_free, tpep_free + lpep_free AS total_free,
       CASE WHEN tpep_free + lpep_free > 0 THEN ln(tpep_free + lpep_free) END AS log_total,
       CASE WHEN tpep_free > 0 THEN ln(tpep_free) END AS log_tpep,
       CASE WHEN lpep_free > 0 THEN ln(lpep_free) END AS log_lpep FROM ls"""
ACTIVE_LOTS_SQL = f"{_W} SELECT bbl, demand, free_minutes, unmet_ratio FROM active"


def top_active_sql(min_demand: int, k: int) -> str:
    return f"""{_W}
SELECT row_number() OVER (ORDER BY unmet_ratio DESC, bbl) AS rank, bbl, demand, free_minutes, unmet_ratio
FROM active WHERE demand > {min_demand} ORDER BY unmet_ratio DESC, bbl LIMIT {k}"""


UNMET_HOTSPOTS_SQL = top_active_sql(5, 20)
TOP_UNMET_ACTIVE_LOTS_SQL = top_active_sql(100, 20)
RATIO_BUCKETS_SQL = f"{_W} SELECT bbl, demand, free_minutes, unmet_ratio, bucket FROM bucketed"
RATIO_BANDS_SQL = f"""{_W}
SELECT bbl, demand, free_minutes, unmet_ratio, band, band = 4 AS outlier FROM (
  SELECT *, CASE WHEN unmet_ratio <= 0.5 THEN 1 WHEN unmet_ratio <= 1 THEN 2 WHEN unmet_ratio <= 3 THEN 3
                 ELSE 4 END AS band FROM total_metrics)"""
OVERALL_BUCKETS_SQL = f"{_W} SELECT * FROM overall"
SELECT_LOTS_SQL = f"""{_W}
SELECT bbl, borough, demand, free_minutes, unmet_ratio, bucket FROM (
  SELECT e.*, CASE WHEN unmet_ratio <= 1 THEN 1 WHEN unmet_ratio <= 2 THEN 2 ELSE 3 END AS bucket FROM enriched e)
WHERE borough = 'MN' AND bucket = 3"""
DISTINCT_BOROUGHS_SQL = f"WITH {LOT_DIM_CTES} SELECT DISTINCT borough FROM lot_dim WHERE borough IS NOT NULL"
LOT_SCORECARD_SQL = f"""{_W}, ls AS (
SELECT bbl, sum(CASE WHEN fleet = 'tpep' THEN coalesce(free_minutes, 0) ELSE 0 END)::BIGINT AS tpep_free,
       sum(CASE WHEN fleet = 'lpep' THEN coalesce(free_minutes, 0) ELSE 0 END)::BIGINT AS lpep_free
FROM lot_hours GROUP BY bbl)
SELECT t.bbl, d.borough, ls.tpep_free, ls.lpep_free, ls.tpep_free + ls.lpep_free AS total_free,
       t.unmet_ratio AS tpep_ratio, l.unmet_ratio AS lpep_ratio, a.unmet_ratio AS total_ratio
FROM lot_metrics_r t JOIN lot_metrics_r l ON l.bbl = t.bbl AND l.segment = 'lpep'
JOIN lot_metrics_r a ON a.bbl = t.bbl AND a.segment = 'total'
JOIN ls ON ls.bbl = t.bbl JOIN lot_dim d ON d.bbl = t.bbl WHERE t.segment = 'tpep'"""
DEMAND_VS_SUPPLY_SQL = f"""{_W}
SELECT bbl, segment, log10(free_minutes) AS log_free, log10(demand) AS log_demand FROM lot_metrics_r
WHERE demand > 0 AND free_minutes > 0 AND bbl IN (SELECT bbl FROM lot_dim)"""
LOTS_PER_CATEGORY_SQL = f"""{_W}, cat AS (
  SELECT 'borough' AS category, borough AS value FROM enriched
  UNION ALL SELECT 'land_use', CAST(land_use AS VARCHAR) FROM enriched
  UNION ALL SELECT 'bucket', CAST(CASE WHEN unmet_ratio <= 1 THEN 1 WHEN unmet_ratio <= 2 THEN 2 ELSE 3 END AS VARCHAR)
  FROM enriched)
SELECT category, value, count(*) AS lots,
       row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, value) AS rank
FROM cat WHERE value IS NOT NULL GROUP BY category, value"""
TOP_UNMET_ENRICHED_LOTS_SQL = f"""{_W}
SELECT row_number() OVER (ORDER BY e.unmet_ratio DESC NULLS FIRST, e.bbl) AS rank, e.bbl, e.borough, e.demand,
       e.free_minutes, e.unmet_ratio, o.spatial_bkt, e.geometry
FROM enriched e JOIN overall o USING (bbl) WHERE e.demand > 233
ORDER BY e.unmet_ratio DESC NULLS FIRST, e.bbl LIMIT 50"""
BOROUGH_RATIO_SUMMARY_SQL = f"""{_W}
SELECT d.borough, m.segment, count(*) AS lots, sum(m.demand)::BIGINT AS demand,
       sum(m.free_minutes)::BIGINT AS free_minutes,
       CASE WHEN sum(m.free_minutes) > 0 THEN sum(m.demand) / sum(m.free_minutes) END AS unmet_ratio
FROM lot_metrics_r m JOIN lot_dim d USING (bbl) WHERE d.borough IS NOT NULL GROUP BY ALL"""
LAND_USE_RATIO_PROFILE_SQL = f"""{_W}
SELECT land_use, max(land_use_desc) AS land_use_desc, count(*) AS lots, sum(demand)::BIGINT AS demand,
       sum(free_minutes)::BIGINT AS free_minutes,
       CASE WHEN sum(free_minutes) > 0 THEN sum(demand) / sum(free_minutes) END AS unmet_ratio
FROM enriched GROUP BY land_use"""
BOROUGH_DEMAND_STATS_SQL = f"{_W} SELECT * FROM bstats"
HIGH_DEMAND_LOTS_SQL = f"{_W} SELECT * FROM high"
BUILDING_AREA_VS_RATIO_SQL = f"""{_W}
SELECT h.bbl, h.borough, h.unmet_ratio, h.land_use, c.land_use_desc, log10(h.bldg_area) AS bldg_area_log,
       CASE WHEN h.land_use < 7 THEN '1-6' ELSE '7-11' END AS use_group
FROM high h JOIN land_use_codes c USING (land_use)
WHERE h.land_use IS NOT NULL AND h.lot_area IS NOT NULL AND h.bldg_area IS NOT NULL AND h.bldg_area <> 0"""
LOT_AREA_VS_RATIO_SQL = f"""{_W}, ok AS (SELECT * FROM high
  WHERE land_use IS NOT NULL AND lot_area IS NOT NULL AND bldg_area IS NOT NULL AND lot_area <> 0)
SELECT 'all' AS variant, bbl, lot_area, unmet_ratio, land_use FROM ok
UNION ALL SELECT 'no_7_9', bbl, lot_area, unmet_ratio, land_use FROM ok WHERE land_use NOT IN (7, 9)"""
INVALID_LOT_KEYS_SQL = "SELECT * FROM lot_attributes WHERE bbl < 0"
LOT_ATTRIBUTE_NULL_COUNTS_SQL = """
SELECT 'bbl' AS column_name, count(*) AS n_rows, count(*) - count(bbl) AS nulls FROM lot_attributes
UNION ALL SELECT 'borough', count(*), count(*) - count(borough) FROM lot_attributes
UNION ALL SELECT 'land_use', count(*), count(*) - count(land_use) FROM lot_attributes
UNION ALL SELECT 'lot_area', count(*), count(*) - count(lot_area) FROM lot_attributes
UNION ALL SELECT 'bldg_area', count(*), count(*) - count(bldg_area) FROM lot_attributes
UNION ALL SELECT 'num_floors', count(*), count(*) - count(num_floors) FROM lot_attributes"""
WAV_TERTILE_BUCKETS_SQL = f"""WITH w AS ({WAV_LOT_METRICS_SQL}),
long AS (SELECT 'ratio' AS measure, bbl, demand, free_minutes, unmet_ratio AS value FROM w
         UNION ALL SELECT 'demand', bbl, demand, free_minutes, demand::DOUBLE FROM w
         UNION ALL SELECT 'free', bbl, demand, free_minutes, free_minutes::DOUBLE FROM w),
c AS (SELECT measure, quantile_cont(value, 0.33) AS p33, quantile_cont(value, 0.66) AS p66 FROM long GROUP BY measure)
SELECT measure, bbl, value,
  CASE WHEN demand > 0 AND free_minutes > 0 AND round(value, 9) >= round(p66, 9) THEN 'Top33_P'
       WHEN demand > 0 AND free_minutes > 0 AND round(value, 9) >= round(p33, 9) THEN 'Middle33_P'
       ELSE 'Bottom33_P' END AS spatial_bkt
FROM long JOIN c USING (measure)"""
TIME_WINDOW_BUCKETS_SQL = f"""WITH {LOT_HOURS_CTES},
win AS (SELECT bbl, sum(coalesce(demand, 0))::BIGINT AS demand, sum(coalesce(free_minutes, 0))::BIGINT AS free_minutes
        FROM lot_hours WHERE year(hour_ts) = 2015 AND isodow(hour_ts) >= 6 AND hour(hour_ts) BETWEEN 20 AND 23
        GROUP BY bbl),
wr AS (SELECT *, CASE WHEN free_minutes > 0 THEN demand / free_minutes END AS unmet_ratio FROM win),
c AS (SELECT quantile_cont(unmet_ratio, 0.33) AS p33, quantile_cont(unmet_ratio, 0.66) AS p66 FROM wr
      WHERE demand > 0 AND free_minutes > 0)
SELECT bbl, demand, free_minutes, unmet_ratio,
  CASE WHEN demand > 0 AND free_minutes > 0 AND round(unmet_ratio, 9) >= round(p66, 9) THEN 'Top33_P'
       WHEN demand > 0 AND free_minutes > 0 AND round(unmet_ratio, 9) >= round(p33, 9) THEN 'Middle33_P'
       ELSE 'Bottom33_P' END AS spatial_bkt FROM wr, c"""

TOP_SUPPLY_LOTS_SQL = f"""{_W}, ls AS (
SELECT bbl, sum(CASE WHEN fleet = 'tpep' THEN coalesce(free_minutes, 0) ELSE 0 END)::BIGINT AS tpep_free,
       sum(CASE WHEN fleet = 'lpep' THEN coalesce(free_minutes, 0) ELSE 0 END)::BIGINT AS lpep_free
FROM lot_hours GROUP BY bbl),
l AS (SELECT 'tpep' AS segment, bbl, tpep_free AS free_minutes FROM ls
      UNION ALL SELECT 'lpep', bbl, lpep_free FROM ls UNION ALL SELECT 'total', bbl, tpep_free + lpep_free FROM ls),
r AS (SELECT l.segment, d.borough, row_number() OVER (PARTITION BY l.segment, d.borough
             ORDER BY l.free_minutes DESC, l.bbl) AS rank, l.bbl, l.free_minutes, d.geometry
      FROM l JOIN lot_dim d USING (bbl) WHERE d.borough IS NOT NULL)
SELECT * FROM r WHERE rank <= 5"""


def _wkt_sql(col: str) -> str:
    num = "CASE WHEN CAST({v} AS VARCHAR) SIMILAR TO '-?[0-9]+' THEN CAST({v} AS VARCHAR) || '.0' ELSE CAST({v} AS VARCHAR) END"
    vertex = f"{num.format(v='v[1]')} || ' ' || {num.format(v='v[2]')}"
    ring = f"'(' || array_to_string(list_transform(r, lambda v: {vertex}), ', ') || ')'"
    poly = f"'(' || array_to_string(list_transform(p, lambda r: {ring}), ', ') || ')'"
    return (f"CASE WHEN len({col}) = 0 THEN 'MULTIPOLYGON EMPTY' ELSE 'MULTIPOLYGON (' || "
            f"array_to_string(list_transform({col}, lambda p: {poly}), ', ') || ')' END")


MAP_LAYERS_EXPORT_SQL = f"""{_W}
SELECT bbl, borough, {_wkt_sql('geometry')} AS wkt, free_minutes, unmet_ratio,
       CASE WHEN unmet_ratio <= 1 THEN 1 WHEN unmet_ratio <= 2 THEN 2 ELSE 3 END AS bucket FROM enriched"""

INVALID_LOT_SHAPES_SQL = """
WITH f AS (SELECT bbl, feature_no,
  len(geometry) = 0 OR list_bool_or(list_transform(geometry, lambda p: len(p) = 0)) AS empty,
  coalesce(list_bool_or(list_transform(flatten(geometry), lambda r: len(r) < 4)), false) AS short,
  coalesce(list_bool_or(list_transform(flatten(geometry), lambda r: len(r) > 0 AND r[1] IS DISTINCT FROM r[len(r)])), false) AS open,
  coalesce(list_bool_or(list_transform(flatten(flatten(geometry)), lambda v: len(v) <> 2 OR v[1] IS NULL OR v[2] IS NULL
                                       OR NOT isfinite(v[1]) OR NOT isfinite(v[2]))), false) AS nonfinite,
  len(flatten(flatten(geometry))) AS n_vertices FROM tax_lots)
SELECT bbl, feature_no, concat_ws(',', CASE WHEN empty THEN 'empty' END, CASE WHEN short THEN 'short' END,
       CASE WHEN open THEN 'open' END, CASE WHEN nonfinite THEN 'nonfinite' END) AS faults, n_vertices
FROM f WHERE empty OR short OR open OR nonfinite"""
