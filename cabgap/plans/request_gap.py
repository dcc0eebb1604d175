"""Which e-hail riders end up without a vehicle: by their lot's supply, and by borough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.operators import metrics
from cabgap.operators.lots import one_attribute_row
from cabgap.plans.common import inputs
from cabgap.plans.feeds import app_ts_sql, finite_sql
from cabgap.plans.lot_hours import REQUEST_POINTS_SQL
from cabgap.plans.lot_study import LOT_DIMENSION_SQL, RATIO_BUCKETS_SQL, ratio_buckets
from cabgap.plans.matching import lot_geometry_ctes, lots_xy, nearest_ctes
from cabgap.sources import feeds


def _outcomes_by_lot(spark: SparkSession, data_dir: str, keys: list[str], year: int = 2015) -> DataFrame:
    """Per lot and ``keys``: requests, those with a known outcome, and those without a vehicle."""
    (requests,) = inputs(spark, data_dir, "ehail_requests")
    valid = feeds.parse_requests(requests).where(F.year("request_ts") == year)
    counted = metrics.count_by_lot(feeds.repair_coordinates(valid), lots_xy(spark, data_dir), [*keys, "outcome"], "n")
    n, outcome = F.col("n"), F.col("outcome")
    return counted.groupBy("bbl", *keys).agg(
        F.sum(n).alias("requests"), F.sum(F.when(outcome.isNotNull(), n).otherwise(0)).alias("known"),
        F.sum(F.when(outcome == 2, n).otherwise(0)).alias("no_vehicle"))


def _totals(by_lot: DataFrame, keys: list[str], *more) -> DataFrame:
    """Sums over lots, and the share of known outcomes that found no vehicle."""
    sums = by_lot.groupBy(*keys).agg(*more, *[F.sum(c).cast("bigint").alias(c) for c in ("requests", "known", "no_vehicle")])
    return sums.withColumn("no_vehicle_share", metrics.ratio(F.col("no_vehicle"), F.col("known"))).drop("known")


def ehail_street_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do lots short of free taxis leave more e-hail riders without a vehicle? Per ratio bucket."""
    by_lot = _outcomes_by_lot(spark, data_dir, [])
    buckets = ratio_buckets(spark, data_dir).select("bbl", "bucket")
    return _totals(by_lot.join(buckets, "bbl", "left"), ["bucket"], F.count(F.lit(1)).alias("lots")).select(
        "bucket", "lots", "requests", "no_vehicle", "no_vehicle_share")


def wav_request_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each borough leaves riders without a vehicle, wheelchair users apart from others."""
    (attributes,) = inputs(spark, data_dir, "lot_attributes")
    boroughs = one_attribute_row(attributes).select("bbl", "borough")
    by_lot = _outcomes_by_lot(spark, data_dir, ["wav_request"])
    return _totals(by_lot.join(boroughs, "bbl", "left"), ["borough", "wav_request"])


# DuckDB statements.

EHAIL_STREET_GAP_SQL = f"""WITH {lot_geometry_ctes()}, rq AS ({REQUEST_POINTS_SQL}), {nearest_ctes('rq', 'rq')},
b AS ({RATIO_BUCKETS_SQL})
SELECT bucket, count(DISTINCT n.bbl) AS lots, count(*) AS requests, count(*) FILTER (outcome = 2) AS no_vehicle,
       count(*) FILTER (outcome = 2) / nullif(count(outcome), 0) AS no_vehicle_share
FROM rq JOIN rq_best n USING (lon, lat) LEFT JOIN b ON b.bbl = n.bbl GROUP BY bucket"""

WAV_REQUEST_GAP_SQL = f"""WITH {lot_geometry_ctes()},
rq AS (SELECT outcome, wav_request, CASE WHEN lon > 0 THEN lat ELSE lon END AS lon, CASE WHEN lon > 0 THEN lon ELSE lat END AS lat
       FROM ehail_requests WHERE {finite_sql('lat')} AND {finite_sql('lon')} AND year({app_ts_sql('request_time')}) = 2015),
{nearest_ctes('rq', 'rq')},
d AS (SELECT DISTINCT bbl, borough FROM ({LOT_DIMENSION_SQL}))
SELECT borough, wav_request, count(*) AS requests, count(*) FILTER (outcome = 2) AS no_vehicle,
       count(*) FILTER (outcome = 2) / nullif(count(outcome), 0) AS no_vehicle_share
FROM rq JOIN rq_best n USING (lon, lat) LEFT JOIN d ON d.bbl = n.bbl GROUP BY borough, wav_request"""
