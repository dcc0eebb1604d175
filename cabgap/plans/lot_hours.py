"""Demand and supply per lot and hour, and the lot_hours table built from them.

lot_hours (bbl, hour_ts, fleet, demand, free_minutes) is the one table every
later analysis starts from; lot_hours_job writes it partitioned by fleet and
month. Demand counts matched pickups, supply counts matched free pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.functions.timeparse import is_finite
from cabgap.operators import metrics
from cabgap.plans.common import inputs, month_of, write_and_read
from cabgap.plans.feeds import VALID_PICKUPS_SQL, VALID_REQUESTS_SQL
from cabgap.plans.matching import lot_geometry_ctes, lots_xy, nearest_ctes, valid_pickups
from cabgap.plans.supply import FREE_MINUTES_SQL, WAV_FREE_MINUTES_SQL, free_pings
from cabgap.sources import feeds

LOT_HOURS_COLUMNS = ["bbl", "hour_ts", "fleet", "demand", "free_minutes"]
LOT_HOURS_TABLE = ("bbl bigint, hour_ts timestamp_ntz, demand bigint, free_minutes bigint, "
                   "fleet string, month string")


def pickup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.demand_by_lot_hour(valid_pickups(spark, data_dir), lots_xy(spark, data_dir))


def free_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.supply_by_lot_hour(free_pings(spark, data_dir), lots_xy(spark, data_dir))


def pickup_demand_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Pickups per nearest lot, hour and fleet, written partitioned by fleet."""
    demand = pickup_demand(spark, data_dir).select("bbl", "hour_ts", "fleet", "demand")
    return write_and_read(spark, demand, "pickup_demand", partition_by=["fleet"], path=out)


def lot_supply_hours_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Free minutes per nearest lot, hour and fleet, written partitioned by fleet."""
    supply = free_supply(spark, data_dir).select("bbl", "hour_ts", "fleet", "free_minutes")
    return write_and_read(spark, supply, "lot_supply_hours", partition_by=["fleet"], path=out)


def ehail_demand(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    (requests,) = inputs(spark, data_dir, "ehail_requests")
    valid = feeds.parse_requests(requests).where(F.year("request_ts") == year)
    return metrics.requests_by_lot_minute(feeds.repair_coordinates(valid), lots_xy(spark, data_dir))


def ehail_demand_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """2015 e-hail requests per app, minute, nearest lot and outcome, written."""
    return write_and_read(spark, ehail_demand(spark, data_dir), "ehail_demand", path=out)


def lot_hours(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    """The lot_hours rows that an analysis starts from.

    They come from a saved table, as lot_hours_job has written it: ``hours_table``, or else
    the one that the setting ``cabgap.lot_hours.table`` names. Without either they are
    computed from the feeds.
    """
    saved = hours_table or spark.conf.get("cabgap.lot_hours.table", None)
    if saved:
        return spark.read.schema(LOT_HOURS_TABLE).parquet(saved).select(*LOT_HOURS_COLUMNS)
    return lot_hours_from_feeds(spark, data_dir)


def lot_hours_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lot_hours rows, computed from the feeds (not written)."""
    return metrics.lot_hours_from_points(valid_pickups(spark, data_dir), free_pings(spark, data_dir),
                                         lots_xy(spark, data_dir))


def lot_hours_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write lot_hours partitioned by fleet and month, replacing earlier output.

    A rerun after a stop overwrites the partial attempt, leaving one complete copy.
    """
    rows = lot_hours_from_feeds(spark, data_dir).withColumn("month", month_of("hour_ts"))
    back = write_and_read(spark, rows.select(*LOT_HOURS_COLUMNS, "month"), "lot_hours",
                          partition_by=["fleet", "month"], path=out)
    return back.select(*LOT_HOURS_COLUMNS)


def lot_metrics_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per lot and segment (each fleet and total): demand, free minutes, unmet ratio."""
    table = metrics.lot_metrics(lot_hours(spark, data_dir))
    return write_and_read(spark, table, "lot_metrics", path=out)


def lot_metrics_rows(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    """Lot metrics computed in the plan (not written)."""
    return metrics.lot_metrics(lot_hours(spark, data_dir, hours_table=hours_table))


def total_metrics(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    """The total-segment rows of the lot metrics."""
    return (lot_metrics_rows(spark, data_dir, hours_table=hours_table).where(F.col("segment") == "total")
            .select("bbl", "demand", "free_minutes", "unmet_ratio"))


def wav_lot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    (roster,) = inputs(spark, data_dir, "wav_roster")
    lots = lots_xy(spark, data_dir)
    pickups = feeds.accessible_only(valid_pickups(spark, data_dir), roster)
    free = free_pings(spark, data_dir, wav_only=True)
    free = free.where(is_finite(F.col("lon")) & is_finite(F.col("lat")))
    demand = metrics.count_by_lot(pickups, lots, [], "demand")
    supply = metrics.count_by_lot(free, lots, [], "free_minutes")
    both = (demand.select("bbl", "demand", F.lit(0).cast("bigint").alias("free_minutes"))
            .unionByName(supply.select("bbl", F.lit(0).cast("bigint").alias("demand"),
                                       "free_minutes"))
            .groupBy("bbl").agg(F.sum("demand").cast("bigint").alias("demand"),
                                F.sum("free_minutes").cast("bigint").alias("free_minutes")))
    return both.withColumn("unmet_ratio", metrics.ratio(F.col("demand"), F.col("free_minutes")))


def wav_lot_metrics_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per lot demand, free minutes and unmet ratio of wheelchair-accessible vehicles."""
    return write_and_read(spark, wav_lot_metrics(spark, data_dir), "wav_lot_metrics", path=out)


def lot_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free minutes per lot: yellow, green and total."""
    return metrics.lot_supply(lot_hours(spark, data_dir))


def city_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citywide demand and free minutes per hour and fleet."""
    return metrics.city_hours(lot_hours(spark, data_dir))


def hour_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """lot_hours rows with their legacy hour key text."""
    return lot_hours(spark, data_dir).select(*LOT_HOURS_COLUMNS,
                                             metrics.hour_key(F.col("hour_ts")).alias("hour_key"))


# DuckDB statements.

def _matched_counts_sql(points_sql: str, prefix: str, keys: str, measure: str) -> str:
    return f"""
{prefix} AS ({points_sql}), {nearest_ctes(prefix, prefix)},
{prefix}_counts AS (SELECT b.bbl, {keys}, count(*) AS {measure}
                    FROM {prefix} p JOIN {prefix}_best b USING (lon, lat) GROUP BY ALL)
"""


PICKUP_POINTS_SQL = (f"SELECT fleet, date_trunc('hour', pickup_ts) AS hour_ts, lon, lat, vehicle_id "
                     f"FROM ({VALID_PICKUPS_SQL})")
FREE_POINTS_SQL = (f"SELECT fleet, date_trunc('hour', ts) AS hour_ts, lon, lat FROM ({FREE_MINUTES_SQL}) "
                   f"WHERE isfinite(lon) AND isfinite(lat)")

LOT_HOURS_CTES = f"""{lot_geometry_ctes()},
{_matched_counts_sql(PICKUP_POINTS_SQL, 'dem', 'p.hour_ts, p.fleet', 'demand')},
{_matched_counts_sql(FREE_POINTS_SQL, 'sup', 'p.hour_ts, p.fleet', 'free_minutes')},
lot_hours AS (SELECT bbl, hour_ts, fleet, d.demand, s.free_minutes
              FROM dem_counts d FULL OUTER JOIN sup_counts s USING (bbl, hour_ts, fleet)),
lot_metrics AS (
  SELECT bbl, fleet AS segment, sum(coalesce(demand, 0)) AS demand, sum(coalesce(free_minutes, 0)) AS free_minutes
  FROM lot_hours GROUP BY bbl, fleet
  UNION ALL
  SELECT bbl, 'total', sum(coalesce(demand, 0)), sum(coalesce(free_minutes, 0)) FROM lot_hours GROUP BY bbl),
lot_metrics_r AS (SELECT bbl, segment, demand::BIGINT AS demand, free_minutes::BIGINT AS free_minutes,
                  CASE WHEN free_minutes > 0 THEN demand / free_minutes END AS unmet_ratio FROM lot_metrics),
total_metrics AS (SELECT bbl, demand, free_minutes, unmet_ratio FROM lot_metrics_r WHERE segment = 'total')
"""

PICKUP_DEMAND_SQL = f"WITH {LOT_HOURS_CTES} SELECT bbl, hour_ts, fleet, demand FROM dem_counts"
LOT_SUPPLY_HOURS_SQL = f"WITH {LOT_HOURS_CTES} SELECT bbl, hour_ts, fleet, free_minutes FROM sup_counts"
LOT_HOURS_SQL = f"WITH {LOT_HOURS_CTES} SELECT * FROM lot_hours"
LOT_METRICS_SQL = f"WITH {LOT_HOURS_CTES} SELECT * FROM lot_metrics_r"

LOT_SUPPLY_SQL = f"""WITH {LOT_HOURS_CTES}
SELECT bbl, sum(CASE WHEN fleet = 'tpep' THEN coalesce(free_minutes, 0) ELSE 0 END)::BIGINT AS tpep_free,
       sum(CASE WHEN fleet = 'lpep' THEN coalesce(free_minutes, 0) ELSE 0 END)::BIGINT AS lpep_free,
       (sum(CASE WHEN fleet = 'tpep' THEN coalesce(free_minutes, 0) ELSE 0 END)
        + sum(CASE WHEN fleet = 'lpep' THEN coalesce(free_minutes, 0) ELSE 0 END))::BIGINT AS total_free
FROM lot_hours GROUP BY bbl"""

CITY_HOURS_SQL = f"""WITH {LOT_HOURS_CTES}
SELECT hour_ts, fleet, sum(demand)::BIGINT AS demand, sum(free_minutes)::BIGINT AS free_minutes
FROM lot_hours GROUP BY ALL"""

HOUR_KEYS_SQL = f"""WITH {LOT_HOURS_CTES}
SELECT *, concat_ws('-', year(hour_ts), month(hour_ts), day(hour_ts), hour(hour_ts)) AS hour_key FROM lot_hours"""

REQUEST_POINTS_SQL = f"""
SELECT app_id, outcome, request_ts, CASE WHEN lon > 0 AND NOT isnan(lon) THEN lat ELSE lon END AS lon,
       CASE WHEN lon > 0 AND NOT isnan(lon) THEN lon ELSE lat END AS lat
FROM ({VALID_REQUESTS_SQL}) WHERE year(request_ts) = 2015"""

EHAIL_DEMAND_SQL = f"""WITH {lot_geometry_ctes()}, rq AS ({REQUEST_POINTS_SQL}), {nearest_ctes('rq', 'rq')}
SELECT app_id, year(request_ts) AS year, month(request_ts) AS month, day(request_ts) AS day,
       hour(request_ts) AS hour, minute(request_ts) AS minute, b.bbl, outcome, count(*) AS requests
FROM rq JOIN rq_best b USING (lon, lat) GROUP BY ALL"""

WAV_LOT_METRICS_SQL = f"""WITH {lot_geometry_ctes()},
{_matched_counts_sql(PICKUP_POINTS_SQL + " WHERE vehicle_id IN (SELECT vehicle_id FROM wav_roster)", 'wd', 'NULL AS k', 'demand')},
{_matched_counts_sql(f"SELECT lon, lat FROM ({WAV_FREE_MINUTES_SQL}) WHERE isfinite(lon) AND isfinite(lat)", 'ws', 'NULL AS k', 'free_minutes')}
SELECT bbl, coalesce(d.demand, 0) AS demand, coalesce(s.free_minutes, 0) AS free_minutes,
       CASE WHEN coalesce(s.free_minutes, 0) > 0 THEN coalesce(d.demand, 0) / s.free_minutes END AS unmet_ratio
FROM wd_counts d FULL OUTER JOIN ws_counts s USING (bbl)"""


def ehail_outcome_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot: 2015 e-hail requests by outcome and the share that found no vehicle,
    a direct measure of unmet app demand."""
    e = ehail_demand(spark, data_dir)
    o = F.col("outcome")
    g = e.groupBy("bbl").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum(F.when(o == 1, F.col("requests")).otherwise(0)).cast("bigint").alias("served"),
        F.sum(F.when(o == 2, F.col("requests")).otherwise(0)).cast("bigint").alias("no_vehicle"),
        F.sum(F.when(o == 3, F.col("requests")).otherwise(0)).cast("bigint").alias("cancelled"))
    g = g.withColumn("unknown", F.col("requests") - F.col("served") - F.col("no_vehicle") - F.col("cancelled"))
    return g.withColumn("no_vehicle_share", metrics.ratio(F.col("no_vehicle"), F.col("requests")))


EHAIL_OUTCOME_BY_LOT_SQL = f"""WITH e AS ({EHAIL_DEMAND_SQL}),
g AS (SELECT bbl, sum(requests)::BIGINT AS requests,
             sum(CASE WHEN outcome = 1 THEN requests ELSE 0 END)::BIGINT AS served,
             sum(CASE WHEN outcome = 2 THEN requests ELSE 0 END)::BIGINT AS no_vehicle,
             sum(CASE WHEN outcome = 3 THEN requests ELSE 0 END)::BIGINT AS cancelled FROM e GROUP BY bbl)
SELECT *, requests - served - no_vehicle - cancelled AS unknown,
       CASE WHEN requests > 0 THEN no_vehicle / requests END AS no_vehicle_share FROM g"""
