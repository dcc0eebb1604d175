"""Where to send taxis: demand ahead, trips between boroughs, underserved zones, and the
vacant taxis around riders who found none."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.functions.timeparse import hour_start, is_finite
from cabgap.operators import forecast, metrics, nearby, spatial, zones
from cabgap.plans.common import inputs, write_and_read
from cabgap.plans.feeds import VALID_REQUESTS_SQL, finite_sql, pickup_ts_sql
from cabgap.plans.lot_study import LOT_DIMENSION_SQL, OVERALL_BUCKETS_SQL, lot_dimension, overall_bucket_rows
from cabgap.plans.matching import lot_geometry_ctes, lots_xy, nearest_ctes, projection_sql, valid_pickups
from cabgap.plans.supply import FREE_MINUTES_SQL, free_pings
from cabgap.plans.temporal import STUDY_END, STUDY_START
from cabgap.sources import feeds


def _boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lot_dimension(spark, data_dir).select("bbl", "borough")


def demand_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2015-12-01 00:00:00") -> DataFrame:
    """Forecasts computed in the plan (not written)."""
    pickups = valid_pickups(spark, data_dir).where(F.year("pickup_ts") == 2015)
    by_lot = metrics.count_by_lot(pickups.withColumn("hour_ts", hour_start(F.col("pickup_ts"))),
                                  lots_xy(spark, data_dir), ["hour_ts"], "demand")
    return forecast.forecast_hours(by_lot.join(_boroughs(spark, data_dir), "bbl"), "borough", STUDY_START, STUDY_END, cutoff)


def demand_forecast_job(spark: SparkSession, data_dir: str, cutoff: str = "2015-12-01 00:00:00",
                        out: str | None = None) -> DataFrame:
    """Write each borough's forecast and actual pickups for every hour from ``cutoff`` to the
    end of 2015, and return them. Only pickups before the cutoff shape forecasts."""
    return write_and_read(spark, demand_forecast(spark, data_dir, cutoff), "demand_forecast", path=out)


def trip_flows_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the trips between boroughs per kind of day and hour of the pickup, and return them.

    Both ends must lie at a lot. The pickup is matched first and gives way to its borough. ``share`` is a flow's part of all
    trips that leave the borough in that hour and on that kind of day.
    """
    (trips,) = inputs(spark, data_dir, "taxi_trips")
    lots, boroughs = lots_xy(spark, data_dir), _boroughs(spark, data_dir)
    ends = trips.where(is_finite(F.col("dropoff_lon")) & is_finite(F.col("dropoff_lat")))
    when = feeds.parse_pickups(ends, also=["dropoff_lon", "dropoff_lat"]).withColumns({
        "day_type": F.when(F.weekday(F.to_date("pickup_ts")) >= 5, 2).otherwise(1), "hour": F.hour("pickup_ts")})
    start = ["from_borough", "day_type", "hour"]
    left = (spatial.match_nearest(when, lots, ["day_type", "hour", "dropoff_lon", "dropoff_lat"])
            .join(boroughs, "bbl", "left").withColumnRenamed("borough", "from_borough")
            .select(*start, "dropoff_lon", "dropoff_lat"))
    # The second match reads its points twice, so they are saved rather than matched again.
    left = write_and_read(spark, left, "trip_flow_starts")
    reached = (metrics.count_by_lot(left, lots, start, "trips", lon="dropoff_lon", lat="dropoff_lat")
               .join(boroughs, "bbl", "left").withColumnRenamed("borough", "to_borough"))
    flows = reached.groupBy("from_borough", "to_borough", "day_type", "hour").agg(F.sum("trips").alias("trips"))
    # A few thousand rows at most: boroughs, kinds of day and hours.
    every = F.expr("sum(trips) OVER (PARTITION BY from_borough, day_type, hour)")
    return write_and_read(spark, flows.withColumn("share", F.col("trips") / every), "trip_flows", path=out)


def unmet_zones_job(spark: SparkSession, data_dir: str, reach_ft: float = 200.0, out: str | None = None) -> DataFrame:
    """Write the zones of neighbouring lots in the top third by unmet ratio, and return them.

    Lots are neighbours if the box of one, grown by ``reach_ft`` on every side, meets the
    other's. Table ``unmet_zone_lots`` gives each lot's zone, for maps.
    """
    run = uuid.uuid4().hex

    def save(df: DataFrame, name: str) -> DataFrame:
        return write_and_read(spark, df, f"unmet_zone_steps/{run}/{name}")

    top = overall_bucket_rows(spark, data_dir).where("spatial_bkt = 'Top33_P'").select("bbl", "demand", "free_minutes")
    corners = [F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax")]
    lots = save(top.join(lots_xy(spark, data_dir).groupBy("bbl").agg(*corners), "bbl"), "lots")
    placed = write_and_read(spark, lots.join(zones.connect(lots, zones.neighbours(lots, reach_ft), save), "bbl"), "unmet_zone_lots")
    found = placed.groupBy("zone").agg(
        F.count("*").alias("lots"), F.sum("demand").alias("demand"), F.sum("free_minutes").alias("free_minutes"), *corners)
    ratio = metrics.ratio(F.col("demand"), F.col("free_minutes")).alias("unmet_ratio")
    return write_and_read(spark, found.select("zone", "lots", "demand", "free_minutes", ratio, "xmin", "ymin", "xmax", "ymax"),
                          "unmet_zones", path=out)


def unserved_request_taxis_job(spark: SparkSession, data_dir: str, reach_ft: float = 2640.0, window_s: int = 300,
                               out: str | None = None) -> DataFrame:
    """Write each 2015 e-hail request that found no vehicle, with the number of vacant taxis
    that were near it, and return them.

    Near is at most ``reach_ft`` feet away and at most ``window_s`` seconds before or after the
    request. Many taxis mean that supply was there but not reached.
    """
    (requests,) = inputs(spark, data_dir, "ehail_requests")
    unserved = feeds.repair_coordinates(
        feeds.parse_requests(requests).where((F.year("request_ts") == 2015) & (F.col("outcome") == 2)))
    matched = spatial.match_counted(unserved, lots_xy(spark, data_dir), ["request_id", "app_id", "request_ts"])
    points = spatial.project_points(matched).select("request_id", "app_id", F.col("request_ts").alias("at"), "bbl", "n", "x", "y")
    free = free_pings(spark, data_dir).where(is_finite(F.col("lon")) & is_finite(F.col("lat")))
    counted = nearby.vehicles_near(points, spatial.project_points(free), reach_ft, window_s)
    rows = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n")))).select(
        "request_id", "app_id", F.col("at").alias("request_ts"), "bbl", "taxis", "nearest_ft")
    return write_and_read(spark, rows, "unserved_request_taxis", path=out)


# DuckDB statements.

TRIP_FLOWS_SQL = f"""WITH {lot_geometry_ctes()},
t AS (SELECT * FROM (SELECT {pickup_ts_sql('pickup_time')} AS ts, pickup_lon, pickup_lat, dropoff_lon, dropoff_lat FROM taxi_trips
      WHERE {' AND '.join(finite_sql(c) for c in ('pickup_lon', 'pickup_lat', 'dropoff_lon', 'dropoff_lat'))}) WHERE ts IS NOT NULL),
ends AS (SELECT pickup_lon AS lon, pickup_lat AS lat FROM t UNION SELECT dropoff_lon, dropoff_lat FROM t),
{nearest_ctes('ends', 'ends')}, d AS (SELECT DISTINCT bbl, borough FROM ({LOT_DIMENSION_SQL})),
f AS (SELECT a.borough AS from_borough, b.borough AS to_borough, CASE WHEN isodow(ts) >= 6 THEN 2 ELSE 1 END AS day_type,
             hour(ts) AS hour, count(*) AS trips
      FROM t JOIN ends_best p ON p.lon = pickup_lon AND p.lat = pickup_lat JOIN ends_best q ON q.lon = dropoff_lon AND q.lat = dropoff_lat
      LEFT JOIN d a ON a.bbl = p.bbl LEFT JOIN d b ON b.bbl = q.bbl GROUP BY ALL)
SELECT *, trips / sum(trips) OVER (PARTITION BY from_borough, day_type, hour) AS share FROM f"""

UNMET_ZONES_SQL = f"""WITH RECURSIVE {lot_geometry_ctes()},
top AS (SELECT o.bbl, demand, free_minutes, xmin, ymin, xmax, ymax FROM ({OVERALL_BUCKETS_SQL}) o JOIN lot_box USING (bbl)
        WHERE spatial_bkt = 'Top33_P'),
near AS (SELECT a.bbl AS a, b.bbl AS b FROM top a JOIN top b ON a.xmin - 200 <= b.xmax AND a.xmax + 200 >= b.xmin
         AND a.ymin - 200 <= b.ymax AND a.ymax + 200 >= b.ymin),
reached AS (SELECT bbl AS a, bbl AS b FROM top UNION SELECT r.a, n.b FROM reached r JOIN near n ON n.a = r.b),
z AS (SELECT a AS bbl, min(b) AS zone FROM reached GROUP BY a)
SELECT zone, count(*) AS lots, sum(demand)::BIGINT AS demand, sum(free_minutes)::BIGINT AS free_minutes,
       sum(demand) / sum(free_minutes) AS unmet_ratio, min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
FROM top JOIN z USING (bbl) GROUP BY zone"""

_X, _Y = projection_sql("lon", "lat")
UNSERVED_REQUEST_TAXIS_SQL = f"""WITH {lot_geometry_ctes()},
rq AS (SELECT row_number() OVER () AS i, request_id, app_id, request_ts, CASE WHEN lon > 0 THEN lat ELSE lon END AS lon,
              CASE WHEN lon > 0 THEN lon ELSE lat END AS lat
       FROM ({VALID_REQUESTS_SQL}) WHERE year(request_ts) = 2015 AND outcome = 2), {nearest_ctes('rq', 'rq')},
r AS (SELECT rq.*, bbl, {_X.replace('lon', 'rq.lon').replace('lat', 'rq.lat')} AS x, {_Y.replace('lon', 'rq.lon').replace('lat', 'rq.lat')} AS y
      FROM rq JOIN rq_best n ON n.lon = rq.lon AND n.lat = rq.lat),
p AS (SELECT fleet, vendor, vehicle_id, ts, {_X} AS x, {_Y} AS y FROM ({FREE_MINUTES_SQL}) WHERE isfinite(lon) AND isfinite(lat))
SELECT request_id, app_id, request_ts, bbl, count(DISTINCT (fleet, vendor, vehicle_id)) FILTER (p.ts IS NOT NULL) AS taxis,
       min(sqrt((p.x - r.x) * (p.x - r.x) + (p.y - r.y) * (p.y - r.y))) AS nearest_ft
FROM r LEFT JOIN p ON p.ts BETWEEN request_ts - INTERVAL 300 SECOND AND request_ts + INTERVAL 300 SECOND
     AND sqrt((p.x - r.x) * (p.x - r.x) + (p.y - r.y) * (p.y - r.y)) <= 2640
GROUP BY i, request_id, app_id, request_ts, bbl"""
