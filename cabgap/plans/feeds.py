"""Feed validation reports: the typed rows every later job starts from.

Each function takes (spark, data_dir) and returns a DataFrame. The SQL
constants state the same results in DuckDB over the input tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabgap.plans.common import inputs
from cabgap.sources import feeds


def parse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records with both times readable in the vendor format."""
    (trips,) = inputs(spark, data_dir, "taxi_trips")
    return feeds.parse_trips(trips).select("record_id", "vendor", "fleet", "vehicle_id",
                                           "pickup_ts", "dropoff_ts")


def parse_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS pings with a full vendor-format fix time."""
    (pings,) = inputs(spark, data_dir, "gps_pings")
    return feeds.parse_pings(pings).select("vehicle_id", "fleet", "vendor", "ts", "lon", "lat")


def parse_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups with a readable time and finite coordinates."""
    (trips,) = inputs(spark, data_dir, "taxi_trips")
    return feeds.parse_pickups(trips).select("record_id", "fleet", "vehicle_id", "pickup_ts",
                                             "lon", "lat")


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-hail requests with a readable app time and finite coordinates."""
    (requests,) = inputs(spark, data_dir, "ehail_requests")
    return feeds.parse_requests(requests).select("request_id", "app_id", "request_ts", "lat",
                                                 "lon", "outcome")


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-hail points with swapped longitude and latitude put back in order."""
    (requests,) = inputs(spark, data_dir, "ehail_requests")
    present = requests.where(requests.lat.isNotNull() & requests.lon.isNotNull())
    return feeds.repair_coordinates(present).select("request_id", "app_id", "lon", "lat")


def wav_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records of wheelchair-accessible vehicles on the roster, all columns."""
    trips, roster = inputs(spark, data_dir, "taxi_trips", "wav_roster")
    return feeds.accessible_only(trips, roster).select(*trips.columns)


# DuckDB statements of the same results. The time rules are written with
# regular expressions and strptime, independently of the Spark parsers.
VENDOR_RE = r"'^(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'"
ISO_RE = r"'^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'"
APP_RE = r"'^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$'"


def vendor_ts_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {VENDOR_RE}) "
            f"THEN try_strptime({col}, '%m-%d-%Y %H:%M:%S') END")


def pickup_ts_sql(col: str) -> str:
    return (f"coalesce({vendor_ts_sql(col)}, CASE WHEN regexp_matches({col}, {ISO_RE}) "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


def app_ts_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {APP_RE}) THEN coalesce("
            f"try_strptime({col}, '%m/%d/%Y %H:%M:%S'), try_strptime({col}, '%m/%d/%Y %H:%M')) END")


def finite_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND isfinite({col}))"


VALID_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT record_id, vendor, fleet, vehicle_id,
         {vendor_ts_sql('pickup_time')} AS pickup_ts, {vendor_ts_sql('dropoff_time')} AS dropoff_ts
  FROM taxi_trips) WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
"""

VALID_PINGS_SQL = f"""
SELECT * FROM (
  SELECT vehicle_id, fleet, vendor, CASE WHEN length(fix_time) = 19 THEN {vendor_ts_sql('fix_time')} END AS ts,
         lon, lat
  FROM gps_pings) WHERE ts IS NOT NULL
"""

VALID_PICKUPS_SQL = f"""
SELECT * FROM (
  SELECT record_id, fleet, vehicle_id, {pickup_ts_sql('pickup_time')} AS pickup_ts,
         pickup_lon AS lon, pickup_lat AS lat
  FROM taxi_trips WHERE {finite_sql('pickup_lon')} AND {finite_sql('pickup_lat')})
WHERE pickup_ts IS NOT NULL
"""

VALID_REQUESTS_SQL = f"""
SELECT * FROM (
  SELECT request_id, app_id, {app_ts_sql('request_time')} AS request_ts, lat, lon, outcome
  FROM ehail_requests WHERE {finite_sql('lat')} AND {finite_sql('lon')})
WHERE request_ts IS NOT NULL
"""

REPAIRED_COORDINATES_SQL = """
SELECT request_id, app_id, CASE WHEN lon > 0 AND NOT isnan(lon) THEN lat ELSE lon END AS lon,
       CASE WHEN lon > 0 AND NOT isnan(lon) THEN lon ELSE lat END AS lat
FROM ehail_requests WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

WAV_TRIPS_SQL = """
SELECT * FROM taxi_trips t WHERE EXISTS (SELECT 1 FROM wav_roster r WHERE r.vehicle_id = t.vehicle_id)
"""
