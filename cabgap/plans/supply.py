"""Supply jobs: occupancy labels and free minutes.

A free minute is a valid ping that falls in no valid trip of its own vehicle
(fleet, vendor, vehicle_id). Pings of vehicles without any valid trip are
not supply: they are dropped, and counted separately in the summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.operators import occupancy, spells
from cabgap.plans.common import inputs, write_and_read
from cabgap.plans.feeds import VALID_PINGS_SQL, VALID_TRIPS_SQL
from cabgap.sources import feeds

LABEL_COLUMNS = ["vehicle_id", "fleet", "vendor", "ts", "lon", "lat", "occupied"]
FREE_COLUMNS = ["vehicle_id", "fleet", "vendor", "ts", "year", "month", "day", "hour", "minute",
                "lon", "lat"]


def labelled_pings(spark: SparkSession, data_dir: str, wav_only: bool = False,
                   keep_untracked: bool = False) -> DataFrame:
    trips, pings = inputs(spark, data_dir, "taxi_trips", "gps_pings")
    valid_trips = feeds.parse_trips(trips)
    valid_pings = feeds.parse_pings(pings)
    if wav_only:
        (roster,) = inputs(spark, data_dir, "wav_roster")
        valid_trips = feeds.accessible_only(valid_trips, roster)
        valid_pings = feeds.accessible_only(valid_pings, roster)
    return occupancy.label_occupancy(valid_pings, valid_trips, keep_untracked=keep_untracked)


def occupancy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid ping of a vehicle with trips, flagged occupied (1) or free (0)."""
    return labelled_pings(spark, data_dir).select(*LABEL_COLUMNS)


def free_pings(spark: SparkSession, data_dir: str, wav_only: bool = False) -> DataFrame:
    """Free pings with calendar parts and arrival time (not written)."""
    return occupancy.free_minutes(labelled_pings(spark, data_dir, wav_only=wav_only))


def free_minutes_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the free-minute table, partitioned by fleet, and return it."""
    free = free_pings(spark, data_dir).select(*FREE_COLUMNS)
    return write_and_read(spark, free, "free_minutes", partition_by=["fleet"], path=out)


def wav_free_minutes_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Free minutes of wheelchair-accessible vehicles only, written partitioned by fleet."""
    free = free_pings(spark, data_dir, wav_only=True).select(*FREE_COLUMNS)
    return write_and_read(spark, free, "wav_free_minutes", partition_by=["fleet"], path=out)


def free_minutes_per_vehicle_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free supply counted once per vehicle and minute, with its ping count."""
    return (occupancy.free_minutes_per_vehicle_minute(free_pings(spark, data_dir))
            .select("fleet", "vendor", "vehicle_id", "minute_ts", "pings"))


def vacant_spells_job(spark: SparkSession, data_dir: str, max_gap_minutes: int = 10) -> DataFrame:
    """Write how long vehicles stay free between riders, one row per spell, and return it."""
    found = spells.vacant_spells(labelled_pings(spark, data_dir), max_gap_minutes)
    return write_and_read(spark, found, "vacant_spells")


def ping_occupancy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ping accounted for per (fleet, vendor): invalid, no trips, occupied, free."""
    (pings,) = inputs(spark, data_dir, "gps_pings")
    totals = pings.groupBy("fleet", "vendor").agg(F.count(F.lit(1)).alias("pings"))
    labelled = labelled_pings(spark, data_dir, keep_untracked=True)
    states = labelled.groupBy("fleet", "vendor").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_if(F.col("occupied").isNull()).alias("no_trips"),
        F.count_if(F.col("occupied") == 1).alias("occupied"),
        F.count_if(F.col("occupied") == 0).alias("free"))
    joined = totals.join(states, ["fleet", "vendor"], "left")
    return joined.select(
        "fleet", "vendor", "pings",
        (F.col("pings") - F.coalesce(F.col("valid"), F.lit(0))).alias("invalid"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("no_trips", "occupied", "free")])


OCCUPANCY_LABELS_SQL = f"""
WITH vp AS ({VALID_PINGS_SQL}), vt AS ({VALID_TRIPS_SQL})
SELECT p.vehicle_id, p.fleet, p.vendor, p.ts, p.lon, p.lat,
       CASE WHEN EXISTS (SELECT 1 FROM vt t WHERE t.fleet = p.fleet AND t.vendor = p.vendor
                         AND t.vehicle_id = p.vehicle_id AND t.pickup_ts <= p.ts AND p.ts <= t.dropoff_ts)
            THEN 1 ELSE 0 END AS occupied
FROM vp p
WHERE EXISTS (SELECT 1 FROM vt t WHERE t.fleet = p.fleet AND t.vendor = p.vendor AND t.vehicle_id = p.vehicle_id)
"""


def free_minutes_sql(wav_only: bool = False) -> str:
    roster = ("AND vehicle_id IN (SELECT vehicle_id FROM wav_roster)" if wav_only else "")
    return f"""
SELECT vehicle_id, fleet, vendor, ts, year(ts) AS year, month(ts) AS month, day(ts) AS day,
       hour(ts) AS hour, minute(ts) AS minute, lon, lat
FROM ({OCCUPANCY_LABELS_SQL}) WHERE occupied = 0 {roster}
"""


FREE_MINUTES_SQL = free_minutes_sql()
WAV_FREE_MINUTES_SQL = free_minutes_sql(wav_only=True)

FREE_MINUTES_PER_VEHICLE_MINUTE_SQL = f"""
SELECT fleet, vendor, vehicle_id, date_trunc('minute', ts) AS minute_ts, count(*) AS pings
FROM ({FREE_MINUTES_SQL}) GROUP BY ALL
"""

PING_OCCUPANCY_SUMMARY_SQL = f"""
WITH lab AS ({OCCUPANCY_LABELS_SQL}), vp AS ({VALID_PINGS_SQL}),
tot AS (SELECT fleet, vendor, count(*) AS pings FROM gps_pings GROUP BY ALL),
val AS (SELECT fleet, vendor, count(*) AS valid FROM vp GROUP BY ALL),
st AS (SELECT fleet, vendor, count(*) FILTER (WHERE occupied = 1) AS occupied,
              count(*) FILTER (WHERE occupied = 0) AS free FROM lab GROUP BY ALL)
SELECT tot.fleet, tot.vendor, tot.pings, tot.pings - coalesce(valid, 0) AS invalid,
       coalesce(valid, 0) - coalesce(occupied, 0) - coalesce(free, 0) AS no_trips,
       coalesce(occupied, 0) AS occupied, coalesce(free, 0) AS free
FROM tot LEFT JOIN val USING (fleet, vendor) LEFT JOIN st USING (fleet, vendor)
"""

VACANT_SPELLS_SQL = f"""WITH p AS (SELECT fleet, vendor, vehicle_id, ts, occupied FROM ({OCCUPANCY_LABELS_SQL})),
o AS (SELECT *, row_number() OVER w AS i, lag(ts) OVER w AS before, lag(occupied) OVER w AS was FROM p
      WINDOW w AS (PARTITION BY fleet, vendor, vehicle_id ORDER BY ts)),
s AS (SELECT *, sum(CASE WHEN was = 0 AND occupied = 0 AND ts - before <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY fleet, vendor, vehicle_id ORDER BY i) AS spell FROM o)
SELECT fleet, vendor, vehicle_id, min(ts) AS start_ts, max(ts) AS end_ts,
       date_diff('second', min(ts), max(ts)) / 60 AS minutes, count(*) AS pings
FROM s WHERE occupied = 0 GROUP BY fleet, vendor, vehicle_id, spell"""
