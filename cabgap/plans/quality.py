"""Feed quality reports: repeats, unreadable times, odd trips and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.functions.timeparse import is_finite, parse_vendor_time
from cabgap.plans.common import inputs
from cabgap.plans.feeds import VALID_PINGS_SQL, VALID_REQUESTS_SQL, VALID_TRIPS_SQL, vendor_ts_sql
from cabgap.sources import feeds

FEED_KEYS = {"taxi_trips": ["record_id"], "gps_pings": ["vehicle_id", "fix_time"],
             "ehail_requests": ["request_id"]}


def repeats(df: DataFrame, groups: list[str]) -> DataFrame:
    """Rows minus distinct rows (equal in every column, nulls and NaN equal), per group.

    Counting per distinct row is a partial aggregation, so a row re-sent many
    times is combined map-side before the shuffle.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy(*groups).agg(F.sum(F.col("_copies") - 1).cast("bigint").alias("repeated"))


def trip_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor and fleet: rows, repeats, unreadable times, reversed, long and
    out-of-year trips, and rows without a pickup point."""
    (trips,) = inputs(spark, data_dir, "taxi_trips")
    p = parse_vendor_time(F.col("pickup_time"))
    d = parse_vendor_time(F.col("dropoff_time"))
    typed = trips.select("vendor", "fleet", p.alias("p"), d.alias("d"),
                         (is_finite(F.col("pickup_lon")) & is_finite(F.col("pickup_lat"))).alias("pt"))
    ok = F.col("p").isNotNull() & F.col("d").isNotNull()
    counts = typed.groupBy("vendor", "fleet").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("p").isNull()).alias("bad_pickup_time"),
        F.count_if(F.col("d").isNull()).alias("bad_dropoff_time"),
        F.count_if(ok & (F.col("d") < F.col("p"))).alias("reversed"),
        F.count_if(ok & (F.col("d") > F.col("p") + F.expr("INTERVAL 24 HOURS"))).alias("over_24h"),
        F.count_if(ok & (F.year("p") != 2015)).alias("outside_2015"),
        F.count_if(~F.col("pt")).alias("no_pickup_point"))
    out = counts.join(repeats(trips, ["vendor", "fleet"]), ["vendor", "fleet"], "left")
    return out.select("vendor", "fleet", "n_rows", F.coalesce("repeated", F.lit(0)).alias("repeated"),
                      "bad_pickup_time", "bad_dropoff_time", "reversed", "over_24h", "outside_2015",
                      "no_pickup_point")


def feed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event feed: rows, distinct rows and keys seen on more than one row."""
    parts = []
    for name, key in FEED_KEYS.items():
        (df,) = inputs(spark, data_dir, name)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        rows = copies.agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        keyed = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("c"))
                 .agg(F.count_if(F.col("c") > 1).alias("repeated_keys")))
        parts.append(rows.withColumn("_one", F.lit(1)).join(keyed.withColumn("_one", F.lit(1)), "_one")
                     .select(F.lit(name).alias("feed"), F.col("n_rows").cast("bigint"),
                             F.col("distinct_rows").cast("bigint"),
                             F.col("repeated_keys").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lags(name: str, df: DataFrame, event: str) -> DataFrame:
    lag = F.timestamp_diff("MICROSECOND", F.col(event), F.col("received_at")) / 1e6
    return df.select(F.lit(name).alias("feed"), F.to_date(event).alias("event_date"),
                     lag.alias("lag_s"))


def arrival_lag_profile(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per feed and event day: rows, rows over an hour late and approximate lag percentiles.

    Lags come from zone-free timestamps, so no daylight-saving shift enters.
    Percentiles merge fixed-size sketches per group map-side.
    """
    trips, pings, requests = inputs(spark, data_dir, "taxi_trips", "gps_pings", "ehail_requests")
    lags = (_lags("taxi_trips", feeds.parse_trips(trips), "pickup_ts")
            .unionByName(_lags("gps_pings", feeds.parse_pings(pings), "ts"))
            .unionByName(_lags("ehail_requests", feeds.parse_requests(requests), "request_ts")))
    ps = F.percentile_approx("lag_s", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    g = lags.groupBy("feed", "event_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("lag_s") > 3600).alias("late"), ps.alias("q"))
    return g.select("feed", "event_date", "n", "late", F.col("q")[0].alias("p50_s"),
                    F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s"))


# DuckDB statements.

TRIP_FEED_QUALITY_SQL = f"""
WITH t AS (SELECT *, {vendor_ts_sql('pickup_time')} AS p, {vendor_ts_sql('dropoff_time')} AS d FROM taxi_trips),
rep AS (SELECT vendor, fleet, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM taxi_trips) GROUP BY vendor, fleet)
SELECT vendor, fleet, count(*) AS n_rows, (count(*) - max(rep.distinct_rows))::BIGINT AS repeated,
       count(*) FILTER (WHERE p IS NULL) AS bad_pickup_time, count(*) FILTER (WHERE d IS NULL) AS bad_dropoff_time,
       count(*) FILTER (WHERE p IS NOT NULL AND d IS NOT NULL AND d < p) AS reversed,
       count(*) FILTER (WHERE p IS NOT NULL AND d IS NOT NULL AND d > p + INTERVAL 24 HOUR) AS over_24h,
       count(*) FILTER (WHERE p IS NOT NULL AND d IS NOT NULL AND year(p) <> 2015) AS outside_2015,
       count(*) FILTER (WHERE NOT (pickup_lon IS NOT NULL AND isfinite(pickup_lon) AND pickup_lat IS NOT NULL
                                   AND isfinite(pickup_lat))) AS no_pickup_point
FROM t LEFT JOIN rep USING (vendor, fleet) GROUP BY vendor, fleet"""

FEED_REPEATS_SQL = """
SELECT 'taxi_trips' AS feed, (SELECT count(*) FROM taxi_trips) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM taxi_trips)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT record_id FROM taxi_trips GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'gps_pings', (SELECT count(*) FROM gps_pings), (SELECT count(*) FROM (SELECT DISTINCT * FROM gps_pings)),
       (SELECT count(*) FROM (SELECT vehicle_id, fix_time FROM gps_pings GROUP BY ALL HAVING count(*) > 1))
UNION ALL
SELECT 'ehail_requests', (SELECT count(*) FROM ehail_requests),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ehail_requests)),
       (SELECT count(*) FROM (SELECT request_id FROM ehail_requests GROUP BY ALL HAVING count(*) > 1))"""

ARRIVAL_LAGS_SQL = f"""
SELECT 'taxi_trips' AS feed, pickup_ts AS e, received_at FROM ({VALID_TRIPS_SQL.replace('SELECT record_id,', 'SELECT received_at, record_id,')})
UNION ALL SELECT 'gps_pings', ts, received_at FROM ({VALID_PINGS_SQL.replace('SELECT vehicle_id,', 'SELECT received_at, vehicle_id,')})
UNION ALL SELECT 'ehail_requests', request_ts, received_at FROM ({VALID_REQUESTS_SQL.replace('SELECT request_id,', 'SELECT received_at, request_id,')})"""

ARRIVAL_LAG_COUNTS_SQL = f"""
WITH l AS ({ARRIVAL_LAGS_SQL})
SELECT feed, CAST(e AS DATE) AS event_date, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(e) > 3600000000) AS late
FROM l GROUP BY ALL"""
