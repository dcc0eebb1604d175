"""Occupancy: is a GPS ping inside some trip of its own vehicle?

This is an interval join (ping time within [pickup, dropoff]) that Spark has
no operator for; a join on vehicle with a range filter would pair every ping
with every trip of the vehicle. It is done instead as a sort-and-sweep:

* Trips (kind 0, carrying their dropoff) and pings (kind 1) are stacked and
  sorted per vehicle and time bucket by (time, kind). The running maximum
  dropoff at a ping covers every trip that started earlier in its bucket.
* Trips that started in earlier buckets are summarised by a carry-in: one more
  trip at the start of each bucket with pings, which ends with the latest
  dropoff of all earlier buckets. It comes from a small per (vehicle, bucket)
  table, aggregated before anything is shuffled.

A ping is occupied when the running dropoff is at or after its time. Both
trip ends are inclusive, overlapping trips still give one row per ping, and a
reversed trip covers nothing. The pings are shuffled once, by (vehicle, bucket)
rather than by vehicle. This splits a hot vehicle (such as a placeholder id that
sends a large share of all pings) over its hours, so no task holds one vehicle's
whole year, and a trip of any length costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabgap.functions.timeparse import hour_start, minute_start

VEHICLE_KEY = ("fleet", "vendor", "vehicle_id")


def label_occupancy(pings: DataFrame, trips: DataFrame, key: Sequence[str] = VEHICLE_KEY,
                    keep_untracked: bool = False) -> DataFrame:
    """Add ``occupied`` (1 or 0) to each ping.

    pings: key columns, ``ts`` and any payload columns.
    trips: key columns, ``pickup_ts`` and ``dropoff_ts``.
    Pings whose key has no trip are dropped, or kept with a null ``occupied``
    when ``keep_untracked`` is set.
    """
    key = list(key)
    bucket = hour_start(F.col("ts")).alias("bucket")
    rides = trips.select(*key, F.col("pickup_ts").alias("ts"), F.col("dropoff_ts").alias("trip_end"))
    # A ping without a vehicle or a time belongs to no trip.
    placed = pings.dropna(subset=[*key, "ts"])

    # Carry-in per (key, bucket): latest dropoff of trips that started in an
    # earlier bucket, and whether the key has any trip at all.
    per_bucket = (rides.select(*key, bucket, "trip_end", F.lit(1).alias("is_trip"), F.lit(0).alias("is_ping"))
                  .unionByName(placed.select(*key, bucket, F.lit(0).alias("is_trip"), F.lit(1).alias("is_ping")),
                               allowMissingColumns=True)
                  .groupBy(*key, "bucket").agg(F.max("trip_end").alias("trip_end"), F.max("is_trip").alias("is_trip"),
                                               F.max("is_ping").alias("has_ping")))
    by_key = Window.partitionBy(*key)
    earlier = by_key.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (per_bucket
             .select(*key, "has_ping", F.col("bucket").alias("ts"), F.max("trip_end").over(earlier).alias("trip_end"),
                     F.max("is_trip").over(by_key).alias("has_trip"))
             .where(F.col("has_ping") == 1).drop("has_ping"))

    # Sweep inside each (key, bucket): trips and the carry-in sort before pings at equal times.
    sweep = (Window.partitionBy(*key, "bucket").orderBy("ts", "kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = (rides.unionByName(carry, allowMissingColumns=True).withColumn("kind", F.lit(0))
             .unionByName(placed.withColumn("kind", F.lit(1)), allowMissingColumns=True)
             .withColumn("bucket", bucket)
             .withColumns({"run_end": F.max("trip_end").over(sweep), "tracked": F.max("has_trip").over(sweep) == 1})
             .where("kind = 1"))
    occupied = F.when(F.col("run_end") >= F.col("ts"), 1).otherwise(0)
    if keep_untracked:
        occupied = F.when(F.col("tracked"), occupied)
    else:
        swept = swept.where("tracked")
    return swept.select(*pings.columns, occupied.cast("int").alias("occupied"))


def free_minutes(labelled: DataFrame) -> DataFrame:
    """Free pings, the unit of supply, with the calendar parts of their time.

    No de-duplication: two free pings of one vehicle in one minute are two
    free minutes, and re-sent copies count again.
    """
    ts = F.col("ts")
    return (labelled.where(F.col("occupied") == 0)
            .withColumns({"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts),
                          "hour": F.hour(ts), "minute": F.minute(ts)}))


def free_minutes_per_vehicle_minute(free: DataFrame,
                                    key: Sequence[str] = ("fleet", "vendor", "vehicle_id")
                                    ) -> DataFrame:
    """Free supply counted once per vehicle and minute, with the ping count behind it."""
    return (free.withColumn("minute_ts", minute_start(F.col("ts")))
            .groupBy(*key, "minute_ts").agg(F.count(F.lit(1)).alias("pings")))
