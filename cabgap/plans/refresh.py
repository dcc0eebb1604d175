"""Month-scoped upsert of lot_hours for newly arrived and late rows.

Only months touched since the last run are recomputed and rewritten (dynamic
partition overwrite), so files of other months stay as they are. A month is
touched when a row received after the cutoff has a pickup, dropoff or fix
time in it, or when late trips change the label of an earlier ping in it: from free
to occupied, or from dropped to either where the vehicle had no valid trip before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.operators import metrics, occupancy
from cabgap.operators.lots import with_one_row
from cabgap.operators.occupancy import VEHICLE_KEY
from cabgap.functions.timeparse import parse_vendor_time
from cabgap.plans.common import inputs, month_of, write_and_read
from cabgap.plans.lot_hours import LOT_HOURS_COLUMNS, LOT_HOURS_TABLE
from cabgap.plans.matching import lots_xy
from cabgap.sources import feeds


def touched_months(spark: SparkSession, data_dir: str, since: str) -> DataFrame:
    """Distinct yyyy-MM labels of months that rows received after ``since`` affect."""
    trips, pings = inputs(spark, data_dir, "taxi_trips", "gps_pings")
    cutoff = F.lit(since).cast("timestamp_ntz")
    key, run = list(VEHICLE_KEY), f"refresh-{uuid.uuid4().hex}"
    # Late trips are few beside the feed, so they are taken out of it once.
    late = write_and_read(spark, trips.where(F.col("received_at") > cutoff)
                          .select("record_id", *key, "pickup_time", "dropoff_time", "received_at"), f"{run}/late_trips")
    # Each time counts on its own, whatever else is wrong with the row.
    late_times = late.select(F.explode(F.array(feeds.pickup_time(F.col("pickup_time")),
                                               parse_vendor_time(F.col("dropoff_time")))).alias("ts"))
    new_trips, old_trips = feeds.parse_trips(late), feeds.parse_trips(trips).where(F.col("received_at") <= cutoff)
    first_trip_keys = new_trips.select(*key).distinct().join(old_trips.select(*key).distinct(), key, "left_anti")
    # A vehicle's pings are reduced to its months before they meet the vehicles.
    valid_pings = feeds.parse_pings(pings)
    ping_months = (valid_pings.where("received_at is not null")
                   .select(*key, month_of("ts").alias("month"), (F.col("received_at") > cutoff).alias("is_new")).distinct()
                   .join(first_trip_keys.withColumn("is_entering", F.lit(True)), key, "left")
                   .where("is_new or is_entering").select("month"))
    months = [late_times.where("ts is not null").select(month_of("ts").alias("month")), ping_months,
              _newly_covered(spark, valid_pings.where(F.col("received_at") <= cutoff), old_trips, new_trips, run)
              .select(month_of("ts").alias("month"))]
    return reduce(DataFrame.unionByName, months).distinct()


def _newly_covered(spark: SparkSession, old_pings: DataFrame, old_trips: DataFrame, new_trips: DataFrame,
                   run: str) -> DataFrame:
    """Old pings that were free and that a long new trip covers.

    The first and last month of a trip are touched anyway, so labels are only compared
    under the few trips that have a whole month between. These trips, and the pings between
    the first and the last of their vehicle, are written: Spark then knows how few they are,
    and the two labellings don't go back to the feeds for them.
    """
    key = list(VEHICLE_KEY)
    long_trips = write_and_read(spark, new_trips.where(
        F.trunc("dropoff_ts", "month") > F.add_months(F.trunc("pickup_ts", "month"), 1)), f"{run}/long_trips")
    spans = long_trips.groupBy(*key).agg(F.min("pickup_ts").alias("span_start"), F.max("dropoff_ts").alias("span_end"))
    within = write_and_read(spark, old_pings.join(spans, key).where("ts between span_start and span_end")
                            .select(*key, "ts"), f"{run}/pings_under_long_trips")
    under_long = occupancy.label_occupancy(within, long_trips).where("occupied = 1").drop("occupied")
    return occupancy.label_occupancy(under_long, old_trips.join(spans, key, "left_semi")).where("occupied = 0")


def lot_hours_for_months(spark: SparkSession, data_dir: str, months: DataFrame) -> DataFrame:
    """lot_hours rows of the given months, from inputs restricted to those months.

    Trips are restricted to those overlapping the months; a ping whose vehicle
    has valid trips only elsewhere is still free, so trip keys come from all trips.
    Labelling goes through its pings and trips twice. Those of the months are few beside
    the feeds, so they are parsed and written once, and labelled from there.
    """
    trips, pings = inputs(spark, data_dir, "taxi_trips", "gps_pings")
    run = f"refresh-{uuid.uuid4().hex}"
    wanted = F.broadcast(months)
    valid_trips = feeds.parse_trips(trips)
    pk = feeds.parse_pickups(trips).withColumn("month", month_of("pickup_ts"))
    pk = pk.join(wanted, "month", "left_semi")
    vp = write_and_read(spark, feeds.parse_pings(pings).withColumn("month", month_of("ts")).join(wanted, "month", "left_semi")
                        .select(*VEHICLE_KEY, "ts", "lon", "lat"), f"{run}/pings")
    starts = F.to_timestamp_ntz(F.concat(F.col("month"), F.lit("-01 00:00:00")))
    span = months.agg(F.min(starts).alias("m0"), F.max(F.add_months(starts, 1)).alias("m1"))
    # A superset of the trips overlapping the months is enough: a ping's label
    # depends only on the trips that contain it.
    overlapping = write_and_read(spark, with_one_row(valid_trips, span)
                                 .where((F.col("pickup_ts") < F.col("m1")) & (F.col("dropoff_ts") >= F.col("m0")))
                                 .select(*VEHICLE_KEY, "pickup_ts", "dropoff_ts"), f"{run}/trips")
    labelled = occupancy.label_occupancy(vp, overlapping, keep_untracked=True)
    with_trips = valid_trips.select(*VEHICLE_KEY).distinct()
    labelled = labelled.join(with_trips, list(VEHICLE_KEY), "left_semi").withColumn(
        "occupied", F.coalesce(F.col("occupied"), F.lit(0)))
    lots = lots_xy(spark, data_dir)
    demand = metrics.demand_by_lot_hour(pk.drop("month"), lots)
    supply = metrics.supply_by_lot_hour(occupancy.free_minutes(labelled), lots)
    return metrics.combine_lot_hours(demand, supply)


def _by_month(lot_hours: DataFrame, name: str) -> DataFrame:
    return lot_hours.groupBy("month").agg(F.count(F.lit(1)).alias(name))


def refresh_lot_hours(spark: SparkSession, data_dir: str, table: str, since: str) -> DataFrame:
    """Rewrite the touched months of the lot_hours table at ``table`` and return the table."""
    refresh_months(spark, data_dir, table, since)
    return spark.read.schema(LOT_HOURS_TABLE).parquet(table).select(*LOT_HOURS_COLUMNS)


def refresh_months(spark: SparkSession, data_dir: str, table: str, since: str) -> DataFrame:
    """Refresh the lot_hours table at ``table`` and report what became of each month:
    kept, rewritten, added or removed, with its rows before and after."""
    run = f"refresh-{uuid.uuid4().hex}"
    months = write_and_read(spark, touched_months(spark, data_dir, since), f"{run}/months")
    rows = lot_hours_for_months(spark, data_dir, months).withColumn("month", month_of("hour_ts"))
    new = write_and_read(spark, rows.select(*LOT_HOURS_COLUMNS, "month"), f"{run}/rows")
    saved = spark.read.schema(LOT_HOURS_TABLE).parquet(table)
    parts = ["fleet", "month"]
    saved_parts = write_and_read(spark, saved.groupBy(*parts).agg(F.count(F.lit(1)).alias("rows_before")), f"{run}/before")
    emptied = (saved_parts.select(*parts).join(months, "month", "left_semi")
               .join(new.select(*parts).distinct(), parts, "left_anti").collect())
    (new.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(table))
    # Overwriting by partition leaves those alone that have no rows any more. A partitioned
    # write of no rows replaces their files with none.
    for part in emptied:
        (new.drop(*parts).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
         .partitionBy("bbl").parquet(f"{table}/fleet={part.fleet}/month={part.month}"))
    before = saved_parts.groupBy("month").agg(F.sum("rows_before").alias("rows_before"))
    after = _by_month(spark.read.schema(LOT_HOURS_TABLE).parquet(table), "rows_after")
    outcome = (F.when(F.col("touched").isNull(), "kept").when(F.col("rows_before") == 0, "added")
               .when(F.col("rows_after") == 0, "removed").otherwise("rewritten"))
    return (before.join(after, "month", "full").join(months.withColumn("touched", F.lit(True)), "month", "left")
            .na.fill(0, ["rows_before", "rows_after"])
            .select(F.to_date(F.concat("month", F.lit("-01"))).alias("month"), "rows_before", "rows_after", outcome.alias("outcome")))
