"""Vacant spells: runs of free pings of one vehicle without a long gap or an occupied ping.

A window over a vehicle's whole history would hold a hot vehicle in one task. So runs are
first built inside each (vehicle, hour). Only the first and the last run of an hour can go
on in another hour; these, at most two an hour, are then joined up per vehicle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabgap.functions.timeparse import hour_start, wall_seconds
from cabgap.operators.occupancy import VEHICLE_KEY


def _goes_on(window, start: Column, gap_seconds: int) -> Column:
    """Is this row free, and free without a long gap since the row before it?"""
    gap = wall_seconds(start) - wall_seconds(F.lag("end_ts").over(window))
    return F.coalesce((F.col("occupied") == 0) & (F.lag("occupied").over(window) == 0) & (gap <= gap_seconds), F.lit(False))


def _merge_runs(df: DataFrame, key: list[str], goes_on: Column, order) -> DataFrame:
    """Rows joined to the run before them where ``goes_on`` says so."""
    run = F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(order)
    return (df.withColumn("goes_on", goes_on).withColumn("run", run)
            .groupBy(*key, "run").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                                      F.min("occupied").alias("occupied"), F.sum("pings").alias("pings")))


def vacant_spells(labelled: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """One row per spell: vehicle, start_ts, end_ts, minutes and pings.

    labelled: pings with the vehicle's key, ``ts`` and ``occupied``. Neighbours exactly
    ``max_gap_minutes`` apart still belong together.
    """
    key = list(VEHICLE_KEY)
    gap = max_gap_minutes * 60
    # Pings of one vehicle at one time share their label, so they are one row from here on.
    moments = (labelled.groupBy(*key, "ts", "occupied").agg(F.count(F.lit(1)).alias("pings"))
               .select(*key, F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"), "occupied", "pings",
                       hour_start(F.col("ts")).alias("bucket")))
    in_hour = Window.partitionBy(*key, "bucket").orderBy("start_ts")
    runs = _merge_runs(moments, [*key, "bucket"], _goes_on(in_hour, F.col("start_ts"), gap), in_hour)

    last = F.max("run").over(Window.partitionBy(*key, "bucket"))
    runs = runs.withColumn("at_edge", (F.col("run") == 1) | (F.col("run") == last))
    by_vehicle = Window.partitionBy(*key).orderBy("start_ts")
    new_hour = F.col("bucket") != F.lag("bucket").over(by_vehicle)
    edges = _merge_runs(runs.where("at_edge").drop("run"), key,
                        _goes_on(by_vehicle, F.col("start_ts"), gap) & F.coalesce(new_hour, F.lit(False)), by_vehicle)
    columns = [*key, "start_ts", "end_ts", "occupied", "pings"]
    spells = runs.where(~F.col("at_edge")).select(*columns).unionByName(edges.select(*columns)).where("occupied = 0")
    minutes = (wall_seconds(F.col("end_ts")) - wall_seconds(F.col("start_ts"))) / 60
    return spells.select(*key, "start_ts", "end_ts", minutes.alias("minutes"), "pings")
