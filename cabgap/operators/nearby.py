"""Vehicles near a point at a moment: a range join over space and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabgap.functions.timeparse import wall_seconds

VEHICLE = ["fleet", "vendor", "vehicle_id"]


def vehicles_near(points: DataFrame, pings: DataFrame, reach_ft: float, window_s: int) -> DataFrame:
    """``points`` with ``taxis``, the number of vehicles that have a ping at most ``reach_ft``
    feet and ``window_s`` seconds away, and ``nearest_ft``, the least distance to such a ping.

    Points have distinct rows with x, y and ``at``, their time; pings have x, y, ``ts`` and
    their vehicle. A ping stands in one cell of space and time, and a point looks into its own
    cell and those around it. A busy stand is split by time, so no cell holds a large share of
    the pings. Points without a near ping stay, with 0 taxis and no distance.
    """
    columns = points.columns
    # Cells may not vanish when a limit is 0.
    side, slot = max(float(reach_ft), 1.0), max(int(window_s), 1)

    def around(c: Column, limit: float, size: float) -> Column:
        return F.explode(F.sequence(F.floor((c - limit) / size), F.floor((c + limit) / size)))

    asked = (points.withColumn("_t", wall_seconds(F.col("at")))
             .withColumn("_cx", around(F.col("x"), reach_ft, side))
             .withColumn("_cy", around(F.col("y"), reach_ft, side))
             .withColumn("_ct", around(F.col("_t"), window_s, slot)))
    seconds = wall_seconds(F.col("ts"))
    seen = pings.select(*[F.col(c).alias(f"_{c}") for c in VEHICLE], F.col("x").alias("_x"), F.col("y").alias("_y"),
                        seconds.alias("_s"), F.floor(F.col("x") / side).alias("_cx"),
                        F.floor(F.col("y") / side).alias("_cy"), F.floor(seconds / slot).alias("_ct"))
    dx, dy = seen["_x"] - asked["x"], seen["_y"] - asked["y"]
    feet = F.sqrt(dx * dx + dy * dy)
    near = ((asked["_cx"] == seen["_cx"]) & (asked["_cy"] == seen["_cy"]) & (asked["_ct"] == seen["_ct"])
            & (F.abs(seen["_s"] - asked["_t"]) <= window_s) & (feet <= reach_ft))
    per_vehicle = (asked.join(seen, near, "left").groupBy(*columns, *[f"_{c}" for c in VEHICLE])
                   .agg(F.min(feet).alias("_ft")))
    return per_vehicle.groupBy(*columns).agg(F.count("_ft").alias("taxis"), F.min("_ft").alias("nearest_ft"))
