"""Hourly demand forecasts from the weekly profile and the level of recent weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forecast_hours(demand: DataFrame, key: str, start: str, end: str, cutoff: str, prior_pickups: float = 50.0,
                   level_pickups: float = 200.0, recent_weeks: int = 8) -> DataFrame:
    """Forecast and actual demand of each ``key`` for every hour from ``cutoff`` to ``end``.

    ``demand`` has key, hour_ts and demand; hours from ``start`` without a row count as 0. Keys
    without demand before the cutoff have no forecast. Only hours before it shape one:

    * The expected demand of an hour of the week is the key's mean, times how its weekday and
      its hour of day differ from that. It counts as much as ``prior_pickups`` observed
      pickups, so busy places follow their own mean of that hour of the week, and quiet ones,
      where that mean is mostly chance, the common pattern.
    * The last ``recent_weeks`` weeks raise or lower the level, damped by ``level_pickups``
      pickups at the usual level.

    The work runs over one row per key and hour, whatever the number of pickups.
    """
    is_past = F.col("hour_ts") < F.lit(cutoff).cast("timestamp_ntz")
    in_study = (F.col("hour_ts") >= F.lit(start).cast("timestamp_ntz")) & (F.col("hour_ts") < F.lit(end).cast("timestamp_ntz"))
    known = demand.where(in_study & F.col(key).isNotNull()).groupBy(key, "hour_ts").agg(F.sum("demand").alias("demand"))
    hours = F.expr(f"sequence(TIMESTAMP_NTZ '{start}', TIMESTAMP_NTZ '{end}' - INTERVAL 1 HOUR, INTERVAL 1 HOUR)")
    # One row per key, hour and source: adding them up fills the gaps without a join.
    grid = (known.where(is_past & (F.col("demand") > 0)).select(key).distinct()
            .select(key, F.explode(hours).alias("hour_ts"), F.lit(0).cast("bigint").alias("demand"), F.lit(1).alias("listed")))
    panel = (grid.unionByName(known.withColumn("listed", F.lit(0))).groupBy(key, "hour_ts")
             .agg(F.sum("demand").cast("bigint").alias("demand"), F.max("listed").alias("listed"))
             .where("listed = 1").drop("listed")
             .withColumns({"weekday": F.weekday(F.to_date("hour_ts")), "hour": F.hour("hour_ts")}))
    past = F.when(is_past, F.col("demand"))
    recent = F.when(F.col("hour_ts") >= F.expr(f"TIMESTAMP_NTZ '{cutoff}' - INTERVAL {7 * recent_weeks} DAYS"), past)

    def over(value: Column, *more: str) -> Column:
        return value.over(Window.partitionBy(key, *more))

    known_hours = panel.withColumns({
        "mean": over(F.avg(past)), "recent": over(F.sum(recent)), "recent_hours": over(F.count(recent)),
        "of_day": over(F.avg(past), "weekday"), "of_hour": over(F.avg(past), "hour"),
        "seen": over(F.sum(past), "weekday", "hour"), "weeks": over(F.count(past), "weekday", "hour")})
    mean = F.col("mean")
    usual = F.coalesce("of_day", "mean") * F.coalesce("of_hour", "mean") / mean
    profile = usual * (F.coalesce("seen", F.lit(0)) + prior_pickups) / (F.col("weeks") * usual + prior_pickups)
    level = (F.col("recent") + level_pickups) / (F.col("recent_hours") * mean + level_pickups)
    return known_hours.where(~is_past).select(key, "hour_ts", "demand", (profile * level).alias("forecast"))
