"""Counting matched points per lot and time, and the lot-level measures.

Points are pre-aggregated by (group keys, lon, lat) before the spatial
match, so re-sent rows and points repeated at a stand cost one match, and a
hot key is combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabgap.functions.timeparse import hour_start, minute_start
from cabgap.operators.spatial import match_counted


def ratio(demand: Column, free: Column) -> Column:
    """Demand per free minute; null when there is no free minute."""
    return F.when(free > 0, demand.cast("double") / free.cast("double"))


def count_by_lot(points: DataFrame, lots_xy: DataFrame, keys: Sequence[str], measure: str,
                 lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Matched point rows counted per (bbl, *keys); unmatched points drop out."""
    matched = match_counted(points, lots_xy, list(keys), lon=lon, lat=lat)
    return matched.groupBy("bbl", *keys).agg(F.sum("n").alias(measure))


def demand_by_lot_hour(pickups: DataFrame, lots_xy: DataFrame) -> DataFrame:
    """Pickups per (bbl, hour_ts, fleet)."""
    hourly = pickups.withColumn("hour_ts", hour_start(F.col("pickup_ts")))
    return count_by_lot(hourly, lots_xy, ["hour_ts", "fleet"], "demand")


def supply_by_lot_hour(free: DataFrame, lots_xy: DataFrame) -> DataFrame:
    """Free pings per (bbl, hour_ts, fleet); several pings in a minute each count."""
    hourly = free.withColumn("hour_ts", hour_start(F.col("ts")))
    return count_by_lot(hourly, lots_xy, ["hour_ts", "fleet"], "free_minutes")


def requests_by_lot_minute(requests: DataFrame, lots_xy: DataFrame) -> DataFrame:
    """Requests per (app_id, minute parts, bbl, outcome); null outcome is its own group."""
    ts = F.col("minute_ts")
    per_minute = requests.withColumn("minute_ts", minute_start(F.col("request_ts")))
    counted = count_by_lot(per_minute, lots_xy, ["app_id", "minute_ts", "outcome"], "requests")
    return counted.select("app_id", F.year(ts).alias("year"), F.month(ts).alias("month"),
                          F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"),
                          F.minute(ts).alias("minute"), "bbl", "outcome", "requests")


def combine_lot_hours(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """lot_hours: one row per (bbl, hour_ts, fleet) with demand and free minutes,
    each null where that side has no row. A union and one aggregation, so both
    inputs shuffle once, instead of a full outer join."""
    key = ["bbl", "hour_ts", "fleet"]
    d = demand.select(*key, F.col("demand").cast("bigint"),
                      F.lit(None).cast("bigint").alias("free_minutes"))
    s = supply.select(*key, F.lit(None).cast("bigint").alias("demand"),
                      F.col("free_minutes").cast("bigint"))
    return (d.unionByName(s).groupBy(*key)
            .agg(F.sum("demand").alias("demand"), F.sum("free_minutes").alias("free_minutes")))


def lot_hours_from_points(pickups: DataFrame, free: DataFrame, lots_xy: DataFrame) -> DataFrame:
    """lot_hours from valid pickups and free pings in one spatial match.

    Both point sets are tagged and matched together, so the lot side is
    prepared and joined once; conditional sums then give demand and free
    minutes, each null where a key has no row of that kind.
    """
    tagged = (pickups.select(hour_start(F.col("pickup_ts")).alias("hour_ts"), "fleet", "lon", "lat",
                             F.lit(1).alias("is_pickup"))
              .unionByName(free.select(hour_start(F.col("ts")).alias("hour_ts"), "fleet", "lon", "lat",
                                       F.lit(0).alias("is_pickup"))))
    matched = match_counted(tagged, lots_xy, ["is_pickup", "hour_ts", "fleet"])
    pick = F.col("is_pickup") == 1
    return matched.groupBy("bbl", "hour_ts", "fleet").agg(
        F.sum(F.when(pick, F.col("n"))).cast("bigint").alias("demand"),
        F.sum(F.when(~pick, F.col("n"))).cast("bigint").alias("free_minutes"))


def lot_metrics(lot_hours: DataFrame) -> DataFrame:
    """Per (bbl, segment): sums with nulls as 0, for each fleet and in total, and the ratio."""
    agg = (lot_hours.rollup("bbl", "fleet")
           .agg(F.sum(F.coalesce("demand", F.lit(0))).alias("demand"),
                F.sum(F.coalesce("free_minutes", F.lit(0))).alias("free_minutes"),
                F.grouping_id().alias("gid")))
    out = agg.where(F.col("gid") < 3).select(
        "bbl",
        F.when(F.col("gid") == 1, F.lit("total")).otherwise(F.col("fleet")).alias("segment"),
        F.col("demand").cast("bigint").alias("demand"),
        F.col("free_minutes").cast("bigint").alias("free_minutes"))
    return out.withColumn("unmet_ratio", ratio(F.col("demand"), F.col("free_minutes")))


def lot_supply(lot_hours: DataFrame) -> DataFrame:
    """Free minutes per lot in one column per fleet, and their total."""
    free = F.coalesce(F.col("free_minutes"), F.lit(0))
    agg = lot_hours.groupBy("bbl").agg(
        F.sum(F.when(F.col("fleet") == "tpep", free).otherwise(0)).cast("bigint").alias("tpep_free"),
        F.sum(F.when(F.col("fleet") == "lpep", free).otherwise(0)).cast("bigint").alias("lpep_free"))
    return agg.withColumn("total_free", F.col("tpep_free") + F.col("lpep_free"))


def city_hours(lot_hours: DataFrame) -> DataFrame:
    """Citywide demand and free minutes per (hour_ts, fleet); all-null sums stay null."""
    return lot_hours.groupBy("hour_ts", "fleet").agg(
        F.sum("demand").cast("bigint").alias("demand"),
        F.sum("free_minutes").cast("bigint").alias("free_minutes"))


def hour_key(ts: Column) -> Column:
    """Unpadded year-month-day-hour text, such as 2015-1-5-7."""
    return F.concat_ws("-", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts))


def active(metrics: DataFrame) -> DataFrame:
    """Rows with both demand and free minutes."""
    return metrics.where((F.col("demand") > 0) & (F.col("free_minutes") > 0))


def top_by_ratio(metrics: DataFrame, min_demand: int, k: int, nulls_first: bool = False) -> DataFrame:
    """The k rows with the highest ratio among demand > min_demand; ties by bbl.

    A global top-k: Spark plans it as a per-partition top-k and one final
    merge of k rows per partition (TakeOrderedAndProject), never a full sort.
    """
    order = (F.col("unmet_ratio").desc_nulls_first() if nulls_first
             else F.col("unmet_ratio").desc_nulls_last())
    picked = metrics.where(F.col("demand") > min_demand).orderBy(order, F.col("bbl").asc()).limit(k)
    # The window runs over the k picked rows only.
    return picked.withColumn("rank", F.row_number().over(Window.orderBy(order, F.col("bbl").asc())))
