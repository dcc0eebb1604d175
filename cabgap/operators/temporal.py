"""The citywide hourly panel and its weekly, weekday and hour-of-day profiles.

Times carry no zone, so every day has 24 hours. Weeks are ISO-8601 weeks
keyed by (iso_year, iso_week); weekdays run 0 (Monday) to 6 (Sunday).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabgap.operators.metrics import ratio

PANEL_COLUMNS = ["hour_ts", "day_of_week", "iso_year", "iso_week", "day_type", "hour",
                 "tpep_demand", "tpep_free", "lpep_demand", "lpep_free"]
MEASURES = ["tpep_demand", "tpep_free", "lpep_demand", "lpep_free"]


def iso_year(d: Column) -> Column:
    """The ISO week-numbering year: the year of the week's Thursday."""
    return F.year(F.date_add(d, 3 - F.weekday(d)))


def hour_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every hour in [start, end) with its calendar attributes."""
    hours = spark.sql(
        f"SELECT explode(sequence(TIMESTAMP_NTZ '{start}', TIMESTAMP_NTZ '{end}' - INTERVAL 1 HOUR, "
        f"INTERVAL 1 HOUR)) AS hour_ts")
    d = F.to_date("hour_ts")
    return hours.select(
        "hour_ts", F.weekday(d).alias("day_of_week"), iso_year(d).alias("iso_year"),
        F.weekofyear(d).alias("iso_week"),
        F.when(F.weekday(d) >= 5, 2).otherwise(1).alias("day_type"),
        F.hour("hour_ts").alias("hour"))


def hourly_panel(calendar: DataFrame, city_hours: DataFrame) -> DataFrame:
    """The calendar with demand and free minutes per fleet; missing hours stay null,
    hours outside the calendar are dropped. One conditional aggregation, one join."""
    fleet = F.col("fleet")
    wide = city_hours.groupBy("hour_ts").agg(
        F.sum(F.when(fleet == "tpep", F.col("demand"))).cast("bigint").alias("tpep_demand"),
        F.sum(F.when(fleet == "tpep", F.col("free_minutes"))).cast("bigint").alias("tpep_free"),
        F.sum(F.when(fleet == "lpep", F.col("demand"))).cast("bigint").alias("lpep_demand"),
        F.sum(F.when(fleet == "lpep", F.col("free_minutes"))).cast("bigint").alias("lpep_free"))
    return calendar.join(wide, "hour_ts", "left").select(*PANEL_COLUMNS)


def weekly_trend(panel: DataFrame) -> DataFrame:
    """Weekly sums per fleet (nulls skipped, 0 if all null), then totals and ratios.

    Fleets are added after summing, so a null hour of one fleet does not hide
    the other. Each week is labelled by the Sunday that ends it.
    """
    d = F.to_date("hour_ts")
    sums = panel.groupBy("iso_year", "iso_week").agg(
        F.max(F.date_add(d, 6 - F.weekday(d))).alias("week_label"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES])
    return sums.select(
        "iso_year", "iso_week", "week_label", *MEASURES,
        (F.col("tpep_demand") + F.col("lpep_demand")).alias("observed_demand"),
        (F.col("tpep_free") + F.col("lpep_free")).alias("excess_supply"),
    ).select("*",
             ratio(F.col("observed_demand"), F.col("excess_supply")).alias("total_ratio"),
             ratio(F.col("tpep_demand"), F.col("tpep_free")).alias("tpep_ratio"),
             ratio(F.col("lpep_demand"), F.col("lpep_free")).alias("lpep_ratio"))


def trim_weeks(weekly: DataFrame, head: int = 1, tail: int = 2) -> DataFrame:
    """Drop the first ``head`` and last ``tail`` weeks; add the number kept.

    The weekly table has one row per calendar week, so its global ordering
    runs over a few dozen rows.
    """
    order = Window.orderBy("iso_year", "iso_week")
    everything = Window.partitionBy(F.lit(1))
    ranked = (weekly.withColumn("_pos", F.row_number().over(order))
              .withColumn("_n", F.count(F.lit(1)).over(everything)))
    kept = ranked.where((F.col("_pos") > head) & (F.col("_pos") <= F.col("_n") - tail))
    return kept.withColumn("week_count", F.count(F.lit(1)).over(everything).cast("bigint")) \
        .drop("_pos", "_n")


def profile(panel: DataFrame, keys: list[str]) -> DataFrame:
    """Means per key of each fleet's series and of their hourly totals, and ratios of means.

    An hour's total is null when either fleet is null there.
    """
    with_totals = panel.withColumns({
        "total_demand": F.col("tpep_demand") + F.col("lpep_demand"),
        "total_free": F.col("tpep_free") + F.col("lpep_free")})
    cols = [*MEASURES, "total_demand", "total_free"]
    means = with_totals.groupBy(*keys).agg(*[F.avg(c).alias(f"mean_{c}") for c in cols])

    def div(a: str, b: str) -> Column:
        return F.when(F.col(b) != 0, F.col(a) / F.col(b))

    return means.select(
        *keys, *[f"mean_{c}" for c in cols],
        div("mean_total_demand", "mean_total_free").alias("total_ratio"),
        div("mean_tpep_demand", "mean_tpep_free").alias("tpep_ratio"),
        div("mean_lpep_demand", "mean_lpep_free").alias("lpep_ratio"))
