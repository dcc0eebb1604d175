"""Temporal study: the 2015 hourly panel and the weekly, weekday and hourly profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.operators import metrics, temporal
from cabgap.operators.stats import null_counts
from cabgap.plans.common import write_and_read
from cabgap.plans.lot_hours import LOT_HOURS_CTES, lot_hours

STUDY_START = "2015-01-01 00:00:00"
STUDY_END = "2016-01-01 00:00:00"


def hourly_panel(spark: SparkSession, data_dir: str, start: str = STUDY_START,
                 end: str = STUDY_END, hours_table: str | None = None) -> DataFrame:
    """The hourly panel computed in the plan (not written)."""
    calendar = temporal.hour_calendar(spark, start, end)
    return temporal.hourly_panel(calendar, metrics.city_hours(lot_hours(spark, data_dir, hours_table=hours_table)))


def city_hourly_panel_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the 2015 hourly panel (every hour, missing measures null) and return it."""
    return write_and_read(spark, hourly_panel(spark, data_dir), "hourly_panel", path=out)


def weekly_trend(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    """Weekly demand and supply per fleet, totals and ratios."""
    return temporal.weekly_trend(hourly_panel(spark, data_dir, hours_table=hours_table))


def trimmed_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly trend without the partial first week and the last two weeks."""
    return temporal.trim_weeks(weekly_trend(spark, data_dir))


def day_of_week_profile(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    """Mean hourly demand and supply per weekday, with ratios of the means."""
    return temporal.profile(hourly_panel(spark, data_dir, hours_table=hours_table), ["day_of_week"])


def hour_of_day_profile(spark: SparkSession, data_dir: str, hours_table: str | None = None) -> DataFrame:
    """Mean demand and supply per hour of day, for weekdays and weekends."""
    return temporal.profile(hourly_panel(spark, data_dir, hours_table=hours_table), ["day_type", "hour"])


def hourly_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours where each panel column is missing."""
    return null_counts(hourly_panel(spark, data_dir), temporal.PANEL_COLUMNS)


# DuckDB statements.

PANEL_CTES = f"""{LOT_HOURS_CTES},
cal AS (SELECT unnest(generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2015-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour_ts),
ch AS (SELECT hour_ts, fleet, sum(demand) AS demand, sum(free_minutes) AS free_minutes FROM lot_hours GROUP BY ALL),
panel AS (SELECT c.hour_ts, isodow(c.hour_ts) - 1 AS day_of_week, yearweek(c.hour_ts) // 100 AS iso_year,
          week(c.hour_ts) AS iso_week, CASE WHEN isodow(c.hour_ts) >= 6 THEN 2 ELSE 1 END AS day_type,
          hour(c.hour_ts) AS hour,
          (SELECT sum(demand) FROM ch WHERE ch.hour_ts = c.hour_ts AND fleet = 'tpep')::BIGINT AS tpep_demand,
          (SELECT sum(free_minutes) FROM ch WHERE ch.hour_ts = c.hour_ts AND fleet = 'tpep')::BIGINT AS tpep_free,
          (SELECT sum(demand) FROM ch WHERE ch.hour_ts = c.hour_ts AND fleet = 'lpep')::BIGINT AS lpep_demand,
          (SELECT sum(free_minutes) FROM ch WHERE ch.hour_ts = c.hour_ts AND fleet = 'lpep')::BIGINT AS lpep_free
          FROM cal c),
weekly AS (SELECT iso_year, iso_week, max(CAST(hour_ts AS DATE) + CAST(6 - day_of_week AS INTEGER)) AS week_label,
           coalesce(sum(tpep_demand), 0)::BIGINT AS tpep_demand, coalesce(sum(tpep_free), 0)::BIGINT AS tpep_free,
           coalesce(sum(lpep_demand), 0)::BIGINT AS lpep_demand, coalesce(sum(lpep_free), 0)::BIGINT AS lpep_free
           FROM panel GROUP BY iso_year, iso_week),
weekly_r AS (SELECT *, tpep_demand + lpep_demand AS observed_demand, tpep_free + lpep_free AS excess_supply,
             CASE WHEN tpep_free + lpep_free > 0 THEN (tpep_demand + lpep_demand) / (tpep_free + lpep_free) END AS total_ratio,
             CASE WHEN tpep_free > 0 THEN tpep_demand / tpep_free END AS tpep_ratio,
             CASE WHEN lpep_free > 0 THEN lpep_demand / lpep_free END AS lpep_ratio FROM weekly)
"""

CITY_HOURLY_PANEL_SQL = f"WITH {PANEL_CTES} SELECT * FROM panel"
WEEKLY_TREND_SQL = f"WITH {PANEL_CTES} SELECT * FROM weekly_r"
TRIMMED_WEEKLY_TREND_SQL = f"""WITH {PANEL_CTES}, pos AS (
  SELECT *, row_number() OVER (ORDER BY iso_year, iso_week) AS p, count(*) OVER () AS n FROM weekly_r)
SELECT * EXCLUDE (p, n), count(*) OVER () AS week_count FROM pos WHERE p > 1 AND p <= n - 2"""


def profile_sql(keys: str) -> str:
    return f"""WITH {PANEL_CTES}, m AS (
  SELECT {keys}, avg(tpep_demand) AS mean_tpep_demand, avg(tpep_free) AS mean_tpep_free,
         avg(lpep_demand) AS mean_lpep_demand, avg(lpep_free) AS mean_lpep_free,
         avg(tpep_demand + lpep_demand) AS mean_total_demand, avg(tpep_free + lpep_free) AS mean_total_free
  FROM panel GROUP BY {keys})
SELECT *, CASE WHEN mean_total_free <> 0 THEN mean_total_demand / mean_total_free END AS total_ratio,
       CASE WHEN mean_tpep_free <> 0 THEN mean_tpep_demand / mean_tpep_free END AS tpep_ratio,
       CASE WHEN mean_lpep_free <> 0 THEN mean_lpep_demand / mean_lpep_free END AS lpep_ratio FROM m"""


DAY_OF_WEEK_PROFILE_SQL = profile_sql("day_of_week")
HOUR_OF_DAY_PROFILE_SQL = profile_sql("day_type, hour")
HOURLY_NULL_COUNTS_SQL = f"WITH {PANEL_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS nulls FROM panel"
    for c in temporal.PANEL_COLUMNS)
