"""Calendar, weekly and daily profiles, rankings and null counts, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabgap.operators import lots as L
from cabgap.operators import metrics, stats, temporal
from cabgap.plans import lot_study

PANEL = ("hour_ts timestamp_ntz, day_of_week int, iso_year int, iso_week int, day_type int, hour int, "
         "tpep_demand bigint, tpep_free bigint, lpep_demand bigint, lpep_free bigint")


def _panel(spark, rows):
    """Panel rows from (time, yellow demand, yellow free, green demand, green free)."""
    return spark.createDataFrame(
        [(t, t.weekday(), *t.isocalendar()[:2], 2 if t.weekday() > 4 else 1, t.hour, *m) for t, *m in rows], PANEL)


def test_calendar_over_a_year_end(spark):
    rows = temporal.hour_calendar(spark, "2015-12-31 22:00:00", "2016-01-02 01:00:00").collect()
    assert len(rows) == 27
    assert tuple(rows[0]) == (dt.datetime(2015, 12, 31, 22), 3, 2015, 53, 1, 22)
    # New Year's Day of 2016 was a Friday in the last week of 2015; the 2nd was a Saturday.
    assert tuple(rows[2]) == (dt.datetime(2016, 1, 1, 0), 4, 2015, 53, 1, 0)
    assert tuple(rows[26]) == (dt.datetime(2016, 1, 2, 0), 5, 2015, 53, 2, 0)


def test_hour_keys_are_unpadded(spark):
    times = spark.createDataFrame([(dt.datetime(2015, 1, 5, 7),), (dt.datetime(2015, 11, 25, 0),)], "t timestamp_ntz")
    assert [r[0] for r in times.select(metrics.hour_key(F.col("t"))).collect()] == ["2015-1-5-7", "2015-11-25-0"]


def test_weeks_skip_nulls_and_end_on_sunday(spark):
    monday, sunday = dt.datetime(2015, 3, 2, 8), dt.datetime(2015, 3, 8, 9)
    week, = temporal.weekly_trend(_panel(spark, [(monday, 4, 2, None, None), (sunday, None, 6, None, 0)])).collect()
    assert week.week_label == dt.date(2015, 3, 8)
    assert (week.tpep_demand, week.tpep_free, week.lpep_demand, week.lpep_free) == (4, 8, 0, 0)
    assert (week.total_ratio, week.tpep_ratio, week.lpep_ratio) == (0.5, 0.5, None)


def test_first_and_last_weeks_are_trimmed(spark):
    mondays = [dt.datetime(2015, 12, 7) + dt.timedelta(weeks=k) for k in range(6)]
    weekly = temporal.weekly_trend(_panel(spark, [(m, 1, 1, 1, 1) for m in mondays]))
    kept = sorted((r.iso_year, r.iso_week, r.week_count) for r in temporal.trim_weeks(weekly).collect())
    assert kept == [(2015, 51, 3), (2015, 52, 3), (2015, 53, 3)]


def test_profiles_average_hours_where_both_fleets_report(spark):
    hours = [(dt.datetime(2015, 3, 2, 8), 4, 2, 2, 2), (dt.datetime(2015, 3, 9, 8), 8, 4, None, 4),
             (dt.datetime(2015, 3, 7, 8), 1, 0, 1, 0)]
    days = {r.day_of_week: r for r in temporal.profile(_panel(spark, hours), ["day_of_week"]).collect()}
    assert (days[0].mean_tpep_demand, days[0].mean_lpep_demand, days[0].mean_total_demand) == (6.0, 2.0, 6.0)
    assert days[0].mean_total_free == 6.0 and days[0].total_ratio == 1.0 and days[0].tpep_ratio == 2.0
    assert days[5].total_ratio is None
    types = {(r.day_type, r.hour): r.mean_total_free for r in
             temporal.profile(_panel(spark, hours), ["day_type", "hour"]).collect()}
    assert types == {(1, 8): 6.0, (2, 8): 0.0}


def test_nulls_are_counted_and_nan_is_not_null(spark):
    rows = spark.createDataFrame([(None, ""), (float("nan"), None), (1.0, None)], "A double, b string")
    assert sorted(map(tuple, stats.null_counts(rows, ["A", "b"]).collect())) == [("a", 3, 1), ("b", 3, 2)]


def test_rankings_break_ties_by_lot(spark):
    lots = spark.createDataFrame([("MN", 3, 7, 7.0), ("MN", 1, 7, 7.0), ("MN", 2, 9, 0.5), ("BX", 4, 1, None), ("BX", 5, 6, 9.0)],
                                 "borough string, bbl bigint, demand bigint, unmet_ratio double")
    top = L.top_per_group(lots, ["borough"], "demand", 2).select("borough", "rank", "bbl").collect()
    assert sorted(map(tuple, top)) == [("BX", 1, 5), ("BX", 2, 4), ("MN", 1, 2), ("MN", 2, 1)]
    best = metrics.top_by_ratio(lots, 5, 3).select("rank", "bbl").collect()
    assert sorted(map(tuple, best)) == [(1, 5), (2, 1), (3, 3)]
    assert metrics.top_by_ratio(lots.union(spark.createDataFrame([("SI", 8, 9, None)], lots.schema)), 5, 1,
                                nulls_first=True).first().bbl == 8


@pytest.fixture()
def small_city(spark, tmp_path):
    """A folder of lot tables and a saved lot_hours table, all made up for the tests."""
    square = [[[[-73.99, 40.72], [-73.98, 40.72], [-73.98, 40.73], [-73.99, 40.72]]]]
    spark.createDataFrame([(b, k, square) for k, b in enumerate([1, 2, 3, 4, 5])],
                          "bbl bigint, feature_no bigint, geometry array<array<array<array<double>>>>").write.parquet(
        str(tmp_path / "tax_lots.parquet"))
    # Lot 1 has a revised copy, which sorts last; lot 9 has no shape, lot 5 no attributes.
    spark.createDataFrame([(1, "MN", 4, 10.0, 5.0, 1.0), (1, "MN", 5, 10.0, 5.0, 1.0), (2, "MN", None, 20.0, 5.0, 1.0),
                           (3, "BX", 4, None, 5.0, 1.0), (4, "BX", 11, 30.0, 5.0, 1.0), (9, "SI", 4, 1.0, 1.0, 1.0)],
                          "bbl bigint, borough string, land_use int, lot_area double, bldg_area double, num_floors double"
                          ).write.parquet(str(tmp_path / "lot_attributes.parquet"))
    spark.createDataFrame([(4, "shops"), (5, "offices")], "land_use int, land_use_desc string").write.parquet(
        str(tmp_path / "land_use_codes.parquet"))
    hour = dt.datetime(2015, 3, 2, 8)
    spark.createDataFrame([(1, hour, 10, 5, "tpep", "2015-03"), (2, hour, 2, 4, "tpep", "2015-03"),
                           (3, hour, 7, 0, "lpep", "2015-03"), (5, hour, 99, 1, "tpep", "2015-03")],
                          "bbl bigint, hour_ts timestamp_ntz, demand bigint, free_minutes bigint, fleet string, month string"
                          ).write.parquet(str(tmp_path / "lot_hours"))
    spark.conf.set("cabgap.lot_hours.table", str(tmp_path / "lot_hours"))
    yield str(tmp_path)
    spark.conf.unset("cabgap.lot_hours.table")


def test_lot_dimension_keeps_shapes_and_the_first_revision(spark, small_city):
    rows = {r.bbl: (r.borough, r.land_use, r.land_use_desc, r.lot_area) for r in lot_study.lot_dimension(spark, small_city).collect()}
    assert rows == {1: ("MN", 4, "shops", 10.0), 2: ("MN", None, None, 20.0), 3: ("BX", 4, "shops", None),
                    4: ("BX", 11, None, 30.0), 5: (None, None, None, None)}


def test_high_demand_lots_are_above_their_boroughs_cut(spark, small_city):
    found = lot_study.high_demand_lots(spark, small_city, ("MN", "BX"), {"MN": 2, "BX": 6.5}).collect()
    assert sorted((r.bbl, r.demand, r.unmet_ratio) for r in found) == [(1, 10, 2.0), (3, 7, None)]
