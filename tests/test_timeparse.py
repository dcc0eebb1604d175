"""Strict time parsing of the three feed formats, on hand-made strings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cabgap.functions.timeparse import parse_app_time, parse_iso_time, parse_vendor_time


def _parse(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_vendor_time_accepts_only_exact_real_times(spark):
    values = ["03-17-2015 10:02:30", "02-30-2015 10:00:00", "2015-03-17 10:02:30", "03-17-2015 10:02",
              "", "03-17-2015  10:02:30", "3-17-2015 10:02:30", "03-17-2015 24:00:00",
              "03-17-2015 10:02:60", "02-29-2016 23:59:59", None]
    got = _parse(spark, parse_vendor_time, values)
    assert got == [dt.datetime(2015, 3, 17, 10, 2, 30), None, None, None, None, None, None, None,
                   None, dt.datetime(2016, 2, 29, 23, 59, 59), None]


def test_daylight_saving_gap_keeps_wall_clock(spark):
    # 2015-03-08 02:30 does not exist in New York time; zone-free parsing keeps it.
    assert _parse(spark, parse_vendor_time, ["03-08-2015 02:30:00"]) == [dt.datetime(2015, 3, 8, 2, 30)]


def test_iso_time(spark):
    got = _parse(spark, parse_iso_time, ["2015-03-17 10:02:30", "2015-02-30 10:02:30", "03-17-2015 10:02:30"])
    assert got == [dt.datetime(2015, 3, 17, 10, 2, 30), None, None]


def test_app_time_optional_seconds_and_unpadded_fields(spark):
    values = ["4/1/2015 3:53", "11/13/2015 8:12:08", "12/31/2015 23:59", "NULL", "", "request_time",
              "2/30/2015 1:00", "4/1/2015 3:5", "4/1/2015 24:00"]
    got = _parse(spark, parse_app_time, values)
    assert got == [dt.datetime(2015, 4, 1, 3, 53), dt.datetime(2015, 11, 13, 8, 12, 8),
                   dt.datetime(2015, 12, 31, 23, 59), None, None, None, None, None, None]
