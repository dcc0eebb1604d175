"""Saved tables: replaced whatever the session's overwrite mode, reusable, refreshed in full."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from cabgap.functions.geo import wkt_number
from cabgap.functions.timeparse import parse_app_time, parse_vendor_time
from cabgap.plans import lot_hours, lot_study
from cabgap.plans.common import month_of, write_table
from cabgap.plans.refresh import lot_hours_for_months, refresh_months, touched_months
from cabgap.sources.tables import SCHEMAS


def test_old_partitions_go_under_dynamic_mode(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for k in (1, 2):
            write_table(spark.createDataFrame([(k, f"p{k}")], "a int, p string"), str(tmp_path / "t"), ["p"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.p for r in spark.read.parquet(str(tmp_path / "t")).collect()] == ["p2"]


def test_analysis_starts_from_a_saved_table(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    want = sorted(map(tuple, lot_study.lot_supply(spark, data).collect()))
    lot_hours.lot_hours_job(spark, data, out=str(tmp_path / "lot_hours"))
    spark.conf.set("cabgap.lot_hours.table", str(tmp_path / "lot_hours"))
    try:
        # No feed can be read from a folder that isn't there.
        assert sorted(map(tuple, lot_study.lot_supply(spark, "/nowhere").collect())) == want
    finally:
        spark.conf.unset("cabgap.lot_hours.table")


def test_refresh_empties_a_month(spark, tmp_path):
    """A February ping is free until a late trip turns out to cover it. Made-up rows."""
    square = [[[[-73.99, 40.75], [-73.99, 40.7502], [-73.9898, 40.7502], [-73.9898, 40.75], [-73.99, 40.75]]]]
    lots = spark.createDataFrame([(1, 0, square)], SCHEMAS["tax_lots"])
    lots.write.parquet(str(tmp_path / "tax_lots.parquet"))
    stamp = lambda t: F.lit(t).cast("timestamp_ntz")
    point = {"lon": F.lit(-73.9899), "lat": F.lit(40.7501)}
    one = spark.range(1)

    def rows(table, values):
        types = SCHEMAS[table]
        return one.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in types])

    who = {"vehicle_id": F.lit("G1"), "fleet": F.lit("lpep"), "vendor": F.lit("CMT")}
    ping = rows("gps_pings", who | point | {"fix_time": F.lit("02-10-2015 10:00:00"), "received_at": stamp("2015-02-10 10:00:00")})
    old = rows("taxi_trips", who | {"pickup_time": F.lit("01-05-2015 10:00:00"), "dropoff_time": F.lit("01-05-2015 10:10:00"),
                                    "received_at": stamp("2015-01-05 11:00:00")})
    late = rows("taxi_trips", who | {"pickup_time": F.lit("02-10-2015 09:00:00"), "dropoff_time": F.lit("02-10-2015 11:00:00"),
                                     "received_at": stamp("2015-12-05 11:00:00")})
    ping.write.parquet(str(tmp_path / "gps_pings.parquet"))
    old.write.parquet(str(tmp_path / "taxi_trips.parquet"))
    table = str(tmp_path / "lot_hours")
    before = lot_hours.lot_hours_from_feeds(spark, str(tmp_path)).withColumn("month", month_of("hour_ts"))
    write_table(before.select(*lot_hours.LOT_HOURS_COLUMNS, "month"), table, ["fleet", "month"])
    assert [r.free_minutes for r in spark.read.parquet(table).collect()] == [1]
    late.write.mode("append").parquet(str(tmp_path / "taxi_trips.parquet"))
    unreadable = late.withColumns({"pickup_time": F.lit("soon"), "dropoff_time": F.lit(None).cast("string")})
    unreadable.write.mode("append").parquet(str(tmp_path / "taxi_trips.parquet"))
    report = refresh_months(spark, str(tmp_path), table, "2015-12-01 00:00:00").collect()
    assert [tuple(r) for r in report] == [(date(2015, 2, 1), 1, 0, "removed")]
    assert not list((tmp_path / "lot_hours").rglob("*.parquet"))


def test_touched_months_read_the_pings_once(spark, tmp_path):
    """Months of late rows, of labels that a long late trip changes, and of a vehicle's
    pings before its first trip. Made-up rows."""
    before, after = datetime(2015, 11, 1), datetime(2015, 12, 5)

    def trip(vehicle, start, end, received):
        return {"vehicle_id": vehicle, "fleet": "tpep", "vendor": "CMT", "pickup_time": start, "dropoff_time": end,
                "received_at": received}

    def ping(vehicle, time, received=before):
        return {"vehicle_id": vehicle, "fleet": "tpep", "vendor": "CMT", "fix_time": time, "received_at": received}

    trips = [trip("A", "04-05-2015 10:00:00", "04-05-2015 11:00:00", before),
             trip("A", "02-10-2015 10:00:00", "05-10-2015 10:00:00", after),
             trip("B", "12-02-2015 10:00:00", "12-02-2015 10:20:00", after),
             trip("C", "01-02-2015 10:00:00", "unreadable", after)]
    pings = [ping("A", "03-10-2015 10:00:00"), ping("A", "04-05-2015 10:30:00"), ping("A", "09-05-2015 10:30:00"),
             ping("B", "06-10-2015 10:00:00"), ping("C", "07-10-2015 10:00:00"), ping(None, "08-10-2015 10:00:00", after),
             ping("B", "10-10-2015 10:00:00", None)]
    for name, rows in (("taxi_trips", trips), ("gps_pings", pings)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    months = touched_months(spark, str(tmp_path), "2015-12-01 00:00:00")
    plan = months._jdf.queryExecution().executedPlan().toString().splitlines()
    assert len([line for line in plan if "FileScan" in line and "fix_time" in line]) == 1
    assert sorted(r.month for r in months.collect()) == [f"2015-{m:02d}" for m in (1, 2, 3, 5, 6, 8, 12)]


def test_refreshed_months_are_labelled_from_their_own_rows(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    months = spark.createDataFrame([("2015-03",), ("2015-11",)], "month string")
    rows = lot_hours_for_months(spark, data, months)
    plan = rows._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan if "FileScan" in line and "fix_time" in line]
    whole = lot_hours.lot_hours_from_feeds(spark, data).withColumn("month", month_of("hour_ts"))
    want = whole.join(months, "month", "left_semi").select(*rows.columns)
    assert sorted(map(str, rows.collect())) == sorted(map(str, want.collect())) != []


def test_scorecard_matches_points_to_lots_once(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    scorecard = lot_study.lot_scorecard(spark, data)
    # The match is behind the saved lot hours, and not repeated for ratios and supply.
    assert "MapInArrow" not in scorecard._jdf.queryExecution().executedPlan().toString()
    rows = sorted(map(str, scorecard.collect()))
    lot_hours.lot_hours_job(spark, data, out=str(tmp_path / "lot_hours"))
    spark.conf.set("cabgap.lot_hours.table", str(tmp_path / "lot_hours"))
    try:
        assert sorted(map(str, lot_study.lot_scorecard(spark, data).collect())) == rows != []
    finally:
        spark.conf.unset("cabgap.lot_hours.table")


def test_exact_times_and_small_numbers(spark):
    times = spark.createDataFrame([("03-17-2015 10:02:30\n", "4/1/2015 3:53\n")], "a string, b string")
    assert tuple(times.select(parse_vendor_time(F.col("a")), parse_app_time(F.col("b"))).first()) == (None, None)
    numbers = spark.createDataFrame([(0.0005,), (-1.25e-7,), (3.0,), (-73.98,)], "x double")
    assert [r[0] for r in numbers.select(wkt_number(F.col("x"))).collect()] == ["0.0005", "-0.000000125", "3.0", "-73.98"]
