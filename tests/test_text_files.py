"""Text file readers on hand-written lines. All lines are made up for the test."""

from __future__ import annotations

from datetime import datetime

from cabgap.sources import text_files as t


def feed(spark, *lines):
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(lines)], "line_id long, layout string, line string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def test_trips_of_each_layout(spark):
    a, b = "03-01-2015 10:00:00", "03-01-2015 10:20:00"
    cmt = f"1,CMT,{a},2,3,4,5,6,7,8,V1,x,y,{b}"
    vts = f"1,VTS,M,{a},3,4,5,6,7,8,V2,x,y,z,{b},more"
    got = rows(t.read_trip_lines(feed(
        spark, ("cmt_trips", cmt), ("vts_trips", vts), ("vts_trips", vts.replace(",M,", ",,")), ("wav_trips", f"V3,{a},{b}"),
        ("wav_trips", f"V3,{a}"), ("wav_trips", "vehicle,pickup,dropoff"), ("cmt_trips ", cmt), (None, cmt), ("cmt_trips", None))))
    times = (datetime(2015, 3, 1, 10), datetime(2015, 3, 1, 10, 20))
    assert got == [(0, "V1", *times), (1, "V2", *times), (3, "V3", *times)]


def test_pings_need_their_exact_field_count(spark):
    a = "03-01-2015 10:00:00"
    got = rows(t.read_ping_lines(feed(
        spark, ("pings", f" V1,VTS,{a},-73.5,40,9\r"), ("pings", f"V1,VTS,{a},-73.5,40"), ("wav_pings", f"V2,{a},nan,1e3"),
        ("wav_pings", f"V2,{a},1,2,3"))))
    assert got == [(0, "V1", datetime(2015, 3, 1, 10), -73.5, 40.0), (2, "V2", datetime(2015, 3, 1, 10), None, None)]


def test_pickups_and_requests(spark):
    pickup = ",".join(["2015-03-01 10:00:00"] + [""] * 29 + ["-73.5", "40.5"] + [""] * 6)
    lines = feed(spark, ("pickups", pickup), ("pickups", pickup + ","), ("requests", "1,E01,40.5,3/1/2015 9:05,,-73.5"),
                 ("requests", "id,app,lat,time,outcome,lon"), ("requests", "1,E01,,3/1/2015 9:05,2,-73.5"))
    assert rows(t.read_pickup_lines(lines)) == [(0, datetime(2015, 3, 1, 10), -73.5, 40.5)]
    assert rows(t.read_request_lines(lines)) == [(2, "E01", datetime(2015, 3, 1, 9, 5), -73.5, 40.5, None)]


def test_printed_free_minutes(spark):
    line = "(u'G1', 0, 2015, 8, 15, 22, 16, u'-73.93', u'40.82')"
    twice = "\t(u'G1', 1, 2015, 8, 15, 22, 16, u'', u'nan', u'1', u'2') \r"
    got = rows(t.read_free_minute_lines(feed(
        spark, *[("free_minutes", x) for x in (line, twice, line + ",x", line[:30], "", line.replace("8, 15", "2, 30"))])))
    at = datetime(2015, 8, 15, 22, 16)
    assert got == [(0, "G1", 0, at, -73.93, 40.82), (1, "G1", 1, at, None, None)]


def test_lot_files_of_two_boroughs_are_stacked(spark):
    ring = "[[[1.5,2],[3,4],[1.5,2]]]"
    shape = '{"type":"Feature","properties":{"BBL":%s},"geometry":%s}'
    lines = [("MN.geojson", shape % ("1000.0", '{"type":"Polygon","coordinates":%s}' % ring)),
             ("BX.geojson", shape % ("2000", '{"type":"MultiPolygon","coordinates":[%s,%s]}' % (ring, ring))),
             ("BX.geojson", shape % ("2001", "null")), ("BX.geojson", shape % ('"2002"', "null")),
             ("BX.geojson", shape % ("2002.5", "null")), ("BX.geojson", '{"type":"FeatureCollection"'),
             ("NJ.geojson", shape % ("9", "null")),
             ("MN.csv", "BBL,Address,LandUse,LotArea,BldgArea"), ("MN.csv", '1000,"1, ""Old"" Yard",01,5,'),
             ("MN.csv", '1000,"2, Yard",01,4,7'), ("MN.csv", "1000,2, Yard,01,1,1"), ("MN.csv", "BBL,Address,LandUse,LotArea,BldgArea"),
             ("BX.csv", "LotArea,LandUse,BBL"), ("BX.csv", "8,,2000.0"), ("BX.csv", "8,1")]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(lines)], "line_id long, file_name string, line string")
    polygon = [[[1.5, 2.0], [3.0, 4.0], [1.5, 2.0]]]
    assert rows(t.lots_from_files(df)) == [(0, 1000, "MN", 1, 4.0, 7.0, [polygon]), (1, 2000, "BX", None, 8.0, None, [polygon, polygon]),
                                           (2, 2001, "BX", None, None, None, [])]
