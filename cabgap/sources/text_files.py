"""Vendors' and boroughs' text files, line by line, as typed rows.

Every reader takes lines as a table (``line_id``, the layout or file name, and ``line``)
and works with column expressions only. A line that doesn't have its layout's form drops
out; header lines do so too, wherever they stand. Repeated lines stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabgap.functions.timeparse import is_finite, parse_app_time, parse_vendor_time
from cabgap.operators.lots import one_attribute_row
from cabgap.sources.feeds import pickup_time

# Positions of vehicle, pickup time and dropoff time.
TRIP_LAYOUTS = {"cmt_trips": (10, 2, 13), "vts_trips": (10, 3, 14), "wav_trips": (0, 1, 2)}
# Positions of vehicle, fix time, lon and lat, and the number of fields.
PING_LAYOUTS = {"pings": (0, 2, 3, 4, 6), "wav_pings": (0, 1, 2, 3, 4)}
BOROUGH_CODES = ("MN", "BX", "BK", "QN", "SI")

FREE_MINUTE = (r"^\(u'([^']*)', (\d+), (\d+), (\d+), (\d+), (\d+), (\d+), u'([^']*)', u'([^']*)'"
               r"(?:, u'[^']*', u'[^']*')?\)\z")
POLYGON = "array<array<array<double>>>"
FEATURE = "type string, properties struct<BBL: double>, geometry struct<type: string, coordinates: string>"


def decimal_number(text: Column) -> Column:
    """The value of a plain decimal number such as -73.5; null for any other text."""
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def _stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\n"))


def read_trip_lines(lines: DataFrame) -> DataFrame:
    """Trips (line_id, vehicle_id, pickup_ts, dropoff_ts) of all vendors' layouts."""
    f = F.split("line", ",", -1)

    def by_layout(part: int) -> Column:
        return F.coalesce(*[F.when(F.col("layout") == name, F.get(f, F.lit(at[part])))
                            for name, at in TRIP_LAYOUTS.items()])

    return (lines.where(F.col("layout").isin(*TRIP_LAYOUTS))
            .where((F.col("layout") != "vts_trips") | (F.get(f, F.lit(2)) != ""))
            .select("line_id", by_layout(0).alias("vehicle_id"), parse_vendor_time(by_layout(1)).alias("pickup_ts"),
                    parse_vendor_time(by_layout(2)).alias("dropoff_ts"))
            .where("pickup_ts is not null and dropoff_ts is not null"))


def read_ping_lines(lines: DataFrame) -> DataFrame:
    """Pings (line_id, vehicle_id, ts, lon, lat); a coordinate that is no number is null."""
    f = F.split(_stripped(F.col("line")), ",", -1)

    def by_layout(part: int) -> Column:
        return F.coalesce(*[F.when((F.col("layout") == name) & (F.size(f) == at[4]), F.get(f, F.lit(at[part])))
                            for name, at in PING_LAYOUTS.items()])

    return (lines.where(F.col("layout").isin(*PING_LAYOUTS))
            .select("line_id", by_layout(0).alias("vehicle_id"), parse_vendor_time(by_layout(1)).alias("ts"),
                    decimal_number(by_layout(2)).alias("lon"), decimal_number(by_layout(3)).alias("lat"))
            .where("ts is not null"))


def read_pickup_lines(lines: DataFrame) -> DataFrame:
    """Yellow-cab pickups (line_id, ts, lon, lat) from lines of exactly 38 fields."""
    f = F.split(_stripped(F.col("line")), ",", -1)
    return (lines.where((F.col("layout") == "pickups") & (F.size(f) == 38))
            .select("line_id", pickup_time(F.get(f, F.lit(0))).alias("ts"),
                    decimal_number(F.get(f, F.lit(30))).alias("lon"), decimal_number(F.get(f, F.lit(31))).alias("lat"))
            .where("ts is not null and lon is not null and lat is not null"))


def read_request_lines(lines: DataFrame) -> DataFrame:
    """E-hail requests (line_id, app_id, ts, lon, lat, outcome), coordinates not yet repaired."""
    f = F.split(_stripped(F.col("line")), ",", -1)
    return (lines.where((F.col("layout") == "requests") & (F.size(f) >= 6))
            .select("line_id", F.get(f, F.lit(1)).alias("app_id"), parse_app_time(F.get(f, F.lit(3))).alias("ts"),
                    decimal_number(F.get(f, F.lit(5))).alias("lon"), decimal_number(F.get(f, F.lit(2))).alias("lat"),
                    decimal_number(F.get(f, F.lit(4))).alias("outcome"))
            .where("ts is not null and lon is not null and lat is not null"))


def read_free_minute_lines(lines: DataFrame) -> DataFrame:
    """Free minutes that were saved as printed tuples: vehicle, occupied flag, year, month,
    day, hour, minute, lon and lat, the last two perhaps given twice."""
    def part(i: int) -> Column:
        return F.regexp_extract(_stripped(F.col("line")), FREE_MINUTE, i)

    year, month, day, hour, minute = (part(i).try_cast("int") for i in range(3, 8))
    return (lines.where((F.col("layout") == "free_minutes") & _stripped(F.col("line")).rlike(FREE_MINUTE))
            .select("line_id", part(1).alias("vehicle_id"), part(2).try_cast("int").alias("occupied"),
                    F.when(hour < 24, F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))).alias("ts"),
                    decimal_number(part(8)).alias("lon"), decimal_number(part(9)).alias("lat"))
            .where("ts is not null"))


def _borough(kind: str) -> Column:
    """The borough code of a file of this kind; null for other files."""
    code = F.substring("file_name", 1, 2)
    return F.when(code.isin(*BOROUGH_CODES) & (F.col("file_name") == F.concat(code, F.lit(f".{kind}"))), code)


def _whole(number: Column) -> Column:
    return F.when(is_finite(number) & (number == F.floor(number)), number.cast("bigint"))


def read_lot_shape_lines(lines: DataFrame) -> DataFrame:
    """Lot shapes (line_id, bbl, borough, geometry) from GeoJSON features, one a line.

    The geometry is a list of polygons: one for a Polygon, none where it is null.
    """
    g = F.col("f.geometry")
    geometry = (F.when(g["type"] == "Polygon", F.array(F.from_json(g["coordinates"], POLYGON)))
                .when(g["type"] == "MultiPolygon", F.from_json(g["coordinates"], f"array<{POLYGON}>"))
                .otherwise(F.array().cast(f"array<{POLYGON}>")))
    return (lines.withColumn("borough", _borough("geojson")).where("borough is not null")
            .withColumn("f", F.from_json("line", FEATURE)).where("f.type = 'Feature'")
            .select("line_id", _whole(F.col("f.properties.BBL")).alias("bbl"), "borough", geometry.alias("geometry"))
            .where("bbl is not null"))


def read_lot_attribute_lines(lines: DataFrame) -> DataFrame:
    """Lot attributes (bbl, borough, land_use, lot_area, bldg_area) of all boroughs' CSV files.

    Each file's first header line says where its columns are, so files may order them
    differently or lack some. There is one header for each of the five boroughs at most,
    which bounds the broadcast.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(r',("(?:[^"]++|"")*+"|[^,]*)'), F.lit(1))
    fields = F.transform(quoted, lambda v: F.when(
        v.rlike(r'(?s)^".*"\z'), F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))).otherwise(v))
    rows = lines.withColumn("borough", _borough("csv")).where("borough is not null").select("line_id", "borough", fields.alias("f"))
    is_header = F.array_contains("f", "BBL")
    headers = rows.where(is_header).groupBy("borough").agg(F.min_by("f", "line_id").alias("header"))

    def number(name: str) -> Column:
        at = F.array_position("header", name)
        return decimal_number(F.when(at > 0, F.get("f", (at - 1).cast("int"))))

    return (rows.where(~is_header).join(F.broadcast(headers), "borough")
            .where(F.size("f") == F.size("header"))
            .select(_whole(number("BBL")).alias("bbl"), "borough", _whole(number("LandUse")).cast("int").alias("land_use"),
                    number("LotArea").alias("lot_area"), number("BldgArea").alias("bldg_area"))
            .where("bbl is not null"))


def lots_from_files(lines: DataFrame) -> DataFrame:
    """One row per lot shape, with land use and areas from whichever borough lists the lot."""
    attributes = one_attribute_row(read_lot_attribute_lines(lines)).drop("borough")
    return (read_lot_shape_lines(lines).join(attributes, "bbl", "left")
            .select("line_id", "bbl", "borough", "land_use", "lot_area", "bldg_area", "geometry"))
