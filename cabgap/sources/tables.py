"""The input tables: names, declared schemas and a reader.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading
with a declared schema keeps types stable and lets Catalyst prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

SCHEMAS: dict[str, T.StructType] = {
    "taxi_trips": T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("fleet", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("dropoff_time", T.StringType()),
        T.StructField("pickup_lon", T.DoubleType()),
        T.StructField("pickup_lat", T.DoubleType()),
        T.StructField("dropoff_lon", T.DoubleType()),
        T.StructField("dropoff_lat", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "gps_pings": T.StructType([
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("fleet", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("fix_time", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "ehail_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("request_time", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("outcome", T.DoubleType()),
        T.StructField("wav_request", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "tax_lots": T.StructType([
        T.StructField("bbl", T.LongType()),
        T.StructField("feature_no", T.LongType()),
        T.StructField("geometry", GEOMETRY),
    ]),
    "lot_attributes": T.StructType([
        T.StructField("bbl", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("land_use", T.IntegerType()),
        T.StructField("lot_area", T.DoubleType()),
        T.StructField("bldg_area", T.DoubleType()),
        T.StructField("num_floors", T.DoubleType()),
    ]),
    "land_use_codes": T.StructType([
        T.StructField("land_use", T.IntegerType()),
        T.StructField("land_use_desc", T.StringType()),
    ]),
    "wav_roster": T.StructType([
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("fleet", T.StringType()),
        T.StructField("listed_on", T.DateType()),
    ]),
    "feed_files": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "lot_files": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))
