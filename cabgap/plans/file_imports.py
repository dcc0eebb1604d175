"""Imports of vendors' and boroughs' text files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.plans.common import inputs, write_and_read
from cabgap.sources import text_files


def taxi_files_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips and the pings of all vendors' files as two tables; return both, stacked."""
    (lines,) = inputs(spark, data_dir, "feed_files")
    trips = write_and_read(spark, text_files.read_trip_lines(lines), "file_trips")
    pings = write_and_read(spark, text_files.read_ping_lines(lines), "file_pings")
    none = F.lit(None)
    return (trips.select("line_id", F.lit("trip").alias("kind"), "vehicle_id", F.col("pickup_ts").alias("ts"),
                         "dropoff_ts", none.cast("double").alias("lon"), none.cast("double").alias("lat"))
            .unionByName(pings.select("line_id", F.lit("ping").alias("kind"), "vehicle_id", "ts",
                                      none.cast("timestamp_ntz").alias("dropoff_ts"), "lon", "lat")))


def hail_files_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yellow-cab pickups and e-hail requests as two tables of points; return both, stacked."""
    (lines,) = inputs(spark, data_dir, "feed_files")
    pickups = write_and_read(spark, text_files.read_pickup_lines(lines), "file_pickups")
    requests = write_and_read(spark, text_files.read_request_lines(lines), "file_requests")
    columns = ["line_id", "layout", "app_id", "ts", "lon", "lat", "outcome"]
    return (pickups.withColumns({"layout": F.lit("pickups"), "app_id": F.lit(None).cast("string"),
                                 "outcome": F.lit(None).cast("double")}).select(*columns)
            .unionByName(requests.withColumn("layout", F.lit("requests")).select(*columns)))


def free_minutes_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free minutes read back from the printed tuples of earlier runs."""
    (lines,) = inputs(spark, data_dir, "feed_files")
    return text_files.read_free_minute_lines(lines)


def lot_files_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one lot table from the boroughs' shape and attribute files, and return it."""
    (lines,) = inputs(spark, data_dir, "lot_files")
    return write_and_read(spark, text_files.lots_from_files(lines), "file_lots")
