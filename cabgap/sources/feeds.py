"""Validation and typing of the event feeds.

Every parser is a narrow projection plus one filter, so it runs inside the
scan's whole-stage-codegen span; the time and coordinate checks are plain
column expressions. Repeated rows are kept: a re-sent record is a separate
observation wherever the study counts rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgap.functions.timeparse import (is_finite, parse_app_time, parse_iso_time,
                                        parse_vendor_time)


def parse_trips(trips: DataFrame) -> DataFrame:
    """Trips whose pickup and dropoff times both read as MM-dd-yyyy HH:mm:ss.

    Reversed, very long or coordinate-less trips stay; only unreadable times
    drop a row.
    """
    return (trips
            .select("record_id", "vendor", "fleet", "vehicle_id",
                    parse_vendor_time(F.col("pickup_time")).alias("pickup_ts"),
                    parse_vendor_time(F.col("dropoff_time")).alias("dropoff_ts"),
                    "received_at")
            .where(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull()))


def parse_pings(pings: DataFrame) -> DataFrame:
    """Pings whose fix time is a full 19-character vendor time; coordinates unchecked."""
    return (pings
            .where(F.length("fix_time") == 19)
            .select("vehicle_id", "fleet", "vendor",
                    parse_vendor_time(F.col("fix_time")).alias("ts"),
                    "lon", "lat", "received_at")
            .where(F.col("ts").isNotNull()))


def pickup_time(text) -> "F.Column":
    """Pickup times come vendor-style or year-first."""
    return F.coalesce(parse_vendor_time(text), parse_iso_time(text))


def parse_pickups(trips: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Pickups with a readable pickup time and finite pickup coordinates.

    The dropoff plays no part in demand, so it is not checked. ``also`` names further
    columns to keep.
    """
    return (trips
            .where(is_finite(F.col("pickup_lon")) & is_finite(F.col("pickup_lat")))
            .select("record_id", "fleet", "vehicle_id",
                    pickup_time(F.col("pickup_time")).alias("pickup_ts"),
                    F.col("pickup_lon").alias("lon"), F.col("pickup_lat").alias("lat"),
                    "received_at", *also)
            .where(F.col("pickup_ts").isNotNull()))


def parse_requests(requests: DataFrame) -> DataFrame:
    """E-hail requests with a readable app time and finite coordinates (not yet repaired).

    Header lines, empty text and the text NULL fail the time pattern and drop out.
    """
    return (requests
            .where(is_finite(F.col("lat")) & is_finite(F.col("lon")))
            .select("request_id", "app_id",
                    parse_app_time(F.col("request_time")).alias("request_ts"),
                    "lat", "lon", "outcome", "wav_request", "received_at")
            .where(F.col("request_ts").isNotNull()))


def repair_coordinates(points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Swap longitude and latitude where the longitude is positive (sent in the wrong order).

    NaN is not positive, so it stays where it is (Spark orders NaN above every
    number, hence the explicit test).
    """
    swapped = (F.col(lon) > 0) & ~F.isnan(F.col(lon))
    return points.withColumns({
        lon: F.when(swapped, F.col(lat)).otherwise(F.col(lon)),
        lat: F.when(swapped, F.col(lon)).otherwise(F.col(lat)),
    })


def accessible_only(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows whose vehicle_id is on the wheelchair-accessible roster, exactly.

    A semi join: repeated roster rows never multiply rows. The roster is
    distinct-ed first so the join side carries one row per vehicle.
    """
    vehicles = (roster.select(F.col("vehicle_id").alias("roster_vehicle_id"))
                .where(F.col("roster_vehicle_id").isNotNull()).distinct())
    return df.join(vehicles, df["vehicle_id"] == vehicles["roster_vehicle_id"], "left_semi")
