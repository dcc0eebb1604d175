"""The occupancy sweep against hand cases and a brute-force interval check."""

from __future__ import annotations

import datetime as dt
import random
import re

import helpers
from cabgap.operators.occupancy import free_minutes, label_occupancy

T0 = dt.datetime(2015, 3, 1, 10, 0, 0)


def _frames(spark, pings, trips):
    p = spark.createDataFrame(
        [("tpep", "CMT", v, ts, 1.0, 2.0) for v, ts in pings],
        "fleet string, vendor string, vehicle_id string, ts timestamp_ntz, lon double, lat double")
    t = spark.createDataFrame(
        [("tpep", "CMT", v, a, b) for v, a, b in trips],
        "fleet string, vendor string, vehicle_id string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz")
    return p, t


def _labels(df):
    return sorted((r["vehicle_id"], r["ts"], r["occupied"]) for r in df.collect())


def test_trip_ends_are_inclusive(spark):
    s = dt.timedelta(seconds=1)
    pings = [("A", T0 - s), ("A", T0), ("A", T0 + dt.timedelta(minutes=10)),
             ("A", T0 + dt.timedelta(minutes=10) + s)]
    p, t = _frames(spark, pings, [("A", T0, T0 + dt.timedelta(minutes=10))])
    got = [o for _, _, o in _labels(label_occupancy(p, t))]
    assert got == [0, 1, 1, 0]


def test_overlapping_trips_give_one_row_per_ping(spark):
    m = dt.timedelta(minutes=1)
    p, t = _frames(spark, [("A", T0 + 7 * m), ("A", T0 + 30 * m)],
                   [("A", T0, T0 + 60 * m), ("A", T0 + 5 * m, T0 + 10 * m)])
    assert [o for _, _, o in _labels(label_occupancy(p, t))] == [1, 1]


def test_vehicles_without_trips_drop_and_reversed_trips_cover_nothing(spark):
    m = dt.timedelta(minutes=1)
    p, t = _frames(spark, [("A", T0 + m), ("B", T0 + m), ("B", T0 + m)],
                   [("B", T0 + 5 * m, T0)])
    got = _labels(label_occupancy(p, t))
    assert got == [("B", T0 + m, 0), ("B", T0 + m, 0)]
    kept = _labels(label_occupancy(p, t, keep_untracked=True))
    assert ("A", T0 + m, None) in kept


def test_trip_spanning_many_hours_covers_later_buckets(spark):
    h = dt.timedelta(hours=1)
    p, t = _frames(spark, [("A", T0 + 50 * h), ("A", T0 + 80 * h)], [("A", T0, T0 + 72 * h)])
    assert [o for _, _, o in _labels(label_occupancy(p, t))] == [1, 0]


def test_two_free_pings_in_one_minute_stay_two_rows(spark):
    p, t = _frames(spark, [("A", T0 + dt.timedelta(seconds=5)), ("A", T0 + dt.timedelta(seconds=50))],
                   [("A", T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=4))])
    assert free_minutes(label_occupancy(p, t)).count() == 2


def test_matches_brute_force_on_random_vehicles(spark):
    rng = random.Random(7)
    trips, pings = [], []
    for v in ["A", "B", "C", "hot"]:
        for _ in range(40 if v != "hot" else 200):
            a = T0 + dt.timedelta(minutes=rng.randint(0, 6000))
            trips.append((v, a, a + dt.timedelta(minutes=rng.randint(-5, 400))))
        for _ in range(100 if v != "hot" else 900):
            pings.append((v, T0 + dt.timedelta(minutes=rng.randint(-100, 6500), seconds=rng.randint(0, 59))))
    pings += pings[:20]
    p, t = _frames(spark, pings, trips)
    got = sorted(_labels(label_occupancy(p, t)))
    want = sorted((v, ts, int(any(tv == v and a <= ts <= b for tv, a, b in trips))) for v, ts in pings)
    assert got == want


def test_pings_without_vehicle_or_time_drop(spark):
    p, t = _frames(spark, [("A", T0), (None, T0), ("A", None)], [("A", T0, T0), (None, T0, T0), ("A", None, T0)])
    assert _labels(label_occupancy(p, t)) == [("A", T0, 1)]
    assert _labels(label_occupancy(p, t, keep_untracked=True)) == [("A", T0, 1)]


def test_whole_pings_are_shuffled_once(spark, tmp_path):
    p, t = _frames(spark, [("A", T0)], [("A", T0, T0)])
    p.write.parquet(str(tmp_path / "pings"))
    labelled = label_occupancy(spark.read.parquet(str(tmp_path / "pings")), t)
    labelled.collect()
    plan = helpers.executed_plan(labelled)
    # Rows with coordinates are read once and go through one exchange; the summary has none.
    assert len(re.findall(r"FileScan parquet \[[^\]]*lat#", plan)) == 1
    assert plan.count("Join") == 0 and len(re.findall("- Exchange", plan)) == 3
