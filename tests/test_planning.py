"""Forecasts, zones and nearby vehicles against plain versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from cabgap.operators import forecast, nearby, zones

START, CUTOFF, END = "2015-01-01 00:00:00", "2015-03-01 00:00:00", "2015-03-15 00:00:00"


def _demand(spark, rows):
    return spark.createDataFrame(rows, "borough string, hour_ts timestamp_ntz, demand bigint")


def _hourly_rows():
    draw = random.Random(5)
    first = dt.datetime(2015, 1, 1)
    rows = []
    for i in range(73 * 24):
        at = first + dt.timedelta(hours=i)
        busy = 3 + (at.hour >= 17) * 6 + (at.weekday() >= 5) * 2
        rows.append(("MN", at, draw.randint(0, 2 * busy)))
        if draw.random() < 0.1:
            rows.append(("SI", at, 1))
    return rows


def _forecasts(spark, rows):
    found = forecast.forecast_hours(_demand(spark, rows), "borough", START, END, CUTOFF).collect()
    return {(r.borough, r.hour_ts): (r.demand, r.forecast) for r in found}


def test_forecast_is_at_least_as_good_as_the_plain_profile(spark):
    rows = _hourly_rows()
    cutoff = dt.datetime(2015, 3, 1)
    got = _forecasts(spark, rows)
    assert len(got) == 2 * 14 * 24
    actual = {(b, at): n for b, at, n in rows}
    assert all(n == actual.get(key, 0) for key, (n, _) in got.items())
    sums, hours = {}, {}
    for i in range(59 * 24):
        at = dt.datetime(2015, 1, 1) + dt.timedelta(hours=i)
        for b in ("MN", "SI"):
            key = (b, at.weekday(), at.hour)
            sums[key] = sums.get(key, 0) + actual.get((b, at), 0)
            hours[key] = hours.get(key, 0) + 1
    plain = {(b, at): sums[b, at.weekday(), at.hour] / hours[b, at.weekday(), at.hour] for b, at in got}
    assert all(at >= cutoff for _, at in got)
    assert sum((n - f) ** 2 for n, f in got.values()) <= sum((n - plain[k]) ** 2 for k, (n, _) in got.items())


def test_later_demand_does_not_shape_forecasts(spark):
    rows = _hourly_rows()
    cutoff = dt.datetime(2015, 3, 1)
    changed = [(b, at, n if at < cutoff else 1000) for b, at, n in rows] + [("QN", cutoff, 7), (None, cutoff, 7)]
    before, after = _forecasts(spark, rows), _forecasts(spark, changed)
    assert {k: f for k, (_, f) in before.items()} == {k: f for k, (_, f) in after.items()}


def test_forecast_after_a_few_hours_of_history(spark):
    first = dt.datetime(2015, 1, 1)
    found = forecast.forecast_hours(_demand(spark, [("MN", first, 4)]), "borough", START, END, "2015-01-01 05:00:00").collect()
    assert len(found) == 73 * 24 - 5 and all(r.forecast >= 0 for r in found)


def test_zones_match_a_search_over_all_pairs(spark):
    draw = random.Random(3)
    boxes = []
    for bbl in range(1, 301):
        x, y = draw.uniform(-9000, 9000), draw.uniform(-9000, 9000)
        boxes.append((bbl, x, y, x + draw.uniform(0, 900), y + draw.uniform(0, 900)))
    # A long row of lots, each exactly 200 feet from the next, and one lot just too far away.
    boxes += [(1000 + i, 20000.0 + 300 * i, 0.0, 20100.0 + 300 * i, 50.0) for i in range(60)]
    boxes += [(2000, 20000.0, 250.5, 20100.0, 300.0)]
    zone = {b[0]: b[0] for b in boxes}
    pairs = {(a[0], b[0]) for a in boxes for b in boxes if a[0] < b[0]
             and a[1] - 200 <= b[3] and b[1] <= a[3] + 200 and a[2] - 200 <= b[4] and b[2] <= a[4] + 200}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(zone[a], zone[b])
            changed |= zone[a] != zone[b]
            zone[a] = zone[b] = least
    lots = spark.createDataFrame(boxes, "bbl bigint, xmin double, ymin double, xmax double, ymax double")
    found = zones.neighbours(lots, 200.0)
    assert sorted(map(tuple, found.collect())) == sorted(pairs)
    got = zones.connect(lots, found, lambda df, name: df.checkpoint()).collect()
    assert len(got) == len(boxes) and {r.bbl: r.zone for r in got} == zone
    assert zone[1059] == 1000 and zone[2000] == 2000


def test_limits_of_nearby_vehicles_are_included(spark):
    noon = dt.datetime(2015, 6, 1, 12)

    def ping(vehicle, x, seconds):
        return ("tpep", "CMT", vehicle, noon + dt.timedelta(seconds=seconds), x, 0.0)

    points = spark.createDataFrame([(1, noon, 0.0, 0.0), (2, noon, 90000.0, 0.0)], "id bigint, at timestamp_ntz, x double, y double")
    pings = spark.createDataFrame(
        [ping("edge", -2640.0, 300), ping("edge", 2640.0, -300), ping("far", 2640.5, 0), ping("late", 0.0, 301), ping("edge ", 100.0, 0)],
        "fleet string, vendor string, vehicle_id string, ts timestamp_ntz, x double, y double")
    got = {r.id: (r.taxis, r.nearest_ft) for r in nearby.vehicles_near(points, pings, 2640.0, 300).collect()}
    assert got == {1: (2, 100.0), 2: (0, None)}
    exact = {r.id: r.taxis for r in nearby.vehicles_near(points, pings, 0.0, 0).collect()}
    assert exact == {1: 0, 2: 0}
