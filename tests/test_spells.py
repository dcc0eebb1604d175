"""Vacant spells on hand-made pings."""

from __future__ import annotations

from datetime import datetime, timedelta

from cabgap.operators.spells import vacant_spells

SCHEMA = "fleet string, vendor string, vehicle_id string, ts timestamp_ntz, occupied int"


def spells(spark, start, pings):
    rows = [("tpep", "CMT", "V1", start + timedelta(minutes=m), o) for m, o in pings]
    found = vacant_spells(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted(((r.start_ts - start).total_seconds() / 60, r.minutes, r.pings) for r in found)


def test_long_gap_ends_a_spell(spark):
    assert spells(spark, datetime(2015, 3, 1, 10), [(0, 0), (8, 0), (19, 0)]) == [(0, 8, 2), (19, 0, 1)]


def test_occupied_ping_ends_a_spell_and_repeats_count(spark):
    assert spells(spark, datetime(2015, 3, 1, 10), [(0, 0), (0, 0), (5, 1), (6, 0), (16, 0)]) == [(0, 0, 2), (6, 10, 2)]


def test_spells_run_on_over_hours_and_the_new_year(spark):
    pings = [(m, 0) for m in range(0, 181, 10)] + [(185, 1), (190, 0)]
    assert spells(spark, datetime(2015, 12, 31, 22, 55), pings) == [(0, 180, 19), (190, 0, 1)]
