"""Queries compared with their DuckDB statements on the odd tables (nulls, repeats,
repeated keys) and on the smallest scale."""

from __future__ import annotations

import os

import pytest

import helpers
from cabgap.plans import feeds, lot_hours, lot_study, matching, planning, quality, request_gap, stats, supply, temporal

CASES = [
    (feeds.parse_trips, feeds.VALID_TRIPS_SQL),
    (feeds.parse_pings, feeds.VALID_PINGS_SQL),
    (feeds.parse_pickups, feeds.VALID_PICKUPS_SQL),
    (feeds.parse_requests, feeds.VALID_REQUESTS_SQL),
    (feeds.repair_coordinates, feeds.REPAIRED_COORDINATES_SQL),
    (supply.occupancy_labels, supply.OCCUPANCY_LABELS_SQL),
    (supply.ping_occupancy_summary, supply.PING_OCCUPANCY_SUMMARY_SQL),
    (supply.vacant_spells_job, supply.VACANT_SPELLS_SQL),
    (matching.nearest_lot_pings, matching.NEAREST_LOT_PINGS_SQL),
    (request_gap.ehail_street_gap_job, request_gap.EHAIL_STREET_GAP_SQL),
    (request_gap.wav_request_gap, request_gap.WAV_REQUEST_GAP_SQL),
    (planning.trip_flows_job, planning.TRIP_FLOWS_SQL),
    (planning.unmet_zones_job, planning.UNMET_ZONES_SQL),
    (planning.unserved_request_taxis_job, planning.UNSERVED_REQUEST_TAXIS_SQL),
    (matching.project_lots, matching.PROJECT_LOTS_SQL),
    (matching.nearest_lot, matching.NEAREST_LOT_SQL),
    (matching.candidate_lots, matching.CANDIDATE_LOTS_SQL),
    (matching.unmatched_pickups, matching.UNMATCHED_PICKUPS_SQL),
    (lot_hours.ehail_demand_job, lot_hours.EHAIL_DEMAND_SQL),
    (lot_hours.ehail_outcome_by_lot, lot_hours.EHAIL_OUTCOME_BY_LOT_SQL),
    (lot_hours.lot_hours_job, lot_hours.LOT_HOURS_SQL),
    (lot_hours.lot_metrics_job, lot_hours.LOT_METRICS_SQL),
    (lot_hours.wav_lot_metrics_job, lot_hours.WAV_LOT_METRICS_SQL),
    (lot_study.lot_dimension_job, lot_study.LOT_DIMENSION_SQL),
    (lot_study.enrich_lots, lot_study.ENRICH_LOTS_SQL),
    (lot_study.overall_buckets, lot_study.OVERALL_BUCKETS_SQL),
    (lot_study.high_demand_lots, lot_study.HIGH_DEMAND_LOTS_SQL),
    (lot_study.lots_per_category, lot_study.LOTS_PER_CATEGORY_SQL),
    (lot_study.lot_attribute_null_counts, lot_study.LOT_ATTRIBUTE_NULL_COUNTS_SQL),
    (temporal.city_hourly_panel_job, temporal.CITY_HOURLY_PANEL_SQL),
    (temporal.weekly_trend, temporal.WEEKLY_TREND_SQL),
    (temporal.day_of_week_profile, temporal.DAY_OF_WEEK_PROFILE_SQL),
    (stats.ratio_percentiles, stats.RATIO_PERCENTILES_SQL),
    (stats.borough_box_stats, stats.BOROUGH_BOX_STATS_SQL),
    (stats.ratio_histogram, stats.RATIO_HISTOGRAM_SQL),
    (quality.trip_feed_quality, quality.TRIP_FEED_QUALITY_SQL),
    (quality.feed_repeats, quality.FEED_REPEATS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, scale, fn, sql):
    data_dir = os.path.join(data_root, scale)
    df = fn(spark, data_dir)
    cols = df.columns
    got = helpers.rows_of_spark(df, cols, 4)
    want = helpers.rows_of_duck(helpers.duck(data_dir), sql, cols, 4)
    assert got == want, helpers.diff(got, want)
