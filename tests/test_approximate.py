"""Approximate percentiles stay within a 1 percent rank error of the exact order."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

import helpers
from cabgap.plans import quality, stats
from cabgap.plans.lot_hours import total_metrics


def _within(values, p, got):
    n = len(values)
    lo = values[max(1, math.floor((p - 0.01) * n)) - 1]
    hi = values[min(n, math.ceil((p + 0.01) * n)) - 1]
    return lo <= got <= hi


def test_approx_ratio_percentiles_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    values = sorted(r[0] for r in total_metrics(spark, data_dir).where(F.col("unmet_ratio").isNotNull())
                    .select("unmet_ratio").collect())
    rows = stats.approx_ratio_percentiles(spark, data_dir).collect()
    assert sorted(round(r["p"], 2) for r in rows) == [0.33, 0.66, 0.9, 0.95, 0.99]
    for r in rows:
        assert _within(values, r["p"], r["value"])


def test_arrival_lag_counts_and_percentiles(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = quality.arrival_lag_profile(spark, data_dir)
    counts = helpers.rows_of_spark(got.select("feed", "event_date", "n", "late"), ["feed", "event_date", "n", "late"])
    want = helpers.rows_of_duck(helpers.duck(data_dir), quality.ARRIVAL_LAG_COUNTS_SQL,
                                ["feed", "event_date", "n", "late"])
    assert counts == want, helpers.diff(counts, want)
    con = helpers.duck(data_dir)
    lags = {}
    for feed, day, lag in con.execute(f"""
        WITH l AS ({quality.ARRIVAL_LAGS_SQL})
        SELECT feed, CAST(e AS DATE), (epoch_us(received_at) - epoch_us(e)) / 1e6 FROM l""").fetchall():
        lags.setdefault((feed, day), []).append(lag)
    for r in got.collect():
        values = sorted(lags[(r["feed"], r["event_date"])])
        for p, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            assert _within(values, p, r[col])
