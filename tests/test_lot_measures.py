"""Buckets, bands, tertiles, percentiles, histograms and density on small hand-built inputs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from cabgap.functions.geo import multipolygon_wkt
from cabgap.operators import lots as L
from cabgap.operators import metrics, stats


def _metrics(spark, rows):
    df = spark.createDataFrame(rows, "bbl bigint, demand bigint, free_minutes bigint")
    return df.withColumn("unmet_ratio", metrics.ratio(F.col("demand"), F.col("free_minutes")))


def test_ratio_buckets_and_bands(spark):
    df = _metrics(spark, [(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 1, 0), (5, 0, 0)])
    got = dict(df.select("bbl", L.ratio_bucket(F.col("unmet_ratio"))).collect())
    assert got == {1: 1, 2: 2, 3: 3, 4: 3, 5: 3}
    r = spark.createDataFrame([(0.5,), (1.0,), (3.0,), (3.01,), (None,)], "r double")
    assert [x[0] for x in r.select(L.ratio_band(F.col("r"))).collect()] == [1, 2, 3, 4, 4]


def test_percentiles_match_numpy(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 10.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {round(r["p"], 2): r["value"] for r in stats.percentiles(df, "v", [0.33, 0.66, 0.99]).collect()}
    assert [round(got[p], 6) for p in (0.33, 0.66, 0.99)] == [2.32, 3.64, 9.76]
    for p in (0.33, 0.66, 0.99):
        assert math.isclose(got[p], float(np.percentile(vals, p * 100)))
    assert stats.percentiles(df.where("v > 100"), "v", [0.5]).count() == 0


def test_tertiles_rule(spark):
    df = _metrics(spark, [(i, d, 1) for i, d in enumerate([1, 2, 3, 4, 10])] + [(9, 0, 5), (8, 3, 0)])
    got = dict(L.tertiles(df, "unmet_ratio").select("bbl", "spatial_bkt").collect())
    assert [got[i] for i in range(5)] == ["Bottom33_P", "Bottom33_P", "Middle33_P", "Top33_P", "Top33_P"]
    assert got[9] == "Bottom33_P" and got[8] == "Bottom33_P"


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 5, 10]], "v double")
    h = {r["bin"]: r["n"] for r in stats.histogram(df, "v", 10).collect()}
    assert h[10] == 1 and h[1] == 1 and sum(h.values()) == 5 and len(h) == 10
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = sorted(stats.histogram(const, "v", 10).collect(), key=lambda r: r["bin"])
    assert math.isclose(rows[0]["lo"], 2.5) and math.isclose(rows[-1]["hi"], 3.5)
    assert sum(r["n"] for r in rows) == 2


def test_density_area_is_close_to_one(spark):
    rng = np.random.default_rng(3)
    df = spark.createDataFrame([(float(v),) for v in rng.gamma(2.0, 0.5, 400)], "v double")
    rows = sorted(stats.gaussian_density(df, "v").collect(), key=lambda r: r["j"])
    xs, ys = [r["x"] for r in rows], [r["density"] for r in rows]
    assert len(rows) == 100 and abs(np.trapezoid(ys, xs) - 1) < 0.02


def test_summary_and_box_stats(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 50.0]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    s = stats.summary_stats(df, "v", by="g").collect()[0]
    assert math.isclose(s["std"], float(np.std(vals, ddof=1)))
    b = stats.box_stats(df, "v", ["g"]).collect()[0]
    assert (b["q1"], b["median"], b["q3"], b["whisker_lo"], b["whisker_hi"], b["outliers"]) == (2.0, 2.0, 3.0, 1.0, 3.0, 1)


def test_wkt_numbers_read_back(spark):
    geom = [[[[-74.0299396, 40.5800501], [-74.0, 40.6], [-73.5, 40.61], [-74.0299396, 40.5800501]]]]
    df = spark.createDataFrame([(geom,), ([],)], "g array<array<array<array<double>>>>")
    got = [r[0] for r in df.select(multipolygon_wkt(F.col("g"))).collect()]
    assert got[0] == ("MULTIPOLYGON (((-74.0299396 40.5800501, -74.0 40.6, -73.5 40.61, "
                      "-74.0299396 40.5800501)))")
    assert got[1] == "MULTIPOLYGON EMPTY"
