"""Nearest-lot matching against a brute-force search over hand-built lots."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

import helpers
from cabgap.functions.geo import project_xy_py
from cabgap.operators.spatial import match_nearest, project_lots, unmatched_points

LON0, LAT0 = -73.99, 40.72
FT_LON, FT_LAT = 1 / 276000.0, 1 / 364000.0


def deg(x_ft: float, y_ft: float) -> list[float]:
    return [LON0 + x_ft * FT_LON, LAT0 + y_ft * FT_LAT]


def square(x0, y0, w):
    return [deg(x0, y0), deg(x0 + w, y0), deg(x0 + w, y0 + w), deg(x0, y0 + w), deg(x0, y0)]


LOTS = [
    (1000000001, 0, [[square(0, 0, 100), square(40, 40, 20)]]),          # courtyard lot
    (1000000002, 1, [[square(5000, 0, 100)], [square(6000, 0, 100)]]),   # two pieces
    (1000000003, 2, [[square(10000, 0, 100)]]),                          # tie pair, lower feature_no
    (1000000004, 3, [[square(10200, 0, 100)]]),
    (1000000005, 4, []),                                                 # empty geometry
]
POINTS = [(50, 50), (300, 50), (301, 50), (20, 20), (6050, 50), (5500, 50), (10150, 50), (10150, 50),
          (20000, 20000)]


def _brute(px, py):
    best = None
    for bbl, fno, geom in LOTS:
        polys = [[[project_xy_py(*v) for v in ring] for ring in poly] for poly in geom]
        verts = [v for poly in polys for ring in poly for v in ring]
        if not verts:
            continue
        xs, ys = [v[0] for v in verts], [v[1] for v in verts]
        if min(xs) > px + 200 or max(xs) < px - 200 or min(ys) > py + 200 or max(ys) < py - 200:
            continue
        inside = False
        d = math.inf
        for poly in polys:
            crossings = 0
            for ring in poly:
                for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                    if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
                        crossings += 1
                    dx, dy = x2 - x1, y2 - y1
                    t = 0.0 if dx == dy == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy)))
                    d = min(d, math.hypot(x1 + t * dx - px, y1 + t * dy - py))
            inside = inside or crossings % 2 == 1
        cand = (0.0 if inside else d, fno, bbl)
        best = cand if best is None or cand < best else best
    return best


def _inputs(spark):
    lots = spark.createDataFrame(LOTS, "bbl bigint, feature_no bigint, geometry array<array<array<array<double>>>>")
    pts = spark.createDataFrame([(i, *deg(x, y)) for i, (x, y) in enumerate(POINTS)],
                                "pid int, lon double, lat double")
    return project_lots(lots), pts


def test_nearest_lot_equals_brute_force(spark):
    lots_xy, pts = _inputs(spark)
    want = {}
    for i, (x, y) in enumerate(POINTS):
        lon, lat = deg(x, y)
        b = _brute(*project_xy_py(lon, lat))
        if b is not None:
            want[i] = (b[2], round(b[0], 6))
    for cell in (100.0, 500.0, 3000.0):
        got = {r["pid"]: (r["bbl"], round(r["distance_ft"], 6))
               for r in match_nearest(pts, lots_xy, ["pid"], cell=cell).collect()}
        assert got == want


def test_hand_cases(spark):
    lots_xy, pts = _inputs(spark)
    got = {r["pid"]: (r["bbl"], r["distance_ft"]) for r in match_nearest(pts, lots_xy, ["pid"]).collect()}
    assert got[0][0] == 1000000001 and 9 < got[0][1] < 11        # inside the courtyard: 10 ft to its edge
    assert got[3] == (1000000001, 0.0)                              # inside the outer ring
    assert got[4] == (1000000002, 0.0) and got[5][0] == 1000000002  # second piece; far from both pieces
    assert got[6][0] == 1000000003 and got[7][0] == 1000000003      # tie goes to the smaller feature_no
    assert 8 not in got


def test_repeated_points_stay_repeated_and_unmatched_are_listed(spark):
    lots_xy, pts = _inputs(spark)
    doubled = pts.unionByName(pts.where(F.col("pid") == 0))
    matched = [i for i, (x, y) in enumerate(POINTS) if _brute(*project_xy_py(*deg(x, y))) is not None]
    rows = match_nearest(doubled.drop("pid"), lots_xy, []).collect()
    assert len(rows) == len(matched) + 1
    lonely = sorted(r["pid"] for r in unmatched_points(pts, lots_xy, ["pid"]).collect())
    assert lonely == sorted(set(range(len(POINTS))) - set(matched))


def test_salted_hot_cells_give_the_same_matches(spark):
    lots_xy, pts = _inputs(spark)
    many = pts.crossJoin(spark.range(40).withColumnRenamed("id", "copy"))
    plain = sorted(tuple(r) for r in match_nearest(many, lots_xy, ["pid", "copy"]).select(
        "pid", "copy", "bbl", "distance_ft").collect())
    salted = sorted(tuple(r) for r in match_nearest(many, lots_xy, ["pid", "copy"], groups_per_task=7)
                    .select("pid", "copy", "bbl", "distance_ft").collect())
    assert plain == salted and len(plain) > 0


def test_point_in_two_overlapping_holes_is_outside(spark):
    shape = [[square(0, 0, 100), square(20, 20, 40), square(40, 40, 40)]]
    lots = spark.createDataFrame([(1, 0, shape)], "bbl long, feature_no long, geometry array<array<array<array<double>>>>")
    points = spark.createDataFrame([(*deg(50, 50),), (*deg(10, 10),)], "lon double, lat double")
    found = {r.lat: r.distance_ft for r in match_nearest(points, project_lots(lots), []).collect()}
    assert 9 < found[deg(50, 50)[1]] < 11 and found[deg(10, 10)[1]] == 0


def test_hot_cells_are_counted_from_the_grouped_points(spark, tmp_path):
    lots_xy, pts = _inputs(spark)
    pts.crossJoin(spark.range(40).withColumnRenamed("id", "copy")).write.parquet(str(tmp_path / "points"))
    matched = match_nearest(spark.read.parquet(str(tmp_path / "points")), lots_xy, ["pid", "copy"], groups_per_task=7)
    assert len(matched.collect()) > 0
    assert helpers.executed_plan(matched).count("FileScan parquet") == 1


def test_matching_makes_no_row_for_a_pair_of_point_and_lot(spark):
    rows = [(k, k, [[square(k, k, 100)]]) for k in range(60)]
    lots = spark.createDataFrame(rows, "bbl long, feature_no long, geometry array<array<array<array<double>>>>")
    points = spark.createDataFrame([(k, *deg(50 + k / 100, 50)) for k in range(500)], "pid int, lon double, lat double")
    matched = match_nearest(points, project_lots(lots), ["pid"])
    assert {(r.bbl, r.distance_ft) for r in matched.collect()} == {(0, 0.0)}
    plan = helpers.executed_plan(matched)
    assert "SortMergeJoin" not in plan and "SortAggregate" not in plan
