"""Spatial matching reports: projection, candidates, nearest lots, unmatched points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabgap.functions.geo import (AF_FEET, CONE, ECC, FALSE_EASTING_FT, ORIGIN_LON,
                                  RHO0_FEET)
from cabgap.operators import spatial
from cabgap.plans.common import inputs
from cabgap.plans.feeds import VALID_PICKUPS_SQL
from cabgap.plans.supply import FREE_MINUTES_SQL, free_pings
from cabgap.sources import feeds


PICKUP_KEEP = ["record_id", "fleet", "pickup_ts"]


def lots_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    (lots,) = inputs(spark, data_dir, "tax_lots")
    return spatial.project_lots(lots)


def valid_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    (trips,) = inputs(spark, data_dir, "taxi_trips")
    return feeds.parse_pickups(trips)


def project_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups with EPSG:2263 x and y in feet."""
    return (spatial.project_points(valid_pickups(spark, data_dir))
            .select("record_id", "fleet", "lon", "lat", "x", "y"))


def project_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lot with a vertex: projected box and polygon, ring and vertex counts."""
    return lots_xy(spark, data_dir).select(
        "bbl", "feature_no", "xmin", "ymin", "xmax", "ymax", "n_polygons", "n_rings", "n_vertices")


def candidate_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (pickup row, lot) pair whose boxes meet within the 200 ft search square."""
    return (spatial.candidate_lots(valid_pickups(spark, data_dir), lots_xy(spark, data_dir),
                                   PICKUP_KEEP).select("record_id", "fleet", "pickup_ts", "bbl", "feature_no"))


def nearest_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid pickup row with its nearest lot and the distance to its shape."""
    return (spatial.match_nearest(valid_pickups(spark, data_dir), lots_xy(spark, data_dir),
                                  PICKUP_KEEP).select("record_id", "fleet", "pickup_ts", "bbl", "distance_ft"))


def nearest_lot_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each free ping row with its nearest lot and the distance to its shape."""
    return (spatial.match_nearest(free_pings(spark, data_dir), lots_xy(spark, data_dir),
                                  ["vehicle_id", "fleet", "vendor", "ts"])
            .select("vehicle_id", "fleet", "vendor", "ts", "lon", "lat", "bbl", "distance_ft"))


def unmatched_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups with no lot inside the search square."""
    return (spatial.unmatched_points(valid_pickups(spark, data_dir), lots_xy(spark, data_dir),
                                     PICKUP_KEEP).select("record_id", "fleet", "pickup_ts", "lon", "lat"))


# DuckDB statements. The lot search is an all-pairs box test and the point in
# polygon test counts crossings per polygon with a division, independently of
# the grid join and the division-free test of the Spark operators.

def projection_sql(lon: str, lat: str) -> tuple[str, str]:
    phi = f"radians({lat})"
    es = f"({ECC!r} * sin({phi}))"
    t = f"(tan(pi() / 4 - {phi} / 2) / pow((1 - {es}) / (1 + {es}), {ECC / 2!r}))"
    rho = f"({AF_FEET!r} * pow({t}, {CONE!r}))"
    theta = f"({CONE!r} * radians({lon} - ({ORIGIN_LON!r})))"
    return (f"({FALSE_EASTING_FT!r} + {rho} * sin({theta}))",
            f"({RHO0_FEET!r} - {rho} * cos({theta}))")


def lot_geometry_ctes() -> str:
    """CTEs lot_fv (finite projected vertices), lot_edges, lot_box."""
    x, y = projection_sql("lon", "lat")
    return f"""
lot_p AS (SELECT bbl, feature_no, geometry, generate_subscripts(geometry, 1) AS pi FROM tax_lots),
lot_r AS (SELECT bbl, feature_no, pi, geometry[pi] AS poly, generate_subscripts(geometry[pi], 1) AS ri FROM lot_p),
lot_v AS (SELECT bbl, feature_no, pi, ri, poly[ri] AS ring, generate_subscripts(poly[ri], 1) AS vi FROM lot_r),
lot_raw AS (SELECT bbl, feature_no, pi, ri, vi, ring[vi] AS v FROM lot_v),
lot_ok AS (SELECT bbl, feature_no, pi, ri, vi, v[1] AS lon, v[2] AS lat FROM lot_raw
           WHERE len(v) = 2 AND v[1] IS NOT NULL AND v[2] IS NOT NULL AND isfinite(v[1]) AND isfinite(v[2])),
lot_fv AS (SELECT bbl, feature_no, pi, ri, {x} AS x, {y} AS y,
                  row_number() OVER (PARTITION BY bbl, pi, ri ORDER BY vi) AS k,
                  count(*) OVER (PARTITION BY bbl, pi, ri) AS n FROM lot_ok),
lot_edges AS (SELECT a.bbl, a.pi, a.ri, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
              FROM lot_fv a JOIN lot_fv b ON a.bbl = b.bbl AND a.pi = b.pi AND a.ri = b.ri
              AND b.k = (a.k % a.n) + 1),
lot_box AS (SELECT bbl, feature_no, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
            FROM lot_fv GROUP BY bbl, feature_no)
"""


def nearest_ctes(points: str, prefix: str, reach: float = 200.0) -> str:
    """CTEs {prefix}_pairs (lon, lat, bbl, feature_no) and {prefix}_best
    (lon, lat, bbl, feature_no, distance_ft) for the points CTE ``points``."""
    x, y = projection_sql("lon", "lat")
    r = float(reach)
    return f"""
{prefix}_pts AS (SELECT DISTINCT lon, lat FROM {points} WHERE isfinite(lon) AND isfinite(lat)),
{prefix}_xy AS (SELECT lon, lat, {x} AS px, {y} AS py FROM {prefix}_pts),
{prefix}_pairs AS (SELECT p.lon, p.lat, p.px, p.py, b.bbl, b.feature_no FROM {prefix}_xy p JOIN lot_box b
                   ON b.xmin <= p.px + {r} AND b.xmax >= p.px - {r} AND b.ymin <= p.py + {r} AND b.ymax >= p.py - {r}),
{prefix}_ring AS (
  SELECT c.lon, c.lat, c.bbl, c.feature_no, e.pi, e.ri,
         sum(CASE WHEN (e.y1 > c.py) <> (e.y2 > c.py)
                   AND c.px < (e.x2 - e.x1) * (c.py - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) AS crossings,
         min(pow(e.x1 + (CASE WHEN (e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1) = 0 THEN 0
                   ELSE greatest(0.0, least(1.0, ((c.px - e.x1) * (e.x2 - e.x1) + (c.py - e.y1) * (e.y2 - e.y1))
                        / ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) END) * (e.x2 - e.x1) - c.px, 2)
           + pow(e.y1 + (CASE WHEN (e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1) = 0 THEN 0
                   ELSE greatest(0.0, least(1.0, ((c.px - e.x1) * (e.x2 - e.x1) + (c.py - e.y1) * (e.y2 - e.y1))
                        / ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) END) * (e.y2 - e.y1) - c.py, 2)) AS d2
  FROM {prefix}_pairs c JOIN lot_edges e ON e.bbl = c.bbl
  GROUP BY c.lon, c.lat, c.bbl, c.feature_no, e.pi, e.ri),
{prefix}_poly AS (SELECT lon, lat, bbl, feature_no, min(d2) AS d2,
                  bool_or(ri = 1 AND crossings % 2 = 1) AND NOT bool_or(ri > 1 AND crossings % 2 = 1) AS inside
                  FROM {prefix}_ring GROUP BY lon, lat, bbl, feature_no, pi),
{prefix}_lot AS (SELECT lon, lat, bbl, feature_no,
                 CASE WHEN bool_or(inside) THEN 0.0 ELSE sqrt(min(d2)) END AS distance_ft
                 FROM {prefix}_poly GROUP BY lon, lat, bbl, feature_no),
{prefix}_best AS (SELECT lon, lat, bbl, feature_no, distance_ft FROM (
   SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY distance_ft, feature_no) AS rn FROM {prefix}_lot)
   WHERE rn = 1)
"""


PROJECT_POINTS_SQL = "WITH pk AS ({pk}) SELECT record_id, fleet, lon, lat, {x} AS x, {y} AS y FROM pk".format(
    pk=VALID_PICKUPS_SQL, x=projection_sql("lon", "lat")[0], y=projection_sql("lon", "lat")[1])

PROJECT_LOTS_SQL = f"""
WITH {lot_geometry_ctes()},
counts AS (SELECT bbl, feature_no, len(geometry) AS n_polygons,
                  list_sum(list_transform(geometry, lambda p: len(p))) AS n_rings,
                  list_sum(list_transform(geometry, lambda p: coalesce(list_sum(list_transform(p, lambda r: len(r))), 0))) AS n_vertices
           FROM tax_lots)
SELECT bbl, feature_no, xmin, ymin, xmax, ymax, n_polygons, n_rings, n_vertices
FROM counts JOIN lot_box USING (bbl, feature_no) WHERE n_vertices > 0
"""

CANDIDATE_LOTS_SQL = f"""
WITH pk AS ({VALID_PICKUPS_SQL}), {lot_geometry_ctes()}, {nearest_ctes('pk', 'pk')}
SELECT pk.record_id, pk.fleet, pk.pickup_ts, c.bbl, c.feature_no FROM pk JOIN pk_pairs c USING (lon, lat)
"""

NEAREST_LOT_SQL = f"""
WITH pk AS ({VALID_PICKUPS_SQL}), {lot_geometry_ctes()}, {nearest_ctes('pk', 'pk')}
SELECT pk.record_id, pk.fleet, pk.pickup_ts, b.bbl, b.distance_ft FROM pk JOIN pk_best b USING (lon, lat)
"""

UNMATCHED_PICKUPS_SQL = f"""
WITH pk AS ({VALID_PICKUPS_SQL}), {lot_geometry_ctes()}, {nearest_ctes('pk', 'pk')}
SELECT record_id, fleet, pickup_ts, lon, lat FROM pk
WHERE NOT EXISTS (SELECT 1 FROM pk_pairs c WHERE c.lon = pk.lon AND c.lat = pk.lat)
"""

NEAREST_LOT_PINGS_SQL = f"""WITH {lot_geometry_ctes()},
fp AS (SELECT * FROM ({FREE_MINUTES_SQL}) WHERE isfinite(lon) AND isfinite(lat)), {nearest_ctes('fp', 'fp')}
SELECT vehicle_id, fleet, vendor, ts, lon, lat, b.bbl, b.distance_ft FROM fp JOIN fp_best b USING (lon, lat)"""
