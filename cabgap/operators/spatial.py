"""Point-to-lot matching: projection, a grid range join and the nearest lot.

A lot is a candidate for a point when its bounding box meets the square of
``reach`` feet around the point (box against box, not a radius). Spark has
no spatial join, so the range join becomes an equi-join on grid cells: each
lot box, grown by the reach, is exploded into the ``cell``-foot cells it
covers, each point falls in exactly one cell, and the exact box test runs on
the pairs in a cell. No pair appears twice and there is no nested loop.

Points are first grouped by the columns the caller keeps plus their
coordinates, with a count of identical rows, so re-sent rows are matched
once and the count carries their multiplicity. Each group's candidates meet
in one task, so picking the nearest needs no join back to the points. A hot
cell (a transport hub) is split into salted pieces sized from the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgap.functions.geo import project_xy
from cabgap.functions.timeparse import is_finite
from cabgap.operators.nearest import nearest_lots

DEFAULT_REACH_FT = 200.0
DEFAULT_CELL_FT = 500.0


def project_points(points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add EPSG:2263 ``x`` and ``y`` in feet."""
    x, y = project_xy(F.col(lon), F.col(lat))
    return points.withColumns({"x": x, "y": y})


def _finite_vertex(v: Column) -> Column:
    return (F.size(v) == 2) & is_finite(F.get(v, 0)) & is_finite(F.get(v, 1))


def _projected_ring(ring: Column, number: Column) -> Column:
    """Finite vertices in feet, each with its ring's number: 0 is the outer ring."""
    def vertex(v: Column) -> Column:
        x, y = project_xy(F.get(v, 0), F.get(v, 1))
        return F.struct(x.alias("x"), y.alias("y"), number.alias("ring"))

    return F.transform(F.filter(ring, _finite_vertex), vertex)


def _ring_edges(ring: Column) -> Column:
    """Edges of a projected ring, closing it back to its first vertex."""
    n = F.size(ring)
    return F.transform(ring, lambda v, i: F.struct(
        v["x"].alias("x1"), v["y"].alias("y1"),
        F.get(ring, (i + 1) % n)["x"].alias("x2"), F.get(ring, (i + 1) % n)["y"].alias("y2"), v["ring"].alias("ring")))


def project_lots(lots: DataFrame) -> DataFrame:
    """Project lot vertices and add boxes, per-polygon edge lists and size counts.

    Output columns: bbl, feature_no, polys (array of polygons, each the edges
    of all its rings in feet), xmin, ymin, xmax, ymax, n_polygons, n_rings,
    n_vertices. Lots without any vertex are left out. Non-finite vertices take
    no part in boxes or edges.
    """
    geometry = F.col("geometry")
    projected = F.transform(geometry, lambda p: F.filter(
        F.transform(p, _projected_ring),
        lambda r: F.size(r) >= 1))
    verts = F.flatten(F.flatten(F.col("xy")))
    polys = F.filter(
        F.transform(F.col("xy"), lambda p: F.flatten(F.transform(p, _ring_edges))),
        lambda es: F.size(es) > 0)
    return (lots
            .withColumn("xy", projected)
            .withColumns({
                "polys": polys,
                "xmin": F.array_min(F.transform(verts, lambda v: v["x"])),
                "ymin": F.array_min(F.transform(verts, lambda v: v["y"])),
                "xmax": F.array_max(F.transform(verts, lambda v: v["x"])),
                "ymax": F.array_max(F.transform(verts, lambda v: v["y"])),
                "n_polygons": F.size(geometry),
                "n_rings": F.aggregate(geometry, F.lit(0), lambda acc, p: acc + F.size(p)),
                "n_vertices": F.size(F.flatten(F.flatten(geometry))),
            })
            .where(F.col("n_vertices") > 0)
            .drop("xy"))


DEFAULT_GROUPS_PER_TASK = 2_000_000


def lot_cells(lots_xy: DataFrame, reach: float = DEFAULT_REACH_FT,
              cell: float = DEFAULT_CELL_FT) -> DataFrame:
    """One row per (lot, grid cell) its box, grown by ``reach``, covers."""
    def span(lo: str, hi: str) -> Column:
        return F.sequence(F.floor((F.col(lo) - reach) / cell), F.floor((F.col(hi) + reach) / cell))

    return (lots_xy.where(F.col("xmin").isNotNull())
            .select("bbl", "feature_no", "xmin", "ymin", "xmax", "ymax", "polys",
                    F.explode(span("xmin", "xmax")).alias("cx"))
            .select("*", F.explode(span("ymin", "ymax")).alias("cy")))


def hot_cells(points_cells: DataFrame, groups_per_task: int) -> DataFrame:
    """Cells holding more than ``groups_per_task`` point groups, with the number of
    salts that splits each into pieces of about that size. At most
    total groups / groups_per_task rows.

    Groups are counted through ``n``, so this reads the same columns of the grouped
    points as the match does, and Spark runs the grouping once for both.
    """
    counts = points_cells.groupBy("cx", "cy").agg(F.sum(F.least("n", F.lit(1))).alias("groups"))
    return (counts.where(F.col("groups") > groups_per_task)
            .select("cx", "cy", F.ceil(F.col("groups") / groups_per_task).cast("int").alias("salts")))


def _by_cell(points_xy: DataFrame, lots_xy: DataFrame, reach: float, cell: float, salt_by: Sequence[str],
             groups_per_task: int) -> tuple[DataFrame, DataFrame]:
    """Points and lots with the grid cell (cx, cy) and salt in which they meet.

    A hot cell (a transport hub can hold a large share of all points) is split
    into salted pieces: each point takes a salt from a hash of ``salt_by``, and
    the cell's lot rows are copied once per salt. The copies are bounded by the
    lot side, never by the number of points, and every point still meets all
    its candidates exactly once.
    """
    pts = points_xy.withColumns({"cx": F.floor(F.col("x") / cell), "cy": F.floor(F.col("y") / cell)})
    # At most (point groups / groups_per_task) rows of three numbers, so the
    # broadcast has a size bound that holds at any data volume.
    heat = F.broadcast(hot_cells(pts, groups_per_task))
    salts = F.coalesce(F.col("salts"), F.lit(1))
    pts = (pts.join(heat, ["cx", "cy"], "left")
           .withColumn("salt", F.pmod(F.xxhash64(*salt_by), salts).cast("int")).drop("salts"))
    cells = (lot_cells(lots_xy, reach, cell).join(heat, ["cx", "cy"], "left")
             .withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("salts"))
    return pts, cells


def _task_count(df: DataFrame) -> int:
    """The session's shuffle partitions. An explicit count keeps AQE from coalescing a
    byte-small but compute-heavy shuffle into one task."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def candidate_pairs(points_xy: DataFrame, lots_xy: DataFrame, reach: float = DEFAULT_REACH_FT,
                    cell: float = DEFAULT_CELL_FT, how: str = "inner",
                    groups_per_task: int = DEFAULT_GROUPS_PER_TASK) -> DataFrame:
    """(point, lot) pairs whose boxes meet, from points carrying x and y.

    With ``how='left_anti'`` it is the points without any candidate instead.
    """
    pts, cells = _by_cell(points_xy, lots_xy, reach, cell, ["lon", "lat"], groups_per_task)
    # Under a sort-merge join this is the join's own distribution (no extra shuffle).
    cells = cells.repartition(_task_count(lots_xy), "cx", "cy", "salt")
    x, y = pts["x"], pts["y"]
    cond = ((pts["cx"] == cells["cx"]) & (pts["cy"] == cells["cy"]) & (pts["salt"] == cells["salt"])
            & (cells["xmin"] <= x + reach) & (cells["xmax"] >= x - reach)
            & (cells["ymin"] <= y + reach) & (cells["ymax"] >= y - reach))
    joined = pts.join(cells, cond, how)
    if how != "left_anti":
        joined = joined.drop(cells["cx"], cells["cy"], cells["salt"])
    return joined.drop("cx", "cy", "salt")


def counted_points(points: DataFrame, keep: Sequence[str], lon: str = "lon",
                   lat: str = "lat") -> DataFrame:
    """Finite points grouped by (keep, lon, lat), with ``n`` identical rows each, and x and y.

    Partial aggregation combines re-sent rows and hot keys map-side, and the
    match below runs once per group instead of once per row. x and y are aggregates
    rather than derived from the keys: filters on them then stay above the grouping, so
    all uses of the groups share one shuffle.
    """
    located = project_points(points.where(is_finite(F.col(lon)) & is_finite(F.col(lat))), lon, lat)
    return located.groupBy(*keep, lon, lat).agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("x"), F.min("y").alias("y"))


def match_counted(points: DataFrame, lots_xy: DataFrame, keep: Sequence[str],
                  reach: float = DEFAULT_REACH_FT, cell: float = DEFAULT_CELL_FT,
                  lon: str = "lon", lat: str = "lat",
                  groups_per_task: int = DEFAULT_GROUPS_PER_TASK) -> DataFrame:
    """Nearest lot of each (keep, lon, lat) group: keep, lon, lat, n, bbl, feature_no,
    distance_ft.

    The least distance wins; ties go to the smaller feature_no. A candidate
    matches however far its shape is, since the search is box against box.
    Groups without a candidate do not appear.

    Lots and points go to the task of their grid cell and are sorted there, lots first. The
    task then streams through them (see ``nearest_lots``), so no row is made for a pair of
    point and lot, and the sort, which can spill, holds each group of points once.
    """
    keep = list(keep)
    pts, cells = _by_cell(counted_points(points, keep, lon, lat), lots_xy, reach, cell, [*keep, lon, lat], groups_per_task)
    place, columns = ["cx", "cy", "salt"], [*keep, lon, lat, "n"]
    lots = cells.select(*place, F.struct("bbl", "feature_no", "xmin", "ymin", "xmax", "ymax", "polys").alias("lot"))
    rows = (pts.select(*place, *columns, "x", "y").unionByName(lots, allowMissingColumns=True)
            .repartition(_task_count(lots_xy), *place).sortWithinPartitions(*place, F.col("lot").isNull()))
    found = T.StructType([*pts.select(*columns).schema, T.StructField("bbl", T.LongType()),
                          T.StructField("feature_no", T.LongType()), T.StructField("distance_ft", T.DoubleType())])
    return rows.mapInArrow(lambda batches: nearest_lots(batches, reach, place, columns), found)


def _expand(df: DataFrame) -> DataFrame:
    """Back to one row per original row: each group repeated n times."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n")))).drop("_copy", "n")


def match_nearest(points: DataFrame, lots_xy: DataFrame, keep: Sequence[str],
                  reach: float = DEFAULT_REACH_FT, cell: float = DEFAULT_CELL_FT,
                  lon: str = "lon", lat: str = "lat",
                  groups_per_task: int = DEFAULT_GROUPS_PER_TASK) -> DataFrame:
    """Each point row (its ``keep`` columns and coordinates) with its nearest lot;
    repeated rows stay repeated, unmatched rows drop out."""
    return _expand(match_counted(points, lots_xy, keep, reach, cell, lon, lat, groups_per_task))


def candidate_lots(points: DataFrame, lots_xy: DataFrame, keep: Sequence[str],
                   reach: float = DEFAULT_REACH_FT, cell: float = DEFAULT_CELL_FT,
                   lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Each point row paired with every candidate lot (bbl, feature_no)."""
    keep = list(keep)
    pre = counted_points(points, keep, lon, lat)
    pairs = candidate_pairs(pre, lots_xy, reach, cell).select(*keep, lon, lat, "n", "bbl",
                                                             "feature_no")
    return _expand(pairs)


def unmatched_points(points: DataFrame, lots_xy: DataFrame, keep: Sequence[str],
                     reach: float = DEFAULT_REACH_FT, cell: float = DEFAULT_CELL_FT,
                     lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Point rows with no candidate lot at all, repeats kept."""
    keep = list(keep)
    pre = counted_points(points, keep, lon, lat)
    return _expand(candidate_pairs(pre, lots_xy, reach, cell, how="left_anti").select(*keep, lon, lat, "n"))
