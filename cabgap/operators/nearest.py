"""The nearest lot of each point, computed cell by cell while the rows stream through a task.

A task reads lots and points sorted by grid cell, the lots of a cell before its points. It
holds one batch of rows and the lots of one cell, however many points the cell has, so its
memory doesn't grow with the pairs of points and lots that it compares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Edges that points are compared with at once.
AT_ONCE = 1_000_000


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1... and so on, ``counts`` numbers for each start."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _at_most(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a <= b, where NaN is above all numbers, as in Spark."""
    return (a <= b) | np.isnan(b)


def _numbers(column: pa.Array) -> np.ndarray:
    """Long values, nulls before all others."""
    return pc.fill_null(column, np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)


class Lots:
    """Lots with their boxes, and the edges of all their rings one after the other."""

    def __init__(self, lots: pa.StructArray):
        columns = dict(zip((field.name for field in lots.type), lots.flatten()))
        self.bbl, self.feature_no = columns["bbl"], columns["feature_no"]
        self.order = [_numbers(self.bbl), _numbers(self.feature_no)]
        self.box = [columns[c].to_numpy(zero_copy_only=False) for c in ("xmin", "xmax", "ymin", "ymax")]
        polygons = columns["polys"].flatten()
        in_lot = np.repeat(np.arange(len(lots)), pc.list_value_length(columns["polys"]).to_numpy(zero_copy_only=False))
        in_polygon = np.repeat(np.arange(len(polygons)), pc.list_value_length(polygons).to_numpy(zero_copy_only=False))
        *self.edges, self.ring = [c.to_numpy(zero_copy_only=False) for c in polygons.flatten().flatten()]
        self.count = np.bincount(in_lot[in_polygon], minlength=len(lots))
        self.first = np.cumsum(self.count) - self.count
        before = lambda values: np.concatenate(([-1], values[:-1]))
        self.new_polygon = in_polygon != before(in_polygon)
        self.new_ring = self.new_polygon | (self.ring != before(self.ring))

    def distances(self, x: np.ndarray, y: np.ndarray, lot: np.ndarray) -> np.ndarray:
        """From each point to the lot beside it, 0 inside: in an outer ring and none of its holes."""
        edge = _ranges(self.first[lot], self.count[lot])
        x, y = np.repeat(x, self.count[lot]), np.repeat(y, self.count[lot])
        x1, y1, x2, y2 = (values[edge] for values in self.edges)
        dx, dy = x2 - x1, y2 - y1
        side = (x - x1) * dy - dx * (y - y1)
        crosses = ((y1 > y) != (y2 > y)) & (side * np.sign(dy) < 0)
        length2 = dx * dx + dy * dy
        along = np.divide((x - x1) * dx + (y - y1) * dy, length2, out=np.zeros_like(dx), where=length2 > 0)
        along = np.clip(along, 0.0, 1.0)
        ex, ey = x1 + along * dx - x, y1 + along * dy - y

        starts = np.cumsum(self.count[lot]) - self.count[lot]
        rings = np.flatnonzero(self.new_ring[edge])
        within = np.add.reduceat(crosses.astype(np.int64), rings) % 2 == 1
        outer = self.ring[edge[rings]] == 0
        polygons = np.flatnonzero(self.new_polygon[edge[rings]])
        # Holes may overlap, so each is tested on its own.
        inside = (np.logical_or.reduceat(within & outer, polygons)
                  & ~np.logical_or.reduceat(within & ~outer, polygons))
        inside = np.logical_or.reduceat(inside, np.searchsorted(rings[polygons], starts))
        return np.where(inside, 0.0, np.sqrt(np.fmin.reduceat(ex * ex + ey * ey, starts)))

    def nearest(self, x: np.ndarray, y: np.ndarray, low: np.ndarray, high: np.ndarray,
                reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Points with a candidate among the lots from ``low`` to ``high``, the best one and its distance."""
        point, lot = np.repeat(np.arange(len(x)), high - low), _ranges(low, high - low)
        xmin, xmax, ymin, ymax = (side[lot] for side in self.box)
        meets = (_at_most(xmin, x[point] + reach) & _at_most(x[point] - reach, xmax)
                 & _at_most(ymin, y[point] + reach) & _at_most(y[point] - reach, ymax) & (self.count[lot] > 0))
        point, lot = point[meets], lot[meets]
        if not len(point):
            return point, lot, np.zeros(0)
        distance = self.distances(x[point], y[point], lot)
        bbl, feature_no = self.order
        best = np.lexsort((bbl[lot], feature_no[lot], distance, point))
        best = best[np.unique(point[best], return_index=True)[1]]
        return point[best], lot[best], distance[best]


def nearest_lots(batches: Iterator[pa.RecordBatch], reach: float, cell: Sequence[str],
                 columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """``columns`` of each point that has a candidate, and bbl, feature_no and distance_ft of its nearest lot.

    Rows are sorted by the columns ``cell``. Those of lots have ``lot``; they stand before the points of their cell.
    """
    held = None  # The lots of the cell that the last batch ended in.
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]).combine_chunks() if held is not None else rows
        keys = [rows[c].to_numpy() for c in cell]
        number = np.cumsum(np.any([np.diff(k, prepend=k[:1]) != 0 for k in keys], axis=0)) if len(rows) else np.zeros(0)
        is_lot = rows["lot"].is_valid().to_numpy()
        held = rows.filter(pa.array(is_lot & (number == number[-1:])))
        if is_lot.all() or not is_lot.any():
            continue
        lots, points = Lots(rows["lot"].combine_chunks().filter(pa.array(is_lot))), rows.filter(pa.array(~is_lot))
        x, y = points["x"].to_numpy(), points["y"].to_numpy()
        low, high = (np.searchsorted(number[is_lot], number[~is_lot], side) for side in ("left", "right"))
        edges = np.concatenate(([0], np.cumsum(lots.count + 1)))
        work = np.cumsum(edges[high] - edges[low])
        for part in np.split(np.arange(len(x)), np.flatnonzero(np.diff(work // AT_ONCE)) + 1):
            point, lot, distance = lots.nearest(x[part], y[part], low[part], high[part], reach)
            if len(point):
                found = points.select(columns).take(pa.array(part[point]))
                for name, values in (("bbl", lots.bbl.take(pa.array(lot))), ("feature_no", lots.feature_no.take(pa.array(lot))),
                                     ("distance_ft", pa.array(distance))):
                    found = found.append_column(name, values)
                yield from found.combine_chunks().to_batches()
