"""Planar geometry as column expressions.

Points and lot vertices are projected from degrees to EPSG:2263 (NAD83 / New
York Long Island, US survey feet), a Lambert conformal conic on GRS80, with
the formulas of Snyder, "Map Projections: A Working Manual" (USGS
Professional Paper 1395), chapter 15. Degrees are taken as NAD83 unchanged.
The constants are derived once on the driver; the per-row work is plain
arithmetic inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# EPSG:2263 parameters: GRS80 ellipsoid, standard parallels 40°40' N and
# 41°02' N, origin 40°10' N 74° W, false easting 300,000 m, false northing 0.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
PARALLEL_1 = 40 + 40 / 60
PARALLEL_2 = 41 + 2 / 60
ORIGIN_LAT = 40 + 10 / 60
ORIGIN_LON = -74.0
FALSE_EASTING_M = 300000.0
US_FOOT_PER_M = 3937 / 1200


def _lcc_constants() -> tuple[float, float, float, float]:
    f = 1 / GRS80_INV_F
    e = math.sqrt(f * (2 - f))

    def m(phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi: float) -> float:
        s = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (PARALLEL_1, PARALLEL_2, ORIGIN_LAT))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    a_f = GRS80_A * big_f * US_FOOT_PER_M
    rho0 = a_f * t(p0) ** n
    return e, n, a_f, rho0


ECC, CONE, AF_FEET, RHO0_FEET = _lcc_constants()
FALSE_EASTING_FT = FALSE_EASTING_M * US_FOOT_PER_M


def project_xy(lon: Column, lat: Column) -> tuple[Column, Column]:
    """(x, y) in EPSG:2263 feet for degree columns."""
    phi = F.radians(lat)
    es = F.lit(ECC) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), F.lit(ECC / 2))
    rho = F.lit(AF_FEET) * F.pow(t, F.lit(CONE))
    theta = F.lit(CONE) * F.radians(lon - F.lit(ORIGIN_LON))
    x = F.lit(FALSE_EASTING_FT) + rho * F.sin(theta)
    y = F.lit(RHO0_FEET) - rho * F.cos(theta)
    return x, y


def project_xy_py(lon: float, lat: float) -> tuple[float, float]:
    """The same projection for one point, for checks and small lookups."""
    phi = math.radians(lat)
    es = ECC * math.sin(phi)
    t = math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (ECC / 2)
    rho = AF_FEET * t ** CONE
    theta = CONE * math.radians(lon - ORIGIN_LON)
    return FALSE_EASTING_FT + rho * math.sin(theta), RHO0_FEET - rho * math.cos(theta)


def wkt_number(c: Column) -> Column:
    """A double as the shortest decimal that reads back the same, with a point."""
    text = c.cast("string")
    plain = F.regexp_replace(text.cast("decimal(38,30)").cast("string"), "0+$", "")
    return (F.when(text.rlike(r"^-?\d+$"), F.concat(text, F.lit(".0")))
            .when(text.contains("E-"), plain).otherwise(text))


def multipolygon_wkt(geometry: Column) -> Column:
    """array<polygon<ring<[lon, lat]>>> as MULTIPOLYGON WKT, stored order kept."""
    def vertex(v):
        return F.concat_ws(" ", wkt_number(F.get(v, 0)), wkt_number(F.get(v, 1)))

    def ring(r):
        return F.concat(F.lit("("), F.array_join(F.transform(r, vertex), ", "), F.lit(")"))

    def polygon(p):
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring), ", "), F.lit(")"))

    body = F.array_join(F.transform(geometry, polygon), ", ")
    return F.when(F.coalesce(F.size(geometry), F.lit(0)) <= 0, F.lit("MULTIPOLYGON EMPTY")) \
        .otherwise(F.concat(F.lit("MULTIPOLYGON ("), body, F.lit(")")))
