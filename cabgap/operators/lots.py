"""The lot dimension and lot-level classification: enrichment, buckets, tertiles, rankings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSION_COLUMNS = ["bbl", "feature_no", "borough", "land_use", "land_use_desc", "lot_area",
                     "bldg_area", "geometry"]


def stack_boroughs(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Tag per-borough attribute tables with their borough code and stack them,
    keeping repeated rows. A single, already stacked table passes through."""
    tagged = [df.withColumn("borough", F.lit(code)) if "borough" not in df.columns else df
              for code, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def one_attribute_row(attributes: DataFrame) -> DataFrame:
    """One attribute row per bbl: identical copies collapse, and among revised copies
    the least by (land_use, lot_area, bldg_area, borough), nulls last, wins."""
    def key(c: str) -> list[Column]:
        return [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]

    order = F.struct(*key("land_use"), *key("lot_area"), *key("bldg_area"), *key("borough"))
    best = attributes.groupBy("bbl").agg(F.min(order).alias("a"))
    return best.select("bbl", "a.land_use", "a.lot_area", "a.bldg_area", "a.borough")


def lot_dimension(shapes: DataFrame, attributes: DataFrame, codes: DataFrame) -> DataFrame:
    """Each lot shape with borough, land use, areas and land-use label.

    Left joins keep shapes without attributes; attribute rows without a shape
    drop out. The code list is a fixed list of eleven land-use codes, so it is
    broadcast.
    """
    attrs = one_attribute_row(attributes)
    labels = F.broadcast(codes.select("land_use", "land_use_desc").dropDuplicates(["land_use"]))
    return (shapes.join(attrs, "bbl", "left")
            .join(labels, "land_use", "left")
            .select(*DIMENSION_COLUMNS))


def enrich(metrics: DataFrame, dimension: DataFrame,
           columns: Sequence[str] = ("borough", "land_use", "land_use_desc", "lot_area",
                                     "bldg_area")) -> DataFrame:
    """Metric rows with lot columns attached; lots unknown to the dimension drop out."""
    return metrics.join(dimension.select("bbl", *columns), "bbl", "inner")


def ratio_bucket(r: Column, cuts: tuple[float, float] = (1.0, 2.0)) -> Column:
    """1 served (<= 1), 2 strained (<= 2), 3 unmet (above, or no free minutes)."""
    return (F.when(r <= cuts[0], 1).when(r <= cuts[1], 2).otherwise(3)).cast("int")


def ratio_band(r: Column, cuts: tuple[float, float, float] = (0.5, 1.0, 3.0)) -> Column:
    """Four right-closed bands; band 4 (above the last cut, or undefined) is the outlier list."""
    return (F.when(r <= cuts[0], 1).when(r <= cuts[1], 2).when(r <= cuts[2], 3)
            .otherwise(4)).cast("int")


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    An equi-join on a constant key with the single row broadcast: the row
    count is one by construction, so the broadcast has a fixed size.
    """
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def tertile_label(value: Column, is_active: Column, p33: Column, p66: Column) -> Column:
    """Top33_P / Middle33_P / Bottom33_P; value and cuts compared at 9 decimals."""
    v, lo, hi = F.round(value, 9), F.round(p33, 9), F.round(p66, 9)
    return (F.when(is_active & (v >= hi), "Top33_P")
            .when(is_active & (v >= lo), "Middle33_P")
            .otherwise("Bottom33_P"))


def tertiles(df: DataFrame, value: str, cut_rows: DataFrame | None = None,
             label: str = "spatial_bkt") -> DataFrame:
    """Label rows by the 33rd and 66th exact percentiles of ``value``.

    Cuts come from ``cut_rows`` (default: the active rows of ``df``); only
    active rows (demand > 0 and free_minutes > 0) can be Top or Middle.
    """
    active = (F.col("demand") > 0) & (F.col("free_minutes") > 0)
    base = cut_rows if cut_rows is not None else df.where(active)
    cuts = base.agg(F.percentile(F.col(value), F.array(F.lit(0.33), F.lit(0.66))).alias("_p"))
    cuts = cuts.select(F.col("_p")[0].alias("_p33"), F.col("_p")[1].alias("_p66"))
    out = with_one_row(df, cuts)
    return out.withColumn(label, tertile_label(F.col(value), active, F.col("_p33"), F.col("_p66"))) \
        .drop("_p33", "_p66")


def top_per_group(df: DataFrame, groups: Sequence[str], measure: str, k: int) -> DataFrame:
    """The k rows with the greatest measure per group, ties by bbl; adds ``rank``.

    The rank filter over the window becomes a WindowGroupLimit, so each task
    keeps at most k rows per group before the final window.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc(), F.col("bbl").asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
