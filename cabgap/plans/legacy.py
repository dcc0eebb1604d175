"""Round trip of the lot and hour aggregates through the legacy CSV layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.operators import metrics
from cabgap.plans.common import write_and_read
from cabgap.plans.lot_hours import lot_hours, wav_lot_metrics
from cabgap.session import output_path
from cabgap.sources.legacy import read_layout, write_layout


def export_legacy(spark: SparkSession, data_dir: str, root: str) -> dict[str, str]:
    """Write lot supply, total lot metrics, WAV lot metrics and the citywide hourly
    series (one file per fleet and measure) in their legacy layouts under ``root``."""
    # Seven files come from these rows, so they are written once and read back.
    lh = write_and_read(spark, lot_hours(spark, data_dir), "legacy_lot_hours", path=f"{root}/lot_hours")
    paths = {"lot_supply": f"{root}/lot_supply", "lot_metrics": f"{root}/lot_metrics",
             "wav_lot_metrics": f"{root}/wav_lot_metrics"}
    write_layout(metrics.lot_supply(lh), paths["lot_supply"], "lot_supply")
    totals = metrics.lot_metrics(lh).where(F.col("segment") == "total")
    write_layout(totals, paths["lot_metrics"], "lot_metrics")
    write_layout(wav_lot_metrics(spark, data_dir), paths["wav_lot_metrics"], "wav_lot_metrics")
    hours = metrics.city_hours(lh)
    ts = F.col("hour_ts")
    for fleet in ("tpep", "lpep"):
        for measure in ("demand", "free_minutes"):
            key = f"city_{fleet}_{measure}"
            paths[key] = f"{root}/{key}"
            series = hours.where(F.col("fleet") == fleet).select(
                F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
                F.hour(ts).alias("hour"), F.col(measure).alias("value"))
            write_layout(series, paths[key], "city_hour")
    return paths


def read_legacy(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Each legacy file read back with its layout's declared types."""
    return {key: read_layout(spark, path, "city_hour" if key.startswith("city_") else key)
            for key, path in paths.items()}


def legacy_metrics_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy files, read the layouts back with declared types, and return
    the total lot metrics as read back."""
    tables = read_legacy(spark, export_legacy(spark, data_dir, output_path(spark, "legacy")))
    return tables["lot_metrics"].select("bbl", "free_minutes", "demand")
