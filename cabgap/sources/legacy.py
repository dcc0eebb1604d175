"""Headerless comma-separated layouts of lot and hour aggregates used by older tools.

Each layout names its fields in order with their types. Reading splits each
line and keeps only lines with exactly the layout's number of fields;
fields that do not parse become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "lot_supply": [("bbl", "bigint"), ("tpep_free", "bigint"), ("lpep_free", "bigint"),
                   ("total_free", "bigint")],
    "lot_metrics": [("bbl", "bigint"), ("free_minutes", "bigint"), ("demand", "bigint")],
    "wav_lot_metrics": [("bbl", "bigint"), ("demand", "bigint"), ("free_minutes", "bigint"),
                        ("unmet_ratio", "double")],
    "city_hour": [("year", "int"), ("month", "int"), ("day", "int"), ("hour", "int"),
                  ("value", "bigint")],
}


def write_layout(df: DataFrame, path: str, layout: str) -> None:
    """Write ``df`` in a legacy layout: the layout's columns, no header, replacing
    earlier output."""
    cols = [F.col(name).cast("string").alias(name) for name, _ in LAYOUTS[layout]]
    df.select(*cols).write.mode("overwrite").option("header", "false").csv(path)


def read_layout(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a legacy layout with declared types; lines of another field count drop out."""
    fields = LAYOUTS[layout]
    parts = F.split(F.col("value"), ",", -1)
    lines = spark.read.text(path).where(F.size(parts) == len(fields))
    return lines.select(*[F.get(parts, i).try_cast(t).alias(name)
                          for i, (name, t) in enumerate(fields)])
