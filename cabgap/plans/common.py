"""Shared plumbing for the jobs: reading inputs, writing outputs, reading them back.

Job outputs are written with ``mode('overwrite')`` so a rerun after a stop
replaces a partial attempt with one complete copy. The returned DataFrame
reads the written table back with a declared schema, so later stages start
from the table instead of recomputing its lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.functions.timeparse import month_label
from cabgap.session import output_path
from cabgap.sources.tables import read_table


def inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing earlier output, whatever the session's own
    overwrite mode is. Rows of a partition are brought together first, for few files."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_read(spark: SparkSession, df: DataFrame, name: str,
                   partition_by: Sequence[str] = (), path: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` (partitioned as asked) and read it back
    with the same columns and types, in the same order."""
    target = path or output_path(spark, name)
    columns = list(df.columns)
    write_table(df, target, partition_by)
    back = spark.read.schema(df.schema).parquet(target)
    return back.select(*columns)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV part files, replacing earlier output."""
    df.write.mode("overwrite").option("header", "true").csv(path)


def month_of(ts: str) -> F.Column:
    """Partition label yyyy-MM of a timestamp column."""
    return month_label(F.col(ts))
