"""Reading inputs and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabgap.session import shared_dir


#: Keys with at least this share of all rows are frequent; there can't be more than its inverse.
FREQUENT = 1e-4
#: Pieces of work up to this number get a task each, also on a small cluster.
TASKS = 2000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared folder; nothing else uses it."""
    return f"{shared_dir(spark)}/cabgap-llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage: later stages, and retries after a lost executor, start
    from the files instead of repeating the work behind them.
    """
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession, pieces: int) -> int:
    """Tasks for ``pieces`` of work: one for each while they are few, then as many as suit the cluster."""
    return max(1, min(pieces, max(TASKS, 8 * spark.sparkContext.defaultParallelism)))


def numbered(table: DataFrame, order: list) -> DataFrame:
    """``row`` (a struct of the columns) and ``number``, from 0 without gaps in ``order``.

    Sorts by ranges over all tasks, then shifts each task's own numbers by the rows
    before it. ``order`` names columns of ``row``. ``table`` must be a stored one, as the
    sort reads it twice. Rows that are equal in ``order`` stand in the order of the files,
    so many of them split up, too.
    """
    placed = stored(table.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("read"))
                    .orderBy(*order, "read").select("row", F.monotonically_increasing_id().alias("place")), "ordered")
    task = F.shiftright("place", 33)
    # One row per task of the sort.
    counts = placed.groupBy(task.alias("task")).agg(F.count("*").alias("rows"))
    first = counts.select("task", (F.sum("rows").over(Window.orderBy("task")) - F.col("rows")).alias("first"))
    return (placed.withColumn("task", task).join(F.broadcast(first), "task")
            .select("row", (F.col("first") + F.col("place") - F.shiftleft("task", 33)).alias("number")))


def join_counted(rows: DataFrame, counted: DataFrame, key: str) -> DataFrame:
    """``rows`` joined by ``key`` with ``counted``, a stored table with one row per key and
    ``times``, how many of ``rows`` have it.

    Frequent keys would fill single tasks of a join by key. They are few, so they are sent
    to all tasks, and only the other rows are shuffled.
    """
    total = counted.agg(F.sum("times")).first()[0] or 0
    is_frequent = F.col("times") > FREQUENT * total
    frequent = F.broadcast(counted.where(is_frequent).drop("times"))
    return (rows.join(frequent, key)
            .unionByName(rows.join(frequent, key, "left_anti").join(counted.where(~is_frequent).drop("times"), key)))
