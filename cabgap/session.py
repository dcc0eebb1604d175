"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables or checkpoints put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. An explicit ``cabgap.output.dir``
setting takes precedence for job outputs.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "cabgap", checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with AQE on, the UI off and a zone-less UTC clock."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Small local inputs still carry CPU-heavy geometry work: let AQE keep
        # one partition per core instead of merging them by bytes.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Falls back to the parent of the context's checkpoint folder, which Spark
    places in a per-application subfolder of the configured one. A local-mode
    session with neither gets a fresh scratch folder of its own; a cluster
    session must name its shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")


def output_path(spark: SparkSession, name: str) -> str:
    """Where a job writes its table ``name`` when no path is given."""
    root = spark.conf.get("cabgap.output.dir", None) or f"{shared_dir(spark)}/cabgap-tables"
    return f"{root.rstrip('/')}/{name}"


def checkpoint_path(spark: SparkSession, name: str) -> str:
    """Where a streaming job keeps its checkpoint ``name``."""
    return f"{shared_dir(spark)}/cabgap-streams/{name}"
