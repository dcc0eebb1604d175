"""Token counts per document of flat token files that have no index.

Files are searched in blocks, all at once. A task finds the end-of-document ids of its
block with one vectorised comparison. A document that runs over block edges is put
together afterwards: a prefix scan over the blocks of a file tells each one how many
documents ended before it, and where the last of them did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabgap.llm.common import stored, task_count
from cabgap.llm.token_files import IDS, open_folder
from cabgap.llm.tokenizer import END_OF_TEXT_ID

FOUND = "file string, block bigint, n_ids bigint, ends array<bigint>"


def count_tokens(spark: SparkSession, folder: str, separator: int = END_OF_TEXT_ID,
                 block_bytes: int = 16 << 20) -> DataFrame:
    """file, doc_no (from 0), start (ids before it in the file), n_tokens without the
    separator, and closed (false for ids after the last separator).

    Two separators in a row enclose a document of 0 tokens. Empty files give no rows.
    Every file in ``folder`` that ends in .bin is read.
    """
    block_bytes -= block_bytes % IDS.itemsize
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder)
             .where("length > 0").select(F.element_at(F.split("path", "/"), -1).alias("file"), "length"))
    blocks = files.select("file", "length", F.explode(F.sequence(
        F.lit(0), F.col("length") - 1, F.lit(block_bytes))).alias("at"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for file, length, at in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{path}/{file}") as data:
                    ids = np.frombuffer(data.read_at(min(block_bytes, length - at), at), IDS)
                ends = np.flatnonzero(ids == separator) + at // IDS.itemsize
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([at // block_bytes]), pa.array([len(ids)]),
                     pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "n_ids", "ends"])

    # The listing is small, so it must be dealt out by number, not by size.
    found = stored(blocks.repartition(task_count(spark, blocks.count())).mapInArrow(search, FOUND), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("file", "block", F.size("ends").alias("n"),
                           F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("done"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"))
    starts = F.concat(F.array(F.col("previous") + 1), F.transform("ends", lambda e: e + 1))
    closed = (found.join(carried, ["file", "block"]).withColumn("starts", starts)
              .select("file", "done", "starts", F.posexplode("ends").alias("i", "end"))
              .select("file", (F.col("done") + F.col("i")).alias("doc_no"),
                      F.get("starts", F.col("i")).alias("start"), "end"))
    open_end = (found.groupBy("file").agg(
        F.sum(F.size("ends")).alias("doc_no"), F.sum("n_ids").alias("end"),
        (F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))), F.lit(-1)) + 1).alias("start"))
        .where("end > start"))
    return (closed.withColumn("closed", F.lit(True))
            .unionByName(open_end.withColumn("closed", F.lit(False)))
            .select("file", "doc_no", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "closed"))
