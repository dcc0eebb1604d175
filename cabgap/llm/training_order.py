"""Token sequences written in their training order, as fixed-stride shards.

Documents are tokenised into one stream per task and cut into sequences of equal length.
A keyed Feistel permutation gives every sequence its slot in the global order: the key
alone fixes the order, so there is no random column to store and nothing to sort by it.
Numbers beyond the count of sequences are walked on through the permutation until they
fall inside. Each task then gets whole ranges of slots and writes them one after another.
Slot s begins at byte (s mod per_shard) * stride of shard s / per_shard, so training
reads forward and resumes at any slot without an index.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabgap.llm.common import read_table, stored, task_count, work_folder
from cabgap.llm.token_files import IDS, new_file, open_folder
from cabgap.llm.tokenizer import END_OF_TEXT_ID, default_folder, encoder

SEQUENCES = "part int, number bigint, doc_ids array<bigint>, tokens binary"
WRITTEN = "slot bigint, shard int, byte_offset bigint, doc_ids array<bigint>, ids_crc32 bigint"


def _mix(half: np.ndarray, key: int, turn: int, mask: np.uint64) -> np.ndarray:
    """Keyed round function: multiply and shift, as hash finalisers do."""
    x = half + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % (1 << 64))
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(multiplier)
    return (x ^ (x >> np.uint64(31))) & mask


def permute(numbers: np.ndarray, count: int, key: int, turns: int = 6) -> np.ndarray:
    """A permutation of 0 to ``count`` - 1 that ``key`` picks, at these numbers."""
    bits = max(1, (max(1, count - 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    out = np.array(numbers, np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> shift, out[walking] & mask
        for turn in range(turns):
            left, right = right, left ^ _mix(right, key, turn, mask)
        out[walking] = left << shift | right
        walking = out >= count
    return out.astype(np.int64)


def cut_sequences(docs: DataFrame, length: int, tokenizer_dir: str, count_only: bool = False) -> DataFrame:
    """Sequences of ``length`` ids per input task, with the documents in them, or only
    their number (as ``number``). The last of a task is filled up with end-of-text ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part = encoder(tokenizer_dir), TaskContext.get().partitionId()
        number, rest, owners, rows, ids_seen = 0, np.zeros(0, IDS), [], [], 0
        end = np.array([END_OF_TEXT_ID], IDS)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["part", "number", "doc_ids", "tokens"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = code.encode_array(text.as_py() or "")
                if count_only:
                    ids_seen += len(ids) + 1
                    continue
                rest = np.concatenate((rest, ids.astype(IDS), end))
                owners.append(doc)
                whole = len(rest) // length
                for k in range(whole):
                    rows.append((part, number, owners if k == 0 else [doc], rest[k * length:(k + 1) * length].tobytes()))
                    number += 1
                if whole:
                    rest = rest[whole * length:]
                    owners = [doc] if len(rest) else []
                if len(rows) >= 1024:
                    yield batch_of(rows)
                    rows = []
        if count_only:
            yield batch_of([(part, -(-ids_seen // length), None, None)])
            return
        if len(rest):
            filled = np.full(length, END_OF_TEXT_ID, IDS)
            filled[:len(rest)] = rest
            rows.append((part, number, owners, filled.tobytes()))
        yield batch_of(rows)

    return docs.select("doc_id", "text").mapInArrow(cut, SEQUENCES)


def write_in_training_order(docs: DataFrame, folder: str, key: int = 2024, length: int = 2048,
                            per_shard: int = 8192, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes ``docs`` (doc_id, text) as shards to ``folder``; returns a row per sequence:
    slot, shard, byte_offset, doc_ids in it, and a checksum of its bytes.

    Texts are encoded twice, to count the sequences first: that costs processor time, but
    no second copy of the ids on disk. A null or empty text is its end-of-text id alone.
    An empty table gives no shards and no rows. Repeated rows and null doc_ids are
    documents like any others; other columns are not read. ``docs`` must be a stored table,
    so that both readings, and those after a lost task, meet the same rows in the same order.
    """
    tokenizer = tokenizer_dir or default_folder()
    counts = stored(cut_sequences(docs, length, tokenizer, count_only=True).select("part", "number"), "counts")
    total = counts.agg(F.sum("number")).first()[0] or 0
    shards = -(-total // per_shard)
    tasks = task_count(docs.sparkSession, shards)
    # Each task writes a range of whole shards.
    task = F.floor(F.col("shard") / max(1, -(-shards // tasks))).cast("int")
    # One row per input task.
    first = counts.select("part", (F.sum("number").over(Window.orderBy("part")) - F.col("number")).alias("first"))

    @F.arrow_udf("bigint")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), total, key))

    ordered = (cut_sequences(docs, length, tokenizer).join(F.broadcast(first), "part")
               .withColumn("slot", slot(F.col("first") + F.col("number")))
               .withColumn("shard", (F.col("slot") / per_shard).cast("int"))
               .select("slot", "shard", "doc_ids", "tokens")
               .repartitionById(tasks, task).sortWithinPartitions("slot"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shard = None
        with ExitStack() as files:
            for batch in batches:
                for shard, tokens in zip(batch.column(1).to_pylist(), batch.column(3)):
                    if shard != open_shard:
                        files.close()
                        out = files.enter_context(new_file(folder, f"shard-{shard:06d}.bin"))
                        open_shard = shard
                    out.write(tokens.as_buffer())
                slots = batch.column(0).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(slots % per_shard * length * IDS.itemsize),
                     batch.column(2), pa.array([crc32(t.as_buffer()) for t in batch.column(3)], pa.int64())],
                    ["slot", "shard", "byte_offset", "doc_ids", "ids_crc32"])

    return stored(ordered.mapInArrow(write, WRITTEN), "order")


def read_slots(folder: str, start: int, count: int, length: int = 2048, per_shard: int = 8192) -> Iterator[np.ndarray]:
    """Sequences from slot ``start`` on, read forward: how training resumes."""
    store, path = open_folder(folder)
    stride, end = length * IDS.itemsize, start + count
    while start < end:
        shard, at = divmod(start, per_shard)
        with store.open_input_file(f"{path}/shard-{shard:06d}.bin") as data:
            data.seek(at * stride)
            for _ in range(min(end - start, per_shard - at)):
                block = data.read(stride)
                if len(block) < stride:
                    return
                yield np.frombuffer(block, IDS)
                start += 1


def documents_in_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as training shards; one row per sequence."""
    return write_in_training_order(read_table(spark, data_dir, "documents"), work_folder(spark, "shards"))
