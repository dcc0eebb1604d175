"""Packing documents into training windows by multiway differencing.

Documents are tokenised where they lie and their ids cut into pieces; a piece as long
as a window is a window. The rest is pooled per task and balanced with the
Karmarkar-Karp differencing method: every piece starts as a partial partition of its
own, and the two partitions with the largest imbalance are merged again and again, the
fullest part of one with the emptiest part of the other. The sums end up nearly equal,
so all windows are nearly full. If the largest exceeds the capacity, the pool is
balanced anew over one more window. Nothing is shuffled and a task holds one pool.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.llm.common import read_table
from cabgap.llm.tokenizer import default_folder, encoder

PIECES = ("doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def difference(lengths: list[int], parts: int) -> tuple[list[list[int]], int]:
    """Splits items into ``parts`` groups of nearly equal sums; returns the groups'
    item numbers and the largest sum."""
    heap = [(-length, i, [(length, [i])]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    number = len(lengths)
    while len(heap) > 1:
        # Groups are listed from the fullest on, without the empty ones. The fullest of b
        # go to empty places beside a, the others to the emptiest groups of a.
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        free = parts - len(a)
        for place, (total, items) in zip(range(len(a) - 1, -1, -1), b[free:]):
            a[place] = (a[place][0] + total, a[place][1] + items)
        groups = sorted(a + b[:free], key=lambda g: -g[0])
        least = groups[-1][0] if len(groups) == parts else 0
        heapq.heappush(heap, (least - groups[0][0], number, groups))
        number += 1
    groups = heap[0][2]
    return [items for _, items in groups], groups[0][0]


def balance(lengths: list[int], capacity: int) -> list[list[int]]:
    """As few nearly equal windows as differencing finds within ``capacity``."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        groups, largest = difference(lengths, windows)
        if largest <= capacity:
            return groups
        windows += 1


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 1, max_piece: int = 512,
                   pool_windows: int = 128, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: its document and place there, its ids (unsigned 32-bit,
    little-endian), and its sequence and offset in it.

    ``docs`` has doc_id and text; other columns are not used. ``end_id`` closes every
    document, so a null or empty text is one piece with that id alone. Rows with the
    same or a null doc_id are packed each on their own. An empty table gives no rows.
    """
    folder = tokenizer_dir or default_folder()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(folder)
        sequence = TaskContext.get().partitionId() << 33
        rows, pool, pooled = [], [], 0

        def settle() -> None:
            nonlocal sequence, pool, pooled
            for group in balance([p[2] for p in pool], capacity):
                offset = 0
                for piece in (pool[k] for k in group):
                    rows.append((*piece, sequence, offset))
                    offset += piece[2]
                sequence += 1
            pool, pooled = [], 0

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(code.encode(text.as_py() or "", control=True) + [end_id], "<u4")
                n, start = len(ids), 0
                while start < n:
                    length = capacity if n - start >= capacity else min(max_piece, n - start)
                    piece = (doc, start, length, ids[start:start + length].tobytes(), n)
                    if length == capacity:
                        rows.append((*piece, sequence, 0))
                        sequence += 1
                    else:
                        pool.append(piece)
                        pooled += length
                    start += length
                # Slightly under a whole number of windows leaves room for the imbalance.
                if pooled >= pool_windows * capacity * 0.99:
                    settle()
                if len(rows) >= 4096:
                    yield _batch(rows)
                    rows = []
        if pool:
            settle()
        yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if n == "tokens" else pa.int64()) for n, c in zip(names, columns)], names)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 ids, with a checksum per piece."""
    return (pack_documents(read_table(spark, data_dir, "documents"))
            .select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                    "doc_tokens", "sequence_id", "offset"))
