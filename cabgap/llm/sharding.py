"""Documents in a reproducible random order, dealt into shards.

Rows get global numbers in the order of their key. A keyed Feistel permutation turns the
number into a place in the shuffled order, and the place alone gives shard and slot, so
any row's position can be computed without a stored order. The numbers 0 to N - 1 are
laid out on a grid of a x b cells, with each round moving one coordinate by a hash of the
other. The few cells beyond N are walked on through the permutation until they fall
inside. All of it is built from column functions.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.llm.common import numbered, read_table, stored

#: Sides tried for the grid; the more, the fewer cells lie beyond the count of rows.
SIDES = 1000
#: Pairs of rounds, one for each coordinate.
ROUNDS = 3


def _grid(count: int) -> tuple[int, int]:
    """Sides of a nearly square grid with at least ``count`` cells and few more."""
    least = max(1, isqrt(count))
    side = min(range(least, least + SIDES), key=lambda a: -count % a)
    return side, max(1, -(-count // side))


def permuted(number: Column, count: int, key: int) -> Column:
    """The place of ``number`` in the permutation of 0 to ``count`` - 1 that ``key`` picks."""
    rows, columns = _grid(count)

    def once(cell: Column) -> Column:
        row, column = F.floor(cell / F.lit(columns)), cell % columns
        for turn in range(ROUNDS):
            row = F.pmod(row + F.pmod(F.xxhash64(column, F.lit(key), F.lit(2 * turn)), F.lit(rows)), F.lit(rows))
            column = F.pmod(column + F.pmod(F.xxhash64(row, F.lit(key), F.lit(2 * turn + 1)), F.lit(columns)),
                            F.lit(columns))
        return row * columns + column

    first, beyond = once(number), rows * columns - count
    if not beyond:
        return first
    # A walk visits each cell beyond the count once at most, which bounds its steps.
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(beyond)), first,
                         lambda cell, _: F.when(cell < count, cell).otherwise(once(cell)))
    return F.when(first < count, first).otherwise(walked)


def dealt(rows: DataFrame, order: list[str], shards: int = 24, key: int = 2024) -> DataFrame:
    """``rows`` with ``shard`` (int, from 0) and ``slot`` (its place there, from 0 without gaps).

    Row counts of shards differ by one at most. The same rows, ``order`` and ``key`` give
    the same result, whatever files or tasks the rows come from; rows that are equal in
    ``order`` may swap places. Nulls come first in ``order``. Columns of the input named
    shard or slot are replaced. An empty table stays empty. Whole rows are sorted, so
    give keys rather than texts where keys will do.
    """
    kept = stored(rows.drop("shard", "slot"), "rows")
    count = kept.count()
    place = permuted(F.col("number"), count, key)
    return (numbered(kept, [f"row.{name}" for name in order]).select("row.*", place.alias("place"))
            .withColumns({"shard": (F.col("place") % shards).cast("int"),
                          "slot": F.floor(F.col("place") / shards)}).drop("place"))


def write_shards(docs: DataFrame, folder: str, shards: int = 24, key: int = 2024) -> None:
    """Writes whole documents to ``folder``/shard=<n>, each shard's files in slot order.

    Several tasks share a shard, so its size is not bound to one executor's disk.
    """
    (dealt(docs, ["doc_id"], shards, key).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    keys = docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return dealt(keys, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
