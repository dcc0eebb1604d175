"""Near-duplicate documents by SimHash, linked through meet-in-the-middle balls.

Two fingerprints that differ in at most r bits have a common neighbour within r/2 bits
of each. So every distinct fingerprint emits all its variants within r/2 bits, and the
variants are shuffled: fingerprints that meet at one variant are at most r bits apart.
Each of them is linked to the smallest one there, which joins the same documents as
linking all pairs would. A variant can only ever gather the fingerprints in its ball
(65 for r = 2), and copies of a text count once, however many there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabgap.llm.common import read_table, stored
from cabgap.llm.components import components

SEED = 42
#: Shingles whose bits are counted at once, which bounds memory for very long texts.
BLOCK = 1 << 16


def text_fingerprint(text: str | None, width: int) -> int:
    """Each bit is set if over half of the hashes of the text's shingles have it.

    A text with fewer words than ``width`` is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    first, last = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(first), BLOCK):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in
                           zip(first[at:at + BLOCK], last[at:at + BLOCK])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(first), bitorder="little").view("<i8")[0])


def fingerprint(text: str = "text", width: int = 3) -> Column:
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py(), width) for t in texts), pa.int64())

    return of(text)


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """node, root for every value of the column ``fp`` that is within ``max_bits`` of
    another; root is the smallest value reachable over such links."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: both fingerprints vary half of it")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in flips])
    met = (prints.select("fp").distinct()
           .select("fp", F.explode(masks).alias("mask"))
           .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
           .withColumn("hub", F.min("fp").over(Window.partitionBy("variant"))))
    links = met.where("fp != hub").where(F.bit_count(F.col("fp").bitwiseXOR(F.col("hub"))) <= max_bits)
    return components(links.select("fp", "hub"))


def with_groups(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Adds ``group`` to rows with a fingerprint ``fp``: equal for all documents that
    are linked, directly or over others."""
    linked = linked_fingerprints(prints, max_bits)
    return (prints.join(linked, prints["fp"] == linked["node"], "left")
            .select(*[prints[c] for c in prints.columns], F.coalesce("root", "fp").alias("group")))


def near_duplicate_groups(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fp and component_id (the smallest doc_id of the group) per document.

    ``docs`` has doc_id and text; other columns are not used. Texts without words have
    fingerprint 0 and are linked like any others. Repeated rows stay separate rows. A
    group of null doc_ids only has a null component_id.
    """
    prints = stored(docs.select("doc_id", fingerprint(width=width).alias("fp")), "fingerprints")
    grouped = with_groups(prints, max_bits)
    least = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "group").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near duplicates: the row with the smallest doc_id of each group
    stays (any one row if several share it, one with a null doc_id only if all do)."""
    columns = docs.columns
    marked = stored(docs.select(F.struct(*columns).alias("doc"), fingerprint(width=width).alias("fp"),
                                F.monotonically_increasing_id().alias("row")), "fingerprints")
    first = (with_groups(marked.select("fp", "row", F.col("doc.doc_id").alias("doc_id")), max_bits)
             .groupBy("group").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")))
    return marked.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
