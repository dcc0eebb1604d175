"""Documents drawn so that they resemble a target text collection.

Every run of one to three words is a feature, hashed into a bucket. Buckets that are more
frequent in the target than in the documents raise a document's weight, others lower it.
Adding Gumbel noise to the weights and taking the highest scores draws documents without
replacement, in proportion to their weights.

The hash is the CRC-32 of the feature's bytes. CRC is linear over XOR: each byte adds a
value that depends only on the byte and its distance from the end. A table of these
values hashes all features of many texts at once, by one XOR reduction over their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.llm.common import numbered, read_table, stored

#: Longest span hashed by one look into the table; longer ones are folded in such blocks.
REACH = 1024
#: Words hashed at once, and bytes of short texts handled together, which bound memory.
WORDS = 1 << 16
TEXTS = 1 << 22
LONGEST_RUN = 3

#: Bytes of words with A to Z in lower case; all others are blanks.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256)], np.uint8)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a span's CRC-32, at distance * 256 + byte, followed by zeros for
    bytes out of reach; and the CRC-32 of n zero bytes, at n."""
    added = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        added = added >> 1 ^ (added & 1) * np.uint32(0xEDB88320)
    rows = [added]
    while len(rows) < REACH:
        rows.append(added[rows[-1] & 255] ^ rows[-1] >> 8)
    return (np.concatenate([*rows, np.zeros(256, np.uint32)]),
            np.array([crc32(bytes(n)) for n in range(REACH + 1)], np.uint32))


def _long_crc(span: np.ndarray) -> int:
    """CRC-32 of a span beyond the table's reach, block by block: the state so far enters
    through the first four bytes of the next block."""
    added, _ = _tables()
    half = REACH // 2
    state, start = 0xFFFFFFFF, 0
    for end in range(half + len(span) % half, len(span) + 1, half):
        block = span[start:end].copy()
        block[:4] ^= np.array([state], "<u4").view(np.uint8)
        state = int(np.bitwise_xor.reduce(added[np.arange(len(block) - 1, -1, -1) * 256 + block]))
        start = end
    return state ^ 0xFFFFFFFF


def span_crcs(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of the spans of ``flat``, each of which begins one byte after the last one's end."""
    added, zeros = _tables()
    lengths = ends - starts
    first, last = starts[0], ends[-1] + 1
    index = np.repeat(ends - 1 - first, lengths + 1)
    index -= np.arange(last - first)
    # The blank after a span has distance -1: like far bytes, it meets the zeros at the end.
    np.minimum(index, REACH, out=index)
    index *= 256
    index += flat[first:last]
    crcs = np.bitwise_xor.reduceat(added[index], starts - first) ^ zeros[np.minimum(lengths, REACH)]
    for k in np.flatnonzero(lengths > REACH):
        crcs[k] = _long_crc(flat[starts[k]:ends[k]])
    return crcs


def text_features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of all ``texts`` in portions: number of the text, and CRC-32."""
    data = np.frombuffer("".join(t + "\n" for t in texts).encode(), np.uint8)
    text_ends = np.cumsum([len(t.encode()) + 1 for t in texts])
    folded = FOLDED[data]
    word = folded != 32
    closes = np.flatnonzero(word[:-1] & ~word[1:]) + 1
    if not len(closes):
        return
    text = np.searchsorted(text_ends, closes, "right")
    word[closes] = True  # one blank stays after each word
    flat = folded[word]
    ends = np.flatnonzero(flat == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    for at in range(0, len(ends), WORDS):
        for run in range(1, LONGEST_RUN + 1):
            # Runs that begin ``run`` words apart do not overlap and share one reduction.
            for shift in range(run):
                first = np.arange(at + shift, min(at + WORDS, len(ends) - run + 1), run)
                if len(first):
                    last = first + run - 1
                    whole = text[first] == text[last]
                    yield text[first][whole], span_crcs(flat, starts[first], ends[last])[whole]


def _portions(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts up to a bounded size together, or one longer text alone."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > TEXTS:
            yield start, texts[start:k]
            start, size = k, 0
        size += len(text)
    if texts:
        yield start, texts[start:]


def feature_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """bucket and n: how many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in _portions(batch.column(0).to_pylist()):
                for _, crcs in text_features(texts):
                    n += np.bincount(crcs % buckets, minlength=buckets)
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n[found])], ["bucket", "n"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in ``target`` over that in ``docs``,
    with one more feature in each. The two tables of ``buckets`` numbers pass the driver."""
    def counts(table: DataFrame) -> list[float]:
        n = [0.0] * buckets
        for row in feature_counts(table, buckets).collect():
            n[row.bucket] = float(row.n)
        return n

    here, there = counts(docs), counts(target)
    all_here, all_there = sum(here) + buckets, sum(there) + buckets
    return np.array([floor(1000 * log((t + 1) * all_here / ((s + 1) * all_there))) for s, t in zip(here, there)],
                    np.int64)


def measures(gains: np.ndarray) -> Column:
    """n_words, n_features and weight (the sum of gains over all features) of ``text``."""
    kind = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("struct<n_words bigint, n_features bigint, weight bigint>")
    def measure(column: pa.Array) -> pa.Array:
        features, weights = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
        for start, texts in _portions(column.to_pylist()):
            here = slice(start, start + len(texts))
            for text, crcs in text_features(texts):
                features[here] += np.bincount(text, minlength=len(texts))
                weights[here] += np.bincount(text, gains[crcs % len(gains)], len(texts)).astype(np.int64)
        # A text of n words has n + (n - 1) + (n - 2) runs, or 1 or 3 of them if it is short.
        words = np.where(features > 3, features // 3 + 1, (features + 1) // 2)
        return pa.StructArray.from_arrays(list(map(pa.array, (words, features, weights))), fields=list(kind))

    return measure(F.coalesce("text", F.lit("")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000,
             seed: int = 42) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs``.

    ``rank`` counts the drawn rows from 1, in falling order of score and rising order of
    doc_id: ``percent`` of the rows with ``least_words`` words, rounded down. It is null for
    all others. ``docs`` and ``target`` need ``text``; a null text has no features, and no
    features give weight 0. The noise depends on ``seed`` and doc_id alone, so repeated rows
    have equal scores; a null doc_id counts as an empty one and comes first among equals.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))),
                                      256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    measured = stored(docs.select("doc_id", measures(bucket_gains(docs, target, buckets)).alias("m")), "weights")
    scored = measured.select("doc_id", "m.n_features", "m.weight", (F.col("m.weight") + gumbel).alias("score"),
                             (F.col("m.n_words") >= least_words).alias("fits"))
    drawn = percent * scored.where("fits").count() // 100
    order = [F.col(f"row.{name}") for name in ("fits", "score", "doc_id")]
    return (numbered(scored, [order[0].desc(), order[1].desc(), order[2].asc()])
            .select("row.doc_id", "row.n_features", "row.weight", "row.score",
                    F.when(F.col("number") < drawn, F.col("number") + 1).alias("rank")))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their likeness to the benchmark texts and their rank in the draw."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
