"""Removing passages that repeat across a corpus, by sliding runs of sentences.

Every run of consecutive sentences is hashed, and the hashes are counted over the whole
corpus. The first occurrence of a repeated run stays; sentences covered by any later
occurrence go. Counting combines before it shuffles, so a licence text in a third of all
documents costs no task more than any other run.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.llm.common import join_counted, read_table, stored

#: Letters of scripts without blanks between words: Thai to Khmer, Kana, Han.
SOLID = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
SOLID_LETTER = re.compile(f"[{SOLID}]")
SENTENCE_END = re.compile(r"[.!?]+\s+|[。！？｡।۔؟]+\s*|\n\s*")
CLAUSE_END = re.compile(r"[,;:|]\s+|[，、；：]\s*")
#: A word, or one letter of a script without blanks, and the blanks after it.
WORD = re.compile(rf"(?:[{SOLID}]|[^\s{SOLID}]+)\s*")
#: In text without punctuation, one word in so many ends a part.
CUTS = 8


def _ends(pattern: re.Pattern, text: str, start: int, end: int) -> list[int]:
    ends = [m.end() for m in pattern.finditer(text, start, end)]
    return ends if ends and ends[-1] == end else [*ends, end]


def sentences(text: str, longest: int = 25) -> list[tuple[int, int]]:
    """Start and end of each sentence; together they are the whole text.

    A sentence that may have over ``longest`` words is cut into clauses, so that an
    edited or foreign beginning doesn't hide the rest of it. What is still longer is cut
    after words that their hash picks, so that both copies of a passage are cut alike
    wherever they begin. Without such a word for long, as in a word repeated all over, a
    part ends after ``longest`` words.
    """
    spans, start = [], 0
    for end in _ends(SENTENCE_END, text, 0, len(text)):
        # A word and its blank take two characters at least.
        for part in _ends(CLAUSE_END, text, start, end) if end - start > 2 * longest else [end]:
            if part - start > 2 * longest:
                for cut in _cuts(text, start, part, longest):
                    spans.append((start, cut))
                    start = cut
            if part > start:
                spans.append((start, part))
            start = part
    return spans


def _cuts(text: str, start: int, end: int, longest: int) -> list[int]:
    words = [m.end() for m in WORD.finditer(text, start, end)]
    if len(words) <= longest:
        return []
    cuts, last = [], -1
    for k, (begin, stop) in enumerate(zip([start, *words], words[:-1])):
        if crc32(text[begin:stop].strip().encode()) % CUTS == 0 and k > last + 1:
            cuts.append(stop)
            last = k
        elif k - last >= 4 * longest:
            for n in range(last + longest, k + 1, longest):
                cuts.append(words[n])
                last = n
    return cuts


def run_hashes(text: str, least: int = 2, least_words: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Hash and length of the run that starts at each sentence: ``least`` sentences, and
    more until it has ``least_words`` words. Length 0: the text ends before that. Two
    letters of a script without blanks count as a word."""
    spans = sentences(text)
    parts = [text[s:e].split() for s, e in spans]
    n = len(parts)
    sizes = np.array([len(p) for p in parts], np.int64)
    if SOLID_LETTER.search(text):
        sizes += [len(SOLID_LETTER.findall(text, s, e)) // 2 for s, e in spans]
    words = np.concatenate(([0], np.cumsum(sizes)))
    ends = np.maximum(np.searchsorted(words, words[:n] + least_words), np.arange(n) + least)
    hashes, lengths = np.zeros(n, np.int64), np.where(ends <= n, ends - np.arange(n), 0)
    keys = [xxhash.xxh64_digest(" ".join(p)) if p else b"" for p in parts]
    for i in np.flatnonzero(lengths).tolist():
        hashes[i] = xxhash.xxh64_intdigest(b"".join(keys[i:ends[i]])) - (1 << 63)
    return hashes, lengths


def runs(text: str = "text") -> Column:
    @F.arrow_udf("array<struct<run: bigint, at: int, n: int>>")
    def of(texts: pa.Array) -> pa.Array:
        found, offsets = [], [0]
        for t in texts:
            hashes, lengths = run_hashes(t.as_py() or "")
            at = np.flatnonzero(lengths)
            found.append((hashes[at], at, lengths[at]))
            offsets.append(offsets[-1] + len(at))
        columns = [np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in range(3)]
        items = pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1].astype(np.int32)), pa.array(columns[2].astype(np.int32))],
            ["run", "at", "n"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)

    return of(text)


def without(text: str = "text", removed: str = "removed") -> Column:
    """The text without its sentences of these numbers."""
    @F.arrow_udf("string")
    def of(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        def rest(text: str | None, gone: list[int] | None) -> str | None:
            if not gone:
                return text
            skip = set(gone)
            return "".join(text[s:e] for i, (s, e) in enumerate(sentences(text)) if i not in skip)

        return pa.array((rest(t.as_py(), g.as_py()) for t, g in zip(texts, numbers)), pa.string())

    return of(text, removed)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``removed``, the numbers
    of the sentences that went.

    ``docs`` has doc_id and text. Of a repeated run the occurrence with the smallest
    doc_id and place stays (a null doc_id comes first). Rows equal in doc_id and text are
    one document and treated alike. A null text stays null. An input column named
    ``removed`` is replaced.
    """
    key = F.xxhash64("doc_id", "text")
    per_doc = stored(docs.select("doc_id", key.alias("doc"), runs().alias("runs")), "runs")
    each = per_doc.select("doc_id", "doc", F.explode("runs").alias("r")).select("doc_id", "doc", "r.*")
    repeated = stored(each.groupBy("run").agg(F.min(F.struct("doc_id", "doc", "at")).alias("first"),
                                              F.count("*").alias("times")).where("times > 1"), "repeated")
    later = join_counted(each, repeated, "run").where(~F.struct("doc_id", "doc", "at").eqNullSafe(F.col("first")))
    gone = (later.select("doc", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("at"))
            .groupBy("doc").agg(F.array_sort(F.collect_set("at")).alias("removed")))
    columns = [c for c in docs.columns if c != "removed"]
    return (docs.select(F.struct(*columns).alias("row"), key.alias("doc")).join(gone, "doc", "left")
            .select("row.*", "removed").withColumn("text", without()))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "text", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), "removed")
