"""Finding benchmark passages in documents, reworded ones included.

Latent semantic retrieval with exact checks behind it:

1. The words of the benchmark are weighted by their rarity over all documents.
2. A randomised SVD of the TF-IDF passages of all documents and the whole benchmark gives a
   latent space. It needs only how often two words stand in one passage, which is counted
   once. Each round multiplies these distributed counts with a small dense matrix.
3. Documents are read in stretches. An inverted index names the passages that share enough
   telling words with a stretch to pass the last check; only these are searched there.
4. Stretches are cut into half-overlapping windows. Windows whose latent vector is close to
   that of a benchmark passage are candidates. Short passages are also sought in narrow
   windows of about their length, where few other words dilute them.
5. A candidate counts if the longest common subsequence of words covers most of the
   passage, or a good part of it together with its answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.llm.common import read_table, stored

#: Words per block; a window is one or two blocks.
BLOCK = 24
#: Words in the narrow windows. Passages of up to twice as many words are sought in them,
#: and of at least half as many, or any number for the first.
NARROW = [8, 16, 24]
#: Words between the starts of two stretches.
STRETCH = 43 * BLOCK
#: Windows with fewer telling words have no useful vector, and a leak shares as many with
#: its passage at least. Passages that have fewer themselves are sought word for word.
LEAST_TERMS = 3
#: Benchmark passages that are held in memory at once; more are searched in turns.
TURN = 20_000
#: Bytes of texts, with punctuation as blanks.
SPACED = bytes(32 if byte in b".,;:!?\"()" else byte for byte in range(256))

LEAKS = ("array<struct<item_id: bigint, cosine: float, common: float, answered: boolean, "
         "first_word: int, last_word: int>>")
LEAK = pa.struct([("item_id", pa.int64()), ("cosine", pa.float32()), ("common", pa.float32()),
                  ("answered", pa.bool_()), ("first_word", pa.int32()), ("last_word", pa.int32())])


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().encode().translate(SPACED).decode().split()


def common_words(item: list[str], other: list[str]) -> int:
    """Length of the longest common subsequence, one big-integer step per word."""
    places: dict[str, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in other:
        if hit := row & places.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


@dataclass
class Space:
    """Telling words of the whole benchmark and their latent vectors, weighted by rarity."""

    terms: dict[str, int]
    vectors: np.ndarray

    def telling(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places and terms of the telling words."""
        at = list(compress(range(len(words)), map(self.terms.__contains__, words)))
        return np.array(at, np.int64), np.array([self.terms[words[k]] for k in at], np.int64)


class Index:
    """What a task needs to search some of the items: their words and latent vectors.

    ``some`` is the least share of an item's words that a leak has in common with it.
    """

    def __init__(self, space: Space, items: list[tuple[int, list[str], list[str]]], some: float):
        self.space, self.items, self.some = space, items, some
        found = [space.telling(text) for _, text, _ in items]
        self.telling = [set(terms.tolist()) for _, terms in found]
        # Each telling word that is missing shortens the common subsequence.
        self.needed = np.array([max(min(LEAST_TERMS, len(t)), len(t) - int((1 - some) * len(text) + 1e-9))
                                for t, (_, text, _) in zip(self.telling, items)])
        self.reach = max(len(text) for _, text, _ in items)
        owners = np.repeat(np.arange(len(items)), [len(t) for t in self.telling])
        terms = np.array([t for telling in self.telling for t in telling], np.int64)
        self.holders = owners[np.argsort(terms, kind="stable")]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=len(space.vectors)))))

        #: Width and step of the windows, and vectors and numbers of the passages sought in them.
        self.searches: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        sums = [_running_sums(terms, space.vectors) for _, terms in found]
        parts = [np.concatenate([_windows(at, own, len(text), width, BLOCK)[1] for width in (BLOCK, 2 * BLOCK)])
                 for (at, _), own, (_, text, _) in zip(found, sums, items)]
        owner = np.repeat(np.arange(len(items)), [len(p) for p in parts])
        self.searches += [(width, BLOCK, np.concatenate(parts), owner) for width in (BLOCK, 2 * BLOCK)]
        for width in NARROW:
            least = width // 2 if width > NARROW[0] else 1
            if own := [i for i, (_, text, _) in enumerate(items) if least <= len(text) <= 2 * width]:
                whole = np.stack([sums[i][-1] for i in own])
                self.searches.append((width, width // 2, _unit(whole), np.array(own)))

    def likely(self, terms: np.ndarray) -> np.ndarray:
        """Numbers of the items with enough of their telling words among ``terms``."""
        if len(terms) < self.needed.min():
            return terms[:0]
        known = np.unique(terms)
        counts = self.first[known + 1] - self.first[known]
        places = np.repeat(self.first[known] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.flatnonzero(np.bincount(self.holders[places], minlength=len(self.items)) >= self.needed)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[:, None]


def _running_sums(terms: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sums of the vectors of the first 0, 1, 2... terms. The rows of ``table`` are the vectors."""
    return np.concatenate((np.zeros((1, table.shape[1]), np.float32), np.cumsum(table[terms], 0)))


def _windows(at: np.ndarray, sums: np.ndarray, length: int, width: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and unit vectors of all windows with enough telling words, among
    ``length`` words with the telling ones ``at`` these places."""
    starts = np.arange(0, length, step)
    low, high = np.searchsorted(at, starts), np.searchsorted(at, starts + width)
    enough = high - low >= LEAST_TERMS
    return starts[enough], _unit(sums[high[enough]] - sums[low[enough]])


def _collect_turn(benchmark: DataFrame, turn: int) -> list[tuple[int, list[str], list[str]]]:
    """Items of one turn with their words and the words of their answer: the column
    ``answer`` if there is one, or else the last quarter of the text."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.where(F.col("turn") == turn).select("item_id", "text", answer.alias("answer")).collect()
    items = []
    for row in rows:
        if words := words_of(row.text):
            items.append((row.item_id, words, words_of(row.answer) or words[-max(3, len(words) // 4):]))
    return items


def _of_each_text(texts: DataFrame, make: Callable[[list[str]], Iterable], kind: pa.DataType, schema: str) -> DataFrame:
    """The values that ``make`` gives for the words of each text, one per row."""
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [value for text in batch.column(0) for value in make(words_of(text.as_py()))]
            yield pa.RecordBatch.from_arrays([pa.array(made, kind)], [schema.split()[0]])

    return texts.select("text").mapInArrow(values, schema)


def terms_together(texts: DataFrame, terms: dict[str, int]) -> DataFrame:
    """How often two terms stand together in the passages of all texts, which are two blocks
    each: low, high, times. Each occurrence of a term also stands with itself."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found, so_far = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                at = list(compress(range(len(words)), map(terms.__contains__, words)))
                places.append(np.array(at, np.int64) // (2 * BLOCK) + so_far)
                found.append(np.array([terms[words[k]] for k in at], np.int64))
                so_far += len(words) // (2 * BLOCK) + 1
            passage, term = np.concatenate(places), np.concatenate(found)
            pairs = [term * len(terms) + term]
            for apart in range(1, 2 * BLOCK):
                same = np.flatnonzero(passage[apart:] == passage[:-apart])
                if not len(same):
                    break
                one, other = term[same], term[same + apart]
                pair = np.minimum(one, other) * len(terms) + np.maximum(one, other)
                pairs += [pair, pair[one == other]]  # Equal terms stand together in both orders.
            pair, times = np.unique(np.concatenate(pairs), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair // len(terms)), pa.array(pair % len(terms)), pa.array(times)],
                                             ["low", "high", "times"])

    return (texts.select("text").mapInArrow(count, "low bigint, high bigint, times bigint")
            .groupBy("low", "high").agg(F.sum("times").alias("times")))


def build_space(docs: DataFrame, benchmark: DataFrame, rank: int = 256, common_share: float = 0.03, rarest: int = 8,
                rounds: int = 2) -> Space:
    """Weights and latent space from all documents and the whole benchmark. Both count
    equally for the space, however many documents there are. The driver holds the
    benchmark's vocabulary.

    Words in more than ``common_share`` of the documents tell little and are left out,
    except for the ``rarest`` words of each item: a passage that leaked into very many
    documents has made its own words common.
    """
    vocabulary = _of_each_text(benchmark, set, pa.string(), "word string").distinct().collect()
    numbers = {w: i for i, w in enumerate(sorted(row.word for row in vocabulary))}
    total = docs.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents per term."""
        seen, vocabulary = np.zeros(len(numbers), np.int64), set(numbers)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[[numbers[w] for w in vocabulary.intersection(words_of(text))]] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["term", "n"])

    frequency = np.zeros(len(numbers))
    for term, n in docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        frequency[term] = n

    def rarest_of(words: list[str]) -> Iterable[int]:
        own = np.array(sorted({numbers[w] for w in words}), np.int64)
        return own[np.argsort(frequency[own], kind="stable")[:rarest]].tolist()

    keep = frequency <= max(1, common_share * total)
    for row in _of_each_text(benchmark, rarest_of, pa.int32(), "term int").distinct().collect():
        keep[row.term] = True
    weights = (np.log((total + 1) / (frequency[keep] + 1)) + 1).astype(np.float32)
    terms = {w: i for i, w in enumerate(w for w, i in numbers.items() if keep[i])}

    parts = [stored(terms_together(texts, terms), "together") for texts in (benchmark, docs)]
    own, others = (part.agg(F.sum("times")).first()[0] or 0 for part in parts)
    both = parts[0].unionByName(parts[1].withColumn("times", F.col("times") * (own / max(1, others))))
    orders = F.array_distinct(F.array(F.struct(F.col("low").alias("term"), F.col("high").alias("other")),
                                      F.struct(F.col("high").alias("term"), F.col("low").alias("other"))))
    together = stored(both.select(F.explode(orders).alias("pair"), F.col("times").cast("float")).select("pair.*", "times")
                      .repartition("term").sortWithinPartitions("term"), "together")
    return Space(terms, _latent_space(together, weights, min(rank, len(terms)), rounds) * weights[:, None])


def _latent_space(together: DataFrame, weights: np.ndarray, rank: int, rounds: int) -> np.ndarray:
    """Leading right singular vectors (terms by ``rank``) of the TF-IDF matrix A with one
    row per passage, by subspace iteration from a random start. ``together`` has A'A before
    weighting, sorted by term. Tasks make the rows of A'AQ, so the driver gets one matrix
    about as large as the result."""
    q = np.linalg.qr(np.random.default_rng(7).standard_normal((len(weights), rank)))[0].astype(np.float32)
    for _ in range(rounds + 1):
        shared = together.sparkSession.sparkContext.broadcast(q * weights[:, None])

        def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    term, other, times = (column.to_numpy() for column in batch.columns)
                    first = np.flatnonzero(np.diff(term, prepend=-1))
                    sums = np.add.reduceat(shared.value[other] * times[:, None], first)
                    yield pa.RecordBatch.from_arrays([pa.array(term[first]), pa.array([row.tobytes() for row in sums])],
                                                     ["term", "part"])

        product = np.zeros_like(q)
        for row in together.mapInArrow(multiply, "term bigint, part binary").collect():
            product[row.term] += np.frombuffer(row.part, np.float32)
        shared.unpersist()
        left, values, _ = np.linalg.svd(product * weights[:, None], full_matrices=False)
        q = np.ascontiguousarray(left[:, values > 1e-6 * max(values[0], 1e-9)])
    return q


def find_in_text(text: str | None, index: Index, close: float, most: float) -> list[dict]:
    """Leaks in one text: the best window of each benchmark item that passes."""
    words = words_of(text)
    telling, terms = index.space.telling(words)
    leaks: dict[int, dict] = {}
    for start in range(0, len(words), STRETCH):
        low, first, last, high = np.searchsorted(telling, [
            start - index.reach, start, start + STRETCH + 2 * BLOCK, start + STRETCH + 2 * BLOCK + index.reach])
        items = index.likely(terms[low:high])
        if not len(items):
            continue
        for item in items.tolist():
            if len(index.telling[item]) < LEAST_TERMS:
                _find_verbatim(words, start, item, index, leaks)
        likely = np.zeros(len(index.items), bool)
        likely[items] = True
        sums = _running_sums(terms[first:last], index.space.vectors)
        for width, step, vectors, owner in index.searches:
            wanted = np.flatnonzero(likely[owner])
            if not len(wanted):
                continue
            places, windows = _windows(telling[first:last] - start, sums, STRETCH, width, step)
            if not len(places):
                continue
            cosines = windows @ vectors[wanted].T
            rows, columns = np.nonzero(cosines >= close)
            _check(words, telling, terms, index, most, leaks, width, sorted(
                zip((start + places[rows]).tolist(), owner[wanted[columns]].tolist(), cosines[rows, columns].tolist()),
                key=lambda c: -c[2]))
    return sorted(leaks.values(), key=lambda leak: leak["item_id"])


def _find_verbatim(words: list[str], start: int, item: int, index: Index, leaks: dict[int, dict]) -> None:
    """Adds the item to ``leaks`` if it begins in this stretch, word for word."""
    number, wanted, _ = index.items[item]
    for first in range(start, min(start + STRETCH, len(words) - len(wanted) + 1)):
        if words[first] == wanted[0] and words[first:first + len(wanted)] == wanted:
            leaks.setdefault(item, {"item_id": number, "cosine": 1.0, "common": 1.0, "answered": True,
                                    "first_word": first, "last_word": first + len(wanted)})
            return


def _check(words: list[str], telling: np.ndarray, terms: np.ndarray, index: Index, most: float,
           leaks: dict[int, dict], width: int, candidates: list[tuple[int, int, float]]) -> None:
    """Adds to ``leaks`` the candidates (first word, item, cosine) whose words match."""
    for start, item, cosine in candidates:
        if item in leaks:
            continue
        number, wanted, answer = index.items[item]
        first, last = max(0, start - len(wanted)), start + width + len(wanted)
        here = terms[slice(*np.searchsorted(telling, (first, last)))]
        if len(index.telling[item].intersection(here.tolist())) < index.needed[item]:
            continue
        region = words[first:last]
        common = common_words(wanted, region) / len(wanted)
        if common < index.some:
            continue
        answered = common_words(answer, region) >= 0.8 * len(answer)
        if common >= most or answered:
            leaks[item] = {"item_id": number, "cosine": cosine, "common": common, "answered": answered,
                           "first_word": first, "last_word": first + len(region)}


def leaks_of(docs: DataFrame, index: Index, close: float, most: float) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(LEAKS)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([find_in_text(t.as_py(), shared.value, close, most) for t in texts], pa.list_(LEAK))

    return of("text")


def find_leaks(docs: DataFrame, benchmark: DataFrame, close: float = 0.6, most: float = 0.8,
               some: float = 0.6) -> DataFrame:
    """``docs`` with a column ``leaks``: benchmark items found in ``text``, each with the
    cosine and share of common words, and the words of the document between which it lies.

    ``benchmark`` has item_id and text, and may have answer. Items without words, such as
    null texts, match nothing; with an empty benchmark no document has leaks. Equal items
    are each found. Items of one or two different words are found where they stand word for
    word, so leave out those that say too little. Input columns named ``leaks`` are replaced.
    """
    turns = -(-benchmark.count() // TURN)
    numbered = benchmark.withColumn("turn", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, turns))))
    found = docs.withColumn("leaks", F.array().cast(LEAKS))
    space = None
    for turn in range(turns):
        if turn:  # so that tasks hold the index of one turn only
            found = stored(found, "leaks")
        if items := _collect_turn(numbered, turn):
            space = space or build_space(docs, benchmark)
            found = found.withColumn("leaks", F.concat("leaks", leaks_of(docs, Index(space, items, some), close, most)))
    return found


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", "leak.*")
