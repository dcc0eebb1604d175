"""Spelling variants: frequent words and the rarer ones that differ by a single letter.

Comparing every word with all its one-letter neighbours takes as many keys as there are
letters. Here letters are first hashed to a few symbols. Each reduced word generates its
full neighbourhood of one edit, which is small, and meets the reduced vocabulary in one
join. A pair of words within one edit always meets there, and the original strings decide
about each pair that does.

Reduced words are compared by a polynomial hash in 64 bits, so an edit costs a few
operations however long the word is. Equal reduced words have equal hashes; a chance
collision of others only costs one more comparison.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgap.llm.common import stored

LETTERS = "A-Za-zÀ-ÿ"
SYMBOLS = 6
#: Base of the polynomial hash: odd, so it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
#: Keys generated and distinct words counted at once, which bound memory.
KEYS = 1 << 20
COUNTED = 1 << 18


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """word and n, how often it occurs in all texts, for words that are long and frequent enough.

    Words are whole runs of letters, with A to Z in lower case. Null texts have none.
    """
    runs = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def so_far() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(runs.findall(text.as_py().encode().lower().decode()))
                if len(seen) > COUNTED:
                    yield so_far()
                    seen.clear()
        yield so_far()

    return (docs.where("text is not null").select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _reduced(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of equal length together: their places in ``words``, code points and symbols."""
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, KEYS // (int(length) * 2 * SYMBOLS))
        for at in range(0, len(places), step):
            some = places[at:at + step]
            codes = np.frombuffer("".join(texts[k] for k in some).encode("utf-32-le"), "<u4")
            codes = codes.reshape(len(some), length).astype(np.uint64)
            yield some, codes, (codes * np.uint64(2654435761) >> np.uint64(13)) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(length: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(length, BASE, np.uint64), dtype=np.uint64)))


def neighbourhood(symbols: np.ndarray) -> np.ndarray:
    """Hashes of all results of one edit, a row for each reduced word of equal length."""
    count, length = symbols.shape
    power = _powers(length)
    before = np.concatenate((np.zeros((count, 1), np.uint64), np.cumsum(symbols * power[:-1], 1, dtype=np.uint64)), 1)
    whole, every = before[:, -1:], np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    deleted = before[:, :-1] + (whole - before[:, 1:]) * np.uint64(pow(BASE, -1, 1 << 64))
    replaced = whole[..., None] + (every - symbols[..., None]) * power[:-1, None]
    inserted = (before + (whole - before) * np.uint64(BASE))[..., None] + every * power[:, None]
    return np.concatenate((deleted, replaced.reshape(count, -1), inserted.reshape(count, -1)), 1)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each word's own hash and the set of its letters as bits."""
    for batch in batches:
        key, letters = np.zeros(len(batch), np.uint64), np.zeros(len(batch), np.uint64)
        for some, codes, symbols in _reduced(batch.column(1)):
            key[some] = (symbols * _powers(symbols.shape[1])[:-1]).sum(1, dtype=np.uint64)
            letters[some] = np.bitwise_or.reduce(np.uint64(1) << codes % np.uint64(61), 1)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key.view(np.int64)), pa.array(letters.view(np.int64))],
                                         ["id", "word", "n", "key", "letters"])


def _neighbour_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's neighbourhood, without hashes above its own: of two reduced words that
    are neighbours, one finds the other."""
    for batch in batches:
        ids, own, letters = (batch.column(k).to_numpy() for k in (0, 2, 3))
        for some, _, symbols in _reduced(batch.column(1)):
            keys = np.sort(neighbourhood(symbols), 1)
            new = keys <= own[some].view(np.uint64)[:, None]
            new[:, 1:] &= keys[:, 1:] != keys[:, :-1]
            times = new.sum(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids[some], times)), pa.array(np.repeat(letters[some], times)),
                 pa.array(keys[new].view(np.int64))], ["id", "letters", "key"])


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n: every ordered pair of ``words`` (distinct word, and n) that
    differ by exactly one inserted, deleted or replaced letter, with the second one's n."""
    keyed = stored(words.select(F.monotonically_increasing_id().alias("id"), "word", "n").mapInArrow(
        _with_keys, "id bigint, word string, n bigint, key bigint, letters bigint"), "keys")
    finder = keyed.select("id", "word", "key", "letters").mapInArrow(_neighbour_keys, "id bigint, letters bigint, key bigint")
    # One edit changes the set of letters by one on each side at most.
    met = (finder.alias("a").join(keyed.alias("b").hint("shuffle_hash"), "key")
           .where(F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2)
           .where("a.id != b.id").select("a.id", "b.word", "b.n", "key", F.col("b.id").alias("met_id")))
    # Words with the same reduced form find each other, the rest only one way.
    pairs = (met.alias("b").join(keyed.alias("a"), "id").where("a.key != b.key or a.id < b.met_id")
             .where(F.levenshtein("a.word", "b.word", 1) == 1))
    both = F.array(F.struct("a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
                   F.struct("b.word", F.col("a.word").alias("near"), F.col("a.n").alias("near_n")))
    return pairs.select(F.inline(both))


def spelling_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n for each of ``words`` (distinct word, and n).

    ``form`` is the most frequent word one edit away (the first in code-point order of
    equals), if it is at least ``factor`` times as frequent; else it is null, with form_n.
    ``root`` is where the forms lead to, the word itself if it has none. ``n_near`` counts
    the words one edit away. No words give no rows. ``factor`` must be above 1, so that
    forms lead upwards.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    words = stored(words, "words")
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    fits = -F.col("best.less") >= factor * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.less")).alias("form_n")), "forms")
    # Each form is ``factor`` times as frequent as its word, so chains are short. Every step doubles the reach.
    roots, reach, most = forms.where("form is not null").select("word", F.col("form").alias("root")), 1, factor
    highest = forms.agg(F.max("n")).first()[0] or 0
    while most < highest:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        reach *= 2
        most = factor ** reach
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                    "n", "n_near", "form_n")
