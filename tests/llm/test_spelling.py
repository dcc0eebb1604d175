"""Spelling variants against comparing all pairs. All words are made up for the tests."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from cabgap.llm.spelling import spelling_variants, word_counts


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_variants_equal_all_pairs(spark):
    draw = Random(3)
    some = lambda n: "".join(draw.choices("abcdeéßÿ", k=n))
    words = {some(draw.randrange(6, 9)) for _ in range(400)}
    for w in sorted(words)[:200]:
        k = draw.randrange(len(w))
        words |= {w[:k] + w[k + 1:] + "q", w[:k] + "z" + w[k:], w[:k] + "ü" + w[k + 1:], w[:k] + "aa" + w[k:]}
    words |= {"a" * 5000, "a" * 4999, "ab" * 2500}
    counts = {w: 5 ** draw.randrange(1, 7) for w in sorted(words)}
    near: dict[str, list[str]] = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if abs(len(a) - len(b)) <= 1 and _one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in words}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3)).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert max(len(n) for n in near.values()) > 3 and any(root(w) != form[w] for w in words if form[w])


def test_words_are_whole_runs_of_letters(spark):
    docs = [("Harbour harbour HARBOUR-harbour harbour7 été", ), ("Étéétée étéétée " * 5, ), (None, ), ("", ), ("short " * 9, )]
    counts = word_counts(spark.createDataFrame(docs, "text string")).collect()
    assert set(map(tuple, counts)) == {("harbour", 5), ("étéétée", 5), ("Étéétée", 5)}


def test_forms_must_lead_upwards(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("harbour", 5)], "word string, n bigint"), factor=1)
