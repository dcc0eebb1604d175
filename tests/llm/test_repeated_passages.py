"""Repeated passages without punctuation or blanks. All texts are made up for the tests."""

from __future__ import annotations

from random import Random

from cabgap.llm import common
from cabgap.llm.substring_dedup import drop_repeated_passages, sentences


def _pairs(draw, passage, own):
    """200 documents: each passage stands in two of them, at different places."""
    docs = []
    for k in range(100):
        repeated = passage()
        docs += [(k, own(draw.randrange(5, 60)) + repeated + own(30)), (100 + k, own(draw.randrange(5, 60)) + repeated + own(30))]
    return docs


def _later_copies_without_most(spark, docs, least):
    left = drop_repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)).collect()
    before = dict(docs)
    assert all(r.text == before[r.doc_id] for r in left if r.doc_id < 100)
    return sum(len(before[r.doc_id]) - len(r.text) >= least for r in left if r.doc_id >= 100)


def test_passages_without_punctuation(spark):
    draw = Random(7)
    words = lambda n: "".join(f"w{draw.randrange(5000)} " for _ in range(n))
    assert _later_copies_without_most(spark, _pairs(draw, lambda: words(80), words), 100) >= 95


def test_sentences_without_blanks(spark):
    draw = Random(8)
    letters = lambda n: "".join(chr(0x4E00 + draw.randrange(3000)) for _ in range(n))
    passage = lambda: "。" + "".join(letters(draw.randrange(8, 20)) + "。" for _ in range(8))
    assert _later_copies_without_most(spark, _pairs(draw, passage, letters), 40) >= 95


def test_frequent_runs_give_the_same_result(spark, monkeypatch):
    docs = [(k, f"Own words of {k} here. The harbour wakes early when the boats return from the outer banks. "
                f"Men carry crates of herring over wet stones while gulls argue. Number {k} ends.") for k in range(40)]
    frame = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id bigint, text string, _doc string")
    results = []
    for share in (0, 1):
        monkeypatch.setattr(common, "FREQUENT", share)
        results.append(sorted(map(tuple, drop_repeated_passages(frame).collect())))
    assert results[0] == results[1] and len(results[0]) == 40
    assert results[0][0][1] == docs[0][1] and results[0][5][1] == "Own words of 5 here. Number 5 ends."
    assert results[0][5][2] == "kept"


def test_sentences_are_the_whole_text():
    for text in ("", "a", "word " * 1000, "x" * 500, "天地玄黄" * 100, "One. Two! " * 20, " \n\t ", "a " * 26):
        spans = sentences(text)
        assert "".join(text[s:e] for s, e in spans) == text and all(s < e for s, e in spans)
