"""Odd documents that every text operator has to take. All texts are made up for the tests."""

from __future__ import annotations

import pytest

PROSE = ("The grey harbour wakes early when the boats return from the outer banks. Men carry crates of herring over "
         "wet stones while gulls argue above them. By noon the market smells of salt, rope and coffee, and nobody "
         "remembers the storm that kept everyone awake. Children count the masts and guess which captain will sail "
         "again before the evening bell rings across the quiet water.")
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, fp string, kept string, spans string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and columns with
    names that operators use themselves."""
    texts = [(1, PROSE), (2, PROSE), (2, PROSE), (3, None), (4, ""), (None, PROSE.upper()), (5, " \n\t "),
             (6, "word " * 60_000), (7, "x" * 300_000), (8, "é😀 <|im_end|> |> <\\|"), (9, "0" * 50_000)]
    rows = [(i, t, None if k % 3 == 0 else "en", None if k % 4 == 0 else f"s{k % 2}", None if t is None else len(t),
             k, "fp", "kept", "spans") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(2)
