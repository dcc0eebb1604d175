"""Adaptive quality limits. All texts are made up for the tests."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from cabgap.llm.quality import group_limits, keep_good, measure_texts


def test_repetition_is_judged_by_what_is_usual(spark):
    draw = Random(9)
    words = lambda n: [f"word{draw.randrange(100_000)}" for _ in range(n)]
    docs = [(k, " ".join(words(100))) for k in range(250)]
    phrase = words(9)
    repeated = [w for _ in range(5) for w in [*phrase, *words(11)]]  # 45 of 100 words
    lines = "\n".join(" ".join(words(13)) for _ in range(4))
    docs += [(1000, " ".join(repeated)), (1001, lines)]
    frame = spark.createDataFrame([(*d, "en", "prose") for d in docs], "doc_id int, text string, lang string, source string")
    assert {d[0] for d in docs} - {r.doc_id for r in keep_good(frame).collect()} == {1000}


def test_limits_move_gradually_with_the_number_of_texts(spark):
    text = lambda sign: F.concat(F.repeat(F.lit(f"{sign} w "), 30), F.col("id"))
    rows = (spark.range(199).select(text("#").alias("text"), F.lit("just under").alias("source"))
            .union(spark.range(201).select(text("#"), F.lit("just over")))
            .union(spark.range(2000).select(text("a"), F.lit("plain"))).withColumn("lang", F.lit("en")))
    measured = measure_texts(rows).withColumn("base_failed", F.lit(False))
    most = {r._source: r.symbol_share_limits.most for r in group_limits(measured).collect()}
    assert abs(most["just under"] - most["just over"]) < 0.01 < most["just over"] - most["plain"]
