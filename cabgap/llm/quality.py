"""Quality rules whose thresholds adapt to each language and source.

Every text is measured once. Quantile sketches of the measures are built per language
and source and merged per language; the fewer texts a source has, the more its limits
follow those of its language. A text is rejected when
a measure lies far outside the middle half of its own group, so a source of tables or
verse is judged by its own habits, not by a cutoff fixed for prose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.llm.common import read_table, stored

#: Word separators: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Measure, and the least width that the middle half of a group is taken to have: where
#: nearly all texts agree, small differences are no reason to reject one.
MEASURES = {"word_length": 0.4, "symbol_share": 0.02, "dup_line_share": 0.07, "repeat_share": 0.06}
MEASURED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", *MEASURES)


def _next(array: str) -> Column:
    """The same array from its second element on."""
    return F.slice(array, 2, F.greatest(F.size(array) - 1, F.lit(0)))


def _count_repeated_words(rows: DataFrame) -> DataFrame:
    """Adds n_repeat_words, the words covered by 3-word windows seen twice or more.

    ``_windows`` has the windows' hashes. Only texts with a repeat sort them. Each step
    is a column of its own, so that it runs once.
    """
    repeats = F.size("_windows") != F.size(F.array_distinct("_windows"))
    return (rows
            .withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
                "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
            .withColumn("_at", F.sort_array(F.array_distinct(F.flatten(F.filter(F.zip_with(
                "_sorted", _next("_sorted"), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
                lambda pair: pair.isNotNull())))))
            # A window covers 3 words, or as many as there are up to the next one.
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(
                F.zip_with("_at", _next("_at"), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))),
                F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))
            .drop("_sorted", "_at"))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Adds the measures and ``base_failed`` to rows with a column text.

    A null text has no words. Input columns with a measure's name are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = docs.drop(*MEASURED)
    split = (plain
             .withColumn("_words", F.array_remove(F.split(text, r"[ \t-\r]+"), ""))
             .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
             .withColumn("_solid", F.translate(text, BLANKS, "")))
    counted = (split
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("_windows", F.when(F.size("_words") < 3, F.array().cast("array<bigint>")).otherwise(
                   F.transform(F.sequence(F.lit(1), F.greatest(F.size("_words") - 2, F.lit(1))), lambda i: F.xxhash64(
                       F.get("_words", i - 1), F.get("_words", i), F.get("_words", i + 1)))))
               .withColumn("word_chars", F.length("_solid").cast("long"))
               .withColumn("n_symbols", (F.length("_solid") - F.length(F.translate("_solid", SYMBOLS, ""))).cast("long"))
               .withColumn("_n_lines", F.size("_lines"))
               .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
               .drop("_words", "_lines", "_solid"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return (_count_repeated_words(counted)
            .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
            .withColumn("word_length", share("word_chars", "n_words"))
            .withColumn("symbol_share", share("n_symbols", "n_words"))
            .withColumn("dup_line_share", share("n_dup_lines", "_n_lines"))
            .withColumn("repeat_share", share("n_repeat_words", "n_words"))
            .drop("_windows", "_n_lines"))


def group_limits(measured: DataFrame, steady: int = 200, reach: float = 6.0) -> DataFrame:
    """Per language and source, the least and greatest value allowed of each measure.

    Limits lie ``reach`` times the width of the middle half beyond it. They are means of the
    source's and its language's own limits, the language's counting as much as ``steady``
    texts do. Texts that fail the base rules don't count.
    """
    sketches = measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    language = sketches.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(m).alias(f"_{m}") for m in MEASURES])
    both = sketches.join(language, F.col("lang").eqNullSafe(F.col("_lang")))

    def limits(name: str, least_width: float) -> Column:
        def of(sketch: str) -> tuple[Column, Column]:
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            width = reach * F.greatest(high - low, F.lit(least_width))
            return low - width, high + width

        own = F.col("n") / (F.col("n") + steady)
        least, most = (here * own + there * (1 - own) for here, there in zip(of(name), of(f"_{name}")))
        return F.struct(least.alias("least"), most.alias("most")).alias(f"{name}_limits")

    return both.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                       *[limits(m, w) for m, w in MEASURES.items()])


def judge(measured: DataFrame) -> DataFrame:
    """Adds ``kept`` to measured rows with columns lang and source (null is a group of
    its own). The input is read twice, so it should be a stored table."""
    limits = group_limits(measured)
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.coalesce(F.col(m).between(F.col(f"{m}_limits.least"), F.col(f"{m}_limits.most")), F.lit(True))
    return (measured.drop("kept")
            .join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("kept", ~F.col("base_failed") & inside)
            .drop("_lang", "_source", *[f"{m}_limits" for m in MEASURES]))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their own columns."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text", "lang", "source")
    return judge(stored(measure_texts(rows).drop("text"), "quality")).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge(stored(measure_texts(docs).drop("text"), "quality")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *MEASURES)
