"""Finding personal data: strict patterns, and a trained model for what they miss.

Strict patterns with their checks (number ranges, Luhn digits) give the base spans. Two
loose generators propose anything shaped like an address or a long number, overlaps
included. Gradient-boosted trees judge those that no strict pattern accepts, by format and
context. They learn from all texts. Positives are strict matches rewritten in the ways
that the strict patterns leave out: without a plus sign, with other separators, with
"[at]". Negatives are proposals whose shape tells that they are something else, such as
dates, amounts and versions, and strict matches rewritten into such shapes. Examples with
equal features are learned from as one with their number as its weight.
The threshold of each generator is the lowest score that keeps the wanted precision on
held-out proposals. Everything runs as DataFrame operations.

Patterns never go back over a run of characters, so their time is linear in the text.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabgap.llm.common import read_table, stored

BASE = ["email", "ip", "card", "phone"]
KINDS = [*BASE, "address_like", "number_like"]
LOCAL, HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
NAME = r"[\p{L}\p{N}_-]"
AT, DOT = r"\x20?(?:@|[\[(](?i:at)[\])])\x20?", r"(?:\.|\x20?[\[(](?i:dot)[\])]\x20?)"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "address_like": rf"(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++{AT}{NAME}++(?:{DOT}{NAME}++)*+",
    "number_like": r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
}
#: What a text must contain for the pattern to be tried.
SIGNS = {"email": "@", "address_like": "@|(?i:at)[\\])]"}
#: Numbers that are dates, spans of years, amounts in thousands or long decimals.
QUANTITY = (r"^(?:(?:19|20)[0-9]{2}([\x20./-])[01]?[0-9]\1[0-3]?[0-9](?![0-9])"
            r"|[0-3]?[0-9]([\x20./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])"
            r"|(?:1[0-9]|20)[0-9]{2}\x20?[/-]\x20?(?:1[0-9]|20)[0-9]{2}$"
            r"|[0-9]{1,2}([\x20.])[0-9]{3}\3[0-9]{3}$|[0-9]{1,2}\.[0-9]{6,}$)")
#: What stands before and after the made-up examples.
CONTEXTS = [("You can reach us at ", " during the day"), ("Phone or mail: ", ", please"), ("Then came ", " and more followed"),
            ("Write to ", "."), ("For questions contact ", " before noon"), ("", "")]
#: The end of a host name, which versions, prices and handles lack.
DOMAIN = rf"{DOT}\p{{L}}{{2,}}$"


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _features() -> Column:
    """Format and context of a proposal, as an array of numbers. Digits, letters and
    length say nothing about an address and are the same for all of them."""
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    of_number = lambda feature: F.when(F.col("kind") == "number_like", feature).otherwise(-1)
    features = {
        "length": of_number(F.length(value)),
        "digits": of_number(F.length(digits)),
        "groups": of_number(count("[0-9]+")),
        "dots": of_number(count(r"\.")),
        "brackets": count(r"[()\[\]]"),
        "plus": value.startswith("+"),
        "at": value.contains("@"),
        "domain": value.rlike(DOMAIN),
        "quantity": value.rlike(QUANTITY),
        "luhn": _luhn(digits),
        "named": F.lower(before).rlike("phone|tel|call|fax|mail|contact|card|host|addr|ssn|iban"),
        "after_word": before.rlike(r"\p{L}\s*$"),
        "before_word": after.rlike(r"^\s*\p{L}"),
    }
    return F.array(*[F.coalesce(f.cast("double"), F.lit(0.0)) for f in features.values()])


def _valid(kind: str, value: Column) -> Column:
    """The check that a match of a strict pattern has to pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        "card": F.length(digits).between(14, 19) & _luhn(digits),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _proposals(docs: DataFrame) -> DataFrame:
    """Adds ``spans``: all matches of all patterns, each with its number, the length of
    the gap before it, and the characters around it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digits = text.rlike("[0-9]")
    out = docs
    for kind, pattern in PATTERNS.items():
        worth = text.rlike(SIGNS[kind]) if kind in SIGNS else digits
        out = out.withColumn(f"_{kind}", F.when(worth, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
    for kind, pattern in PATTERNS.items():
        out = out.withColumn(f"_{kind}_gaps", F.when(F.size(f"_{kind}") > 0, F.split(text, pattern, -1)))

    def spans(kind: str) -> Column:
        gaps = F.col(f"_{kind}_gaps")
        return F.coalesce(F.transform(f"_{kind}", lambda value, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("nth"), value.alias("value"),
            F.length(F.get(gaps, i)).alias("gap"), F.right(F.get(gaps, i), F.lit(24)).alias("before"),
            F.left(F.get(gaps, i + 1), F.lit(24)).alias("after"))), F.array())

    return (out.withColumn("spans", F.concat(*map(spans, PATTERNS)))
            .drop(*[f"_{k}" for k in PATTERNS], *[f"_{k}_gaps" for k in PATTERNS]))


def _placed(found: DataFrame) -> DataFrame:
    """One row per span with start and end. Spans of one text are in one partition, sorted
    on disk if need be, however many there are."""
    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    spans = found.where(F.size("spans") > 0).select("row", F.explode("spans").alias("s")).select("row", "s.*")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return (spans.repartition("row").withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
            .drop("gap", "nth"))


def _strict(value: Column) -> Column:
    """Whether a proposal is, as a whole, what a strict pattern accepts."""
    return F.coalesce(value.rlike(rf"^(?:{PATTERNS['email']})$")
                      | value.rlike(rf"^(?:{PATTERNS['phone']})$") & _valid("phone", value)
                      | value.rlike(rf"^(?:{PATTERNS['card']})$") & _valid("card", value)
                      | _valid("ip", value), F.lit(False))


def _something_else() -> Column:
    """Whether a proposal that is not strict has a shape known not to be personal data."""
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    inside_word = before.rlike(r"[\p{L}_]$") | after.rlike(r"^[\p{L}_]")
    number = (value.rlike(QUANTITY) | value.rlike("^[0-9]+$") & (inside_word | (F.length(value) > 15))
              | value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"))
    return F.when(F.col("kind") == "number_like", number).otherwise(value.contains("@") & ~value.rlike(DOMAIN))


def _rewritten() -> Column:
    """Label and value of the forms that a strict match is rewritten into."""
    value = F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    local = F.regexp_replace(value, r"^\+[0-9]{1,3}(?![0-9])[\x20.-]*", "")
    grouped = F.regexp_replace(local, "^[^0-9]+", "")
    fours = lambda mark: F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", f"$1{mark}")
    address = lambda at: F.regexp_replace(value, "@", at)
    forms = lambda label, *values: F.array(*[F.struct(F.lit(label).alias("label"), v.alias("value")) for v in values])
    part = lambda start, length: F.substring(digits, start, length)
    quantities = forms(
        0.0, F.concat(F.lit("20"), part(2, 2), F.lit("-10-1"), part(4, 1)),
        F.concat(F.lit("1"), part(3, 1), F.lit(".12.19"), part(5, 2)), F.concat(F.lit("18"), part(2, 2), F.lit("-19"), part(4, 2)),
        F.concat(F.lit("1"), part(2, 1), F.lit("."), part(3, 3), F.lit("."), part(6, 3)), F.concat(F.lit("0."), digits),
        F.concat(digits, digits))
    return (F.when(value.rlike(f"@.*{DOMAIN}"), F.concat(
                forms(1.0, *map(address, [" [at] ", "[at]", "(at)", " @ "]),
                      F.regexp_replace(address(" [at] "), r"\.(?=[^.]*$)", " [dot] ")),
                forms(0.0, F.regexp_replace(value, r"(@[^.]*).*", "$1"))))
            .when(value.startswith("+") & local.rlike("[0-9][^0-9]+[0-9]"), F.concat(
                forms(1.0, F.ltrim(F.substring(value, 2, 99)), local,
                      *[F.regexp_replace(grouped, "[^0-9]+", mark) for mark in " -./"]), quantities))
            .when(_valid("card", value), F.concat(forms(1.0, fours("."), fours("/")), quantities))
            .when(_valid("ip", value), forms(0.0, F.regexp_replace(value, "^[0-9]+", "400"))))


def _made_up(spark: SparkSession, count: int = 80) -> DataFrame:
    """Proposals to learn from where texts have few: invented addresses and numbers among
    ordinary words, with the columns of the texts' own proposals."""
    k = F.col("id")
    pick = lambda side: F.get(F.array(*[F.lit(context[side]) for context in CONTEXTS]), (k % len(CONTEXTS)).cast("int"))
    values = F.array(
        F.struct(F.lit("address_like").alias("kind"),
                 F.concat(F.lit("person"), k, F.lit("@mail"), k % 7, F.lit(".example.com")).alias("value")),
        F.struct(F.lit("number_like").alias("kind"),
                 F.concat(F.lit("+"), k % 60 + 1, F.lit(" ("), k * 7 + 200, F.lit(") 555-"), k * 37 + 1000).alias("value")))
    return (spark.range(count).select(F.explode(values).alias("made"), pick(0).alias("before"), pick(1).alias("after"))
            .select("made.*", "before", "after"))


def training_examples(proposals: DataFrame) -> DataFrame:
    """What all proposals teach: kind, features, label, held_out, and ``times``, the number of
    examples that are equal in these. Some are made up, so that a model exists for any texts.
    All forms of one match are on the same side of the split."""
    known = F.when(_strict(F.col("value")), _rewritten()).when(
        _something_else(), F.array(F.struct(F.lit(0.0).alias("label"), F.col("value"))))
    columns = ["kind", "value", "before", "after"]
    held_out = F.pmod(F.xxhash64("value", "before", "after"), F.lit(4)) == 0
    return (proposals.select(columns).unionByName(_made_up(proposals.sparkSession))
            .select("kind", held_out.alias("held_out"), "before", "after", F.explode(known).alias("form"))
            .select("kind", "held_out", "before", "after", "form.*").where(~_strict(F.col("value")))
            .groupBy("kind", "held_out", "label", _features().alias("features")).agg(F.count("*").alias("times")))


def train(proposals: DataFrame, precision: float = 0.9) -> tuple[GBTClassificationModel, dict[str, float]]:
    """Boosted trees and the score threshold of each generator, from all proposals."""
    rows = stored(training_examples(proposals), "examples").withColumn("features", array_to_vector("features"))
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1, weightCol="times").fit(rows.where("not held_out"))
    scored = model.transform(rows.where("held_out")).select(
        "kind", "label", "times", F.round(vector_to_array("probability")[1], 2).alias("score"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    levels = (scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("times")).alias("right"), F.sum("times").alias("n"))
              .withColumn("share", F.sum("right").over(above) / F.sum("n").over(above)))
    limits = levels.where(F.col("share") >= precision).groupBy("kind").agg(F.min("score").alias("score")).collect()
    return model, {r.kind: max(0.5, r.score) for r in limits}


def find_personal_data(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with a column ``personal``: kind, start and end of each span, by start and
    kind, positions in characters.

    A null text has none. Rows may repeat. An input column named ``personal`` is
    replaced. Without ``keep_text`` the texts are left out.
    """
    columns = [c for c in docs.columns if c != "personal" and (keep_text or c != "text")]
    found = stored(_proposals(docs.select(F.struct(*columns).alias("doc"), "text",
                                          F.monotonically_increasing_id().alias("row"))).drop("text"), "personal")
    spans = stored(_placed(found), "spans")
    passes = F.coalesce(*[F.when(F.col("kind") == k, _valid(k, F.col("value"))) for k in BASE], F.lit(False))
    chosen = spans.where(passes).select("row", "kind", "start", "end")
    loose = spans.where(~F.col("kind").isin(BASE))
    model, limits = train(loose)
    limit = F.coalesce(*[F.when(F.col("kind") == k, F.lit(v)) for k, v in limits.items()], F.lit(2.0))
    features = loose.where(~_strict(F.col("value"))).select("row", "kind", "start", "end",
                                                              array_to_vector(_features()).alias("features"))
    chosen = chosen.unionByName(model.transform(features).where(vector_to_array("probability")[1] >= limit)
                                .select("row", "kind", "start", "end"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = chosen.groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("start", rank.alias("rank"), "end", "kind"))).alias("personal"))
    none = F.array().cast(listed.schema["personal"].dataType)
    return (found.where(F.size("spans") == 0).select("doc.*", none.alias("personal"))
            .unionByName(found.where(F.size("spans") > 0).join(listed, "row", "left")
                         .select("doc.*", F.coalesce("personal", none).alias("personal"))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest of the base spans, and all spans of every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)

    def number(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, BASE),
                        F.sha2(_listed(F.filter("personal", lambda s: s["kind"].isin(BASE))), 256).alias("base_sha256"),
                        _listed(F.col("personal")).alias("spans"))
