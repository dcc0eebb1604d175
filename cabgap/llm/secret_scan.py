"""Secret scan that tells leaked credentials from widely copied examples.

Whole texts are scanned once. Each candidate secret is then counted over the corpus, as
a hash: in how many repositories does it stand, and how many owners have it? A value
that several owners have is an example from some manual. One that a single owner has,
and that looks random, is treated as live. Generic random tokens are reported only if
the corpus shows them to be an owner's own.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgap.llm.common import join_counted, read_table, stored

#: Kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "private_key", "vendor_token", "web_token", "url_password", "random"]
BASE = KINDS[:3]

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kind, a string that every match contains, and the pattern; group 1 is the secret.
FORMATS = [
    ("private_key", "PRIVATE KEY-----", re.compile(r"-----BEGIN [A-Z ]*+(?<=PRIVATE KEY)-----((?:[^-]|-(?!----))+)-----END")),
    ("vendor_token", "_", re.compile(r"\b((?:gh[pousr]|sk_live|xox[abprs])_[A-Za-z0-9]{16,})")),
    ("vendor_token", "xox", re.compile(r"\b(xox[abprs]-[A-Za-z0-9-]{16,})")),
    ("web_token", "eyJ", re.compile(r"\b(eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+)")),
    ("url_password", "://", re.compile(r"://[^\s/:@]++:([^\s/:@]{6,}+)@")),
]
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}")
#: Tokens with a digit in or after their first run of letters. Others may be paths or titles.
EARLY_DIGIT = re.compile(r"[A-Za-z]{0,40}[0-9]")
#: Places where lower case, upper case and digits meet, but for the capital that begins a word.
CHANGE = re.compile(r"(?<=[a-z])[A-Z0-9]|(?<=[0-9])[A-Za-z]|(?<=[A-Z])[0-9]|(?<=[A-Za-z0-9][A-Z])[a-z]")
HEX_BYTES = np.zeros(256, bool)
HEX_BYTES[list(b"0123456789abcdef")] = True

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                  ("secret", pa.int64()), ("random", pa.bool_())])


def _has_long_hex(data: bytes) -> bool:
    """Whether an aligned block of 12 bytes is all hex digits, as in any run of 24."""
    blocks = HEX_BYTES[np.frombuffer(data, np.uint8)]
    return bool(blocks[:len(blocks) // 12 * 12].reshape(-1, 12).all(1).any())


def looks_random(value: str) -> bool:
    """At least 3 bits of entropy a character, and digits among the letters."""
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return entropy >= 3 and any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def _like_words(value: str) -> bool:
    """Whether a token with marks before its first digit reads like a path or a title:
    fewer than 3 in 10 characters differ in type from the one before. In random tokens
    about 6 in 10 do."""
    return not EARLY_DIGIT.match(value) and len(CHANGE.findall(value)) < 0.3 * len(value)


def candidates(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Kind, start, end and value of every candidate; positions in code points."""
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                yield "assign", m.start(), m.end(), m[2]
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            yield "access", m.start(), m.end(), m[0]
    if _has_long_hex(text.encode()):
        for m in HEX.finditer(text):
            yield "hex", m.start(), m.end(), m[0]
    for kind, sign, pattern in FORMATS:
        if sign in text:
            for m in pattern.finditer(text):
                yield kind, m.start(1), m.end(1), m[1]
    for m in RANDOM.finditer(text):
        if looks_random(m[0]) and any(c.isupper() for c in m[0]) and any(c.islower() for c in m[0]) and not _like_words(m[0]):
            yield "random", m.start(), m.end(), m[0]


def candidate_spans(text: str = "text") -> Column:
    """Array of candidates per text, each with a hash of its value, never the value."""
    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, secret: bigint, random: boolean>>")
    def of(texts: pa.Array) -> pa.Array:
        found = ([{"kind": kind, "start": start, "end": end, "random": looks_random(value),
                   "secret": xxhash.xxh64_intdigest(value.encode()) - (1 << 63)}
                  for kind, start, end, value in candidates(t.as_py() or "")] for t in texts)
        return pa.array(list(found), pa.list_(SPAN))

    return of(text)


def ownership(spans: DataFrame) -> DataFrame:
    """Distinct repositories and owners per secret. ``spans`` has secret, repository and
    owner. Each step combines before it shuffles, so a value in a third of all texts
    arrives as a few rows."""
    return (spans.groupBy("secret", "owner", "repository").agg(F.count("*").alias("times"))
            .groupBy("secret", "owner").agg(F.count("*").alias("repositories"), F.sum("times").alias("times"))
            .groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"),
                                   F.sum("times").alias("times")))


def judged_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                   example_owners: int = 3, keep_text: bool = True) -> DataFrame:
    """``docs`` with a column ``secrets``: its spans by start and kind, each with the
    number of repositories and owners that have the value, and the verdict ``live`` or
    ``example`` (``example_owners`` owners or more) or ``weak`` (rare, not random).

    A null text has no secrets. Null owners are one owner, null repositories one
    repository. Rows may repeat. An input column named ``secrets`` is replaced. Without
    ``keep_text`` the texts are left out, here and in the stored table.
    """
    columns = [c for c in docs.columns if c != "secrets" and (keep_text or c != "text")]
    scanned = stored(docs.select(
        F.struct(*columns).alias("doc"), F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"), candidate_spans().alias("spans"),
        F.monotonically_increasing_id().alias("row")), "secrets")
    hits = scanned.where(F.size("spans") > 0)
    spans = hits.select("row", "repository", "owner", F.explode("spans").alias("s")).select(
        "row", "repository", "owner", "s.*")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    verdict = (F.when(F.col("owners") >= example_owners, "example")
               .when(F.col("random"), "live").otherwise("weak"))
    judged = (join_counted(spans, stored(ownership(spans), "owners"), "secret")
              .withColumn("verdict", verdict)
              .where("kind != 'random' or verdict = 'live'")
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "start", rank.alias("rank"), "end", "kind", "repositories", "owners", "verdict"))).alias("secrets")))
    none = F.array().cast(judged.schema["secrets"].dataType)
    return (scanned.where(F.size("spans") == 0).select("doc.*", none.alias("secrets"))
            .unionByName(hits.join(judged, "row", "left").select("doc.*", F.coalesce("secrets", none).alias("secrets"))))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``, except for known examples.

    Overlapping spans are covered by one mark. A column n_chars follows the new text.
    """
    whole = docs.select(F.struct("*").alias("whole"), "text", F.col("doc_id").alias("repository"), F.col("source").alias("owner"))
    found = judged_secrets(whole, "repository", "owner")
    bad = F.filter("secrets", lambda s: s["verdict"] != "example")
    # Texts between the spans, joined by marks; "at" is the end of what is done already.
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        return (F.when(s["end"] <= state["at"], state)
                .when(s["start"] < state["at"], F.struct(state["done"].alias("done"), s["end"].alias("at")))
                .otherwise(F.struct(F.concat(state["done"], gap, F.lit(mark)).alias("done"), s["end"].alias("at"))))

    rest = lambda state: F.concat(state["done"], F.substring(F.col("text"), (state["at"] + 1).cast("int"), F.length("text")))
    text = F.when(F.size(bad) > 0, F.aggregate(bad, start, step, rest)).otherwise(F.col("text"))
    clean = found.withColumn("text", text).withColumn("whole", F.col("whole").withField("text", F.col("text")))
    if "n_chars" in docs.columns:
        length = F.when(F.size(bad) > 0, F.length("text")).otherwise(F.col("whole.n_chars"))
        clean = clean.withColumn("whole", F.col("whole").withField("n_chars", length.cast(docs.schema["n_chars"].dataType)))
    return clean.select("whole.*")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest of the base spans, and all spans of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    found = judged_secrets(docs, keep_text=False)

    def number(field: str, value: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s[field] == value)).cast("long").alias(f"n_{value}")

    return found.select(
        "doc_id", *[number("kind", k) for k in BASE],
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"].isin(BASE))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        *[number("verdict", v) for v in ("live", "example", "weak")],
        _listed(F.filter("secrets", lambda s: s["verdict"] == "live")).alias("live_spans"))
