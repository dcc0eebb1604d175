"""Resampling against a plain version that hashes one feature at a time. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from random import Random
from zlib import crc32

import numpy as np

from cabgap.llm import resampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text: str | None) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_spans_of_all_lengths_have_their_checksums():
    draw = Random(1)
    words = [draw.randbytes(n).replace(b" ", b"x") for n in (1, 3, 4, 5, 511, 512, 513, 1023, 1024, 1025, 1536, 70_001, 2)]
    flat = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    assert resampling.span_crcs(flat, ends - [len(w) for w in words], ends).tolist() == [crc32(w) for w in words]


def test_draw_equals_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(resampling, "WORDS", 16)
    draw = Random(2)
    vocabulary = ["Harbour", "boat", "été", "x1", "渡し船", "rope", "SALT", "wind", "gull", "tide" * 300]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    texts = {k: text(draw.randrange(0, 60)) for k in range(300)} | {300: None, 301: "", 302: "é", 303: "a-b", 304: "..."}
    target = [text(30) for _ in range(5)] + [None]
    s, t = (Counter(crc32(f.encode()) % 10_000 for x in table for f in _features(x)) for table in (texts.values(), target))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    want, order = {}, []
    for k, x in texts.items():
        buckets = [crc32(f.encode()) % 10_000 for f in _features(x)]
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in buckets)
        noise = int(sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        want[k] = (len(buckets), weight, score)
        if len(buckets) >= 3 * 20 - 3:
            order.append((-score, k))
    ranks = {k: n + 1 for n, (_, k) in enumerate(sorted(order)[:5 * len(order) // 100])}
    got = resampling.resample(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3),
                              spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in got} == want and len(got) == len(want)
    assert ranks and {r.doc_id: r.rank for r in got if r.rank} == ranks
