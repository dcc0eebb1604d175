"""Shards and slots are whole, near equal, and the same for any layout of the input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabgap.llm.common import work_folder
from cabgap.llm.sharding import dealt, permuted, write_shards


@pytest.mark.parametrize("count", [1, 2, 3, 7, 97, 1000, 99_991])
def test_every_place_is_taken_once(spark, count):
    numbers = spark.range(count)
    places = [r[0] for r in numbers.select(permuted(F.col("id"), count, 5)).collect()]
    assert sorted(places) == list(range(count))
    if count > 100:
        assert places != [r[0] for r in numbers.select(permuted(F.col("id"), count, 6)).collect()]
        assert sum(a + 1 == b for a, b in zip(places, places[1:])) < 10


def test_walks_through_places_beyond_the_count(spark, monkeypatch):
    monkeypatch.setattr("cabgap.llm.sharding._grid", lambda count: (40, 40))
    places = [r[0] for r in spark.range(900).select(permuted(F.col("id"), 900, 5)).collect()]
    assert sorted(places) == list(range(900))


def test_shards_do_not_depend_on_the_layout(spark):
    docs = spark.range(1001).select(F.col("id").alias("doc_id"), F.lit("made-up text").alias("text"), F.lit(7).alias("slot"))
    one, other = (sorted(map(tuple, dealt(d, ["doc_id"], 24).collect())) for d in (docs.repartition(5), docs.coalesce(1)))
    assert one == other
    slots: dict[int, list[int]] = {}
    for _, _, shard, slot in one:
        slots.setdefault(shard, []).append(slot)
    assert sorted(map(len, slots.values())) == [41] * 7 + [42] * 17
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_written_shards_hold_every_text_in_slot_order(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    folder = work_folder(spark, "written")
    write_shards(docs, folder, 3)
    rows = spark.read.parquet(folder).select("*", F.input_file_name().alias("file"),
                                             F.monotonically_increasing_id().alias("at")).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == [(k, f"text {k}") for k in range(500)]
    assert {r.shard for r in rows} == {0, 1, 2}
    files: dict[str, list[int]] = {}
    for r in sorted(rows, key=lambda r: r["at"]):
        files.setdefault(r.file, []).append(r.slot)
    assert all(s == sorted(s) for s in files.values())
