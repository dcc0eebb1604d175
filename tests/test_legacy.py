"""Legacy headerless layouts: exact round trip, and lines of other field counts dropped."""

from __future__ import annotations

import os
import tempfile

from cabgap.sources.legacy import read_layout, write_layout


def test_round_trip_and_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(1000010001, 12, 3), (2000020002, 0, 7), (3000030003, 5, None)]
    df = spark.createDataFrame(rows, "bbl bigint, free_minutes bigint, demand bigint")
    write_layout(df, f"{folder}/good", "lot_metrics")
    back = sorted(tuple(r) for r in read_layout(spark, f"{folder}/good", "lot_metrics").collect())
    assert back == sorted(rows)
    os.makedirs(f"{folder}/bad")
    with open(f"{folder}/bad/part.csv", "w") as f:
        f.write("1,2,3\n1,2\n1,2,3,4\nx,2,3\n\n")
    got = [tuple(r) for r in read_layout(spark, f"{folder}/bad", "lot_metrics").collect()]
    assert sorted(got, key=str) == sorted([(1, 2, 3), (None, 2, 3)], key=str)
