"""Column functions against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from eventyard.functions.positions import positions


def _rows(n: int, seed: int = 7):
    rng = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    out = []
    for i in range(n):
        group = "hot" if rng.random() < 0.5 else f"g{rng.randint(0, 20)}"
        # many rows share a second, some share a timestamp exactly
        at = base + dt.timedelta(seconds=rng.randint(0, 180), microseconds=rng.choice([0, 0, rng.randint(0, 999_999)]))
        out.append((group, at, i))
    return out


def test_positions_equal_row_number(spark):
    df = spark.createDataFrame(_rows(3000), "g string, t timestamp, seq bigint")
    got = positions(df, ["g"], ["t", "seq"], "n").select("seq", "n")
    want = df.select("seq", F.row_number().over(Window.partitionBy("g").orderBy("t", "seq")).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
