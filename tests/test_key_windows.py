"""Dedupe windows carried between micro-batches give the labels of one walk over all arrivals."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from eventyard.operators.dedupe import dedupe_layers
from eventyard.session import scratch_path
from eventyard.streaming.key_windows import KEY_WINDOWS, KEYED_ARRIVALS, label_batch, latest_labels

START = datetime(2026, 1, 10, 12)
TTL = 100


def test_labels_of_late_rows_and_copies_equal_one_walk(spark):
    draw = random.Random(5)
    times = sorted(draw.randint(0, 900) for _ in range(120))
    rows = [(i, "acme", f"k{draw.randint(0, 7)}", START + timedelta(seconds=at)) for i, at in enumerate(times)]
    batches = [rows[i : i + 30] for i in range(0, 120, 30)]
    # Some rows come a batch late, one comes very late, and some come twice.
    batches[1].append(batches[0].pop(4))
    batches[3] += [batches[0].pop(2), batches[2][5], batches[0][0]]
    root = scratch_path(spark, "key-windows")
    for number, batch in enumerate(batches):
        label_batch(spark.createDataFrame(batch, KEYED_ARRIVALS), root, number, TTL)
    found = {r["arrival_seq"]: r["recent"] for r in latest_labels(spark, root).collect()}
    everything = spark.createDataFrame(rows, KEYED_ARRIVALS)
    layers = dedupe_layers(everything, everything.limit(0), ["received_at", "arrival_seq"], TTL).collect()
    assert found == {r["arrival_seq"]: r["layer"] == "recent" for r in layers}
    # A batch that runs again changes nothing.
    label_batch(spark.createDataFrame(batches[3], KEYED_ARRIVALS), root, 3, TTL)
    assert {r["arrival_seq"]: r["recent"] for r in latest_labels(spark, root).collect()} == found


def test_ended_windows_leave_the_state(spark):
    root = scratch_path(spark, "key-windows")
    for number, (key, at) in enumerate([("old", 0), ("next", 150), ("last", 201)]):
        row = (number, "acme", key, START + timedelta(seconds=at))
        label_batch(spark.createDataFrame([row], KEYED_ARRIVALS), root, number, TTL)
    live = spark.read.schema(KEY_WINDOWS).parquet(f"{root}/windows/batch_id=2").collect()
    assert {r["dedupe_key"] for r in live} == {"next", "last"}
