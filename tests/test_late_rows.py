"""Rows that reach a stream days late still count, and windows from earlier runs stay open."""

from __future__ import annotations

from datetime import datetime, timedelta

from eventyard import schemas
from eventyard.operators.dedupe import dedupe_layers
from eventyard.session import scratch_path
from eventyard.streaming import jobs as streams

START = datetime(2026, 1, 10, 12)


def test_quota_counts_a_row_nine_days_late(spark):
    source, root = scratch_path(spark, "late"), scratch_path(spark, "late-out")
    batches = [[(1, START), (2, START + timedelta(seconds=5))], [(3, START - timedelta(days=9)), (1, START)]]
    for batch in batches:
        rows = [(seq, at, "acme", None, None, "{}", "/v1/events", 1.0) for seq, at in batch]
        spark.createDataFrame(rows, schemas.REQUESTS).coalesce(1).write.mode("append").parquet(source)
        streams.stream_quota(spark, source, schemas.REQUESTS, root, f"{root}/checkpoint").awaitTermination()
    counts = {r["window_start"]: r["requests"] for r in streams.quota_result(spark, root).collect()}
    assert sorted(counts.values()) == [1, 2]


def test_window_of_an_earlier_run_stays_open_across_buckets(spark):
    arrivals = spark.createDataFrame(
        [("t", "k", START + timedelta(days=2), 1), ("t", "k", START + timedelta(days=6.5), 2), ("t", "k", START + timedelta(days=8), 3)],
        "tenant_id string, dedupe_key string, received_at timestamp, arrival_seq long",
    )
    opened = spark.createDataFrame([("t", "k", START)], "tenant_id string, dedupe_key string, window_start timestamp")
    ledger = spark.createDataFrame([("t", "k")], "tenant_id string, dedupe_key string")
    found = dedupe_layers(arrivals, ledger, ["received_at", "arrival_seq"], open_windows=opened)
    assert [r["layer"] for r in found.orderBy("arrival_seq").collect()] == ["recent", "recent", "durable"]
