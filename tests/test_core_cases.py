"""Core cases: fingerprints, dedupe keys, quota state, outbox states and the ingest-to-processing path."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventyard.operators.admission import quota_state
from eventyard.operators.dedupe import dedupe_keys, with_fingerprints
from eventyard.operators.envelope import normalize_envelopes, validate_envelopes
from eventyard.plans.ingest import ingest_requests
from eventyard.schemas import OUTBOX
from tests.helpers import at, empty, envelope, requests_df

CONTENT_VECTOR = "969f9bdbb201d17ff3cce3e7eef8c657d0aeacfc21912078a39939763e22c77f"
INTENT_VECTOR = "73f46ff9dc48a01e6d3f10bb4db85682d3736f092e232d87aa282bc1944ac0da"
CALLER_KEY_VECTOR = "4a57cabe7ff9e6e7babeea77534797449c03a35f116214d41892e27929268cd9"


def _keyed(spark, rows, strategy="intent"):
    df = requests_df(spark, rows)
    valid = validate_envelopes(df).where("is_valid")
    normalized = normalize_envelopes(valid, identity=["arrival_seq"])
    return dedupe_keys(with_fingerprints(normalized), strategy).orderBy("arrival_seq").collect()


def test_hash_ignores_key_order_aliases_and_correlation(spark):
    rows = [
        {"body": envelope(payload={"b": 2, "a": 1}), "correlation_id": "corr-1"},
        {
            "body": envelope(eventType=..., type="SALE", subject=..., entityId="order-1", payload={"a": 1, "b": 2}),
            "correlation_id": "corr-2",
        },
    ]
    first, second = _keyed(spark, rows)
    assert first["hash"] == second["hash"] == CONTENT_VECTOR
    assert first["partition_key"] == second["partition_key"] == "order-1"


def test_intent_hash_vector(spark):
    (row,) = _keyed(spark, [{"body": envelope()}])
    assert row["intent_hash"] == INTENT_VECTOR
    assert row["dedupe_key"] == INTENT_VECTOR and row["key_source"] == "intent"


def test_caller_key_ignores_event_hash(spark):
    rows = [
        {"body": envelope(payload={"amount": 1}), "idempotency_key": "IDEMP-KEY"},
        {"body": envelope(payload={"amount": 2}), "idempotency_key": " idemp-key "},
    ]
    first, second = _keyed(spark, rows)
    assert first["hash"] != second["hash"]
    assert first["dedupe_key"] == second["dedupe_key"] == CALLER_KEY_VECTOR
    assert len(first["dedupe_key"]) == 64 and first["key_source"] == "idempotency"


def test_default_key_ignores_correlation(spark):
    rows = [{"body": envelope(), "correlation_id": "corr-1"}, {"body": envelope(), "correlation_id": "corr-2"}]
    first, second = _keyed(spark, rows)
    assert first["dedupe_key"] == second["dedupe_key"]


def _quota(spark, count, second, limit):
    rows = [{"received_at": at(second), "body": "{}"} for _ in range(count)]
    df = requests_df(spark, rows)
    state = quota_state(df, limit, ["tenant_id"], ["received_at", "arrival_seq"])
    return state.orderBy(F.col("n").desc()).first()


def test_rate_limit_remaining_and_reset(spark):
    # 2026-01-01T00:00:00 is a whole minute, so second 120 of the epoch lines up the same way.
    row = _quota(spark, 70, 120, 100)
    assert (row["n"], row["remaining"], row["reset_seconds"], row["blocked"]) == (70, 30, 60, False)


def test_rate_limit_blocks_past_limit(spark):
    row = _quota(spark, 101, 121, 100)
    assert (row["remaining"], row["blocked"]) == (0, True)


def test_rate_limit_at_limit_is_not_blocked(spark):
    row = _quota(spark, 100, 0, 100)
    assert (row["remaining"], row["blocked"]) == (0, False)


def _outbox_row(spark, outbox_id, status):
    return spark.createDataFrame(
        [(outbox_id, "tenant-a", "pk", "events.main", "{}", status, 0, None, None, "w", at(0), at(0), None)], OUTBOX
    )
