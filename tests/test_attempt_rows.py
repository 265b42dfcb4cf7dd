"""Attempt rows and duplicate counts on small inputs, with the expected rows written out."""

from __future__ import annotations

from tests.helpers import at

from eventyard.operators.processing import record_attempts
from eventyard.operators.reports import dedupe_hits

ROUTED = (
    "valid boolean, topic string, received_at timestamp, value string, attempt int, msg_no long, outbox_id string, tenant_id string, "
    "event_pk string, status string, reason_code string, error_message string, duration double"
)


def test_each_valid_message_gives_one_attempt_row(spark):
    rows = [
        (True, "events.main", at(1), "{}", 2, 1, "7", "a", "e1", "RETRY", "TRANSIENT_ERROR", "slow", 12.9),
        (True, "events.main", at(1), "{}", 2, 2, "x7", "a", "e1", "SUCCESS", "PROCESSED", None, None),
        (False, "events.main", at(2), "?", None, 3, None, None, None, "DLQ", "INVALID_ENVELOPE", None, None),
    ]
    routed = spark.createDataFrame(rows, ROUTED)
    found = record_attempts(routed, "w").orderBy("status").collect()
    assert [tuple(r)[1:] for r in found] == [
        (7, "a", "e1", "w", 2, "RETRY", "TRANSIENT_ERROR", "slow", 12, at(1)),
        (None, "a", "e1", "w", 2, "SUCCESS", "PROCESSED", None, 0, at(1)),
    ]
    ids = [r["attempt_id"] for r in found]
    assert len(set(ids)) == 2 and ids == [r["attempt_id"] for r in record_attempts(routed, "w").orderBy("status").collect()]


def test_duplicates_are_counted_by_tenant_and_layer(spark):
    rows = [("a", "duplicate", "recent"), ("a", "duplicate", "recent"), ("a", "duplicate", "durable"), ("b", "accepted", None)]
    found = dedupe_hits(spark.createDataFrame(rows, "tenant_id string, decision string, dedupe_layer string")).collect()
    assert {tuple(r) for r in found} == {("a", "recent", 2), ("a", "durable", 1)}
