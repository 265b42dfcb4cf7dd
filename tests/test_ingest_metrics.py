"""Counts of ingest outcomes over a few decided requests."""

from __future__ import annotations

from tests.helpers import at, empty_event_log, empty_ledger, envelope, requests_df

from eventyard.operators.reports import ingest_metrics
from eventyard.plans.ingest import ingest_requests


def test_every_outcome_is_counted(spark):
    # Bodies are made up for the test, the broken one on purpose.
    rows = [
        {"body": envelope(eventId="e1", subject="s1")},
        {"body": envelope(eventId="e1", subject="s1"), "received_at": at(60)},
        {"body": envelope(eventId="e1", subject="s1"), "received_at": at(days=8)},
        {"body": '{"eventId": "e2"'},
        {"body": envelope(eventId="e3", subject=...)},
        {"body": envelope(eventId="e4", eventType="UNKNOWN_TYPE")},
        {"body": envelope(eventId="e5", eventType="PAYMENT", payload={"amount": "not-number"})},
    ]
    decided = ingest_requests(requests_df(spark, rows), empty_ledger(spark), empty_event_log(spark))
    assert {r["metric"]: r["value"] for r in ingest_metrics(decided).collect()} == {
        "arrivals": 7, "malformed": 1, "no_subject": 1, "duplicates": 2, "durable": 1,
        "accepted": 3, "unsupported_event_type": 1, "invalid_payment_payload": 1,
    }
