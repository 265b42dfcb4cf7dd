"""A worker with a rule and a handler of its own. All messages are made up for the test."""

from __future__ import annotations

import json

from eventyard.plans.postings import run_postings
from eventyard.plans.storage import BatchWriter
from eventyard.schemas import EFFECTS, MESSAGES, OUTCOMES
from tests.helpers import at


def message(event_pk, payload, seconds, event_type="SALE", attempt="1"):
    body = {
        "eventPk": event_pk, "eventId": event_pk, "tenantId": "t", "type": event_type, "subject": "s", "partitionKey": "s",
        "occurredAt": "2026-01-01T00:00:00Z", "payload": payload, "source": "api", "schemaVersion": "1", "hash": "h", "correlationId": "c",
    }
    return ("events.main", "s", json.dumps(body), {"attempt": attempt, "outboxId": "1"}, at(seconds))


def test_each_event_is_posted_once_within_the_limit(spark, tmp_path):
    messages = spark.createDataFrame(
        [
            message("a", {"amount": 10_000, "currency": "EUR"}, 1), message("a", {"amount": 10_000}, 2),
            message("b", {"amount": 10_000.5}, 3), message("c", {"amount": "12", "currency": 5}, 4),
            message("d", {"amount": 1}, 5, "OTHER"), message("e", {"amount": 1}, 6, attempt="abc"),
        ],
        MESSAGES,
    )
    others = spark.createDataFrame([("t", "a", "worker-default", "h", at())], EFFECTS)
    nothing = spark.createDataFrame([], OUTCOMES)
    writer = BatchWriter(str(tmp_path / "one"))
    found = run_postings(messages, others, nothing, writer)
    assert sorted(map(tuple, found.drop("event_pk").collect())) == [
        (1, "SUCCESS", "PROCESSED", 10_000.0, "EUR"), (2, "SUCCESS", "IDEMPOTENT_SKIP", None, None),
        (3, "DLQ", "AMOUNT_ABOVE_LIMIT", None, None), (4, "SUCCESS", "PROCESSED", None, None),
        (5, "DLQ", "UNSUPPORTED_EVENT_TYPE", None, None), (6, "DLQ", "INVALID_ENVELOPE", None, None),
    ]
    dead = {r["msg_no"]: r["headers"] for r in writer.read(spark, "dead_letters").collect()}
    assert dead[3]["error"] == "payload.amount is above 10000"
    assert dead[6]["attempt"] == "1" and "tenantId" not in dead[6]
    effects = others.union(writer.read(spark, "effects"))
    again = run_postings(messages, effects, nothing, BatchWriter(str(tmp_path / "two")))
    assert again.where("reason_code = 'PROCESSED'").count() == 0
