"""Small input builders for operator tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from eventyard.schemas import EVENT_LOG, KEY_LEDGER, REQUESTS

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def at(seconds: float = 0, days: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds, days=days)


def envelope(**fields) -> dict:
    """A base event (made up for the tests); keyword arguments override or add members."""
    base = {
        "eventId": "evt-1",
        "eventType": "SALE",
        "subject": "order-1",
        "occurredAt": "2026-01-01T00:00:00.000Z",
        "payload": {"amount": 10},
        "source": "api",
        "schemaVersion": "1.0.0",
        "specVersion": "1.0",
    }
    for key, value in fields.items():
        if value is ...:
            base.pop(key, None)
        else:
            base[key] = value
    return base


def requests_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Requests from dicts with optional keys; ``body`` may be a dict (serialized) or text."""
    out = []
    for i, row in enumerate(rows, start=1):
        body = row.get("body")
        if isinstance(body, dict):
            body = json.dumps(body)
        out.append(
            (
                row.get("arrival_seq", i),
                row.get("received_at", at(i)),
                row.get("tenant_id", "tenant-a"),
                row.get("correlation_id"),
                row.get("idempotency_key"),
                body,
                row.get("endpoint", "/v1/events"),
                row.get("latency_ms", 1.0),
            )
        )
    return spark.createDataFrame(out, REQUESTS)


def empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def empty_ledger(spark: SparkSession) -> DataFrame:
    return empty(spark, KEY_LEDGER)


def empty_event_log(spark: SparkSession) -> DataFrame:
    return empty(spark, EVENT_LOG)
