"""Boundary cases of the gateway rules, one rule each."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventyard.functions.json import parse_value, with_computed_once
from eventyard.operators.admission import check_event_size
from eventyard.operators.dedupe import dedupe_layers
from eventyard.operators.envelope import validate_envelopes
from eventyard.operators.processing import business_rule_reason
from eventyard.plans.ingest import ingest_requests
from eventyard.schemas import  KEY_LEDGER, OUTBOX, UPLOADS
from tests.helpers import at, empty, empty_event_log, empty_ledger, envelope, requests_df


def _issues(spark, bodies):
    df = requests_df(spark, [{"body": b} for b in bodies])
    return [r["issue_fields"] for r in validate_envelopes(df).orderBy("arrival_seq").collect()]


def test_bodies_that_are_not_one_object_are_invalid(spark):
    assert _issues(spark, ['{"a":1} x', "42", "null", "", "[{}]", '{"a":']) == [["body"]] * 6


def test_payload_absent_is_invalid_and_null_is_valid(spark):
    absent, null = _issues(spark, [envelope(payload=...), envelope(payload=None)])
    assert absent == ["payload"] and null == []


def test_empty_id_null_source_numeric_subject_are_invalid(spark):
    assert _issues(spark, [envelope(eventId=""), envelope(source=None), envelope(subject=12)]) == [
        ["eventId"], ["source"], ["subject"],
    ]


def test_event_time_must_be_a_real_utc_instant(spark):
    bodies = [
        envelope(occurredAt="2026-01-01T00:00:00+01:00"),
        envelope(occurredAt="2026-01-01"),
        envelope(occurredAt="2026-02-30T00:00:00Z"),
        envelope(occurredAt="2026-01-01T00:00:00Z"),
    ]
    assert _issues(spark, bodies) == [["occurredAt"], ["occurredAt"], ["occurredAt"], []]


def test_size_cap_counts_utf8_bytes_and_the_cap_passes(spark):
    text = json.dumps({"p": "é" * 10}, ensure_ascii=False, separators=(",", ":"))
    size = len(text.encode())
    df = requests_df(spark, [{"body": text}, {"body": text + " "}])
    df = with_computed_once(df, "parsed", parse_value(F.col("body")))
    at_cap = check_event_size(df, max_bytes=size).collect()
    assert [(r["body_bytes"], r["too_large"]) for r in at_cap] == [(size, False), (size, False)]
    assert [r["too_large"] for r in check_event_size(df, max_bytes=size - 1).collect()] == [True, True]


def test_same_content_for_two_tenants_is_accepted_twice(spark):
    df = requests_df(spark, [{"body": envelope(), "tenant_id": "a"}, {"body": envelope(), "tenant_id": "b"}])
    decided = ingest_requests(df, empty_ledger(spark), empty_event_log(spark)).collect()
    assert [r["decision"] for r in decided] == ["accepted", "accepted"]


def test_ttl_layers_days_0_6_8_9(spark):
    rows = [("t", "k", at(days=d), i) for i, d in enumerate([0, 6, 8, 9], start=1)]
    df = spark.createDataFrame(rows, "tenant_id string, dedupe_key string, received_at timestamp, arrival_seq bigint")
    out = dedupe_layers(df, empty(spark, KEY_LEDGER), ["received_at", "arrival_seq"]).orderBy("arrival_seq").collect()
    assert [r["layer"] for r in out] == ["accepted", "recent", "durable", "recent"]


def test_ttl_layers_with_ledger_key_and_window_end(spark):
    rows = [("t", "k", at(days=d), i) for i, d in enumerate([0, 7, 7.5], start=1)]
    df = spark.createDataFrame(rows, "tenant_id string, dedupe_key string, received_at timestamp, arrival_seq bigint")
    ledger = spark.createDataFrame([("t", "k", at(days=-100))], KEY_LEDGER)
    out = dedupe_layers(df, ledger, ["received_at", "arrival_seq"]).orderBy("arrival_seq").collect()
    assert [r["layer"] for r in out] == ["durable", "durable", "recent"]


def test_reused_event_id_with_new_payload_is_accepted_not_inserted(spark):
    df = requests_df(spark, [{"body": envelope()}, {"body": envelope(payload={"amount": 11})}])
    decided = ingest_requests(df, empty_ledger(spark), empty_event_log(spark)).orderBy("arrival_seq").collect()
    assert [(r["decision"], r["inserted"]) for r in decided] == [("accepted", True), ("accepted", False)]
    assert decided[0]["event_pk"] == decided[1]["event_pk"]


def test_payment_amount_must_be_a_json_number(spark):
    rows = [('{"amount":"12"}',), ('{"amount":-1}',), ("null",), ('{"amount":null}',)]
    df = spark.createDataFrame(rows, "p string").withColumn("v", F.parse_json("p"))
    reasons = [r[0] for r in df.select(business_rule_reason(F.lit("PAYMENT"), F.col("v"))).collect()]
    assert reasons == ["INVALID_PAYMENT_PAYLOAD", None, "INVALID_PAYMENT_PAYLOAD", "INVALID_PAYMENT_PAYLOAD"]


def _message(event_pk, attempt, outbox_id=7, received=at(0)):
    body = {
        "eventPk": event_pk, "tenantId": "t", "eventId": "e", "type": "SALE", "subject": "s",
        "partitionKey": "s", "source": "api", "schemaVersion": "1.0.0", "hash": "h" * 64,
        "correlationId": "c", "occurredAt": "2026-01-01T00:00:00Z", "payload": {"amount": 1},
    }
    headers = {"attempt": str(attempt), "outboxId": str(outbox_id)}
    return ("events.main", "s", json.dumps(body), headers, received)


MESSAGE_DDL = "topic string, key string, value string, headers map<string,string>, received_at timestamp"


def _event(pk, occurred, status="DLQ", updated=at(0)):
    return (pk, "t", pk, "SALE", "s", "s", occurred, "x", "{}", "api", "1.0.0", "1.0", "h", "c", status, None,
            at(0), updated, None)


@pytest.mark.parametrize("ttl_days", [7, 0.5])
def test_layers_equal_a_walk_over_each_key(spark, small_folder, ttl_days):
    from eventyard.plans import jobs

    keyed = jobs._keyed_distinct(spark, small_folder).select("tenant_id", "dedupe_key", "received_at", "arrival_seq")
    ledger = jobs._t(spark, small_folder, "key_ledger")
    known = {(r["tenant_id"], r["dedupe_key"]) for r in ledger.collect()}
    expected, starts = {}, {}
    ttl = dt.timedelta(days=ttl_days)
    for r in sorted(keyed.collect(), key=lambda r: (r["received_at"], r["arrival_seq"])):
        key = (r["tenant_id"], r["dedupe_key"])
        if key in starts and r["received_at"] < starts[key] + ttl:
            expected[r["arrival_seq"]] = "recent"
        else:
            expected[r["arrival_seq"]] = "durable" if key in known else "accepted"
            starts[key] = r["received_at"]
            known.add(key)
    found = dedupe_layers(keyed, ledger, ["received_at", "arrival_seq"], int(ttl.total_seconds())).collect()
    assert len(found) == len(expected) and {r["arrival_seq"]: r["layer"] for r in found} == expected


def test_layers_continue_open_windows(spark):
    rows = [("t", "k", at(days=d), i) for i, d in enumerate([0, 6, 8, 9, 15, 16, 30], start=1)]
    rows += [(None, "k", at(days=0), 8), (None, "k", at(days=1), 9)]
    df = spark.createDataFrame(rows, "tenant_id string, dedupe_key string, received_at timestamp, arrival_seq bigint")
    windows = spark.createDataFrame([("t", "k", at(days=-3))], "tenant_id string, dedupe_key string, window_start timestamp")
    out = dedupe_layers(df, empty(spark, KEY_LEDGER), ["received_at", "arrival_seq"], open_windows=windows)
    layers = [r["layer"] for r in out.orderBy("arrival_seq").collect()]
    assert layers == ["recent", "durable", "recent", "recent", "durable", "recent", "durable", "accepted", "recent"]
    assert dedupe_layers(df.limit(0), empty(spark, KEY_LEDGER), ["received_at", "arrival_seq"]).count() == 0


def test_lineage_prefers_the_record_then_the_upload(spark):
    from eventyard.plans.ingest import upload_records

    # made-up correlation ids for the test
    body = '{"correlationId":"  own-1 "}\n{"correlationId":"   "}\n{"x":1}'
    uploads = spark.createDataFrame(
        [("u1", at(0), "t", "  up-1  ", None, body, 1.0), ("u2", at(1), "t", " ", None, '{"x":1}', 1.0)], UPLOADS
    )
    rows = {(r["upload_id"], r["record_no"]): r for r in upload_records(uploads).collect()}
    assert rows[("u1", 1)]["correlation_id"] == "  own-1 "
    assert rows[("u1", 2)]["correlation_id"] == "up-1"
    assert rows[("u1", 3)]["correlation_id"] == "up-1"
    assert rows[("u1", 1)]["upload_correlation_id"] == "up-1"
    derived = rows[("u2", 1)]
    assert derived["correlation_id"] and derived["upload_correlation_id"]
    assert derived["ingested_at"] == at(1)
