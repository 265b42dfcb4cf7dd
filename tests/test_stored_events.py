"""Reports on stored events and keys, with rows made up for the tests."""

from __future__ import annotations

import json
from collections import Counter

from eventyard.operators.dedupe import strategy_impact, with_fingerprints
from eventyard.operators.envelope import normalize_envelopes, validate_envelopes
from eventyard.operators.payloads import payload_schema_profile
from eventyard.session import configure
from eventyard.schemas import EVENT_LOG, REQUESTS
from tests.helpers import at, envelope


def stored(spark, *rows):
    """Events with the given columns; all others have usual values."""
    usual = dict(
        tenant_id="t", type="SALE", subject="s", partition_key="s", payload="{}", source="api",
        schema_version="1", spec_version="1", created_at=at(),
    )
    names = [column.split()[0] for column in EVENT_LOG.split(", ")]
    return spark.createDataFrame([tuple((usual | row).get(name) for name in names) for row in rows], EVENT_LOG)


def walk(value, path=""):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    if kind == "object":
        for key, member in value.items():
            yield from walk(member, path + "/" + key.replace("~", "~0").replace("/", "~1"))
    if kind == "array":
        for element in value:
            yield from walk(element, path + "/~*")


def test_payload_profile_equals_a_walk_over_each_payload(spark):
    payloads = [
        '{"items":[{"sku":"A"},{"sku":1},[]],"a/b~":{"":null}}', '{"items":{}, "x": true}', "[1.5, 2, \"\"]", "7", "null",
        '{"a":1,"a":"last"}', "{broken", None, "", "[" * 6 + "]" * 6,
    ]
    configure(spark)
    found = payload_schema_profile(stored(spark, *[{"payload": p, "schema_version": v} for p in payloads for v in ("1", None)])).collect()
    expected = Counter()
    for text in payloads:
        try:
            expected.update(set(walk(json.loads(text))))
        except (TypeError, ValueError):
            expected["", "invalid"] += 1
    for version in ("1", None):
        assert {(r["path"], r["json_type"]): r["events"] for r in found if r["schema_version"] == version} == expected
    assert {r["total"] for r in found} == {len(payloads)}
    assert payload_schema_profile(stored(spark).limit(0)).count() == 0


def test_strategies_differ_by_event_time_only(spark):
    bodies = [
        ("t", None, envelope(occurredAt="2026-01-01T00:00:00Z")), ("t", None, envelope(occurredAt="2026-01-02T00:00:00Z")),
        ("t", None, envelope(occurredAt="2026-01-02T00:00:00Z", eventId="other")), ("t", "key", envelope()),
        ("t", " KEY ", envelope(payload={"amount": 5})), ("u", None, envelope()),
    ]
    rows = [(i, at(), tenant, None, key, json.dumps(body), "/v1/events", 1.0) for i, (tenant, key, body) in enumerate(bodies)]
    requests = validate_envelopes(spark.createDataFrame(rows, REQUESTS))
    found = strategy_impact(with_fingerprints(normalize_envelopes(requests, ["arrival_seq"])))
    assert sorted(map(tuple, found.collect())) == [("t", 5, 2, 3, 1), ("u", 1, 1, 1, 0)]
