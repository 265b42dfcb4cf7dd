"""Reports on other retry limits and on fields that hide resends, against plain walks over the same rows."""

from __future__ import annotations

import json
import random
from datetime import datetime

from pyspark.sql import functions as F

from eventyard.functions.json import parse_object
from eventyard.operators.blind_spots import CONTENT, dedupe_blind_spots
from eventyard.operators.processing import BACKOFF_MS
from eventyard.operators.retry_policy import retry_policy_impact
from eventyard.schemas import OUTCOMES


def test_retry_limits_equal_a_walk_over_each_delivery(spark):
    draw = random.Random(2)
    # Made-up handler errors: transient ones are retryable, schema errors final.
    errors = {(o, n): draw.choice(["transient", "transient", "schema"]) for o in range(12) for n in range(1, 9) if draw.random() < 0.8}
    given = {"finished_at": datetime(2026, 1, 1), "duration_ms": 1.0}
    columns = [part.split()[0] for part in OUTCOMES.split(", ")]
    rows = [tuple((given | {"outbox_id": o, "attempt_number": n, "error_kind": kind}).get(c) for c in columns) for (o, n), kind in errors.items()]
    deliveries = [(str(o), n) for o in range(14) for n in (1, 1, 3)]
    found = retry_policy_impact(spark.createDataFrame(deliveries, "outbox_id string, attempt int"), spark.createDataFrame(rows, OUTCOMES), [1, 2, 5, 10])
    for row in found.collect():
        ends, retries, waited = {"succeeded": 0, "final_errors": 0, "exhausted": 0}, 0, 0
        for outbox, number in deliveries:
            while errors.get((int(outbox), number)) == "transient" and number < row["max_attempts"]:
                waited += BACKOFF_MS[min(number, len(BACKOFF_MS)) - 1]
                retries, number = retries + 1, number + 1
            error = errors.get((int(outbox), number))
            ends["succeeded" if error is None else "final_errors" if error == "schema" else "exhausted"] += 1
        assert row.asDict() == {"max_attempts": row["max_attempts"], "deliveries": len(deliveries), **ends, "retries": retries, "wait_ms": waited}
    assert found.count() == 4
    nothing = retry_policy_impact(spark.createDataFrame([], "outbox_id string, attempt int"), spark.createDataFrame([], OUTCOMES), [1, 2])
    assert [tuple(r) for r in nothing.orderBy("max_attempts").collect()] == [(1, 0, 0, 0, 0, 0, 0), (2, 0, 0, 0, 0, 0, 0)]


def test_fields_that_hide_resends_equal_a_comparison_of_all_contents(spark):
    draw = random.Random(3)
    payloads = [{k: draw.choice([1, "1", None, [2]]) for k in "abc" if draw.random() < 0.8} for _ in range(60)]
    texts = [json.dumps(p) for p in payloads] + ["{}", "[1]", "7", None, '{"b": 1, "a": "x"}', '{"a":"x","b":1}']
    rows = [("acme", "SALE", None if i % 2 else "s", "p", "web", "1", "1.0", text) for i, text in enumerate(texts)]
    events = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*CONTENT, "payload"]))
    found = dedupe_blind_spots(events.withColumn("payload_json", parse_object(F.col("payload")))).collect()
    contents = {(i % 2, json.dumps(json.loads(t), sort_keys=True)) for i, t in enumerate(texts) if t and t[0] == "{"}
    expected = {}
    for field in "abc":
        groups = {}
        for subject, text in contents:
            payload = json.loads(text)
            if field in payload:
                value = json.dumps(payload.pop(field))
                groups.setdefault((subject, json.dumps(payload, sort_keys=True)), set()).add(value)
        sizes = [len(values) for values in groups.values() if len(values) > 1]
        if sizes:
            expected[field] = (len(sizes), sum(sizes) - len(sizes))
    assert {r["field"]: (r["groups"], r["missed"]) for r in found} == expected
