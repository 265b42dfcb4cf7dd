"""Dedupe decisions on small inputs, with the expected rows written out."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.helpers import at, empty_ledger

from eventyard.operators.dedupe import dedupe_against_ledger, dedupe_first_wins, dedupe_layers, idempotency_key_collisions
from eventyard.session import configure

ARRIVALS = "tenant_id string, dedupe_key string, received_at timestamp, arrival_seq long"


def test_first_arrival_of_each_tenant_and_key_wins(spark):
    rows = [("a", "k", at(5), 1), ("a", "k", at(3), 2), ("a", "k", at(3), 3), ("b", "k", at(9), 4), ("a", "m", at(1), 5)]
    found = dedupe_first_wins(spark.createDataFrame(rows, ARRIVALS), ["received_at", "arrival_seq"]).collect()
    assert {r["arrival_seq"]: (r["rank"], r["decision"]) for r in found} == {
        1: (3, "duplicate"), 2: (1, "accepted"), 3: (2, "duplicate"), 4: (1, "accepted"), 5: (1, "accepted")
    }


def test_only_keys_new_to_the_ledger_are_added(spark):
    arrivals = spark.createDataFrame([("a", "k", at(5), 1), ("b", "k", at(6), 2), ("a", "m", at(7), 3)], ARRIVALS)
    # The ledger names one key twice, which must not double its arrival.
    ledger = spark.createDataFrame([("a", "k", at(0)), ("a", "k", at(1))], "tenant_id string, dedupe_key string, first_seen_at timestamp")
    found = dedupe_against_ledger(arrivals, ledger).orderBy("arrival_seq").collect()
    assert [(r["arrival_seq"], r["is_new"], r["new_first_seen_at"]) for r in found] == [(1, False, None), (2, True, at(6)), (3, True, at(7))]
    assert dedupe_against_ledger(arrivals, empty_ledger(spark)).where("is_new").count() == 3


def test_caller_keys_reused_for_other_content(spark):
    rows = [("a", "key-1", "x", at(1)), ("a", "key-1", "y", at(4)), ("a", "key-2", "x", at(2)), ("a", "key-2", "x", at(3)), ("b", "key-1", "x", at(5)), ("a", None, "z", at(6))]
    events = spark.createDataFrame(rows, "tenant_id string, idempotency_key string, intent_hash string, received_at timestamp")
    found = [tuple(r) for r in idempotency_key_collisions(events).collect()]
    assert found == [("a", "key-1", 2, 2, at(1), at(4))]


def _stored_arrivals(spark, folder):
    rows = [("a", "k", at(days=0), 1), ("a", "k", at(days=6), 2), ("a", "k", at(days=8), 3), ("a", "k", at(days=9), 4)]
    spark.createDataFrame(rows, ARRIVALS).write.parquet(folder)
    return configure(spark).read.parquet(folder)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranks_of_stored_arrivals_are_not_broadcast_by_a_guessed_size(spark, tmp_path):
    ranked = dedupe_first_wins(_stored_arrivals(spark, str(tmp_path / "arrivals")), ["received_at", "arrival_seq"])
    assert "Broadcast" not in _plan(ranked)
    assert {r["arrival_seq"]: r["rank"] for r in ranked.collect()} == {1: 1, 2: 2, 3: 3, 4: 4}


def test_ledger_keys_are_not_broadcast_by_a_guessed_size(spark, tmp_path):
    arrivals = _stored_arrivals(spark, str(tmp_path / "arrivals"))
    ledger = arrivals.select("tenant_id", "dedupe_key")
    checked = dedupe_against_ledger(arrivals, ledger)
    assert "Broadcast" not in _plan(checked)
    assert not checked.where("is_new").count()


def test_layers_tell_windows_and_tenants_apart(spark, tmp_path):
    arrivals = _stored_arrivals(spark, str(tmp_path / "arrivals"))
    arrivals = arrivals.union(spark.createDataFrame([(None, "k", at(1), 5), (None, "k", at(2), 6), ("b", "k", at(3), 7)], ARRIVALS))
    ledger = spark.createDataFrame([("b", "k"), ("b", "k")], "tenant_id string, dedupe_key string")
    found = dedupe_layers(arrivals, ledger, ["received_at", "arrival_seq"]).collect()
    assert {r["arrival_seq"]: r["layer"] for r in found} == {
        1: "accepted", 2: "recent", 3: "durable", 4: "recent", 5: "accepted", 6: "recent", 7: "durable"
    }
    assert len(found) == 7


def test_labels_without_keys(spark):
    """Made-up arrivals: keys seen before, twice within a window, and again after it."""
    days = [(0, "a"), (1, "a"), (9, "a"), (2, "b"), (3, "c")]
    rows = [("t", key, datetime(2024, 1, 1) + timedelta(days=day), n) for n, (day, key) in enumerate(days)]
    arrivals = spark.createDataFrame(rows, ARRIVALS)
    ledger = spark.createDataFrame([("t", "b")], "tenant_id string, dedupe_key string")
    labels = dedupe_layers(arrivals, ledger, ["received_at", "arrival_seq"], keep_keys=False)
    assert labels.columns == ["arrival_seq", "layer"]
    assert dict(labels.collect()) == {0: "accepted", 1: "recent", 2: "durable", 3: "durable", 4: "accepted"}
