"""Properties of whole jobs on the test tables."""

from __future__ import annotations

import os
import tempfile

from eventyard.plans import ingest as ingest_plan
from eventyard.plans.storage import BatchWriter
from eventyard.schemas import REQUESTS
from eventyard.sources.tables import read_table


def _tables(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def test_ingesting_twice_adds_nothing(spark, tiny_folder):
    requests, ledger, events = _tables(spark, tiny_folder, "requests", "key_ledger", "event_log")
    writer = BatchWriter(tempfile.mkdtemp(prefix="twice-"))
    first = ingest_plan.ingest_requests(requests, ledger, events, materialize=ingest_plan.staging_in(writer))
    writer.write("decisions", first)
    stored = writer.read(spark, "decisions")
    ingest_plan.write_ingest_outputs(stored, writer)
    ledger2 = ledger.unionByName(writer.read(spark, "key_ledger"))
    events2 = events.unionByName(writer.read(spark, "event_log"))
    second = ingest_plan.ingest_requests(requests, ledger2, events2).cache()
    assert second.where("decision = 'accepted'").count() == 0
    accepted_before = stored.where("decision = 'accepted'").select("arrival_seq")
    again = second.join(accepted_before, "arrival_seq").groupBy("decision").count().collect()
    assert [r["decision"] for r in again] == ["duplicate"]


def test_every_distinct_request_gets_one_decision(spark, small_folder):
    requests, ledger, events = _tables(spark, small_folder, "requests", "key_ledger", "event_log")
    decided = ingest_plan.ingest_requests(requests, ledger, events)
    distinct = requests.select("arrival_seq").distinct().count()
    assert decided.count() == distinct
    assert decided.select("arrival_seq").distinct().count() == distinct


def test_partitioning_changes_nothing(spark, tiny_folder):
    requests, ledger, events = _tables(spark, tiny_folder, "requests", "key_ledger", "event_log")
    cols = ingest_plan.DECISION_COLUMNS

    def decided(parts):
        rows = ingest_plan.ingest_requests(requests.repartition(parts), ledger, events).select(*cols).collect()
        return sorted(map(tuple, rows), key=repr)

    assert decided(1) == decided(7)


def test_rerunning_a_batch_writes_nothing_twice(spark, tiny_folder):
    writer = BatchWriter(tempfile.mkdtemp(prefix="rerun-"), "3")
    first = spark.createDataFrame([(1, "a")], "n int, s string")
    writer.write("facts", first)
    writer.write("facts", spark.createDataFrame([(2, "b"), (3, "c")], "n int, s string"))
    assert [tuple(r) for r in writer.read(spark, "facts").collect()] == [(1, "a")]
