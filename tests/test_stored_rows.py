"""What an ingest run stores, and how rows are shared out on the way."""

from __future__ import annotations

import os

from tests.helpers import empty_event_log, empty_ledger, envelope, requests_df

from eventyard.plans.ingest import ingest_requests, staging_in
from eventyard.plans.storage import BatchWriter


def test_only_invalid_requests_keep_their_raw_text(spark, tmp_path):
    # Bodies are made up for the test, the second one broken on purpose.
    requests = requests_df(spark, [{"body": envelope(eventId="e1", subject="s1")}, {"body": '{"eventId": "e2"'}])
    writer = BatchWriter(str(tmp_path))
    ingest_requests(requests, empty_ledger(spark), empty_event_log(spark), materialize=staging_in(writer))
    kept = {r["gate"]: r["body"] for r in writer.read(spark, "staged").collect()}
    assert kept == {None: None, "invalid": '{"eventId": "e2"'}


def test_tables_are_written_with_strong_compression(spark, tmp_path):
    folder = BatchWriter(str(tmp_path)).write("numbers", spark.range(10))
    files = [name for name in os.listdir(folder) if name.endswith(".parquet")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_staged_rows_hold_only_what_later_steps_read(spark, tmp_path):
    requests = requests_df(spark, [{"body": envelope(eventId="e1", subject="s1"), "idempotency_key": "k1"}])
    writer = BatchWriter(str(tmp_path))
    decided = ingest_requests(requests, empty_ledger(spark), empty_event_log(spark), materialize=staging_in(writer)).first()
    staged = writer.read(spark, "staged")
    assert not {"latency_ms", "endpoint", "idempotency_key", "body_bytes", "too_large"} & set(staged.columns)
    assert [decided["hash"], decided["dedupe_key"]] == list(staged.select("hash", "dedupe_key").first())
