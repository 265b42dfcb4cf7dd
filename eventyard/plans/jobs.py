"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

The folder holds the stored tables as ``<name>.parquet``. Jobs that write (the
ingest, worker, publisher, replay and upkeep runs) write their outputs below the
session's checkpoint folder, one fresh folder per run, and return a DataFrame
read back from what they wrote.

Where an operator needs a point in time (``as_of``) or a tenant, the job derives
it from the data: ``as_of`` is the latest time recorded in the table concerned,
and the tenant is the one with the most stored events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard import schemas
from eventyard.functions.json import json_prefix
from eventyard.operators import admission, delivery, outcomes, processing, recovery, reports, status, upkeep
from eventyard.operators.blind_spots import CONTENT, dedupe_blind_spots
from eventyard.operators.dedupe import (
    dedupe_against_ledger,
    dedupe_first_wins,
    dedupe_keys,
    dedupe_layers,
    idempotency_key_collisions,
    strategy_impact,
    with_fingerprints,
)
from eventyard.operators.envelope import normalize_envelopes, tenant_present, validate_envelopes
from eventyard.operators.payloads import payload_schema_profile
from eventyard.operators.retry_policy import retry_policy_impact
from eventyard.operators.store import EVENT_LOG_COLUMNS
from eventyard.plans import ingest as ingest_plan
from eventyard.plans import publisher, worker
from eventyard.plans.event_store import EventStore
from eventyard.plans.postings import run_postings
from eventyard.plans.storage import BatchWriter
from eventyard.session import configure, scratch_path, shuffles_released
from eventyard.sources.messages import decode_messages
from eventyard.sources.ndjson import ndjson_records
from eventyard.sources.tables import read_table
from eventyard.sources.uploads import RECORD_COLUMNS, parse_uploads
from eventyard.sources.xml import xml_records
from eventyard.streaming import jobs as streams
from eventyard.streaming.key_windows import latest_labels
from eventyard.streaming.landing import land_in_order


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, name)


def _latest(df: DataFrame, column: str):
    """The highest value of a column: one scalar computed on the cluster."""
    return df.agg(F.max(column)).first()[0]


def _busiest_tenant(event_log: DataFrame) -> str | None:
    row = event_log.groupBy("tenant_id").count().orderBy(F.col("count").desc(), "tenant_id").first()
    return row["tenant_id"] if row is not None else None


def _last_outbox_id(spark: SparkSession, folder: str) -> int:
    return _latest(_t(spark, folder, "outbox"), "outbox_id") or 0


def _writer(spark: SparkSession, label: str) -> BatchWriter:
    return BatchWriter(scratch_path(spark, label))


# ---------------------------------------------------------------- envelopes


def _normalized_requests(spark: SparkSession, folder: str, distinct: bool = False) -> DataFrame:
    requests = _t(spark, folder, "requests")
    if distinct:
        requests = requests.dropDuplicates(["arrival_seq"])
    valid = validate_envelopes(requests.where(tenant_present(F.col("tenant_id")))).where(F.col("is_valid"))
    return normalize_envelopes(valid, identity=["arrival_seq"])


def run_validate_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every request with its envelope issues; invalid rows go to a quarantine table."""
    validated = validate_envelopes(_t(spark, folder, "requests"))
    writer = _writer(spark, "validate")
    writer.write(
        "quarantine",
        validated.where(~F.col("is_valid")).select("arrival_seq", "tenant_id", "received_at", "body", "issue_fields"),
    )
    return validated.select("arrival_seq", "is_valid", "issue_fields")


def run_normalize_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized_requests(spark, folder).select(
        "arrival_seq", "tenant_id", "event_id", "type", "subject", "partition_key", "occurred_at",
        "occurred_at_text", "payload", "source", "schema_version", "spec_version", "correlation_id",
    )


def run_content_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return with_fingerprints(_normalized_requests(spark, folder)).select("arrival_seq", "hash")


def run_intent_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return with_fingerprints(_normalized_requests(spark, folder)).select(
        "arrival_seq", F.col("intent_hash")
    )


def run_dedupe_keys(spark: SparkSession, folder: str) -> DataFrame:
    keyed = dedupe_keys(with_fingerprints(_normalized_requests(spark, folder)))
    return keyed.select("arrival_seq", "tenant_id", "dedupe_key", "key_source")


def _keyed_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_keys(with_fingerprints(_normalized_requests(spark, folder, distinct=True)))


def _first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked arrivals; their keys are stored first, as ranking reads them twice."""
    keyed = _keyed_distinct(spark, folder).select("tenant_id", "dedupe_key", *ingest_plan.REQUEST_ORDER)
    return dedupe_first_wins(ingest_plan.checkpointed(keyed), ingest_plan.REQUEST_ORDER)


def run_dedupe_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    ranked = _first_wins(spark, folder)
    return ranked.select("arrival_seq", "tenant_id", "dedupe_key", F.col("rank").cast("int"), "decision")


def run_dedupe_layers(spark: SparkSession, folder: str) -> DataFrame:
    keyed = _keyed_distinct(spark, folder)
    layers = dedupe_layers(
        keyed.select("tenant_id", "dedupe_key", *ingest_plan.REQUEST_ORDER),
        _t(spark, folder, "key_ledger"),
        ingest_plan.REQUEST_ORDER,
    )
    return layers.select("arrival_seq", "tenant_id", "dedupe_key", "layer")


def run_dedupe_against_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-first arrivals checked against the ledger; new keys are appended to a ledger copy."""
    first = _first_wins(spark, folder).where(F.col("decision") == "accepted")
    ledger = _t(spark, folder, "key_ledger")
    checked = dedupe_against_ledger(first, ledger).select(
        "arrival_seq", "tenant_id", "dedupe_key", "is_new", "new_first_seen_at"
    )
    writer = _writer(spark, "ledger")
    writer.write("checked", checked)
    stored = writer.read(spark, "checked")
    writer.write(
        "key_ledger",
        stored.where("is_new").select("tenant_id", "dedupe_key", F.col("new_first_seen_at").alias("first_seen_at")),
    )
    return stored


def run_dedupe_strategy_impact(spark: SparkSession, folder: str) -> DataFrame:
    return strategy_impact(with_fingerprints(_normalized_requests(spark, folder, distinct=True)))


def run_dedupe_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that hide resends, over the requests and the stored events."""
    stored = _t(spark, folder, "event_log").dropna(subset=[*CONTENT, "payload"])
    stored = stored.select(*CONTENT, json_prefix(F.col("payload")).alias("payload_json"))
    return dedupe_blind_spots(_normalized_requests(spark, folder).select(*CONTENT, "payload_json").unionByName(stored))


def run_idempotency_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    rows = with_fingerprints(_normalized_requests(spark, folder, distinct=True))
    return idempotency_key_collisions(rows)


def run_canonicalize_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return upkeep.canonicalize_payloads(_t(spark, folder, "event_log")).select("event_pk", "canonical_payload", "changed")


# ---------------------------------------------------------------- admission


def run_check_tenants(spark: SparkSession, folder: str) -> DataFrame:
    return admission.check_tenants(_t(spark, folder, "requests")).select("arrival_seq", "tenant_id", "tenant_check")


def run_check_event_size(spark: SparkSession, folder: str) -> DataFrame:
    from eventyard.functions.json import parse_value, with_computed_once

    requests = with_computed_once(_t(spark, folder, "requests"), "parsed", parse_value(F.col("body")))
    return admission.check_event_size(requests).select("arrival_seq", "body_bytes", "too_large")


def run_tenant_quota(spark: SparkSession, folder: str) -> DataFrame:
    return admission.tenant_quota(_t(spark, folder, "requests")).select(
        "arrival_seq", "tenant_id", "minute_start", "n", "blocked", "remaining", "reset_seconds"
    )


def run_admin_quota(spark: SparkSession, folder: str) -> DataFrame:
    return admission.admin_quota(_t(spark, folder, "admin_log")).select(
        "arrival_seq", "minute_start", "n", "blocked", "remaining", "reset_seconds"
    )


def run_quota_windows(spark: SparkSession, folder: str) -> DataFrame:
    return admission.quota_windows(_t(spark, folder, "requests"))


# ---------------------------------------------------------------- ingest


def ingest_events_job(spark: SparkSession, folder: str, settings=None, writer: BatchWriter | None = None) -> DataFrame:
    """The whole single-event ingest, with its writes; returns the stored decisions."""
    settings = settings or ingest_plan.IngestSettings()
    writer = writer or _writer(spark, "ingest-events")
    decisions = ingest_plan.ingest_requests(
        _t(spark, folder, "requests"), _t(spark, folder, "key_ledger"), _t(spark, folder, "event_log"), settings,
        materialize=ingest_plan.staging_in(writer),
    )
    writer.write("decisions", decisions)
    stored = writer.read(spark, "decisions")
    ingest_plan.write_ingest_outputs(stored, writer, _last_outbox_id(spark, folder))
    return stored


def run_ingest_events_batch(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_events_job(spark, folder).select(*ingest_plan.DECISION_COLUMNS)


def run_daily_ingest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Requests ingested day by day into one lasting store, and what each day added to it.

    All days are delivered twice; the second delivery adds nothing.
    """
    requests = _t(spark, folder, "requests")
    store = EventStore(spark, scratch_path(spark, "event-store"))
    start = store.begin("start")
    for table in ("key_ledger", "event_log"):
        start.write(table, _t(spark, folder, table))
    start.commit()
    for _ in range(2):
        ingest_plan.daily_ingest(store, requests)
    return ingest_plan.daily_ingest_report(store)


def run_append_events(spark: SparkSession, folder: str) -> DataFrame:
    writer = _writer(spark, "append-events")
    ingest_events_job(spark, folder, writer=writer)
    return writer.read(spark, "event_log").select(*EVENT_LOG_COLUMNS)


def run_enqueue_outbox(spark: SparkSession, folder: str) -> DataFrame:
    writer = _writer(spark, "enqueue-outbox")
    ingest_events_job(spark, folder, writer=writer)
    return writer.read(spark, "outbox").select(
        "outbox_id", "tenant_id", "event_pk", "queue", "payload", "status", "attempts", "created_at"
    )


def run_event_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    stored = ingest_events_job(spark, folder)
    conflicts = stored.where((F.col("decision") == "accepted") & ~F.col("inserted"))
    return conflicts.select(
        "arrival_seq", "tenant_id", "event_id", "existing_event_pk",
        (F.col("hash") != F.col("existing_hash")).alias("content_differs"),
    )


def run_validation_issue_counts(spark: SparkSession, folder: str) -> DataFrame:
    validated = validate_envelopes(_t(spark, folder, "requests").dropDuplicates(["arrival_seq"]))
    return reports.validation_issue_counts(validated)


def ingest_uploads_job(spark: SparkSession, folder: str, settings=None, writer: BatchWriter | None = None) -> DataFrame:
    """The whole bulk-upload ingest, with its writes; returns the stored decisions."""
    settings = settings or ingest_plan.IngestSettings()
    writer = writer or _writer(spark, "ingest-uploads")
    uploads = _t(spark, folder, "uploads")
    writer.write("upload_gates", ingest_plan.upload_gates(uploads, settings))
    gates = writer.read(spark, "upload_gates")
    decisions = ingest_plan.ingest_uploads(
        uploads, _t(spark, folder, "key_ledger"), _t(spark, folder, "event_log"), settings,
        materialize=ingest_plan.staging_in(writer), gates=gates,
    )
    writer.write("decisions", decisions)
    stored = writer.read(spark, "decisions")
    ingest_plan.write_ingest_outputs(stored, writer, _last_outbox_id(spark, folder))
    writer.write("upload_summary", ingest_plan.upload_summary(stored, uploads, settings, gates))
    return stored


def run_ingest_uploads_batch(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_uploads_job(spark, folder).select(*ingest_plan.UPLOAD_DECISION_COLUMNS)


def run_upload_summary(spark: SparkSession, folder: str) -> DataFrame:
    writer = _writer(spark, "upload-summary")
    ingest_uploads_job(spark, folder, writer=writer)
    return writer.read(spark, "upload_summary")


def _all_decisions(spark: SparkSession, folder: str) -> DataFrame:
    events = ingest_events_job(spark, folder).select("tenant_id", "source_label", "decision", "dedupe_layer")
    uploads = ingest_uploads_job(spark, folder).select("tenant_id", "source_label", "decision", "dedupe_layer")
    return events.unionByName(uploads)


def run_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ingest_counts(_all_decisions(spark, folder))


def run_dedupe_hits(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dedupe_hits(_all_decisions(spark, folder))


def run_tenant_dedupe_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate shares per tenant and day over single events and upload records."""
    events = ingest_events_job(spark, folder).select("tenant_id", "received_at", "decision", "dedupe_layer")
    uploads = ingest_uploads_job(spark, folder).select("tenant_id", "received_at", "decision", "dedupe_layer")
    return reports.tenant_dedupe_ratio(events.unionByName(uploads))


def run_ndjson_records(spark: SparkSession, folder: str) -> DataFrame:
    return ndjson_records(_t(spark, folder, "uploads")).select("upload_id", "line_no", "record", "is_valid")


def run_xml_records(spark: SparkSession, folder: str) -> DataFrame:
    return xml_records(_t(spark, folder, "uploads")).select("upload_id", "record_no", "envelope", "is_valid")


def run_parse_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return parse_uploads(_t(spark, folder, "uploads")).select(*RECORD_COLUMNS)


def run_attach_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_plan.upload_records(_t(spark, folder, "uploads")).select(
        "upload_id", "record_no", "correlation_id", "upload_correlation_id", "ingested_at"
    )


def run_check_upload_size(spark: SparkSession, folder: str) -> DataFrame:
    records = parse_uploads(_t(spark, folder, "uploads"))
    return ingest_plan.check_upload_size(records).select(
        "upload_id", "record_no", "record_bytes", "running_bytes", "rejected"
    )


def run_approx_ledger_keys_per_tenant(spark: SparkSession, folder: str) -> DataFrame:
    arrivals = _keyed_distinct(spark, folder).select("tenant_id", "dedupe_key")
    return reports.approx_distinct_keys(_t(spark, folder, "key_ledger"), arrivals)


# ---------------------------------------------------------------- delivery


def _outbox_now(outbox: DataFrame):
    return _latest(outbox, "created_at")


def run_due_outbox(spark: SparkSession, folder: str) -> DataFrame:
    outbox = _t(spark, folder, "outbox")
    return delivery.due_outbox(outbox, _outbox_now(outbox)).select(
        "outbox_id", "tenant_id", "event_pk", "status", "reason", "created_at", "rank"
    )


def run_publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.publish_messages(_t(spark, folder, "outbox"))


def run_relay_outbox_batch(spark: SparkSession, folder: str) -> DataFrame:
    outbox = _t(spark, folder, "outbox")
    sent = publisher.run_publisher(outbox, _writer(spark, "relay"), _outbox_now(outbox))
    return sent.select("outbox_id", "topic", "key", "value", "headers", "published_at")


def run_reconcile_outbox(spark: SparkSession, folder: str) -> DataFrame:
    state = delivery.reconcile_outbox(_t(spark, folder, "outbox"), _t(spark, folder, "results"))
    writer = _writer(spark, "reconcile")
    writer.write("outbox_state", state)
    return writer.read(spark, "outbox_state")


def run_outbox_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.outbox_backlog(_t(spark, folder, "outbox"))


def run_publish_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.publish_throughput(_t(spark, folder, "results"))


# ---------------------------------------------------------------- processing


def _routed(spark: SparkSession, folder: str) -> DataFrame:
    return worker.process_messages(
        _t(spark, folder, "messages"), _t(spark, folder, "effects"), _t(spark, folder, "outcomes")
    )


def run_decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decode_messages(_t(spark, folder, "messages")).select(
        "msg_no", "topic", "valid", "reason_code", "event_pk", "tenant_id", "event_id", "type", "payload",
        "spec_version", "replay", "replay_mode", "outbox_id", "attempt",
    )


def run_check_business_rules(spark: SparkSession, folder: str) -> DataFrame:
    decoded = decode_messages(_t(spark, folder, "messages")).where("valid")
    return processing.check_business_rules(decoded).select(
        "msg_no", "event_pk", "type", "passes", "rule_reason", "rule_message"
    )


def run_classify_failures(spark: SparkSession, folder: str) -> DataFrame:
    return processing.classify_failures(_t(spark, folder, "outcomes")).select(
        "outbox_id", "attempt_number", "reason_code", "retryable", "message"
    )


def run_route_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return _routed(spark, folder).select(*worker.ROUTED_COLUMNS)


def run_retry_messages(spark: SparkSession, folder: str) -> DataFrame:
    return processing.retry_messages(_routed(spark, folder)).select(
        "msg_no", "outbox_id", "next_attempt", "delay_ms", "due_at",
        F.col("retry_topic").alias("topic"), "value", F.col("retry_headers").alias("headers"),
    )


def run_retry_policy_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What each retry limit would save or cost, over all recorded messages."""
    decoded = decode_messages(_t(spark, folder, "messages")).where("valid")
    return retry_policy_impact(processing.check_business_rules(decoded).where("passes"), _t(spark, folder, "outcomes"))


def run_due_retries(spark: SparkSession, folder: str) -> DataFrame:
    messages = _t(spark, folder, "messages")
    retries = processing.retry_messages(_routed(spark, folder))
    due = processing.due_retries(retries, _t(spark, folder, "attempts"), _latest(messages, "received_at"))
    return due.select(
        "msg_no", "outbox_id", "next_attempt", "delay_ms", "due_at",
        F.col("retry_topic").alias("topic"), "value", F.col("retry_headers").alias("headers"),
    )


def worker_job(spark: SparkSession, folder: str, writer: BatchWriter | None = None) -> DataFrame:
    writer = writer or _writer(spark, "worker")
    return worker.write_worker_outputs(_routed(spark, folder), writer)


def run_process_messages_batch(spark: SparkSession, folder: str) -> DataFrame:
    return worker_job(spark, folder).select(*worker.ROUTED_COLUMNS)


def run_custom_worker_run(spark: SparkSession, folder: str) -> DataFrame:
    """A second worker with its own rule and handler, which posts event amounts."""
    tables = [_t(spark, folder, name) for name in ("messages", "effects", "outcomes")]
    return run_postings(*tables, _writer(spark, "postings"))


def run_apply_effects(spark: SparkSession, folder: str) -> DataFrame:
    writer = _writer(spark, "effects")
    worker_job(spark, folder, writer)
    return writer.read(spark, "effects")


def run_record_attempts(spark: SparkSession, folder: str) -> DataFrame:
    writer = _writer(spark, "attempts")
    worker_job(spark, folder, writer)
    return writer.read(spark, "attempts")


def run_dead_letter_messages(spark: SparkSession, folder: str) -> DataFrame:
    writer = _writer(spark, "dead-letters")
    worker_job(spark, folder, writer)
    return writer.read(spark, "dead_letters")


def run_retry_cycle_until_settled(spark: SparkSession, folder: str) -> DataFrame:
    return worker.retry_cycle_until_settled(
        _t(spark, folder, "messages"), _t(spark, folder, "effects"), _t(spark, folder, "outcomes")
    )


# ---------------------------------------------------------------- status and recovery


def _status_inputs(spark: SparkSession, folder: str):
    return _t(spark, folder, "event_log"), _t(spark, folder, "attempts"), _t(spark, folder, "replays")


def run_current_status(spark: SparkSession, folder: str) -> DataFrame:
    current = status.current_status(*_status_inputs(spark, folder))
    writer = _writer(spark, "current-status")
    writer.write("current_status", current)
    return writer.read(spark, "current_status")


def run_event_history(spark: SparkSession, folder: str) -> DataFrame:
    return status.event_history(_t(spark, folder, "event_log"), _t(spark, folder, "attempts")).select(
        "event_pk", "tenant_id", "event_id", "type", "processing_status", "attempt_count", "attempts"
    )


def _lookup_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids to look up: every stored event's internal key and producer id, and the
    events named by replay requests, some of which are unknown."""
    events = _t(spark, folder, "event_log")
    return (
        events.select(F.col("event_pk").alias("id"))
        .unionByName(events.select(F.col("event_id").alias("id")))
        .unionByName(_t(spark, folder, "replays").select(F.col("event_pk").alias("id")))
    )


def run_lookup_events(spark: SparkSession, folder: str) -> DataFrame:
    return status.lookup_events(_t(spark, folder, "event_log"), _lookup_ids(spark, folder))


def run_event_status_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return status.event_status_lookup(*_status_inputs(spark, folder), _lookup_ids(spark, folder))


def run_current_dlq_events(spark: SparkSession, folder: str) -> DataFrame:
    return status.current_dlq_events(*_status_inputs(spark, folder))


def run_status_summary_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    return status.status_summary_by_tenant(*_status_inputs(spark, folder))


def run_select_for_replay(spark: SparkSession, folder: str) -> DataFrame:
    events = _t(spark, folder, "event_log")
    return recovery.select_for_replay(events, _busiest_tenant(events)).select(
        "event_pk", "tenant_id", "type", "processing_status", "occurred_at", "rank"
    )


def _write_replay(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    writer = _writer(spark, label)
    writer.write("replayed", rows)
    stored = writer.read(spark, "replayed")
    writer.write(
        "outbox",
        stored.select(
            "outbox_id", "tenant_id", "event_pk", "queue", "payload", "status", "attempts",
            F.lit(None).cast("string").alias("last_error"), F.lit(None).cast("timestamp").alias("next_attempt_at"),
            F.lit(None).cast("string").alias("lock_owner"), F.lit(None).cast("timestamp").alias("lock_acquired_at"),
            "created_at", F.lit(None).cast("timestamp").alias("published_at"),
        ),
    )
    writer.write(
        "transitions",
        stored.where(F.col("sets_status").isNotNull()).select(
            "event_pk", F.col("sets_status").alias("status"), F.lit(None).cast("string").alias("error"),
            F.col("created_at").alias("at"),
        ),
    )
    return stored


def run_replay_events(spark: SparkSession, folder: str) -> DataFrame:
    rows = recovery.replay_events(
        _t(spark, folder, "replays"), _t(spark, folder, "event_log"), _last_outbox_id(spark, folder)
    )
    return _write_replay(spark, rows, "replay").select(
        "request_id", "outbox_id", "event_pk", "tenant_id", "mode", "queue", "status", "attempts",
        "created_at", "payload", "sets_status",
    )


def run_replay_events_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    events = _t(spark, folder, "event_log")
    rows = recovery.replay_events_by_filter(
        events, _busiest_tenant(events), request_id="replay-by-filter", as_of=_latest(events, "updated_at"),
        last_id=_last_outbox_id(spark, folder),
    )
    return _write_replay(spark, rows, "replay-filter").select(
        "event_pk", "outbox_id", "tenant_id", "mode", "status", "created_at", "payload", "sets_status"
    )


def run_retry_dead_letter_events(spark: SparkSession, folder: str) -> DataFrame:
    events = _t(spark, folder, "event_log")
    rows = recovery.retry_dead_letter_events(
        events, _t(spark, folder, "outbox"), _latest(events, "updated_at"), last_id=_last_outbox_id(spark, folder)
    )
    return _write_replay(spark, rows, "dlq-retry").select(
        "event_pk", "tenant_id", "outbox_id", "status", "created_at", "payload", "sets_status"
    )


def run_rebuild_key_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the stored events; those that the ledger lacks are added to it."""
    events = _t(spark, folder, "event_log")
    writer = _writer(spark, "rebuild-ledger")
    writer.write("keys", recovery.rebuilt_keys(events, _t(spark, folder, "key_ledger")))
    keys = writer.read(spark, "keys")
    writer.write("key_ledger", keys.where("not in_ledger").select("tenant_id", "dedupe_key", "first_seen_at"))
    writer.write("without_key", recovery.events_without_key(events))
    return keys


def run_payload_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return payload_schema_profile(_t(spark, folder, "event_log"))


def run_prune_key_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Retention: write the surviving keys as the new ledger and a one-row report of
    the cutoff and the kept and removed counts; return the survivors."""
    ledger = _t(spark, folder, "key_ledger")
    as_of = _latest(ledger, "first_seen_at")
    writer = _writer(spark, "prune")
    writer.write("key_ledger", upkeep.prune_key_ledger(ledger, as_of))
    report = upkeep.ledger_retention_summary(ledger, as_of).agg(
        F.first("cutoff").alias("cutoff"), F.sum("kept").alias("kept"), F.sum("removed").alias("removed")
    )
    writer.write("retention_report", report)
    return writer.read(spark, "key_ledger")


def run_backfill_legacy_rows(spark: SparkSession, folder: str) -> DataFrame:
    writer = _writer(spark, "backfill")
    writer.write("event_log", upkeep.backfill_legacy_events(_t(spark, folder, "event_log")))
    writer.write("outbox", upkeep.backfill_legacy_outbox(_t(spark, folder, "outbox")))
    return writer.read(spark, "event_log").select("event_pk", "subject", "partition_key", "spec_version")


# ---------------------------------------------------------------- reports


def run_dlq_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dlq_reasons(_t(spark, folder, "attempts"))


def run_retry_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.retry_counts(_t(spark, folder, "attempts"), _t(spark, folder, "event_log"))


def run_dlq_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dlq_counts(_t(spark, folder, "attempts"), _t(spark, folder, "event_log"))


def run_unsettled_events(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.unsettled_events(*[_t(spark, folder, name) for name in ("event_log", "outbox", "attempts")])


def run_time_to_effect(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.time_to_effect(*[_t(spark, folder, name) for name in ("event_log", "outbox", "attempts")])


def run_applied_amounts_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.applied_amounts_monthly(_t(spark, folder, "event_log"), _t(spark, folder, "effects"))


def run_dlq_size(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dlq_size(_t(spark, folder, "attempts"))


def run_ingest_latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ingest_latency_histogram(_t(spark, folder, "requests"), _t(spark, folder, "uploads"))


def run_worker_latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worker_latency_histogram(_t(spark, folder, "attempts"), _t(spark, folder, "event_log"))


def run_approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_latency_quantiles(_t(spark, folder, "attempts"), _t(spark, folder, "event_log"))


def run_replay_effect_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.replay_effect_audit(
        _t(spark, folder, "replays"), _t(spark, folder, "event_log"), _t(spark, folder, "attempts"),
        _t(spark, folder, "effects"),
    )


def run_effect_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.effect_integrity_audit(
        _t(spark, folder, "effects"), _t(spark, folder, "event_log"), _t(spark, folder, "attempts")
    )


# ---------------------------------------------------------------- streaming

MICRO_BATCHES = 4


def _replay(spark: SparkSession, folder: str, table: str, order: list[str], start: Callable) -> None:
    """Replay a table in arrival order: land a range, let the stream take it, land the next.

    ``start(source)`` starts the checkpointed query, which goes on where it stopped.
    """
    source = scratch_path(spark, f"landing-{table}")
    rows = _t(spark, folder, table)
    land_in_order(rows, source, order, MICRO_BATCHES, lambda: start(source).awaitTermination())


def _run_ingest_stream(spark: SparkSession, folder: str) -> str:
    root = scratch_path(spark, "stream-ingest")
    ledger, events = _t(spark, folder, "key_ledger"), _t(spark, folder, "event_log")
    _replay(
        spark, folder, "requests", ingest_plan.REQUEST_ORDER,
        lambda source: streams.stream_ingest(
            spark, source, schemas.REQUESTS, ledger, events, f"{root}/out", f"{root}/checkpoint", files_per_batch=None
        ),
    )
    return f"{root}/out"


def run_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out = _run_ingest_stream(spark, folder)
    return spark.read.parquet(f"{out}/decisions").select(*ingest_plan.DECISION_COLUMNS)


def run_stream_metrics(spark: SparkSession, folder: str) -> DataFrame:
    decisions = f"{_run_ingest_stream(spark, folder)}/decisions"
    root = scratch_path(spark, "stream-metrics")
    streams.stream_metrics(spark, decisions, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return streams.metrics_result(spark, f"{root}/out")


def run_stream_ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "stream-uploads")
    ledger, events = _t(spark, folder, "key_ledger"), _t(spark, folder, "event_log")
    _replay(
        spark, folder, "uploads", ["received_at", "upload_id"],
        lambda source: streams.stream_ingest_uploads(
            spark, source, schemas.UPLOADS, ledger, events, f"{root}/out", f"{root}/checkpoint", files_per_batch=None
        ),
    )
    return spark.read.parquet(f"{root}/out/decisions").select(*ingest_plan.UPLOAD_DECISION_COLUMNS)


def run_stream_quota(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "stream-quota")
    _replay(
        spark, folder, "requests", ingest_plan.REQUEST_ORDER,
        lambda source: streams.stream_quota(
            spark, source, schemas.REQUESTS, f"{root}/out", f"{root}/checkpoint", files_per_batch=None
        ),
    )
    return streams.quota_result(spark, f"{root}/out").select(
        "tenant_id", "window_start", "window_end", "requests", "admitted", "blocked"
    )


def run_stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "stream-dedupe")
    _replay(
        spark, folder, "requests", ingest_plan.REQUEST_ORDER,
        lambda source: streams.stream_dedupe(
            spark, source, schemas.REQUESTS, f"{root}/out", f"{root}/checkpoint", files_per_batch=None
        ),
    )
    return latest_labels(spark, f"{root}/out")


def run_stream_relay(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "stream-relay")
    _replay(
        spark, folder, "outbox", ["created_at", "outbox_id"],
        lambda source: streams.stream_relay(
            spark, source, schemas.OUTBOX, f"{root}/sink", f"{root}/checkpoint", files_per_batch=None
        ),
    )
    return (
        spark.read.schema(f"{streams.OUTBOX_MESSAGES}")
        .parquet(f"{root}/sink")
        .select("outbox_id", "topic", "key", "value", "headers")
    )


def run_stream_process(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "stream-process")
    effects, outcomes = _t(spark, folder, "effects"), _t(spark, folder, "outcomes")
    _replay(
        spark, folder, "messages", ["received_at", "topic", "value"],
        lambda source: streams.stream_process(
            spark, source, schemas.MESSAGES, effects, outcomes, f"{root}/out", f"{root}/checkpoint", files_per_batch=None
        ),
    )
    return spark.read.parquet(f"{root}/out/routed").select(*worker.ROUTED_COLUMNS)


# ---------------------------------------------------------------- end to end and upkeep reports


def run_gateway_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The whole gateway driven to rest; the publisher runs at the latest request or upload time."""
    from eventyard.plans.gateway import run_gateway

    requests = _t(spark, folder, "requests")
    uploads = _t(spark, folder, "uploads")
    times = [t for t in [_latest(requests, "received_at"), _latest(uploads, "received_at")] if t is not None]
    as_of = max(times) if times else None
    writer = _writer(spark, "gateway")
    with shuffles_released(spark):
        final = run_gateway(
            requests, uploads, _t(spark, folder, "key_ledger"), _t(spark, folder, "event_log"),
            _t(spark, folder, "outbox"), _t(spark, folder, "attempts"), _t(spark, folder, "effects"),
            _t(spark, folder, "outcomes"), _t(spark, folder, "replays"), writer, as_of,
        )
        writer.write("final", final)
    return writer.read(spark, "final")


def run_ledger_retention_summary(spark: SparkSession, folder: str) -> DataFrame:
    ledger = _t(spark, folder, "key_ledger")
    return upkeep.ledger_retention_summary(ledger, _latest(ledger, "first_seen_at"))


def run_outbox_backlog_age(spark: SparkSession, folder: str) -> DataFrame:
    outbox = _t(spark, folder, "outbox")
    return delivery.outbox_backlog_age(outbox, _outbox_now(outbox))
