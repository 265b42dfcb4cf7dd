"""Explicit schemas of the stored tables and raw inputs, as DDL strings.

Readers take these strings directly (``spark.read.schema(ddl)``). Payloads are
kept as JSON text at rest; nothing is ever inferred.
"""

from __future__ import annotations

REQUESTS = (
    "arrival_seq bigint, received_at timestamp, tenant_id string, correlation_id string, "
    "idempotency_key string, body string, endpoint string, latency_ms double"
)
UPLOADS = (
    "upload_id string, received_at timestamp, tenant_id string, correlation_id string, "
    "content_type string, body string, latency_ms double"
)
EVENT_LOG = (
    "event_pk string, tenant_id string, event_id string, type string, subject string, "
    "partition_key string, occurred_at timestamp, occurred_at_text string, payload string, "
    "source string, schema_version string, spec_version string, hash string, "
    "correlation_id string, processing_status string, last_error string, "
    "created_at timestamp, updated_at timestamp, processed_at timestamp"
)
KEY_LEDGER = (
    "tenant_id string, dedupe_key string, first_seen_at timestamp")
OUTBOX = (
    "outbox_id bigint, tenant_id string, event_pk string, queue string, payload string, "
    "status string, attempts int, last_error string, next_attempt_at timestamp, "
    "lock_owner string, lock_acquired_at timestamp, created_at timestamp, published_at timestamp"
)
ATTEMPTS = (
    "attempt_id bigint, outbox_id bigint, tenant_id string, event_pk string, worker string, "
    "attempt_number int, status string, reason_code string, error_message string, "
    "duration_ms int, created_at timestamp"
)
EFFECTS = (
    "tenant_id string, event_pk string, worker string, effect_hash string, created_at timestamp"
)
MESSAGES = (
    "topic string, key string, value string, headers map<string,string>, received_at timestamp"
)
RESULTS = (
    "outbox_id bigint, batch_id bigint, success boolean, error string, "
    "batch_started_at timestamp, finished_at timestamp"
)
OUTCOMES = (
    "outbox_id bigint, attempt_number int, error_kind string, reason_code string, "
    "retryable boolean, error_message string, issues array<string>, duration_ms double, "
    "finished_at timestamp"
)
REPLAYS = (
    "request_id string, event_pk string, mode string, requested_at timestamp")
ADMIN_LOG = (
    "arrival_seq bigint, received_at timestamp, authorized boolean, endpoint string"
)
SHARED_EVENTS = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
)

# Decisions of earlier ingest runs, as later runs read them.
REQUEST_DECISIONS = (
    "arrival_seq bigint, tenant_id string, received_at timestamp, decision string, dedupe_layer string, "
    "dedupe_key string, event_pk string, inserted boolean, event_id string, hash string"
)

TABLES = {
    "requests": REQUESTS,
    "uploads": UPLOADS,
    "event_log": EVENT_LOG,
    "key_ledger": KEY_LEDGER,
    "outbox": OUTBOX,
    "attempts": ATTEMPTS,
    "effects": EFFECTS,
    "messages": MESSAGES,
    "results": RESULTS,
    "outcomes": OUTCOMES,
    "replays": REPLAYS,
    "admin_log": ADMIN_LOG,
    "events": SHARED_EVENTS,
}

# Normalized envelope columns, in the order the operators emit them.
NORMALIZED_COLUMNS = [
    "event_id", "tenant_id", "type", "subject", "partition_key", "occurred_at",
    "occurred_at_text", "payload", "source", "schema_version", "spec_version", "correlation_id",
]
