"""Content, intent and idempotency fingerprints.

Each fingerprint is the lower-case hex SHA-256 of a compact JSON object whose keys
come in a fixed order. The payload is embedded as canonical JSON (keys sorted at
every depth), so payload key order never changes a digest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventyard.functions.json import js_trim, json_prefix

# Keys of the content fingerprint, in order.
CONTENT_KEYS = [
    "tenantId", "type", "occurredAt", "payload", "source",
    "schemaVersion", "specVersion", "subject", "partitionKey",
]
# Keys of the intent fingerprint, in order; occurredAt is appended when event time counts.
INTENT_KEYS = [
    "tenantId", "type", "subject", "partitionKey", "source",
    "schemaVersion", "specVersion", "payload",
]

# Normalized column behind each fingerprint key. The payload is a variant column
# so that it is embedded as JSON rather than as a quoted string.
_COLUMN_OF_KEY = {
    "tenantId": "tenant_id",
    "type": "type",
    "occurredAt": "occurred_at_text",
    "payload": "payload_json",
    "source": "source",
    "schemaVersion": "schema_version",
    "specVersion": "spec_version",
    "subject": "subject",
    "partitionKey": "partition_key",
}


def _sha_of_object(keys: list[str]) -> Column:
    pairs = []
    for key in keys:
        pairs += [F.lit(key), F.col(_COLUMN_OF_KEY[key])]
    return F.sha2(F.to_json(F.named_struct(*pairs)), 256)


def payload_json(payload_text: Column) -> Column:
    """The payload text as a variant, for embedding into a fingerprint."""
    return json_prefix(payload_text)


def content_hash() -> Column:
    """Content fingerprint of a normalized row with a ``payload_json`` variant column."""
    return _sha_of_object(CONTENT_KEYS)


def intent_hash(include_occurred_at: bool = False) -> Column:
    """Intent fingerprint: the business content, without event time by default."""
    return _sha_of_object(INTENT_KEYS + (["occurredAt"] if include_occurred_at else []))


def idempotency_given(key: Column) -> Column:
    """A caller's key counts when it is non-null and not the empty string."""
    return key.isNotNull() & (key != "")


def normalized_idempotency_key(key: Column) -> Column:
    """The caller's key trimmed and lower-cased, so case and padding do not matter."""
    return F.lower(js_trim(key))


def idempotency_hash(tenant_id: Column, key: Column) -> Column:
    """SHA-256 of ``{"tenantId":...,"idempotencyKey":...}`` with the normalized key."""
    obj = F.named_struct(
        F.lit("tenantId"), tenant_id,
        F.lit("idempotencyKey"), normalized_idempotency_key(key),
    )
    return F.sha2(F.to_json(obj), 256)
