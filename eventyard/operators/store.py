"""Building rows of the stored tables: events, ledger keys and outbox messages.

The tables are append-only facts; current state is always a query over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.functions.ids import ids_after, uuid_from
from eventyard.functions.json import json_prefix

MAIN_QUEUE = "events.main"
EVENT_LOG_COLUMNS = [
    "event_pk", "tenant_id", "event_id", "type", "subject", "partition_key", "occurred_at",
    "occurred_at_text", "payload", "source", "schema_version", "spec_version", "hash",
    "correlation_id", "processing_status", "last_error", "created_at", "updated_at", "processed_at",
]
OUTBOX_COLUMNS = [
    "outbox_id", "tenant_id", "event_pk", "queue", "payload", "status", "attempts", "last_error",
    "next_attempt_at", "lock_owner", "lock_acquired_at", "created_at", "published_at",
]


def new_event_pk(tenant_id: Column, event_id: Column) -> Column:
    """Internal event key: a UUID-shaped digest of (tenant, event id), unique per stored event."""
    return uuid_from(F.lit("event_pk"), tenant_id, event_id)


def resolve_event_ids(accepted: DataFrame, event_log: DataFrame, order: list[str]) -> DataFrame:
    """Decide which accepted arrivals insert an event.

    An arrival inserts when its (tenant, event id) is neither stored nor taken by an
    earlier accepted arrival of the batch. Others keep the existing event's key.
    Adds ``inserted``, ``event_pk``, ``existing_event_pk`` and ``existing_hash``.

    The first claim of each id is found with a partial aggregate and joined back,
    so an id reused by very many arrivals is never gathered into one task.
    """
    identity = [c for c in order if c != "received_at"]
    stored = event_log.select(
        "tenant_id",
        "event_id",
        F.col("event_pk").alias("_stored_pk"),
        F.col("hash").alias("_stored_hash"),
    )
    firsts = accepted.groupBy("tenant_id", "event_id").agg(
        F.min_by(F.struct(*identity, "hash"), F.struct(*order)).alias("_first")
    )
    is_first = F.lit(True)
    for c in identity:
        is_first = is_first & (F.col(c) == F.col(f"_first.{c}"))
    own_pk = new_event_pk(F.col("tenant_id"), F.col("event_id"))
    return (
        accepted.join(firsts, ["tenant_id", "event_id"], "left")
        .join(stored, ["tenant_id", "event_id"], "left")
        .withColumn("inserted", F.col("_stored_pk").isNull() & is_first)
        .withColumn("event_pk", F.coalesce(F.col("_stored_pk"), own_pk))
        .withColumn("existing_event_pk", F.when(~F.col("inserted"), F.col("event_pk")))
        .withColumn(
            "existing_hash",
            F.when(~F.col("inserted"), F.coalesce(F.col("_stored_hash"), F.col("_first.hash"))),
        )
        .drop("_stored_pk", "_stored_hash", "_first")
    )


def event_rows(inserted: DataFrame) -> DataFrame:
    """Stored event rows (status RECEIVED) for newly inserted arrivals."""
    return inserted.select(
        "event_pk", "tenant_id", "event_id", "type", "subject", "partition_key", "occurred_at",
        "occurred_at_text", "payload", "source", "schema_version", "spec_version", "hash",
        "correlation_id",
        F.lit("RECEIVED").alias("processing_status"),
        F.lit(None).cast("string").alias("last_error"),
        F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("processed_at"),
    )


def event_message(extra: list[tuple[str, Column]] | None = None) -> Column:
    """The queue body of a stored event: its fields plus ``eventPk``, as compact JSON.

    The payload is embedded as JSON. ``extra`` adds replay tags.
    """
    pairs: list[Column] = []
    for key, col in [
        ("eventPk", F.col("event_pk")),
        ("eventId", F.col("event_id")),
        ("tenantId", F.col("tenant_id")),
        ("type", F.col("type")),
        ("subject", F.col("subject")),
        ("partitionKey", F.col("partition_key")),
        ("occurredAt", F.col("occurred_at_text")),
        ("payload", json_prefix(F.col("payload"))),
        ("source", F.col("source")),
        ("schemaVersion", F.col("schema_version")),
        ("specVersion", F.col("spec_version")),
        ("hash", F.col("hash")),
        ("correlationId", F.col("correlation_id")),
        *(extra or []),
    ]:
        pairs += [F.lit(key), col]
    return F.to_json(F.named_struct(*pairs))


def outbox_rows(
    events: DataFrame,
    outbox_id: Column,
    created_at: Column,
    payload: Column | None = None,
    queue: str = MAIN_QUEUE,
) -> DataFrame:
    """PENDING outbox rows for events, in the stored outbox layout."""
    return events.select(
        outbox_id.alias("outbox_id"),
        "tenant_id",
        "event_pk",
        F.lit(queue).alias("queue"),
        (payload if payload is not None else event_message()).alias("payload"),
        F.lit("PENDING").alias("status"),
        F.lit(0).alias("attempts"),
        F.lit(None).cast("string").alias("last_error"),
        F.lit(None).cast("timestamp").alias("next_attempt_at"),
        F.lit(None).cast("string").alias("lock_owner"),
        F.lit(None).cast("timestamp").alias("lock_acquired_at"),
        created_at.alias("created_at"),
        F.lit(None).cast("timestamp").alias("published_at"),
    )


def enqueue_outbox(new_events: DataFrame, last_id: int = 0) -> DataFrame:
    """One PENDING main-queue outbox row per newly inserted event, with ids above ``last_id``."""
    return outbox_rows(new_events, ids_after(last_id), F.col("created_at"))


def ledger_rows(accepted: DataFrame) -> DataFrame:
    """New durable keys: one per accepted arrival, first seen at its arrival."""
    return accepted.select("tenant_id", "dedupe_key", F.col("received_at").alias("first_seen_at"))
