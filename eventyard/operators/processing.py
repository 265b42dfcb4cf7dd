"""Worker-side processing: business rules, failure classification and routing.

A delivered message is routed, first match wins:

====================================  =========  =======================  ============
Condition                             Attempt    Reason                   Event status
====================================  =========  =======================  ============
effect already applied                SUCCESS    IDEMPOTENT_SKIP          COMPLETED
unsupported type                      DLQ        UNSUPPORTED_EVENT_TYPE   DLQ
PAYMENT without numeric amount        DLQ        INVALID_PAYMENT_PAYLOAD  DLQ
no handler error                      SUCCESS    PROCESSED                COMPLETED
error not retryable                   DLQ        its code                 DLQ
retryable, attempt < max              RETRY      its code                 FAILED
retryable otherwise                   DLQ        RETRY_EXHAUSTED          DLQ
====================================  =========  =======================  ============
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.functions.json import field, is_number

# Event types the worker handles; matched exactly, case and white space included.
SUPPORTED_TYPES = ["SALE", "INVOICE", "PAYMENT", "REFUND", "SHIPMENT"]
UNSUPPORTED_TYPE = "UNSUPPORTED_EVENT_TYPE"
INVALID_PAYMENT = "INVALID_PAYMENT_PAYLOAD"
INVALID_PAYMENT_MESSAGE = "PAYMENT requires numeric payload.amount"
UNSUPPORTED_TYPE_MESSAGE = "Unsupported event type: "
UNKNOWN_ERROR_MESSAGE = "Unknown worker error"
DEFAULT_WORKER = "worker-default"
DEFAULT_MAX_ATTEMPTS = 5
# Retry delays in milliseconds, indexed by attempt number (1-based, clamped).
BACKOFF_MS = [1000, 5000, 30000, 120000, 600000]


def business_rule_reason(event_type: Column, payload: Column) -> Column:
    """The rule a message breaks, or null. ``payload`` is a variant (null allowed)."""
    amount = field(payload, "amount")
    return (
        F.when(~F.coalesce(event_type.isin(SUPPORTED_TYPES), F.lit(False)), F.lit(UNSUPPORTED_TYPE))
        .when((event_type == "PAYMENT") & ~is_number(amount), F.lit(INVALID_PAYMENT))
    )


def business_rule_message(reason: Column, event_type: Column) -> Column:
    return (
        F.when(reason == UNSUPPORTED_TYPE, F.concat(F.lit(UNSUPPORTED_TYPE_MESSAGE), F.coalesce(event_type, F.lit(""))))
        .when(reason == INVALID_PAYMENT, F.lit(INVALID_PAYMENT_MESSAGE))
    )


@dataclass(frozen=True)
class Rule:
    """A further rule of a worker: messages for which ``broken`` holds are dead-lettered with ``reason``.

    ``broken`` reads the columns of a decoded message, such as ``type`` and the
    variant ``payload_json``; null counts as not broken.
    """

    reason: str
    message: str
    broken: Column


def check_business_rules(df: DataFrame, type_col: str = "type", payload_col: str = "payload_json") -> DataFrame:
    """Add ``rule_reason``, ``rule_message`` and ``passes``.

    ``payload_col`` is a variant column; a payment needs a JSON number at ``amount``
    (strings such as ``"12"`` and null fail, negative numbers pass).
    """
    reason = business_rule_reason(F.col(type_col), F.col(payload_col))
    return (
        df.withColumn("rule_reason", reason)
        .withColumn("rule_message", business_rule_message(F.col("rule_reason"), F.col(type_col)))
        .withColumn("passes", F.col("rule_reason").isNull())
    )


def classify_failures(outcomes: DataFrame) -> DataFrame:
    """Normalize handler errors into ``reason_code``, ``retryable`` and ``message``.

    Business errors keep their code and flag (null flag meaning false); schema
    errors are final ``INVALID_ENVELOPE`` with their issues joined by ``'; '``;
    anything else is a retryable ``TRANSIENT_ERROR``.
    """
    kind = F.col("error_kind")
    business = kind == "business"
    schema = kind == "schema"
    issues = F.coalesce(F.array_join(F.col("issues"), "; "), F.lit(""))
    return (
        outcomes.withColumn(
            "reason_code",
            F.when(business, F.col("reason_code")).when(schema, F.lit("INVALID_ENVELOPE")).otherwise(F.lit("TRANSIENT_ERROR")),
        )
        .withColumn(
            "retryable",
            F.when(business, F.coalesce(F.col("retryable"), F.lit(False))).when(schema, F.lit(False)).otherwise(F.lit(True)),
        )
        .withColumn(
            "message",
            F.when(business, F.col("error_message"))
            .when(schema, issues)
            .otherwise(F.coalesce(F.col("error_message"), F.lit(UNKNOWN_ERROR_MESSAGE))),
        )
    )


def latest_failures(outcomes: DataFrame) -> DataFrame:
    """The classified outcome per (outbox id, attempt), the latest by finish time."""
    classified = classify_failures(outcomes)
    latest = F.max_by(
        F.struct("reason_code", "retryable", "message", "duration_ms"),
        F.struct("finished_at", "duration_ms"),
    )
    return classified.groupBy(F.col("outbox_id").alias("_outcome_outbox"), F.col("attempt_number").alias("_outcome_attempt")).agg(
        latest.alias("_failure")
    )


def _route(status: str, reason: Column, message: Column, event_status: Column) -> Column:
    return F.struct(
        F.lit(status).alias("s"),
        reason.cast("string").alias("r"),
        message.cast("string").alias("m"),
        event_status.cast("string").alias("e"),
    )


def route_outcomes(
    decoded: DataFrame,
    effects: DataFrame,
    outcomes: DataFrame,
    worker: str = DEFAULT_WORKER,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    more_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Route every decoded message (see the module table).

    ``more_rules`` are checked in order after the business rules.

    Adds ``status``, ``reason_code``, ``error_message``, ``event_status`` and
    ``outcome_used`` (whether a handler outcome decided the route), plus
    ``duration`` of that outcome. A message is skipped when the effect exists or
    an earlier message of the same event was processed in this batch.
    """
    applied = (
        effects.where(F.col("worker") == worker)
        .select("tenant_id", "event_pk")
        .distinct()
        .withColumn("_applied", F.lit(True))
    )
    failures = latest_failures(outcomes)
    rules = F.coalesce(
        business_rule_reason(F.col("type"), F.col("payload_json")),
        *[F.when(rule.broken, F.lit(rule.reason)) for rule in more_rules],
    )
    rule_message = F.coalesce(
        business_rule_message(F.col("_rule"), F.col("type")),
        *[F.when(F.col("_rule") == rule.reason, F.lit(rule.message)) for rule in more_rules],
    )
    msgs = (
        decoded.withColumn("_rule", F.when(F.col("valid"), rules))
        .join(applied, ["tenant_id", "event_pk"], "left")
        .join(
            failures,
            (F.col("outbox_id").try_cast("bigint") == F.col("_outcome_outbox"))
            & (F.col("attempt") == F.col("_outcome_attempt")),
            "left",
        )
        .drop("_outcome_outbox", "_outcome_attempt")
    )
    # The first message of an event that would apply its effect is processed; every
    # later message of the event is a skip. A partial aggregate finds that first
    # message, so a heavily redelivered event never lands whole in one task.
    would_process = F.col("valid") & F.col("_rule").isNull() & F.col("_failure").isNull()
    firsts = (
        msgs.where(would_process)
        .groupBy("tenant_id", "event_pk")
        .agg(F.min("msg_no").alias("_first_processed"))
    )
    msgs = msgs.join(firsts, ["tenant_id", "event_pk"], "left")
    skip = F.col("valid") & (
        F.coalesce(F.col("_applied"), F.lit(False))
        | F.coalesce(F.col("msg_no") > F.col("_first_processed"), F.lit(False))
    )
    f = F.col("_failure")
    retryable = F.coalesce(f["retryable"], F.lit(False))
    none = F.lit(None).cast("string")
    route = (
        F.when(~F.col("valid"), _route("DLQ", F.lit("INVALID_ENVELOPE"), none, none))
        .when(skip, _route("SUCCESS", F.lit("IDEMPOTENT_SKIP"), none, F.lit("COMPLETED")))
        .when(
            F.col("_rule").isNotNull(),
            _route("DLQ", F.col("_rule"), rule_message, F.lit("DLQ")),
        )
        .when(f.isNull(), _route("SUCCESS", F.lit("PROCESSED"), none, F.lit("COMPLETED")))
        .when(~retryable, _route("DLQ", f["reason_code"], f["message"], F.lit("DLQ")))
        .when(F.col("attempt") < max_attempts, _route("RETRY", f["reason_code"], f["message"], F.lit("FAILED")))
        .otherwise(_route("DLQ", F.lit("RETRY_EXHAUSTED"), f["message"], F.lit("DLQ")))
    )
    routed = msgs.withColumn("_route", route)
    outcome_used = F.col("valid") & ~skip & F.col("_rule").isNull() & f.isNotNull()
    return (
        routed.withColumn("status", F.col("_route.s"))
        .withColumn("reason_code", F.col("_route.r"))
        .withColumn("error_message", F.col("_route.m"))
        .withColumn("event_status", F.col("_route.e"))
        .withColumn("outcome_used", outcome_used)
        .withColumn("duration", F.when(outcome_used, f["duration_ms"]))
        .drop("_route", "_rule", "_applied", "_failure", "_first_processed")
    )


def backoff_delay_ms(attempt: Column, backoff_ms: Sequence[int] = BACKOFF_MS) -> Column:
    """Delay before the next attempt: the backoff entry at min(max(attempt, 1), n)."""
    steps = F.array(*[F.lit(ms).cast("bigint") for ms in backoff_ms])
    return F.element_at(steps, F.least(F.greatest(attempt, F.lit(1)), F.lit(len(backoff_ms))))


def _header_map(pairs: list[tuple[str, Column]]) -> Column:
    """A string map of the pairs whose value is not null."""
    flat: list[Column] = []
    for key, value in pairs:
        flat += [F.lit(key), value.cast("string")]
    return F.map_filter(F.create_map(*flat), lambda k, v: v.isNotNull())


def retry_messages(routed: DataFrame, backoff_ms: Sequence[int] = BACKOFF_MS) -> DataFrame:
    """The next message of every ``RETRY`` row, with its delay (one of ``backoff_ms`` by attempt) and due time."""
    retries = routed.where(F.col("status") == "RETRY")
    return (
        retries.withColumn("next_attempt", (F.col("attempt") + 1).cast("int"))
        .withColumn("delay_ms", backoff_delay_ms(F.col("attempt"), backoff_ms))
        .withColumn("due_at", F.timestamp_micros(F.unix_micros("received_at") + F.col("delay_ms") * 1000))
        .withColumn("retry_topic", F.lit("events.retry"))
        .withColumn(
            "retry_headers",
            _header_map(
                [
                    ("attempt", F.col("next_attempt")),
                    ("tenantId", F.col("tenant_id")),
                    ("correlationId", F.col("correlation_id")),
                    ("outboxId", F.col("outbox_id")),
                    ("reasonCode", F.col("reason_code")),
                    ("retryable", F.lit("true")),
                ]
            ),
        )
    )


def due_retries(retries: DataFrame, attempts: DataFrame, as_of) -> DataFrame:
    """Retry messages due by ``as_of`` whose next attempt has not been recorded yet."""
    done = (
        attempts.where(F.col("outbox_id").isNotNull())
        .select(F.col("outbox_id").alias("_done_outbox"), F.col("attempt_number").alias("_done_attempt"))
        .distinct()
    )
    due = retries.where(F.col("due_at") <= F.lit(as_of).cast("timestamp"))
    return due.join(
        done,
        (F.col("outbox_id").try_cast("bigint") == F.col("_done_outbox")) & (F.col("next_attempt") == F.col("_done_attempt")),
        "left_anti",
    )


def apply_effects(routed: DataFrame, worker: str = DEFAULT_WORKER) -> DataFrame:
    """One new effect per message routed to ``PROCESSED``, holding the event hash."""
    return routed.where(F.col("reason_code") == "PROCESSED").select(
        "tenant_id",
        "event_pk",
        F.lit(worker).alias("worker"),
        F.col("hash").alias("effect_hash"),
        F.col("received_at").alias("created_at"),
    )


def record_attempts(routed: DataFrame, worker: str = DEFAULT_WORKER) -> DataFrame:
    """One audit row per routed valid message.

    ``attempt_id`` is a digest of the delivery (topic, time, body, attempt and
    position), so a rerun of the same input yields the same ids.
    """
    from eventyard.functions.ids import uuid_from

    return routed.where(F.col("valid")).select(
        uuid_from(
            F.lit("attempt"), F.lit(worker), F.col("topic"), F.col("received_at"),
            F.sha2(F.col("value"), 256), F.col("attempt"), F.col("msg_no"),
        ).alias("attempt_id"),
        F.col("outbox_id").try_cast("bigint").alias("outbox_id"),
        "tenant_id",
        "event_pk",
        F.lit(worker).alias("worker"),
        F.col("attempt").alias("attempt_number"),
        "status",
        "reason_code",
        "error_message",
        F.coalesce(F.col("duration").cast("int"), F.lit(0)).alias("duration_ms"),
        F.col("received_at").alias("created_at"),
    )


def dead_letter_messages(routed: DataFrame) -> DataFrame:
    """Dead-letter messages: the original body plus routing headers, never retryable.

    Tenant and correlation id come from a valid body only; an attempt header that is
    not a number counts as the first attempt.
    """
    dead = routed.where(F.col("status") == "DLQ")
    return dead.select(
        "msg_no",
        F.lit("events.dlq").alias("topic"),
        "value",
        _header_map(
            [
                ("attempt", F.coalesce("attempt", F.lit(1))),
                ("tenantId", F.col("tenant_id")),
                ("correlationId", F.col("correlation_id")),
                ("reasonCode", F.col("reason_code")),
                ("error", F.col("error_message")),
                ("retryable", F.lit("false")),
            ]
        ).alias("headers"),
    )


def status_transitions(routed: DataFrame) -> DataFrame:
    """One event status transition per valid routed message."""
    return routed.where(F.col("valid")).select(
        "event_pk", "tenant_id", "event_status", "error_message", "received_at"
    )


# Reference SQL (DuckDB, tables as views of the same names).
CLASSIFIED_FAILURES_SQL = """
SELECT outbox_id, attempt_number,
       CASE WHEN error_kind = 'business' THEN reason_code
            WHEN error_kind = 'schema' THEN 'INVALID_ENVELOPE' ELSE 'TRANSIENT_ERROR' END AS reason_code,
       CASE WHEN error_kind = 'business' THEN coalesce(retryable, false)
            WHEN error_kind = 'schema' THEN false ELSE true END AS retryable,
       CASE WHEN error_kind = 'business' THEN error_message
            WHEN error_kind = 'schema' THEN coalesce(array_to_string(issues, '; '), '')
            ELSE coalesce(error_message, 'Unknown worker error') END AS message
FROM outcomes
"""


# Reference SQL (DuckDB, messages as a view) for the business rules over valid
# messages, with message validity checked by DuckDB's own JSON parser.
CHECKED_RULES_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (ORDER BY received_at, topic, value) AS msg_no,
         trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS b
  FROM messages
), o AS (
  SELECT *, CASE WHEN (CASE WHEN json_valid(b) THEN json_type(b) END) = 'OBJECT' THEN b END AS j,
         headers['attempt'] AS attempt_header
  FROM n
), v AS (
  SELECT * FROM o
  WHERE j IS NOT NULL
    AND coalesce(json_type(j, '$.eventPk') = 'VARCHAR' AND json_extract_string(j, '$.eventPk') <> '', false)
    AND coalesce(json_type(j, '$.tenantId') = 'VARCHAR' AND json_extract_string(j, '$.tenantId') <> '', false)
    AND coalesce(json_type(j, '$.eventId') = 'VARCHAR' AND json_extract_string(j, '$.eventId') <> '', false)
    AND coalesce(json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') <> '', false)
    AND coalesce(json_type(j, '$.subject') = 'VARCHAR' AND json_extract_string(j, '$.subject') <> '', false)
    AND coalesce(json_type(j, '$.partitionKey') = 'VARCHAR' AND json_extract_string(j, '$.partitionKey') <> '', false)
    AND coalesce(json_type(j, '$.source') = 'VARCHAR' AND json_extract_string(j, '$.source') <> '', false)
    AND coalesce(json_type(j, '$.schemaVersion') = 'VARCHAR' AND json_extract_string(j, '$.schemaVersion') <> '', false)
    AND coalesce(json_type(j, '$.hash') = 'VARCHAR' AND json_extract_string(j, '$.hash') <> '', false)
    AND coalesce(json_type(j, '$.correlationId') = 'VARCHAR' AND json_extract_string(j, '$.correlationId') <> '', false)
    AND coalesce(json_type(j, '$.occurredAt') = 'VARCHAR'
        AND regexp_matches(json_extract_string(j, '$.occurredAt'),
                           '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z$')
        AND try_cast(json_extract_string(j, '$.occurredAt') AS TIMESTAMPTZ) IS NOT NULL, false)
    AND json_type(j, '$.payload') IS NOT NULL
    AND coalesce(json_type(j, '$.specVersion') = 'VARCHAR', json_type(j, '$.specVersion') IS NULL)
    AND coalesce(json_type(j, '$.replay') = 'BOOLEAN', json_type(j, '$.replay') IS NULL)
    AND coalesce(json_type(j, '$.replayMode') = 'VARCHAR', json_type(j, '$.replayMode') IS NULL)
    AND (attempt_header IS NULL OR coalesce(regexp_matches(attempt_header, '^[0-9]+$')
         AND try_cast(attempt_header AS INTEGER) > 0, false))
), r AS (
  SELECT msg_no, json_extract_string(j, '$.eventPk') AS event_pk, json_extract_string(j, '$.type') AS type,
         json_type(j, '$.payload.amount') AS amount_type FROM v
)
SELECT msg_no, event_pk, type,
       rule_reason IS NULL AS passes, rule_reason,
       CASE rule_reason WHEN 'UNSUPPORTED_EVENT_TYPE' THEN 'Unsupported event type: ' || type
                        WHEN 'INVALID_PAYMENT_PAYLOAD' THEN 'PAYMENT requires numeric payload.amount' END AS rule_message
FROM (
  SELECT *, CASE WHEN type NOT IN ('SALE', 'INVOICE', 'PAYMENT', 'REFUND', 'SHIPMENT') THEN 'UNSUPPORTED_EVENT_TYPE'
                 WHEN type = 'PAYMENT' AND coalesce(amount_type NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), true)
                   THEN 'INVALID_PAYMENT_PAYLOAD' END AS rule_reason
  FROM r
)
"""

_ROUTED_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (ORDER BY received_at, topic, value) AS msg_no,
         trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS b
  FROM messages
), o AS (
  SELECT *, CASE WHEN (CASE WHEN json_valid(b) THEN json_type(b) END) = 'OBJECT' THEN b END AS j,
         headers['attempt'] AS attempt_header
  FROM n
), d AS (
  SELECT *, coalesce(j IS NOT NULL
    AND coalesce(json_type(j, '$.eventPk') = 'VARCHAR' AND json_extract_string(j, '$.eventPk') <> '', false)
    AND coalesce(json_type(j, '$.tenantId') = 'VARCHAR' AND json_extract_string(j, '$.tenantId') <> '', false)
    AND coalesce(json_type(j, '$.eventId') = 'VARCHAR' AND json_extract_string(j, '$.eventId') <> '', false)
    AND coalesce(json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') <> '', false)
    AND coalesce(json_type(j, '$.subject') = 'VARCHAR' AND json_extract_string(j, '$.subject') <> '', false)
    AND coalesce(json_type(j, '$.partitionKey') = 'VARCHAR' AND json_extract_string(j, '$.partitionKey') <> '', false)
    AND coalesce(json_type(j, '$.source') = 'VARCHAR' AND json_extract_string(j, '$.source') <> '', false)
    AND coalesce(json_type(j, '$.schemaVersion') = 'VARCHAR' AND json_extract_string(j, '$.schemaVersion') <> '', false)
    AND coalesce(json_type(j, '$.hash') = 'VARCHAR' AND json_extract_string(j, '$.hash') <> '', false)
    AND coalesce(json_type(j, '$.correlationId') = 'VARCHAR' AND json_extract_string(j, '$.correlationId') <> '', false)
    AND coalesce(json_type(j, '$.occurredAt') = 'VARCHAR'
        AND regexp_matches(json_extract_string(j, '$.occurredAt'),
                           '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z$')
        AND try_cast(json_extract_string(j, '$.occurredAt') AS TIMESTAMPTZ) IS NOT NULL, false)
    AND json_type(j, '$.payload') IS NOT NULL
    AND coalesce(json_type(j, '$.specVersion') = 'VARCHAR', json_type(j, '$.specVersion') IS NULL)
    AND coalesce(json_type(j, '$.replay') = 'BOOLEAN', json_type(j, '$.replay') IS NULL)
    AND coalesce(json_type(j, '$.replayMode') = 'VARCHAR', json_type(j, '$.replayMode') IS NULL)
    AND (attempt_header IS NULL OR coalesce(regexp_matches(attempt_header, '^[0-9]+$')
         AND try_cast(attempt_header AS INTEGER) > 0, false)), false) AS valid
  FROM o
), m AS (
  SELECT msg_no, valid, received_at, value, headers,
         CASE WHEN valid THEN json_extract_string(j, '$.correlationId') END AS correlation_id,
         CASE WHEN valid THEN json_extract_string(j, '$.hash') END AS hash,
         CASE WHEN valid THEN json_extract_string(j, '$.eventPk') END AS event_pk,
         CASE WHEN valid THEN json_extract_string(j, '$.tenantId') END AS tenant_id,
         CASE WHEN valid THEN json_extract_string(j, '$.type') END AS type,
         CASE WHEN valid THEN json_type(j, '$.payload.amount') END AS amount_type,
         CASE WHEN attempt_header IS NULL THEN 1
              WHEN regexp_matches(attempt_header, '^[0-9]+$') AND try_cast(attempt_header AS INTEGER) > 0
              THEN try_cast(attempt_header AS INTEGER) END AS attempt,
         try_cast(headers['outboxId'] AS BIGINT) AS outbox_num
  FROM d
), rules AS (
  SELECT *, CASE WHEN NOT valid THEN NULL
                 WHEN type NOT IN ('SALE', 'INVOICE', 'PAYMENT', 'REFUND', 'SHIPMENT') THEN 'UNSUPPORTED_EVENT_TYPE'
                 WHEN type = 'PAYMENT' AND coalesce(amount_type NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), true)
                   THEN 'INVALID_PAYMENT_PAYLOAD' END AS rule
  FROM m
), cls AS (
  SELECT outbox_id, attempt_number,
         arg_max(struct_pack(
           reason_code := CASE WHEN error_kind = 'business' THEN reason_code
                               WHEN error_kind = 'schema' THEN 'INVALID_ENVELOPE' ELSE 'TRANSIENT_ERROR' END,
           retryable := CASE WHEN error_kind = 'business' THEN coalesce(retryable, false)
                             WHEN error_kind = 'schema' THEN false ELSE true END,
           message := CASE WHEN error_kind = 'business' THEN error_message
                           WHEN error_kind = 'schema' THEN coalesce(array_to_string(issues, '; '), '')
                           ELSE coalesce(error_message, 'Unknown worker error') END),
           struct_pack(f := finished_at, d := duration_ms)) AS c
  FROM outcomes GROUP BY outbox_id, attempt_number
), f AS (
  SELECT r.*, cls.c, cls.c IS NOT NULL AS has_failure
  FROM rules r LEFT JOIN cls ON cls.outbox_id = r.outbox_num AND cls.attempt_number = r.attempt
), applied AS (
  SELECT DISTINCT tenant_id, event_pk, true AS is_applied FROM effects WHERE worker = 'worker-default'
), fp AS (
  SELECT tenant_id, event_pk, min(msg_no) AS first_processed FROM f
  WHERE valid AND rule IS NULL AND NOT has_failure GROUP BY tenant_id, event_pk
), x AS (
  SELECT f.*, coalesce(a.is_applied, false) OR coalesce(f.msg_no > fp.first_processed, false) AS skip
  FROM f LEFT JOIN applied a USING (tenant_id, event_pk) LEFT JOIN fp USING (tenant_id, event_pk)
), routed AS (
SELECT msg_no, event_pk, attempt, valid, received_at, value, headers, tenant_id, correlation_id, hash,
       CASE WHEN NOT valid THEN 'DLQ' WHEN skip THEN 'SUCCESS' WHEN rule IS NOT NULL THEN 'DLQ'
            WHEN NOT has_failure THEN 'SUCCESS' WHEN NOT c.retryable THEN 'DLQ' WHEN attempt < 5 THEN 'RETRY'
            ELSE 'DLQ' END AS status,
       CASE WHEN NOT valid THEN 'INVALID_ENVELOPE' WHEN skip THEN 'IDEMPOTENT_SKIP' WHEN rule IS NOT NULL THEN rule
            WHEN NOT has_failure THEN 'PROCESSED' WHEN NOT c.retryable THEN c.reason_code
            WHEN attempt < 5 THEN c.reason_code ELSE 'RETRY_EXHAUSTED' END AS reason_code,
       CASE WHEN NOT valid OR skip THEN NULL
            WHEN rule = 'UNSUPPORTED_EVENT_TYPE' THEN 'Unsupported event type: ' || type
            WHEN rule = 'INVALID_PAYMENT_PAYLOAD' THEN 'PAYMENT requires numeric payload.amount'
            WHEN NOT has_failure THEN NULL ELSE c.message END AS error_message,
       CASE WHEN NOT valid THEN NULL WHEN skip THEN 'COMPLETED' WHEN rule IS NOT NULL THEN 'DLQ'
            WHEN NOT has_failure THEN 'COMPLETED' WHEN NOT c.retryable THEN 'DLQ' WHEN attempt < 5 THEN 'FAILED'
            ELSE 'DLQ' END AS event_status
FROM x
)
"""

ROUTED_OUTCOMES_SQL = _ROUTED_SQL + """
SELECT msg_no, event_pk, attempt, status, reason_code, error_message, event_status FROM routed
"""

RETRY_MESSAGES_SQL = _ROUTED_SQL + """
SELECT msg_no, headers['outboxId'] AS outbox_id, attempt + 1 AS next_attempt,
       [1000, 5000, 30000, 120000, 600000][least(greatest(attempt, 1), 5)] AS delay_ms,
       make_timestamp(epoch_us(received_at)
         + 1000 * [1000, 5000, 30000, 120000, 600000][least(greatest(attempt, 1), 5)]) AS due_at,
       'events.retry' AS topic, value,
       map_from_entries(list_filter([
         {'k': 'attempt', 'v': CAST(attempt + 1 AS VARCHAR)}, {'k': 'tenantId', 'v': tenant_id},
         {'k': 'correlationId', 'v': correlation_id}, {'k': 'outboxId', 'v': headers['outboxId']},
         {'k': 'reasonCode', 'v': reason_code}, {'k': 'retryable', 'v': 'true'}], lambda x: x.v IS NOT NULL)) AS headers
FROM routed WHERE status = 'RETRY'
"""

DEAD_LETTER_MESSAGES_SQL = _ROUTED_SQL + """
SELECT msg_no, 'events.dlq' AS topic, value,
       map_from_entries(list_filter([
         {'k': 'attempt', 'v': CAST(coalesce(attempt, 1) AS VARCHAR)},
         {'k': 'tenantId', 'v': tenant_id},
         {'k': 'correlationId', 'v': correlation_id}, {'k': 'reasonCode', 'v': reason_code},
         {'k': 'error', 'v': error_message}, {'k': 'retryable', 'v': 'false'}], lambda x: x.v IS NOT NULL)) AS headers
FROM routed WHERE status = 'DLQ'
"""

NEW_EFFECTS_SQL = _ROUTED_SQL + """
SELECT tenant_id, event_pk, 'worker-default' AS worker, hash AS effect_hash, received_at AS created_at
FROM routed WHERE reason_code = 'PROCESSED'
"""

# Due as of the latest message time, as in the runnable job.
DUE_RETRIES_SQL = """
WITH r AS (""" + RETRY_MESSAGES_SQL + """)
SELECT r.* FROM r
WHERE r.due_at <= (SELECT max(received_at) FROM messages)
  AND NOT EXISTS (
    SELECT 1 FROM attempts a
    WHERE a.outbox_id IS NOT NULL AND a.outbox_id = try_cast(r.outbox_id AS BIGINT) AND a.attempt_number = r.next_attempt
  )
"""
