"""Envelope validation and normalization.

An envelope is the producer's JSON object. Validation lists every field with an
issue instead of stopping at the first; normalization resolves the legacy aliases
(``type`` for ``eventType``, ``entityId`` for ``subject``), fills defaults and
drops unknown fields. Payloads stay dynamic: they are carried as variants and
stored as canonical JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.functions.ids import uuid_from
from eventyard.functions.json import (
    canonical_json,
    field,
    is_blank,
    js_trim,
    json_kind,
    parse_object,
    with_computed_once,
)

# Optional string members: when present they must be non-empty strings.
STRING_FIELDS = [
    "eventId", "eventType", "type", "subject", "entityId",
    "partitionKey", "source", "schemaVersion", "specVersion",
]
# Event time: an ISO-8601 instant in UTC ("Z"), with optional fraction.
OCCURRED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"
# Defaults filled only when the member is absent.
DEFAULT_SOURCE = "api"
DEFAULT_SCHEMA_VERSION = "1.0.0"
DEFAULT_SPEC_VERSION = "1.0"


ALL_FIELDS = [*STRING_FIELDS, "occurredAt", "payload", "correlationId"]


def with_envelope(df: DataFrame, text: str = "body") -> DataFrame:
    """Add ``envelope``: the variant of ``text`` when it is exactly one JSON object."""
    return with_computed_once(df, "envelope", parse_object(F.col(text)))


def envelope_fields(envelope: Column) -> Column:
    """Every envelope member read once: ``<name>_kind`` (its JSON type, null when
    absent) and ``<name>`` (its text when it is a JSON string), plus ``payload_json``.
    """
    parts: list[Column] = []
    for name in ALL_FIELDS:
        value = field(envelope, name)
        kind = json_kind(value)
        parts.append(kind.alias(f"{name}_kind"))
        if name == "payload":
            parts.append(value.alias("payload_json"))
        else:
            parts.append(F.when(kind == "STRING", F.variant_get(value, "$", "string")).alias(name))
    return F.struct(*parts)


def with_envelope_fields(df: DataFrame) -> DataFrame:
    """Add the ``ef`` struct of :func:`envelope_fields`, computed once per row."""
    if "ef" in df.columns:
        return df
    return with_computed_once(df, "ef", envelope_fields(F.col("envelope")))


def _ef(name: str) -> Column:
    return F.col(f"ef.{name}")


def _present(name: str) -> Column:
    return _ef(f"{name}_kind").isNotNull()


def envelope_issues(envelope: Column) -> Column:
    """Sorted distinct names of the fields with an issue; ``['body']`` if not an object.

    Reads the ``ef`` column of :func:`with_envelope_fields`.
    """
    checks = []
    for name in STRING_FIELDS:
        bad = _present(name) & (F.coalesce(_ef(name), F.lit("")) == "")
        checks.append(F.when(bad, F.lit(name)))
    occurred = _ef("occurredAt")
    occurred_ok = F.coalesce(
        occurred.rlike(OCCURRED_AT_PATTERN) & occurred.try_cast("timestamp").isNotNull(), F.lit(False)
    )
    checks.append(F.when(~occurred_ok, F.lit("occurredAt")))
    checks.append(F.when(~_present("payload"), F.lit("payload")))
    checks.append(F.when(~_present("eventType") & ~_present("type"), F.lit("eventType")))
    checks.append(F.when(~_present("subject") & ~_present("entityId"), F.lit("subject")))
    found = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return F.when(envelope.isNull(), F.array(F.lit("body"))).otherwise(found)


def validate_envelopes(df: DataFrame, text: str = "body") -> DataFrame:
    """Add ``envelope``, ``ef``, ``issue_fields`` and ``is_valid`` to every row."""
    df = df if "envelope" in df.columns else with_envelope(df, text)
    df = with_envelope_fields(df)
    return df.withColumn("issue_fields", envelope_issues(F.col("envelope"))).withColumn(
        "is_valid", F.size("issue_fields") == 0
    )


def envelope_source(envelope: Column) -> Column:
    """The envelope's source when it is a non-empty string, else ``api``; for counters.

    Reads the ``ef`` column of :func:`with_envelope_fields`.
    """
    text = _ef("source")
    return F.when(text.isNotNull() & (text != ""), text).otherwise(F.lit(DEFAULT_SOURCE))


def trimmed_or_derived(value: Column, *identity: Column) -> Column:
    """``value`` trimmed of white space, or an id derived from ``identity`` when blank."""
    return F.when(is_blank(value), uuid_from(F.lit("correlation"), *identity)).otherwise(js_trim(value))


def normalize_envelopes(
    df: DataFrame,
    identity: list[str],
    correlation: Column | None = None,
) -> DataFrame:
    """Resolve aliases and defaults of valid envelopes.

    ``identity`` names the columns that identify an arrival; a missing event id is
    derived from them. ``correlation`` gives the correlation id; by default the
    ``correlation_id`` header trimmed, or an id derived from the arrival.
    """
    df = with_envelope_fields(df)
    ident = [F.col(c) for c in identity]
    if correlation is None:
        correlation = trimmed_or_derived(F.col("correlation_id"), *ident)
    subject = F.coalesce(_ef("subject"), _ef("entityId"))
    return (
        df.withColumn("payload_json", _ef("payload_json"))
        .withColumn("event_id", F.coalesce(_ef("eventId"), uuid_from(F.lit("event"), *ident)))
        .withColumn("type", F.coalesce(_ef("eventType"), _ef("type")))
        .withColumn("subject", subject)
        .withColumn("partition_key", F.coalesce(_ef("partitionKey"), subject))
        .withColumn("occurred_at_text", _ef("occurredAt"))
        .withColumn("occurred_at", F.col("occurred_at_text").try_cast("timestamp"))
        .withColumn("payload", canonical_json(F.col("payload_json")))
        .withColumn("source", F.coalesce(_ef("source"), F.lit(DEFAULT_SOURCE)))
        .withColumn("schema_version", F.coalesce(_ef("schemaVersion"), F.lit(DEFAULT_SCHEMA_VERSION)))
        .withColumn("spec_version", F.coalesce(_ef("specVersion"), F.lit(DEFAULT_SPEC_VERSION)))
        .withColumn("correlation_id", correlation)
    )


def tenant_present(tenant: Column) -> Column:
    """A tenant header is missing when null or empty; white space alone is present."""
    return tenant.isNotNull() & (tenant != "")


# Reference SQL (DuckDB, requests as a view) for envelope validation, using
# DuckDB's own JSON parser: every string member, the event time, the payload and
# the two alias pairs.
_ENVELOPE_CHECKS_SQL = """
WITH r AS (
  SELECT arrival_seq, tenant_id, received_at, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS b FROM requests
), o AS (
  SELECT *, CASE WHEN (CASE WHEN json_valid(b) THEN json_type(b) END) = 'OBJECT' THEN b END AS j FROM r
), f AS (
  SELECT *, list_filter([
    CASE WHEN json_type(j, '$.eventId') IS NOT NULL AND (json_type(j, '$.eventId') <> 'VARCHAR'
              OR json_extract_string(j, '$.eventId') = '') THEN 'eventId' END,
    CASE WHEN json_type(j, '$.eventType') IS NOT NULL AND (json_type(j, '$.eventType') <> 'VARCHAR'
              OR json_extract_string(j, '$.eventType') = '') THEN 'eventType' END,
    CASE WHEN json_type(j, '$.type') IS NOT NULL AND (json_type(j, '$.type') <> 'VARCHAR'
              OR json_extract_string(j, '$.type') = '') THEN 'type' END,
    CASE WHEN json_type(j, '$.subject') IS NOT NULL AND (json_type(j, '$.subject') <> 'VARCHAR'
              OR json_extract_string(j, '$.subject') = '') THEN 'subject' END,
    CASE WHEN json_type(j, '$.entityId') IS NOT NULL AND (json_type(j, '$.entityId') <> 'VARCHAR'
              OR json_extract_string(j, '$.entityId') = '') THEN 'entityId' END,
    CASE WHEN json_type(j, '$.partitionKey') IS NOT NULL AND (json_type(j, '$.partitionKey') <> 'VARCHAR'
              OR json_extract_string(j, '$.partitionKey') = '') THEN 'partitionKey' END,
    CASE WHEN json_type(j, '$.source') IS NOT NULL AND (json_type(j, '$.source') <> 'VARCHAR'
              OR json_extract_string(j, '$.source') = '') THEN 'source' END,
    CASE WHEN json_type(j, '$.schemaVersion') IS NOT NULL AND (json_type(j, '$.schemaVersion') <> 'VARCHAR'
              OR json_extract_string(j, '$.schemaVersion') = '') THEN 'schemaVersion' END,
    CASE WHEN json_type(j, '$.specVersion') IS NOT NULL AND (json_type(j, '$.specVersion') <> 'VARCHAR'
              OR json_extract_string(j, '$.specVersion') = '') THEN 'specVersion' END,
    CASE WHEN NOT coalesce(json_type(j, '$.occurredAt') = 'VARCHAR'
              AND regexp_matches(json_extract_string(j, '$.occurredAt'),
                                 '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z$')
              AND try_cast(json_extract_string(j, '$.occurredAt') AS TIMESTAMPTZ) IS NOT NULL, false)
         THEN 'occurredAt' END,
    CASE WHEN json_type(j, '$.payload') IS NULL THEN 'payload' END,
    CASE WHEN json_type(j, '$.eventType') IS NULL AND json_type(j, '$.type') IS NULL THEN 'eventType' END,
    CASE WHEN json_type(j, '$.subject') IS NULL AND json_type(j, '$.entityId') IS NULL THEN 'subject' END
  ], lambda x: x IS NOT NULL) AS found FROM o
), v AS (
  SELECT arrival_seq, tenant_id, received_at,
         CASE WHEN j IS NULL THEN ['body'] ELSE list_sort(list_distinct(found)) END AS issue_fields
  FROM f
)
"""

VALIDATED_ENVELOPES_SQL = _ENVELOPE_CHECKS_SQL + """
SELECT arrival_seq, len(issue_fields) = 0 AS is_valid, issue_fields FROM v
"""

VALIDATION_ISSUE_COUNTS_SQL = _ENVELOPE_CHECKS_SQL + """
, d AS (SELECT DISTINCT ON (arrival_seq) * FROM v)
SELECT tenant_id, CAST(received_at AS DATE) AS day, field, count(*) AS rows
FROM (SELECT tenant_id, received_at, unnest(issue_fields) AS field FROM d WHERE len(issue_fields) > 0)
GROUP BY tenant_id, day, field
"""
