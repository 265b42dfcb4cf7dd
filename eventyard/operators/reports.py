"""Operational reports over the decision, attempt, outbox and event tables.

Counters of a running gateway become aggregates over its append-only tables, so
every number can be recomputed for any period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.functions.json import json_prefix
from eventyard.operators.processing import business_rule_message, business_rule_reason


def dead_letter_reason_totals(accepted: DataFrame) -> DataFrame:
    """Dead-letter reasons of accepted events processed once with no handler errors.

    Input: accepted rows with ``type`` and ``payload_json``. Ordered by total
    descending, then reason.
    """
    reason = business_rule_reason(F.col("type"), F.col("payload_json"))
    routed = accepted.select(
        reason.alias("reason_code"), business_rule_message(reason, F.col("type")).alias("error_message")
    ).where(F.col("reason_code").isNotNull())
    return (
        routed.groupBy("reason_code", "error_message")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("total").desc(), "reason_code", "error_message")
    )


def ingest_metrics(decisions: DataFrame) -> DataFrame:
    """One row per ingest metric over decided requests.

    Metrics: arrivals, malformed (not one JSON object), no_subject (an object with
    neither subject nor entityId), duplicates, durable, accepted, and the accepted
    rows the business rules would dead-letter, by reason.
    """
    reason = business_rule_reason(F.col("type"), json_prefix(F.col("payload")))
    accepted = F.col("decision") == "accepted"
    issues = F.coalesce(F.col("issue_fields"), F.array().cast("array<string>"))
    row = decisions.agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.array_contains(issues, "body")).alias("malformed"),
        F.count_if(F.array_contains(issues, "subject")).alias("no_subject"),
        F.count_if(F.col("decision") == "duplicate").alias("duplicates"),
        F.count_if(F.col("dedupe_layer") == "durable").alias("durable"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(accepted & (reason == "UNSUPPORTED_EVENT_TYPE")).alias("unsupported_event_type"),
        F.count_if(accepted & (reason == "INVALID_PAYMENT_PAYLOAD")).alias("invalid_payment_payload"),
    )
    names = row.columns
    return row.select(
        F.explode(
            F.array(*[F.named_struct(F.lit("metric"), F.lit(n), F.lit("value"), F.col(n).cast("bigint")) for n in names])
        ).alias("m")
    ).select("m.metric", "m.value")


# Upper bounds (ms) of the cumulative latency buckets; +Inf follows the last.
INGEST_LATENCY_BOUNDS = [1, 5, 10, 50, 100, 250, 500, 1000, 2000]
WORKER_LATENCY_BOUNDS = [1, 5, 10, 50, 100, 250, 500, 1000, 2500, 5000]
UPLOAD_ENDPOINT = "/v1/ingest/stream"
MAX_REASONS_LIMIT = 200


def dlq_reasons(attempts: DataFrame, tenant: str | None = None, limit: int = 25) -> DataFrame:
    """Most frequent (reason, message) pairs among dead-letter attempts.

    Groups use the raw values, so a null reason and a literal ``UNKNOWN`` stay
    apart even though both display as ``UNKNOWN`` (null messages as ``unknown``).
    """
    if not 1 <= limit <= MAX_REASONS_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_REASONS_LIMIT}")
    dead = attempts.where(F.col("status") == "DLQ")
    if tenant is not None:
        dead = dead.where(F.col("tenant_id") == tenant)
    groups = dead.groupBy("reason_code", "error_message").agg(F.count(F.lit(1)).alias("total"))
    order = [
        F.col("total").desc(),
        F.coalesce(F.col("reason_code"), F.lit("UNKNOWN")),
        F.coalesce(F.col("error_message"), F.lit("unknown")),
        F.col("reason_code").isNull(),
        F.col("error_message").isNull(),
    ]
    top = groups.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.coalesce(F.col("reason_code"), F.lit("UNKNOWN")).alias("reason_code"),
        F.coalesce(F.col("error_message"), F.lit("unknown")).alias("error_message"),
        "total",
    )


def _with_event_type(keyed_counts: DataFrame, event_log: DataFrame) -> DataFrame:
    """Attach each event's type (null when the event is unknown) to pre-aggregated rows."""
    return keyed_counts.join(event_log.select("event_pk", "type"), "event_pk", "left")


def retry_counts(attempts: DataFrame, event_log: DataFrame) -> DataFrame:
    """Retries by tenant and event type. Attempts are counted per event before the join."""
    per_event = attempts.where(F.col("status") == "RETRY").groupBy("tenant_id", "event_pk").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return _with_event_type(per_event, event_log).groupBy("tenant_id", "type").agg(F.sum("_n").alias("retries"))


def dlq_counts(attempts: DataFrame, event_log: DataFrame) -> DataFrame:
    """Dead letters by tenant, event type and kind (``exhausted`` or ``direct``)."""
    kind = F.when(F.col("reason_code") == "RETRY_EXHAUSTED", F.lit("exhausted")).otherwise(F.lit("direct"))
    per_event = (
        attempts.where(F.col("status") == "DLQ")
        .groupBy("tenant_id", "event_pk", kind.alias("kind"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        _with_event_type(per_event, event_log)
        .groupBy("tenant_id", "type", "kind")
        .agg(F.sum("_n").alias("dead_letters"))
    )


def dlq_size(attempts: DataFrame) -> DataFrame:
    """Messages ever sent to the dead-letter queue; nothing consumes it."""
    return attempts.agg(F.count_if(F.col("status") == "DLQ").cast("bigint").alias("dlq_size"))


def _bucket_aggs(value: Column, bounds: list[int]) -> list[Column]:
    aggs = [F.count_if(value <= F.lit(b)).alias(f"_le_{b}") for b in bounds]
    return aggs + [F.count(F.lit(1)).alias("_count"), F.sum(value.cast("double")).alias("_sum")]


def _unpivot_buckets(df: DataFrame, keys: list[str], bounds: list[int]) -> DataFrame:
    cells = [F.named_struct(F.lit("le"), F.lit(str(b)), F.lit("n"), F.col(f"_le_{b}")) for b in bounds]
    cells.append(F.named_struct(F.lit("le"), F.lit("+Inf"), F.lit("n"), F.col("_count")))
    return df.select(*keys, F.explode(F.array(*cells)).alias("_b"), "_sum", "_count").select(
        *keys,
        F.col("_b.le").alias("le"),
        F.col("_b.n").cast("bigint").alias("bucket_count"),
        F.coalesce(F.col("_sum"), F.lit(0.0)).alias("sum_ms"),
        F.col("_count").cast("bigint").alias("count"),
    )


def ingest_latency_histogram(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Cumulative latency buckets per endpoint, uploads under the stream endpoint."""
    observations = (
        requests.dropDuplicates(["arrival_seq"])
        .select("endpoint", "latency_ms")
        .unionByName(uploads.select(F.lit(UPLOAD_ENDPOINT).alias("endpoint"), "latency_ms"))
    )
    per_endpoint = observations.groupBy("endpoint").agg(*_bucket_aggs(F.col("latency_ms"), INGEST_LATENCY_BOUNDS))
    return _unpivot_buckets(per_endpoint, ["endpoint"], INGEST_LATENCY_BOUNDS)


def worker_latency_histogram(attempts: DataFrame, event_log: DataFrame) -> DataFrame:
    """Cumulative latency buckets of successful attempts by tenant, type and status.

    Buckets are summed per event first, so the join to the event table moves one
    row per event instead of one per attempt.
    """
    names = [f"_le_{b}" for b in WORKER_LATENCY_BOUNDS] + ["_count", "_sum"]
    per_event = (
        attempts.where(F.col("status") == "SUCCESS")
        .groupBy("tenant_id", "event_pk", "status")
        .agg(*_bucket_aggs(F.col("duration_ms"), WORKER_LATENCY_BOUNDS))
    )
    grouped = (
        _with_event_type(per_event, event_log)
        .groupBy("tenant_id", "type", "status")
        .agg(*[F.sum(n).alias(n) for n in names])
    )
    return _unpivot_buckets(grouped, ["tenant_id", "type", "status"], WORKER_LATENCY_BOUNDS)


def approx_latency_quantiles(attempts: DataFrame, event_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of attempt latency per tenant and type, with exact counts.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    work is partial-aggregated on every partition; each answer is an observed
    value whose rank is within n/accuracy of the exact one.
    """
    typed = attempts.select("tenant_id", "event_pk", "duration_ms").join(
        event_log.select("event_pk", "type"), "event_pk", "left"
    )
    q = F.percentile_approx(F.col("duration_ms").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return typed.groupBy("tenant_id", "type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "tenant_id", "type", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_distinct_keys(ledger_keys: DataFrame, arrival_keys: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct dedupe keys per tenant in the ledger, in new arrivals and in both.

    Each source is summarized per tenant by a mergeable HyperLogLog sketch, and
    the combined estimate is the union of the two sketches, so no key set is
    ever materialized. Small sets are counted exactly by the sketch.
    """
    ledger = ledger_keys.groupBy("tenant_id").agg(F.hll_sketch_agg("dedupe_key", lg_k).alias("_sketch")).withColumn(
        "_source", F.lit("ledger")
    )
    arrivals = arrival_keys.groupBy("tenant_id").agg(F.hll_sketch_agg("dedupe_key", lg_k).alias("_sketch")).withColumn(
        "_source", F.lit("arrivals")
    )
    both = ledger.unionByName(arrivals)
    per_tenant = both.groupBy("tenant_id").agg(
        F.hll_union_agg(F.when(F.col("_source") == "ledger", F.col("_sketch"))).alias("_ledger"),
        F.hll_union_agg(F.when(F.col("_source") == "arrivals", F.col("_sketch"))).alias("_arrivals"),
        F.hll_union_agg("_sketch").alias("_all"),
    )

    def estimate(col: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.col(col)).cast("double"), F.lit(0.0))

    return per_tenant.select(
        "tenant_id",
        estimate("_ledger").alias("ledger_keys"),
        estimate("_arrivals").alias("arrival_keys"),
        estimate("_all").alias("combined_keys"),
    )


def effect_integrity_audit(effects: DataFrame, event_log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Findings against the one-effect guarantee.

    ``duplicate_effect``: several effect rows for one (tenant, event, worker);
    ``missing_effect``: a COMPLETED event with a PROCESSED attempt but no effect;
    ``orphan_effect``: an effect for an unknown event; ``hash_mismatch``: an
    effect whose hash differs from the event's.
    """
    duplicates = (
        effects.groupBy("tenant_id", "event_pk", "worker")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
        .withColumn("finding", F.lit("duplicate_effect"))
    )
    processed = attempts.where(F.col("reason_code") == "PROCESSED").select("event_pk").distinct()
    completed = event_log.where(F.col("processing_status") == "COMPLETED").select("tenant_id", "event_pk")
    missing = (
        completed.join(processed, "event_pk", "left_semi")
        .join(effects.select("tenant_id", "event_pk"), ["tenant_id", "event_pk"], "left_anti")
        .select(
            F.lit("missing_effect").alias("finding"), "tenant_id", "event_pk",
            F.lit(None).cast("string").alias("worker"), F.lit(1).cast("bigint").alias("count"),
        )
    )
    events = event_log.select("event_pk", F.col("hash").alias("_event_hash"))
    joined = effects.join(events, "event_pk", "left")
    orphans = joined.where(F.col("_event_hash").isNull()).select(
        F.lit("orphan_effect").alias("finding"), "tenant_id", "event_pk", "worker", F.lit(1).cast("bigint").alias("count")
    )
    mismatches = joined.where(F.col("_event_hash").isNotNull() & (F.col("effect_hash") != F.col("_event_hash"))).select(
        F.lit("hash_mismatch").alias("finding"), "tenant_id", "event_pk", "worker", F.lit(1).cast("bigint").alias("count")
    )
    return (
        duplicates.select("finding", "tenant_id", "event_pk", "worker", F.col("count").cast("bigint").alias("count"))
        .unionByName(missing)
        .unionByName(orphans)
        .unionByName(mismatches)
    )


def validation_issue_counts(validated: DataFrame) -> DataFrame:
    """Invalid requests per tenant, UTC day and offending field."""
    from eventyard.functions.time import utc_date

    return (
        validated.where(~F.col("is_valid"))
        .select("tenant_id", utc_date(F.col("received_at")).alias("day"), F.explode("issue_fields").alias("field"))
        .groupBy("tenant_id", "day", "field")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def ingest_counts(decisions: DataFrame) -> DataFrame:
    """Ingest outcomes by tenant (as given, null included), source and outcome."""
    return decisions.groupBy("tenant_id", F.col("source_label").alias("source"), F.col("decision").alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def tenant_dedupe_ratio(decisions: DataFrame) -> DataFrame:
    """Per tenant and UTC day of arrival: arrivals that reached the dedupe step and the
    share caught by each layer, to spot producers that resend too much."""
    from eventyard.functions.time import utc_date

    keyed = decisions.where(F.col("decision").isin("accepted", "duplicate"))
    counts = keyed.groupBy("tenant_id", utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.col("dedupe_layer") == "recent").alias("recent"),
        F.count_if(F.col("dedupe_layer") == "durable").alias("durable"),
    )
    return counts.withColumn("recent_share", F.col("recent") / F.col("arrivals")).withColumn(
        "durable_share", F.col("durable") / F.col("arrivals")
    )


def dedupe_hits(decisions: DataFrame) -> DataFrame:
    """Duplicates by tenant and the layer that caught them."""
    return (
        decisions.where(F.col("decision") == "duplicate")
        .groupBy("tenant_id", F.col("dedupe_layer").alias("layer"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )


# Reference SQL (DuckDB, tables as views of the same names) for the default parameters.
DLQ_REASONS_SQL = """
WITH g AS (
  SELECT reason_code, error_message, count(*) AS total FROM attempts WHERE status = 'DLQ'
  GROUP BY reason_code, error_message
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, coalesce(reason_code, 'UNKNOWN'), coalesce(error_message, 'unknown'),
                                 reason_code IS NULL, error_message IS NULL) AS INTEGER) AS rank,
       coalesce(reason_code, 'UNKNOWN') AS reason_code, coalesce(error_message, 'unknown') AS error_message, total
FROM g QUALIFY rank <= 25
"""

RETRY_COUNTS_SQL = """
SELECT a.tenant_id, e.type, count(*) AS retries
FROM attempts a LEFT JOIN event_log e USING (event_pk) WHERE a.status = 'RETRY'
GROUP BY a.tenant_id, e.type
"""

DLQ_COUNTS_SQL = """
SELECT a.tenant_id, e.type, CASE WHEN a.reason_code = 'RETRY_EXHAUSTED' THEN 'exhausted' ELSE 'direct' END AS kind,
       count(*) AS dead_letters
FROM attempts a LEFT JOIN event_log e USING (event_pk) WHERE a.status = 'DLQ'
GROUP BY ALL
"""

DLQ_SIZE_SQL = "SELECT count(*) FILTER (WHERE status = 'DLQ') AS dlq_size FROM attempts"

INGEST_LATENCY_HISTOGRAM_SQL = """
WITH r AS (SELECT arrival_seq, any_value(endpoint) AS endpoint, any_value(latency_ms) AS latency_ms
           FROM requests GROUP BY arrival_seq),
obs AS (SELECT endpoint, latency_ms FROM r UNION ALL SELECT '/v1/ingest/stream', latency_ms FROM uploads),
b AS (SELECT * FROM (VALUES ('1', 1.0), ('5', 5.0), ('10', 10.0), ('50', 50.0), ('100', 100.0), ('250', 250.0),
                            ('500', 500.0), ('1000', 1000.0), ('2000', 2000.0), ('+Inf', 'infinity'::DOUBLE)) b(le, bound))
SELECT endpoint, le, count(*) FILTER (WHERE latency_ms <= bound) AS bucket_count, sum(latency_ms) AS sum_ms,
       count(*) AS count
FROM obs, b GROUP BY endpoint, le
"""

WORKER_LATENCY_HISTOGRAM_SQL = """
WITH obs AS (
  SELECT a.tenant_id, e.type, a.status, a.duration_ms FROM attempts a LEFT JOIN event_log e USING (event_pk)
  WHERE a.status = 'SUCCESS'
),
b AS (SELECT * FROM (VALUES ('1', 1.0), ('5', 5.0), ('10', 10.0), ('50', 50.0), ('100', 100.0), ('250', 250.0),
                            ('500', 500.0), ('1000', 1000.0), ('2500', 2500.0), ('5000', 5000.0),
                            ('+Inf', 'infinity'::DOUBLE)) b(le, bound))
SELECT tenant_id, type, status, le, count(*) FILTER (WHERE duration_ms <= bound) AS bucket_count,
       CAST(sum(duration_ms) AS DOUBLE) AS sum_ms, count(*) AS count
FROM obs, b GROUP BY tenant_id, type, status, le
"""

EFFECT_INTEGRITY_AUDIT_SQL = """
SELECT 'duplicate_effect' AS finding, tenant_id, event_pk, worker, count(*) AS count
FROM effects GROUP BY tenant_id, event_pk, worker HAVING count(*) > 1
UNION ALL
SELECT 'missing_effect', e.tenant_id, e.event_pk, NULL, 1 FROM event_log e
WHERE e.processing_status = 'COMPLETED'
  AND e.event_pk IN (SELECT event_pk FROM attempts WHERE reason_code = 'PROCESSED')
  AND NOT EXISTS (SELECT 1 FROM effects f WHERE f.event_pk = e.event_pk AND f.tenant_id = e.tenant_id)
UNION ALL
SELECT 'orphan_effect', f.tenant_id, f.event_pk, f.worker, 1 FROM effects f
WHERE f.event_pk NOT IN (SELECT event_pk FROM event_log)
UNION ALL
SELECT 'hash_mismatch', f.tenant_id, f.event_pk, f.worker, 1 FROM effects f JOIN event_log e USING (event_pk)
WHERE f.effect_hash <> e.hash
"""


def replay_effect_audit(replays: DataFrame, event_log: DataFrame, attempts: DataFrame, effects: DataFrame) -> DataFrame:
    """Per replay request: did the event run again, how did its latest attempt since the
    request end, and does it still hold at most one effect per worker?

    ``known`` is false for requests naming no stored event. Attempts are counted
    per event first, so each join moves one row per event.
    """
    requests = replays.select("request_id", "event_pk", "mode", "requested_at")
    since = (
        attempts.join(requests.select("request_id", "event_pk", "requested_at"), "event_pk")
        .where(F.col("created_at") >= F.col("requested_at"))
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("attempts_since"),
            F.max_by("status", F.struct("created_at", "attempt_id")).alias("latest_status"),
        )
    )
    per_worker = effects.groupBy("event_pk", "worker").agg(F.count(F.lit(1)).alias("_n"))
    effect_counts = per_worker.groupBy("event_pk").agg(
        F.sum("_n").alias("effects"), F.max("_n").alias("_most_per_worker")
    )
    return (
        requests.join(event_log.select("event_pk", "tenant_id"), "event_pk", "left")
        .join(since, "request_id", "left")
        .join(effect_counts, "event_pk", "left")
        .select(
            "request_id",
            "event_pk",
            "tenant_id",
            "mode",
            F.col("tenant_id").isNotNull().alias("known"),
            F.coalesce(F.col("attempts_since"), F.lit(0)).cast("bigint").alias("attempts_since"),
            "latest_status",
            F.coalesce(F.col("effects"), F.lit(0)).cast("bigint").alias("effects"),
            F.coalesce(F.col("_most_per_worker") <= 1, F.lit(True)).alias("single_effect"),
        )
    )


REPLAY_EFFECT_AUDIT_SQL = """
WITH r AS (SELECT request_id, event_pk, mode, requested_at FROM replays),
s AS (
  SELECT r.request_id, count(*) AS attempts_since,
         arg_max_null(a.status, struct_pack(c := a.created_at, i := a.attempt_id)) AS latest_status
  FROM r JOIN attempts a USING (event_pk) WHERE a.created_at >= r.requested_at GROUP BY r.request_id
),
w AS (SELECT event_pk, worker, count(*) AS n FROM effects GROUP BY event_pk, worker),
e AS (SELECT event_pk, sum(n) AS effects, max(n) AS most FROM w GROUP BY event_pk)
SELECT r.request_id, r.event_pk, l.tenant_id, r.mode, l.tenant_id IS NOT NULL AS known,
       coalesce(s.attempts_since, 0) AS attempts_since, s.latest_status,
       coalesce(e.effects, 0) AS effects, coalesce(e.most <= 1, true) AS single_effect
FROM r LEFT JOIN event_log l USING (event_pk) LEFT JOIN s USING (request_id) LEFT JOIN e USING (event_pk)
"""
