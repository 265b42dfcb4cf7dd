"""What became of accepted events: stuck deliveries, time to effect and applied amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventyard.functions.json import as_string, field, is_number, parse_value, with_computed_once


def unsettled_events(event_log: DataFrame, outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Stored events without a final outcome, the stage each is stuck in and since when.

    The first stage that applies counts: ``not_enqueued`` (no outbox row),
    ``not_published`` (an outbox row still waits), ``not_attempted`` (no attempt
    since the newest outbox row) and ``retry_waiting`` (the latest attempt asks for
    a retry). Replays count, so a completed event can be unsettled again. Outbox
    rows and attempts are reduced to one row per event before they are joined.
    """
    sent = outbox.groupBy("event_pk").agg(
        F.max("created_at").alias("_enqueued"),
        F.min(F.when(F.col("status") != "PUBLISHED", F.col("created_at"))).alias("_unpublished"),
    )
    tried = attempts.groupBy("event_pk").agg(F.max(F.struct("created_at", "attempt_id", "status")).alias("_last"))
    attempted = F.col("_last.created_at")
    stages = [
        ("not_enqueued", F.col("_enqueued").isNull(), F.col("created_at")),
        ("not_published", F.col("_unpublished").isNotNull(), F.col("_unpublished")),
        ("not_attempted", attempted.isNull() | (attempted < F.col("_enqueued")), F.col("_enqueued")),
        ("retry_waiting", F.col("_last.status") == "RETRY", attempted),
    ]
    stuck = F.coalesce(*[F.when(applies, F.struct(F.lit(name).alias("stage"), since.alias("since"))) for name, applies, since in stages])
    joined = event_log.join(sent, "event_pk", "left").join(tried, "event_pk", "left")
    return joined.select("event_pk", "tenant_id", "type", stuck.alias("_stuck")).where("_stuck is not null").select(
        "event_pk", "tenant_id", "type", "_stuck.*"
    )


def time_to_effect(event_log: DataFrame, outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Exact median, 95th percentile and maximum of the time from acceptance to effect.

    Per tenant, type and stage: ``publish``, ``pickup``, ``process`` and ``total``,
    in milliseconds. Percentiles are observed values. Durations are first counted
    by whole seconds; only the second that holds a percentile is ranked row by row,
    so no group is sorted as a whole.
    """
    group = ["tenant_id", "type", "stage"]
    first_sent = outbox.groupBy("event_pk").agg(
        F.min(F.struct("created_at", "outbox_id", "published_at"))["published_at"].alias("_published")
    )
    tried = attempts.groupBy("event_pk").agg(
        F.min("created_at").alias("_attempted"),
        F.min(F.when(F.col("status") == "SUCCESS", F.col("created_at"))).alias("_done"),
    )
    events = event_log.join(tried.where("_done is not null"), "event_pk").join(first_sent, "event_pk", "left")
    moments = {"publish": ("created_at", "_published"), "pickup": ("_published", "_attempted"),
               "process": ("_attempted", "_done"), "total": ("created_at", "_done")}
    spans = [
        F.struct(F.lit(stage).alias("stage"), (F.unix_micros(end) - F.unix_micros(start)).alias("micros"))
        for stage, (start, end) in moments.items()
    ]
    durations = events.select("tenant_id", "type", F.inline(F.array(*spans))).where("micros is not null")
    durations = durations.withColumn("second", F.floor(F.col("micros") / 1_000_000))
    counted = durations.groupBy(*group, "second").agg(F.count(F.lit(1)).alias("rows"), F.max("micros").alias("longest"))
    whole = Window.partitionBy(*group)
    before = F.sum("rows").over(whole.orderBy("second").rowsBetween(Window.unboundedPreceding, -1))
    counted = counted.select(
        *group, "second", "rows", F.coalesce(before, F.lit(0)).alias("before"),
        F.sum("rows").over(whole).alias("events"), F.max("longest").over(whole).alias("longest"),
    )
    wanted = counted.withColumn("percent", F.explode(F.array(F.lit(50), F.lit(95)))).withColumn(
        "place", F.expr("(percent * events + 99) div 100") - F.col("before")
    ).where("place between 1 and rows")
    ranked = durations.join(wanted, [*group, "second"]).withColumn(
        "row", F.row_number().over(Window.partitionBy(*group, "percent", "second").orderBy("micros"))
    )

    def at_percent(percent: int):
        return (F.max(F.when(F.col("percent") == percent, F.col("micros"))) / 1000).alias(f"p{percent}_ms")

    return ranked.where("row = place").groupBy(*group).agg(
        F.max("events").alias("events"), at_percent(50), at_percent(95), (F.max("longest") / 1000).alias("max_ms")
    )


def applied_amounts_monthly(event_log: DataFrame, effects: DataFrame) -> DataFrame:
    """Amounts of events that took effect, by tenant, month, type and currency.

    An event counts once, however often it was resent, replayed or applied.
    Only JSON numbers count as amounts and only JSON strings as currencies.
    """
    applied = event_log.join(effects, ["tenant_id", "event_pk"], "left_semi")
    parsed = with_computed_once(applied.select("tenant_id", "type", "occurred_at", "payload"), "_body", parse_value(F.col("payload")))
    amount = field(F.col("_body"), "amount")
    return (
        parsed.select(
            "tenant_id", F.trunc("occurred_at", "month").alias("month"), "type",
            as_string(field(F.col("_body"), "currency")).alias("currency"),
            F.when(is_number(amount), F.try_variant_get(amount, "$", "double")).alias("_amount"),
        )
        .groupBy("tenant_id", "month", "type", "currency")
        .agg(F.count(F.lit(1)).alias("events"), F.count("_amount").alias("with_amount"), F.sum("_amount").alias("amount"))
    )


UNSETTLED_EVENTS_SQL = """
WITH newest AS (SELECT event_pk, max(created_at) AS at FROM outbox GROUP BY event_pk),
waiting AS (SELECT event_pk, min(created_at) AS at FROM outbox WHERE status <> 'PUBLISHED' GROUP BY event_pk),
latest AS (
  SELECT event_pk, created_at AS at, status FROM attempts
  QUALIFY row_number() OVER (PARTITION BY event_pk ORDER BY created_at DESC, attempt_id DESC) = 1)
SELECT e.event_pk, e.tenant_id, e.type,
  CASE WHEN n.at IS NULL THEN 'not_enqueued' WHEN w.at IS NOT NULL THEN 'not_published'
       WHEN l.at IS NULL OR l.at < n.at THEN 'not_attempted' ELSE 'retry_waiting' END AS stage,
  CASE WHEN n.at IS NULL THEN e.created_at WHEN w.at IS NOT NULL THEN w.at
       WHEN l.at IS NULL OR l.at < n.at THEN n.at ELSE l.at END AS since
FROM event_log e LEFT JOIN newest n USING (event_pk) LEFT JOIN waiting w USING (event_pk) LEFT JOIN latest l USING (event_pk)
WHERE n.at IS NULL OR w.at IS NOT NULL OR l.at IS NULL OR l.at < n.at OR l.status = 'RETRY'
"""

TIME_TO_EFFECT_SQL = """
WITH sent AS (
  SELECT event_pk, published_at FROM outbox
  QUALIFY row_number() OVER (PARTITION BY event_pk ORDER BY created_at, outbox_id) = 1),
tried AS (
  SELECT event_pk, min(created_at) AS attempted, min(created_at) FILTER (WHERE status = 'SUCCESS') AS done
  FROM attempts GROUP BY event_pk),
moments AS (
  SELECT tenant_id, type, e.created_at AS accepted, published_at, attempted, done
  FROM event_log e JOIN tried USING (event_pk) LEFT JOIN sent USING (event_pk) WHERE done IS NOT NULL),
spans AS (
  SELECT tenant_id, type, 'publish' AS stage, epoch_us(published_at) - epoch_us(accepted) AS us FROM moments
  UNION ALL SELECT tenant_id, type, 'pickup', epoch_us(attempted) - epoch_us(published_at) FROM moments
  UNION ALL SELECT tenant_id, type, 'process', epoch_us(done) - epoch_us(attempted) FROM moments
  UNION ALL SELECT tenant_id, type, 'total', epoch_us(done) - epoch_us(accepted) FROM moments),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, type, stage ORDER BY us) AS place,
    count(*) OVER (PARTITION BY tenant_id, type, stage) AS events
  FROM spans WHERE us IS NOT NULL)
SELECT tenant_id, type, stage, count(*) AS events,
  max(us) FILTER (WHERE place = (50 * events + 99) // 100) / 1000 AS p50_ms,
  max(us) FILTER (WHERE place = (95 * events + 99) // 100) / 1000 AS p95_ms, max(us) / 1000 AS max_ms
FROM ranked GROUP BY tenant_id, type, stage
"""

APPLIED_AMOUNTS_MONTHLY_SQL = """
WITH applied AS (
  SELECT tenant_id, type, occurred_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
  FROM event_log e WHERE EXISTS (SELECT 1 FROM effects f WHERE f.tenant_id = e.tenant_id AND f.event_pk = e.event_pk)),
typed AS (
  SELECT tenant_id, date_trunc('month', occurred_at)::DATE AS month, type,
    CASE WHEN json_type(body, '$.currency') = 'VARCHAR' THEN body ->> '$.currency' END AS currency,
    CASE WHEN json_type(body, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (body ->> '$.amount')::DOUBLE END AS amount
  FROM applied)
SELECT tenant_id, month, type, currency, count(*) AS events, count(amount) AS with_amount, sum(amount) AS amount
FROM typed GROUP BY ALL
"""
