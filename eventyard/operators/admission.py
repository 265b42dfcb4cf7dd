"""Admission gates: tenant allowlist, body size cap and per-minute quotas.

Gates label rows rather than dropping them, so rejected traffic stays queryable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.functions.json import compact_json_bytes
from eventyard.functions.positions import positions
from eventyard.functions.time import minute_start, seconds_to_reset
from eventyard.operators.envelope import tenant_present

DEFAULT_TENANT_LIMIT = 6000
DEFAULT_ADMIN_LIMIT = 300
DEFAULT_MAX_EVENT_BYTES = 256 * 1024


def tenant_check(tenant: Column, allowlist: list[str] | None = None) -> Column:
    """``missing``, ``not_allowed`` or ``ok``; an empty allowlist admits every tenant."""
    check = F.when(~tenant_present(tenant), F.lit("missing"))
    if allowlist:
        check = check.when(~tenant.isin(list(allowlist)), F.lit("not_allowed"))
    return check.otherwise(F.lit("ok"))


def check_tenants(df: DataFrame, allowlist: list[str] | None = None) -> DataFrame:
    """Add ``tenant_check`` by exact match of the tenant header against the allowlist."""
    return df.withColumn("tenant_check", tenant_check(F.col("tenant_id"), allowlist))


def check_event_size(df: DataFrame, max_bytes: int = DEFAULT_MAX_EVENT_BYTES, parsed: str = "parsed") -> DataFrame:
    """Add ``body_bytes`` (compact JSON length in UTF-8) and ``too_large``.

    ``parsed`` names a variant column that is null when the body is not JSON.
    Exactly the cap passes. A body within the cap as sent is within it once compact,
    so callers that only need ``too_large`` measure few bodies.
    """
    size = F.when(F.col(parsed).isNotNull(), compact_json_bytes(F.col("body")))
    sent_within = F.octet_length("body") <= F.lit(max_bytes)
    return df.withColumn("body_bytes", size).withColumn(
        "too_large", F.when(sent_within, F.lit(False)).otherwise(F.coalesce(F.col("body_bytes") > F.lit(max_bytes), F.lit(False)))
    )


def quota_state(
    df: DataFrame,
    limit: int,
    partition: list[str],
    order: list[str],
    prior_counts: DataFrame | None = None,
) -> DataFrame:
    """Position of each call within its quota minute and the resulting quota state.

    ``n`` is the 1-based position by ``order`` within ``partition`` plus the minute;
    ``blocked`` is ``n > limit``; ``remaining`` is ``max(0, limit - n)``.
    ``prior_counts`` (partition columns, ``minute_start``, ``prior_n``) holds calls
    already counted by earlier runs of the same minutes; positions continue after them.
    """
    df = positions(df.withColumn("minute_start", minute_start(F.col("received_at"))), [*partition, "minute_start"], order, "n")
    if prior_counts is not None:
        df = df.join(prior_counts, [*partition, "minute_start"], "left").withColumn(
            "n", F.col("n") + F.coalesce(F.col("prior_n"), F.lit(0))
        )
    return (
        df
        .withColumn("blocked", F.col("n") > F.lit(limit))
        .withColumn("remaining", F.greatest(F.lit(limit) - F.col("n"), F.lit(0)).cast("bigint"))
        .withColumn("reset_seconds", seconds_to_reset(F.col("received_at")))
        .drop("prior_n")
    )


def counted_calls(calls: DataFrame, partition: list[str]) -> DataFrame:
    """Calls per partition and minute, as ``prior_counts`` for a later run."""
    return calls.groupBy(*partition, minute_start(F.col("received_at")).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("prior_n")
    )


def tenant_quota(requests: DataFrame, limit: int = DEFAULT_TENANT_LIMIT) -> DataFrame:
    """Quota state of each distinct request of a present tenant, per epoch-aligned minute.

    Every request counts, blocked or not, valid or not.
    """
    calls = requests.dropDuplicates(["arrival_seq"]).where(tenant_present(F.col("tenant_id")))
    return quota_state(calls, limit, ["tenant_id"], ["received_at", "arrival_seq"])


def admin_quota(admin_log: DataFrame, limit: int = DEFAULT_ADMIN_LIMIT) -> DataFrame:
    """Audit admin calls against one shared per-minute counter of authorized calls.

    Unauthorized calls (false or null) are not counted and get null ``n`` and
    ``remaining`` and ``blocked`` false.
    """
    counted = admin_log.where(F.col("authorized") == F.lit(True))
    state = quota_state(counted, limit, [], ["received_at", "arrival_seq"]).select(
        "arrival_seq", "n", "blocked", "remaining"
    )
    return (
        admin_log.join(state, "arrival_seq", "left")
        .withColumn("minute_start", minute_start(F.col("received_at")))
        .withColumn("blocked", F.coalesce(F.col("blocked"), F.lit(False)))
        .withColumn("reset_seconds", seconds_to_reset(F.col("received_at")))
    )


def quota_windows(requests: DataFrame, limit: int = DEFAULT_TENANT_LIMIT) -> DataFrame:
    """Admitted and blocked requests per tenant and tumbling UTC minute."""
    calls = requests.dropDuplicates(["arrival_seq"]).where(tenant_present(F.col("tenant_id")))
    return window_counts(calls, limit)


def window_counts(calls: DataFrame, limit: int) -> DataFrame:
    """Per (tenant, minute) counts; the first ``limit`` calls of a minute are admitted."""
    counts = calls.groupBy("tenant_id", minute_start(F.col("received_at")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    return (
        counts.withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 MINUTE"))
        .withColumn("admitted", F.least(F.col("requests"), F.lit(limit).cast("bigint")))
        .withColumn("blocked", F.col("requests") - F.col("admitted"))
        .select("tenant_id", "window_start", "window_end", "requests", "admitted", "blocked")
    )


# Reference SQL (DuckDB, tables as views of the same names) for the default parameters.
TENANT_CHECK_SQL = """
SELECT arrival_seq, tenant_id,
       CASE WHEN tenant_id IS NULL OR tenant_id = '' THEN 'missing' ELSE 'ok' END AS tenant_check
FROM requests
"""

TENANT_QUOTA_SQL = """
WITH r AS (
  SELECT arrival_seq, any_value(tenant_id) AS tenant_id, any_value(received_at) AS received_at
  FROM requests GROUP BY arrival_seq
), m AS (
  SELECT *, epoch_us(received_at) - epoch_us(received_at) % 60000000 AS minute_us
  FROM r WHERE tenant_id IS NOT NULL AND tenant_id <> ''
), n AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, minute_us ORDER BY received_at, arrival_seq) AS n FROM m
)
SELECT arrival_seq, tenant_id, make_timestamp(minute_us) AS minute_start, n, n > 6000 AS blocked,
       greatest(6000 - n, 0) AS remaining,
       CAST(60 - (epoch_us(received_at) // 1000000) % 60 AS INTEGER) AS reset_seconds
FROM n
"""

ADMIN_QUOTA_SQL = """
WITH a AS (SELECT *, epoch_us(received_at) - epoch_us(received_at) % 60000000 AS minute_us FROM admin_log),
c AS (
  SELECT arrival_seq, row_number() OVER (PARTITION BY minute_us ORDER BY received_at, arrival_seq) AS n
  FROM a WHERE authorized
)
SELECT a.arrival_seq, make_timestamp(a.minute_us) AS minute_start, c.n,
       coalesce(c.n > 300, false) AS blocked,
       CASE WHEN c.n IS NOT NULL THEN greatest(300 - c.n, 0) END AS remaining,
       CAST(60 - (epoch_us(a.received_at) // 1000000) % 60 AS INTEGER) AS reset_seconds
FROM a LEFT JOIN c USING (arrival_seq)
"""

QUOTA_WINDOWS_SQL = """
WITH r AS (
  SELECT arrival_seq, any_value(tenant_id) AS tenant_id, any_value(received_at) AS received_at
  FROM requests GROUP BY arrival_seq
), m AS (
  SELECT tenant_id, epoch_us(received_at) - epoch_us(received_at) % 60000000 AS minute_us
  FROM r WHERE tenant_id IS NOT NULL AND tenant_id <> ''
)
SELECT tenant_id, make_timestamp(minute_us) AS window_start, make_timestamp(minute_us + 60000000) AS window_end,
       count(*) AS requests, least(count(*), 6000) AS admitted, count(*) - least(count(*), 6000) AS blocked
FROM m GROUP BY tenant_id, minute_us
"""
