"""What other retry limits would have done to the deliveries on record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.operators.processing import BACKOFF_MS, backoff_delay_ms, latest_failures

DEFAULT_LIMITS = tuple(range(1, 11))


def retry_policy_impact(
    deliveries: DataFrame, outcomes: DataFrame, limits: Sequence[int] = DEFAULT_LIMITS, backoff_ms: Sequence[int] = BACKOFF_MS
) -> DataFrame:
    """For each retry limit, how the deliveries end and how long they wait in all.

    ``deliveries`` are decoded messages that pass the business rules, each judged
    alone from its own attempt number on. An attempt without an outcome succeeds.
    A retryable failure is retried while its number is below the limit and
    otherwise exhausts the delivery; any other failure is final.

    Where a delivery would end without a limit doesn't depend on the limit, so
    deliveries are counted by first and last attempt before the limits are applied.
    """
    failures = latest_failures(outcomes).select(
        F.col("_outcome_outbox").alias("outbox"), F.col("_outcome_attempt").alias("number"), F.col("_failure.retryable").alias("retryable")
    )
    # Retryable failures with consecutive numbers form a run; a delivery that meets one goes on to the run's end.
    place = F.row_number().over(Window.partitionBy("outbox").orderBy("number"))
    runs = failures.where("retryable").withColumn("run", F.col("number") - place)
    run_end = F.max("number").over(Window.partitionBy("outbox", "run")) + 1
    runs = runs.select("outbox", F.col("number").alias("attempt"), run_end.alias("unlimited_end"))
    final = failures.where("not retryable").select("outbox", F.col("number").alias("end"), F.lit(True).alias("final"))
    ends = (
        deliveries.select(F.col("outbox_id").try_cast("bigint").alias("outbox"), "attempt")
        .join(runs, ["outbox", "attempt"], "left")
        .withColumn("end", F.coalesce("unlimited_end", "attempt"))
        .join(final, ["outbox", "end"], "left")
        .groupBy("attempt", "end", F.coalesce("final", F.lit(False)).alias("final"))
        .agg(F.count("*").alias("n"))
    )
    # One row that counts nothing keeps every limit in the result.
    ends = ends.unionByName(deliveries.sparkSession.sql("SELECT 1 AS attempt, 1 AS end, false AS final, 0L AS n"))
    each = ends.withColumn("max_attempts", F.explode(F.array(*[F.lit(limit) for limit in limits])))
    last = F.least("end", F.greatest("attempt", "max_attempts"))
    each = each.withColumn("retries", last - F.col("attempt")).withColumn("exhausted", last < F.col("end"))
    waits = F.transform(F.sequence(F.col("attempt"), last - 1), lambda number: backoff_delay_ms(number, backoff_ms))
    wait = F.when(F.col("retries") > 0, F.aggregate(waits, F.lit(0).cast("bigint"), lambda total, ms: total + ms)).otherwise(0)

    def deliveries_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return each.groupBy("max_attempts").agg(
        F.sum("n").alias("deliveries"),
        deliveries_where(~F.col("exhausted") & ~F.col("final")).alias("succeeded"),
        deliveries_where(~F.col("exhausted") & F.col("final")).alias("final_errors"),
        deliveries_where(F.col("exhausted")).alias("exhausted"),
        F.sum(F.col("n") * F.col("retries")).alias("retries"),
        F.sum(F.col("n") * wait).alias("wait_ms"),
    )
