"""Publisher run: select due outbox rows, deliver them as messages, record results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.operators.delivery import (
    DEFAULT_BATCH_LIMIT,
    DEFAULT_STALE_SECONDS,
    due_outbox,
    publish_messages,
    reconcile_outbox,
)
from eventyard.plans.storage import BatchWriter

# Layout of the delivered messages, partitioned by topic.
SENT_MESSAGES = "outbox_id bigint, key string, value string, headers map<string,string>, published_at timestamp, topic string"


def relay_outbox(
    outbox: DataFrame,
    as_of,
    stale_seconds: int = DEFAULT_STALE_SECONDS,
    limit: int = DEFAULT_BATCH_LIMIT,
) -> DataFrame:
    """Messages for the rows selected in this run, each published at ``as_of``."""
    selected = due_outbox(outbox, as_of, stale_seconds, limit).select("outbox_id")
    chosen = outbox.join(selected, "outbox_id", "left_semi")
    return publish_messages(chosen).withColumn("published_at", F.lit(as_of).cast("timestamp"))


def run_publisher(
    outbox: DataFrame,
    writer: BatchWriter,
    as_of,
    batch_id: int = 0,
    stale_seconds: int = DEFAULT_STALE_SECONDS,
    limit: int = DEFAULT_BATCH_LIMIT,
) -> DataFrame:
    """Deliver one batch: messages by topic, one success result each, reconciled outbox.

    Returns the stored messages of the run.
    """
    spark = outbox.sparkSession
    writer.write("messages", relay_outbox(outbox, as_of, stale_seconds, limit), partition_by=["topic"])
    sent = writer.read(spark, "messages", SENT_MESSAGES)
    now = F.lit(as_of).cast("timestamp")
    results = sent.select(
        "outbox_id",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(True).alias("success"),
        F.lit(None).cast("string").alias("error"),
        now.alias("batch_started_at"),
        now.alias("finished_at"),
    )
    writer.write("results", results)
    writer.write("outbox_state", reconcile_outbox(outbox, writer.read(spark, "results")))
    return sent
