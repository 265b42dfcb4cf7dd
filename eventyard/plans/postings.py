"""A worker that posts event amounts to a ledger, with a limit on the amount.

It shows how a worker gets a further rule and a handler from outside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.functions.json import as_string, field, is_number, parse_value, with_computed_once
from eventyard.operators.processing import Rule
from eventyard.plans.storage import BatchWriter
from eventyard.plans.worker import process_messages, write_worker_outputs

WORKER = "worker-ledger"
MAX_AMOUNT = 10_000


def amount_limit(most: float = MAX_AMOUNT) -> Rule:
    """Events with a numeric ``amount`` above ``most`` are not posted."""
    amount = field(F.col("payload_json"), "amount")
    above = F.when(is_number(amount), F.variant_get(amount, "$", "double") > most)
    return Rule("AMOUNT_ABOVE_LIMIT", f"payload.amount is above {most}", above)


def post_amounts(processed: DataFrame) -> DataFrame:
    """A posting for each event: its ``amount`` if that is a JSON number and its ``currency`` if that is a string."""
    read = with_computed_once(processed, "_payload", parse_value(F.col("payload")))
    amount = field(F.col("_payload"), "amount")
    return read.select(
        "msg_no", "tenant_id", "event_pk",
        F.when(is_number(amount), F.variant_get(amount, "$", "double")).alias("amount"),
        as_string(field(F.col("_payload"), "currency")).alias("currency"),
    )


def run_postings(messages: DataFrame, effects: DataFrame, outcomes: DataFrame, writer: BatchWriter) -> DataFrame:
    """Process all messages for this worker; each with its route and, if it was posted, the posting."""
    routed = process_messages(messages, effects, outcomes, WORKER, more_rules=[amount_limit()])
    stored = write_worker_outputs(routed, writer, WORKER, post_amounts)
    postings = writer.read(messages.sparkSession, "handled").select("msg_no", "amount", "currency")
    return stored.join(postings, "msg_no", "left").select("msg_no", "event_pk", "status", "reason_code", "amount", "currency")
