"""Dedupe windows that a stream carries from one micro-batch to the next.

After each micro-batch the latest window and the last arrival of every live key
are written as one small table, and the next micro-batch reads only that table.
Arrivals behind the last one of their key are labelled on from its window. An
arrival before it can change the labels of those after it, so the keys of such
late rows are walked again from all their stored arrivals.

A key leaves the table one time-to-live after its window ended. Until then every
row for it is known to be late or not; a row older than that is treated as late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.operators.dedupe import dedupe_layers
from eventyard.plans.storage import BatchWriter, read_batches

KEY = ["tenant_id", "dedupe_key"]
KEYED_ARRIVALS = "arrival_seq bigint, tenant_id string, dedupe_key string, received_at timestamp"
LABELS = f"{KEYED_ARRIVALS}, recent boolean, labelled_in bigint"
KEY_WINDOWS = (
    "tenant_id string, dedupe_key string, window_start timestamp, last struct<received_at:timestamp,arrival_seq:bigint>"
)
PLACE = ["received_at", "arrival_seq"]


def label_batch(arrivals: DataFrame, out_root: str, batch_id: int, ttl_seconds: int) -> None:
    """Label one micro-batch of keyed arrivals and store the key windows for the next one.

    Micro-batches are numbered from 0. Running one again writes nothing twice. A
    copy of an earlier arrival (the same ``arrival_seq``) counts once.
    """
    spark = arrivals.sparkSession
    writer = BatchWriter(out_root, str(batch_id))
    before = BatchWriter(out_root, str(batch_id - 1))
    state = before.read(spark, "windows", KEY_WINDOWS) if batch_id else spark.createDataFrame([], KEY_WINDOWS)
    writer.write("keys", arrivals.dropDuplicates(["arrival_seq"]))
    new = writer.read(spark, "keys", KEYED_ARRIVALS)
    ttl = F.make_dt_interval(secs=F.lit(ttl_seconds))

    # The key with the newest arrival never expires, so the table also tells how far the stream has come.
    clock = _latest(state, "last.received_at")
    first = new.groupBy(*KEY).agg(F.min(F.struct(*PLACE)).alias("first")).join(state.select(*KEY, "last"), KEY, "left")
    unknown = F.col("last").isNull() & (F.col("first.received_at") < clock - ttl)
    writer.write("late_keys", first.where((F.col("first") <= F.col("last")) | unknown).select(*KEY))
    late = writer.read(spark, "late_keys", "tenant_id string, dedupe_key string")

    labelled = _labels(new.join(late, KEY, "left_anti"), state, ttl_seconds)
    if not late.isEmpty():
        stored = read_batches(spark, out_root, "keys", KEYED_ARRIVALS, before=batch_id + 1)
        again = stored.join(late, KEY, "left_semi").dropDuplicates(["arrival_seq"])
        labelled = labelled.unionByName(_labels(again, None, ttl_seconds))
    writer.write("labels", labelled.withColumn("labelled_in", F.lit(batch_id).cast("bigint")))

    touched = writer.read(spark, "labels", LABELS).groupBy(*KEY).agg(
        F.max(F.when(~F.col("recent"), F.col("received_at"))).alias("opened"), F.max(F.struct(*PLACE)).alias("newest")
    )
    windows = state.join(touched, KEY, "full").select(
        *KEY, F.coalesce("opened", "window_start").alias("window_start"), F.coalesce("newest", "last").alias("last")
    )
    now_at = F.greatest(clock, _latest(new, "received_at"))
    writer.write("windows", windows.where(F.col("window_start") + ttl + ttl > now_at))


def _latest(rows: DataFrame, column: str) -> Column:
    micros = rows.agg(F.max(F.unix_micros(column))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _labels(arrivals: DataFrame, windows: DataFrame | None, ttl_seconds: int) -> DataFrame:
    no_ledger = arrivals.select(*KEY).limit(0)
    timed = arrivals.withColumn("at", F.col("received_at"))
    layers = dedupe_layers(timed, no_ledger, ["received_at", "at", "arrival_seq"], ttl_seconds, open_windows=windows)
    return layers.select("arrival_seq", *KEY, F.col("at").alias("received_at"), (F.col("layer") == "recent").alias("recent"))


def latest_labels(spark: SparkSession, out_root: str) -> DataFrame:
    """``arrival_seq``, tenant, key and ``recent`` of every arrival so far, as last labelled."""
    labels = read_batches(spark, out_root, "labels", LABELS)
    newest = F.max_by(F.struct(*KEY, "recent"), "labelled_in").alias("label")
    return labels.groupBy("arrival_seq").agg(newest).select("arrival_seq", "label.*")
