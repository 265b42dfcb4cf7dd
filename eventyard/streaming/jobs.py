"""Structured Streaming jobs of the gateway.

Stateful decisions that span micro-batches (quota minutes, dedupe windows,
event ids, effects) are carried by files: each micro-batch writes its outputs to
its own ``batch_id`` folders and reads the folders of the batches before it as
prior state, so a replayed micro-batch writes exactly what it wrote before. No
row is dropped for being late.

Every query is checkpointed, so a restart continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.operators.admission import DEFAULT_TENANT_LIMIT
from eventyard.operators.dedupe import DEFAULT_TTL_SECONDS, dedupe_keys, with_fingerprints
from eventyard.operators.delivery import publish_messages
from eventyard.operators.envelope import normalize_envelopes, tenant_present, validate_envelopes
from eventyard.operators.processing import DEFAULT_MAX_ATTEMPTS, DEFAULT_WORKER, route_outcomes
from eventyard.plans import ingest as ingest_plan
from eventyard.plans.storage import BatchWriter, read_batches
from eventyard.plans.worker import write_worker_outputs
from eventyard.schemas import REQUEST_DECISIONS
from eventyard.sources.messages import decode_messages
from eventyard.streaming.key_windows import label_batch
from eventyard.functions.numbering import number_rows

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a state store itself.

    Days of dedupe keys and quota windows outgrow executor memory; RocksDB keeps
    them on local disk and checkpoints them with the query.
    """
    if not spark.conf.get(STATE_STORE_SETTING, None):
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)

# Columns of stored decisions that later micro-batches read back as prior state.
UPLOAD_PRIOR = (
    "upload_id string, record_no int, tenant_id string, received_at timestamp, decision string, "
    "dedupe_layer string, dedupe_key string, event_pk string, inserted boolean, event_id string, hash string"
)
UPLOAD_LOG = "upload_id string, tenant_id string, received_at timestamp"
ROUTED_PRIOR = "msg_no bigint"
EFFECT_KEYS = "tenant_id string, event_pk string, worker string"


def _file_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(df: DataFrame, checkpoint: str, batch_fn=None, mode: str = "append", available_now: bool = True, sink=None):
    use_rocksdb_state(df.sparkSession)
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    elif sink is not None:
        writer = sink(writer)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _last_outbox_id(spark: SparkSession, out_root: str, batch_id: int) -> int:
    """The highest outbox id that earlier micro-batches gave."""
    rows = read_batches(spark, out_root, "outbox", "outbox_id bigint", before=batch_id)
    return rows.agg(F.max("outbox_id")).first()[0] or 0


def stream_ingest(
    spark: SparkSession,
    source: str,
    schema: str,
    key_ledger: DataFrame,
    event_log: DataFrame,
    out_root: str,
    checkpoint: str,
    settings: ingest_plan.IngestSettings = ingest_plan.IngestSettings(),
    files_per_batch: int | None = 1,
    available_now: bool = True,
):
    """Continuous single-event ingest from a folder of request files.

    Each micro-batch is decided by the batch ingest with the earlier batches'
    decisions as prior state, then writes decisions, events, ledger keys,
    outbox rows and quarantine to its batch folders below ``out_root``.
    Malformed bodies become ``invalid`` rows; nothing fails a micro-batch.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        prior = read_batches(spark, out_root, "decisions", REQUEST_DECISIONS, before=batch_id)
        writer = BatchWriter(out_root, str(batch_id))
        decisions = ingest_plan.ingest_requests(
            batch, key_ledger, event_log, settings, prior, materialize=ingest_plan.staging_in(writer)
        )
        writer.write("decisions", decisions)
        ingest_plan.write_ingest_outputs(writer.read(spark, "decisions"), writer, _last_outbox_id(spark, out_root, batch_id))

    stream = _file_stream(spark, source, schema, files_per_batch)
    return _start(stream, checkpoint, run_batch, available_now=available_now)


def stream_ingest_uploads(
    spark: SparkSession,
    source: str,
    schema: str,
    key_ledger: DataFrame,
    event_log: DataFrame,
    out_root: str,
    checkpoint: str,
    settings: ingest_plan.IngestSettings = ingest_plan.IngestSettings(),
    files_per_batch: int | None = 1,
    available_now: bool = True,
):
    """Continuous bulk-upload ingest from a folder of upload files, whole uploads per micro-batch."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        prior = read_batches(spark, out_root, "decisions", UPLOAD_PRIOR, before=batch_id)
        prior_uploads = read_batches(spark, out_root, "upload_log", UPLOAD_LOG, before=batch_id)
        uploads = batch.join(prior_uploads.select("upload_id"), "upload_id", "left_anti")
        writer = BatchWriter(out_root, str(batch_id))
        writer.write("upload_gates", ingest_plan.upload_gates(uploads, settings, prior_uploads))
        gates = writer.read(spark, "upload_gates")
        decisions = ingest_plan.ingest_uploads(
            uploads, key_ledger, event_log, settings, prior=prior, prior_uploads=prior_uploads,
            materialize=ingest_plan.staging_in(writer), gates=gates,
        )
        writer.write("decisions", decisions)
        writer.write("upload_log", uploads.select("upload_id", "tenant_id", "received_at"))
        stored = writer.read(spark, "decisions")
        ingest_plan.write_ingest_outputs(stored, writer, _last_outbox_id(spark, out_root, batch_id))
        summary = ingest_plan.upload_summary(stored, uploads, settings, gates)
        writer.write("upload_summary", summary)

    stream = _file_stream(spark, source, schema, files_per_batch)
    return _start(stream, checkpoint, run_batch, available_now=available_now)


def _count_new_rows(out_root: str, table: str, keys: list[str], count: str):
    """Per micro-batch, count the rows whose ``arrival_seq`` no earlier batch held.

    Nothing is dropped for being late: each batch writes its own exact counts,
    and the totals are their sums. A replayed batch reads only the batches before
    it, so it writes the same counts again.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        writer = BatchWriter(out_root, str(batch_id))
        seen = read_batches(spark, out_root, "seen", "arrival_seq bigint", before=batch_id)
        writer.write("seen", batch.dropDuplicates(["arrival_seq"]).join(seen, "arrival_seq", "left_anti"))
        new = writer.read(spark, "seen", batch.schema)
        writer.write(table, new.groupBy(*keys).agg(F.count(F.lit(1)).alias(count)))

    return run_batch


def _summed(spark: SparkSession, root: str, table: str, schema: str, count: str) -> DataFrame:
    rows = read_batches(spark, root, table, schema)
    keys = [c for c in rows.columns if c != count]
    return rows.groupBy(*keys).agg(F.sum(count).alias(count))


QUOTA_COUNTS = "tenant_id string, window_start timestamp, window_end timestamp, requests bigint"


def stream_quota(
    spark: SparkSession,
    source: str,
    schema: str,
    out_root: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
):
    """Requests per tenant and tumbling minute of arrival time, however late they arrive.

    Windows are on ``received_at``, never on event time. Repeated rows count once.
    """
    minute = F.window("received_at", "1 minute")
    rows = _file_stream(spark, source, schema, files_per_batch).where(tenant_present(F.col("tenant_id")))
    rows = rows.select("arrival_seq", "tenant_id", minute.start.alias("window_start"), minute.end.alias("window_end"))
    counted = _count_new_rows(out_root, "window_counts", ["tenant_id", "window_start", "window_end"], "requests")
    return _start(rows, checkpoint, counted, available_now=available_now)


def quota_result(spark: SparkSession, out_root: str, limit: int = DEFAULT_TENANT_LIMIT) -> DataFrame:
    """Admitted and blocked counts from the window counts of :func:`stream_quota`."""
    counts = _summed(spark, out_root, "window_counts", QUOTA_COUNTS, "requests")
    return counts.withColumn("admitted", F.least(F.col("requests"), F.lit(limit).cast("bigint"))).withColumn(
        "blocked", F.col("requests") - F.col("admitted")
    )


METRIC_COUNTS = "tenant_id string, source string, outcome string, rows bigint"


def stream_metrics(spark: SparkSession, decisions_source: str, out_root: str, checkpoint: str, available_now: bool = True):
    """Running totals of ingest outcomes by tenant, source and outcome.

    Reads the decision files of :func:`stream_ingest` as a stream; a decision
    file rewritten by a replayed micro-batch is counted once, because decisions
    are deduplicated by ``arrival_seq``.
    """
    decisions = spark.readStream.schema(
        "arrival_seq bigint, tenant_id string, source_label string, decision string"
    ).parquet(decisions_source)
    rows = decisions.select(
        "arrival_seq", "tenant_id", F.col("source_label").alias("source"), F.col("decision").alias("outcome")
    )
    counted = _count_new_rows(out_root, "totals", ["tenant_id", "source", "outcome"], "rows")
    return _start(rows, checkpoint, counted, available_now=available_now)


def metrics_result(spark: SparkSession, out_root: str) -> DataFrame:
    return _summed(spark, out_root, "totals", METRIC_COUNTS, "rows")


def stream_dedupe(
    spark: SparkSession,
    source: str,
    schema: str,
    out_root: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
):
    """Label every valid arrival of a stream: is it inside its key's live window, whatever batch brought it?

    Keys live on between micro-batches and expire (see ``key_windows``); a restart
    labels only what is new. The durable ledger is not consulted: this layer only
    saves ledger lookups.
    """
    stream = _file_stream(spark, source, schema, files_per_batch)
    valid = validate_envelopes(stream.where(tenant_present(F.col("tenant_id")))).where(F.col("is_valid"))
    keyed = dedupe_keys(with_fingerprints(normalize_envelopes(valid, identity=["arrival_seq"])))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        label_batch(batch, out_root, batch_id, ttl_seconds)

    arrivals = keyed.select("arrival_seq", "tenant_id", "dedupe_key", "received_at")
    return _start(arrivals, checkpoint, run_batch, available_now=available_now)


OUTBOX_MESSAGES = "outbox_id bigint, topic string, key string, value string, headers map<string,string>"


def stream_relay(
    spark: SparkSession,
    source: str,
    schema: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
):
    """Deliver every appended outbox row that is not yet published to a topic-partitioned sink.

    The file sink commits each micro-batch with the checkpoint, so a restart
    neither loses nor duplicates a delivery.
    """
    stream = _file_stream(spark, source, schema, files_per_batch)
    messages = publish_messages(stream.where(F.col("status") != "PUBLISHED"))
    return _start(
        messages,
        checkpoint,
        sink=lambda w: w.format("parquet").option("path", sink).partitionBy("topic"),
        available_now=available_now,
    )


def stream_process(
    spark: SparkSession,
    source: str,
    schema: str,
    effects: DataFrame,
    outcomes: DataFrame,
    out_root: str,
    checkpoint: str,
    worker: str = DEFAULT_WORKER,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    files_per_batch: int | None = 1,
    available_now: bool = True,
):
    """Consume messages in arrival order and write attempts, effects, retries and dead letters.

    Effects written by earlier micro-batches count as existing, so a redelivery
    is an idempotent skip. Message numbers continue across micro-batches.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # each batch records its last message number in a one-row table
        numbered_so_far = read_batches(spark, out_root, "numbering", ROUTED_PRIOR, before=batch_id)
        offset = numbered_so_far.agg(F.max("msg_no")).first()[0] or 0
        numbered = number_rows(batch, ["received_at", "topic", "value"], "msg_no").withColumn(
            "msg_no", F.col("msg_no") + F.lit(offset)
        )
        last = numbered.agg(F.coalesce(F.max("msg_no"), F.lit(offset)).cast("bigint").alias("msg_no"))
        BatchWriter(out_root, str(batch_id)).write("numbering", last)
        grown = effects.select("tenant_id", "event_pk", "worker").unionByName(
            read_batches(spark, out_root, "effects", EFFECT_KEYS, before=batch_id)
        )
        routed = route_outcomes(decode_messages(numbered, numbered=True), grown, outcomes, worker, max_attempts)
        write_worker_outputs(routed, BatchWriter(out_root, str(batch_id)), worker)

    stream = _file_stream(spark, source, schema, files_per_batch)
    return _start(stream, checkpoint, run_batch, available_now=available_now)
