"""Single-event ingest over a table of requests.

Decision order, first match wins: ``missing_tenant``, ``rate_limited``,
``tenant_not_allowed``, ``too_large``, ``invalid``, ``duplicate``, ``accepted``.
A row rejected before the duplicate check reserves no key.

Plan shape: the wide request rows are deduplicated by ``arrival_seq`` once and
stay partitioned by it. Each stage that needs a different key (quota minute,
dedupe key, event id) works on a narrow projection and is joined back on
``arrival_seq``, so the bodies are shuffled a single time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.functions.ids import uuid_from
from eventyard.functions.time import minute_start
from eventyard.functions.json import (
    OBJECT_START,
    is_blank,
    js_trim,
    parse_value,
    with_computed_once,
)
from eventyard.operators.admission import (
    DEFAULT_MAX_EVENT_BYTES,
    DEFAULT_TENANT_LIMIT,
    check_event_size,
    counted_calls,
    quota_state,
    tenant_check,
)
from eventyard.operators.dedupe import DEFAULT_TTL_SECONDS, dedupe_keys, dedupe_layers, with_fingerprints
from eventyard.operators.envelope import (
    envelope_source,
    normalize_envelopes,
    tenant_present,
    trimmed_or_derived,
    validate_envelopes,
    with_envelope,
    with_envelope_fields,
)
from eventyard.operators.store import enqueue_outbox, event_rows, ledger_rows, resolve_event_ids
from eventyard.plans.event_store import EventStore, StoreBatch
from eventyard.plans.storage import BatchWriter
from eventyard.schemas import EVENT_LOG, KEY_LEDGER, REQUEST_DECISIONS
from eventyard.session import checkpoint_root, scratch_path
from eventyard.sources.uploads import parse_uploads

REQUEST_ORDER = ["received_at", "arrival_seq"]
# Columns of staged rows that hold the hex text of a SHA-256 digest.
DIGESTS = ["hash", "dedupe_key"]
SHA256_HEX = r"^[0-9a-f]{64}\z"
DECISION_COLUMNS = [
    "arrival_seq", "tenant_id", "decision", "dedupe_layer", "dedupe_key", "event_pk", "inserted",
]


@dataclass(frozen=True)
class IngestSettings:
    """Parameters that change ingest decisions."""

    limit: int = DEFAULT_TENANT_LIMIT
    allowlist: list[str] = dc_field(default_factory=list)
    max_bytes: int = DEFAULT_MAX_EVENT_BYTES
    strategy: str = "intent"
    ttl_seconds: int = DEFAULT_TTL_SECONDS
    include_occurred_at: bool = False


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request: repeated rows share ``arrival_seq`` and are identical.

    Rows are hash-partitioned by ``arrival_seq`` first, so the sort-based
    deduplication runs in every shuffle partition rather than in each input
    task, and the result keeps that partitioning for the joins on
    ``arrival_seq`` that follow.
    """
    return requests.repartition("arrival_seq").dropDuplicates(["arrival_seq"])


def gate_requests(reqs: DataFrame, settings: IngestSettings, prior_counts: DataFrame | None = None) -> DataFrame:
    """Apply tenant, quota, allowlist, size and envelope gates; add ``gate`` (null if passed)."""
    calls = reqs.where(tenant_present(F.col("tenant_id"))).select("arrival_seq", "tenant_id", "received_at")
    quota = quota_state(calls, settings.limit, ["tenant_id"], REQUEST_ORDER, prior_counts)
    quota = quota.where("blocked").select("arrival_seq", F.col("blocked").alias("_blocked"))
    checked = (
        reqs.join(quota, "arrival_seq", "left")
        .transform(lambda d: with_computed_once(d, "parsed", parse_value(F.col("body"))))
        .transform(
            lambda d: with_computed_once(d, "envelope", F.when(F.col("body").rlike(OBJECT_START), F.col("parsed")))
        )
        .transform(lambda d: check_event_size(d, settings.max_bytes).drop("body_bytes"))
        .transform(validate_envelopes)
    )
    tenant_state = tenant_check(F.col("tenant_id"), settings.allowlist)
    gate = (
        F.when(tenant_state == "missing", F.lit("missing_tenant"))
        .when(F.col("_blocked"), F.lit("rate_limited"))
        .when(tenant_state == "not_allowed", F.lit("tenant_not_allowed"))
        .when(F.col("too_large"), F.lit("too_large"))
        .when(~F.col("is_valid"), F.lit("invalid"))
    )
    return with_computed_once(checked, "gate", gate).drop("_blocked", "parsed", "too_large")


def within_batch_span(prior: DataFrame, batch: DataFrame, ttl_seconds: int) -> DataFrame:
    """Prior decisions from one ttl before the batch's first arrival onwards.

    Adds ``_span_start``, the minute of the batch's first arrival. A repeated
    request is an identical row, so its earlier copy lies inside the batch's own
    time span; quota minutes start at ``_span_start``; a dedupe window that is
    still open began at most one ttl earlier. Decisions are written in arrival
    order, so the time bounds let Parquet statistics skip older files.
    """
    bounds = batch.agg(F.min("received_at").alias("_first"), F.max("received_at").alias("_last")).first()
    if bounds["_first"] is None:
        return prior.where(F.lit(False)).withColumn("_span_start", F.lit(None).cast("timestamp"))
    first = F.lit(bounds["_first"]).cast("timestamp")
    span_start = minute_start(first)
    window_start = F.timestamp_micros(F.unix_micros(first) - F.lit(ttl_seconds * 1_000_000))
    return prior.where(
        (F.col("received_at") >= window_start) & (F.col("received_at") <= F.lit(bounds["_last"]).cast("timestamp"))
    ).withColumn("_span_start", span_start)


def prior_keys(prior: DataFrame) -> DataFrame:
    """Keys accepted by earlier runs: they act as durable ledger keys."""
    return prior.where(F.col("decision") == "accepted").select("tenant_id", "dedupe_key")


def prior_windows(prior: DataFrame) -> DataFrame:
    """The latest dedupe window each key opened in earlier runs."""
    opened = (F.col("decision") == "accepted") | (F.col("dedupe_layer") == "durable")
    return prior.where(opened).groupBy("tenant_id", "dedupe_key").agg(F.max("received_at").alias("window_start"))


def prior_events(prior: DataFrame) -> DataFrame:
    """Events inserted by earlier runs, in the columns event id resolution reads."""
    return prior.where(F.col("inserted")).select("event_pk", "tenant_id", "event_id", "hash")


def dedupe_and_store(
    keyed: DataFrame,
    key_ledger: DataFrame,
    event_log: DataFrame,
    order: list[str],
    settings: IngestSettings,
    prior: DataFrame | None = None,
    prior_is_stored: bool = False,
) -> DataFrame:
    """Label fingerprinted, keyed arrivals as accepted or duplicate and resolve event ids.

    ``order`` is the arrival order (received time first, then identity columns).
    ``prior`` holds the decisions of earlier runs, which this run continues; with
    ``prior_is_stored`` the two tables hold the keys and events of those runs already.
    Adds ``decision``, ``dedupe_layer``, ``inserted``, ``event_pk``,
    ``existing_event_pk`` and ``existing_hash``.
    """
    identity = [c for c in order if c != "received_at"]
    ledger = key_ledger.select("tenant_id", "dedupe_key")
    stored = event_log.select("event_pk", "tenant_id", "event_id", "hash")
    windows = None
    if prior is not None:
        if not prior_is_stored:
            ledger = ledger.unionByName(prior_keys(prior))
            stored = stored.unionByName(prior_events(prior))
        windows = prior_windows(within_batch_span(prior, keyed, settings.ttl_seconds))
        windows = windows.withColumn("dedupe_key", F.unhex("dedupe_key"))
    # As bytes, digests take half the space while rows are moved. Keys of another form match no arrival.
    layers = dedupe_layers(
        keyed.select("tenant_id", F.unhex("dedupe_key").alias("dedupe_key"), *order),
        ledger.where(F.col("dedupe_key").rlike(SHA256_HEX)).withColumn("dedupe_key", F.unhex("dedupe_key")),
        order,
        settings.ttl_seconds,
        open_windows=windows,
        keep_keys=False,
    )
    packed = keyed.withColumns({c: F.unhex(c) for c in DIGESTS})
    decided = (
        packed.join(layers, identity, "left")
        .withColumn("decision", F.when(F.col("layer") == "accepted", F.lit("accepted")).otherwise(F.lit("duplicate")))
        .withColumn("dedupe_layer", F.when(F.col("layer") != "accepted", F.col("layer")))
    )
    accepted = decided.where(F.col("decision") == "accepted").select(
        *identity, "tenant_id", "event_id", "received_at", _hex("hash")
    )
    resolved = resolve_event_ids(accepted, stored, order).select(
        *identity, "inserted", "event_pk", "existing_event_pk", "existing_hash"
    )
    decided = decided.join(resolved, identity, "left").withColumns({c: _hex(c) for c in DIGESTS})
    return decided.drop("layer", "payload_json", "envelope")


def _hex(digest: str) -> Column:
    return F.lower(F.hex(digest)).alias(digest)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once in the session's checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def key_candidates(rows: DataFrame, identity: list[str], settings: IngestSettings, idempotency_key, correlation=None):
    """Normalize, fingerprint and key every row; the key is null for gated rows."""
    keyed = (
        normalize_envelopes(rows, identity=identity, correlation=correlation)
        .transform(lambda d: with_fingerprints(d, settings.include_occurred_at))
        .transform(lambda d: dedupe_keys(d, settings.strategy, idempotency_key=idempotency_key))
    )
    # Only the quarantine reads raw text later, so other rows don't carry it on.
    raw = {c: F.when(F.col("gate") == "invalid", F.col(c)) for c in RAW_TEXT if c in keyed.columns}
    return keyed.withColumns(
        {"dedupe_key": F.when(F.col("gate").isNull(), F.col("dedupe_key")), **raw}
    ).drop("envelope", "payload_json", "parsed", "ef", "intent_hash", *ONLY_FOR_STAGING)


def decide(
    staged: DataFrame,
    key_ledger: DataFrame,
    event_log: DataFrame,
    order: list[str],
    settings: IngestSettings,
    prior: DataFrame | None,
    prior_is_stored: bool = False,
) -> DataFrame:
    """Final decisions from staged rows: gated rows keep their gate, the rest are deduplicated."""
    passing = staged.where(F.col("gate").isNull())
    decided = dedupe_and_store(passing, key_ledger, event_log, order, settings, prior, prior_is_stored)
    rejected = staged.where(F.col("gate").isNotNull()).withColumn("dedupe_key", F.lit(None).cast("string"))
    rows = decided.unionByName(rejected.withColumn("decision", F.col("gate")), allowMissingColumns=True)
    return rows.drop("gate", *[c for c in RAW_TEXT if c in rows.columns])


def stage_requests(reqs: DataFrame, settings: IngestSettings, prior_counts: DataFrame | None = None) -> DataFrame:
    """Gated, normalized and keyed rows of distinct requests: all that does not depend on stored keys and events."""
    gated = gate_requests(reqs, settings, prior_counts).withColumn("source_label", envelope_source(F.col("envelope")))
    return key_candidates(gated, ["arrival_seq"], settings, "idempotency_key")


def ingest_requests(
    requests: DataFrame,
    key_ledger: DataFrame,
    event_log: DataFrame,
    settings: IngestSettings = IngestSettings(),
    prior: DataFrame | None = None,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
    prior_is_stored: bool = False,
) -> DataFrame:
    """Decide every distinct request; one output row per ``arrival_seq``.

    Besides the decision columns the result keeps the normalized event fields,
    ``hash``, ``issue_fields`` and ``source_label`` for the writers and reports.
    ``prior`` holds the stored decisions of earlier runs (micro-batches): their
    requests are not decided again, and quota minutes, dedupe windows and event
    ids continue from them. ``prior_is_stored`` says that ``key_ledger`` and
    ``event_log`` include the rows of those runs.

    Parsing, gating and fingerprinting run once: their result is handed to
    ``materialize`` (by default a reliable checkpoint; jobs write it to their run
    folder), and the dedupe and event-id steps read the materialized rows.
    """
    reqs = distinct_requests(requests)
    prior_counts = None
    if prior is not None:
        recent_prior = within_batch_span(prior, requests, settings.ttl_seconds)
        same_span = recent_prior.where(F.col("received_at") >= F.col("_span_start"))
        reqs = reqs.join(same_span.select("arrival_seq"), "arrival_seq", "left_anti")
        counted = same_span.where(tenant_present(F.col("tenant_id")))
        prior_counts = counted_calls(counted, ["tenant_id"])
    staged = materialize(stage_requests(reqs, settings, prior_counts))
    return decide(staged, key_ledger, event_log, REQUEST_ORDER, settings, prior, prior_is_stored)


UPLOAD_ORDER = ["received_at", "upload_id", "record_no"]
# Raw input text: kept in the staged rows of invalid input (and the quarantine), not in decisions.
RAW_TEXT = ["body", "raw", "record"]
# Read while requests are staged and by no later step, so they are not moved on.
ONLY_FOR_STAGING = ["idempotency_key", "endpoint", "latency_ms", "is_valid", "key_source"]
UPLOAD_DECISION_COLUMNS = [
    "upload_id", "record_no", "decision", "dedupe_layer", "dedupe_key", "event_pk", "inserted", "correlation_id",
]
DEFAULT_MAX_UPLOAD_BYTES = 128 * 1024 * 1024


def upload_gates(uploads: DataFrame, settings: IngestSettings, prior_uploads: DataFrame | None = None) -> DataFrame:
    """Per upload, the gate that rejects all of its records, or null.

    Each upload counts as one request against its tenant's per-minute quota;
    ``prior_uploads`` (upload_id, tenant_id, received_at) were counted by earlier runs.
    """
    present = uploads.where(tenant_present(F.col("tenant_id"))).select("upload_id", "tenant_id", "received_at")
    prior_counts = None
    if prior_uploads is not None:
        prior_counts = counted_calls(prior_uploads.where(tenant_present(F.col("tenant_id"))), ["tenant_id"])
    quota = quota_state(present, settings.limit, ["tenant_id"], ["received_at", "upload_id"], prior_counts).select(
        "upload_id", F.col("blocked").alias("_blocked")
    )
    state = tenant_check(F.col("tenant_id"), settings.allowlist)
    gate = (
        F.when(state == "missing", F.lit("missing_tenant"))
        .when(F.col("_blocked"), F.lit("rate_limited"))
        .when(state == "not_allowed", F.lit("tenant_not_allowed"))
    )
    return uploads.select("upload_id", "tenant_id", "correlation_id", "received_at").join(
        quota, "upload_id", "left"
    ).select("upload_id", gate.alias("gate"))


def check_upload_size(records: DataFrame, max_bytes: int = DEFAULT_MAX_UPLOAD_BYTES) -> DataFrame:
    """Running UTF-8 bytes per upload in record order; records past the cap are rejected.

    Once one record is rejected all later ones are too; exactly the cap passes.
    """
    w = Window.partitionBy("upload_id").orderBy("record_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        records.withColumn("record_bytes", F.coalesce(F.octet_length("raw"), F.lit(0)).cast("bigint"))
        .withColumn("running_bytes", F.sum("record_bytes").over(w).cast("bigint"))
        .withColumn("rejected", F.col("running_bytes") > F.lit(max_bytes))
    )


def attach_lineage(records: DataFrame) -> DataFrame:
    """Correlation ids and ingest time of upload records.

    A record's own non-blank ``correlationId`` string wins (kept untrimmed); then
    the upload's trimmed header; then an id derived from (upload, record).
    ``upload_correlation_id`` is the upload's trimmed header or an id derived
    from the upload. Lineage never enters a fingerprint.
    """
    own = F.col("ef.correlationId")
    own_ok = own.isNotNull() & (js_trim(own) != "")
    header = F.col("upload_correlation_header")
    return (
        records.withColumn(
            "upload_correlation_id",
            F.when(is_blank(header), uuid_from(F.lit("correlation"), F.col("upload_id"))).otherwise(js_trim(header)),
        )
        .withColumn(
            "correlation_id",
            F.when(own_ok, own).otherwise(trimmed_or_derived(header, F.col("upload_id"), F.col("record_no"))),
        )
        .withColumn("ingested_at", F.col("received_at"))
    )


def upload_records(uploads: DataFrame) -> DataFrame:
    """Records of every upload with their envelope variant, its fields and lineage.

    Uploads are spread over partitions by ``upload_id`` before their bodies are
    split and parsed, so parsing runs on every core however the files were laid out.
    """
    records = parse_uploads(uploads.repartition("upload_id")).withColumnRenamed(
        "correlation_id", "upload_correlation_header"
    )
    return attach_lineage(with_envelope_fields(with_envelope(records, "record")))


def ingest_uploads(
    uploads: DataFrame,
    key_ledger: DataFrame,
    event_log: DataFrame,
    settings: IngestSettings = IngestSettings(),
    upload_max_bytes: int = DEFAULT_MAX_UPLOAD_BYTES,
    prior: DataFrame | None = None,
    prior_uploads: DataFrame | None = None,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
    gates: DataFrame | None = None,
) -> DataFrame:
    """Decide every record of every upload; one row per (upload_id, record_no).

    Upload gates apply to all records of an upload; then per record: ``failed``
    (past the byte cap), ``invalid``, ``duplicate`` or ``accepted``. There is no
    per-event size cap and no idempotency key. ``prior`` and ``prior_uploads``
    are the stored record decisions and uploads of earlier runs, which this run
    continues; uploads already decided are skipped. ``gates`` (upload_id, gate)
    may be passed when the caller computed them already.
    """
    if prior_uploads is not None:
        uploads = uploads.join(prior_uploads.select("upload_id"), "upload_id", "left_anti")
    if gates is None:
        gates = upload_gates(uploads, settings, prior_uploads)
    records = (
        upload_records(uploads)
        .transform(lambda d: check_upload_size(d, upload_max_bytes))
        .transform(lambda d: validate_envelopes(d, "record"))
        .join(gates, "upload_id", "left")
        .withColumn("source_label", envelope_source(F.col("envelope")))
    )
    gate = (
        F.when(F.col("_upload_gate").isNotNull(), F.col("_upload_gate"))
        .when(F.col("rejected"), F.lit("failed"))
        .when(~F.col("is_valid"), F.lit("invalid"))
    )
    records = with_computed_once(records.withColumnRenamed("gate", "_upload_gate"), "gate", gate).drop("_upload_gate")
    staged = materialize(
        key_candidates(records, ["upload_id", "record_no"], settings, None, correlation=F.col("correlation_id"))
    )
    return decide(staged, key_ledger, event_log, UPLOAD_ORDER, settings, prior)


def upload_summary(
    decisions: DataFrame,
    uploads: DataFrame,
    settings: IngestSettings = IngestSettings(),
    gates: DataFrame | None = None,
) -> DataFrame:
    """Per upload: its gate and the accepted, duplicate, invalid and failed record counts.

    ``gates`` (upload_id, gate) from the ingest run avoids computing the upload
    gates a second time.
    """
    counts = decisions.groupBy("upload_id").agg(
        *[F.count_if(F.col("decision") == d).alias(d) for d in ["accepted", "duplicate", "invalid", "failed"]]
    )
    if gates is None:
        gates = upload_gates(uploads, settings)
    return (
        uploads.select("upload_id", "tenant_id")
        .join(gates, "upload_id", "left")
        .join(counts, "upload_id", "left")
        .select(
            "upload_id",
            "tenant_id",
            "gate",
            *[
                F.when(F.col("gate").isNotNull(), F.lit(0)).otherwise(F.coalesce(F.col(d), F.lit(0))).cast("bigint").alias(d)
                for d in ["accepted", "duplicate", "invalid", "failed"]
            ],
        )
    )


def write_ingest_outputs(stored: DataFrame, writer: BatchWriter | StoreBatch, last_outbox_id: int = 0) -> None:
    """Derive and write events, ledger keys, outbox rows and the quarantine from stored decisions.

    New outbox rows get ids above ``last_outbox_id``.

    The quarantine keeps the raw text of invalid rows, read from the staged rows
    of the same run.
    """
    spark = stored.sparkSession
    accepted = stored.where(F.col("decision") == "accepted")
    writer.write("event_log", event_rows(accepted.where(F.col("inserted"))))
    writer.write("key_ledger", ledger_rows(accepted))
    writer.write("outbox", enqueue_outbox(writer.read(spark, "event_log"), last_outbox_id))
    staged = writer.read(spark, "staged")
    wanted = ["arrival_seq", "upload_id", "record_no", "tenant_id", "received_at", "body", "raw", "issue_fields"]
    writer.write("quarantine", staged.where(F.col("gate") == "invalid").select(*[c for c in wanted if c in staged.columns]))


def staging_in(writer: BatchWriter | StoreBatch) -> Callable[[DataFrame], DataFrame]:
    """A ``materialize`` step that writes the staged rows to the batch's run folder."""

    def stage(df: DataFrame) -> DataFrame:
        writer.write("staged", df)
        return writer.read(df.sparkSession, "staged")

    return stage


def ingest_into(
    store: EventStore, batch_id: str, requests: DataFrame, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Ingest one batch of requests into a lasting store and return its decisions.

    The store's keys, events and decisions decide the batch, so a request that an earlier
    batch held adds nothing. Keys, events, outbox rows, decisions and quarantine show
    together or not at all. A batch id that the store has is not ingested again.
    """

    def decisions(batch: StoreBatch, prior: DataFrame) -> DataFrame:
        tables = store.read("key_ledger", KEY_LEDGER), store.read("event_log", EVENT_LOG)
        return ingest_requests(requests, *tables, settings, prior, materialize=staging_in(batch), prior_is_stored=True)

    return _add_batch(store, batch_id, decisions)


def _add_batch(store: EventStore, batch_id: str, decide_batch: Callable[[StoreBatch, DataFrame], DataFrame]) -> DataFrame:
    if not store.has(batch_id):
        batch = store.begin(batch_id)
        batch.write("decisions", decide_batch(batch, store.read("decisions", REQUEST_DECISIONS)))
        write_ingest_outputs(batch.read(store.spark, "decisions"), batch, store.last_outbox_id())
        batch.commit()
    return store.read("decisions", REQUEST_DECISIONS, batch_id)


def daily_ingest(store: EventStore, requests: DataFrame, settings: IngestSettings = IngestSettings()) -> list[str]:
    """Ingest requests day by day (UTC, by arrival), each day as one batch named by its date; returns the dates.

    Bodies are parsed, checked and keyed for all new days at once. Days after everything
    that the store holds are also decided at once: arrival order gives each request the
    outcome it would have if its day came alone, and stored keys and events are read once
    instead of daily. A late day is decided alone against the store as the days before
    left it. A day is taken as a whole: quota minutes don't go on from other batches.
    """
    days = requests.where("received_at is not null").select(F.to_date("received_at").alias("day"))
    dates = [row["day"].isoformat() for row in days.distinct().orderBy("day").collect()]
    known = {row["batch_id"] for row in store.commits()}
    new = [date for date in dates if date not in known]
    if not new:
        return dates
    of_new_days = requests.where(F.to_date("received_at").cast("string").isin(new))
    staged = stage_requests(distinct_requests(of_new_days), settings)
    staged = _by_day(staged.withColumn("day", F.to_date("received_at").cast("string")), "staged-days")
    newest = store.read("decisions", REQUEST_DECISIONS).agg(F.to_date(F.max("received_at"))).first()[0]
    late = [date for date in new if newest is not None and date <= newest.isoformat()]
    for together in [*([date] for date in late), new[len(late):]]:
        if together:
            _ingest_days(store, staged, together, settings)
    return dates


def _by_day(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` stored by their ``day``, each day in up to 16 files."""
    path = scratch_path(rows.sparkSession, label)
    spread = rows.repartition("day", F.pmod("arrival_seq", F.lit(16)))
    spread.write.partitionBy("day").option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _ingest_days(store: EventStore, staged: DataFrame, dates: list[str], settings: IngestSettings) -> None:
    """Decide the staged rows of some days at once, then add each day to the store as its own batch."""
    rows = staged.where(F.col("day").isin(dates))
    prior = store.read("decisions", REQUEST_DECISIONS)
    seen = within_batch_span(prior, rows, settings.ttl_seconds).select("arrival_seq")
    if not seen.isEmpty():
        rows = _by_day(rows.join(seen, "arrival_seq", "left_anti"), "unseen-days")
    tables = store.read("key_ledger", KEY_LEDGER), store.read("event_log", EVENT_LOG)
    decided = _by_day(decide(rows, *tables, REQUEST_ORDER, settings, prior, prior_is_stored=True), "decided-days")
    for date in dates:

        def decisions(batch: StoreBatch, _prior: DataFrame, date: str = date) -> DataFrame:
            staging_in(batch)(rows.where(F.col("day") == date).drop("day"))
            return decided.where(F.col("day") == date).drop("day")

        _add_batch(store, date, decisions)


def daily_ingest_report(store: EventStore) -> DataFrame:
    """Per ingested day, its requests by outcome and the rows it added to each table of the store."""
    labels = F.coalesce("dedupe_layer", "decision")
    days = store.read("decisions", REQUEST_DECISIONS).groupBy("batch_id").agg(
        F.count("*").alias("requests"),
        *[F.count_if(labels == label).alias(label) for label in ("accepted", "recent", "durable")],
    )
    for table, name in (("event_log", "events_added"), ("key_ledger", "keys_added"), ("outbox", "outbox_added")):
        added = store.read(table, "tenant_id string").groupBy("batch_id").agg(F.count("*").alias(name))
        days = days.join(added, "batch_id", "left").na.fill(0, [name])
    rejected = F.col("requests") - F.col("accepted") - F.col("recent") - F.col("durable")
    return days.select(
        F.to_date("batch_id").alias("day"), "requests", "accepted", "recent", "durable", rejected.alias("rejected"),
        "events_added", "keys_added", "outbox_added",
    )
