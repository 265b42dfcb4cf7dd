"""Deduplication: dedupe keys, first-wins ranking, TTL layers and the durable ledger.

The gateway deduplicates in two layers. A *recent* layer remembers keys for a
time-to-live; a hit does not extend the window. Behind it the *durable* ledger
holds every key ever accepted. An arrival is accepted only when neither layer
has seen its key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.functions.positions import positions
from eventyard.functions.fingerprints import (
    content_hash,
    idempotency_given,
    idempotency_hash,
    intent_hash,
)
from eventyard.session import checkpoint_root

DEFAULT_TTL_SECONDS = 7 * 86_400
STRATEGIES = ("intent", "full")


def with_fingerprints(df: DataFrame, include_occurred_at: bool = False) -> DataFrame:
    """Add ``hash`` (content) and ``intent_hash`` to normalized rows with ``payload_json``."""
    return df.withColumn("hash", content_hash()).withColumn("intent_hash", intent_hash(include_occurred_at))


def dedupe_keys(df: DataFrame, strategy: str = "intent", idempotency_key: str | None = "idempotency_key") -> DataFrame:
    """Add ``dedupe_key`` and ``key_source`` to fingerprinted rows.

    A caller's idempotency key wins; otherwise the content hash (``full``) or the
    intent hash (``intent``) is the key.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    fallback = F.col("hash") if strategy == "full" else F.col("intent_hash")
    fallback_source = F.lit("content" if strategy == "full" else "intent")
    if idempotency_key is None:
        return df.withColumn("dedupe_key", fallback).withColumn("key_source", fallback_source)
    key = F.col(idempotency_key)
    given = idempotency_given(key)
    return df.withColumn(
        "dedupe_key", F.when(given, idempotency_hash(F.col("tenant_id"), key)).otherwise(fallback)
    ).withColumn("key_source", F.when(given, F.lit("idempotency")).otherwise(fallback_source))


def dedupe_first_wins(df: DataFrame, order: list[str]) -> DataFrame:
    """Rank arrivals within each (tenant, dedupe key); rank 1 is accepted, the rest duplicates."""
    return positions(df, ["tenant_id", "dedupe_key"], order, "rank").withColumn(
        "decision", F.when(F.col("rank") == 1, F.lit("accepted")).otherwise(F.lit("duplicate"))
    )


def dedupe_layers(
    df: DataFrame,
    key_ledger: DataFrame,
    order: list[str],
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
    open_windows: DataFrame | None = None,
    keep_keys: bool = True,
) -> DataFrame:
    """Label each keyed arrival ``accepted``, ``recent`` or ``durable``.

    Walking a key's arrivals in ``order`` (received time first): an arrival inside
    a live window [start, start + ttl) is ``recent`` and leaves the window as it is;
    any other arrival starts a new window and is ``durable`` when the ledger holds
    the key or an earlier arrival of the key was accepted, else ``accepted``.
    ``open_windows`` (tenant_id, dedupe_key, window_start) carries the latest
    window of each key from earlier runs, so a stream continues where it stopped.

    All keys open their next window together: the earliest unlabelled arrival of
    each key starts it, and the arrivals inside it are labelled. Only arrivals
    after it stay for the next turn, so most keys are done after the first one and
    the turns are as many as the windows of the key that has the most. A key's
    start is found by partial aggregation, however many arrivals the key has.

    Returns ``tenant_id, dedupe_key, <order columns after received_at>, layer``,
    checkpointed, so that several readers share one computation. Without ``keep_keys``
    tenant and key are left out, which makes the stored rows much smaller.
    """
    checkpoint_root(df.sparkSession)
    identity = [c for c in order if c != "received_at"]
    ttl = F.lit(ttl_seconds * 1_000_000)
    # One column for the pair: null tenants are equal, and all steps deal the rows out alike.
    pair = F.struct("tenant_id", "dedupe_key").alias("_pair")
    waiting = df.select(pair, F.unix_micros("received_at").alias("_t"), *identity).checkpoint()
    columns = [*(["_pair.*"] if keep_keys else []), *identity, "layer"]
    known = key_ledger.select(pair, F.lit(True).alias("_known"))
    labelled = []
    if open_windows is not None:
        ends = open_windows.groupBy(pair).agg((F.unix_micros(F.max("window_start")) + ttl).alias("_until"))
        seen = waiting.join(ends, "_pair", "left").checkpoint()
        live = F.coalesce(F.col("_t") < F.col("_until"), F.lit(False))
        labelled.append(seen.where(live).withColumn("layer", F.lit("recent")).select(*columns))
        waiting = seen.where(~live).drop("_until")
        known = known.unionByName(ends.select("_pair", F.lit(True).alias("_known")))
    known = known.distinct()
    place = F.struct("_t", *identity)
    while True:
        starts = waiting.groupBy("_pair").agg(F.min(place).alias("_start"))
        opened = F.lit("durable")
        if known is not None:
            starts = starts.join(known, "_pair", "left")
            opened = F.when(F.col("_known"), opened).otherwise(F.lit("accepted"))
        layer = F.when(place.eqNullSafe(F.col("_start")), opened).when(
            F.col("_t") < F.col("_start._t") + ttl, F.lit("recent")
        )
        turn = waiting.join(starts, "_pair").select("_pair", "_t", *identity, layer.alias("layer"))
        if not keep_keys:
            turn = turn.withColumn("_pair", F.when(F.col("layer").isNull(), F.col("_pair")))
        turn = turn.checkpoint()
        labelled.append(turn.where(F.col("layer").isNotNull()).select(*columns))
        waiting = turn.where(F.col("layer").isNull()).drop("layer")
        known = None
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, labelled)


def dedupe_against_ledger(df: DataFrame, key_ledger: DataFrame) -> DataFrame:
    """Mark batch-first rows whose (tenant, key) the ledger has not seen.

    Adds ``is_new`` and ``new_first_seen_at`` (the arrival time for new keys).
    """
    known = key_ledger.select("tenant_id", "dedupe_key").distinct().withColumn("_known", F.lit(True))
    return (
        df.join(known, ["tenant_id", "dedupe_key"], "left")
        .withColumn("is_new", F.col("_known").isNull())
        .withColumn("new_first_seen_at", F.when(F.col("is_new"), F.col("received_at")))
        .drop("_known")
    )


def strategy_impact(arrivals: DataFrame) -> DataFrame:
    """Per tenant, the arrivals accepted under each dedupe strategy if keys never expired.

    Input: normalized, fingerprinted arrivals. ``intent_only_duplicates`` repeat the
    business content of an earlier arrival at another event time, so that only the
    ``intent`` strategy suppresses them.
    """
    intent = dedupe_keys(arrivals, "intent").select("tenant_id", "arrival_seq", F.col("dedupe_key").alias("_intent"), "idempotency_key", "hash", "intent_hash")
    both = dedupe_keys(intent, "full")
    counts = both.groupBy("tenant_id").agg(
        F.count("*").alias("arrivals"),
        F.count_distinct("_intent").alias("intent_accepted"),
        F.count_distinct("dedupe_key").alias("full_accepted"),
    )
    return counts.withColumn("intent_only_duplicates", F.col("full_accepted") - F.col("intent_accepted"))


def idempotency_key_collisions(df: DataFrame) -> DataFrame:
    """Caller keys reused for different business content within a tenant.

    Input: normalized, fingerprinted arrivals with ``idempotency_key``.
    """
    from eventyard.functions.fingerprints import normalized_idempotency_key

    keyed = df.where(idempotency_given(F.col("idempotency_key"))).withColumn(
        "key_norm", normalized_idempotency_key(F.col("idempotency_key"))
    )
    return (
        keyed.groupBy("tenant_id", "key_norm")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.countDistinct("intent_hash").alias("contents"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("contents") >= 2)
    )
