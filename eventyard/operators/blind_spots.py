"""Payload fields that make resends of an event look new to dedupe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.functions.json import canonical_json

CONTENT = ["tenant_id", "type", "subject", "partition_key", "source", "schema_version", "spec_version"]


def dedupe_blind_spots(events: DataFrame) -> DataFrame:
    """Per tenant, type and top-level payload field, the events alike in everything but that field.

    ``events`` has the columns ``CONTENT`` and the variant ``payload_json``; event
    ids and times play no part. ``groups`` counts the groups of such events with two
    or more values of the field, and ``missed`` the values beyond the first of each:
    contents that dedupe would take for repeats if it left the field out.

    A payload without one field is told by the combined hash of its members less
    the field's own hash, so wide payloads are not written out once per field.
    Repeats go before groups are counted, so a busy group does not meet in one task.
    """
    members = F.map_entries(F.try_variant_get("payload_json", "$", "map<string,variant>"))

    def hashed(member: Column) -> Column:
        value = canonical_json(member["value"])
        # Two hashes of 64 bits, as one could collide in a large table.
        return F.struct(
            member["key"].alias("field"),
            F.xxhash64(member["key"], value).alias("a"),
            F.xxhash64(F.lit(1), member["key"], value).alias("b"),
        )

    def combined(name: str) -> Column:
        return F.aggregate("members", F.lit(0).cast("bigint"), lambda total, member: total.bitwiseXOR(member[name]))

    rows = events.select(*CONTENT, F.transform(members, hashed).alias("members"))
    rows = rows.select(*CONTENT, combined("a").alias("all_a"), combined("b").alias("all_b"), F.explode("members").alias("own"))
    values = rows.select(
        *CONTENT, "own.*", F.col("all_a").bitwiseXOR(F.col("own.a")).alias("rest_a"), F.col("all_b").bitwiseXOR(F.col("own.b")).alias("rest_b")
    ).distinct()
    groups = values.groupBy(*CONTENT, "field", "rest_a", "rest_b").agg(F.count("*").alias("contents")).where("contents > 1")
    return groups.groupBy("tenant_id", "type", "field").agg(
        F.count("*").alias("groups"), F.sum(F.col("contents") - 1).alias("missed")
    )
