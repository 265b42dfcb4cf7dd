"""What the free-form payloads of stored events really hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.functions.json import json_kind, parse_value, with_computed_once
from eventyard.session import checkpoint_root

ELEMENT = "/~*"


def json_type(value: Column) -> Column:
    """``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; ``invalid`` without a value."""
    kind = json_kind(value)
    return (
        F.when(value.isNull(), "invalid")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .otherwise("number")
    )


def _children(node: Column) -> Column:
    """The members or elements of a node, each with its own path."""
    members = F.map_entries(F.try_variant_get(node["value"], "$", "map<string,variant>"))
    elements = F.try_variant_get(node["value"], "$", "array<variant>")

    def step(key: Column) -> Column:
        return F.concat(node["path"], F.lit("/"), F.replace(F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")))

    return F.coalesce(
        F.transform(members, lambda m: F.struct(step(m["key"]).alias("path"), m["value"].alias("value"))),
        F.transform(elements, lambda e: F.struct(F.concat(node["path"], F.lit(ELEMENT)).alias("path"), e.alias("value"))),
        F.array().cast("array<struct<path:string,value:variant>>"),
    )


def payload_schema_profile(event_log: DataFrame) -> DataFrame:
    """Per event type and schema version, every path in the payloads with its JSON types.

    A member adds ``/`` and its key to the path (``~`` and ``/`` in keys written ``~0`` and
    ``~1``), all elements of an array add ``/~*``. ``events`` counts the events with such a value
    and ``total`` all of that type and version. A payload that isn't JSON is ``invalid`` at the empty path.

    Payloads are walked one level at a time, for all events at once. A path belongs
    to one level, so the counts of each level are final and only events that go deeper stay.
    """
    keys = ["type", "schema_version"]
    checkpoint_root(event_log.sparkSession)
    root = F.array(F.struct(F.lit("").alias("path"), F.col("_payload").alias("value")))
    level = with_computed_once(event_log.select(*keys, "payload"), "_payload", parse_value(F.col("payload")))
    level = level.select(*keys, root.alias("nodes")).checkpoint()
    found = None
    while not level.isEmpty():
        seen = F.transform("nodes", lambda n: F.struct(n["path"].alias("path"), json_type(n["value"]).alias("json_type")))
        counts = level.select(*keys, F.explode(F.array_distinct(seen)).alias("x")).groupBy(*keys, "x.path", "x.json_type")
        counts = counts.agg(F.count("*").alias("events"))
        found = counts if found is None else found.union(counts)
        level = with_computed_once(level, "_next", F.flatten(F.transform("nodes", _children)))
        level = level.where(F.size("_next") > 0).select(*keys, F.col("_next").alias("nodes")).checkpoint()
    if found is None:
        schema = "type string, schema_version string, path string, json_type string, events long"
        found = event_log.sparkSession.createDataFrame([], schema)
    whole = F.sum(F.when(F.col("path") == "", F.col("events"))).over(Window.partitionBy(*keys))
    return found.withColumn("total", whole)
