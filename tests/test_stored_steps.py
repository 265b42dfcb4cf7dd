"""Steps that jobs store on disk: compressed rows, and shuffle files that go with their query."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from eventyard.session import RELEASE_SHUFFLES, shuffles_released, stored


def _bytes_below(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def test_stored_rows_keep_columns_and_values(spark):
    rows = spark.sql("SELECT 1 AS id, map('a', 'b') AS headers, CAST(NULL AS string) AS error")
    again = stored(rows, "rows")
    assert again.columns == rows.columns and again.collect() == rows.collect()


def test_shuffles_are_released_only_inside_the_block(spark):
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    with shuffles_released(spark):
        assert spark.conf.get(RELEASE_SHUFFLES) == "true"
        assert spark.range(100).repartition(4, "id").groupBy((F.col("id") % 3).alias("k")).count().count() == 3
    assert spark.conf.get(RELEASE_SHUFFLES) == before
