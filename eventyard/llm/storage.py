"""Intermediate tables on shared storage, and the size of the batches Python tasks get."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventyard.session import scratch_path

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 500
# Tables saved so far by each unfinished call of saved_result.
_open_results: list[list[str]] = []


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, so no lost executor redoes it."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    if _open_results:
        _open_results[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_result(spark: SparkSession, label: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Save what ``build`` returns and delete the tables that it saved on the way."""
    used: list[str] = []
    _open_results.append(used)
    try:
        result = saved(build(), label)
        kept = used.pop()
    finally:
        _open_results.pop()
        for path in used:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    if _open_results:
        _open_results[-1].append(kept)
    return result


def limit_text_batches(spark: SparkSession) -> None:
    """Hand Python tasks at most ``TEXTS_PER_BATCH`` texts at a time, so long texts fit in memory."""
    current = int(spark.conf.get(ARROW_BATCH_SETTING))
    if current <= 0 or current > TEXTS_PER_BATCH:
        spark.conf.set(ARROW_BATCH_SETTING, TEXTS_PER_BATCH)
