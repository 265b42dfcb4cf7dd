"""Batch outputs: every fact table of a batch is written to its own folder.

A batch writes ``<root>/<table>/batch_id=<id>``. A folder that a completed
attempt of the same batch already wrote (it holds Spark's ``_SUCCESS`` marker)
is kept as it is, so running the same batch again writes nothing twice and
deletes nothing. Readers of a table take the stored base table plus every batch
folder; a batch that must not see itself reads only the batches before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BatchWriter:
    """Writes the outputs of one batch below ``root``."""

    root: str
    batch_id: str = "0"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}/batch_id={self.batch_id}"

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write this batch's rows of ``table`` unless a completed attempt already did; returns the folder.

        Only an incomplete folder left by a failed attempt of this batch is replaced.
        """
        path = self.path(table)
        if _completed(df.sparkSession, path):
            return path
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
        """This batch's rows of ``table``; pass ``schema`` when the table may have no files."""
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.path(table))


def _completed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was committed (Spark leaves a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def read_batches(spark: SparkSession, root: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of every batch folder of ``table`` below ``root``, optionally only batches before ``before``.

    Batch folders are read through partition discovery, so the filter on the
    batch number prunes folders without listing them by hand. Returns an empty
    frame of ``schema`` when nothing was written yet.
    """
    base = f"{root.rstrip('/')}/{table}"
    try:
        rows = spark.read.schema(f"{schema}, batch_id bigint").option("basePath", base).parquet(base)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    return rows.drop("batch_id")
