"""Reading the stored tables of one data folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventyard.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder``, read as Parquet with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))
