"""Runs of the corpus operators over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventyard.llm import (
    collocations, contamination, divergence, licenses, main_text, mixing, near_duplicates, personal_data, quality, repeats, search,
    toxicity, warc,
)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words in each document."""
    return contamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def run_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences in each document."""
    return licenses.document_licenses(read(spark, folder, "documents"), licenses.known_licenses(spark))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return repeats.repeated_passages(read(spark, folder, "documents"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document and whether to keep it."""
    return quality.quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def run_web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives written from all pages, as read back."""
    return warc.archive_round_trip(read(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact"
    )


def run_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return search.top_matches(read(spark, folder, "embeddings"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the target mix of sources takes each document."""
    return mixing.mix(read(spark, folder, "documents")).drop("draw")


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.collocations(read(spark, folder, "documents"))


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each source differ from those of the others."""
    return divergence.source_divergence(read(spark, folder, "documents"))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.span_report(personal_data.personal_data(read(spark, folder, "documents")))
