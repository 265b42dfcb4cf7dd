"""Benchmark passages inside training documents, found by winnowed fingerprints.

Every run of ``SPAN`` consecutive words of a benchmark item is a window; an item
with fewer words is one window itself. Of the word grams inside each window of an
item or a document the smallest hash is kept, so equal windows always keep equal
fingerprints. Documents and benchmark are joined on fingerprints, and every match
is then extended to the whole window by comparing the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.llm.storage import saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
SEPARATORS_BEFORE_LOWERING = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
SPAN = 10
GRAM = 4
GRAMS_IN_WINDOW = SPAN - GRAM + 1
# Benchmark windows that are sent to every task; each takes about 300 bytes.
MAX_BROADCAST_WINDOWS = 100_000


def lower_ascii(text: Column) -> Column:
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column) -> Column:
    """Words of a text, with an empty first or last entry where it starts or ends with a separator."""
    return F.split(lower_ascii(text), SEPARATORS)


def word_counts(documents: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``text_key`` and ``n_words``; a null text has no words."""
    parts = F.split("text", SEPARATORS_BEFORE_LOWERING)
    ends = F.array(F.get("parts", F.lit(0)), F.when(F.size("parts") > 1, F.element_at("parts", -1)))
    # The outer explode computes the split once for all its uses.
    split = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode_outer(F.array(parts)).alias("parts"))
    count = F.size("parts") - F.size(F.filter(ends, lambda end: end == ""))
    return split.select("doc_id", "text_key", F.when(F.col("parts").isNull(), 0).otherwise(count).cast("bigint").alias("n_words"))


def _grams(words: str, size: int) -> Column:
    """Hash of the ``size`` words from each position on, of fewer at the end."""
    return F.transform(
        words, lambda word, i: F.xxhash64(word, *[F.get(F.col(words), i + n) for n in range(1, size)])
    )


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Columns ``item_id``, ``window`` (its words) and ``size``, each distinct window of an item once."""
    words = F.filter(split_words(F.col("text")), lambda w: w != "")
    items = benchmark.filter("item_id is not null").select("item_id", words.alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SPAN, F.lit(0)))
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start") + 1, F.lit(SPAN)).alias("window"))
        .distinct()
        .withColumn("size", F.size("window"))
    )


def _window_prints(windows: DataFrame, size: int) -> DataFrame:
    """Add ``print``, the fingerprint of each window of ``size`` words."""
    own = windows.filter(F.col("size") == size).withColumn("grams", _grams("window", min(size, GRAM)))
    grams_in_window = GRAMS_IN_WINDOW if size == SPAN else size - min(size, GRAM) + 1
    return own.select(F.array_min(F.slice("grams", 1, grams_in_window)).alias("print"), "item_id", "window")


def _document_prints(worded: DataFrame, size: int) -> DataFrame:
    """Add ``start`` and ``print``, the fingerprint of the window of ``size`` words there.

    The outer explode matters: for a plain one the optimizer adds a filter on the
    array's size, which would compute the nested arrays once for every word.
    """
    gram = min(size, GRAM)
    width = size - gram + 1
    grams = worded.select("*", _grams("words", gram).alias("grams"))
    if width == 1:
        return grams.select("doc_id", "text_key", F.posexplode_outer("grams").alias("start", "print"))
    smallest = F.transform(
        "grams", lambda x, i: F.least(x, *[F.get(F.col("grams"), i + n) for n in range(1, width)])
    )
    return grams.select("doc_id", "text_key", smallest.alias("kept")).select(
        "doc_id", "text_key", F.posexplode_outer("kept").alias("start", "print")
    )


def window_occurrences(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every occurrence of a benchmark window in a document.

    Columns ``doc_id``, ``text_key`` (hash of the text, for tables that repeat an
    id), ``item_id``, ``start`` and ``size``. ``start`` is an index into
    :func:`split_words`. Null texts have no words and items without an id take
    no part; empty tables give no rows.
    """
    windows = saved(_benchmark_windows(benchmark), "benchmark-windows")
    sizes = {r["size"]: r["count"] for r in windows.groupBy("size").count().collect()}
    small = sum(sizes.values()) <= MAX_BROADCAST_WINDOWS
    texts = documents.filter("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    worded = texts.select("doc_id", "text_key", split_words(F.col("text")).alias("words"))
    matches = None
    for size in sorted(sizes) or [SPAN]:
        prints = _window_prints(windows, size)
        hits = _document_prints(worded, size).join(F.broadcast(prints) if small else prints, "print").drop("print")
        matches = hits if matches is None else matches.union(hits)
    # Only texts with a match are split into words again. Their places are saved first, so that
    # Spark knows how small that table is and need not move the texts to it.
    places = matches.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_set(F.struct("start", "item_id", "window")).alias("places")
    )
    places = saved(places, "benchmark-matches")
    same_text = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    found = texts.join(places, same_text).select("doc_id", "text_key", "places", split_words(F.col("text")).alias("words"))

    def equal(place: Column) -> Column:
        return F.slice("words", place["start"] + 1, F.size(place["window"])) == place["window"]

    kept = found.select("doc_id", "text_key", F.explode_outer(F.filter("places", equal)).alias("place"))
    return kept.filter("place is not null").select(
        "doc_id", "text_key", "place.item_id", "place.start", F.size("place.window").alias("size")
    )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document with the benchmark words it holds.

    ``n_words`` words, ``n_hit`` of them inside an occurrence of a benchmark
    window, ``n_items`` items with such windows, ``items_sha256`` of their ids
    (as strings, sorted, joined by commas) and ``contaminated``. Repeated rows
    are counted each by its own text.
    """
    covered = F.flatten(
        F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["size"] - 1))
    )
    hits = (
        window_occurrences(documents, benchmark)
        .groupBy("doc_id", "text_key")
        .agg(
            F.collect_set(F.struct("start", "size")).alias("places"),
            F.collect_set(F.col("item_id").cast("string")).alias("items"),
        )
        .select(
            F.col("doc_id").alias("hit_id"),
            F.col("text_key").alias("hit_key"),
            F.size(F.array_distinct(covered)).cast("bigint").alias("hit_words"),
            F.size("items").cast("bigint").alias("hit_items"),
            F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("hit_digest"),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return word_counts(documents).join(hits, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("hit_words", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("hit_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("hit_digest", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("hit_words").isNotNull().alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    hits = window_occurrences(documents, benchmark).select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
    hits = saved(hits.distinct(), "contaminated")
    same = documents["doc_id"].eqNullSafe(hits["hit_id"]) & (F.xxhash64(documents["text"]) == hits["hit_key"])
    return documents.join(hits, same, "left_anti")
