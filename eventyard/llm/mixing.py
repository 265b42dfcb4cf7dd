"""Mixing sources to target weights by thresholds on a hash of each document.

Every document has a fixed hash. A source whose target is 1.4 times its size
gives each document once and those below a hash threshold once more. The
threshold comes from a histogram of words by hash bucket; only the bucket in
which the budget ends is split further. Nothing is sorted, a rerun chooses the
same documents, and a larger budget always contains a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.llm.storage import saved

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BUCKET_BITS = 12
LEVELS = 4


def count_tokens(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    parts = F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), "[\\x20\\x09-\\x0D]+")
    return F.when(text.isNull() | (F.get(parts, F.lit(0)) == ""), 0).otherwise(F.size(parts)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Columns ``source``, ``source_size`` and ``target`` from ``source`` and ``size`` rows.

    Sources in code point order, null last, take the weights in turn. Targets add
    up to all words; none exceeds ``MAX_REPEATS`` times its source, and what it
    cannot take is shared by weight among the others: all targets are
    ``level * weight`` up to their limits, for the one level that fits the total.
    """
    totals = saved(sizes.groupBy("source").agg(F.sum("size").cast("bigint").alias("source_size")), "source-sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))
    limit = F.col("source_size") * MAX_REPEATS
    by_ratio = Window.orderBy(limit / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    filled = weighted.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= limit)
    common = F.min(F.when(F.col("fits"), F.struct(limit / F.col("weight"), F.col("level").alias("level")))).over(everything)
    target = F.least(limit.cast("double"), F.coalesce(common["level"], F.lit(float("inf"))) * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row for each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``copies`` (0 to 3) says how often the mix holds the document and ``taken`` is
    ``copies * size``. Rows with equal id and text share their fate. Null texts
    have size 0, and a null source is a source of its own.
    """
    key = F.xxhash64("doc_id", "text")
    sized = saved(documents.select("doc_id", "source", count_tokens(F.col("text")).alias("size"), key.alias("draw")), "sizes")
    targets = source_targets(sized, weights)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    plan = targets.withColumn("whole", F.least(whole, F.lit(MAX_REPEATS)).cast("int"))
    plan = plan.withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = saved(plan.withColumn("prefix", F.lit(0).cast("bigint")), "mix-plan")
    # After each level all documents whose leading hash bits are below ``prefix`` are
    # chosen, and ``left`` words remain for the bucket that begins at ``prefix``.
    for level in range(1, LEVELS + 1):
        shift = 64 - BUCKET_BITS * level
        bucket = F.shiftrightunsigned("draw", shift)
        same = sized["source"].eqNullSafe(plan["source"])
        inside = F.shiftrightunsigned("draw", shift + BUCKET_BITS) == F.col("prefix") if level > 1 else F.lit(True)
        words = sized.join(plan.select("source", "prefix"), same).filter(inside)
        words = words.groupBy(sized["source"], bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        if level == LEVELS:
            # The last bucket, in practice one document, is taken if that comes nearer to the target.
            running = running - F.col("words") / 2
        words = words.withColumn("running", running)
        budget = plan.select(F.col("source").alias("of"), F.col("left").alias("budget"), F.col("prefix").alias("start"))
        fitted = words.join(budget, words["source"].eqNullSafe(budget["of"]))
        ends = fitted.groupBy("of").agg(
            F.max(F.when(F.col("running") <= F.col("budget"), F.col("running"))).alias("used"),
            F.min(F.when(F.col("running") > F.col("budget"), F.col("bucket"))).alias("next"),
        )
        start = F.shiftleft("prefix", BUCKET_BITS)
        step = plan.join(ends, plan["source"].eqNullSafe(ends["of"]), "left")
        plan = saved(
            step.select(
                "source", "source_size", "target", "whole",
                (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
                F.coalesce("next", start + (1 << BUCKET_BITS)).alias("prefix"),
            ),
            "mix-plan",
        )
    threshold = plan.select(F.col("source").alias("of"), "source_size", "target", "whole", "prefix")
    extra = (F.shiftrightunsigned("draw", 64 - BUCKET_BITS * LEVELS) < F.col("prefix")) & (F.col("whole") < MAX_REPEATS)
    copies = F.col("whole") + extra.cast("int")
    return sized.join(threshold, sized["source"].eqNullSafe(threshold["of"])).select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).cast("bigint").alias("taken"),
        copies.alias("copies"), "draw",
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every chosen document as often as it is taken, with all its columns."""
    chosen = mix(documents).filter("copies > 0").select(F.col("draw").alias("mix_draw"), "copies").distinct()
    joined = documents.join(chosen, F.xxhash64(documents["doc_id"], documents["text"]) == chosen["mix_draw"])
    repeated = joined.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), chosen["copies"])))
    return repeated.select(*[documents[c] for c in documents.columns])
