"""Passages that several documents share, found with a sparse suffix array.

Of the suffixes of all documents only those at content-selected positions are
kept: where the hash of the next ``CORE`` words is the smallest among ``WINDOW``
neighbours. Every passage of ``MIN_WORDS`` words holds such a position, and equal
passages hold it at the same place. The kept suffixes are sorted, neighbours with
the same core are matched, and matches are extended to the left and right. A stretch
that repeats a few words over and over keeps one suffix, with the length of its loop.

All suffixes with one core are matched with the first of them. Others can agree with
each other beyond the words they share with the first, so where such a match ends
inside a text, the passages across its end are sorted and matched in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.llm.storage import limit_text_batches, saved
from eventyard.llm.words import Words, gram_hashes, text_blocks

MIN_WORDS = 50
WINDOW = 20
CORE = MIN_WORDS - WINDOW + 1
SUFFIX = "core long, doc_id long, place int, loop int"
MATCH = "core long, doc_id long, place int, loop int, head_id long, head_place int, head_loop int, at_edge boolean"
CONTEXT = "doc_id long, first int, last int, before array<long>, after array<long>"


def selected_positions(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, core hashes and loop lengths of the kept suffixes of a batch of texts.

    Where the same core follows within ``WINDOW`` words, the text between repeats
    itself. Of such a loop the first position is kept, with the distance to its last.
    """
    cores = gram_hashes(words.hashes, CORE)
    if not len(cores):
        return np.zeros(0, np.int64), cores, np.zeros(0, np.int64)
    owner = words.text_of_word()
    inside = owner[: len(cores)] == owner[CORE - 1 :]
    ranked = np.where(inside, cores, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded = np.concatenate([np.full(WINDOW - 1, 0xFFFFFFFFFFFFFFFF, np.uint64), ranked, np.full(WINDOW - 1, 0xFFFFFFFFFFFFFFFF, np.uint64)])
    least = np.lib.stride_tricks.sliding_window_view(padded, WINDOW).min(axis=1)
    reach = np.lib.stride_tricks.sliding_window_view(least, WINDOW).max(axis=1)
    chosen = inside & (ranked == reach)
    at = np.flatnonzero(chosen)
    return _without_loops(at, cores[at], owner[at])


def _without_loops(at: np.ndarray, cores: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the first of equal cores that follow each other within ``WINDOW`` words, with the distance to the last."""
    if not len(at):
        return at, cores, at
    starts = np.ones(len(at), bool)
    starts[1:] = (cores[1:] != cores[:-1]) | (np.diff(at) > WINDOW) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(starts)
    last = np.append(first[1:], len(at)) - 1
    return at[first], cores[first], at[last] - at[first]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for low, high in text_blocks(texts):
            words = Words(texts[low:high])
            at, cores, loops = selected_positions(words)
            owner = np.searchsorted(words.bounds, at, side="right") - 1
            ids = batch.column(0).take(pa.array(owner + low))
            place = (at - words.bounds[owner]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cores.view(np.int64)), ids, pa.array(place), pa.array(loops.astype(np.int32))],
                ["core", "doc_id", "place", "loop"],
            )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each sorted suffix with the first one of its run of equal cores.

    A run can go on in the next partition, so the heads of a partition's first
    and last run are handed on with ``at_edge`` set.
    """
    names = ["core", "doc_id", "place", "loop", "head_id", "head_place", "head_loop", "at_edge"]

    def rows(core, suffix, head, edge):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (core, *suffix, *head, np.full(len(core), edge))], names)

    head = None
    for batch in batches:
        if not batch.num_rows:
            continue
        core, *suffix = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        new = np.ones(len(core), bool)
        new[1:] = core[1:] != core[:-1]
        if head is None:
            first = [c[:1] for c in suffix]
            yield rows(core[:1], first, first, True)
        else:
            new[0] = core[0] != head[0][0]
        index = np.maximum.accumulate(np.where(new, np.arange(len(core)), -1))
        heads = [c[index] for c in suffix]
        if head is not None:
            heads = [np.where(index < 0, old, c).astype(c.dtype) for old, c in zip(head[1:], heads)]
        found = np.flatnonzero(~new)
        yield rows(core[found], [c[found] for c in suffix], [c[found] for c in heads], False)
        head = [core[-1:], *(c[-1:] for c in heads)]
    if head is not None:
        yield rows(head[0], head[1:], head[1:], True)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes next to the asked ranges of each text, nearest first."""
    for batch in batches:
        ids, firsts, lasts, before, after = [], [], [], [], []
        for doc, text, ranges in zip(*(batch.column(i).to_pylist() for i in range(3))):
            words = Words([text]).hashes.view(np.int64)
            for r in ranges:
                first, last = r["first"], r["last"]
                ids.append(doc)
                firsts.append(first)
                lasts.append(last)
                before.append(words[max(first - WINDOW, 0) : first][::-1])
                after.append(words[last : last + WINDOW])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32()),
             pa.array(before, pa.list_(pa.int64())), pa.array(after, pa.list_(pa.int64()))],
            ["doc_id", "first", "last", "before", "after"],
        )


def _open_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All passages of ``MIN_WORDS`` words that begin in the asked ranges of each text."""
    for batch in batches:
        for doc, text, ranges in zip(*(batch.column(i).to_pylist() for i in range(3))):
            passages = gram_hashes(Words([text]).hashes, MIN_WORDS)
            asked = np.zeros(len(passages) + 1, np.int64)
            for r in ranges:
                low, high = (min(max(at, 0), len(passages)) for at in (r["first"], r["last"]))
                asked[low] += 1
                asked[max(low, high)] -= 1
            at = np.flatnonzero(np.cumsum(asked)[:-1] > 0)
            at = at[np.lexsort((at, passages[at]))]
            place, cores, loops = _without_loops(at, passages[at], np.zeros(len(at), np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cores.view(np.int64)), pa.array(np.full(len(place), doc, np.int64)),
                 pa.array(place.astype(np.int32)), pa.array(loops.astype(np.int32))],
                ["core", "doc_id", "place", "loop"],
            )


def _common(left: str, right: str) -> Column:
    """Length of the common start of two arrays."""
    same = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, False)
    return F.when(differs == 0, F.size(same)).otherwise(differs - 1).cast("int")


def _matched(suffixes: DataFrame) -> DataFrame:
    """Each suffix with the first one, by id and place, that has the same core."""
    sort = ["core", "doc_id", "place"]
    ordered = suffixes.repartitionByRange(*sort).sortWithinPartitions(*sort)
    matches = saved(ordered.mapInArrow(_neighbours, MATCH), "neighbours")
    edges = matches.filter("at_edge").drop("at_edge").distinct()
    # A run of equal cores can begin in an earlier partition. At most two cores of each partition do so.
    begin = edges.groupBy(F.col("core").alias("edge_core")).agg(F.min(F.struct("doc_id", "place", "loop")).alias("head"))
    everyone = matches.filter("not at_edge").drop("at_edge").union(edges)
    headed = everyone.join(F.broadcast(begin), F.col("core") == F.col("edge_core"), "left").select(
        "doc_id", "place", "loop",
        F.coalesce("head.doc_id", "head_id").alias("head_id"), F.coalesce("head.place", "head_place").alias("head_place"),
        F.coalesce("head.loop", "head_loop").alias("head_loop"),
    )
    return headed.filter("doc_id != head_id or place != head_place")


def _segments(pairs: DataFrame, width: int) -> DataFrame:
    """Equal word ranges of suffixes matched in ``width`` words; touching ranges at the same distance become one.

    Loops of different length match as a whole when the shorter one has
    ``MIN_WORDS`` words, else once from their starts and once from their ends.
    """
    shorter = F.least("loop", "head_loop")

    def span(skip: Column, head_skip: Column, length: Column, head_length: Column) -> Column:
        first, source = F.col("place") + skip, F.col("head_place") + head_skip
        return F.struct(
            first.alias("first"), (first + length + width).alias("last"),
            source.alias("source_first"), (source + head_length + width).alias("source_last"),
        )

    none, loop, head_loop = F.lit(0), F.col("loop"), F.col("head_loop")
    whole = (loop == head_loop) | (shorter + width >= MIN_WORDS)
    spans = F.when(whole, F.array(span(none, none, loop, head_loop))).otherwise(
        F.array(span(none, none, shorter, shorter), span(loop - shorter, head_loop - shorter, shorter, shorter))
    )
    ranges = pairs.select("doc_id", F.col("head_id").alias("source_id"), F.inline(spans))
    ranges = ranges.withColumn("shift", F.col("first") - F.col("source_first"))
    ranges = ranges.withColumn("uneven", F.col("last") - F.col("source_last") != F.col("shift"))
    line = Window.partitionBy("doc_id", "source_id", "shift", "uneven").orderBy("first", "last", "source_last")
    reached = F.max("last").over(line.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("uneven") | reached.isNull() | (F.col("first") > reached)
    runs = ranges.withColumn("new", starts.cast("int")).withColumn(
        "run", F.sum("new").over(line.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy("doc_id", "source_id", "shift", "uneven", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("source_first").alias("source_first"), F.max("source_last").alias("source_last"),
    ).select("doc_id", "first", "last", "source_id", "source_first", "source_last")


def _open_ends(pairs: DataFrame, extended: DataFrame) -> DataFrame:
    """Where passages begin that hold a matched core but differ from the match: ``doc_id``, ``first``, ``last``.

    These are the passages across an end of a match, and those inside a loop
    that is too short in the match.
    """
    left = F.struct((F.col("first") - WINDOW + 1).alias("first"), F.col("first").alias("last"))
    right = F.struct((F.col("last") - MIN_WORDS + 1).alias("first"), (F.col("last") - CORE + 1).alias("last"))
    ends = F.array_compact(F.array(F.when(F.col("left_open"), left), F.when(F.col("right_open"), right)))
    short = (F.col("head_loop") + CORE < MIN_WORDS) & (F.col("loop") + CORE >= MIN_WORDS)
    loops = pairs.filter(short).select("doc_id", F.col("place").alias("first"), (F.col("place") + F.col("loop") + CORE - MIN_WORDS + 1).alias("last"))
    return extended.select("doc_id", F.inline(ends)).union(loops)


def _beside(texts: DataFrame, ranges: DataFrame, look, schema: str) -> DataFrame:
    """``look`` at the texts of the documents in ``ranges``, each with all its ranges."""
    asked = ranges.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    return texts.join(asked, "doc_id").select("doc_id", "text", "ranges").mapInArrow(look, schema)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of ``MIN_WORDS`` words or more that occur in an earlier document too.

    Columns ``doc_id``, ``first`` and ``last`` (word range, end excluded),
    ``source_id`` and ``source_first``: the same words in a document with a
    smaller id. Every run of ``MIN_WORDS`` words that an earlier document holds
    lies in a range; ranges with different sources can overlap. A loop of a few
    words may run longer or shorter in the source; every ``MIN_WORDS`` words of
    the range stand there. Repeats inside one document are not reported. Rows
    without id or text take no part, and a repeated id counts as one document.
    """
    spark = documents.sparkSession
    limit_text_batches(spark)
    texts = documents.filter("doc_id is not null and text is not null").select("doc_id", "text")
    pairs = saved(_matched(saved(texts.mapInArrow(_suffixes, SUFFIX), "suffixes")), "pairs")
    segments = saved(_segments(pairs, CORE), "segments")
    asked = segments.select("doc_id", "first", "last").union(segments.select("source_id", "source_first", "source_last"))
    beside = saved(_beside(texts, asked, _contexts, CONTEXT), "contexts").distinct()
    source = beside.select(
        F.col("doc_id").alias("source_id"), F.col("first").alias("source_first"), F.col("last").alias("source_last"),
        F.col("before").alias("source_before"), F.col("after").alias("source_after"),
    )
    both = segments.join(beside, ["doc_id", "first", "last"]).join(source, ["source_id", "source_first", "source_last"])
    left, right = _common("before", "source_before"), _common("after", "source_after")
    extended = saved(
        both.select(
            "doc_id", (F.col("first") - left).alias("first"), (F.col("last") + right).alias("last"),
            "source_id", (F.col("source_first") - left).alias("source_first"),
            (left < F.size("before")).alias("left_open"), (right < F.size("after")).alias("right_open"),
        ),
        "extended",
    )
    passages = saved(_beside(texts, _open_ends(pairs, extended), _open_passages, SUFFIX), "open-passages")
    rest = _segments(_matched(passages).filter("doc_id != head_id"), MIN_WORDS)
    columns = ["doc_id", "first", "last", "source_id", "source_first"]
    whole = extended.filter((F.col("last") - F.col("first") >= MIN_WORDS) & (F.col("doc_id") != F.col("source_id")))
    return whole.select(*columns).union(rest.select(*columns))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, ranges = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        kept = []
        for text, spans in zip(texts, ranges):
            data, words = text.encode("utf-8", "replace"), Words([text])
            starts = np.append(words.starts, len(data))
            out, done = [], 0
            for span in sorted((s["first"], s["last"]) for s in spans):
                low, high = int(starts[span[0]]), int(starts[min(span[1], len(starts) - 1)])
                out.append(data[done : max(low, done)])
                done = max(done, high)
            kept.append((b"".join(out) + data[done:]).decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string())], ["cut_id", "cut_text"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out; the earliest copy of a passage stays.

    All columns are kept and ``n_chars``, where present, is counted again for
    the documents that changed.
    """
    spans = repeated_passages(documents).groupBy(F.col("doc_id").alias("span_id"))
    spans = saved(spans.agg(F.collect_set(F.struct("first", "last")).alias("spans")), "spans")
    own = documents.filter("text is not null").select("doc_id", "text")
    cut = own.join(spans, own["doc_id"] == spans["span_id"]).select("doc_id", "text", "spans")
    cut = saved(cut.mapInArrow(_cut, "cut_id long, cut_text string"), "cut-texts").dropDuplicates(["cut_id"])
    joined = documents.join(cut, documents["doc_id"] == cut["cut_id"], "left")
    changed = {"text": F.coalesce(cut["cut_text"], documents["text"])}
    if "n_chars" in documents.columns:
        count = F.when(cut["cut_id"].isNotNull(), F.char_length(cut["cut_text"])).otherwise(documents["n_chars"])
        changed["n_chars"] = count.cast(documents.schema["n_chars"].dataType)
    return joined.select(*[changed.get(c, documents[c]).alias(c) for c in documents.columns])
