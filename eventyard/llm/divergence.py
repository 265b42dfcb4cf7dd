"""How the words of each source differ from those of the other sources of its language.

Texts are read in shards of bounded size. In each shard, pointers to the starts
of all terms are sorted by the bytes they point to, with a multikey quicksort that
compares eight bytes at a time; no term is copied before it is counted. Runs of
equal terms then give the occurrences and documents of every source.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventyard.llm.storage import limit_text_batches, saved

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SHARD_BYTES = 8_000_000
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_LETTER = np.zeros(256, bool)
_LETTER[128:] = True
_LETTER[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
# Keeps the first 0 to 8 of eight bytes.
_FIRST_BYTES = np.array([(2**64 - 1) ^ (2 ** (64 - 8 * n) - 1) for n in range(9)], np.uint64)
SHARD_TERMS = "lang string, term string, in_docs long, sources array<int>, n array<long>"


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the terms in the order of their bytes, and which of them begin a run of equal terms.

    Equal terms keep their order. ``data`` needs eight bytes after the last term. Every
    turn sorts the slices that agree so far by their next eight bytes; slices of
    one term, and those without a further byte, are done.
    """
    count = len(starts)
    order, begins = np.arange(count), np.zeros(count, bool)
    if not count:
        return order, begins
    begins[0] = True
    ahead = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    rows, depth = np.arange(count), 0
    while len(rows):
        terms = order[rows]
        left = np.clip(lengths[terms] - depth, 0, 8)
        key = ahead[np.where(left > 0, starts[terms] + depth, 0)].astype(np.uint64) & _FIRST_BYTES[left]
        piece = np.cumsum(begins[rows])
        step = np.lexsort((key, piece)) if depth else np.argsort(key, kind="stable")
        order[rows], key, piece = terms[step], key[step], piece[step]
        begins[rows[1:]] |= (key[1:] != key[:-1]) | (piece[1:] != piece[:-1])
        depth += 8
        first = np.flatnonzero(begins[rows])
        sizes = np.diff(np.append(first, len(rows)))
        unfinished = (np.maximum.reduceat(lengths[order[rows]], first) > depth) & (sizes > 1)
        rows = rows[np.repeat(unfinished, sizes)]
    return order, begins


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, bytes]]]:
    shard, size = [], 0
    for batch in batches:
        for source, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            shard.append((source, text))
            size += len(text)
            if size >= SHARD_BYTES:
                yield shard
                shard, size = [], 0
    if shard:
        yield shard


def shard_terms(shard: list[tuple[int, bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The terms of a shard with their documents, where each term's entries begin, and each entry's source and occurrences."""
    shard = sorted(shard, key=lambda row: row[0])
    data = np.frombuffer(b" ".join(text for _, text in shard).translate(_LOWER) + b" " * 9, np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = _LETTER[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, lengths = edges[0::2], edges[1::2] - edges[0::2]
    order, begins = sort_pointers(data, starts, lengths)
    text = np.searchsorted(np.cumsum([len(text) + 1 for _, text in shard]), starts[order], side="right")
    source = np.array([source for source, _ in shard])[text]
    new_source, new_text = begins.copy(), begins.copy()
    # Texts come by source, so within a run both only rise.
    new_source[1:] |= source[1:] != source[:-1]
    new_text[1:] |= text[1:] != text[:-1]
    at = np.flatnonzero(new_source)
    occurrences = np.diff(np.append(at, len(order)))
    documents = np.add.reduceat(new_text.astype(np.int64), np.flatnonzero(begins)) if len(at) else at
    raw = data.tobytes()
    first = order[begins]
    terms = [raw[low:high] for low, high in zip(starts[first].tolist(), (starts + lengths)[first].tolist())]
    return terms, documents, np.append(np.flatnonzero(begins[at]), len(at)), source[at], occurrences


def _merge(rows: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each run of rows with the same term; counts are summed by source."""
    begins = np.ones(rows.num_rows, bool)
    for column in rows.columns[:2]:
        begins[1:] &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    begins[1:] = ~begins[1:]
    starts = np.flatnonzero(begins)
    sources, counts = rows.column(3).flatten().to_numpy(), rows.column(4).flatten().to_numpy()
    term = np.repeat(np.cumsum(begins) - 1, rows.column(3).value_lengths().to_numpy())
    order = np.lexsort((sources, term))
    sources, counts, term = sources[order], counts[order], term[order]
    first = np.ones(len(order), bool)
    first[1:] = (sources[1:] != sources[:-1]) | (term[1:] != term[:-1])
    at = np.flatnonzero(first)
    offsets = pa.array(np.searchsorted(term[at], np.arange(len(starts) + 1)), pa.int32())
    columns = [
        *[column.take(pa.array(starts)) for column in rows.columns[:2]],
        pa.array(np.add.reduceat(rows.column(2).to_numpy(), starts)),
        pa.ListArray.from_arrays(offsets, pa.array(sources[at])),
        pa.ListArray.from_arrays(offsets, pa.array(np.add.reduceat(counts, at))),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "term", "in_docs", "sources", "n"])


def merge_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of terms whose rows come one after another; a batch's last term waits for the next batch."""
    waiting = None
    for batch in batches:
        if batch.num_rows:
            names = ["lang", "term", "in_docs", "sources", "n"]
            batch = pa.RecordBatch.from_arrays(batch.columns, names)
            merged = _merge(batch if waiting is None else pa.concat_batches([waiting, batch.cast(waiting.schema)]))
            waiting = merged.slice(merged.num_rows - 1)
            yield merged.slice(0, merged.num_rows - 1)
    if waiting is not None:
        yield waiting


def _billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """floor(1000000000 * count / total) for 0 <= count <= total, by long division so that no product overflows."""
    found, rest = np.zeros_like(count), count
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // total
        rest = rest % total
    return found


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def source_divergence(documents: DataFrame, top_terms: int = TOP_TERMS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Distance of each source to the others of its language, and the terms that mark it.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part
    ``pair`` the item is another source and the value sums the difference of all
    terms' shares; in part ``term`` it is one of the ``top_terms`` terms that the source
    uses more than its language does. Terms are runs of letters and of characters
    beyond ASCII; A-Z compare without case. Only terms in ``min_documents``
    documents of a language count. A share is in billionths, with two occurrences
    added to each term; the difference of shares p and q is (p-q)^2/(p+q) without its fraction.

    Null texts, languages and sources are empty strings. Repeated rows count
    each. An empty table gives no rows. The driver holds one row for each source of
    each language, less than the result has.
    """
    spark = documents.sparkSession
    limit_text_batches(spark)
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = sorted((r["lang"], r["source"]) for r in texts.select("lang", "source").distinct().collect())
    number = {group: i for i, group in enumerate(groups)}
    members: dict[str, list[int]] = defaultdict(list)
    for i, (lang, _) in enumerate(groups):
        members[lang].append(i)
    lang_of = [lang for lang, _ in groups]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = (
            pa.RecordBatch.from_arrays([pa.array([number[g] for g in zip(b.column(0).to_pylist(), b.column(1).to_pylist())], pa.int32()), b.column(2)], ["group", "text"])
            for b in batches
        )
        for shard in _shards(numbered):
            by_lang = defaultdict(list)
            for group, text in shard:
                by_lang[lang_of[group]].append((group, text))
            for lang, rows in by_lang.items():
                terms, in_docs, offsets, sources, counts = shard_terms(rows)
                offsets = pa.array(offsets, pa.int32())
                columns = [
                    pa.array([lang] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array(in_docs),
                    pa.ListArray.from_arrays(offsets, pa.array(sources, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(counts)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "in_docs", "sources", "n"])

    # Equal terms meet in order, so each is summed as its rows pass by.
    counted = texts.select("lang", "source", "text").mapInArrow(count_terms, SHARD_TERMS)
    merged = counted.repartition("lang", "term").sortWithinPartitions("term", "lang").mapInArrow(merge_terms, SHARD_TERMS)
    kept = saved(merged.filter(F.col("in_docs") >= min_documents).select("lang", "term", "sources", "n"), "kept-terms")

    kept_terms = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    zipped = kept.select(F.explode(F.arrays_zip("sources", "n")).alias("x"))
    used = {r["source"]: r["n"] for r in zipped.groupBy(F.col("x.sources").alias("source")).agg(F.sum("x.n").alias("n")).collect()}
    size = {lang: 2 * kept_terms.get(lang, 0) for lang in members}
    of_group = np.array([used.get(i, 0) + size[lang] for i, lang in enumerate(lang_of)], np.int64)
    of_lang = {lang: sum(used.get(i, 0) for i in own) + size[lang] for lang, own in members.items()}

    def by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray]]:
        """Rows of one language with a matrix of their counts by source."""
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in sorted(set(langs)):
                rows = batch.take(pa.array(np.flatnonzero(langs == lang)))
                own = np.array(members[lang])
                counts = np.zeros((rows.num_rows, len(own)), np.int64)
                row = np.repeat(np.arange(rows.num_rows), rows.column(2).value_lengths().to_numpy())
                counts[row, np.searchsorted(own, rows.column(2).flatten().to_numpy())] = rows.column(3).flatten().to_numpy()
                yield lang, rows, counts

    def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(own), len(own)), np.int64) for lang, own in members.items()}
        for lang, _, counts in by_lang(batches):
            share = 1 + _billionths(counts + 2, of_group[members[lang]])
            for i in range(share.shape[1]):
                sums[lang][i] += _difference(share, share[:, i : i + 1]).sum(axis=0)
        for lang, total in sums.items():
            one, other = np.nonzero(total)
            own = np.array(members[lang])
            yield pa.RecordBatch.from_arrays([pa.array(own[one]), pa.array(own[other]), pa.array(total[one, other])], ["one", "other", "value"])

    def mark_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows, counts in by_lang(batches):
            share = 1 + _billionths(counts + 2, of_group[members[lang]])
            usual = 1 + _billionths(counts.sum(axis=1, keepdims=True) + 2, np.int64(of_lang[lang]))
            term, own = np.nonzero((counts > 0) & (share > usual))
            value = _difference(share, usual)[term, own]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(members[lang])[own]), rows.column(1).take(pa.array(term)), pa.array(value)], ["one", "item", "value"])

    named = spark.createDataFrame([(i, *group) for i, group in enumerate(groups)], "one long, lang string, source string")
    others = named.select(F.col("one").alias("other"), "lang", F.col("source").alias("item"))
    distance = kept.mapInArrow(compare_sources, "one long, other long, value long").groupBy("one", "other").agg(F.sum("value").alias("value"))
    pairs = named.join(others, "lang").filter("one != other").join(distance, ["one", "other"], "left")
    order = Window.partitionBy("one").orderBy(F.desc("value"), "item")
    pairs = pairs.select("one", "item", F.coalesce("value", F.lit(0)).alias("value")).withColumn("rank", F.row_number().over(order))
    marks = kept.mapInArrow(mark_sources, "one long, item string, value long").withColumn("rank", F.row_number().over(order))
    both = pairs.withColumn("part", F.lit("pair")).union(marks.filter(F.col("rank") <= top_terms).withColumn("part", F.lit("term")))
    return both.join(named, "one").select("lang", "source", "part", "item", "value", "rank")
