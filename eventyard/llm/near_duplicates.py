"""Near-duplicate documents by weighted similarity of their word shingles.

A document is a bag of five-word shingles. BagMinHash signs the bag: every
shingle has Poisson processes over dyadic ranges of its weight, the points below
the shingle's actual weight compete for the signature's slots, and the earliest
point of each slot wins. Two bags agree in a slot with a probability equal to
their weighted Jaccard similarity. Signatures are cut into bands; documents that
share a band are compared exactly on their whole bags, first with a few pivots.
Bags that similar must also share one of their rarest shingles, so a join on
those finds the pairs that the pivots leave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm.components import components
from eventyard.llm.storage import limit_text_batches, saved, saved_result
from eventyard.llm.words import Words, gram_hashes, mix, text_blocks

SHINGLE = 5
MIN_SIMILARITY = 0.8
BANDS = 24
ROWS = 5
SLOTS = BANDS * ROWS
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FRACTION = 2.0**-53
_ROUNDING = 1e-6
# Shingles are ranked by counts in so many buckets; fewer only make more candidates.
RARITY_BUCKETS = 1 << 20
RARE = "node long, element long, place long, size long"
SIGNED = "doc_id long, words_hash long, n_words long, bands array<long>"


def shingle_bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and count of every distinct shingle of every text.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    owner = words.text_of_word()
    grams = gram_hashes(words.hashes, SHINGLE)
    whole = owner[: len(grams)] == owner[SHINGLE - 1 :] if len(grams) else np.zeros(0, bool)
    texts, hashes = owner[: len(grams)][whole], grams[whole]
    sizes = np.diff(words.bounds)
    for i in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
        own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        texts, hashes = np.append(texts, i), np.append(hashes, gram_hashes(own, len(own)))
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    first = np.ones(len(texts), bool)
    first[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(first)
    return texts[at], hashes[at], np.diff(np.append(at, len(texts)))


def bag_signatures(texts: np.ndarray, elements: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """BagMinHash signatures (``count`` x ``SLOTS``) of bags given as parallel arrays.

    Points are drawn in time order up to a horizon by which all slots of a bag
    are very likely taken; bags with free slots are drawn again to twice the
    horizon, so the result is exact.
    """
    best = np.full(count * SLOTS, np.inf)
    winner = np.zeros(count * SLOTS, np.uint64)
    totals = np.bincount(texts, weights=weights, minlength=count)
    horizon = np.where(totals > 0, SLOTS * (np.log(SLOTS) + 8) / np.maximum(totals, 1), 0)
    open_texts = totals > 0
    while open_texts.any():
        mine = open_texts[texts]
        for level in range(int(weights.max()).bit_length() + 1):
            low = 0 if level == 0 else 1 << (level - 1)
            width = max(low, 1)
            rows = np.flatnonzero(mine & (weights > low))
            text, weight = texts[rows], weights[rows]
            state = mix(elements[rows] + np.uint64((level + 1) * int(_STEP) % 2**64))
            time = np.zeros(len(rows))
            while len(text):
                state = mix(state + _STEP)
                time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * _FRACTION) / width
                alive = np.flatnonzero(time <= horizon[text])
                text, weight, state, time = text[alive], weight[alive], state[alive], time[alive]
                draw = mix(state ^ _STEP)
                height = low + (draw >> np.uint64(32)).astype(np.float64) * (width / 2.0**32)
                slot = ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS)) >> np.uint64(32)
                inside = np.flatnonzero(height < weight)
                place, at = text[inside] * SLOTS + slot[inside].astype(np.int64), time[inside]
                np.minimum.at(best, place, at)
                won = best[place] == at
                winner[place[won]] = state[inside][won]
        free = np.isinf(best.reshape(count, SLOTS)).any(axis=1)
        open_texts = free & (totals > 0)
        horizon = horizon * 2
    return winner.reshape(count, SLOTS)


def weighted_jaccard(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two bags, each given as sorted distinct hashes and counts."""
    _, at_left, at_right = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = np.minimum(left[1][at_left], right[1][at_right]).sum()
    return float(shared / (left[1].sum() + right[1].sum() - shared))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for low, high in text_blocks(texts, 400_000):
            words = Words(texts[low:high])
            sizes = np.diff(words.bounds)
            signed = bag_signatures(*shingle_bags(words), high - low)
            bands = np.full((high - low, BANDS), np.uint64(7))
            for row in range(ROWS):
                bands = mix(bands * _STEP + signed[:, row::ROWS])
            bands += np.arange(BANDS, dtype=np.uint64)
            whole = np.array(
                [gram_hashes(words.hashes[a : a + n], n)[0] if 0 < n < 1 << 20 else mix(words.hashes[a : a + n].sum(keepdims=True))[0] for a, n in zip(words.bounds[:-1], sizes)],
                np.uint64,
            )
            keep = np.flatnonzero(sizes > 0)
            lists = pa.ListArray.from_arrays(
                np.arange(len(keep) + 1, dtype=np.int32) * BANDS, bands[keep].ravel().view(np.int64)
            )
            ids = batch.column(0).slice(low, high - low).take(pa.array(keep))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(whole[keep].view(np.int64)), pa.array(sizes[keep]), lists],
                ["doc_id", "words_hash", "n_words", "bands"],
            )


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
            if text not in bags:
                bags[text] = shingle_bags(Words([text]))[1:]
            return bags[text]

        pairs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
        alike = [weighted_jaccard(bag(a), bag(b)) for a, b in pairs]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(alike, pa.float64())], ["a", "b", "similarity"]
        )


def _shared_bands(nodes: DataFrame) -> DataFrame:
    """Every text's bands that another text has too; most bands have one text and link nothing."""
    keys = nodes.select("node", "n_words", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    return keys.join(shared.select("band"), "band", "left_semi")


def _candidates(keys: DataFrame, labels: DataFrame, banded_pivot: bool) -> DataFrame:
    """Pairs of each band's members with the band's pivots, where they are not linked yet."""
    members = keys.join(labels, "node")
    order = F.xxhash64("node", "band") if banded_pivot else F.col("node")
    who = F.struct("node", "label", "n_words")
    pivots = members.groupBy("band").agg(
        F.min("label").alias("low"), F.max("label").alias("high"),
        F.array_distinct(F.array(F.min_by(who, order), F.max_by(who, order))).alias("pivots"),
    )
    split = pivots.filter("low < high").select("band", F.explode("pivots").alias("pivot"))
    near = F.least("n_words", "pivot.n_words") >= MIN_SIMILARITY * F.greatest("n_words", "pivot.n_words") - SHINGLE
    return (
        members.join(split, "band")
        .filter((F.col("label") != F.col("pivot.label")) & near)
        .select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b"))
        .distinct()
    )


def _elements(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and bucket of every shingle, the copies of one shingle told apart.

    The weighted similarity of two bags is the plain similarity of these sets.
    """
    owner, hashes, counts = shingle_bags(Words(texts))
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    elements = mix(np.repeat(hashes, counts) + copy.astype(np.uint64) * _STEP)
    return np.repeat(owner, counts), elements, (elements % np.uint64(RARITY_BUCKETS)).astype(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(RARITY_BUCKETS, np.int64)
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for low, high in text_blocks(texts):
            total += np.bincount(_elements(texts[low:high])[2], minlength=RARITY_BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def _rare_elements(bodies: DataFrame) -> DataFrame:
    """The rarest shingles of each text, of which texts at ``MIN_SIMILARITY`` share one at least."""
    counted = bodies.mapInArrow(_count_buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    usual = np.zeros(RARITY_BUCKETS, np.int64)
    usual[counted["bucket"].to_numpy()] = counted["n"].to_numpy()

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, nodes = batch.column(1).to_pylist(), batch.column(0).to_numpy()
            for low, high in text_blocks(texts):
                owner, elements, buckets = _elements(texts[low:high])
                order = np.lexsort((elements, usual[buckets], owner))
                sizes = np.bincount(owner, minlength=high - low)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                size = sizes[owner]
                kept = np.flatnonzero(size - place >= MIN_SIMILARITY * size - _ROUNDING)
                columns = [nodes[low:high][owner[kept]], elements[order][kept].view(np.int64), place[kept], size[kept]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "element", "place", "size"])

    return bodies.mapInArrow(rare, RARE)


def _remaining_pairs(keys: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs of different classes that can be similar and that no pivot was compared with.

    In a band that still holds several classes, every text has been compared with the
    band's pivots, so only the other texts are left.
    """
    members = keys.join(labels, "node")
    drawn = F.xxhash64("node", "band")
    bands = members.groupBy("band").agg(
        F.min("label").alias("low"), F.max("label").alias("high"),
        F.array(F.min("node"), F.max("node"), F.min_by("node", drawn), F.max_by("node", drawn)).alias("pivots"),
    )
    others = members.join(bands.filter("low < high").select("band", "pivots"), "band").filter(~F.array_contains("pivots", F.col("node")))
    others = saved(others.select("band", "node", "label"), "uncompared")
    split = others.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    unsettled = saved(others.join(split, "band").select("node", "label").distinct(), "unsettled")
    bodies = saved(_bodies(texts, unsettled.select(F.col("node").alias("doc_id"))), "unsettled-texts")
    rare = saved(_rare_elements(bodies).join(unsettled, "node"), "rare-shingles")
    classes = rare.groupBy("element").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    rare = saved(rare.join(classes.filter("low < high").select("element"), "element"), "shared-shingles")
    # The smaller of two similar bags shares one of even fewer shingles.
    common = 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY)
    small = rare.filter(F.col("size") - F.col("place") >= common * F.col("size") - _ROUNDING)
    a, b = small.alias("a"), rare.alias("b")
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return (
        a.join(b, F.col("a.element") == F.col("b.element"))
        .filter(F.col("a.label") != F.col("b.label"))
        .filter(F.struct("a.size", "a.node") < F.struct("b.size", "b.node"))
        .filter(F.col("a.size") >= MIN_SIMILARITY * F.col("b.size") - _ROUNDING)
        .filter(left >= common / 2 * (F.col("a.size") + F.col("b.size")) - _ROUNDING)
        .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
        .distinct()
    )


def _bodies(texts: DataFrame, needed: DataFrame) -> DataFrame:
    return texts.join(needed, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs whose whole bags are similar."""
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    bodies = saved(_bodies(texts, needed), "pair-texts")
    compared = (
        pairs.join(bodies.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(bodies.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    found = compared.mapInArrow(_verify, "a long, b long, similarity double")
    return found.filter(F.col("similarity") >= MIN_SIMILARITY).select("a", "b")


def _members(documents: DataFrame) -> DataFrame:
    """Columns ``doc_id`` and ``class_id`` of all documents with words."""
    spark = documents.sparkSession
    limit_text_batches(spark)
    texts = documents.filter("doc_id is not null and text is not null").select("doc_id", "text")
    signed = saved(texts.mapInArrow(_sign, SIGNED), "signatures")
    same_words = ["words_hash", "n_words"]
    nodes = saved(signed.groupBy(*same_words).agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("node")), "texts")
    keys = saved(_shared_bands(nodes), "shared-bands")
    # Only these texts can be compared, so the others are not moved in any turn.
    texts = saved(_bodies(texts, keys.select(F.col("node").alias("doc_id")).distinct()), "shared-texts")
    labels = nodes.select("node", F.col("node").alias("label"))
    links = None
    for turn in ("ends", "drawn", "rest"):

        def similar(turn: str = turn, labels: DataFrame = labels) -> DataFrame:
            pairs = _remaining_pairs(keys, labels, texts) if turn == "rest" else _candidates(keys, labels, turn == "drawn")
            return _similar(saved(pairs, "pairs"), texts)

        found = saved_result(spark, "similar", similar)
        links = found if links is None else links.union(found)
        linked = saved_result(spark, "linked", lambda links=links: components(links))
        labels = nodes.select("node").join(linked, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    classes = nodes.select("node", *same_words).join(labels, "node")
    return signed.select("doc_id", *same_words).join(classes, same_words).groupBy("doc_id").agg(F.min("label").alias("class_id"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, ``class_id`` and ``class_size``.

    Documents whose shingle bags have a weighted Jaccard similarity of 0.8 or
    more are linked, and linked documents form a class named by its smallest
    ``doc_id``. Texts with the same words are one text and are compared once.
    Each band is compared with its first and last member, then, where it still
    falls into several classes, with two members drawn for that band; a pair at
    0.8 shares about eight bands. In bands that are split even then, the texts that no
    pivot stands for are compared with all others of theirs that share a rare shingle
    with them, which leaves out no similar pair. Documents without words, and rows without
    an id, are alone in their class. A repeated id counts as one document.
    """
    member = saved_result(documents.sparkSession, "classes", lambda: _members(documents))
    sizes = member.groupBy("class_id").agg(F.count("*").alias("class_size"))
    found = member.join(sizes, "class_id").select(F.col("doc_id").alias("id"), "class_id", "class_size")
    ids = documents.select("doc_id")
    return ids.join(found, ids["doc_id"] == found["id"], "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns."""
    copies = near_duplicates(documents).filter("doc_id != class_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return documents.join(copies, documents["doc_id"] == copies["copy_id"], "left_anti")
