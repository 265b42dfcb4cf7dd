"""Phrases whose words stand together more often than their parts suggest.

Texts are read in shards of bounded size. Each shard gets an index of its word
ids in both directions (a Burrows-Wheeler transform of the text and of its
reverse), which lists all phrases of two words as extensions of words to the
left, and all of three words as extensions of those to the right. The shards'
counts are then summed by Spark.

Phrases are counted by length, so that only those are looked at whose parts are
frequent. A bit table of fixed size tells the shards what is frequent: where it is
too full for the corpus, it rules out less, and the counts stay the same.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.llm.storage import limit_text_batches, saved
from eventyard.llm.words import mix

MIN_COUNT = 10
BEST = 2_000
INSIDE_LONGER_PERCENT = 50
SHARD_BYTES = 4_000_000
TABLE_SLOTS = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BREAK = re.compile(rb"[.,;:!?\x0A-\x0D]")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_GAP, _WORD, _END = 0, 1, 2
_KIND = np.full(256, _WORD, np.uint8)
_KIND[list(b" \t")] = _GAP
_KIND[list(b".,;:!?\x0a\x0b\x0c\x0d")] = _END
WORD_COUNTS = "key long, lang string, word string, n long"
PHRASE_COUNTS = "first long, second long, third long, n long"


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, bytes]]]:
    """Texts with their language, about ``SHARD_BYTES`` at a time.

    No phrase goes over the end of a piece, so long texts are parted there.
    """
    shard, free = [], SHARD_BYTES
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            low = 0
            while low < len(text):
                cut = _BREAK.search(text, low + free)
                high = cut.end() if cut else len(text)
                shard.append((lang, text[low:high]))
                free -= high - low
                low = high
                if free <= 0:
                    yield shard
                    shard, free = [], SHARD_BYTES
    if shard:
        yield shard


class ShardWords:
    """The words of a shard: ``ids`` in text order with 0 between pieces, and what each id stands for.

    ``keys`` are 64-bit hashes of language and word, equal in all shards.
    """

    def __init__(self, shard: list[tuple[str, bytes]], seed: int):
        # Phrases don't go from text to text, so texts can come by language.
        shard = sorted(shard, key=lambda part: part[0])
        data = np.frombuffer(b"\n".join(text for _, text in shard).translate(_LOWER) + b"\n", np.uint8)
        kind = _KIND[data]
        inside = np.zeros(len(kind) + 1, np.int8)
        inside[1:] = kind == _WORD
        edges = np.flatnonzero(np.diff(inside, append=0))
        first, last = edges[0::2], edges[1::2]
        offsets = np.zeros(len(first) + 1, np.int32)
        np.cumsum(last - first, out=offsets[1:])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[kind == _WORD].tobytes())]
        spelled = pa.Array.from_buffers(pa.binary(), len(first), buffers)
        ends = np.cumsum([len(text) + 1 for _, text in shard])
        ends = {lang: int(np.searchsorted(first, end)) for (lang, _), end in zip(shard, ends)}
        which = np.zeros(len(first), np.int32)
        self.langs: list[str] = []
        self.words: list[bytes] = []
        digests: list[bytes] = []
        low = 0
        for lang, high in ends.items():
            own = spelled.slice(low, high - low).dictionary_encode()
            which[low:high] = own.indices.to_numpy() + len(self.words) + 1
            words = own.dictionary.to_pylist()
            self.words += words
            self.langs += [lang] * len(words)
            salt = hashlib.blake2b(f"{seed} {lang}".encode("utf-8", "surrogatepass")).digest()
            digests += [hashlib.blake2b(word, digest_size=8, key=salt).digest() for word in words]
            low = high
        self.counts = np.bincount(which, minlength=len(self.words) + 1)[1:]
        self.keys = np.frombuffer(bytes(8) + b"".join(digests), np.int64)
        piece = np.cumsum(kind == _END, dtype=np.int64)[first]
        place = np.arange(len(first)) + 1
        if len(first):
            place[1:] += np.cumsum(np.diff(piece) > 0)
        self.ids = np.zeros(len(first) and place[-1] + 2, np.int32)
        self.ids[place] = which


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of rows that agree in all columns."""
    if not len(columns[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    change = np.zeros(len(columns[0]), bool)
    change[0] = True
    for column in columns:
        change[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(change)
    return starts, np.diff(np.append(starts, len(change)))


class PhraseIndex:
    """Index of a sequence of word ids in both directions.

    ``ids`` has 0 at both ends and between pieces. An interval of the forward
    index holds the places where a phrase starts; the word before each of them is
    in ``left``. The backward index sorts places by a phrase's last words, and
    ``right`` holds the word after each. Both are sorted as deep as phrases of
    three words need.
    """

    def __init__(self, ids: np.ndarray):
        before, here, after = ids[:-2], ids[1:-1], ids[2:]
        forward = np.argsort(here, kind="stable")
        self.words, self.left = here[forward], before[forward]
        self.right = after[np.argsort((here.astype(np.int64) << 32) | before, kind="stable")]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, second word and count: every word's interval extended to the left.

        They come in the order of their intervals in the backward index, which
        the counts of all pairs before them give. Either word can be 0.
        """
        step = np.argsort(self.left, kind="stable")
        first, second = self.left[step], self.words[step]
        starts, counts = _runs(first, second)
        first, second = first[starts], second[starts]
        backward = np.lexsort((first, second))
        return first[backward], second[backward], counts[backward]

    def triples(self, counts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the pair, next word and count: intervals of the ``wanted`` pairs extended to the right."""
        rows = np.flatnonzero(np.repeat(wanted, counts))
        pair, right = np.repeat(np.arange(len(counts)), counts)[rows], self.right[rows]
        step = np.argsort(right, kind="stable")
        pair, right = pair[step], right[step]
        starts, sizes = _runs(right, pair)
        return pair[starts], right[starts], sizes


class BitTable:
    """A set of hashes in fixed memory. It never misses a member, but can take others for one."""

    def __init__(self, members: DataFrame):
        """``members`` has one or two hash columns."""
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.zeros(TABLE_SLOTS, np.int64)
            for batch in batches:
                slot, bit = self.places(*[column.to_numpy() for column in batch.columns])
                np.bitwise_or.at(bits, slot, bit)
            used = np.flatnonzero(bits)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(bits[used])], ["slot", "bits"])

        # Read by few tasks, as each can return a whole table.
        placed = members.coalesce(8).mapInArrow(place, "slot long, bits long")
        rows = placed.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.bits = np.zeros(TABLE_SLOTS, np.int64)
        self.bits[rows["slot"].to_numpy()] = rows["bits"].to_numpy()

    @staticmethod
    def places(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.zeros(len(columns[0]), np.uint64)
        for column in columns:
            hashes = mix(hashes * _STEP + column.view(np.uint64))
        slot = ((hashes >> np.uint64(6)) % np.uint64(TABLE_SLOTS)).astype(np.int64)
        return slot, np.left_shift(np.int64(1), (hashes & np.uint64(63)).astype(np.int64))

    def holds(self, *columns: np.ndarray) -> np.ndarray:
        slot, bit = self.places(*columns)
        return (self.bits[slot] & bit) != 0


def _count_words(seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            found = ShardWords(shard, seed)
            columns = [pa.array(found.keys[1:]), pa.array(found.langs, pa.string()), pa.array(found.words, pa.binary()).cast(pa.string()), pa.array(found.counts)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "lang", "word", "n"])

    return count


def _count_phrases(seed: int, usual: BitTable, usual_pairs: BitTable | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of pairs of usual words or, given the usual pairs, of phrases of three words made of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            found = ShardWords(shard, seed)
            keys, ids = found.keys, found.ids
            if not len(ids):
                continue
            known = usual.holds(keys)
            known[0] = False
            ids = np.where(known[ids], ids, np.int32(0))
            # Rare words part the text like the end of a piece; one mark is enough between two pieces.
            ids = np.append(ids[:-1][(ids[:-1] != 0) | (ids[1:] != 0)], np.int32(0))
            ids = ids if ids[0] == 0 else np.append(np.int32(0), ids)
            if len(ids) < 3:
                continue
            index = PhraseIndex(ids)
            first, second, counts = index.pairs()
            whole = (first != 0) & (second != 0)
            if usual_pairs is None:
                columns = [keys[first[whole]], keys[second[whole]], None, counts[whole]]
            else:
                pair, third, sizes = index.triples(counts, whole & usual_pairs.holds(keys[first], keys[second]))
                good = (third != 0) & usual_pairs.holds(keys[second[pair]], keys[third])
                pair, third = pair[good], third[good]
                columns = [keys[first[pair]], keys[second[pair]], keys[third], sizes[good]]
            arrays = [pa.nulls(len(columns[0]), pa.int64()) if c is None else pa.array(c) for c in columns]
            yield pa.RecordBatch.from_arrays(arrays, ["first", "second", "third", "n"])

    return count


def _score(both: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * both * both / (left * right)) in whole numbers of up to 38 digits."""
    a, l, r = (c.cast("decimal(18,0)") for c in (both, left, right))
    return F.call_function("div", (a * a).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(
    documents: DataFrame, best: int = BEST, min_count: int = MIN_COUNT, inside_percent: int = INSIDE_LONGER_PERCENT, seed: int = 0
) -> DataFrame:
    """The ``best`` phrases of two or three words of each language.

    Columns ``lang``, ``rank``, ``phrase``, ``a`` (occurrences), ``l`` and ``r``
    (those of its two parts), ``n`` (words of the language) and ``score``, which is
    1000000 * a * a / (l * r) without its fraction. A phrase is cut where that is lowest. Texts
    are cut into pieces at ``.,;:!?`` and line ends, and into words at spaces and
    tabs; A-Z compare without case. Phrases rarer than ``min_count`` don't count, nor
    do those that are, in ``inside_percent`` of their occurrences, part of one longer phrase.

    A null text is empty and a null language is ``und``. Repeated rows count each.
    An empty table gives no rows. Should two words have the same hash, which
    is very unlikely, the job fails and asks for another ``seed``.
    """
    limit_text_batches(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = texts.mapInArrow(_count_words(seed), WORD_COUNTS).groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))
    words = saved(words, "words")
    if not words.groupBy("key").count().filter("count > 1").isEmpty():
        raise ValueError(f"two words have the same hash with seed {seed}; choose another seed")

    def counted(usual: BitTable, usual_pairs: BitTable | None, label: str) -> DataFrame:
        rows = texts.mapInArrow(_count_phrases(seed, usual, usual_pairs), PHRASE_COUNTS)
        summed = rows.groupBy("first", "second", "third").agg(F.sum("n").alias("a"))
        return saved(summed.filter(F.col("a") >= min_count), label)

    frequent = words.filter(F.col("n") >= min_count)
    usual = BitTable(frequent.select("key"))
    pairs = counted(usual, None, "pairs").drop("third")
    triples = counted(usual, BitTable(pairs.select("first", "second")), "triples")

    def part(name: str, *columns: str) -> DataFrame:
        """Counts of a phrase's part, which is the word or pair in ``columns``."""
        table = frequent.select(F.col("key").alias(columns[0]), F.col("n").alias(name))
        if len(columns) == 2:
            table = pairs.select(F.col("first").alias(columns[0]), F.col("second").alias(columns[1]), F.col("a").alias(name))
        return table

    longer = triples.select("first", "second", "a").union(triples.select("second", "third", "a"))
    longer = longer.groupBy("first", "second").agg(F.max("a").alias("longest"))
    free = pairs.join(longer, ["first", "second"], "left").filter(
        F.col("longest").isNull() | (100 * F.col("longest") < inside_percent * F.col("a"))
    )
    of_two = free.join(part("l", "first"), "first").join(part("r", "second"), "second")
    of_two = of_two.select("first", "second", F.lit(None).cast("long").alias("third"), "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score"))
    cuts = (
        triples.join(part("l1", "first"), "first").join(part("r1", "second", "third"), ["second", "third"])
        .join(part("l2", "first", "second"), ["first", "second"]).join(part("r2", "third"), "third")
    )
    cut = F.least(*[
        F.struct(_score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
        for k in (1, 2)
    ])
    of_three = cuts.withColumn("cut", cut).select("first", "second", "third", "a", "cut.l", "cut.r", "cut.score")

    def spelled(column: str) -> DataFrame:
        return frequent.select(F.col("key").alias(column), F.col("word").alias(f"{column}_word"))

    order = [F.desc("score"), F.desc("a")]
    scored = of_two.union(of_three).join(frequent.select(F.col("key").alias("first"), "lang", F.col("word").alias("first_word")), "first")
    # Words are looked up for the best phrases alone, and for those that tie with the last of them.
    scored = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= best)
    named = scored.join(spelled("second"), "second").join(spelled("third"), "third", "left")
    named = named.withColumn("phrase", F.concat_ws(" ", "first_word", "second_word", "third_word"))
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).filter(F.col("rank") <= best)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
