"""Toxicity of documents from a learned lexicon that also catches misspelled terms.

Terms that mark toxic documents are learned from labelled rows. A word matches a
term exactly, or within one edit (two swapped letters are one) by walking the lexicon's trie with a Levenshtein
automaton. Matches inside quotation marks are summed apart from the others, so
the final model can tell quoting a term from using it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm import logistic
from eventyard.llm.contamination import split_words
from eventyard.llm.storage import limit_text_batches, saved

TRAINING_ROWS = 20_000
MIN_EVIDENCE = 3.0
FUZZY_LENGTH = 4
NEARBY_WORDS = 20
TOXIC_SCORE = 0.7
_TOKEN = re.compile(r"[^\W_]+|[\"“”„«»\n]")
_QUOTES = frozenset("\"“”„«»")
_END = ""
_CACHED_WORDS = 300_000


class Lexicon:
    """Weighted terms in a trie. ``fuzzy`` terms also match within one edit, but never the ``usual`` words."""

    def __init__(self, weights: dict[str, float], fuzzy: set[str], usual: frozenset[str] = frozenset()):
        self.weights = weights
        self.usual = usual
        self.longest = max(map(len, fuzzy), default=0)
        self.trie: dict = {}
        for term in fuzzy:
            node = self.trie
            for char in term:
                node = node.setdefault(char, {})
            node[_END] = term
        self.cache: dict[str, tuple[float, bool] | None] = {}

    @staticmethod
    def _rest(node: dict, word: str, at: int) -> str | None:
        for char in word[at:]:
            node = node.get(char)
            if node is None:
                return None
        return node.get(_END)

    def near_term(self, word: str) -> str | None:
        """A fuzzy term one insertion, deletion, substitution or swap of neighbours away from ``word``."""
        node = self.trie
        for at in range(len(word) + 1):
            found = self._rest(node, word, at + 1) if at < len(word) else None
            if found:
                return found
            # The next letter rules out nearly all children before their branches are walked.
            here, after = word[at : at + 1] or _END, word[at + 1 : at + 2] or _END
            for char, child in node.items():
                if char == _END:
                    continue
                found = self._rest(child, word, at) if here in child else None
                if not found and at < len(word) and after in child:
                    found = self._rest(child, word, at + 1)
                if found:
                    return found
            if after and after in node and here in node[after]:
                found = self._rest(node[after][here], word, at + 2)
                if found:
                    return found
            if at == len(word) or word[at] not in node:
                return None
            node = node[word[at]]
        return None

    def match(self, word: str) -> tuple[float, bool] | None:
        """Weight of the matched term and whether the spelling is exact."""
        if len(word) > self.longest + 1 and word not in self.weights:
            return None
        if word in self.cache:
            return self.cache[word]
        found = None
        if word in self.weights:
            found = (self.weights[word], True)
        elif len(word) >= FUZZY_LENGTH - 1 and word not in self.usual:
            term = self.near_term(word)
            found = (self.weights[term], False) if term else None
        if len(self.cache) >= _CACHED_WORDS:
            self.cache.clear()
        self.cache[word] = found
        return found


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Evidence of exact, misspelled and quoted terms, the densest stretch and the share of terms."""
    exact = misspelled = quoted = densest = stretch = 0.0
    position = hits = 0
    recent: list[tuple[int, float]] = []
    inside = False
    for token in _TOKEN.findall((text or "").lower()):
        if token in _QUOTES:
            inside = not inside
            continue
        if token == "\n":
            inside = False
            continue
        position += 1
        found = lexicon.match(token)
        if found is None:
            continue
        hits += 1
        weight, same = found
        if inside:
            quoted += weight
            continue
        if same:
            exact += weight
        else:
            misspelled += weight
        recent.append((position, weight))
        stretch += weight
        while recent[0][0] <= position - NEARBY_WORDS:
            stretch -= recent.pop(0)[1]
        densest = max(densest, stretch)
    return [np.log1p(exact), np.log1p(misspelled), np.log1p(quoted), np.log1p(densest), np.sqrt(hits / max(position, 1))]


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Terms whose share of toxic documents is surely above chance.

    ``labelled`` has ``text`` and ``toxic``. Words of clean documents that are
    spelled almost like a term, and no more usual in toxic ones, are not taken for it.
    """
    totals = labelled.agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).first()
    bad, good = int(totals["bad"] or 0), int(totals["all"]) - int(totals["bad"] or 0)
    words = labelled.select("toxic", F.explode_outer(F.array_distinct(split_words(F.col("text")))).alias("word"))
    counts = words.filter("word != ''").groupBy("word").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")
    )
    counts = saved(counts, "term-counts")
    odds = F.log((F.col("a") + 0.5) / (bad - F.col("a") + 0.5)) - F.log((F.col("b") + 0.5) / (good - F.col("b") + 0.5))
    spread = F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    strong = counts.filter("a >= 3").select("word", odds.alias("weight"), (odds / spread).alias("evidence"))
    strong = strong.filter((F.col("evidence") >= MIN_EVIDENCE) & (F.col("weight") >= 2))
    rows = strong.collect()
    weights = {r["word"]: float(r["weight"]) for r in rows}
    fuzzy = {w for w in weights if len(w) >= FUZZY_LENGTH}
    probe = Lexicon(weights, fuzzy)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [w for w in batch.column(0).to_pylist() if w not in weights and probe.match(w)]
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.string())], ["word"])

    clean = counts.filter((F.col("b") > 0) & (F.col("b") * bad >= F.col("a") * good)).select("word")
    usual = frozenset(r["word"] for r in clean.mapInArrow(neighbours, "word string").collect()) if weights else frozenset()
    return Lexicon(weights, fuzzy, usual)


def toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row for each document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Rows whose crc32(doc_id) has remainder 1 by 3 are held out: their labels are
    never used. At most about ``training_rows`` labelled rows, drawn by a hash of
    the id, train the model; every document is scored on its whole text. Null and
    empty texts score as texts without terms. Without labels all score alike.
    """
    limit_text_batches(documents.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = labels.filter("doc_id is not null and toxic in (0, 1)").filter(~held_out)
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = int(min(1.0, training_rows / max(known.count(), 1)) * 1_000_000)
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    sample = saved(documents.select("doc_id", "text").join(drawn, "doc_id").select("text", "toxic"), "toxicity-sample")
    lexicon = learn_lexicon(sample)

    def training(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t, lexicon) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "toxic"])

    rows = sample.mapInArrow(training, "x array<double>, toxic int").collect()
    inputs = np.array([r["x"] for r in rows], float).reshape(len(rows), 5)
    model = logistic.fit(inputs, np.array([r["toxic"] for r in rows], float), penalty=0.01)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([features(t, lexicon) for t in batch.column(1).to_pylist()], float).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(table))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
