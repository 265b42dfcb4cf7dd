"""Document quality by co-training a content and a metadata classifier.

One classifier sees how a text is written, the other what is known about the page
that holds it. In each round both label those of all unlabelled documents that they
are sure of and hand the labels to each other. Their scores are then calibrated and
combined on labelled documents that neither has learned from.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm import logistic
from eventyard.llm.storage import limit_text_batches, saved

TRAINING_ROWS = 10_000
ROUNDS = 3
STEPS_A_ROUND = 3
CALIBRATION_SHARE = 0.2
CONFIDENT = 0.97
KEEP_SCORE = 0.5
SOURCE_BUCKETS = 16
CONTENT_WIDTH = 7
_KINDS = np.full(256, 3, np.int64)
for _byte in range(256):
    _char = chr(_byte)
    if _byte >= 128 or _char.islower():
        _KINDS[_byte] = 0
    elif _char.isupper():
        _KINDS[_byte] = 1
    elif _char.isspace():
        _KINDS[_byte] = 2
    elif _char in ".,;:'\"()-?":
        _KINDS[_byte] = 4
    elif _char.isdigit():
        _KINDS[_byte] = 5


def content_features(text: str | None) -> list[float]:
    """Shares of capitals, symbols and digits, and how much the words repeat."""
    data = (text or "").encode("utf-8", "replace")
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=6) / max(len(data), 1)
    words = (text or "").split()
    count = max(len(words), 1)
    again = sum(map(str.__eq__, words, words[1:])) / count
    return [
        np.sqrt(kinds[1]), np.sqrt(kinds[3]), np.sqrt(kinds[4]), np.sqrt(kinds[5]), np.sqrt(again),
        len(set(words)) / count ** 0.9, len(data) / count if words else 0.0,
    ]


def metadata_features(text: str | None, lang: str | None, source: str | None) -> list[float]:
    """Length, layout and packed size of the page, its language and its source."""
    data = (text or "").encode("utf-8", "replace")
    lines = data.count(b"\n") + 1
    packed = len(zlib.compress(data, 1)) / max(len(data), 50)
    spread = [0.0] * SOURCE_BUCKETS
    spread[zlib.crc32(f"{lang}/{source}".encode("utf-8", "replace")) % SOURCE_BUCKETS] = 1.0
    return [np.log1p(len(data)), np.log1p(lines), np.log1p(len(data) / lines), packed, *spread]


def _views(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    table = column.flatten().to_numpy().astype(float).reshape(len(column), -1)
    return table[:, :CONTENT_WIDTH], table[:, CONTENT_WIDTH:]


def _taught_slopes(models: list[logistic.Logistic], teachers: list[logistic.Logistic], unlabelled: DataFrame) -> list[np.ndarray]:
    """For each view the number of documents that the other view's teacher is sure of, then their slopes.

    Tasks add up their documents and Spark adds up the tasks; the driver gets one small array.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            views = _views(batch.column(0))
            parts = []
            for student in (0, 1):
                chance = teachers[1 - student].probability(views[1 - student])
                sure = (chance > CONFIDENT) | (chance < 1 - CONFIDENT)
                slopes = models[student].slopes(views[student][sure], (chance[sure] > 0.5).astype(float))
                parts += [[sure.sum()], slopes]
            total = total + np.concatenate(parts)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    widths = [1 + len(m.weights) * (len(m.weights) + 1) for m in models]
    total = np.zeros(sum(widths))
    for row in unlabelled.select("x").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[row["place"]] = row["value"]
    return np.split(total, widths[:1])


def cotrain(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, unlabelled: DataFrame) -> list[logistic.Logistic]:
    """Fit both views on labelled rows and on what they teach each other about the unlabelled ones.

    All taught labels together weigh at most as much as the given ones, so that
    they cannot drown them in a large corpus.
    """
    models = [logistic.fit(view, labels) for view in views]
    if len(np.unique(labels)) < 2:
        return models
    for _ in range(ROUNDS):
        teachers = models
        for _ in range(STEPS_A_ROUND):
            taught = _taught_slopes(models, teachers, unlabelled)
            steps = [
                model.improved(model.slopes(view, labels) + part[1:] * min(1.0, len(labels) / max(part[0], 1)))
                for model, view, part in zip(models, views, taught)
            ]
            models = [model for model, _ in steps]
            if max(change for _, change in steps) < 1e-3:
                break
    return models


def scored_documents(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``score`` and ``keep`` of each document; see ``quality``."""
    limit_text_batches(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs, sources = (batch.column(i).to_pylist() for i in (2, 3, 4))
            rows = [content_features(t) + metadata_features(t, lang, source) for t, lang, source in zip(texts, langs, sources)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.list_(pa.float32()))], ["doc_id", "text_key", "x"])

    columns = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text", "lang", "source")
    measured = saved(columns.mapInArrow(measure, f"doc_id {kind}, text_key long, x array<float>"), "quality-features")
    known = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("known")
    )
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = int(min(1.0, training_rows / max(known.count(), 1)) * 1_000_000)
    given = measured.join(known.filter(draw < share), "doc_id").select("x", "known", (draw < share * CALIBRATION_SHARE).alias("apart")).toArrow()
    if not given.num_rows:
        return measured.select("doc_id", "text_key", F.lit(1.0).alias("score"), F.lit(True).alias("keep"))
    views = _views(given.column("x").combine_chunks())
    truth, apart = (given.column(name).to_numpy() for name in ("known", "apart"))
    if len(np.unique(truth[apart])) < 2 or len(np.unique(truth[~apart])) < len(np.unique(truth)):
        # Too few labels to set some apart.
        fitted = judged = np.full(len(truth), True)
    else:
        fitted, judged = ~apart, apart
    unlabelled = saved(measured.join(known, "doc_id", "left_anti").select("x"), "quality-unlabelled")
    first, second = cotrain((views[0][fitted], views[1][fitted]), truth[fitted], unlabelled)

    def logits(content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return np.column_stack([first.logit(content), second.logit(metadata)])

    combined = logistic.fit(logits(views[0][judged], views[1][judged]), truth[judged])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = combined.probability(logits(*_views(batch.column(2))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(chance)], ["doc_id", "text_key", "score"])

    return measured.mapInArrow(score, f"doc_id {kind}, text_key long, score double").withColumn("keep", F.col("score") >= KEEP_SCORE)


def quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row for each document: ``doc_id``, ``score`` (1 is good) and ``keep``.

    About ``training_rows`` labelled documents, drawn by a hash of the id, train
    and calibrate the classifiers, which also learn from all unlabelled ones. All
    documents are scored on their whole text and kept from a score of 0.5 on. Null
    columns count as empty; without any labels every document is kept.
    """
    return scored_documents(documents, labels, training_rows).select("doc_id", "score", "keep")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifiers keep, with all their columns; rows that share an id are judged apart."""
    rejected = scored_documents(documents, labels).filter("not keep")
    rejected = rejected.select(F.col("doc_id").alias("rejected_id"), F.col("text_key").alias("rejected_text")).distinct()
    same = documents["doc_id"].eqNullSafe(rejected["rejected_id"]) & (F.xxhash64(documents["text"]) == rejected["rejected_text"])
    return documents.join(rejected, same, "left_anti")
