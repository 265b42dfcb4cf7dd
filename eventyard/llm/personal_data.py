"""Personal data in texts: e-mail and IP addresses, payment cards and telephone numbers.

Plain patterns find most of them. They miss data that stands side by side: a phone
number followed by a card number reads as one number that is too long. A semi-Markov
conditional random field finds those. It scores whole candidate spans, by their
form, digits, checksum and neighbours, and picks the boundaries and kinds that
are best together. It learns from the patterns' own finds in a sample of documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.llm.storage import limit_text_batches

KINDS = ("email", "ip", "card", "phone")
TRAINING_ZONES = 400
MAX_ZONE_CHARS = 120
MAX_TOKENS = 16
# A stretch of numbers without words in between is looked at in parts of so many characters.
LONG_STRETCH = 4_000
LABELS = len(KINDS) + 1
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")
# Neighbouring strings that hold a digit or an at sign, parted by single spaces.
_ZONE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")
SPANS = "array<struct<start:int,end:int,kind:string,base:boolean>>"


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _small_parts(address: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in address.split("."))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of what the plain patterns find, in order.

    Every pattern takes time in proportion to the text, whatever it holds.
    """
    found = []
    free, at = 0, text.find("@")
    last_at = -1
    while at >= 0:
        before = text[max(free, last_at + 1) : at]
        local = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            found.append((at - local, 0, domain.end()))
            free = domain.end()
        last_at, at = at, text.find("@", max(free, at + 1))
    for match in _IP.finditer(text):
        if _small_parts(match.group()):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match.group())
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", match.group())) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def _can_hold_data(part: str) -> bool:
    return "@" in part or len(_NOT_DIGIT.sub("", part)) >= 4


def span_features(text: str, start: int, end: int) -> tuple[float, ...]:
    """What is known of a whole candidate span."""
    span = text[start:end]
    digits = _NOT_DIGIT.sub("", span)
    count = len(digits)
    left, right = text[start - 1 : start], text[end : end + 1]
    after = text[end + 1 : end + 2]
    name, sign, domain = span.partition("@")
    return (
        1.0,
        float(bool(sign and name and not name.strip(_LOCAL) and _DOMAIN.fullmatch(domain))),
        float(bool(sign)),
        float(any(c.isalpha() for c in span)),
        float(bool(_IP.fullmatch(span)) and _small_parts(span)),
        float(span[0] == "+"),
        float(count < 10),
        float(10 <= count <= 15),
        float(14 <= count <= 19 and passes_luhn(digits)),
        float(count > 19),
        float(bool(_CARD.fullmatch(span))),
        float(bool(_PHONE.fullmatch(span)) and span.count("(") == span.count(")")),
        float(span.count(" ")),
        float(left.isalnum() or left in ("+", "@", "_") and left != ""),
        float(right.isalnum() or right in ("@", "_") and right != ""),
        float(right in (".", "-") and right != "" and after.isalnum()),
        float(left in (".", "-") and left != ""),
    )


FEATURES = len(span_features("x", 0, 1))


class Lattice:
    """Candidate spans of several pieces of text, padded to the longest.

    The arrays ``last``, ``size`` and ``piece`` give the candidates: spans of
    ``size + 1`` tokens that end with token ``last`` and can be personal data.
    """

    def __init__(self, pieces: list[tuple[str, int, int]]):
        """Each piece is a text with the start and end of the part to look at."""
        self.tokens = [[m.span() for m in _TOKEN.finditer(text, low, high)] for text, low, high in pieces]
        self.length = np.array([len(t) for t in self.tokens])
        self.shape = (int(self.length.max()), MAX_TOKENS, len(pieces), LABELS)
        places, features = [], []
        for z, ((text, _, _), tokens) in enumerate(zip(pieces, self.tokens)):
            for t, (_, end) in enumerate(tokens):
                if not text[end - 1].isalnum():
                    continue
                for d in range(min(MAX_TOKENS, t + 1)):
                    start = tokens[t - d][0]
                    if (text[start].isalnum() or text[start] in "+(") and _can_hold_data(text[start:end]):
                        places.append((t, d, z))
                        features.append(span_features(text, start, end))
        self.last, self.size, self.piece = np.array(places, np.int64).reshape(-1, 3).T
        self.features = np.array(features).reshape(-1, FEATURES)


class SpanModel:
    """Weights of span features for each kind, and of each kind after another. Label 0 is a token outside any span."""

    def __init__(self) -> None:
        self.spans = np.zeros((FEATURES, len(KINDS)))
        self.steps = np.zeros((LABELS, LABELS))

    def scores(self, lattice: Lattice) -> np.ndarray:
        found = np.full(lattice.shape, -np.inf)
        found[lattice.last, lattice.size, lattice.piece, 1:] = lattice.features @ self.spans
        found[:, 0, :, 0] = 0.0
        return found

    def best(self, pieces: list[tuple[str, int, int]]) -> list[list[tuple[int, int, int]]]:
        """The best spans of each piece: start, kind number and end."""
        lattice = Lattice(pieces)
        scores = self.scores(lattice)
        longest, _, count, _ = scores.shape
        reached = np.full((longest + 1, count, LABELS), -np.inf)
        reached[0, :, 0] = 0.0
        origin = np.zeros((longest + 1, count, LABELS, 2), np.int16)
        for t in range(longest):
            for d in range(min(MAX_TOKENS, t + 1)):
                ways = reached[t - d][:, :, None] + self.steps
                total = ways.max(axis=1) + scores[t, d]
                better = total > reached[t + 1]
                reached[t + 1][better] = total[better]
                origin[t + 1][better] = np.stack([np.full_like(total, d + 1), ways.argmax(axis=1)], axis=-1)[better]
        found = []
        for z, tokens in enumerate(lattice.tokens):
            spans, t = [], len(tokens)
            label = int(reached[t, z].argmax())
            while t:
                size, before = origin[t, z, label]
                if label:
                    spans.append((tokens[t - size][0], label - 1, tokens[t - 1][1]))
                t, label = t - int(size), int(before)
            found.append(spans[::-1])
        return found

    def fit(self, pieces: list[tuple[str, int, int]], known: list[list[tuple[int, int, int]]], steps: int = 80) -> SpanModel:
        """Raise the likelihood of the known spans, with a penalty on large weights."""
        if not pieces:
            self.spans[0] = -10.0
            return self
        lattice = Lattice(pieces)
        places = zip(lattice.last.tolist(), lattice.size.tolist(), lattice.piece.tolist())
        number = {place: i for i, place in enumerate(places)}
        observed, observed_steps = np.zeros((len(number), len(KINDS))), np.zeros((LABELS, LABELS))
        for z, (tokens, spans) in enumerate(zip(lattice.tokens, known)):
            starts = {start: t for t, (start, _) in enumerate(tokens)}
            ends = {end: t for t, (_, end) in enumerate(tokens)}
            t = before = 0
            for start, kind, end in spans:
                first, last = starts.get(start, -1), ends.get(end, -1)
                candidate = number.get((last, last - first, z))
                if first < t or candidate is None:
                    continue
                for label in [0] * (first - t) + [kind + 1]:
                    observed_steps[before, label] += 1
                    before = label
                observed[candidate, kind] += 1
                t = last + 1
            for _ in range(t, len(tokens)):
                observed_steps[before, 0] += 1
                before = 0
        moments = [np.zeros_like(w) for w in (self.spans, self.steps, self.spans, self.steps)]
        for turn in range(1, steps + 1):
            expected, expected_steps = self._expected(lattice)
            slopes = (
                lattice.features.T @ (observed - expected) / len(pieces) - 0.001 * self.spans,
                (observed_steps - expected_steps) / len(pieces) - 0.001 * self.steps,
            )
            for i, (weights, slope) in enumerate(zip((self.spans, self.steps), slopes)):
                moments[i] = 0.9 * moments[i] + 0.1 * slope
                moments[i + 2] = 0.99 * moments[i + 2] + 0.01 * slope**2
                weights += 0.3 * (moments[i] / (1 - 0.9**turn)) / (np.sqrt(moments[i + 2] / (1 - 0.99**turn)) + 1e-6)
        return self

    def _expected(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """How often each candidate, and each label after another, occurs over all ways to part the pieces.

        Pieces are short enough here for sums of plain exponentials.
        """
        longest, _, count, _ = lattice.shape
        by_end, step = np.exp(self.scores(lattice)), np.exp(self.steps)
        by_start = np.zeros_like(by_end)
        for d in range(min(MAX_TOKENS, longest)):
            by_start[: longest - d, d] = by_end[d:, d]
        forward, joined = np.zeros((longest + 1, count, LABELS)), np.zeros((longest + 1, count, LABELS))
        forward[0, :, 0] = 1.0
        joined[0] = forward[0] @ step
        for t in range(1, longest + 1):
            reach = min(MAX_TOKENS, t)
            forward[t] = np.einsum("dzl,dzl->zl", joined[t - reach : t][::-1], by_end[t - 1, :reach])
            joined[t] = forward[t] @ step
        pieces = np.arange(count)
        total = forward[lattice.length, pieces].sum(axis=1)
        backward, onward = np.zeros((longest + 1, count, LABELS)), np.zeros((longest, count, LABELS))
        backward[lattice.length, pieces] = 1.0
        for t in range(longest - 1, -1, -1):
            reach = min(MAX_TOKENS, longest - t)
            onward[t] = np.einsum("dzl,dzl->zl", by_start[t, :reach], backward[t + 1 : t + 1 + reach])
            inside = t < lattice.length
            backward[t, inside] = onward[t, inside] @ step.T
        end, size, piece = lattice.last, lattice.size, lattice.piece
        expected = joined[end - size, piece] * by_end[end, size, piece] * backward[end + 1, piece] / total[piece, None]
        steps = np.einsum("tza,tzb,z->ab", forward[:-1], onward, 1 / total) * step
        return expected[:, 1:], steps


def open_parts(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Parts between the known spans that can hold further personal data."""
    parts, i = [], 0
    spans = sorted(spans, key=lambda span: span[2])
    for zone in _ZONE.finditer(text):
        low = zone.start()
        while i < len(spans) and spans[i][2] <= low:
            i += 1
        inside = i
        while inside < len(spans) and spans[inside][0] < zone.end():
            if spans[inside][0] > low:
                parts.append((low, spans[inside][0]))
            low = max(low, spans[inside][2])
            inside += 1
        while (cut := text.find(" ", low + LONG_STRETCH, zone.end())) > 0:
            parts.append((low, cut))
            low = cut + 1
        if low < zone.end():
            parts.append((low, zone.end()))
    return [(low, high) for low, high in parts if _can_hold_data(text[low:high])]


def learn_spans(documents: DataFrame, zones: int = TRAINING_ZONES) -> SpanModel:
    """A model of the patterns' finds, learned from ``zones`` short stretches with digits or at signs, drawn by hash."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {
                text[max(zone.start() - 1, 0) : zone.end() + 2]
                for text in batch.column(0).to_pylist()
                for zone in _ZONE.finditer(text)
                if zone.end() - zone.start() <= MAX_ZONE_CHARS and _can_hold_data(zone.group())
            }
            order = [int.from_bytes(hashlib.blake2b(z.encode("utf-8", "replace"), digest_size=7).digest(), "big") for z in found]
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(order, pa.int64())], ["zone", "draw"])

    rows = documents.select("text").mapInArrow(draw, "zone string, draw long").distinct().orderBy("draw", "zone").limit(zones).collect()
    texts = [r["zone"] for r in rows]
    pieces = [(text, len(text) - len(text.lstrip()), len(text.rstrip())) for text in texts]
    return SpanModel().fit(pieces, [pattern_spans(text) for text in texts])


def personal_data(documents: DataFrame, training_zones: int = TRAINING_ZONES) -> DataFrame:
    """One row for each document: ``doc_id`` and ``spans``.

    A span has ``start`` and ``end`` in characters (end exclusive), ``kind`` and ``base``,
    which is true for what the plain patterns find. The others come from the learned model and
    never overlap those. Spans are in order of their start, then their kind. Null and empty texts
    have none; repeated rows are looked at each. An empty table gives no rows.
    """
    limit_text_batches(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = learn_spans(texts.filter("text rlike '[0-9@]'"), training_zones)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [[(*span, True) for span in pattern_spans(text)] for text in texts]
            pieces = [(row, *part) for row, text in enumerate(texts) for part in open_parts(text, [s[:3] for s in found[row]])]
            # Pieces of about the same length are looked at together.
            pieces.sort(key=lambda piece: piece[2] - piece[1])
            for low in range(0, len(pieces), 64):
                block = pieces[low : low + 64]
                for (row, _, _), spans in zip(block, model.best([(texts[row], *part) for row, *part in block])):
                    found[row] += [(*span, False) for span in spans]
            lists = [[{"start": s, "end": e, "kind": KINDS[k], "base": b} for s, k, e, b in sorted(row)] for row in found]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("base", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, kind)], ["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(find, f"doc_id {kind}, spans {SPANS}")


def span_report(found: DataFrame) -> DataFrame:
    """Counts and a digest of the patterns' spans of each document, and all its spans as text.

    Spans are written ``kind:start:end`` and joined by commas.
    """
    base = F.filter("spans", lambda span: span["base"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda found: found == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
