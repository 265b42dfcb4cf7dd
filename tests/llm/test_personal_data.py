"""Personal data in invented texts. All names, addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

from eventyard.llm import personal_data
from eventyard.llm.personal_data import KINDS, MAX_TOKENS, SpanModel, pattern_spans

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            good = (
                True,
                kind != 1 or all(int(part) <= 255 for part in match.group().split(".")),
                14 <= len(digits) <= 19 and luhn(digits),
                10 <= len(digits) <= 15,
            )[kind]
            if good:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def card(draw):
    body = "4" + "".join(draw.choices("0123456789", k=14))
    return next(body + d for d in "0123456789" if luhn(body + d))


def item(draw, kind):
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    return (
        f"mail.{digits(2)}@host{digits(1)}.example.com",
        ".".join(str(draw.randint(0, 255)) for _ in range(4)),
        card(draw),
        f"+1 ({digits(3)}) 555-{digits(4)}",
    )[kind]


def test_pattern_spans_equal_the_plain_patterns():
    draw = random.Random(2)
    for _ in range(4000):
        pieces = draw.choices(["a", "b.", "@", "@x.y", "1", "25", "999.", ".", " ", "-", "+1", "+", "(", ")", "é", "\n", "4111111111111111"], k=draw.randint(0, 25))
        text = "".join(pieces)
        assert pattern_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("part", ["a", "1", "@", "a@", "1.", "+1", "1 ", "+1(", "é@1"])
def test_long_odd_texts_take_little_time(part):
    began = time.perf_counter()
    pattern_spans(part * 300_000)
    assert time.perf_counter() - began < 20


def test_best_spans_equal_all_ways_to_part_a_piece():
    draw = np.random.default_rng(3)
    text = "x 1234-56 a@b.c 789012"
    for _ in range(5):
        model = SpanModel()
        model.spans, model.steps = draw.normal(size=model.spans.shape), draw.normal(size=model.steps.shape)
        lattice = personal_data.Lattice([(text, 0, len(text))])
        scores, tokens = model.scores(lattice), lattice.tokens[0]
        best = {}

        def walk(t, label, score, spans):
            if t == len(tokens):
                best[score] = spans
                return
            for d, after in itertools.product(range(min(MAX_TOKENS, len(tokens) - t)), range(len(KINDS) + 1)):
                if np.isfinite(scores[t + d, d, 0, after]):
                    span = [(tokens[t][0], after - 1, tokens[t + d][1])] if after else []
                    walk(t + d + 1, after, score + model.steps[label, after] + scores[t + d, d, 0, after], spans + span)

        walk(0, 0, 0.0, [])
        assert model.best([(text, 0, len(text))]) == [best[max(best)]]


def test_model_finds_data_side_by_side(spark):
    draw = random.Random(4)
    rows = [(i, f"some words {item(draw, i % 4)} and more", "x") for i in range(400)]
    rows += [(400 + i, f"version {i}.0. and {10**15 + i * 7} or 12 of {i}", "x") for i in range(100)]
    hard = []
    for i in range(40):
        phone, number = item(draw, 3), card(draw)
        hard.append((1000 + i, f"both {phone} {number} here", "x"))
    hard_spans = {i: {text.index("+"), text.index(" 4") + 1} for i, text, _ in hard}
    found = personal_data.personal_data(spark.createDataFrame(rows + hard, "doc_id long, text string, spans string")).collect()
    texts = {i: text for i, text, _ in rows + hard}
    missed = wrong = 0
    for doc_id, spans in found:
        base = [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in spans if s["base"]]
        added = [s["start"] for s in spans if not s["base"]]
        assert base == plain_spans(texts[doc_id])
        if doc_id < 1000:
            wrong += len(added)
        else:
            missed += len(hard_spans[doc_id] - {s["start"] for s in spans})
    assert wrong == 0
    assert missed <= 4


def test_report_of_odd_rows(spark):
    text = "é a@b.cd 1.2.3.4 a@b.cd"
    rows = [(1, text), (1, text), (2, None), (None, ""), (3, "none")]
    report = personal_data.span_report(personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    found = sorted(map(tuple, report.collect()), key=repr)
    spans = "email:2:8,ip:9:16,email:17:23"
    nothing = (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    full = (1, 2, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert found == sorted([full, full, (2, *nothing), (None, *nothing), (3, *nothing)], key=repr)
    assert report.filter("false").count() == 0
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.personal_data(empty).count() == 0
