"""Collocations and source divergence on small invented rows, against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from eventyard.llm import collocations, divergence

DOCS = "doc_id long, text string, lang string, source string, extra string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def invented_rows(seed, count):
    """Rows made up for the test: few words, so that phrases repeat, with nulls, ties and odd characters."""
    draw = random.Random(seed)
    vocabulary = ["one", "Two", "three", "größe", "x", "longerthaneight", "longerthaneighteen", "a\x00b", "日本", "two,three"]
    rows = []
    for i in range(count):
        words = draw.choices(vocabulary, weights=range(10, 0, -1), k=draw.randint(0, 40))
        text = "".join(w + draw.choice([" ", " ", "  ", "\t", ". ", "\n"]) for w in words)
        rows.append((i, draw.choice([text, text, text, text, None]), draw.choice(["en", "en", "de", None]), draw.choice(["a", "b", None, "c"]), "x"))
    return rows + rows[:5] + [(None, "one two", "fr", "only", None), (7, "", "it", None, None)]


def expected_collocations(rows, best, min_count):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _, _ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = tuple(re.findall("[^\x20\x09]+", piece))
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(words[i : i + size] for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for phrase, a in chosen.items():
            if any(len(q) > len(phrase) and phrase in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in chosen.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def test_collocations_equal_brute_force(spark, monkeypatch):
    rows = invented_rows(3, 300)
    documents = spark.createDataFrame(rows, DOCS).repartition(3)
    for best, min_count in ((2000, 10), (7, 3)):
        found = collocations.collocations(documents, best=best, min_count=min_count).collect()
        assert sorted(map(tuple, found)) == expected_collocations(rows, best, min_count)


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_long_texts_are_parted_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 50)
    import pyarrow as pa

    text = "one two three. " * 20 + "x" * 200
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "en"]), pa.array([text, ""])], ["lang", "text"])
    parts = list(collocations.shards(iter([batch])))
    assert len(parts) > 5
    assert b"".join(t for part in parts for _, t in part).decode() == text
    assert all(t.endswith(b".") for part in parts[:-1] for _, t in part)


def expected_divergence(rows, top, min_documents):
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower(text))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        own = [s for l, s in groups if l == lang]

        def shares(names):
            total = sum(counts[lang, s][t] for s in names for t in kept)
            return {t: 1 + 10**9 * (sum(counts[lang, s][t] for s in names) + 2) // (total + 2 * len(kept)) for t in kept}

        p, usual = shares([source]), shares(own)
        pairs = []
        for other in own:
            q = shares([other])
            if other != source:
                pairs.append((-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode()))
        marks = [(-((p[t] - usual[t]) ** 2 // (p[t] + usual[t])), t.encode()) for t in kept if counts[lang, source][t] and p[t] > usual[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
            found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def test_source_divergence_equals_brute_force(spark):
    rows = invented_rows(5, 300)
    documents = spark.createDataFrame(rows, DOCS).repartition(3)
    for top, min_documents in ((10, 10), (2, 1)):
        found = divergence.source_divergence(documents, top, min_documents).collect()
        assert sorted(map(tuple, found)) == expected_divergence(rows, top, min_documents)


def test_source_divergence_of_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_pointers_sort_like_the_terms():
    draw = random.Random(1)
    terms = [bytes(draw.choices(b"ab", k=draw.randint(1, 30))) for _ in range(500)] + [b"a" * 16, b"a" * 8, b"a" * 16, b"a" * 17]
    data = np.frombuffer(b" ".join(terms) + b" " * 9, np.uint8)
    lengths = np.array([len(t) for t in terms])
    starts = np.cumsum(lengths + 1) - lengths - 1
    order, begins = divergence.sort_pointers(data, starts, lengths)
    assert list(order) == sorted(range(len(terms)), key=lambda i: (terms[i], i))
    assert begins.sum() == len(set(terms))
