"""The corpus operators on small invented rows, against brute-force versions."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from eventyard.llm import contamination, licenses, main_text, mixing, near_duplicates, quality, repeats, search, toxicity, warc
from eventyard.llm.components import components
from eventyard.llm.words import Words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def prose(seed, count):
    """Invented words, different for every seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeikmnorstuz", k=draw.randint(3, 8))) for _ in range(count))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Nulls in every column, empty and one-word texts, and a repeated row."""
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "One", None, "b", 3), (3, "One", None, "b", 3), (None, "x y", "en", None, 3)]
    return spark.createDataFrame(rows, DOCS)


def test_word_hashes_ignore_case_and_punctuation():
    found = Words(["One, two", "ONE-TWO!", None, "é"])
    assert list(found.bounds) == [0, 2, 4, 4, 5]
    assert list(found.hashes[:2]) == list(found.hashes[2:4])
    assert list(found.starts) == [0, 5, 0, 4, 0]


def test_components_join_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 30)] + [(1, 2)], "a long, b long")
    labels = {r["node"]: r["label"] for r in components(links).collect()}
    assert labels == {i: 10 for i in range(10, 31)} | {1: 1, 2: 1}


def test_contamination_equals_brute_force(spark):
    items = [prose(1, 30), prose(2, 10), "Short item", "  ", None, prose(1, 30)]
    texts = [
        f"Intro. {items[0].upper()} end", prose(3, 50), " ".join(items[0].split()[5:15]), " ".join(items[0].split()[5:14]),
        f"a short, item b {items[1]}", None, "", items[1] + " " + items[1],
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination.contamination(documents(spark, texts), benchmark).collect()}
    windows = []
    for item, text in enumerate(items):
        words = words_of(text)
        windows += [(item, words[i : i + 10]) for i in range(max(len(words) - 9, 1)) if words]
    for doc, text in enumerate(texts):
        words, hit, hit_items = words_of(text), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    hit_items.add(str(item))
        digest = hashlib.sha256(",".join(sorted(hit_items)).encode()).hexdigest()
        row = found[doc]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == (
            len(words), len(hit), len(hit_items), digest, bool(hit)
        )


def test_contamination_without_broadcast_is_the_same(spark, monkeypatch):
    texts, items = [prose(1, 40), prose(2, 40)], spark.createDataFrame([(1, prose(1, 12))], "item_id long, text string")
    first = contamination.contamination(documents(spark, texts), items).orderBy("doc_id").collect()
    monkeypatch.setattr(contamination, "MAX_BROADCAST_WINDOWS", 0)
    assert contamination.contamination(documents(spark, texts), items).orderBy("doc_id").collect() == first


def test_licenses_in_any_spelling(spark):
    texts = ["Released under the MIT Licence!", "Text.\n(c) 2020 Someone\nLicensed under CC-BY-NC 4.0", "No license here", None]
    found = licenses.document_licenses(documents(spark, texts), licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [r["licenses"] for r in found] == [["MIT"], ["CC-BY-NC-4.0"], [], []]


def test_licenses_of_several_paragraphs(spark):
    known = licenses.known_licenses(spark)
    mit, isc = (next(t for n, t in licenses.KNOWN_LICENSES if n == name and len(t) > 300) for name in ("MIT", "ISC"))
    bsd = (licenses.TEXTS / "BSD-3-Clause.txt").read_text()
    gpl = (licenses.TEXTS / "GPL-3.0.txt").read_text()
    texts = [
        f"MIT License\n\nCopyright (c) 2020 Someone\n\n{mit}", f"A page.\n\n{mit}\n\nMore.", mit.replace("\n\n", "\n\nBetween.\n\n"),
        "Copyright Jane Doe\n\n" + isc.replace("above copyright", "above\ncopyright"), f"Copyright 2020 X\n{bsd}", gpl + "\nEnd.",
    ]
    found = licenses.document_licenses(documents(spark, texts), known).orderBy("doc_id").collect()
    assert [r["licenses"] for r in found] == [["MIT"], ["MIT"], [], ["ISC"], ["BSD-3-Clause"], ["GPL-3.0"]]


def test_licences_in_other_wordings(spark):
    known = licenses.known_licenses(spark)
    bsd, cc0 = ((licenses.TEXTS / f"{name}.txt").read_text() for name in ("BSD-3-Clause", "CC0-1.0"))
    # The project and its holders are made up.
    named = bsd.replace("the copyright holder nor", "Example Labs, Inc. nor").replace("THE COPYRIGHT HOLDERS AND", "EXAMPLE LABS AND")
    cases = [
        (named, ["BSD-3-Clause"]), ("This project is released under the MIT license.", ["MIT"]), ("# SPDX-License-Identifier: MIT", ["MIT"]),
        ("To the extent possible under law, Jane Doe has waived all copyright and related or neighboring rights to this work.", ["CC0-1.0"]),
        ("// SPDX-License-Identifier: AGPL-3.0-or-later\nint x;", ["AGPL-3.0"]), (cc0, ["CC0-1.0"]), ("The MIT license is short.", []),
    ]
    assert named != bsd
    found = licenses.document_licenses(documents(spark, [text for text, _ in cases]), known).orderBy("doc_id").collect()
    assert [r["licenses"] for r in found] == [names for _, names in cases]


def test_lexicon_matches_within_one_edit():
    lexicon = toxicity.Lexicon({"blockhead": 3.0, "oaf": 2.0}, {"blockhead"})
    for word in ("blckhead", "bl0ckhead", "bblockhead", "blockheads", "lockhead"):
        assert lexicon.match(word) == (3.0, False)
    assert lexicon.match("blockhead") == (3.0, True)
    assert lexicon.match("blackheads") is None and lexicon.match("oa") is None


def test_usual_words_do_not_turn_off_misspellings(spark):
    # Made-up rows: mild insults stand for a toxic vocabulary.
    rows = [(f"{prose(i, 20)} moron idiot scum", 1) for i in range(30)] + [(prose(i, 20), 0) for i in range(100, 160)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame([*rows, ("boron and oron", 0)], "text string, toxic int"))
    assert all(lexicon.match(w) is None for w in ("boron", "oron"))
    found = {w: lexicon.near_term(w) for w in ("morron", "moronn", "idoit", "scumm", "scm", "sucm")}
    assert list(found.values()) == ["moron", "moron", "idiot", "scum", "scum", "scum"]
    assert all(lexicon.match(w) == (lexicon.weights[t], False) for w, t in found.items())


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults stand for a toxic vocabulary.
    texts = [prose(i, 40) + (" you blockhead and dimwit" if i % 3 == 0 else "") for i in range(240)] + [None, "", "such a bl0ckhead"]
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(240)], "doc_id long, quality int, toxic int")
    rows = {r["doc_id"]: r for r in toxicity.toxicity(documents(spark, texts), labels).collect()}
    held_out = {i for i in range(243) if zlib.crc32(str(i).encode()) % 3 == 1}
    assert {i for i, r in rows.items() if r["held_out"]} == held_out
    assert all(rows[i]["predicted"] == int(i % 3 == 0) for i in range(240))
    assert [rows[i]["predicted"] for i in (240, 241, 242)] == [0, 0, 1]


def test_quality_tells_shouting_from_prose(spark):
    texts = [prose(i, 60) if i % 4 else prose(i, 60).upper().replace(" ", "!! ") for i in range(200)] + [None]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(100)], "doc_id long, quality int, toxic int")
    rows = quality.quality(documents(spark, texts), labels).collect()
    assert all(r["keep"] == (r["doc_id"] % 4 > 0) for r in rows if r["doc_id"] < 200) and len(rows) == 201


def test_quality_learns_from_unlabelled_documents(spark):
    texts = [prose(i, 60) if i % 4 else prose(i, 60).upper().replace(" ", "!! ") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(40)], "doc_id long, quality int, toxic int")
    rows = quality.quality(documents(spark, texts), labels).filter("doc_id >= 40").collect()
    assert len(rows) == 360 and all(r["keep"] == (r["doc_id"] % 4 > 0) for r in rows)


def test_poor_rows_do_not_remove_good_ones_that_share_their_id(spark):
    texts = [prose(i, 60) if i % 4 else prose(i, 60).upper().replace(" ", "!! ") for i in range(100)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(100)], "doc_id long, quality int, toxic int")
    extra = [(None, prose(500, 60)), (None, prose(501, 60).upper().replace(" ", "!! ")), (None, None)]
    docs = documents(spark, texts).unionByName(spark.createDataFrame(extra, "doc_id long, text string"), allowMissingColumns=True)
    kept = {r["text"] for r in quality.good_documents(docs, labels).filter("doc_id is null").collect()}
    assert extra[0][1] in kept and extra[1][1] not in kept


def test_repeated_passages_keep_the_first_copy(spark):
    shared = prose(7, 60)
    short = prose(8, 49)
    texts = [f"{prose(1, 30)} {shared} {prose(2, 30)}", f"{prose(3, 5)} {shared}", short, short + " end", None, ""]
    docs = documents(spark, texts)
    found = [tuple(r) for r in repeats.repeated_passages(docs).collect()]
    assert found == [(1, 5, 65, 0, 30)]
    cut = {r["doc_id"]: r["text"] for r in repeats.without_repeats(docs).collect()}
    assert cut == {0: texts[0], 1: prose(3, 5) + " ", 2: short, 3: short + " end", 4: None, 5: ""}


def test_loops_of_any_length_are_repeats(spark):
    loop, chorus = "la " * 120, "do re mi " * 40
    texts = [
        f"{prose(1, 30)} {loop}{prose(2, 30)}", f"{prose(3, 7)} {'la ' * 300}{prose(4, 9)}", f"{'la ' * 60}{prose(5, 20)}",
        f"{prose(6, 20)} {chorus}{prose(7, 20)}", f"{prose(8, 3)} {'do re mi ' * 90}end", prose(9, 80) + " la" * 40,
    ]
    words = [words_of(t) for t in texts]
    rows = repeats.repeated_passages(documents(spark, texts)).collect()
    found = {i: set() for i in range(len(texts))}
    for r in rows:
        source = {tuple(words[r["source_id"]][k : k + 50]) for k in range(len(words[r["source_id"]]) - 49)}
        assert r["source_id"] < r["doc_id"]
        assert all(tuple(words[r["doc_id"]][k : k + 50]) in source for k in range(r["first"], r["last"] - 49))
        found[r["doc_id"]] |= set(range(r["first"], r["last"]))
    assert found == {0: set(), 1: set(range(7, 307)), 2: set(range(60)), 3: set(), 4: set(range(3, 273)), 5: set()}
    assert len(rows) <= 6


def shingles(text):
    words = words_of(text)
    grams = [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))] if words else []
    return {g: grams.count(g) for g in grams}


def test_near_duplicates_follow_weighted_similarity(spark):
    base = prose(5, 200).split()
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:195] + ["new"] * 5), " ".join(base[:120]), prose(6, 200), "two words", "Two, words", None, ""]
    rows = {r["doc_id"]: (r["class_id"], r["class_size"]) for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    bags = [shingles(t) for t in texts]

    def alike(a, b):
        common = sum(min(n, b.get(g, 0)) for g, n in a.items())
        return common / (sum(a.values()) + sum(b.values()) - common) if a and b else 0

    for i in range(len(texts)):
        partners = [j for j in range(len(texts)) if j != i and alike(bags[i], bags[j]) >= 0.8]
        assert rows[i] == (min([i, *partners]), len(partners) + 1)


def test_bag_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(1)
    elements = draw.integers(0, 2**63, 400).astype(np.uint64)
    left, right = draw.integers(1, 9, 400), draw.integers(1, 9, 400)
    truth = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    owners, both = np.repeat([0, 1], 400), np.concatenate([elements, elements])
    rounds = [
        near_duplicates.bag_signatures(owners, both + np.uint64(salt), np.concatenate([left, right]), 2) for salt in range(20)
    ]
    assert abs(np.mean([(s[0] == s[1]).mean() for s in rounds]) - truth) < 0.04


def test_archive_round_trip(spark):
    pages = [(3, "http://a/\nb", "same"), (1, None, "same"), (2, "http://c", None), (4, "http://d", "é" * 50_000), (5, "x", "")]
    rows = warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = {r["page_id"]: r for r in rows}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert found[page_id]["payload_bytes"] == len(data) and found[page_id]["intact"]
        assert found[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 2)
    }


def test_cut_off_archive_is_an_error():
    record = warc.encode_record(1, "u", b"payload", "D", None)
    assert [p for _, _, p in warc.read_records(io.BytesIO(record + record))] == [b"payload"] * 2
    with pytest.raises((ValueError, RuntimeError)):
        list(warc.read_records(io.BytesIO(record[:-20])))


def test_top_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 60)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 12)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (350, [float("nan")] * 12), (400, [None] * 12)]
    found = search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    impacts = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(np.int64)
    expected = []
    for query in range(0, 300, 50):
        scores = impacts @ impacts[query]
        order = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:5]
        expected += [(query, rank + 1, i, int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(tuple(r) for r in found) == expected


def test_mix_meets_the_targets(spark):
    draw = random.Random(4)
    sources = ["a"] * 1500 + ["b"] * 900 + ["c"] * 100 + [None] * 500
    rows = [(i, " ".join(["w"] * draw.randint(0, 30)), "en", s, 0) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix(docs).collect()
    sizes = {s: sum(len(r[1].split()) for r in rows if r[3] == s) for s in set(sources)}
    total, weights = sum(sizes.values()), {"a": 1, "b": 2, "c": 3, None: 1}
    rest = total - 3 * sizes["c"]
    targets = {s: 3 * sizes[s] if s == "c" else rest * weights[s] / 4 for s in weights}
    taken = dict.fromkeys(weights, 0)
    for row in mixed:
        source = sources[row["doc_id"]]
        assert row["target"] == pytest.approx(targets[source]) and row["source_size"] == sizes[source]
        assert row["taken"] <= 3 * row["size"]
        taken[source] += row["taken"]
    assert all(abs(taken[s] - targets[s]) <= 30 for s in weights)
    assert sorted(mixing.mix(docs).collect()) == sorted(mixed)


def test_main_text_leaves_out_furniture(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<div class='ad'>Buy now</div><article><h1>Head  line</h1><p>One &amp; two\n three<p>Four<div class=comments>Nice one</div>"
        "</article><aside>More</aside><footer>&copy; us</footer></body></html>"
    )
    bare = "<body><div class=menu>a b</div><div><p>Plain text of a page.</p></div><div id=footer>legal words</div>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", bare), (4, "w", "")], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert texts == {1: "Head line\nOne & two three\nFour", 2: "", 3: "Plain text of a page.", 4: ""}


@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_furniture_inside_the_main_text_does_not_part_it(holder):
    advert, aside = f"<div class='ad'>{prose(1, 20)}</div>", f"<aside><ul><li>{prose(2, 90)}</li></ul></aside>"
    first, second = prose(3, 30), prose(4, 40)
    page = f"<body><nav>a b</nav><{holder}><h1>{prose(5, 8)}</h1>{advert}<p>{first}</p>{aside}<p>{second}</p></{holder}><footer>c</footer>"
    assert main_text.main_text(page, {}) == "\n".join([prose(5, 8), first, second])


def test_names_around_the_main_text_do_not_hide_it():
    text, remark = prose(1, 30), prose(2, 50)
    inner = f"<article><p>{text}</p></article><div class='comments'><article>{remark}</article></div>"
    for page in (
        f"<body class='has-sidebar'>{inner}</body>", f"<body><div id='wrapper' class='no-ads'>{inner}</div></body>",
        f"<html class='no-popup'><body><form id='page'>{inner}</form></body></html>", f"<body class='has-sidebar'><div>{text}</div></body>",
        f"<main class='with-sidebar'><p>{text}</p><div class='sidebar'>{remark}</div></main>",
    ):
        assert main_text.main_text(page, {}) == text


def test_names_of_the_article_and_its_parts_do_not_drop_them():
    head, text, more = prose(1, 6), prose(2, 40), prose(3, 20)
    for page in (
        f"<body><nav>a b</nav><article class='post has-comments'><h1>{head}</h1><p>{text}</p><p>{more}</p></article></body>",
        f"<body><div class='no-ads'><h1>{head}</h1><p>{text}</p><p>{more}</p></div></body>",
        f"<article><header><h1>{head}</h1></header><p>{text}</p><div class='related-work'>{more}</div></article>",
        f"<article><div class='article-header'>{head}</div><p>{text}</p><section id='notice-board'>{more}</section></article>",
        f"<article><a title='x > y' href='#'>{head}</a><p>{text}<p don't>{more}</p><div class='site-footer'>it's</div></article>",
    ):
        assert main_text.main_text(page, {}) == "\n".join([head, text, more])


@pytest.mark.parametrize("part", ["<a ", "<a href='", '<p title="', "<!", "</", "<script>", "<!--", "<p><b>", "<a =", "< "])
def test_long_broken_pages_take_little_time(part):
    began = time.perf_counter()
    main_text.main_text("<p>one</p>" + part * (1_000_000 // len(part)), {})
    assert time.perf_counter() - began < 60


def test_odd_and_empty_tables(spark, odd_rows):
    labels = spark.createDataFrame([(1, None, None), (2, 1, 0)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(None, "x"), (1, None)], "item_id long, text string")
    for docs in (odd_rows.withColumn("label", odd_rows["doc_id"]), odd_rows.limit(0)):
        count = docs.count()
        each = [
            contamination.contamination(docs, items), licenses.document_licenses(docs, licenses.known_licenses(spark)),
            toxicity.toxicity(docs, labels), quality.quality(docs, labels), mixing.mix(docs), near_duplicates.near_duplicates(docs),
        ]
        assert [df.count() for df in each] == [count] * len(each)
        kept = [
            contamination.without_contaminated(docs, items), quality.good_documents(docs, labels),
            near_duplicates.without_near_duplicates(docs), repeats.without_repeats(docs),
        ]
        assert [(df.count(), df.columns) for df in kept] == [(count, docs.columns)] * len(kept)
        assert mixing.mixed_documents(docs).columns == docs.columns and repeats.repeated_passages(docs).count() == 0
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert search.top_matches(nothing).count() == 0
    no_pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(no_pages).count() == 0 and warc.archive_round_trip(no_pages).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    # Pieces of a few passages in changing company, so that documents agree in shifting parts.
    draw = random.Random(11)
    parts = [prose(100 + i, draw.randint(12, 45)) for i in range(9)] + ["la " * 38, "la " * 90, "do re mi " * 14]
    texts = [" ".join(draw.choices(parts, k=draw.randint(1, 7))) for _ in range(60)]
    texts += [f"{prose(i, 9)} {parts[0]} {parts[1]} {prose(i + 50, 9)}" for i in range(20)]
    words = [words_of(t) for t in texts]
    seen, expected = {}, []
    for i, own in enumerate(words):
        windows = [tuple(own[k : k + 50]) for k in range(len(own) - 49)]
        expected.append({k + j for k, w in enumerate(windows) if seen.get(w, i) < i for j in range(50)})
        for w in windows:
            seen.setdefault(w, i)
    found = [set() for _ in texts]
    for r in repeats.repeated_passages(documents(spark, texts)).collect():
        assert r["source_id"] < r["doc_id"] and r["last"] - r["first"] >= 50
        found[r["doc_id"]] |= set(range(r["first"], r["last"]))
    assert found == expected


def _sign_alike(sign):
    def alike(batches):
        for batch in sign(batches):
            bands = pa.array([[1]] * batch.num_rows, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], bands], batch.schema.names)

    return alike


def test_only_bands_of_several_texts_are_kept(spark):
    nodes = spark.createDataFrame([(1, 9, [10, 11]), (2, 8, [12, 11]), (3, 7, [13, 14])], "node long, n_words long, bands array<long>")
    shared = near_duplicates._shared_bands(nodes).select("node", "n_words", "band")
    assert sorted(map(tuple, shared.collect())) == [(1, 9, 11), (2, 8, 11)]


def test_near_duplicates_link_all_texts_of_a_shared_band(spark, monkeypatch):
    # Every text is in one common band, so only comparing all classes of the band finds the twins.
    monkeypatch.setattr(near_duplicates, "_sign", _sign_alike(near_duplicates._sign))
    texts = []
    for i in range(7):
        base = prose(40 + i, 100).split()
        texts += [" ".join(base), " ".join(base[:98] + ["new", "end"])]
    draw = random.Random(2)
    order = draw.sample(range(len(texts)), len(texts))
    rows = near_duplicates.near_duplicates(documents(spark, [texts[i] for i in order])).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {
        at: min(order.index(i - i % 2), order.index(i - i % 2 + 1)) for at, i in enumerate(order)
    }
