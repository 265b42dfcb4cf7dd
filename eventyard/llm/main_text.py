"""The main text of web pages as the highest-scoring stretch of their tokens.

A page is a row of words and tags. Words score positive where their element
usually holds main text, tags score negative, and one scan finds the stretch with
the highest sum. How often an element holds main text is learned from pages that
mark it themselves with ``<article>`` or ``<main>``.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm.storage import limit_text_batches

TRAINING_PAGES = 5_000
MIN_SHARE = 0.5
TAG_COST = 4.0
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|textarea|select|title|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    # A value in quotes can hold >. A tag without an end takes the rest of the page, so no part is read twice.
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
MAIN = {"article", "main"}
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements and name parts that mark page furniture wherever nothing else is known of them.
FURNITURE_TAGS = set("nav footer aside form header menu button dialog head".split())
# Elements that can hold the main text of a page that does not mark it.
HOLDERS = {"div", "section", "td"}
FURNITURE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer form header menu nav "
    "navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe toolbar widget".split()
)

# Name parts that only say where something stands: "site-footer" is a footer, "footer-notes" need not be one.
PLACE_NAMES = set(
    "area bar block bottom box container global inner item left list main outer page primary right secondary section site "
    "top wrap wrapper".split()
)


class Element:
    """An element of a page: tag, key, whether its names mark furniture, and the element around it."""

    __slots__ = ("tag", "key", "furniture", "parent", "marked", "good", "content")

    def __init__(self, tag: str, key: str, furniture: bool, parent: Element | None):
        self.tag, self.key, self.furniture, self.parent = tag, key, furniture, parent
        self.marked, self.good, self.content = False, True, False


def _element(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's key (tag and names) and whether its names mark furniture."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
    parts = [set(re.split(r"[^a-z]+", name)) - {""} for name in names.split()]
    furniture = any(name & FURNITURE_NAMES and name <= FURNITURE_NAMES | PLACE_NAMES for name in parts)
    return (f"{tag}.{names}" if names else tag), furniture


def _scan(page: str) -> Iterator[tuple[str | None, list, str]]:
    """Tokens of a page: (tag or None, the open elements, text)."""
    stack: list[Element] = []
    at = 0
    for match in _TOKEN.finditer(page):
        if match.start() > at:
            yield None, stack, page[at : match.start()]
        at = match.end()
        if match[3] is None:
            continue
        tag = match[3].lower()
        if match[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag in BLOCKS and tag not in VOID:
            if tag in ("p", "li", "td", "tr", "dd", "dt") and stack and stack[-1].tag == tag:
                stack.pop()
            stack.append(Element(tag, *_element(tag, match[4]), stack[-1] if stack else None))
        yield tag, stack, ""
    if at < len(page):
        yield None, stack, page[at:]


def element_counts(pages: list[str | None]) -> Counter:
    """Words inside and outside marked main text by element key, of pages that mark it."""
    counts: Counter = Counter()
    for page in pages:
        if not page or not re.search(r"<(article|main)\b", page, re.I):
            continue
        for tag, stack, text in _scan(page):
            words = len(text.split()) if tag is None else 0
            if words:
                inside = any(e.tag in MAIN for e in stack)
                for element in stack:
                    if element.tag not in MAIN:
                        counts[element.key, inside] += words
    return counts


def _held(elements: list[Element], words: Counter) -> Counter:
    """Words inside each element, from the words directly in it; those of the page are under None."""
    held = Counter(words)
    for element in reversed(elements):
        held[element.parent] += held[element]
    return held


def _around_main(elements: list[Element], words: Counter) -> set[Element]:
    """The elements around the page's marked main text, which are never furniture themselves.

    Comments and teasers can be marked like the main text. The mark in the fewest
    elements that look like furniture counts, and of those the one with most words.
    """
    doubts: dict[Element | None, int] = {None: 0}
    for e in elements:
        named = e.furniture and e.tag not in ("html", "body")
        doubts[e] = doubts[e.parent] + (named or e.tag in FURNITURE_TAGS)
    marks = [e for e in elements if e.tag in MAIN]
    if not marks:
        return set()
    held = _held(elements, words)
    mark = min(marks, key=lambda e: (doubts[e], -held[e]))
    around = {mark} if mark.tag == "main" or 2 * held[mark] > held[None] else set()
    while mark.parent:
        mark = mark.parent
        around.add(mark)
    return around


def _judge(elements: list[Element], words: Counter, shares: dict[str, float]) -> None:
    """Tell the elements of main text from furniture, and find those inside the main text's element."""
    around = _around_main(elements, words)
    for e in elements:
        if e.parent:
            e.marked, e.good = e.parent.marked, e.parent.good
        if e.tag in MAIN and (e in around or not e.furniture):
            e.marked = True
        elif e in around or e.tag in ("html", "body"):
            continue
        elif e.furniture or e.tag in FURNITURE_TAGS and not (e.tag == "header" and e.marked):
            e.good = False
        elif not e.marked and shares.get(e.key, 1.0) < MIN_SHARE:
            e.good = False
    holder = None
    if not any(e.marked and e.good for e in elements):
        held = _held(elements, Counter({e: n for e, n in words.items() if e is None or e.good}))
        # Elements with more than half of the words lie in one another; the last is the innermost.
        holder = next((e for e in reversed(elements) if e.tag in HOLDERS and 2 * held[e] > held[None]), None)
    for e in elements:
        e.content = bool(e.parent and e.parent.content) or e.good and (e.tag in MAIN or e is holder)


def main_text(page: str | None, shares: dict[str, float]) -> str:
    """The main text; ``shares`` gives the learned share of main words by element key.

    Furniture inside the main text's element is left out but does not part the text.
    """
    scanned = [
        (tag, stack[-1] if stack else None, html.unescape(text))
        for tag, stack, text in _scan(page or "")
    ]
    words: Counter = Counter()
    for tag, element, text in scanned:
        if tag is None:
            words[element] += len(text.split())
    _judge(list(dict.fromkeys(e for _, e, _ in scanned if e)), words, shares)
    tokens: list[tuple[str | None, str, float]] = []
    for tag, element, text in scanned:
        good, content = (element.good, element.content) if element else (True, False)
        if tag is not None:
            free = content and (element.marked or not good) or tag not in BLOCKS
            tokens.append((tag, "", 0.0 if free else -TAG_COST * (1.01 - shares.get(tag, 0.5))))
        elif text.strip():
            weight = 1.0 if good else 0.0 if content else -1.0
            tokens.append((None, text if good else "", len(text.split()) * weight))
        else:
            tokens.append((None, " ", 0.0))
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, (_, _, score) in enumerate(tokens):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, best_range = total, (start, i + 1)
    blocks, current = [], []
    for tag, text, _ in tokens[slice(*best_range)]:
        if tag in BLOCKS:
            blocks.append(current)
            current = []
        else:
            current.append(" " if tag == "br" else text)
    lines = (" ".join("".join(parts).split()) for parts in [*blocks, current])
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """One row for each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Weights come from about ``training_pages`` pages drawn by a hash of the id;
    every page is extracted whole. A null or empty page has an empty text.
    """
    limit_text_batches(pages.sparkSession)
    share = int(min(1.0, training_pages / max(pages.count(), 1)) * 1_000_000)
    drawn = pages.filter(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            total.update(element_counts(batch.column(0).to_pylist()))
        rows = [(key, inside, n) for (key, inside), n in total.items()]
        key, inside, n = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(key, pa.string()), pa.array(inside, pa.bool_()), pa.array(n, pa.int64())], ["key", "inside", "n"])

    words = drawn.mapInArrow(count, "key string, inside boolean, n long").groupBy("key").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("main"), F.sum("n").alias("total")
    )
    # Keys seen on few words say little; the page's own names decide there. The rest are
    # bounded by the words of the drawn pages.
    shares = {r["key"]: r["main"] / r["total"] for r in words.filter("total >= 100").collect()}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, shares) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
