"""Word and n-gram hashes of whole batches of texts, computed with numpy.

A word is a maximal run of ASCII letters, digits and non-ASCII characters; ASCII
letters compare without case. Hashes are 64-bit polynomial hashes taken from
running sums, so every word and every n-gram costs constant time whatever its
length. The same text gives the same hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BLOCK = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(_BLOCK, np.uint64)
_POWERS[1:] = np.cumprod(np.full(_BLOCK - 1, _BASE, np.uint64))
_INVERSES = np.ones(_BLOCK, np.uint64)
_INVERSES[1:] = np.cumprod(np.full(_BLOCK - 1, pow(_BASE, -1, 1 << 64), np.uint64))

_CODES = np.zeros(256, np.uint8)
for _byte in range(256):
    _char = chr(_byte)
    if _byte >= 128 or _char.isalnum():
        _CODES[_byte] = ord(_char.lower()) if _byte < 128 else _byte


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of a batch of texts.

    ``hashes`` holds all words in order, ``bounds[i]:bounds[i + 1]`` are those of
    text ``i``. ``starts`` gives each word's first byte in its UTF-8 text.
    """

    def __init__(self, texts: list[str | None]):
        encoded = [(text or "").encode("utf-8", "replace") for text in texts]
        lengths = np.array([len(part) + 1 for part in encoded], np.int64)
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"\0".join(encoded) + b"\0", np.uint8) if encoded else np.zeros(0, np.uint8)
        hashes, starts = [], []
        low = 0
        while low < len(data):
            high = min(low + _BLOCK, len(data))
            codes = _CODES[data[low:high]]
            if high < len(data):
                gaps = np.flatnonzero(codes == 0)
                # A run without any gap is cut at the block's end.
                codes = codes[: gaps[-1] + 1] if len(gaps) else codes
            inside = np.zeros(len(codes) + 2, np.int8)
            inside[1:-1] = codes != 0
            edges = np.flatnonzero(np.diff(inside))
            first, last = edges[0::2], edges[1::2]
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes * _POWERS[: len(codes)], out=sums[1:])
            hashes.append(mix((sums[last] - sums[first]) * _INVERSES[first]))
            starts.append(first + low)
            low += len(codes)
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        begin = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        self.bounds = np.concatenate([[0], np.searchsorted(begin, ends)]).astype(np.int64)
        self.starts = begin - np.repeat(ends - lengths, np.diff(self.bounds))

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, also of runs that cross texts."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(count, np.uint64)
    step = _BLOCK - size
    for low in range(0, count, step):
        part = hashes[low : min(low + step, count) + size - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[: len(part)], out=sums[1:])
        runs = len(part) - size + 1
        out[low : low + runs] = mix((sums[size:] - sums[:-size]) * _INVERSES[:runs])
    return out


def text_blocks(texts: list[str | None], max_chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of a batch holding about ``max_chars`` characters, one text at least."""
    low, size = 0, 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if i > low and size + length > max_chars:
            yield low, i
            low, size = i, 0
        size += length
    if low < len(texts):
        yield low, len(texts)
