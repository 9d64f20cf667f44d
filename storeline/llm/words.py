"""Vectorised words and word shingles of one text.

A text is cut into words at ASCII white space and every word gets a 64-bit
hash from prefix sums over the bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xBF58476D1CE4E5B9)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, grown by doubling and kept."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(1 << 17, 1 << int(n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a fixed one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(30))) * _STEP
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def lower(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[raw]


def word_spans(raw: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte offsets of the words in a byte array; ``space`` tells which bytes part words."""
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space[raw], [True])).view(np.int8)))
    return edge[0::2], edge[1::2]


def span_hashes(items: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each stretch ``start`` to ``end`` of the items; equal stretches have equal hashes."""
    if not len(start):
        return np.empty(0, np.uint64)
    up, down = _power_tables(len(items) + 1)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum((items.astype(np.uint64) + np.uint64(1)) * up[:len(items)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of the text, A-Z lower-cased, in order."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    return span_hashes(lower(raw), *word_spans(raw))


def stretches(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes from each ``start`` to its ``end``, one stretch after the other, and where each begins there."""
    sizes = end - start
    at = np.cumsum(sizes) - sizes
    return raw[np.repeat(start - at, sizes) + np.arange(sizes.sum())], at


def single_spaced(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with one space after each, and where each begins; a byte must follow every word."""
    joined, at = stretches(raw, start, end + 1)
    joined[at + end - start] = ord(" ")
    return joined, at


def text_groups(texts: list[bytes | None], up_to: int = 1 << 21) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``up_to`` bytes; a longer text has a list of its own, a null one is empty."""
    held, size = [], 0
    for text in texts:
        text = text or b""
        if held and size + len(text) > up_to:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words.

    A shorter text is one shingle of all its words; a text without words has
    none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * _STEP + words[i:len(words) - width + 1 + i]
    return np.unique(mix(total + np.uint64(width)))
