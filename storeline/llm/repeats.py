"""Periodic runs: stretches of a text that say the same few words over and over.

Words are read in order, and a word that occurred before continues a match on
the diagonal of that distance. A diagonal that ends after enough matches is a
run. To follow few diagonals, an earlier occurrence only counts with its context:
the same ``width`` words must have begun there. For a width of two to three
periods the nearest such place within a run is exactly one period back, so each
word continues at most one diagonal per width, also where a text says one word
a million times, and the period found is always the smallest. The next width is
half as long again and looks only at words whose shorter context recurred, which
in ordinary prose are hardly any.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storeline.llm.words import mix, single_spaced, span_hashes, text_groups, word_spans

_COLUMNS = ("doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
            "runs_sha256 string, collapsed_sha256 string")


def periodic_runs(words: np.ndarray, text: np.ndarray | None = None, *, min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word hashes, by start, then period.

    A run has at least ``min_length`` words and ``min_repeats`` periods, 4 or more.
    With the number of the ``text`` that each word is in, only words of one text count as repeated.
    """
    at, found, shortest = np.arange(max(0, len(words) - 1)), [np.empty((0, 3), np.int64)], 1
    width = 2
    while len(at):
        context = span_hashes(words, at, at + width)
        order = np.argsort(context, kind="stable")
        equal = context[order[1:]] == context[order[:-1]]
        if text is not None:
            equal &= text[at[order[1:]]] == text[at[order[:-1]]]
        later, back = at[order[1:]][equal], (at[order[1:]] - at[order[:-1]])[equal]
        on = (back >= shortest) & (2 * back <= width)
        by_place = np.argsort(later[on])
        place, period = later[on][by_place], back[on][by_place]
        if len(place):
            first = np.flatnonzero(np.concatenate(([True], (np.diff(place) != 1) | (np.diff(period) != 0))))
            last = np.append(first[1:], len(place)) - 1
            start = place[first] - period[first]
            found.append(np.stack((start, place[last] + width - start, period[first]), axis=1))
        shortest = width // 2 + 1
        grown = 3 * shortest - 1 - width
        # a wider context occurs twice only where all the shorter ones within it do
        twice = np.zeros(len(at), bool)
        twice[order[1:][equal]] = twice[order[:-1][equal]] = True
        at = at[twice]
        at = at[:-grown][at[grown:] - at[:-grown] == grown]
        width += grown
    runs = np.concatenate(found)
    runs = runs[(runs[:, 1] >= min_length) & (runs[:, 1] >= min_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _covered(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of n places lie in any of the stretches."""
    depth = np.bincount(start, minlength=n + 1)[:n + 1] - np.bincount(end, minlength=n + 1)[:n + 1]
    return np.cumsum(depth)[:n] > 0


def _describe(texts: list[bytes]) -> Iterator[tuple]:
    """The result columns after doc_id for each text; all texts are searched at once."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    start, end = word_spans(raw)
    n_before = np.searchsorted(start, ends)  # words up to the end of each text
    # a word of its own closes every text, so no run goes on in the next one
    closing = mix(np.arange(len(texts), dtype=np.uint64) + np.uint64(1 << 40))
    text = np.repeat(np.arange(len(texts)), np.diff(n_before, prepend=0) + 1)
    runs = periodic_runs(np.insert(span_hashes(raw, start, end), n_before, closing), text)
    owner = text[runs[:, 0]]
    runs[:, 0] -= owner
    kept = ~_covered(len(start), runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1])
    joined, at = single_spaced(raw, start[kept], end[kept])
    cuts = np.append(at, len(joined))[np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], n_before))]]
    first_run = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i in range(len(texts)):
        own = runs[first_run[i]:first_run[i + 1]] - [n_before[i - 1] if i else 0, 0, 0]
        best = own[np.argmax(own[:, 1])].tolist() if len(own) else [None] * 3
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in own.tolist())
        yield (len(own), *best, best[1] * 1000 // best[2] if len(own) else None,
               hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(joined[cuts[i]:cuts[i + 1]][:-1]).hexdigest())


def describe_repeats(documents: DataFrame) -> DataFrame:
    """Runs of every text: doc_id, n_runs, the longest run, digests of all runs and of the text without repetitions.

    Words are parted by ASCII white space and compared as they are. A run has
    six words and four periods or more, and reaches as far as its period does;
    of runs of one length the first, then the one of the smallest period, is
    reported as ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 *
    length / period). ``collapsed_sha256`` is of the words joined by single
    spaces, keeping only the first period of each run. A null text, or one
    without a word, has no runs; repeated rows are each reported.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _COLUMNS.split(", ")]
        kinds = [pa.int64()] * 5 + [pa.string()] * 2
        for b in batches:
            rows = [r for group in text_groups(b.column("text").cast(pa.binary()).to_pylist()) for r in _describe(group)]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *map(pa.array, columns, kinds)], names)

    return documents.select("doc_id", "text").mapInArrow(run, _COLUMNS)
