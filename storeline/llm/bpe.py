"""Byte-pair encoding and decoding with a tokenization automaton.

A deterministic automaton reads the bytes of the pre-split words, one state for
every distinct prefix. The tokenizer's merges are then compiled into it: where
a state is reached by token ``u`` and left by token ``v``, and ``u v`` is a merge,
the arc ``v`` is replaced by an arc ``uv`` from the state before. Afterwards the
arcs that lead to a word's state spell its tokens, so encoding is a table walk
and decoding writes out the labels of the arcs.

Merges apply in order of rank, so every arc has a lifetime from the rank that
made it to the rank that replaces it. With these lifetimes the states can be
finished in order of depth, all states of one depth in a few array steps: the
arcs on the way to them are already complete.

An automaton for all possible strings would need an arc for nearly every pair of
tokens, so one is compiled for the words of each batch of texts.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storeline.llm.tables import limit_batches

_NEVER = np.int64(1) << 40
#: Texts are encoded together up to so many characters.
CHUNK_CHARS = 8_000_000

_WHITE = "\t-\r \x85\xa0  -     　"


def _ranges(kind: str, limit: int) -> str:
    """All characters below ``limit`` whose Unicode category starts with ``kind``, for use in a pattern."""
    codes = np.array([unicodedata.category(chr(c))[0] == kind for c in range(limit)])
    edges = np.flatnonzero(np.diff(np.concatenate(([0], codes, [0]))))
    return "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2]))


def _split_pattern(limit: int) -> re.Pattern:
    """The byte-level split: contractions, then runs of letters, numbers, signs or white space."""
    letter, number = _ranges("L", limit), _ranges("N", limit)
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{_WHITE}{letter}{number}]+"
                      rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


_patterns: dict[int, re.Pattern] = {}


def split_words(text: str) -> list[str]:
    """Cut a text into the words that merges never cross; joined they give the text back."""
    limit = 1 << 16 if len(text.encode("utf-16-le")) == 2 * len(text) else 0x110000
    if limit not in _patterns:
        _patterns[limit] = _split_pattern(limit)
    return _patterns[limit].findall(text)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the tokenizer's file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Ragged:
    """Many short arrays laid end to end."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray):
        self.flat, self.sizes = flat, sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def of_bytes(cls, items: list[bytes]) -> Ragged:
        return cls(np.frombuffer(b"".join(items), np.uint8), np.fromiter(map(len, items), np.int64, len(items)))

    def join(self, which: np.ndarray) -> np.ndarray:
        """The chosen arrays, one after the other."""
        sizes = self.sizes[which]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        kind = np.int32 if max(total, len(self.flat)) < 1 << 30 else np.int64
        at = np.repeat((self.starts[which] - ends + sizes).astype(kind), sizes)
        at += np.arange(total, dtype=kind)
        return self.flat.take(at)


class _Arcs:
    """The automaton's arcs, grouped by the state they lead to.

    Merges of different rank happen one after the other, so a state has one arc
    for each period: from the rank that made it until ``end``, the rank that
    replaces it. The last arc of a state is the one that stays.
    """

    def __init__(self):
        self.before, self.label = np.zeros(1024, np.int64), np.full(1024, -1)
        self.end, self.first = np.full(1024, _NEVER), np.zeros(1024, np.int64)
        self.n_arcs = self.n_states = 1

    def _store(self, name: str, at: int, values: np.ndarray) -> None:
        array = getattr(self, name)
        if at + len(values) > len(array):
            array = np.concatenate((array, np.empty(at + len(values), array.dtype)))
            setattr(self, name, array)
        array[at:at + len(values)] = values

    def append(self, state: np.ndarray, before: np.ndarray, label: np.ndarray, rank: np.ndarray) -> None:
        """Add new states with all their arcs, given in order of rank for each state."""
        order = np.argsort(state, kind="stable")
        head = np.flatnonzero(np.diff(state[order], prepend=-1))
        end = np.append(rank[order][1:], _NEVER)
        end[head[1:] - 1] = _NEVER
        for name, values in (("before", before[order]), ("label", label[order]), ("end", end)):
            self._store(name, self.n_arcs, values)
        self._store("first", self.n_states, head + self.n_arcs)
        self.n_arcs, self.n_states = self.n_arcs + len(order), self.n_states + len(head)

    def spell(self, state: np.ndarray) -> Ragged:
        """Labels of the arcs that lead to each of the states."""
        last = np.append(self.first[1:self.n_states], self.n_arcs) - 1
        sizes, steps = np.zeros(len(state), np.int64), []
        on, at = np.arange(len(state)), state
        while len(on := on[at > 0]):
            arc = last[at[at > 0]]
            steps.append((on, self.label[arc]))
            sizes[on] += 1
            at = self.before[arc]
        tokens = Ragged(np.empty(sizes.sum(), np.int64), sizes)
        for k, (word, token) in enumerate(steps, start=1):  # from the last token to the first
            tokens.flat[tokens.starts[word] + sizes[word] - k] = token
        return tokens


@dataclass
class Tokenizer:
    """Merge table and token labels of a byte-level BPE tokenizer."""

    bytes_to_id: np.ndarray
    pairs: np.ndarray  # sorted left * size + right
    ranks: np.ndarray
    merged: np.ndarray
    labels: Ragged
    decimals: Ragged
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Read a tokenizer JSON file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*vocab.values(), *added.values()]) + 1
        labels = [b""] * size
        for token, i in vocab.items():
            labels[i] = bytes(letters[c] for c in token) if token not in added else token.encode()
        for token, i in added.items():
            labels[i] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] * size + vocab[b] for a, b in merges], np.int64)
        merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        by_byte = sorted((b, vocab[c]) for c, b in letters.items())
        return cls(np.array([i for _, i in by_byte]), pairs[order], order.astype(np.int64), merged[order],
                   Ragged.of_bytes(labels), Ragged.of_bytes([b"%d," % i for i in range(size)]), added)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging left and right; a rank of ``_NEVER`` where there is no such merge."""
        key = left * len(self.labels.sizes) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0), self.ranks[at], _NEVER), self.merged[at]

    def compile(self, words: list[bytes]) -> Ragged:
        """Build the automaton of the words, merges included, and read off each word's token ids."""
        text = Ragged.of_bytes(words)
        state = np.zeros(len(words), np.int64)  # state 0 is the start
        automaton = _Arcs()
        reading = np.flatnonzero(text.sizes > 0)
        depth = 0
        while len(reading):
            step, target = np.unique(state[reading] * 256 + text.flat[text.starts[reading] + depth], return_inverse=True)
            state[reading] = automaton.n_states + target
            self._add_states(automaton, step // 256, self.bytes_to_id[step % 256])
            depth += 1
            reading = reading[text.sizes[reading] > depth]
        return automaton.spell(state)

    def _add_states(self, arcs: _Arcs, before: np.ndarray, label: np.ndarray) -> None:
        """Add one state after each of ``before`` and follow the merges that replace the arc into it."""
        made = [(np.arange(len(before)), before, label, np.zeros(len(before), np.int64))]
        on, at = made[0][0], arcs.first[before]  # ``at``: the arc that leads to where the current arc starts
        while len(on):
            rank, result = self._look_up(arcs.label[at], label)
            hit = rank < arcs.end[at]
            start = arcs.before[at]
            earlier = arcs.first[start]
            while (gone := hit & (arcs.end[earlier] <= rank)).any():
                earlier = earlier + gone
            made.append((on[hit], start[hit], result[hit], rank[hit]))
            more = hit | (arcs.end[at] < _NEVER)
            on, at, label = on[more], np.where(hit, earlier, at + 1)[more], np.where(hit, result, label)[more]
        arcs.append(*map(np.concatenate, zip(*made)))

    def encode_batch(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; a null text counts as empty. Added tokens in a text are taken as such."""
        added = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})") if self.added else None
        first = 0
        while first < len(texts):
            index: dict[str, int] = defaultdict(itertools.count().__next__)  # a new word gets the next number
            chosen: list[np.ndarray] = []
            chars = 0
            while first < len(texts) and chars < CHUNK_CHARS:
                text = texts[first] or ""
                if any(a in text for a in self.added):
                    words = [w for i, p in enumerate(added.split(text)) for w in ([p] if i % 2 else split_words(p))]
                else:
                    words = split_words(text)
                chosen.append(np.fromiter(map(index.__getitem__, words), np.int64, len(words)))
                chars, first = chars + len(text), first + 1
            tokens = self.compile([b"" if w in self.added else w.encode() for w in index])
            if any(w in index for w in self.added):
                ids = [tokens.flat[s:s + n] for s, n in zip(tokens.starts, tokens.sizes)]
                for w, i in self.added.items():
                    if w in index:
                        ids[index[w]] = np.array([i])
                tokens = Ragged(np.concatenate(ids), np.fromiter(map(len, ids), np.int64, len(ids)))
            yield from map(tokens.join, chosen)

    def decode(self, ids: np.ndarray) -> str:
        """The text that token ids stand for; bytes that are not UTF-8 become replacement characters."""
        return self.labels.join(np.asarray(ids, np.int64)).tobytes().decode("utf-8", "replace")

    def digest(self, ids: np.ndarray) -> str:
        """SHA-256 of the decimal ids joined by commas, in lower-case hex."""
        return hashlib.sha256(self.decimals.join(ids)[:-1].tobytes()).hexdigest()


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """doc_id and the token ids of every text; a null or empty text has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            first = 0
            for ids in itertools.batched(tokenizer.encode_batch(b.column("text").to_pylist()), 500):  # few texts' ids in memory
                yield pa.RecordBatch.from_arrays([b.column("doc_id").slice(first, len(ids)), pa.array(ids, pa.list_(pa.int32()))],
                                                 ["doc_id", "token_ids"])
                first += len(ids)

    limit_batches(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, token_ids array<int>")


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    A null text counts as empty; repeated rows are each reported.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(len(ids), tokenizer.digest(ids), hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())
                    for ids in tokenizer.encode_batch(b.column("text").to_pylist())]
            n, coded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(n, pa.int64()), pa.array(coded, pa.string()),
                                              pa.array(decoded, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
