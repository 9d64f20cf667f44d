"""Sequence packing: every token once, no gaps, and about as few sequences as can be."""

from __future__ import annotations

import json
import zlib

import numpy as np
import pytest

from storeline.llm import bpe, packing


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory) -> bpe.Tokenizer:
    """A made-up tokenizer: one token for each byte and two merges."""
    letters = list(bpe._byte_letters())
    vocab = {c: i for i, c in enumerate([*letters, "ab", "abab"])}
    path = tmp_path_factory.mktemp("tokenizer") / "tokenizer.json"
    path.write_text(json.dumps({"model": {"vocab": vocab, "merges": ["a b", "ab ab"]}}))
    return bpe.Tokenizer.from_file(str(path))


def test_plan_places_every_length_without_gaps_or_overlap():
    rng = np.random.default_rng(3)
    cases = [np.bincount(rng.integers(1, 65, n), minlength=65) for n in (0, 1, 50, 3000, 60_000)]
    cases += [np.bincount(np.full(999, n), minlength=65) for n in (1, 20, 33, 64)]
    for counts in cases:
        fill, seen = {}, np.zeros(65, int)
        for length, first, sequence, offset, number in sorted(packing.plan_sequences(counts).tolist(), key=lambda r: r[3]):
            seen[length] += number
            for s in range(sequence, sequence + number):
                assert fill.get(s, 0) == offset
                fill[s] = offset + length
        assert (seen == counts).all() and max(fill.values(), default=0) <= 64
        fewest = max(-(-int(counts @ np.arange(65)) // 64), int(counts[33:].sum()))
        if counts[20] != 999:
            assert len(fill) <= fewest + max(2, 0.02 * fewest)


def test_packed_documents(spark, tokenizer):
    texts = [None, "", "ab" * 40, "abab", "x" * 31, "x" * 32, "x" * 100, *("z" * (i % 37) for i in range(300))]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "ab", 1), (3, "abab", 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, length int").repartition(4)
    got = packing.pack_documents(table, tokenizer, capacity=32, end_id=2).collect()
    wanted = []
    for i, text, _ in rows:
        ids = np.append(next(iter(tokenizer.encode_batch([text]))), 2).astype("<u4")
        first, start, k = len(ids) % 32 or 32, 0, 0
        while start < len(ids):
            piece = ids[start:start + (first if k == 0 else 32)]
            wanted.append((i, k, start, len(piece), zlib.crc32(piece.tobytes())))
            start, k = start + len(piece), k + 1
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(wanted, key=repr)
    ends: dict[int, int] = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        assert ends.get(r["sequence_id"], 0) == r["offset"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 32
    assert packing.pack_documents(table.limit(0), tokenizer).count() == 0
