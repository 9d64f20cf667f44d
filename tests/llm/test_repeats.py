"""Periodic runs against a plain search of every distance, on made-up word sequences."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from storeline.llm import repeats


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """All (start, length, period), found by comparing every word with the one a period before."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = period
        while i < len(words):
            start = i - period
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            stretch = words[start:i]
            if len(stretch) >= max(6, 4 * period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, len(stretch), period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng: random.Random) -> list[int]:
    """Few different words, with stretches repeated inside repeated stretches."""
    words = [rng.randrange(rng.choice((1, 2, 3, 20))) for _ in range(rng.randrange(80))]
    while words and len(words) < 250 and rng.random() < 0.7:
        a = rng.randrange(len(words))
        b = rng.randrange(a, len(words)) + 1
        words[a:b] = words[a:b] * rng.randrange(1, 7)
    return words[:400]


def test_runs_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(1500):
        words = made_up(rng)
        assert [tuple(r) for r in repeats.periodic_runs(np.array(words, np.uint64)).tolist()] == runs_of(words)


def test_one_word_said_very_often():
    assert repeats.periodic_runs(np.zeros(300_000, np.uint64)).tolist() == [[0, 300_000, 1]]


def described(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = runs_of(words)
    best = max(found, key=lambda r: (r[1], -r[0], -r[2]), default=None)
    gone = {i for s, n, p in found for i in range(s + p, s + n)}
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in (
        "".join(f"{s},{n},{p}\n" for s, n, p in found), " ".join(w for i, w in enumerate(words) if i not in gone))]
    return (len(found), *(best or (None,) * 3), best[1] * 1000 // best[2] if best else None, *digest)


def test_every_text_is_described(spark):
    rng = random.Random(5)
    spaces = (" ", "\t", "\n\n", " \r\n", "\x0b\x0c ")
    texts = [None, "", " \n", "one", "no No no No no No", "a b " * 4, "a b " * 60, "é\xa0é " * 6, "x\ny " * 3, "x\ny " * 3]
    texts += ["".join(f"w{w}{rng.choice(spaces)}" for w in made_up(rng)) for _ in range(60)]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "a " * 7, 0), (3, "a " * 7, 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, period bigint")
    got = [tuple(r) for r in repeats.describe_repeats(table).collect()]
    assert sorted(got, key=repr) == sorted(((i, *described(t)) for i, t, _ in rows), key=repr)
    assert repeats.describe_repeats(table.limit(0)).count() == 0
