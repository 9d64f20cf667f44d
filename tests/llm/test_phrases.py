"""Collocations against a plain count of all phrases, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from storeline.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, phrase string, slot int, shard string"


def collocations(rows: list[tuple], min_count: int, top: int) -> set[tuple]:
    count: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            count[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in count.items():
        n, scored = sum(v for p, v in f.items() if len(p) == 1), []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            longer = [b for q, b in frequent.items() if len(q) > len(p) and p in (q[i:i + len(p)] for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, p.decode(), -a, left, right, n, -score))
    return found


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(8)
    fixed = ["New York City", "the end", "a b\tc  d", "é ß", "the end of the day"]
    rows = []
    for i in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else f"w{int(rng.expovariate(0.2))}" for _ in range(rng.randrange(60))]
        rows.append((i, "".join(p + rng.choice((" ", " ", " ", ", ", "\n")) for p in parts), rng.choice(("en", "en", None, "de")), "x", 1, "y"))
    late = "rare words meet late"  # in few documents, so that they prove frequent at different times
    rows += [(1000 + i, f"{late} {late}. {late}" * (i % 3), "en", None, None, None) for i in range(25)]
    rows += [(1, None, "en", "", 0, ""), (2, "", None, "", 0, ""), (None, "the end", "en", "", 0, ""), (3, "the end " * 3000, "fr", "", 0, "")] * 2
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for top in (7, 2000):
        got = {tuple(r) for r in phrases.find_collocations(documents, min_count=12, top=top).collect()}
        assert got == collocations(rows, 12, top)


def test_no_documents(spark):
    assert phrases.find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
