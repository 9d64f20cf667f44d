"""Joins and sampling over made-up rows, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from storeline.llm import mixing, near_duplicates, vector_search
from storeline.llm.words import shingle_hashes


def edited(rng: random.Random, text: list[str], share: float) -> list[str]:
    return [f"w{rng.randrange(5000)}" if rng.random() < share else w for w in text]


def near_texts(n: int = 260) -> list[tuple[int, str | None]]:
    """Copies at all distances of a few made-up texts, with one passage that many share."""
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(40)]
    bases = [[f"w{rng.randrange(5000)}" for _ in range(rng.choice((4, 12, 60, 300)))] for _ in range(12)]
    rows = [(i, " ".join(edited(rng, rng.choice(bases[:1] * 6 + bases), rng.choice((0, 0.01, 0.03, 0.06)))
                         + (passage if rng.random() < 0.3 else []))) for i in range(10, n)]
    return [*rows, (1, None), (2, ""), (3, " \t"), (4, "one two"), (5, "ONE  two"), (6, "one three")]


def components(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {i: set(shingle_hashes(t).tolist()) for i, t in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_copies_equal_brute_force(spark):
    rows = near_texts()
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.similar_documents(documents).collect()}
    assert got == components(rows)


def test_signatures_are_shared_by_all_similar_sets():
    rng = np.random.default_rng(2)
    for size in [*range(1, 40), 100, 700]:
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        drop = len(a) // 4  # a subset of three quarters is just similar enough
        b = np.sort(rng.permutation(a)[drop:])
        frequent = np.sort(rng.permutation(a)[:len(a) // 2])
        assert np.intersect1d(near_duplicates.signatures(a, frequent), near_duplicates.signatures(b, frequent)).size


def test_lower_similarity_is_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates.similar_documents(spark.range(1), percent=50)


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    table = np.round(rng.normal(size=(300, 8)), 2)
    table[50:150] = table[50]  # a third of all vectors are the same
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(900, None), (901, [float("nan")] * 8), (902, [1.0, None] * 4), (903, [1.0])]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert vectors.count() == 300
    got = vector_search.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=10, fanout=8).collect()
    whole = np.floor(1024 * table.astype(np.float32).astype(float)).astype(np.int64)
    wanted = set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        wanted |= {(q, k, int(i), int(scores[i])) for k, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == wanted


def test_no_vectors_give_an_empty_result(spark):
    vectors = vector_search.quantised(spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>"))
    assert vector_search.top_inner_products(vectors, vectors).collect() == []


def test_mix_meets_its_budget_and_repeat_limit(spark):
    rows = [(i, "a b c d", "big" if i < 900 else None if i < 950 else "small") for i in range(1000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(documents, budget_share=1.0, max_repeats=3.0).select("doc_id", "source", "pass_number").collect()
    assert abs(len(mixed) - 1000) <= 5
    assert len(set(mixed)) == len(mixed)
    for source in (None, "small"):
        assert abs(sum(r["source"] == source for r in mixed) - 150) <= 2
    once = mixing.mix_sources(documents, budget_share=None, max_repeats=2.0).select("doc_id").collect()
    assert {r[0] for r in once} == set(range(1000)) and abs(len(once) - 1100) <= 5
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_digests_never_overstate_the_difference():
    rng = np.random.default_rng(3)
    for size in (1, 7, 90, 3000):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        for share in (0.05, 0.4, 1.0):
            other = np.unique(np.concatenate([a[int(share * len(a)):], rng.integers(0, 2**63, size // 2).astype(np.uint64)]))
            found = near_duplicates.least_difference(near_duplicates.parities(a), near_duplicates.parities(other))
            assert found <= len(np.setxor1d(a, other))
    # two thirds in common is not enough, and the digests of long sets show it
    a = np.unique(rng.integers(0, 2**63, 3000).astype(np.uint64))
    b = np.concatenate([a[600:], rng.integers(0, 2**63, 600).astype(np.uint64)])
    assert 7 * near_duplicates.least_difference(near_duplicates.parities(a), near_duplicates.parities(b)) > len(a) + len(b)
