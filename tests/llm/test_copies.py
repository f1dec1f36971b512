"""Exact and near copies against brute force over random texts, with repeated, empty and very long ones."""

import hashlib

import numpy as np

from botsieve.llm import exact_copies, near_copies

random = np.random.default_rng(9)
STORIES = [[f"w{k}" for k in random.integers(0, 60, n)] for n in (3, 4, 12, 60, 61, 200, 5000)]


def changed(words, n):
    words = list(words)
    for k in random.integers(0, len(words), n):
        words[k] = f"new{random.integers(1000)}"
    return " ".join(words)


TEXTS = [None, "", " \t\n", *(changed(story, n) for story in STORIES for n in (0, 0, 1, 1, 2, 8)), "Same TEXT", "same text", "SAME text", "É", "é"]


def lowered(text):
    return (text or "").encode().lower().decode()


def test_exact_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "COPIES_PER_TASK", 2)
    texts = TEXTS + [STORIES[3][0]] * 30
    found = exact_copies.group_copies(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(5)).collect()
    assert len(found) == len(texts)
    for r in found:
        same = [k for k, text in enumerate(texts) if lowered(text) == lowered(texts[r["doc_id"]])]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (same[-1], len(same), same[-1] == r["doc_id"])
        assert r["text_sha256"] == hashlib.sha256(lowered(texts[r["doc_id"]]).encode()).hexdigest()


def test_near_copy_components_equal_brute_force(spark):
    sets = []
    for text in TEXTS:
        words = lowered(text).split()
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    component = list(range(len(sets)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and right and 100 * len(left & right) >= 85 * len(left | right) and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    found = near_copies.link_near_copies(spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string"), width=4, percent=85)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == {
        k: (len(s), component[k]) for k, s in enumerate(sets)}
    assert len(set(component)) < len(component) - 5
