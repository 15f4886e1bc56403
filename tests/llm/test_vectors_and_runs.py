"""Vector links, hard negatives and periodic runs against plain searches, on rows made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from trestle.llm import hard_negatives, periodic_runs, vector_links


def test_links_equal_all_cosines(spark, monkeypatch):
    """Small tiles, so that some are settled unseen, some compared and some never meet."""
    monkeypatch.setattr(vector_links, "TILE", 64)
    monkeypatch.setattr(vector_links, "TIGHT", 8)
    r = np.random.default_rng(3)
    near = r.standard_normal(20)
    made = [r.standard_normal(20) for _ in range(150)] + [near + r.standard_normal(20) * 0.05 for _ in range(120)] + [near + r.standard_normal(20) * 0.35 for _ in range(120)]
    vectors = [v.tolist() for v in made] + [made[0].tolist(), (made[0] * 3).tolist(), near.tolist()] + [near.tolist()] * 3
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)]
    rows += [(900, None, "x", 1), (901, [0.0] * 20, "x", 1), (902, [float("nan")] * 20, "x", 1), (903, [None] * 20, "x", 1), (904, [], "x", 1), (905, [5.0], "x", 1), (905, [5.0], "x", 1), (None, near.tolist(), "x", 1)]
    random.Random(1).shuffle(rows)
    found = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string, weight int")).collect()
    assert len(found) == len(rows)

    usable = [(i, np.array((v + [0.0] * 20)[:20])) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    ids = [i for i, _ in usable]
    unit = np.stack([v / np.linalg.norm(v) for _, v in usable])
    links = unit @ unit.T >= 0.9
    group = np.arange(len(ids))
    while True:
        after = np.where(links, group[None, :], len(ids)).min(axis=1)
        if (after == group).all():
            break
        group = after
    least = [min((ids[j] for j in np.flatnonzero(group == g) if ids[j] is not None), default=None) for g in group]
    wanted = [(i, int(n) - 1, c, i == c) for i, n, c in zip(ids, links.sum(axis=1), least)]
    wanted += [(i, 0, i, True) for i in range(900, 905)]
    order = lambda x: (x[0] is None, x[0] or 0)
    assert sorted(map(tuple, found), key=order) == sorted(wanted, key=order)


def test_links_of_an_empty_table(spark):
    assert vector_links.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


@pytest.mark.parametrize("bucket", [8192, 40])
def test_negatives_equal_all_products(spark, monkeypatch, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    r = np.random.default_rng(5)
    centers = r.standard_normal((6, 8)) * 20
    vectors = np.floor(centers[r.integers(0, 6, 260)] + r.standard_normal((260, 8)) * 9) * r.integers(1, 4, 260)[:, None]
    labels = r.integers(0, 4, 260)
    rows = [(i, v.tolist(), int(label), 0) for i, (v, label) in enumerate(zip(vectors, labels))]
    # Repeated rows, and rows that take no part.
    odd = [rows[10], rows[20], (600, None, 1, 0), (610, vectors[0].tolist(), None, 0), (620, [None] * 8, 1, 0), (630, [float("inf")] * 8, 1, 0), (None, vectors[0].tolist(), 1, 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, bucket int")
    found = hard_negatives.hard_negatives(df, lambda i: i % 10 == 0).collect()

    wanted = set()
    for a in range(0, 260, 10):
        scores = vectors @ vectors[a]
        ranked = sorted((-int(s), i) for i, s in enumerate(scores) if i != a)
        for s, p in [x for x in ranked if labels[x[1]] == labels[a]][:5]:
            fits = [(n, i) for n, i in ranked if labels[i] != labels[a] and -50 * s <= -100 * n <= -95 * s]
            wanted |= {(a, p, k + 1, i, -s, -n) for k, (n, i) in enumerate(fits[:3])}
    assert len(wanted) > 100 and len(found) == len(wanted) and {tuple(x) for x in found} == wanted


def test_negatives_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(empty, lambda i: i % 50 == 0).collect() == []


def plain_runs(words):
    """Every run, from the definition."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[start : end + q]
            if end > start and len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((start, len(run), q))
            start = end + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def test_runs_equal_a_plain_search(spark):
    r = random.Random(7)
    texts = [None, "", " \n ", "a a a a a", "a a a a a a", "a\tb \x0b" * 4 + "a", "é ß " * 300, "x " * 3000 + "y"]
    for _ in range(400):
        words = [r.choice("abcde"[: r.randint(1, 5)]) for _ in range(r.randint(0, 20))]
        phrase = [r.choice("abcde") for _ in range(r.randint(1, 6))]
        texts.append(" ".join([*words, *(phrase * r.randint(1, 8)), *words[: r.randint(0, 9)]]))
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "b b b b b b b", 1, "x")], "doc_id long, text string, id int, start string")
    found = periodic_runs.periodic_runs(df, with_text=True).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        words = ((texts[row.doc_id] or "") if row.doc_id is not None else "b b b b b b b").split()
        runs = plain_runs(words)
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        assert (row.n_runs, row.start, row.length, row.period, row.collapsed) == (len(runs), *best, " ".join(kept)), words
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_runs_of_an_empty_table(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
