"""Periodic runs against a search of every period. All texts are made up for the tests."""

import random

import numpy as np

from shroud.llm import runs


def every_period(words, shortest):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at > start and at + q - start >= max(shortest, 2 * q):
                found.setdefault((start, at + q), q)
            at += at == start
    return sorted((a, b - a, q) for (a, b), q in found.items())


def periodic(rng, n):
    words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(n)]
    if n and rng.random() < 0.5:
        period = rng.randrange(1, 12)
        for i in range(rng.randrange(n) + period, n):
            words[i] = words[i - period] if rng.random() < 0.98 else 9
    return words


def test_runs_of_codes():
    rng = random.Random(3)
    for _ in range(1000):
        words = periodic(rng, rng.randrange(70))
        for shortest in (4, 7, 12):
            assert [tuple(r) for r in runs.find_runs(np.array(words, np.int64), shortest).tolist()] == every_period(words, shortest)


def test_runs_of_texts(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" \n".join(map(str, periodic(rng, rng.randrange(90)))) for _ in range(300)]
    texts += [None, "", " \t", "é " * 40, "a b c " * 50_000]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in runs.periodic_runs(table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = (text or "").split()
        expected = every_period(words, 12)
        assert [tuple(r) for r in found[i].runs] == expected
        gone = {k for a, n, q in expected for k in range(a + q, a + n)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert [tuple(r) for r in found[len(texts) - 1].runs] == [(0, 150_000, 3)] and found[len(texts) - 1].collapsed == "a b c"
    assert runs.periodic_runs(table.limit(0)).count() == 0
