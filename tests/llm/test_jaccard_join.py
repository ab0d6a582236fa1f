"""Similar documents against a comparison of all pairs. All texts are made up for the tests."""

import random

import numpy as np

from shroud.llm import jaccard_join


def all_pairs(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 90 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), g) for i, g in group.items()}


def edited(words, rng):
    words = list(words)
    for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
        at = rng.randrange(len(words))
        words[at : at + rng.randrange(2)] = [f"x{rng.randrange(99)}"] * rng.randrange(2)
    return " ".join(words)


def test_same_groups_as_all_pairs(spark):
    rng = random.Random(1)
    originals = [[f"w{rng.randrange(300)}" for _ in range(n)] for n in (9, 12, 20, 21, 40, 80, 150, 400)]
    rows = [(i, edited(rng.choice(originals), rng)) for i in range(500)]
    rows += [(1000, None), (1001, ""), (1002, "a b"), (1003, "A \t b"), (1004, "a"), (1005, " ")]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_shingles string")
    assert {tuple(r) for r in jaccard_join.similar_documents(table).collect()} == all_pairs(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, "one two three four"), (7, "one two three four"), (7, "one two three four"), (None, None), (None, "five six seven")]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 0, None), (None, 1, None)], key=str)
    assert jaccard_join.similar_documents(found.selectExpr("doc_id", "'' text").limit(0)).count() == 0


def test_bands_follow_each_other():
    for size in range(1, 3000):
        top, following = jaccard_join.band(size, 90)
        assert size <= top and jaccard_join.band(top + 1, 90)[0] == following
        assert size * 100 // 90 <= following


def test_parities_never_exceed_differences():
    rng = np.random.default_rng(4)
    for size in (3, 40, 170, 900, 5000):
        one = rng.integers(0, 1 << 63, size).astype(np.uint64)
        two = np.concatenate((one[size // 15 :], rng.integers(0, 1 << 63, size // 20).astype(np.uint64)))
        for larger in ((False, False), (False, True), (True, False)):
            bits = [jaccard_join.parities(s, 90, extra) for s, extra in zip((one, two), larger)]
            if len(bits[0]) == len(bits[1]):
                assert int(np.bitwise_count((bits[0] ^ bits[1]).view(np.uint64)).sum()) <= size // 15 + size // 20
