"""Corpus operators on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from shroud.llm import decontamination, licenses, pii, quality_rules, resharding, simhash, url_filter

TEXTS = [None, "", "one two three four five", "ONE two\tthree four five", "mail a.b@c.de or call +1 (222) 333-4444", "Released under the MIT License."]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, size string")


def test_near_duplicates_group_equal_words(docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_probes_are_not_broadcast(spark, capsys):
    values = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    simhash.links(values, [(list(range(32)), 2), (list(range(32, 64)), 1)], 4).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_personal_data_spans(docs):
    found = {r.doc_id: [tuple(s) for s in r.base] for r in pii.find_personal_data(docs).collect()}
    assert found[4] == [(5, 0, 13), (22, 3, 39)]
    assert found[0] == found[1] == []


def test_assigned_credentials_of_any_form(spark):
    # All credentials are made up for the test; most of the corpus has long hex tokens.
    secrets = ["password: {Summer2024}", "password = {correcthorsebattery} ok", "token = {Zx9-aB3_kL7-pQ2_vT5}", 'see "api_key": "{a b!c}", then']
    rows = [f'word token = "{{{hashlib.sha1(bytes([k])).hexdigest()}}}" word release{k}abcdefgh1 word' for k in range(200)] + secrets
    table = spark.createDataFrame([(i, re.sub("[{}]", "", t)) for i, t in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in pii.find_personal_data(table).collect()}
    assert found == {i: [(t.index("{"), t.index("}") - 1)] for i, t in enumerate(rows)}
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(table).collect()}
    assert masked[200] == "password: " + "█" * 10


def test_codes_are_no_credentials(spark):
    # Made-up shelf codes and file names, and one made-up credential among them.
    rng = random.Random(8)
    code = lambda: "".join(rng.choice("ABCDEFGH0123456789") for _ in range(rng.randrange(12, 30)))
    rows = [(i, f"Shelf {code()}1A holds box {code()}2B, see {code()}3C.") for i in range(300)]
    spans = lambda some: {r.doc_id for r in pii.find_personal_data(spark.createDataFrame(some, "doc_id long, text string")).collect() if r.spans}
    assert spans(rows) == set()
    assert spans([*rows, (300, f"password: {code()}4D")]) == {300}


def test_a_very_long_text_of_codes(spark):
    text = " ".join(f"AB{k:012d}CD" for k in range(30_000)) + " token = Zx9-aB3"
    found = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()[0]
    assert text[found.spans[-1].start :] == "Zx9-aB3"


def test_ablation_equals_plain_count(spark):
    rules = list(quality_rules.RULES)
    failed = [0, 1, 2, 3, 4, 4, 6, 16, 256, 256, 511]
    entries = spark.createDataFrame([(k,) for k in failed], "failed long")
    expected = {}
    for policy, some in quality_rules.POLICIES.items():
        for rule in some:
            hits = [{r for b, r in enumerate(rules) if k >> b & 1} for k in failed]
            expected[policy, rule] = (sum(rule in h for h in hits), sum(h & set(some) == {rule} for h in hits))
    assert {(r.policy, r.rule): (r.n_failed, r.n_only_this) for r in quality_rules.ablation(entries).collect()} == expected


def test_repeated_words():
    assert quality_rules.repeated_words(b"a b c d e f g h x a b c d e f g h".split()) == 16
    assert quality_rules.repeated_words(b"a b c".split()) == 0


def test_longest_url_rule_wins(spark):
    pages = spark.createDataFrame([(1, "http://WWW.a.com/en/x"), (2, "http://a.com/en/x"), (3, None), (4, "http://a.com")], "page_id long, url string")
    out = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, {"com/": "allow", "a.com/en/": "block", "www.a.com/en/": "allow"}).collect()}
    assert out == {1: ("www.a.com/en/", "allow"), 2: ("a.com/en/", "block"), 3: (None, "allow"), 4: (None, "allow")}


def test_scanner_covers_windows():
    found = decontamination.Scanner([("7", b"b c d")], 3).scan(b"a B, c d! b c d e")
    assert (found.n_words, found.n_hit, found.items) == (8, 6, ["7"])


def test_licence_family(docs):
    found = {r.doc_id: [n.family for n in r.notices] for r in licenses.scan_licences(docs).collect()}
    assert found[5] == ["mit"] and found[0] == found[2] == []


def test_licence_notices_of_all_forms(spark):
    cases = [
        ("This text is available under CC BY-SA 4.0.", [(0, "cc-by-sa-4.0")]),
        ("Released under CC0 1.0", [(0, "public-domain")]),
        ("Distributed under the GPLv3 or later.", [(0, "gpl-3.0")]),
        ("A title\n \nPermission is hereby granted, free of charge, to any\nperson obtaining a copy of this software and\nassociated documentation files", [(2, "mit")]),
        ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that", [(0, "bsd")]),
        ("Words here.\nReleased under the MIT License.\nAll rights reserved.", [(1, "mit"), (2, "all-rights-reserved")]),
        ("The river carries clear water.\nA person may use the boat free of charge, and any copy of the map is sold in the shop.", []),
    ]
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: [(n.line, n.family) for n in r.notices] for r in licenses.scan_licences(table).collect()}
    assert found == {i: want for i, (_, want) in enumerate(cases)}


def test_near_misses_are_not_confirmed_as_another_licence(spark):
    wrong = {
        "This program is licensed under the GNU Affero General Public License, version 3.": "gpl-3.0",
        "Licensed under the Eclipse Public License, version 2.": "gpl-2.0",
        "Licensed under CC BY 3.0.": "cc-by-4.0",
        "This work is licensed under a Creative Commons Attribution 2.5 International License": "cc-by-4.0",
        "Not released under the MIT License.": "mit",
        "This project isn't licensed under the terms of the MIT license": "mit",
        "Licensed under the Apache License, Version 1.0.": "apache-2.0",
        "This library is licensed under the GNU Library General Public License, version 3.": "gpl-3.0",
        "This source code is subject to the terms of the Nokia Public License, version 1.0.": "mpl-2.0",
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(wrong)], "doc_id long, text string")
    found = {r.doc_id: {n.family for n in r.notices if n.confirmed} for r in licenses.scan_licences(docs).collect()}
    assert [t for i, (t, family) in enumerate(wrong.items()) if family in found[i]] == []


def test_every_listed_notice_is_confirmed(spark):
    notices = [(family, t) for family, some in licenses.NOTICES.items() for t in some]
    docs = spark.createDataFrame([(i, f"Some words.\n\n{t}\n\nMore words.") for i, (_, t) in enumerate(notices)], "doc_id long, text string")
    found = {r.doc_id: [(n.line, n.family, n.confirmed) for n in r.notices] for r in licenses.scan_licences(docs).collect()}
    assert [(t, found[i]) for i, (family, t) in enumerate(notices) if found[i] != [(2, family, True)]] == []


def test_resharding_moves_fewest_and_numbers_slots(docs):
    assert resharding.cheapest_flow({0: 6, 1: 2}, {0: 4, 1: 4}) == {(0, 0): 4, (1, 1): 2, (0, 1): 2}
    placed = resharding.reshard(docs.withColumn("old", F.lit(0)), 2).collect()
    assert len(placed) == len(TEXTS)
    for shard in (0, 1):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_no_flow_moves_fewer_bytes():
    rng = random.Random(3)

    def most_that_stay(have, room):
        """The best of all ways to send single bytes, tried one old shard at a time."""
        if not have:
            return 0
        (i, n), rest = have[0], have[1:]
        ways = [w for w in itertools.product(*(range(min(n, r) + 1) for r in room)) if sum(w) == n]
        return max((w[i] if i < len(room) else 0) + most_that_stay(rest, [r - x for r, x in zip(room, w)]) for w in ways)

    for _ in range(60):
        have = [(i, rng.randrange(5)) for i in range(rng.randrange(1, 5))]
        total, shards = sum(n for _, n in have), rng.randrange(1, 4)
        room = [total // shards + (j < total % shards) for j in range(shards)]
        flow = resharding.cheapest_flow(dict(have), dict(enumerate(room)))
        assert all(sum(n for (a, _), n in flow.items() if a == i) == size for i, size in have)
        assert all(sum(n for (_, b), n in flow.items() if b == j) == size for j, size in enumerate(room))
        assert sum(n for (a, b), n in flow.items() if a == b) == most_that_stay(have, room)


def test_flow_of_many_files():
    flow = resharding.cheapest_flow({i: 1000 + i for i in range(100_000)}, {j: 10**7 for j in range(600)})
    assert sum(flow.values()) == sum(range(1000, 101_000)) and len(flow) < 101_000


def test_changed_shards_are_written_whole(spark, tmp_path):
    # Repeated rows, missing ids and texts, ties, and columns named like the operator's own.
    rows = [(i if i % 7 else None, "x" * (i % 50) if i % 5 else None, i % 3, f"b{i}", "s") for i in range(600)] + [(1, "twice", 0, "b", "s")] * 3
    # Shard 3 holds exactly its part, so it stays as it is.
    part = sum(len(t or "") + 8 for _, t, *_ in rows)
    rows += [(1000, "y" * (part // 3 - 8), 3, "whole", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old int, block string, size string")
    placed = resharding.reshard(docs, 4, str(tmp_path / "new")).collect()
    assert len(placed) == len(rows)
    for shard in range(4):
        some = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in some) == list(range(len(some)))
    new = spark.read.parquet(str(tmp_path / "new"))
    assert new.columns == ["doc_id", "text", "block", "size", "shard"]
    key = lambda r: tuple(map(str, r))
    assert sorted((key(r[:2] + r[3:]) for r in rows if r[2] != 3)) == sorted(key(r[:4]) for r in new.collect())
    sizes = {r.shard: r.n for r in new.groupBy("shard").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 8).alias("n")).collect()}
    assert sizes.keys() == {0, 1, 2} and max(sizes.values()) - min(sizes.values()) < part / 30
    assert resharding.reshard(docs.limit(0), 4, str(tmp_path / "none")).count() == 0
