"""Column helpers on small rows built here, including odd ones.

All names, phone numbers (in the fictional 555-01xx range) and sentences in
these vectors are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from shroud.functions.masking import mask_ranges, mask_surfaces
from shroud.functions.spans import find_all, scan
from shroud.operators.detect import date_matches, phone_matches
from shroud.operators.recognize import Gazetteer, name_candidate_spans
from shroud.operators.redaction import resolve
from shroud.sources.output import output_name, output_path

B = "█"


def one(spark, expr, schema, *values):
    return spark.createDataFrame([values], schema).select(expr.alias("x")).first()["x"]


def test_find_all_counts_code_points_and_adjacent_matches(spark):
    text = "(555) 010-0001 😀 (555) 010-0001(555)010-0002"
    spans = one(spark, find_all(F.col("t"), r"\(\d{3}\)\s*\d{3}-\d{4}"), "t string", text)
    assert [(s.start, s.end) for s in spans] == [(0, 14), (17, 31), (31, 44)]
    assert all(text[s.start:s.end] == s.surface for s in spans)


@pytest.mark.parametrize("text", ["", None, "no digits"])
def test_find_all_empty_and_null(spark, text):
    out = one(spark, find_all(F.col("t"), r"\d+"), "t string", text)
    assert out == ([] if text is not None else None)


def test_scan_matches_running_sum(spark):
    import itertools

    for n in [0, 1, 2, 7, 50, 333]:
        arr = list(range(1, n + 1))
        got = one(spark, scan(F.col("a")), "a array<int>", arr)
        assert list(got) == list(itertools.accumulate(arr))


@pytest.mark.parametrize(
    "text,start,end,expected",
    [
        ("abc", 2, 6, "ab" + B),
        ("a\nb", 0, 3, B * 3),
        ("abc", 2, 1, "abc"),
    ],
)
def test_mask_range_vectors(spark, text, start, end, expected):
    rng = F.array(F.struct(F.lit(start).alias("start"), F.lit(end).alias("end")))
    assert one(spark, mask_ranges(F.col("t"), rng), "t string", text) == expected


def test_masks_of_generated_texts(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(200):
        text = "".join(rng.choice("ab é\n😀█") for _ in range(rng.randrange(40)))
        ranges = [(rng.randrange(-3, 45), rng.randrange(-3, 45)) for _ in range(rng.randrange(5))]
        rows.append((text, ranges, ["".join(rng.choice("ab é") for _ in range(rng.randrange(4))) for _ in range(3)]))
    table = spark.createDataFrame(rows, "t string, r array<struct<start:int,end:int>>, s array<string>")
    found = table.select("*", mask_ranges(F.col("t"), F.col("r")).alias("by_range"), mask_surfaces(F.col("t"), F.col("s")).alias("by_surface"))
    for row in found.collect():
        covered = {k for a, b in row.r for k in range(max(a, 0), b)}
        assert row.by_range == "".join(B if k in covered else c for k, c in enumerate(row.t))
        text = row.t
        for surface in filter(None, row.s):
            text = text.replace(surface, B * len(surface))
        assert row.by_surface == text


def test_mask_surfaces_order_matters(spark):
    text = "Al Roy, Also"
    doc_order = one(spark, mask_surfaces(F.col("t"), F.array(F.lit("Al"), F.lit("Al Roy"))), "t string", text)
    longest = one(spark, mask_surfaces(F.col("t"), F.array(F.lit("Al Roy"), F.lit("Al"))), "t string", text)
    assert doc_order == B * 2 + " Roy, " + B * 2 + "so"
    assert longest == B * 6 + ", " + B * 2 + "so"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("", []),
        ("no capital letter here", []),
        ("Xa\tYo Z", [("Xa\tYo Z", 0, 7)]),
        ("éAb Caé Do", [("Do", 8, 10)]),
    ],
)
def test_name_candidates(spark, text, expected):
    out = one(spark, name_candidate_spans(F.col("t")), "t string", text)
    assert [(c.surface, c.start, c.end) for c in out] == expected


@pytest.mark.parametrize(
    "text,rules",
    [
        ("call 202-555-0101 now", {"PH1"}),
        ("(202) 555-0102", {"PH2", "PH7"}),
        ("+1 202-555-0103", {"PH1", "PH3"}),
        ("1-202-555-0104", {"PH1", "PH4"}),
        ("202.555.0105", {"PH5"}),
        ("202 555 0106", {"PH5", "PH6"}),
        ("202) 555-0107", {"PH7"}),
        ("ip 10.20.30.40 and 1234567890123456", set()),
        ("x202-555-0101", set()),
    ],
)
def test_phone_rules(spark, text, rules):
    out = one(spark, phone_matches(F.col("t")), "t string", text)
    assert {m.rule for m in out} == rules


@pytest.mark.parametrize(
    "text,rules",
    [
        ("on 14 May 2001 we", {"DT1"}),
        ("05/03/2001", {"DT2"}),
        ("April 18, 2001", {"DT3", "DT9"}),
        ("Dec/13/2000", {"DT4"}),
        ("Dec. 15", {"DT7"}),
        ("February 12", {"DT9"}),
        ("10/11/01", {"DT10"}),
        ("12.02.2001", {"DT13"}),
        ("sept 12", {"DT9"}),
        ("in room 12 and summary 12", set()),
        ("31/31/2001", {"DT2"}),
    ],
)
def test_date_rules(spark, text, rules):
    out = one(spark, date_matches(F.col("t")), "t string", text)
    assert {m.rule for m in out} == rules


def test_resolve_overlap_chain_keeps_first_and_third(spark):
    spans = F.array(
        *[F.struct(F.lit(s).alias("start"), F.lit(e).alias("end"), F.lit("X").alias("label")) for s, e in [(0, 10), (8, 16), (14, 20)]]
    )
    rules = F.array().cast("array<struct<start:int,end:int,label:string>>")
    out = one(spark, resolve(F.col("t"), rules, spans), "t string", "a" * 30)
    assert [(s.start, s.end) for s in out] == [(0, 10), (14, 20)]


def test_resolve_prefers_rules_then_length(spark):
    rules = F.array(F.struct(F.lit(5).alias("start"), F.lit(8).alias("end"), F.lit("DATE").alias("label")))
    models = F.array(
        F.struct(F.lit(0).alias("start"), F.lit(10).alias("end"), F.lit("PERSON").alias("label")),
        F.struct(F.lit(12).alias("start"), F.lit(40).alias("end"), F.lit("ORG").alias("label")),
    )
    out = one(spark, resolve(F.col("t"), rules, models), "t string", "x" * 20)
    assert [(s.start, s.end, s.label, s.source) for s in out] == [(5, 8, "DATE", "rule")]


@pytest.mark.parametrize(
    "path,name,out",
    [
        ("/data/maildir/a/inbox/12.txt", "12.censored", "a/inbox/12.censored"),
        ("/data/maildir/a/inbox/12.", "12.censored", "a/inbox/12.censored"),
        ("/data/maildir/a/inbox/a.b.txt", "a.b.censored", "a/inbox/a.b.censored"),
        ("/data/maildir/a/inbox/.x", ".x.censored", "a/inbox/.x.censored"),
        ("/srv/letters/2001/note7.txt", "note7.censored", "/srv/letters/2001/note7.censored"),
    ],
)
def test_output_names(spark, path, name, out):
    row = spark.createDataFrame([(path,)], "p string").select(
        output_name(F.col("p")).alias("n"), output_path(F.col("p")).alias("o")
    ).first()
    assert (row.n, row.o) == (name, out)


def test_find_all_text_holding_nul_uses_the_fallback(spark):
    # Made-up text that holds NUL characters, the marker of the fast path.
    text = "a\u0000 (555) 010-0001\u0000x (555) 010-0002"
    spans = one(spark, find_all(F.col("t"), r"\(\d{3}\)\s*\d{3}-\d{4}"), "t string", text)
    assert [(s.start, s.end, s.surface) for s in spans] == [
        (3, 17, "(555) 010-0001"),
        (20, 34, "(555) 010-0002"),
    ]


def test_gazetteer_finds_phrases_that_begin_with_punctuation(spark):
    places = Gazetteer([("(Old) Mill", "FAC", "phrase"), ("Mill", "LOC", "phrase")])
    out = one(spark, places.find(F.col("t")), "t string", "see (Old) Mill now, not a(Old) Mill or (Old) Mills")
    assert [(m.start, m.end, m.label) for m in out] == [(4, 14, "FAC"), (10, 14, "LOC"), (31, 35, "LOC")]
