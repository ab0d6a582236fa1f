"""User token rules on small made-up texts."""

from pyspark.sql import functions as F

from shroud.operators import redaction
from shroud.operators.rules import TokenRules


def step(attr, value=None, choices=None, optional=False):
    return {"attr": attr, "value": value, "choices": choices, "optional": optional}


RULES = [
    ("date", "DATE", [step("SHAPE", "dd"), step("ORTH", "-", optional=True), step("LOWER", choices=["may", "june"])]),
    ("gap", "X", [step("IS_SPACE", "true"), step("IS_ALPHA", "false")]),
    ("long", "X", [step("LENGTH", "6"), step("is_digit", "yes")]),
    ("never", "X", [step("ORTH")]),
]


def test_matches_of_all_rules(spark):
    # Optional steps are tried first with, then without a token.
    texts = ["12 May, 13-JUNE", "a  7 \U0001f600Monday 55", " ", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = table.select("id", TokenRules(RULES).matches(F.col("text")).alias("m")).collect()
    assert {r.id: r.m and [tuple(m) for m in r.m] for r in rows} == {
        0: [(8, 15, "13-JUNE", "date", "DATE"), (0, 6, "12 May", "date", "DATE")],
        1: [(1, 4, "  7", "gap", "X"), (6, 15, "Monday 55", "long", "X")],
        2: [],
        3: [],
        4: None,
    }


def test_many_rules_cost_no_more_than_few(spark):
    many = [(f"r{k:04d}", "X", [step("ORTH", f"w{k}"), step("ORTH", "end")]) for k in range(3000)]
    many += [(f"s{k:04d}", "Y", [step("LOWER", "word"), step("LENGTH", str(k))]) for k in range(3000)]
    rows = spark.range(50).select(TokenRules(many).matches(F.lit("some word here " * 50)).alias("m")).collect()
    assert all([tuple(m) for m in r.m] == [(15 * k + 5, 15 * k + 14, "word here", "s0004", "Y") for k in range(50)] for r in rows)


def test_rules_go_before_detections_when_masking(spark):
    docs = spark.createDataFrame([(1, "on 12 May at 9"), (2, "no match")], "doc_id long, text string")
    found = spark.createDataFrame([(1, 0, 9, "PERSON"), (2, 0, 2, "PERSON")], "doc_id long, span_start int, span_end int, label string")
    resolved = redaction.resolve_overlaps(docs, found, TokenRules(RULES).matches(F.col("text")))
    masked = redaction.entity_pass(resolved, ["DATE", "PERSON"]).select("doc_id", "pass1").collect()
    assert dict(masked) == {1: "on ██████ at 9", 2: "██ match"}
