"""Rule-based detection: phone numbers, dates and phone-like near misses.

Each rule is a regular expression run independently over the text; its
leftmost non-overlapping matches become spans.  Everything runs in the scan
stage, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.patterns import DATE_PATTERNS, INFORMAL_DATE_PATTERNS, MONTH, MONTH_BEFORE_NUMBER, MONTH_REACH, NUMBER_PLACES, PHONE_LIKE, PHONE_PATTERNS
from ..functions.search import SPAN, anchored, compiled, find_matches, spans_in
from ..functions.spans import larger, let, scan

RULE_SPAN_FIELDS = ["start", "end", "surface", "rule", "label"]


def rule_finder(*rules: tuple[dict[str, str], str]) -> Callable[[str], Iterator[tuple]]:
    """A function that finds all matches of every rule in a text: start, end, surface, rule and label.

    ``rules`` are sets of named patterns, each with the label of its matches.
    """
    # Many rules begin with a number, or with a month before one; the places of these are looked for once, not by each rule.
    numbers, month = compiled(NUMBER_PLACES), compiled(MONTH_BEFORE_NUMBER)
    before_number = tuple(MONTH + gap + r"\d" for gap in (" ", "/", r"\. "))
    shapes = [
        (name, label, compiled(p), "number" if p.startswith(NUMBER_PLACES) else "month" if p.startswith(before_number) else None)
        for patterns, label in rules
        for name, p in patterns.items()
    ]

    def find(t: str) -> Iterator[tuple]:
        places = {"number": [m.start() for m in numbers.finditer(t)]}
        near = (month.search(t, max(n - MONTH_REACH, 0), n) for n in places["number"] if n and t[n - 1] in " /")
        places["month"] = [m.start() for m in near if m]
        for name, label, shape, head in shapes:
            for m in anchored(shape, t, places[head]) if head else shape.finditer(t):
                yield *m.span(), m[0], name, label

    return find


def rule_matches(text: Column, *rules: tuple[dict[str, str], str]) -> Column:
    """What :func:`rule_finder` finds, as ``array<struct<start,end,surface,rule,label>>``."""
    return spans_in(text, rule_finder(*rules), {**SPAN, "rule": "string", "label": "string"})


PHONES, DATES = (PHONE_PATTERNS, "PHONE"), (DATE_PATTERNS, "DATE")


def phone_matches(text: Column) -> Column:
    return rule_matches(text, PHONES)


def date_matches(text: Column) -> Column:
    return rule_matches(text, DATES)


def informal_date_matches(text: Column) -> Column:
    """One-digit days, weekdays and words such as today."""
    return rule_matches(text, (INFORMAL_DATE_PATTERNS, "DATE"))


def builtin_rule_matches(text: Column) -> Column:
    """Phone rules then date rules, as one array."""
    return rule_matches(text, PHONES, DATES)


def explode_matches(docs: DataFrame, matches: Column, id_col: str = "doc_id") -> DataFrame:
    """One row per match: id, rule, span_start, span_end, surface."""
    return docs.select(id_col, F.explode(matches).alias("m")).select(
        id_col,
        F.col("m.rule").alias("rule"),
        F.col("m.start").alias("span_start"),
        F.col("m.end").alias("span_end"),
        F.col("m.surface").alias("surface"),
    )


def detect_phones(docs: DataFrame) -> DataFrame:
    """One row per doc_id, phone rule and match."""
    return explode_matches(docs, phone_matches(F.col("text")))


def detect_dates(docs: DataFrame) -> DataFrame:
    """One row per doc_id, date rule and match."""
    return explode_matches(docs, date_matches(F.col("text")))


def detect_informal_dates(docs: DataFrame) -> DataFrame:
    """One row per doc_id, informal date rule and match."""
    return explode_matches(docs, informal_date_matches(F.col("text")))


def phone_near_misses(docs: DataFrame) -> DataFrame:
    """Phone-like digit strings that the phone rules do not fully cover.

    A candidate (10 or 11 digits, at most two dots) is reported with the
    number of its positions outside the union of all phone-rule matches.
    """
    text = F.col("text")
    covered = F.transform(phone_matches(text), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    likely = F.filter(
        find_matches(text, PHONE_LIKE),
        lambda c: (
            F.length(F.regexp_replace(c["surface"], r"[^0-9]", "")).isin(10, 11)
            & (F.length(F.regexp_replace(c["surface"], r"[^.]", "")) <= 2)
        ),
    )

    def uncovered(c: Column, cov: Column) -> Column:
        inside = F.filter(cov, lambda r: (r["start"] < c["end"]) & (c["start"] < r["end"]))
        return (c["end"] - c["start"]) - covered_length(inside, c["start"], c["end"])

    scored = F.transform(
        "likely", lambda c: F.struct(c["start"], c["end"], c["surface"], uncovered(c, F.col("covered")).alias("n_uncovered"))
    )
    return (
        docs.select("doc_id", covered.alias("covered"), likely.alias("likely"))
        .select("doc_id", F.explode(scored).alias("c"))
        .where(F.col("c.n_uncovered") > 0)
        .select(
            "doc_id",
            F.col("c.start").alias("span_start"),
            F.col("c.end").alias("span_end"),
            F.col("c.surface").alias("surface"),
            F.col("c.n_uncovered").cast("int").alias("n_uncovered"),
        )
    )


def covered_length(ranges: Column, lo: Column, hi: Column) -> Column:
    """Number of positions in ``[lo, hi)`` covered by the union of ``ranges``."""
    clipped = F.sort_array(
        F.filter(
            F.transform(
                ranges,
                lambda r: F.struct(F.greatest(r["start"], lo).alias("start"), F.least(r["end"], hi).alias("end")),
            ),
            lambda r: r["start"] < r["end"],
        )
    )

    def total(rs: Column) -> Column:
        def with_max(ends_max: Column) -> Column:
            contrib = F.transform(
                rs,
                lambda r, i: let(
                    F.when(i > 0, F.get(ends_max, i - 1)).otherwise(lo),
                    lambda prev: F.greatest(r["end"], prev) - F.greatest(r["start"], prev),
                ),
            )
            return F.aggregate(contrib, F.lit(0), lambda a, b: a + b)

        return let(scan(F.transform(rs, lambda r: r["end"]), larger), with_max)

    return let(clipped, total)
