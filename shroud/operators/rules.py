"""User token-sequence rules, all matched in one pass over a text's tokens.

A rule is a label and a list of steps; each step constrains one token
(``ORTH``, ``LOWER``, ``SHAPE``, ``IS_DIGIT``, ``IS_ALPHA``, ``IS_SPACE``,
``LENGTH``) and may be optional.  The rules table is small configuration: it
is read once and each optional step is expanded into fixed-length variants.
The steps of all variants become the bits of one number.  For each token, the
bits say which steps it could be after the tokens before it (the shift-and
method), so a token costs the same for one rule as for many.  Matching runs
in the scan stage, without a window or a shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from itertools import product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens: a run of letters; a run of ASCII digits with '/' or '.' kept inside
# when digits follow; a run of white space; any other single character.
TOKEN = regex.compile(r"(?s)\p{L}+|[0-9]+(?:[./][0-9]+)*|\p{White_Space}+|.")

MAX_RULES = 10_000

MATCH_TYPE = "array<struct<start:int,end:int,surface:string,rule:string,label:string>>"
_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("surface", pa.string()), ("rule", pa.string()), ("label", pa.string())]))


_SHAPES = {"Lu": "X", "Ll": "x", "Lt": "x", "Lm": "x", "Lo": "x", "Nd": "d"}
_LONG_RUN = regex.compile(r"([^\n\r\u0085\u2028\u2029])\1{4,}")


def shape(token: str) -> str:
    """Digits become d, upper-case letters X, other letters x; runs cut at four."""
    return _LONG_RUN.sub(r"\1\1\1\1", "".join(_SHAPES.get(unicodedata.category(c), c) for c in token))


def _all(pattern: str) -> Callable[[str], bool]:
    whole = regex.compile(f"{pattern}+")
    return lambda token: whole.fullmatch(token) is not None


# What each attribute says of a token.
ATTRIBUTES: dict[str, Callable[[str], str | int | bool]] = {
    "ORTH": str,
    "LOWER": str.lower,
    "SHAPE": shape,
    "LENGTH": len,
    "IS_DIGIT": _all(r"\p{Nd}"),
    "IS_ALPHA": _all(r"\p{L}"),
    "IS_SPACE": _all(r"\p{White_Space}"),
}


def step_values(attr: str, step: dict) -> set[str | int | bool]:
    """The values of the attribute that fit a step; a step without a value fits no token."""
    value = step.get("value")
    if attr in ("ORTH", "LOWER", "SHAPE"):
        return set(step.get("choices") or [value]) - {None}
    if value is None or attr not in ATTRIBUTES:
        return set()
    return {int(value)} if attr == "LENGTH" else {value.strip().lower() in ("true", "1", "yes")}


class _Matcher:
    """The variants of all rules, laid out one after another on the bits of a number."""

    def __init__(self, variants: list[tuple[str, str, list[dict]]]):
        # For each attribute and value, the bits of the steps that it fits.
        self.steps: dict[str, dict[str | int | bool, int]] = {}
        self.firsts, self.lasts, at = 0, 0, 0
        self.found: dict[int, tuple[int, int, str, str]] = {}
        for k, (rule_id, label, steps) in enumerate(variants):
            self.firsts |= 1 << at
            for step in steps:
                attr = (step.get("attr") or "").upper()
                for value in step_values(attr, step):
                    fitting = self.steps.setdefault(attr, {})
                    fitting[value] = fitting.get(value, 0) | 1 << at
                at += 1
            self.lasts |= 1 << at - 1
            self.found[1 << at - 1] = (k, len(steps), rule_id, label)

    def fits(self, token: str) -> int:
        """The bits of all steps that the token fits."""
        fits = 0
        for attr, fitting in self.steps.items():
            fits |= fitting.get(ATTRIBUTES[attr](token), 0)
        return fits

    def matches(self, text: str, known: dict[str, int]) -> list[dict]:
        """All matches, by variant and start; ``known`` keeps the bits of tokens seen before."""
        firsts, lasts, n = self.firsts, self.lasts, len(text)
        starts: list[int] = []
        found, state = {}, 0
        for token in TOKEN.finditer(text):
            surface = token.group()
            start, end = token.span()
            if surface == " " and start > 0 and end < n:
                continue  # a single space between two tokens is no token
            starts.append(start)
            fits = known.get(surface)
            if fits is None:
                fits = known[surface] = self.fits(surface)
            state = (state << 1 | firsts) & fits
            ended = state & lasts
            while ended:
                bit = ended & -ended
                ended ^= bit
                k, size, rule_id, label = self.found[bit]
                first = starts[-size]
                found.setdefault((rule_id, first, end, label), (k, first))
        ordered = sorted(found, key=found.get)
        return [{"start": a, "end": b, "surface": text[a:b], "rule": rule, "label": label} for rule, a, b, label in ordered]


class TokenRules:
    """A set of rules ``(rule_id, label, steps)`` ready to run on a text column."""

    def __init__(self, rules: list[tuple[str, str, list[dict]]]):
        if len(rules) > MAX_RULES:
            raise ValueError(f"{len(rules)} token rules; at most {MAX_RULES} are compiled")
        self.rules = rules

    @classmethod
    def from_dataframe(cls, table: DataFrame) -> TokenRules:
        rows = table.limit(MAX_RULES + 1).collect()
        parsed = []
        for r in sorted(rows, key=lambda r: r["rule_id"]):
            steps = [s.asDict() for s in (r["steps"] or [])]
            parsed.append((r["rule_id"], r["label"], steps))
        return cls(parsed)

    def _variants(self, steps: list[dict]) -> list[list[dict]]:
        optional = [i for i, s in enumerate(steps) if s.get("optional")]
        out = []
        for keep in product([True, False], repeat=len(optional)):
            dropped = {i for i, k in zip(optional, keep) if not k}
            variant = [s for i, s in enumerate(steps) if i not in dropped]
            if variant and variant not in out:
                out.append(variant)
        return out

    def matches(self, text: Column) -> Column:
        """All matches: ``array<struct<start,end,surface,rule,label>>``.

        Distinct by (rule, start, end); overlapping matches are all kept.
        """
        variants = [(rule_id, label, variant) for rule_id, label, steps in self.rules for variant in self._variants(steps)]

        def run(texts: pa.Array) -> pa.Array:
            matcher, known = _Matcher(variants), {}
            return pa.array([None if t is None else matcher.matches(t, known) for t in texts.to_pylist()], _ARROW_TYPE)

        return F.arrow_udf(run, MATCH_TYPE)(text)


def match_token_rules(docs: DataFrame, compiled: TokenRules) -> DataFrame:
    """doc_id, rule_id, span_start, span_end, label, surface of every match."""
    return docs.select("doc_id", F.explode(compiled.matches(F.col("text"))).alias("m")).select(
        "doc_id",
        F.col("m.rule").alias("rule_id"),
        F.col("m.start").alias("span_start"),
        F.col("m.end").alias("span_end"),
        F.col("m.label").alias("label"),
        F.col("m.surface").alias("surface"),
    )
