"""Find and mask personal data and credentials in free text.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed
rules.  Credentials have no such form, so several weak labelers vote on every
long string of letters and digits, and on whatever is assigned to a cue word:
known formats, the words in front of it and its own shape.
Expectation-maximisation works out from the vote patterns of the whole corpus
how far each labeler can be trusted, and a logistic regression learns the
resulting probabilities from the votes and the shape of a string.  Shape alone
never makes a credential, since stock codes and names of files share it.  Everything that touches text is a column
expression; only counts of patterns, whose number is fixed, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.masking import mask_ranges
from ..functions.spans import find_all, let
from ..session import stored

# Each pattern may start only where the search could start anyway (after the
# last match or outside a run of its first characters), so a very long run is
# scanned once.  Possessive repeats give the same matches without recursion.
LOCAL = r"A-Za-z0-9._%+\-"
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ \-]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9\-]+[0-9]"
PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

BASE = ["email", "ip", "card", "phone"]
KINDS = [*BASE, "secret"]

# Formats of keys and digests that services hand out.
KNOWN_FORMAT = r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr][A-Za-z0-9]{36}|AIza[A-Za-z0-9]{35}|[0-9a-f]{40}|[0-9a-f]{64})$"
CUES = ["password", "passwd", "pwd", "secret", "token", "api key", "api_key", "apikey", "access key", "credential", "passphrase"]
# What follows a cue word and = or :, with any characters: up to the closing quote or else the next blank.
# The short test of the characters before it comes first, since most places fail it.
ASSIGNED = rf"(?<=[=:]\s{{0,3}}[\"']?)(?<=(?i:{'|'.join(CUES)})[\"']?\s{{0,3}}[=:]{{1,2}}\s{{0,3}}"
ASSIGNED = rf"(?:{ASSIGNED}\")[^\"\n]++(?=\")|{ASSIGNED}')[^'\n]++(?=')|{ASSIGNED})(?!\"[^\"\n]++\"|'[^'\n]++'|[=:])\S++)"
CANDIDATE = rf"{ASSIGNED}|(?<![A-Za-z0-9])(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{{12,}}+"
HARMLESS = ["version", "isbn", "serial", "order", "invoice", "model", "part no", "commit", "http", "www."]
LABELERS = ["format", "context", "shape"]


def _digits(surface: Column) -> Column:
    return F.regexp_replace(surface, "[^0-9]", "")


def base_spans(text: Column) -> Column:
    """Fixed-rule spans as ``array<struct<start, rank, end>>``, by start and then kind.

    Per kind, matches are leftmost and don't overlap; one that fails its check
    (IP parts up to 255, Luhn and 12 to 19 digits for cards, 9 to 15 digits for
    phones) is dropped.
    """
    n = lambda s: F.length(_digits(s))
    checks = [
        (EMAIL, lambda s: F.lit(True)),
        (IP, lambda s: s.rlike(rf"^{PART}(?:\.{PART}){{3}}$")),
        (CARD, lambda s: n(s).between(12, 19) & F.call_function("luhn_check", _digits(s))),
        (PHONE, lambda s: n(s).between(9, 15)),
    ]

    def kind(rank: int, pattern: str, ok: Callable[[Column], Column]) -> Column:
        right = F.filter(find_all(text, pattern), lambda m: ok(m["surface"]))
        return F.transform(right, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")))

    return F.array_sort(F.concat(*[kind(rank, *check) for rank, check in enumerate(checks)]))


def candidates(text: Column) -> Column:
    """Strings that may be credentials, with their votes (0 against, 1 abstain, 2 for) and shape."""

    def describe(m: Column) -> Column:
        s = m["surface"]
        before = F.lower(m["before"])
        share = F.length(_digits(s)) / F.length(s)
        any_of = lambda words: F.exists(F.array(*map(F.lit, words)), lambda w: before.contains(w))
        vote = lambda yes, no: F.when(yes, 2).when(no, 0).otherwise(1)
        none = F.lit(False)
        assigned = before.rlike(rf"(?:{'|'.join(CUES)})[\"']?\s{{0,3}}[=:]{{1,2}}\s{{0,3}}[\"']?$")
        return F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            vote(s.rlike(KNOWN_FORMAT), none).alias("format"),
            vote(assigned | any_of(CUES), any_of(HARMLESS) | before.rlike(r"[/#.]$")).alias("context"),
            vote((share >= 0.15) & (F.length(s) >= 16), ~assigned & s.rlike("^(?:[A-Za-z]+[0-9]{1,4}|[0-9]{1,4}[A-Za-z]+)$")).alias("shape"),
            F.least(F.floor(F.length(s) / 8), F.lit(5)).cast("int").alias("size"),
            F.floor(share * 4).cast("int").alias("digits"),
            F.when(s.rlike("[a-z]"), F.when(s.rlike("[A-Z]"), 2).otherwise(0)).otherwise(1).alias("case"),
        )

    return F.transform(find_all(text, CANDIDATE, context=24), describe)


FEATURES = [*LABELERS, "size", "digits", "case"]


def reliabilities(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> tuple[float, np.ndarray, np.ndarray]:
    """Share of true candidates, vote tables and posteriors, by expectation-maximisation.

    ``votes`` has a row per vote pattern and ``n`` its count.  Table [k, y, v]
    is the probability that labeler k, if it doesn't abstain, votes v where the
    truth is y; an abstention says nothing.  Votes start out as right three
    times in four; one pseudo-count per cell keeps
    rare votes from becoming certain.  A vote keeps its meaning: one for a
    credential is never less likely for true ones than for others, and at most
    half of all candidates are true.
    """
    start = np.array([[0.75, 1.0, 0.25], [0.25, 1.0, 0.75]])
    tables = np.repeat(start[None], votes.shape[1], axis=0)
    prior = 0.2
    for _ in range(rounds):
        odds = np.full(len(votes), log(prior / (1 - prior)))
        for k in range(votes.shape[1]):
            odds += np.log(tables[k, 1, votes[:, k]] / tables[k, 0, votes[:, k]])
        true = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        prior = float(np.clip((true @ n + 1) / (n.sum() + 2), 0.01, 0.5))
        for k in range(votes.shape[1]):
            for y, weight in enumerate((n * (1 - true), n * true)):
                tables[k, y] = np.bincount(votes[:, k], weight, minlength=3) + 2 * start[y]
                tables[k, y] /= tables[k, y, 0] + tables[k, y, 2]
                tables[k, y, 1] = 1
            if tables[k, 1, 2] < tables[k, 0, 2] or tables[k, 1, 0] > tables[k, 0, 0]:
                tables[k] = tables[k].mean(axis=0)
    return prior, tables, true


def train(found: DataFrame) -> dict[tuple[str, int], float]:
    """Weights of the span classifier from all candidates (a row each, with ``FEATURES``).

    The intercept has the key ``("", 0)``.  Without candidates there is nothing
    to learn and the classifier says no.
    """
    rows = found.groupBy(*FEATURES).count().collect()
    if not rows:
        return {("", 0): -1.0}
    table = np.array([list(r) for r in rows], np.int64)
    n = table[:, -1].astype(float)
    _, _, true = reliabilities(table[:, : len(LABELERS)], n)
    names = sorted({(f, int(v)) for k, f in enumerate(FEATURES) for v in table[:, k]})
    x = np.array([[1.0, *(float(r[FEATURES.index(f)] == v) for f, v in names)] for r in table])
    # Newton's method on the logistic loss against the posteriors, with a small ridge.
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (p - true)) + 0.1 * w
        bend = (x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w - np.linalg.solve(bend, slope)
    return dict(zip([("", 0), *names], map(float, w)))


def _chosen(found: Column, weights: dict[tuple[str, int], float], least: float) -> Column:
    """The candidates whose probability is at least ``least`` and that more than their shape speaks for, as spans."""

    def odds(c: Column) -> Column:
        total = F.lit(weights[("", 0)])
        for f in FEATURES:
            known = [(v, w) for (g, v), w in weights.items() if g == f]
            if known:
                total = total + F.coalesce(F.get(F.array(*[F.lit(dict(known).get(v, 0.0)) for v in range(max(known)[0] + 1)]), c[f]), F.lit(0.0))
        return total

    return F.transform(
        F.filter(found, lambda c: ((c["format"] == 2) | (c["context"] == 2)) & (odds(c) >= log(least / (1 - least)))),
        lambda c: F.struct(c["start"].alias("start"), F.lit(len(BASE)).alias("rank"), c["end"].alias("end")),
    )


def _with_added(base: Column, more: Column) -> Column:
    """Base spans and those added ones that reach beyond each of them, in order."""
    free = F.filter(more, lambda c: ~F.exists(base, lambda b: (b["start"] <= c["start"]) & (c["end"] <= b["end"])))
    return F.array_sort(F.concat(base, free))


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` per row of ``docs``.

    Both are arrays of ``start``, ``rank`` (the place in ``KINDS``) and
    ``end``, in code points, end exclusive.  ``base`` has the spans of fixed
    rules; ``spans`` has them and the credentials.  A missing or empty text has
    none; repeated rows each give a row; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = stored(docs.select("doc_id", base_spans(text).alias("base"), candidates(text).alias("more")), "personal-data")
    weights = train(found.select(F.explode("more").alias("c")).select("c.*"))
    return found.select("doc_id", "base", _with_added(F.col("base"), _chosen(F.col("more"), weights, least)).alias("spans"))


def mask_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Replace every found span in ``text`` by as many block characters; other columns stay."""
    text = F.col("text")
    weights = train(docs.select(F.explode(candidates(text)).alias("c")).select("c.*"))
    spans = let(base_spans(text), lambda b: _with_added(b, _chosen(candidates(text), weights, least)))
    return docs.withColumn("text", mask_ranges(text, spans)).select(docs.columns)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
