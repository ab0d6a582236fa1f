"""Heuristic quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy is only a bit mask: a new version of
a policy, or the effect of leaving a rule out, needs no second look at text.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 8
SYMBOLS = b"#*$%&|<>"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capital", "n_letters", "n_marks", "n_stutters"]

# Rule k owns bit k.  A condition is true where the document fails the rule.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines",
    "capitals": "n_letters >= 20 and 2 * n_capital > n_letters",
    "exclamations": "n_marks >= 5 and 4 * n_marks > n_words",
    "stutters": "n_words >= 20 and 4 * n_stutters > n_words",
}

# Each version of the policy lists the rules that reject a document.
POLICIES = {
    "base": ["too_few_words", "repeated_passages"],
    "2024-1": ["too_few_words", "repeated_passages", "long_words", "many_symbols"],
    "2024-2": list(RULES),
}


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def measure(text: bytes | None) -> list[int]:
    """The measurements of one UTF-8 text, in the order of ``MEASURES``; a missing text is empty."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = text.decode("utf-8", "replace")
    lower = sum(map(str.islower, letters))
    upper = sum(map(str.isupper, letters))
    return [
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        sum(text.count(bytes([c])) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        upper,
        upper + lower,
        text.count(b"!"),
        sum(map(eq, words, words[1:])),
    ]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    # Runs of 2, 4 and 8 words get numbers of their own, so equal numbers mean equal words.
    size = 1
    while size < window:
        _, ids = np.unique(ids[:-size] * (ids.max() + 1) + ids[size:], return_inverse=True)
        size *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed``, the bits of the failed rules, per row of ``docs``.

    Other columns are ignored and repeated rows each give a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["doc_id", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{m} bigint" for m in MEASURES)
    out = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {kind}, {fields}")
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return out.withColumn("failed", sum(bits[1:], bits[0]).cast("bigint"))


def judge(entries: DataFrame, policy: str = "2024-2") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to ledger entries, for one version of the policy."""
    hit = lambda version: F.col("failed").bitwiseAND(F.lit(mask(POLICIES[version]))) != 0
    return entries.withColumn("base_failed", hit("base")).withColumn("kept", ~hit("base") & ~hit(policy))


def ablation(entries: DataFrame) -> DataFrame:
    """What each rule adds to each policy: documents it fails, and those that only it rejects.

    Counts distinct failure patterns first (at most one per set of rules), so
    the table of documents is read once for all policies.
    """
    patterns = entries.groupBy("failed").agg(F.count("*").alias("n"))
    choices = [
        F.struct(F.lit(version).alias("policy"), F.lit(rule).alias("rule"), F.lit(mask(rules)).alias("all"), F.lit(mask([rule])).alias("one"))
        for version, rules in POLICIES.items()
        for rule in rules
    ]
    rows = patterns.withColumn("c", F.explode(F.array(*choices))).select("n", "c.*", "failed")
    rejected = F.col("failed").bitwiseAND(F.col("all"))
    return rows.groupBy("policy", "rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("one")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(rejected == F.col("one"), F.col("n")).otherwise(0)).alias("n_only_this"),
    )
