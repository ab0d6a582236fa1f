"""Column expressions for finding spans of text and reasoning about them.

Every offset is a 0-based, end-exclusive count of code points, which is what
Spark's ``length`` and ``substring`` count as well.  All helpers build
JVM-side expressions (no Python UDF), so they stay inside the scan stage and
never move text between tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: a letter of any script, a decimal digit or the underscore.
WORD = r"[\p{L}\p{Nd}_]"
# Zero-width tests built on WORD; Java's own \b differs between JDK releases.
NOT_AFTER_WORD = rf"(?<!{WORD})"
NOT_BEFORE_WORD = rf"(?!{WORD})"
BOUNDARY = rf"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"

BLOCK = "█"

SPAN_TYPE = "array<struct<start:int,end:int,surface:string>>"
_MARK = "\u0000"

def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    Referring to the same sub-expression twice in a Catalyst expression tree
    evaluates it twice; binding it through a one-element ``transform`` keeps
    the work (a regex scan, a sort) to a single evaluation.
    """
    return F.get(F.transform(F.array(value), body), 0)


def scan(
    arr: Column,
    op: Callable[[Column, Column], Column] = lambda a, b: a + b,
    zero: Column | None = None,
) -> Column:
    """Inclusive prefix scan of an int array with an associative ``op``.

    The array is cut into about sqrt(n) blocks of about sqrt(n) elements;
    block totals and their running totals are folded once, and each element
    folds only the part of its own block before it.  That costs O(n^1.5)
    element operations (instead of the O(n^2) of refolding every prefix)
    while keeping the expression shallow: a fixed number of nested lambdas,
    whatever the array size.  ``zero`` is the identity of ``op`` (0 for a
    sum); pass the smallest value for a running maximum.
    """
    zero = F.lit(0) if zero is None else zero

    def blocked(a: Column) -> Column:
        n = F.size(a)
        size = F.greatest(F.lit(1), F.ceil(F.sqrt(n)).cast("int"))
        n_blocks = F.ceil(n / size).cast("int")

        def fold(values: Column) -> Column:
            return F.aggregate(values, zero, op)

        totals = F.transform(F.sequence(F.lit(0), n_blocks - 1), lambda b: fold(F.slice(a, b * size + 1, size)))

        def with_totals(tot: Column) -> Column:
            before = F.transform(F.sequence(F.lit(0), n_blocks - 1), lambda b: fold(F.slice(tot, 1, b)))

            def with_before(pre: Column) -> Column:
                def element(x: Column, i: Column) -> Column:
                    b = (i / size).cast("int")
                    return op(F.get(pre, b), fold(F.slice(a, b * size + 1, i - b * size + 1)))

                return F.transform(a, element)

            return let(before, with_before)

        return F.when(n == 0, a).otherwise(let(totals, with_totals))

    return let(arr, blocked)


def larger(a: Column, b: Column) -> Column:
    """The greater of two values, as a two-argument function for :func:`scan`."""
    return F.greatest(a, b)


def find_all(text: Column, pattern: str | Column, context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` with code-point offsets.

    Returns ``array<struct<start:int, end:int, surface:string>>`` in text
    order.  One ``regexp_replace`` wraps every match in NUL markers and a
    single-character ``split`` cuts the text into gap, match, ..., gap; the
    offsets are a prefix sum of the piece lengths.  (A text that already
    holds NUL is cut with ``split`` and ``regexp_extract_all`` instead.)  The
    pattern must not match the empty string; it may be a column, with a pattern
    per row.  NULL text gives NULL.  With ``context``, each match also has
    ``before``: up to that many characters in front of it, which reach back to
    the end of the match before the last one at most.
    """

    def from_pieces(pieces: Column) -> Column:
        # pieces alternate: gap, match, gap, match, ..., gap.
        def build(ends: Column) -> Column:
            n_matches = ((F.size(pieces) - 1) / 2).cast("int")
            return F.transform(
                F.sequence(F.lit(0), n_matches - 1),
                lambda k: F.struct(
                    F.get(ends, 2 * k).cast("int").alias("start"),
                    F.get(ends, 2 * k + 1).cast("int").alias("end"),
                    F.get(pieces, 2 * k + 1).alias("surface"),
                    *([near(k).alias("before")] if context else []),
                ),
            )

        def near(k: Column) -> Column:
            return F.right(F.array_join(F.slice(pieces, F.greatest(2 * k - 1, F.lit(1)), F.least(2 * k + 1, F.lit(3))), ""), F.lit(context))

        return F.when(F.size(pieces) <= 1, F.array().cast(SPAN_TYPE.replace("surface:string", "surface:string,before:string") if context else SPAN_TYPE)).otherwise(
            let(scan(F.transform(pieces, lambda s: F.length(s))), build)
        )

    # One regex pass: wrap every match in NUL markers, then split on NUL.
    marked = F.split(F.regexp_replace(text, pattern, _MARK + "$0" + _MARK), _MARK, -1)
    # A text that itself holds NUL takes two passes (gaps, then matches),
    # interleaved into the same gap, match, ..., gap layout.
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    interleaved = let(
        found,
        lambda f: F.flatten(
            F.transform(gaps, lambda g, i: F.when(i < F.size(f), F.array(g, F.get(f, i))).otherwise(F.array(g)))
        ),
    )
    pieces = F.when(text.contains(_MARK), interleaved).otherwise(marked)
    return F.when(text.isNotNull(), let(pieces, from_pieces))


def trie_alternation(words: list[str]) -> str:
    """A regex alternation of ``words`` shaped as a prefix tree.

    Optional tails are greedy, so where several words fit at one place the
    longest is tried first; a tree rejects a wrong character after one
    comparison instead of one per word.  Characters other than letters,
    digits and _ are escaped.
    """

    def esc(c: str) -> str:
        return c if (c.isalnum() or c == "_") else "\\" + c if c.isascii() else c

    heads: dict[str, list[str]] = {}
    for w in words:
        if w:
            heads.setdefault(w[0], []).append(w[1:])
    if not heads:
        return ""
    branches = [esc(head) + trie_alternation(tails) for head, tails in sorted(heads.items())]
    body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
    return f"(?:{body})?" if "" in words else body


def slice_text(text: Column, start: Column, end: Column) -> Column:
    """Code points ``[start, end)`` of ``text`` (0-based, clamped)."""
    s = F.greatest(start, F.lit(0))
    return F.substring(text, s + 1, F.greatest(end - s, F.lit(0)))


def overlaps(a: Column, b: Column) -> Column:
    """True when two span structs share at least one position."""
    return (a["start"] < b["end"]) & (b["start"] < a["end"])
