"""Length-preserving masks, as column expressions.

Two strategies, matching the two ways a recogniser's output is applied:

* :func:`mask_surfaces` replaces every occurrence of each found string, in
  the given order (later strings see earlier masks).
* :func:`mask_ranges` masks exactly a set of offset ranges.  Ranges are
  sorted, a running maximum of their ends is taken with a prefix scan, and
  the result is assembled once from text gaps and block runs, so the cost is
  linear in the text instead of one copy per range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .search import struct_tuples
from .spans import BLOCK, larger, let, scan, slice_text


def blocks(n: Column) -> Column:
    """A run of ``n`` block characters (empty for n <= 0)."""
    return F.repeat(F.lit(BLOCK), F.greatest(n, F.lit(0)))


def mask_surfaces(text: Column, surfaces: Column) -> Column:
    """Replace every occurrence of each string of ``surfaces``, in order.

    Occurrences are found left to right without overlap, case-sensitively and
    inside words too; each becomes as many blocks as it has code points.
    Repeated strings are dropped first unless one holds a block character
    (only then can an earlier mask create a new occurrence of it).
    """
    return _masked(text, surfaces, lambda found: found.to_pylist(), with_masks)


def with_masks(text: str, surfaces: Iterable[str | None]) -> str:
    """One text with the masks of :func:`mask_surfaces`."""
    found = [s for s in surfaces if s]
    for s in found if any(BLOCK in s for s in found) else dict.fromkeys(found):
        text = text.replace(s, BLOCK * len(s))
    return text


def _masked(text: Column, found: Column, rows: Callable[[pa.Array], list], mask: Callable[[str, list], str]) -> Column:
    def run(texts: pa.Array, founds: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), rows(founds))
        return pa.array([None if t is None or f is None else mask(t, f) if f else t for t, f in pairs], pa.string())

    return F.arrow_udf(run, "string")(text, found)


def mask_many_ranges(text: Column, ranges: Column) -> Column:
    """:func:`mask_ranges` for texts with any number of ranges, outside of lambdas."""

    def mask(text: str, found: list[tuple]) -> str:
        pieces, at = [], 0
        clamped = ((max(start or 0, 0), len(text) if end is None else min(end, len(text))) for start, end in found)
        for start, end in sorted(r for r in clamped if r[0] < r[1]):
            if end > at:
                pieces += text[at:start], BLOCK * (end - max(start, at))
                at = end
        return "".join(pieces) + text[at:]

    return _masked(text, F.transform(ranges, lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))), struct_tuples, mask)


def mask_ranges(text: Column, ranges: Column) -> Column:
    """Mask every position covered by ``ranges`` (structs with start, end).

    Ranges are clamped to the text; empty or reversed ranges do nothing;
    overlapping and nested ranges are fine.  NULL text stays NULL.
    """
    return let(F.length(text), lambda n: _mask_ranges(text, n, ranges))


def _mask_ranges(text: Column, n: Column, ranges: Column) -> Column:
    clamped = F.transform(
        ranges,
        lambda r: F.struct(
            F.greatest(r["start"], F.lit(0)).alias("start"),
            F.least(r["end"], n).alias("end"),
        ),
    )
    valid = F.sort_array(F.filter(clamped, lambda r: r["start"] < r["end"]))

    def assemble(rs: Column) -> Column:
        def with_max(ends_max: Column) -> Column:
            pieces = F.transform(
                rs,
                lambda r, i: let(
                    F.when(i > 0, F.get(ends_max, i - 1)).otherwise(F.lit(0)),
                    lambda prev: F.concat(
                        slice_text(text, prev, r["start"]),
                        blocks(F.greatest(r["end"], prev) - F.greatest(r["start"], prev)),
                    ),
                ),
            )
            last = F.coalesce(F.get(ends_max, F.size(rs) - 1), F.lit(0))
            return F.concat(F.array_join(pieces, ""), slice_text(text, last, n))

        return let(scan(F.transform(rs, lambda r: r["end"]), larger), with_max)

    return let(valid, lambda v: F.when(F.size(v) == 0, text).otherwise(assemble(v)))


def count_blocks(text: Column) -> Column:
    """Number of block characters in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(BLOCK), F.lit("")))


def newly_masked(text: Column, redacted: Column) -> Column:
    """Positions where ``redacted`` holds a block and ``text`` does not.

    Masking only ever turns characters into blocks, so every block of the
    input is still a block in the output and the difference of the counts is
    the number of newly masked positions.
    """
    return count_blocks(redacted) - count_blocks(text)


def replace_ranges(text: Column, ranges: Column) -> Column:
    """Put each range's ``new`` text in its place; ranges are sorted by start and don't overlap."""
    gap = lambda i: F.when(i > 0, F.get(ranges, i - 1)["end"]).otherwise(F.lit(0))
    pieces = F.transform(ranges, lambda r, i: F.concat(slice_text(text, gap(i), r["start"]), r["new"]))
    last = F.coalesce(F.get(ranges, F.size(ranges) - 1)["end"], F.lit(0))
    return F.concat(F.array_join(pieces, ""), slice_text(text, last, F.length(text)))
