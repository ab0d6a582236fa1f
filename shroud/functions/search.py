"""Functions that go through a whole text once, applied to Arrow batches inside the tasks.

Long mails hold thousands of spans.  Reading a Spark string at an offset walks
there from its beginning, so a text with many spans would be walked through as
many times; a Python string is read at any offset at once.  Offsets are
0-based, end-exclusive code points, as everywhere.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .spans import WORD, trie_alternation

_ARROW = {"int": pa.int32(), "string": pa.string()}


@cache
def _other_numbers() -> str:
    """Character ranges that Python's ``\\w`` holds beyond letters, decimal digits and the underscore."""
    ranges: list[list[int]] = []
    for i in range(sys.maxunicode + 1):
        c = chr(i)
        if c.isnumeric() and not c.isalpha() and not c.isdecimal():
            if ranges and ranges[-1][1] == i - 1:
                ranges[-1][1] = i
            else:
                ranges.append([i, i])
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in ranges)


@cache
def compiled(pattern: str) -> re.Pattern:
    """A pattern written for Spark, with the same meaning in Python."""
    word, letter = rf"[^\W{_other_numbers()}]", rf"[^\W\d_{_other_numbers()}]"
    # The long classes are tried only where the short ones, which hold most characters, don't fit.
    for java, python in (
        (WORD + "*", f"(?:[0-9A-Za-z_]+|{word})*+"),
        (WORD, f"(?:[0-9A-Za-z_]|{word})"),
        (r"\p{L}*", f"(?:[A-Za-z]+|{letter})*+"),
        (r"\p{L}+", f"(?:[A-Za-z]+|{letter})++"),
        (r"\p{L}", f"(?:[A-Za-z]|{letter})"),
        (r"\s", r"[ \t\n\x0b\f\r]"),
        ("(?i:", "(?ai:"),
    ):
        pattern = pattern.replace(java, python)
    return re.compile(re.sub(r"(?<!\\W)\\d", "[0-9]", pattern))


def struct_lists(rows: list[list[tuple] | None], fields: dict[str, str]) -> pa.ListArray:
    """One list of structs per row; a missing row stays missing."""
    flat = [s for row in rows if row for s in row]
    columns = zip(*flat) if flat else [()] * len(fields)
    values = [pa.array(c, _ARROW[kind]) for c, kind in zip(columns, fields.values())]
    ends, at = [], 0
    for row in rows:
        ends.append(None if row is None else at)
        at += len(row or ())
    return pa.ListArray.from_arrays(pa.array([*ends, at], pa.int32()), pa.StructArray.from_arrays(values, list(fields)))


def struct_tuples(lists: pa.ListArray) -> list[list[tuple] | None]:
    """The structs of each row's list as tuples; a missing row stays missing."""
    values = list(zip(*(column.to_pylist() for column in lists.values.flatten())))
    ends = lists.offsets.to_pylist()
    return [values[a:b] if there else None for a, b, there in zip(ends, ends[1:], lists.is_valid().to_pylist())]


def spans_in(text: Column, find: Callable[[str], Iterable[tuple]], fields: dict[str, str]) -> Column:
    """``find`` applied to every text: an array of structs with ``fields`` (name and type); NULL for NULL."""

    def run(texts: pa.Array) -> pa.Array:
        return struct_lists([None if t is None else list(find(t)) for t in texts.to_pylist()], fields)

    return F.arrow_udf(run, f"array<struct<{','.join(f'{name}:{kind}' for name, kind in fields.items())}>>")(text)


SPAN = {"start": "int", "end": "int", "surface": "string"}


def find_matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of one pattern: ``array<struct<start,end,surface>>``."""
    shape = compiled(pattern)
    return spans_in(text, lambda t: ((*m.span(), m[0]) for m in shape.finditer(t)), SPAN)


def word_finder(words: Collection[str], kind: str = WORD) -> Callable[[str], Iterator[re.Match]]:
    """A function that finds ``words`` where each stands as a whole run of characters of one ``kind``."""
    # Few places of a text begin like one of the words, so little of it is cut out and looked up.
    heads = trie_alternation(sorted({w[:3] for w in words}))
    run, inside = compiled(f"{heads}{kind}*"), compiled(kind)

    def find(text: str) -> Iterator[re.Match]:
        for m in run.finditer(text) if heads else ():
            if m[0] in words and not (m.start() and inside.match(text, m.start() - 1)):
                yield m

    return find


def anchored(shape: re.Pattern, text: str, starts: list[int]) -> Iterator[re.Match]:
    """Leftmost non-overlapping matches that begin at one of the ``starts``, which are in order."""
    end = 0
    for start in starts:
        if start >= end and (m := shape.match(text, start)):
            end = m.end()
            yield m
