"""Find benchmark questions and answers inside training documents.

All windows of the benchmark texts go into one Aho-Corasick automaton over
word numbers, so each document is scanned once, whatever the number of items.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digits, ASCII letters (A-Z lower-cased) and everything beyond ASCII belong to words.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Matches(NamedTuple):
    """What one text shares with the benchmark."""

    n_words: int
    runs: list[tuple[int, int]]
    """Word ranges covered by windows, in order and apart from each other."""
    items: list[str]

    @property
    def n_hit(self) -> int:
        return sum(b - a for a, b in self.runs)


class Scanner:
    """The automaton over the windows of all items; built once per Python worker."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = text.translate(NORMAL).split()
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                found.setdefault(ids[at : at + window], set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for ids, names in found.items():
            self.automaton.add_word(ids, (len(ids), names))
        self.empty = not found
        if found:
            self.automaton.make_automaton()

    def scan(self, text: bytes | None) -> Matches:
        """Matches of one UTF-8 text; a missing text has no words."""
        words = (text or b"").translate(NORMAL).split()
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        if words and not self.empty:
            for last, (size, names) in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
                items |= names
                start, end = last + 1 - size, last + 1
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append((start, end))
        return Matches(len(words), runs, sorted(items))


_made: dict[str, Scanner] = {}


def _scanner_of(benchmark: DataFrame, window: int, most_bytes: int):
    """A function that returns the worker's scanner; the items travel with it once."""
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"the benchmark texts have {size} bytes; the limit is {most_bytes}: scan for them in parts")
    sent = benchmark.sparkSession.sparkContext.broadcast([(i, bytes(t)) for i, t in items.distinct().collect()])
    name = uuid.uuid4().hex

    def get() -> Scanner:
        # Workers outlive tasks: the module keeps the last scanner of each.
        if name not in _made:
            _made.clear()
            _made[name] = Scanner(sent.value, window)
        return _made[name]

    return get


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, most_bytes: int = 1 << 26) -> DataFrame:
    """Per row of ``docs``, the words inside any occurrence of a benchmark window.

    A window is ``window`` consecutive words of an item, or the whole item if
    it has fewer.  Returns ``doc_id``, ``n_words``, ``n_hit``, ``items`` (ids
    as strings, sorted), ``spans`` (code-point offsets of the hit passages in
    the original text, end exclusive) and ``contaminated`` (hit words are at
    least one in twenty).  A missing or empty text has no words and is clean;
    repeated rows each give a row; an item without an id is named ``""``.
    ``most_bytes`` bounds the benchmark texts, which every worker holds.
    """
    scanner = _scanner_of(benchmark, window, most_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, spans = [], []
            for value in batch.column(1):
                text = value.as_py()
                found.append(scanner().scan(text))
                places = []
                if found[-1].runs:
                    words = [m.span() for m in WORD.finditer(text.decode("utf-8", "replace"))]
                    places = [{"start": words[a][0], "end": words[b - 1][1]} for a, b in found[-1].runs]
                spans.append(places)
            columns = [pa.array([m.n_words for m in found], pa.int64()), pa.array([m.n_hit for m in found], pa.int64())]
            columns += [pa.array([m.items for m in found], pa.list_(pa.string())), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_hit", "items", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:int,end:int>>"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, shape).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def is_contaminated(text: Column, benchmark: DataFrame, window: int = 13, most_bytes: int = 1 << 26) -> Column:
    """The same verdict as a column, to filter documents where they are read."""
    scanner = _scanner_of(benchmark, window, most_bytes)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [scanner().scan(t.as_py()) for t in batch]
            yield pa.array([m.n_hit > 0 and 20 * m.n_hit >= m.n_words for m in found], pa.bool_())

    return F.arrow_udf(run, "boolean")(text.cast("binary"))


def items_digest(items: Column) -> Column:
    """SHA-256 of the item ids, joined by commas."""
    return F.sha2(F.array_join(items, ","), 256)
