"""URL rules checked through Bloom filter cascades.

A Bloom filter says yes to every listed key and, wrongly, to a few others.
All keys that the pages can ask for are known beforehand, so a second filter
lists those wrong answers, a third the listed keys that the second wrongly
holds, and so on until no wrong answer is left.  The cascade is a few bits
per listed key and exact for these pages, and no page takes part in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log, log2, sqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


class Level(NamedTuple):
    bits: np.ndarray
    size: int
    probes: int
    number: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the 64-bit key hashes this filter says yes to."""
        yes = np.ones(len(hashes), bool)
        for at in _positions(hashes, self):
            yes &= (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return yes


def _positions(hashes: np.ndarray, level: Level) -> Iterator[np.ndarray]:
    # Each level mixes its number into the hash: keys that collide on one level part on the next.
    mixed = hashes ^ np.uint64((level.number + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    low, high = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    for k in range(level.probes):
        yield (low + np.uint64(k) * high) % np.uint64(level.size)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min(i for i in (rest.find("?"), rest.find("#"), len(rest)) if i >= 0)
    host, slash, path = rest[:end].partition("/")
    return host.encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "surrogatepass"), slash + path


def keys(host: str, path: str, labels: int, depth: int) -> list[str]:
    """Every rule that could fit a URL: a host suffix and a path up to a slash, longest first.

    ``labels`` and ``depth`` are the most host labels and slashes of any rule.
    """
    names = host.rsplit(".", labels)[-labels:] if labels else []
    hosts = [".".join(names[i:]) for i in range(len(names))]
    ends = []
    at = path.find("/")
    while at >= 0 and len(ends) < depth:
        ends.append(at + 1)
        at = path.find("/", at + 1)
    return sorted((h + path[:e] for h in hosts for e in ends), key=len, reverse=True)


def _hash(key: str) -> int:
    return xxhash.xxh64_intdigest(key.encode("utf-8", "surrogatepass"), 42)


def cascade(known: DataFrame) -> list[Level]:
    """Filters for the rows of ``known`` (``h`` long, ``listed`` boolean) that are listed, exact on all its rows.

    A filter takes at most 93 bits per listed key, whatever the number of
    other keys: it is never much larger than the list itself.
    """
    levels: list[Level] = []
    inside, outside = known.where("listed"), known.where("not listed")
    while n := inside.count():
        others = max(outside.count(), 1)
        share = min(0.5, n / others / sqrt(2)) if not levels else 0.5
        size = max(64, ceil(n * log2(1 / share) / log(2)))
        level = Level(np.zeros(size // 64 + 1, np.uint64), size, max(1, round(log2(1 / share))), len(levels))
        for word, bits in inside.select("h").mapInArrow(_words(level), "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits")).toLocalIterator():
            level.bits[word] = np.uint64(bits & (1 << 64) - 1)
        levels.append(level)
        inside, outside = stored(outside.where(_holds(level)), "false-positives"), inside
    return levels


def _words(level: Level) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The 64-bit words of the filter in which the keys of a batch set bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.concatenate(list(_positions(batch.column(0).to_numpy().view(np.uint64), level)))
            words, where = np.unique(at >> np.uint64(6), return_inverse=True)
            bits = np.zeros(len(words), np.uint64)
            np.bitwise_or.at(bits, where, np.uint64(1) << (at & np.uint64(63)))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(bits.view(np.int64))], ["word", "bits"])

    return run


def _holds(level: Level) -> Column:
    def run(h: pd.Series) -> pd.Series:
        return pd.Series(level.holds(h.to_numpy().view(np.uint64)))

    return F.pandas_udf(run, "boolean")("h")


def listed(levels: list[Level], hashes: np.ndarray) -> np.ndarray:
    """Which keys the cascade lists: the first filter that says no decides."""
    answer = np.zeros(len(hashes), bool)
    left = np.arange(len(hashes))
    for k, level in enumerate(levels):
        left = left[level.holds(hashes[left])]
        answer[left] = k % 2 == 0
    return answer


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id") -> DataFrame:
    """Decide every URL by the longest fitting rule; without one it is allowed.

    ``rules`` maps host and path, such as ``example.com/en/``, to ``allow`` or
    ``block``; a path ends in a slash.  A rule fits its host, all subdomains
    and all paths that begin with its own.  Returns ``key``, ``host``,
    ``path``, ``rule`` (null without one) and ``verdict`` per row of
    ``pages``, repeated rows included.  A missing URL, or one without
    ``://``, has an empty host and path and is allowed.
    """
    spark = pages.sparkSession
    if bad := [r for r in rules if not r.partition("/")[1] or not r.endswith("/")]:
        raise ValueError(f"rules without a closing slash: {bad[:3]}")
    labels = max((r.partition("/")[0].count(".") + 1 for r in rules), default=0)
    depth = max((r.count("/") for r in rules), default=0)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = {_hash(k) for u in batch.column(0).unique() for k in keys(*split_url(u.as_py()), labels, depth)}
            yield pa.RecordBatch.from_arrays([pa.array(np.fromiter(asked, np.uint64, len(asked)).view(np.int64))], ["h"])

    asked = pages.select("url").mapInArrow(ask, "h bigint").distinct()
    cascades = {}
    for verdict in ("allow", "block"):
        own = spark.createDataFrame([(r,) for r, v in rules.items() if v == verdict], "rule string").select(F.xxhash64("rule").alias("h"))
        known = asked.withColumn("listed", F.lit(False)).union(own.withColumn("listed", F.lit(True)))
        cascades[verdict] = cascade(stored(known.groupBy("h").agg(F.bool_or("listed").alias("listed")), "url-keys"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(u) for u in batch.column(1).to_pylist()]
            asked = [keys(*p, labels, depth) for p in parts]
            flat = np.array([_hash(k) for some in asked for k in some], np.uint64)
            found = {v: listed(levels, flat) for v, levels in cascades.items()}
            out, at = [], 0
            for some in asked:
                hits = ((k, v) for i, k in enumerate(some, at) for v in found if found[v][i])
                out.append(next(hits, (None, "allow")))
                at += len(some)
            columns = [*zip(*parts), *zip(*out)] if parts else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)], [key, "host", "path", "rule", "verdict"])

    kind = pages.schema[key].dataType.simpleString()
    return pages.select(key, "url").mapInArrow(run, f"{key} {kind}, host string, path string, rule string, verdict string")
