"""Periodic runs of words: stretches that repeat one sequence of words at least twice.

A square is a word sequence followed by itself.  Where it can't be rotated to
the right, its two halves lie in different children of the interval of the
suffix array whose common prefix has the length of a half.  So for each
interval, the suffixes of the smaller children look for the suffix one half
further on or back; the inverse suffix array tells whether it lies in another
child.  Each square found is then rotated to the left as far as it goes, which
gives its run.  Many documents share one suffix array: their words count as
different, so nothing is found across documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Words in one suffix array, unless one document has more.
WORDS = 1 << 19
# Suffixes looked at together.
BLOCK = 1 << 20


def _levels(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until all differ."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = _group_starts(codes[order])
    levels, width = [rank], 1
    left = order[_repeated(rank[order])]
    while len(left):
        after = np.where(left + width < n, rank[np.minimum(left + width, n - 1)], -1)
        key = rank[left] * (n + 1) + after + 1
        by = np.argsort(key)
        left, key = left[by], key[by]
        old = rank[left]
        rank = rank.copy()
        rank[left] = old + _group_starts(key) - _group_starts(old)
        levels.append(rank)
        left = left[_repeated(key)]
        width *= 2
    return levels


def _group_starts(values: np.ndarray) -> np.ndarray:
    """For sorted values, the place where the group of each begins."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(first, np.arange(len(values)), 0))


def _repeated(values: np.ndarray) -> np.ndarray:
    """For sorted values, which of them occur more than once."""
    same = np.concatenate(([False], values[1:] == values[:-1], [False]))
    return same[1:] | same[:-1]


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words agree from a and b on, or before them."""
    n, total = len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = (a - total - (1 << k), b - total - (1 << k)) if back else (a + total, b + total)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        total += (inside & (levels[k][np.where(inside, x, 0)] == levels[k][np.where(inside, y, 0)])).astype(np.int64) << k
    return total


def _splits(lcp: np.ndarray, shallowest: int) -> np.ndarray:
    """Rows of first, split, depth and end: where the suffixes of an interval part into children.

    ``lcp[i]`` is the common prefix of the suffixes ranked i - 1 and i.  An
    interval with more than two children parts once for each further child.
    """
    at = np.flatnonzero(lcp >= shallowest)
    found, open_, before, last = [], [], 0, -1
    for i, depth in zip(at.tolist(), lcp[at].tolist()):
        if i != last + 1:
            found += [(*split, last + 1) for split in open_]
            open_, before = [], i - 1
        while open_ and open_[-1][2] > depth:
            found.append((*open_.pop(), i))
        open_.append((open_[-1][1] if open_ else before, i, depth))
        last = i
    found += [(*split, last + 1) for split in open_]
    return np.array(found, np.int64).reshape(-1, 4)


def find_runs(codes: np.ndarray, shortest: int) -> np.ndarray:
    """All runs of at least ``shortest`` codes: rows of start, length and smallest period, in this order.

    Every run of length L and period q has a multiple d of q with
    L / 4 < d <= L / 2, and its last 2d words are a square that can't be
    rotated to the right.  So intervals of up to a quarter of ``shortest``
    words are left out; a period that short is found from its multiple.
    """
    if len(codes) < shortest:
        return np.zeros((0, 3), np.int64)
    levels = _levels(codes)
    place = levels[-1]
    suffix = np.argsort(place)
    lcp = np.zeros(len(codes), np.int64)
    lcp[1:] = _common(levels, suffix[:-1], suffix[1:])
    shallowest = shortest // 4 + 1
    first, split, depth, end = _splits(lcp, shallowest).T
    # The smaller side asks; its partner must lie on the other side.
    left = split - first <= end - split
    begin, size = np.where(left, first, split), np.minimum(split - first, end - split)
    low, high = np.where(left, split, first), np.where(left, end, split)
    squares = [np.zeros((2, 0), np.int64)]
    ends = np.cumsum(size)
    a = 0
    while a < len(size):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] - size[a] + BLOCK, "right")))
        which = np.repeat(np.arange(a, b), size[a:b])
        at = suffix[begin[which] + np.arange(len(which)) - np.repeat(ends[a:b] - size[a:b] - (ends[a] - size[a]), size[a:b])]
        for step in (depth[which], -depth[which]):
            partner = at + step
            there = (partner >= 0) & (partner < len(codes))
            ranks = place[np.where(there, partner, 0)]
            hit = there & (ranks >= low[which]) & (ranks < high[which])
            squares.append(np.stack((np.minimum(at, partner)[hit], depth[which][hit])))
        a = b
    start, half = np.concatenate(squares, axis=1)
    stop = start + 2 * half
    start = start - _common(levels, start, start + half, back=True)
    order = np.lexsort((half, stop, start))
    start, stop, half = start[order], stop[order], half[order]
    # Multiples of a period give the same run again; the smallest comes first.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    keep = new & (stop - start >= shortest)
    start, stop, period = start[keep], stop[keep], half[keep]
    for q in range(min(shallowest - 1, shortest), 0, -1):
        period = np.where(_common(levels, start, start + q) >= stop - start - q, q, period)
    runs = np.stack((start, stop - start, period), axis=1)
    return runs[np.lexsort((period, start))]


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Runs of at least ``shortest`` words in every text, and the text without their repeats.

    Words end at ASCII white space.  A run has a smallest period q, is at
    least 2q long and can't be extended on either side.  Returns per row of
    ``docs``: ``doc_id``, ``runs`` (array of ``start``, ``length``,
    ``period`` in words, by start and then period) and ``collapsed``, the
    words joined by one space, without those that any run holds after its
    first period.  A missing or empty text has no runs and an empty
    ``collapsed``.  Repeated rows each give a row; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, rows, total = [], 0, 0
            for text in batch.column(1):
                some = (text.as_py() or b"").split()
                if words and total + len(some) > WORDS:
                    yield _described(batch.column(0).slice(rows, len(words)), words, shortest)
                    rows, words, total = rows + len(words), [], 0
                words.append(some)
                total += len(some)
            if words:
                yield _described(batch.column(0).slice(rows, len(words)), words, shortest)

    out = f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return docs.selectExpr("doc_id", "cast(text as binary)").mapInArrow(run, out)


def _described(ids: pa.Array, words: list[list[bytes]], shortest: int) -> pa.RecordBatch:
    flat = pa.array([w for some in words for w in some], pa.binary()).dictionary_encode()
    ends = np.cumsum([0, *map(len, words)])
    doc = np.repeat(np.arange(len(words)), np.diff(ends))
    codes = flat.indices.to_numpy().astype(np.int64) + doc * len(flat.dictionary)
    runs = find_runs(codes, shortest)
    start, length, period = runs.T
    covered = np.zeros(len(codes) + 1, np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, start + length, -1)
    dropped = np.cumsum(covered)[:-1] > 0
    texts = []
    for some, a, b in zip(words, ends, ends[1:]):
        gone = dropped[a:b]
        texts.append(b" ".join([w for w, out in zip(some, gone.tolist()) if not out] if gone.any() else some))
    home = np.searchsorted(ends, start, "right") - 1
    fields = [pa.array(start - ends[home]), pa.array(length.copy()), pa.array(period.copy())]
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(start, ends).astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    )
    return pa.RecordBatch.from_arrays([ids, lists, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])
