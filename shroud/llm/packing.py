"""Pack tokenised documents into sequences of fixed length.

Few lengths occur, however many documents there are.  So the plan is made for
lengths: patterns of two or three lengths that fill a sequence, repeated as
often as non-negative least squares fits them to the counts of the lengths.
What rounding leaves is packed length by length.  Then every piece looks up
its place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import stored
from .ranks import numbered

# The split pattern of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 2


@cache
def encoder(tokenizer: str) -> Callable[[str], list[int]]:
    """A function from text to token ids for a byte-level BPE tokenizer in JSON.

    If its merges are in the order of their ids, tiktoken gives the same ids
    about five times faster; any other tokenizer runs as it is.
    """
    own = Tokenizer.from_str(tokenizer)
    plain = lambda text: own.encode(text, add_special_tokens=False).ids
    model = json.loads(tokenizer)
    vocab, merges = model["model"]["vocab"], model["model"].get("merges", [])
    joined = [vocab.get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in merges]
    first = model.get("pre_tokenizer") or {}
    if first.get("type") != "ByteLevel" or first.get("add_prefix_space") or model.get("normalizer") or joined != sorted(joined) or -1 in joined:
        return plain
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    ranks = {bytes(map(_byte_names().__getitem__, w)): i for w, i in vocab.items() if w not in special}
    fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        if any(s in text for s in special) or len(text) > 1_000_000:
            return plain(text)
        return fast.encode_ordinary(text)

    return encode


@cache
def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in such vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_pieces(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece of every document.

    A document is its token ids and one end mark.  Only a longer one is cut,
    and then only its first piece is shorter than ``length``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END], "<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)] if len(ids) > length else [0, len(ids)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            table = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(table[0].astype(np.int32)), *(pa.array(c.copy()) for c in table[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def patterns(counts: np.ndarray) -> np.ndarray:
    """Two or three lengths that fill a sequence, one pattern per row (0: no third).

    ``counts[n]`` is the number of pieces of length n; the last index is the
    length of a sequence.  A pattern may leave up to 3 places empty where no
    exact partner occurs.
    """
    full = len(counts) - 1
    there = np.flatnonzero(counts[:full])
    found = set()
    below = np.zeros(full + 1, np.int64)  # the largest length that occurs, up to n
    below[there] = there
    below = np.maximum.accumulate(below)
    for a in there.tolist():
        b = int(below[min(full - a, full - 1)])
        if b and a + b >= full - 3:
            found.add((max(a, b), min(a, b), 0))
        # A few second lengths spread over the range, each with its best third.
        for second in {int(below[x]) for x in np.linspace(1, min(a, full - a), 24).astype(int)}:
            third = int(below[max(0, full - a - second)]) if second else 0
            if third and a + second + third >= full - 3:
                found.add(tuple(sorted((a, second, third), reverse=True)))
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def fit(rows: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeat counts of the patterns by non-negative least squares (accelerated projected gradient)."""
    if not len(rows):
        return np.zeros(0)
    goal = counts.astype(float).copy()
    goal[0] = 0
    made = lambda x: np.bincount(rows.ravel(), np.repeat(x, rows.shape[1]), minlength=len(goal)) * (np.arange(len(goal)) > 0)
    uses = np.bincount(rows.ravel(), minlength=len(goal))
    rate = 1 / max(3.0 * uses[1:].max(), 1.0)
    x = ahead = np.zeros(len(rows))
    t = 1.0
    for _ in range(steps):
        slope = (made(ahead) - goal)[rows].sum(axis=1)
        new = np.maximum(0, ahead - rate * slope)
        t, old = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead = new + (old - 1) / t * (new - x)
        x = new
    return x


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths with their repeats that use up all ``counts`` exactly."""
    full = len(counts) - 1
    left = counts.astype(np.int64).copy()
    left[0] = 0
    out: list[tuple[list[int], int]] = [([full], int(left[full]))] if left[full] else []
    left[full] = 0
    rows = patterns(left)
    times = np.floor(fit(rows, left) + 1e-6).astype(np.int64)
    for k in np.argsort(-times, kind="stable"):
        lengths = [n for n in rows[k].tolist() if n]
        n = min([int(times[k]), *(int(left[x]) // lengths.count(x) for x in lengths)])
        if n > 0:
            out.append((lengths, n))
            np.subtract.at(left, lengths, n)
    return out + pack_rest(left)


def pack_rest(left: np.ndarray) -> list[tuple[list[int], int]]:
    """Best fit for what is left: the longest first, then what fills its sequence best."""
    full, out = len(left) - 1, []
    left = left.copy()
    while left.any():
        lengths = [int(np.flatnonzero(left)[-1])]
        left[lengths[0]] -= 1
        while (room := full - sum(lengths)) > 0:
            there = np.flatnonzero(left[: room + 1])
            if not len(there):
                break
            # One that fills the room, else the two that fill most of it, the longer first.
            best = int(there[-1])
            if best < room:
                partner = np.searchsorted(there, room - there, side="right") - 1
                ok = (partner >= 0) & ((there[partner] != there) | (left[there] > 1))
                if ok.any():
                    both = np.where(ok, there + there[partner], 0)
                    if both.max() > best:
                        best = int(max(there[both == both.max()].max(), there[partner[both == both.max()]].max()))
            lengths.append(best)
            left[best] -= 1
        used, each = np.unique(lengths, return_counts=True)
        more = int((left[used] // each).min())
        np.subtract.at(left, used, more * each)
        out.append((lengths, 1 + more))
    return out


def pack(docs: DataFrame, tokenizer: str, length: int = 1024) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    ``tokenizer`` is the text of a tokenizer's JSON file.  Returns one row per
    piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, the piece's place in its sequence, gapless
    from 0.  A missing or empty text is one end mark; repeated rows are packed
    like any others; no documents give no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, length), "token-pieces")
    counts = np.zeros(length + 1, np.int64)
    for n, many in pieces.groupBy("length").count().collect():
        counts[n] = many

    # One row per place of a pattern: pieces number first, first + 1, ... of a length go there.
    taken, places, sequence = np.zeros(length + 1, np.int64), [], 0
    for lengths, times in plan(counts):
        offset = 0
        for n in lengths:
            places.append((n, int(taken[n]), sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    order = table[:, 0] << 48 | table[:, 1]

    def place(n: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = table[np.searchsorted(order, n.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + rank.to_numpy() - row[:, 1], "offset": row[:, 3]})

    found = F.pandas_udf(place, "sequence_id bigint, offset bigint")("length", "rank")
    return numbered(pieces, "length", ["doc_id", "piece"], "rank").withColumn("at", found).select(*pieces.columns, "at.*")
