"""Near-duplicate groups from 64-bit SimHash fingerprints.

Texts whose fingerprints differ in few bits are linked.  The search uses the
general pigeonhole principle: the 64 bits are cut into m parts with a
threshold t each, where the thresholds add up to distance - m + 1; two
fingerprints within the distance must then agree up to t in some part.  Bits
that occur together share a part, and dynamic programming picks the number
of parts and the thresholds that make the fewest probes and candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, lgamma, exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .graph import components

BITS = 64


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, as a signed 64-bit number.

    A-Z are lower-cased; words end at ASCII white space; shingles are joined
    by one space and hashed with XXH64 (seed 42).  A text of fewer words is
    one shingle; a text without words, or none, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())),
        np.uint64,
        len(words) - width + 1,
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += _bits(hashes[at : at + (1 << 16)]).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per value, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8), bitorder="little").reshape(-1, BITS)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def together(values: DataFrame) -> np.ndarray:
    """How often each two bits are set together, over all fingerprints (64 x 64)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            x = _bits(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float32)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()), pa.array(total.ravel().astype(np.int64))], ["cell", "n"])

    out = np.zeros(BITS * BITS)
    for cell, n in values.mapInArrow(run, "cell int, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        out[cell] = n
    return out.reshape(BITS, BITS)


def plan_parts(joint: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of correlated bits with their thresholds, for the least estimated work.

    ``joint`` comes from :func:`together`.  A part with threshold -1 needs no
    search.  The estimate only steers the cost: any plan finds every pair.
    """
    rows = max(rows, 2)
    both = joint / rows
    p = np.diag(both)
    cov = both - np.outer(p, p)
    scale = np.sqrt(np.maximum(np.outer(p * (1 - p), p * (1 - p)), 1e-12))
    alike = np.abs(cov) / scale
    differ = 2 * p * (1 - p)
    # Covariance of "bit i differs" and "bit j differs" between two random rows.
    spread = 4 * cov * cov + 2 * cov * np.outer(1 - 2 * p, 1 - 2 * p)
    np.fill_diagonal(spread, differ * (1 - differ))

    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for m in range(1, distance + 2):
        parts = _group_bits(alike, m)
        shares = [_within(len(b), float(differ[b].sum()), float(spread[np.ix_(b, b)].sum()), distance) for b in parts]
        # cheapest[s]: least cost of the parts so far whose thresholds add up to s.
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits, share in zip(parts, shares):
            step: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, chosen) in cheapest.items():
                for t in range(-1, distance + 1):
                    probes = sum(comb(len(bits), k) for k in range(t + 1))
                    new = cost + (rows * (1.0 + probes) + share[t] * rows * rows / 2 if t >= 0 else 0.0)
                    if new < step.get(total + t, (float("inf"),))[0]:
                        step[total + t] = (new, [*chosen, t])
            cheapest = step
        cost, chosen = cheapest[distance - m + 1]
        if cost < best[0]:
            best = (cost, list(zip(parts, chosen)))
    return best[1]


def _group_bits(alike: np.ndarray, m: int) -> list[list[int]]:
    """Cut the bits into m parts of nearly equal size, each bit joining those most like it."""
    left, parts = set(range(BITS)), []
    for k in range(m):
        part = [min(left, key=lambda b: (-alike[b, sorted(left)].sum(), b))]
        left.remove(part[0])
        while len(part) < (BITS + k) // m:
            nearest = max(sorted(left), key=lambda b: alike[b, part].mean())
            part.append(nearest)
            left.remove(nearest)
        parts.append(sorted(part))
    return parts


def _within(n: int, mean: float, var: float, most: int) -> list[float]:
    """Estimated share of pairs that differ in at most 0, 1, ..., most of n bits.

    A beta-binomial with the given mean and variance; with no more variance
    than independent bits have, nearly a binomial.
    """
    q = min(max(mean / n, 1e-9), 1 - 1e-9)
    rho = min(max((var / (n * q * (1 - q)) - 1) / max(n - 1, 1), 1e-4), 0.999)
    a, b = q * (1 / rho - 1), (1 - q) * (1 / rho - 1)
    beta = lambda x, y: lgamma(x) + lgamma(y) - lgamma(x + y)
    each = [comb(n, k) * exp(beta(k + a, n - k + b) - beta(a, b)) if k <= n else 0.0 for k in range(most + 1)]
    return np.cumsum(each).tolist()


def _flips(bits: list[int], most: int) -> list[int]:
    """Every change of at most ``most`` of the bits, as signed 64-bit masks."""
    masks = [sum(1 << b for b in some) for k in range(most + 1) for some in combinations(bits, k)]
    return [_signed(m) for m in masks]


def _longs(values: list[int]) -> Column:
    return F.from_json(F.lit(str(values)), "array<bigint>")


def links(values: DataFrame, parts: list[tuple[list[int], int]], distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``fingerprint`` values within ``distance``.

    Every fingerprint is filed under its bits in each part and probes all
    patterns within the part's threshold.  Where more fingerprints share one
    pattern than lie within half the distance of a point, pairing them up
    would cost their square; they meet at those points instead: two values
    are within ``distance`` exactly if some point is within half of it of
    both (rounded down for one and up for the other).
    """
    used = [(bits, t) for bits, t in parts if t >= 0]
    mask = [_signed(sum(1 << b for b in bits)) for bits, _ in used]
    value = F.col("fingerprint")
    filed = values.select(
        value,
        F.explode(F.array(*[F.struct(F.lit(i).alias("part"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(mask)])).alias("k"),
    ).select("fingerprint", "k.part", "k.bits")
    probes = filed.withColumn("change", F.explode(F.element_at(F.array(*[_longs(_flips(bits, t)) for bits, t in used]), F.col("part") + 1)))
    # There are far more probes than their source's size suggests: too many to broadcast.
    probes = probes.select(F.col("fingerprint").alias("other"), "part", F.col("bits").bitwiseXOR(F.col("change")).alias("bits")).hint("merge")

    wide = _flips(list(range(BITS)), (distance + 1) // 2)
    crowded = filed.groupBy("part", "bits").count().where(F.col("count") > len(wide)).select("part", "bits")
    crowded = stored(crowded, "crowded")
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance
    if crowded.isEmpty():
        return filed.join(probes, ["part", "bits"]).where((F.col("fingerprint") < F.col("other")) & close).select(value.alias("a"), F.col("other").alias("b"))
    key = ["part", "bits"]
    pairs = (
        filed.join(crowded, key, "left_anti")
        .join(probes, key)
        .where((F.col("fingerprint") != F.col("other")) & close)
        .select(value.alias("a"), F.col("other").alias("b"))
    )
    dense = filed.select("fingerprint", *key).union(probes.select("other", *key)).join(crowded, key, "left_semi").select("fingerprint").distinct()
    met = dense.select("fingerprint", F.explode(_longs(wide)).alias("change"))
    met = met.select(value, value.bitwiseXOR(F.col("change")).alias("point"), (F.bit_count("change") <= distance // 2).alias("near"))
    # At most len(wide) values lie around a point, so these arrays stay small.
    met = met.groupBy("point").agg(F.collect_list("fingerprint").alias("all"), F.min(F.when(F.col("near"), value)).alias("b"))
    return pairs.union(met.where(F.size("all") > 1).select(F.explode("all").alias("a"), "b").where("a != b")).distinct()


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest doc_id of its group.  Texts
    without words share fingerprint 0 and are grouped like any others.
    Repeated rows each give a row; a missing doc_id never names a group.
    Other columns are ignored; no documents give no rows.
    """
    docs = stored(fingerprints(docs, shingle), "fingerprints")
    values = stored(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    alone = values.select("fingerprint")
    parts = plan_parts(together(alone), values.count(), distance)
    roots = components(links(alone, parts, distance))
    values = values.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = values.groupBy("root").agg(F.min("first").alias("component_id"))
    named = values.join(groups, "root").select("fingerprint", "component_id")
    return docs.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    All columns stay.  Rows that repeat a doc_id count as one document and
    stay or go together; rows without a doc_id stay.
    """
    copies = near_duplicates(docs, shingle, distance).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
