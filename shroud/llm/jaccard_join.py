"""Documents linked by a high Jaccard similarity of their word shingles, through PartEnum signatures.

Two sets of at most r members with a similarity of at least t differ in at
most k = 2r(1 - t)/(1 + t) of them.  The domain of shingles is cut into
k // 2 + 1 parts, so some part holds at most one difference; that part is cut
into three, so two of the three hold none.  Each set therefore files the sum
of its members in every two thirds of every part, and sets that are similar
enough have such a signature in common.  Sizes fall into bands whose ends are
a factor t apart; a set files signatures for its own band and for the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .graph import components

THIRDS = 3
# Signatures of a set that are compared to name each pair once.
LOWEST = 64


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct XXH64 hashes of the word shingles of a UTF-8 text.

    A-Z are lower-cased; words end at ASCII white space.  Fewer words than
    ``width`` are one shingle; a text without words, or none, has no shingles.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - width + 1, 1)
    slices = zip(starts[:n].tolist(), ends[-n:].tolist())
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(joined[a:b]) for a, b in slices), np.uint64, n))


def band(size: int, percent: int) -> tuple[int, int]:
    """The greatest sizes in the band of ``size`` and in the next one."""
    low = top = 1
    while top < size:
        low = top + 1
        top = max(low, low * 100 // percent)
    return top, max(top + 1, (top + 1) * 100 // percent)


def signatures(members: np.ndarray, top: int, percent: int) -> np.ndarray:
    """Signatures of a set in the band that ends at ``top``; none where only equal sets are similar enough."""
    differences = 2 * top * (100 - percent) // (100 + percent)
    if not differences:
        return np.zeros(0, np.uint64)
    parts = differences // 2 + 1
    cells = parts * THIRDS
    # Sorted hashes fall into the cells in order, so a cell's sum is a difference of running sums.
    ends = np.searchsorted(members >> np.uint64(32), (np.arange(cells + 1) << 32) // cells)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(members, dtype=np.uint64)))[ends]
    sums = (sums[1:] - sums[:-1]).reshape(parts, THIRDS)
    two_thirds = (sums.sum(axis=1, dtype=np.uint64, keepdims=True) - sums).ravel()
    place = np.arange(cells, dtype=np.uint64) + np.uint64(top << 32)
    mixed = (two_thirds ^ place * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(31)


def parities(members: np.ndarray, percent: int, larger: bool = False) -> np.ndarray:
    """One bit per cell of the domain: whether a set has an odd number of members there.

    Two sets differ in at least as many members as bits.  The number of cells
    is a power of two that grows with the size of the set; ``larger`` doubles it.
    """
    words = 1 << (len(members) * (100 - percent) // (100 + percent)).bit_length() + larger
    cell = members & np.uint64(64 * words - 1)
    return np.packbits(np.bincount(cell.astype(np.int64), minlength=64 * words) & 1, bitorder="little").view("<i8")


def _described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row the size of its set, a 128-bit digest of the set, its signatures and its parities."""

    def column(arrays: list[np.ndarray]) -> pa.ListArray:
        ends = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops: dict[int, tuple[int, int]] = {}
        for batch in batches:
            sizes, digests, filed, own, larger = [], [], [], [], []
            for text in batch.column(1):
                members = shingle_set(text.as_py(), width)
                n = len(members)
                if n not in tops:
                    tops[n] = band(n, percent)
                sizes.append(n)
                digests.append(xxhash.xxh3_128_digest(members.tobytes()))
                filed.append(np.concatenate([signatures(members, top, percent) for top in tops[n]]).view(np.int64) if n else np.zeros(0, np.int64))
                own.append(parities(members, percent))
                larger.append(parities(members, percent, larger=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *map(column, (filed, own, larger))],
                ["doc_id", "n_shingles", "digest", "signatures", "odd", "odd_larger"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, n_shingles bigint, digest binary, signatures array<bigint>, odd array<bigint>, odd_larger array<bigint>"
    )


def _members(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node`` and ``members`` of the wanted sets (``node``, ``digest``, ``first``: a doc_id that has the set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["digest", "members"],
            )

    texts = docs.join(wanted.select("first").distinct(), F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
    sets = texts.select(F.col("text").cast("binary")).mapInArrow(run, "digest binary, members array<bigint>")
    # Rows that repeat a doc_id may repeat a set; equal digests mean equal sets.
    return sets.join(wanted, "digest").groupBy("node").agg(F.first("members").alias("members"))


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose sets have the wanted similarity."""
    pairs = stored(pairs.select("a", "b").distinct(), "candidate-pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = stored(_members(docs, nodes.select("node", "digest", "first").join(named, "node", "left_semi"), width), "candidate-sets")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("members").alias("left")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("members").alias("right")), "b")
    shared = F.size(F.array_intersect("left", "right"))
    both = both.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("sizes"))
    return stored(both.where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent).select("a", "b"), "similar-pairs")


def similar_documents(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Group documents by steps of at least ``percent`` Jaccard similarity of their ``width``-word shingles.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    its set) and ``component_id``, the smallest doc_id that links reach, its
    own included.  Documents without words link with nothing.  Repeated rows
    each give a row; a missing doc_id never names a group.  Other columns are
    ignored; no documents give no rows.

    Equal sets are one node.  In each group with a common signature all nodes
    are compared with the smallest one.  Only nodes that this leaves in
    different components are compared with each other, and only those whose
    parities allow the similarity have their sets read.
    """
    described = stored(_described(docs, width, percent), "shingle-sets")
    nodes = described.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n"), *[F.first(c).alias(c) for c in ("signatures", "odd", "odd_larger")]
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    filed = nodes.select("node", "n", F.explode("signatures").alias("signature"))
    shared = filed.groupBy("signature").agg(F.min("node").alias("hub"), F.count("*").alias("many")).where("many > 1").drop("many")
    filed = stored(filed.join(shared, "signature"), "shared-signatures")
    links = _similar(filed.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")), nodes, docs, width, percent)
    roots = stored(components(links), "components")

    placed = filed.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("signature")
    placed = placed.join(split, "signature", "left_semi").join(
        nodes.select("node", "odd", "odd_larger", F.slice(F.array_sort("signatures"), 1, LOWEST).alias("lowest")), "node"
    )
    placed = stored(placed, "split-groups")
    other = placed.select([F.col(c).alias(f"{c}_b") for c in placed.columns])
    a_size, b_size = F.size("odd"), F.size("odd_b")
    left, right = F.when(a_size < b_size, F.col("odd_larger")).otherwise(F.col("odd")), F.when(b_size < a_size, F.col("odd_larger_b")).otherwise(F.col("odd_b"))
    bits = F.aggregate(F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    close = (F.col("node") < F.col("node_b")) & (F.col("root") != F.col("root_b")) & (F.col("node") != F.col("hub"))
    close &= bits * (100 + percent) <= (F.col("n") + F.col("n_b")) * (100 - percent)
    # A pair with several common signatures counts under the lowest of them, where both lists have one.
    close &= F.coalesce(F.array_min(F.array_intersect("lowest", "lowest_b")), F.col("signature")) == F.col("signature")
    across = placed.join(other, (F.col("signature") == F.col("signature_b")) & close).select(F.col("node").alias("a"), F.col("node_b").alias("b"))
    more = _similar(across, nodes, docs, width, percent)
    if not more.isEmpty():
        roots = components(links.union(more))

    nodes = nodes.select("node", "digest", "first").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = nodes.join(groups, "root").select("digest", "component_id")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return described.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select("doc_id", "n_shingles", alone.alias("component_id"))
