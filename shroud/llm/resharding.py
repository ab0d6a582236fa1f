"""Move as few bytes as possible when a corpus gets new shards.

Old shards hold what they hold; new ones have equal capacity.  How many
bytes each old shard sends to each new one is a minimum-cost flow between the
shards.  The flow is then filled with blocks of documents, whose number has a
bound whatever the size of the corpus, and only shards that a block enters or
leaves are written again.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .ranks import numbered

# Blocks are at most this part of a shard, unless one document is larger.
FINENESS = 256


def cheapest_flow(have: dict[int, int], room: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one so that the fewest move.

    A minimum-cost flow in which bytes that stay in a shard of the same number
    cost 0 and others 1.  The free edges share neither an old nor a new shard, so
    all of them can be filled at once, and no flow can do better.  What is left
    over costs the same wherever it goes, and is sent on in the order of the
    shards, with few edges.  ``room`` must hold all that ``have`` has.
    """
    flow = {(i, i): min(n, room[i]) for i, n in have.items() if min(n, room.get(i, 0))}
    free = [(j, n - flow.get((j, j), 0)) for j, n in sorted(room.items(), reverse=True)]
    for i, n in sorted(have.items()):
        n -= flow.get((i, i), 0)
        while n:
            j, left = free.pop()
            sent = min(n, left)
            n -= sent
            if sent:
                flow[i, j] = sent
            if left > sent:
                free.append((j, left - sent))
    return flow


def fill(blocks: list[tuple[int, str, int]], flow: dict[tuple[int, int], int]) -> dict[tuple[int, str], int]:
    """Give every (old shard, block, bytes) a new shard so that each flow is met as nearly as blocks allow."""
    left: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for (i, j), n in flow.items():
        left[i].append((-n, j))
    for targets in left.values():
        heapq.heapify(targets)
    placed = {}
    for i, block, n in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        need, j = left[i][0] if left[i] else (0, i)
        placed[i, block] = j
        if left[i]:
            heapq.heapreplace(left[i], (need + n, j))
    return placed


def _sized(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with the columns that decide its place."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.coalesce(F.col("old"), F.lit(0)).cast("int").alias("old"),
        (F.octet_length(text) + F.lit(8).cast("bigint")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )


def reshard(docs: DataFrame, shards: int, folder: str | None = None) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes, moving the fewest.

    ``docs`` has ``doc_id``, ``text`` and ``old``, the number of the shard
    that holds the document now.  Returns per row ``doc_id``, ``old``,
    ``size`` (UTF-8 bytes and 8 more; a missing text has none),
    ``text_crc32``, ``shard`` and ``slot``, the place in the shard, gapless
    from 0.  Repeated rows are placed like any others, and a row without
    ``old`` counts as one of shard 0.  A document larger than a shard makes
    its shard too large.

    With ``folder`` the shards that a block enters or leaves are written there,
    as ``shard=N``, with all columns of ``docs`` but ``old`` and ``shard``.
    The others keep their old files.
    """
    spark = docs.sparkSession
    rows = _sized(docs)
    sizes = stored(rows.drop("row"), "document-sizes")
    have = {r.old: r.n for r in sizes.groupBy("old").agg(F.sum("size").alias("n")).collect()}
    total = sum(have.values())
    flow = cheapest_flow(have, {j: total // shards + (j < total % shards) for j in range(shards)})

    most = max(1, total // shards // FINENESS)
    buckets = stored(spark.createDataFrame([(i, -(-n // most)) for i, n in have.items()], "old int, buckets bigint"), "block-counts")

    def in_blocks(some: DataFrame) -> DataFrame:
        alone = F.concat(F.lit("d"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
        shared = F.pmod(F.xxhash64("doc_id"), "buckets").cast("string")
        return some.join(buckets, "old").withColumn("block", F.when(F.col("size") >= most, alone).otherwise(shared)).drop("buckets")

    sizes = in_blocks(sizes)
    blocks = sizes.groupBy("old", "block").agg(F.sum("size").alias("n")).collect()
    moves = fill([tuple(b) for b in blocks], flow)
    # Stored, so that Spark knows how small the table is and need not shuffle the texts.
    as_table = lambda some: stored(spark.createDataFrame([(i, b, j) for (i, b), j in some.items()], "old int, block string, shard int"), "block-places")
    if folder:
        changed = {k for (i, _), j in moves.items() if i != j for k in (i, j)}
        affected = as_table({block: j for block, j in moves.items() if j in changed})
        columns = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("old", "shard")]
        in_blocks(rows).join(affected, ["old", "block"]).select(*columns, "shard").write.partitionBy("shard").parquet(folder)
    placed = stored(sizes.join(as_table(moves), ["old", "block"]).drop("block"), "placed-documents")
    return numbered(placed, "shard", ["doc_id", "text_crc32"], "slot")


def number_files(docs: DataFrame) -> DataFrame:
    """Add ``old`` to a table read from files: the number of the row's file, from 0."""
    docs = docs.withColumn("_file", F.col("_metadata.file_path"))
    files = stored(docs.select("_file", F.lit(0).alias("_all")).distinct(), "file-names")
    # Stored, so that Spark knows how small the table is and leaves the texts where they are.
    numbers = stored(numbered(files, "_all", ["_file"], "old").drop("_all"), "file-numbers")
    return docs.join(numbers, "_file").drop("_file")
