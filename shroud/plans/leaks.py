"""Lines whose masks are undone by a readable copy elsewhere, such as a quoted mail."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.spans import BLOCK
from ..session import stored
from .archive import Archive

# Positions per number of a bitmap.
WIDTH = 60
# Texts whose lines are held at a time.
TEXTS = 500


def _bits_of(marked: str) -> Callable[[str], list[int]]:
    """A function that gives one number per 60 positions of a text; a bit is set where the character is in ``marked``."""
    digit = defaultdict(lambda: "0", {ord(c): "1" for c in marked})

    def bits(text: str) -> list[int]:
        digits = text.translate(digit)
        return [int(digits[k : k + WIDTH].ljust(WIDTH, "0"), 2) for k in range(0, len(digits), WIDTH)]

    return bits


def lines_of(rows: DataFrame) -> DataFrame:
    """Every line of ``rows`` (``doc_id``, ``text``, ``redacted``) that isn't empty.

    Returns ``doc_id``, ``line_start``, ``line``, and bitmaps of its positions: ``hidden``
    are those that only the redaction masks, NULL if there are none, and ``space`` is white space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, spaces = _bits_of(BLOCK), _bits_of(" \t\n\x0b\f\r")
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                some = batch.slice(first, TEXTS)
                row, starts, lines, hidden, space = [], [], [], [], []
                for k, (text, redacted) in enumerate(zip(some.column(1).to_pylist(), some.column(2).to_pylist())):
                    at = 0
                    for line in text.split("\n") if text else ():
                        if line:
                            # A mask that covers a line break joins two lines of the redaction, so it is cut by position.
                            masked = line if redacted is None else redacted[at : at + len(line)]
                            row.append(k)
                            starts.append(at)
                            lines.append(line)
                            hidden.append(None if masked == line else [r & ~t for r, t in zip(blocks(masked), blocks(line))])
                            space.append(spaces(line))
                        at += len(line) + 1
                numbers = pa.list_(pa.int64())
                columns = [pa.array(starts, pa.int32()), pa.array(lines, pa.string()), pa.array(hidden, numbers), pa.array(space, numbers)]
                yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(row, pa.int64())), *columns], ["doc_id", "line_start", "line", "hidden", "space"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, line_start int, line string, hidden array<bigint>, space array<bigint>"
    return rows.select("doc_id", "text", "redacted").mapInArrow(run, schema)


def undone_masks(rows: DataFrame) -> DataFrame:
    """Lines of ``rows`` (``doc_id``, ``text``, ``redacted``) that show what is masked in an equal line.

    Returns ``doc_id``, ``line_start``, ``n_exposed`` (positions that are
    readable here, no white space, and masked in a copy) and ``n_copies``.
    Equal lines are merged through bitmaps of their masked positions, which
    are combined before they are shuffled, however common a line is.
    """
    known = [F.xxhash64("line").alias("key"), F.xxhash64(F.lit("copy"), "line").alias("check")]
    lines = stored(lines_of(rows).select("doc_id", "line_start", *known, "hidden", "space"), "lines")
    bits = lines.where("hidden is not null").select("key", "check", F.posexplode("hidden").alias("part", "bits")).where("bits != 0")
    bits = bits.groupBy("key", "check", "part").agg(F.bit_or("bits").alias("bits"))
    merged = bits.groupBy("key", "check").agg(F.collect_list(F.struct("part", "bits")).alias("anywhere"))
    copies = lines.join(merged.select("key", "check"), ["key", "check"], "left_semi").groupBy("key", "check").agg(F.count("*").alias("n_copies"))
    both = lines.join(merged.join(copies.where("n_copies > 1"), ["key", "check"]), ["key", "check"])
    covered = lambda part: F.coalesce(F.get("hidden", part), F.lit(0)).bitwiseOR(F.get("space", part))
    exposed = F.transform("anywhere", lambda a: F.bit_count(a["bits"].bitwiseAND(F.bitwise_not(covered(a["part"])))))
    both = both.withColumn("n_exposed", F.aggregate(exposed, F.lit(0).cast("bigint"), lambda a, b: a + b))
    return both.where("n_exposed > 0").select("doc_id", "line_start", "n_exposed", "n_copies")


def masks_undone_by_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the redacted archive that reveal what another copy of them masks."""
    return undone_masks(stored(Archive(spark, folder).archive_output().select("doc_id", "text", "redacted"), "redacted-texts"))
