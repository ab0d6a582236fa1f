"""Per-document statistics of a redaction and their text report.

Counts are detections, not masked occurrences: pass one counts selected
spans per label (with their offsets), pass two counts distinct selected tags
per tag.  Both are computed in the document's row, so they need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def entity_counts(selected: Column) -> Column:
    """``array<struct<first,label,n,indices>>``, one per label, by first start."""
    return F.sort_array(
        F.transform(
            F.array_distinct(F.transform(selected, lambda s: s["label"])),
            lambda lab: F.struct(
                F.array_min(F.transform(F.filter(selected, lambda s: s["label"] == lab), lambda s: s["start"])).alias("first"),
                lab.alias("label"),
                F.size(F.filter(selected, lambda s: s["label"] == lab)).cast("bigint").alias("n"),
                F.sort_array(
                    F.transform(
                        F.filter(selected, lambda s: s["label"] == lab),
                        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")),
                    )
                ).alias("indices"),
            ),
        )
    )


def tag_counts(tags: Column) -> Column:
    """``array<struct<first,tag,n>>`` over distinct (start, end, tag), by first start."""
    distinct = F.array_distinct(tags)
    return F.sort_array(
        F.transform(
            F.array_distinct(F.transform(distinct, lambda t: t["tag"])),
            lambda tag: F.struct(
                F.array_min(F.transform(F.filter(distinct, lambda t: t["tag"] == tag), lambda t: t["start"])).alias("first"),
                tag.alias("tag"),
                F.size(F.filter(distinct, lambda t: t["tag"] == tag)).cast("bigint").alias("n"),
            ),
        )
    )


def entity_stats(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """doc_id, the columns to ``keep``, label, n, indices from the ``selected`` column of pass one."""
    return df.select("doc_id", *keep, F.explode(entity_counts(F.col("selected"))).alias("s")).select(
        "doc_id", *keep, F.col("s.label").alias("label"), F.col("s.n").alias("n"), F.col("s.indices").alias("indices")
    )


def token_stats(df: DataFrame) -> DataFrame:
    """doc_id, tag, n from the ``tags`` column of pass two."""
    return df.select("doc_id", F.explode(tag_counts(F.col("tags"))).alias("t")).select(
        "doc_id", F.col("t.tag").alias("tag"), F.col("t.n").alias("n")
    )


def report(output_path: Column, selected: Column, tags: Column, prefix: str = "/out/") -> Column:
    """``File: <prefix><output_path>``, one count line per label, a blank line.

    Pass-one labels come first, in order of their first start (ties by
    label), then pass-two tags likewise.  Counts are plain numbers.
    """
    def line(x: Column, key: str) -> Column:
        return F.format_string("%s: %d occurrences\n", x[key], x["n"])

    ent = F.array_join(F.transform(entity_counts(selected), lambda x: line(x, "label")), "")
    tag = F.array_join(F.transform(tag_counts(tags), lambda x: line(x, "tag")), "")
    return F.concat(F.lit("File: " + prefix), output_path, F.lit("\n"), ent, tag, F.lit("\n"))


def stats_map(selected: Column, tags: Column) -> Column:
    """All counts of a document as ``map<label or tag, n>``."""
    pairs = F.concat(
        F.transform(entity_counts(selected), lambda x: F.struct(x["label"].alias("k"), x["n"].alias("v"))),
        F.transform(tag_counts(tags), lambda x: F.struct(x["tag"].alias("k"), x["n"].alias("v"))),
    )
    return F.map_from_entries(pairs)
