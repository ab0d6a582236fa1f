"""Which recognisers, alone or together, find what reviewers marked."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import detect, recognize
from ..session import stored
from .archive import Archive

RECOGNISERS = ("gazetteer", "rules", "spans", "tags")
GOLD = "gold"
SETS = [some for n in range(1, len(RECOGNISERS) + 1) for some in combinations(RECOGNISERS, n)]


def covered_positions(spans: DataFrame) -> DataFrame:
    """``category``, ``sources`` and ``n``: positions that exactly these sources cover.

    ``spans`` has ``doc_id``, ``category``, ``source``, ``start`` and ``end``.
    One sweep over the ends of each document's spans keeps how many spans of
    each source are open, which serves every combination of sources at once.
    """
    names = [GOLD, *RECOGNISERS]
    ends = spans.select("doc_id", "category", "source", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("e"))
    steps = ends.groupBy("doc_id", "category", F.col("e.at").alias("at")).agg(
        *[F.sum(F.when(F.col("source") == s, F.col("e.step")).otherwise(0)).alias(s) for s in names]
    )
    sweep = Window.partitionBy("doc_id", "category").orderBy("at")
    open_ = steps.select("category", *[F.sum(s).over(sweep).alias(s) for s in names], (F.lead("at").over(sweep) - F.col("at")).alias("n"))
    sources = F.filter(F.array(*[F.when(F.col(s) > 0, F.lit(s)) for s in names]), lambda s: s.isNotNull())
    return open_.where("n > 0").groupBy("category", sources.alias("sources")).agg(F.sum("n").alias("n"))


def compare_recognisers(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall, in characters, of every set of recognisers for each category.

    Only files that reviewers marked count, and white space does not.  Returns
    ``category``, ``recognisers``, ``n_gold``, ``n_found``, ``n_hit``,
    ``precision`` and ``recall``.
    """
    arc = Archive(spark, folder)
    docs = stored(arc.docs.select("doc_id", "text").join(arc.annotations.select("doc_id").distinct(), "doc_id", "left_semi"), "reviewed-files")
    own = lambda df, source, label: df.select("doc_id", F.lit(source).alias("source"), "span_start", "span_end", label.alias("label"))
    label = F.col("label")
    spans = own(arc.annotations, GOLD, label)
    spans = spans.union(own(recognize.recognize_gazetteer(docs, arc.gazetteer), "gazetteer", label))
    spans = spans.union(own(detect.detect_phones(docs), "rules", F.lit("PHONE"))).union(own(detect.detect_dates(docs), "rules", F.lit("DATE")))
    spans = spans.union(own(arc.detections, "spans", label)).union(own(arc.token_tags, "tags", F.col("tag")))
    policy = arc.table("policy").select("category", "label").distinct()
    spans = spans.join(policy, "label").select("doc_id", "category", "source", "span_start", "span_end").distinct()

    # Places are counted without white space, so that a span's length is its number of positions.
    place = lambda at: F.length(F.regexp_replace(F.substring(F.col("text"), F.lit(1), F.greatest(at, F.lit(0))), r"[ \t\n\x0B\f\r]", ""))
    placed = docs.join(spans.where("span_start < span_end"), "doc_id").select(
        "doc_id", "category", "source", place(F.col("span_start")).alias("start"), place(F.col("span_end")).alias("end")
    )
    counts = covered_positions(placed.where("start < end"))
    found = lambda some: F.arrays_overlap("sources", F.array(*map(F.lit, some)))
    gold = F.array_contains("sources", GOLD)
    total = lambda where: F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0)).cast("bigint")
    rows = policy.select("category").distinct().join(counts, "category", "left").groupBy("category").agg(
        total(gold).alias("n_gold"),
        F.array(*[F.struct(F.lit("+".join(s)).alias("recognisers"), total(found(s)).alias("n_found"), total(found(s) & gold).alias("n_hit")) for s in SETS]).alias("sets"),
    )
    rows = rows.select("category", "n_gold", F.explode("sets").alias("s")).select("category", "s.recognisers", "n_gold", "s.n_found", "s.n_hit")
    share = lambda of: F.when(F.col(of) > 0, F.col("n_hit") / F.col(of))
    return rows.withColumn("precision", share("n_found")).withColumn("recall", share("n_gold"))
