"""Rule-only and dictionary redaction of generic text tables.

Any table with an id and a text column can be redacted: documents, web
pages (markup treated as plain text) and conversation turns.  All of it is
row-local; nothing is shuffled except for the per-source counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.masking import mask_surfaces
from ..operators import detect
from ..operators.recognize import ALL_KINDS, Gazetteer
from ..operators.redaction import MODEL_SPAN_TYPE, resolve
from ..session import spread


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def kept_matches(text: Column, matches: Column) -> Column:
    """Rule matches without overlaps, by length descending, then start, then rule name."""
    by_rule = F.transform(matches, lambda m: F.struct(m["start"], m["end"], m["rule"].alias("label")))
    return resolve(text, by_rule, F.array().cast(MODEL_SPAN_TYPE))


def redact_text_column(df: DataFrame, text: str, matches: Column, out: str, count: str) -> DataFrame:
    """Add the redacted text and the number of kept spans (0 for NULL text).

    The surfaces of kept matches, in start order, are masked at every occurrence.
    """
    staged = df.withColumn("_kept", kept_matches(F.col(text), matches))
    return staged.withColumn(out, mask_surfaces(F.col(text), F.transform("_kept", lambda s: s["surface"]))).withColumn(
        count, F.coalesce(F.size("_kept"), F.lit(0)).cast("bigint")
    ).drop("_kept")


def mask_phones_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    red = redact_text_column(docs, "text", detect.phone_matches(F.col("text")), "redacted", "n_phones")
    return red.select("doc_id", "redacted", "n_phones")


def mask_dates_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    red = redact_text_column(docs, "text", detect.date_matches(F.col("text")), "redacted", "n_dates")
    return red.select("doc_id", "redacted", "n_dates")


def phone_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    n = F.size(kept_matches(F.col("text"), detect.phone_matches(F.col("text"))))
    counted = docs.select("source", F.coalesce(n, F.lit(0)).alias("n"))
    return counted.groupBy("source").agg(
        F.count("*").alias("n_documents"),
        F.count_if(F.col("n") > 0).alias("n_with_phone"),
        F.sum("n").cast("bigint").alias("n_phones"),
    )


def redact_conversation_turns(spark: SparkSession, folder: str) -> DataFrame:
    turns = _table(spark, folder, "conversations").select("conv_id", "turn", "role", "text")
    red = redact_text_column(turns, "text", detect.builtin_rule_matches(F.col("text")), "redacted", "n_masked_spans")
    return red.select("conv_id", "turn", "role", "redacted", "n_masked_spans")


def mask_phones_pages(spark: SparkSession, folder: str) -> DataFrame:
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    red = redact_text_column(pages, "html", detect.phone_matches(F.col("html")), "redacted_html", "n_phones")
    return red.select("page_id", "url", "redacted_html", "n_phones")


def mask_gazetteer_names_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mask every occurrence of gazetteer person names found in each document.

    Found phrases are masked longest first, then by first occurrence, then
    by phrase, so a short name cannot hide a longer one.
    """
    gaz = _table(spark, folder, "gazetteer").where(F.col("label") == "PERSON")
    gazetteer = Gazetteer.from_dataframe(gaz)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = docs.withColumn("found", gazetteer.find(F.col("text"), ALL_KINDS))
    keyed = F.sort_array(
        F.transform("found", lambda s: F.struct((-F.length(s["phrase"])).alias("neg"), s["start"].alias("start"), s["phrase"].alias("phrase")))
    )
    phrases = F.array_distinct(F.transform(keyed, lambda s: s["phrase"]))
    staged = found.withColumn("phrases", phrases)
    return staged.select(
        "doc_id",
        mask_surfaces(F.col("text"), F.col("phrases")).alias("redacted"),
        F.coalesce(F.size("phrases"), F.lit(0)).cast("bigint").alias("n_names"),
    )
