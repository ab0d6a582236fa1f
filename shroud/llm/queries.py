"""Corpus jobs over a folder of tables: each reads its table and applies one operator."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_root
from . import alignment, decontamination, jaccard_join, licenses, lm_scoring, packing, pii, quality_classifier, quality_rules, resharding, runs, simhash, url_filter

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and offsets of personal data in every document."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["rank"] == F.lit(k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(pii.BASE)]
    return found.select("doc_id", *counts, F.sha2(pii.written(F.col("base")), 256).alias("base_sha256"), pii.written(F.col("spans")).alias("spans"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality_rules.judge(quality_rules.ledger(_table(spark, folder, "documents")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow each page."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licences(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), decontamination.items_digest(F.col("items")).alias("items_sha256"), "contaminated"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_json())


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Grades from 0 to 2: one point for good quality and one for not being toxic."""
    return _table(spark, folder, "labels").select("doc_id", F.expr("quality + 1 - toxic").alias("grade"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document under a model of the labelled ones."""
    docs = _table(spark, folder, "documents")
    return quality_classifier.grade_documents(docs, quality_classifier.train(docs, ratings(spark, folder)))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out from training."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return lm_scoring.score_documents(_table(spark, folder, "documents").withColumn("held_out", part == 1))


def resharded_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """New places of all documents when the files that hold them become 24 shards of equal size.

    The shards that change are written to ``target``, by default a new shared folder.
    """
    docs = resharding.number_files(_table(spark, folder, "documents"))
    placed = resharding.reshard(docs, 24, target or f"{shared_root(spark)}/shards-{uuid.uuid4().hex[:12]}")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def run_summaries(docs: DataFrame) -> DataFrame:
    """Number, longest run and digests of the periodic runs of every text."""
    found = runs.periodic_runs(docs)
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    longest = F.get(F.array_sort(order), 0)
    found = found.withColumn("longest", longest).withColumn("length", -F.col("longest.col1"))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        "length",
        F.col("longest.period").alias("period"),
        F.expr("1000 * length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers fit each other in every document."""
    return alignment.rate_alignment(_table(spark, folder, "documents"), tokenizer_json(), piece_model())
