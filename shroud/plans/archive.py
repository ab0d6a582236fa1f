"""The tables of a mail archive and the shared steps of its jobs.

An :class:`Archive` reads the tables of one folder (``<folder>/<name>.parquet``)
and builds the common intermediate results lazily: readable documents,
resolved spans, the three passes.  Every job function in :mod:`shroud.plans`
takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import redaction
from ..operators.recognize import Gazetteer
from ..sources import mail as mail_source
from ..sources.output import output_path

ALL_CATEGORIES = ("names", "dates", "phones", "address")


class Archive:
    """Lazy access to one folder of archive tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        if name == "mail_files":
            return mail_source.read_mail_listing(self.spark, f"{self.folder}/mail_files.parquet")
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def mail(self) -> DataFrame:
        return self.table("mail_files")

    @property
    def detections(self) -> DataFrame:
        return self.table("detections")

    @property
    def token_tags(self) -> DataFrame:
        return self.table("token_tags")

    @property
    def annotations(self) -> DataFrame:
        return self.table("annotations")

    @cached_property
    def docs(self) -> DataFrame:
        """Readable documents, one per doc_id (all versions)."""
        return mail_source.ingest_mail_files(self.mail)

    @cached_property
    def latest_docs(self) -> DataFrame:
        """Readable documents, newest version of each path only."""
        return mail_source.latest_documents(self.mail, self.docs)

    @cached_property
    def gazetteer(self) -> Gazetteer:
        return Gazetteer.from_dataframe(self.table("gazetteer"))

    def labels(self, categories: Iterable[str] = ALL_CATEGORIES) -> list[str]:
        """Labels the policy table selects for ``categories`` (small, collected)."""
        rows = expand_policy(self.table("policy"), categories).collect()
        return sorted(r["label"] for r in rows)

    def resolved(self, docs: DataFrame | None = None) -> DataFrame:
        return redaction.resolve_overlaps(self.docs if docs is None else docs, self.detections)

    def redacted(self, categories: Iterable[str] = ALL_CATEGORIES, docs: DataFrame | None = None) -> DataFrame:
        """The three passes over ``docs`` (default: all readable documents)."""
        labels = self.labels(categories)
        return redaction.redact(
            self.docs if docs is None else docs, self.detections, self.token_tags, self.gazetteer, labels
        )

    def archive_output(self, categories: Iterable[str] = ALL_CATEGORIES, docs: DataFrame | None = None) -> DataFrame:
        """Written rows of a full run: output_path, doc_id, redacted, report, plus text columns."""
        from ..operators.stats import report

        docs = self.latest_docs if docs is None else docs
        red = self.redacted(categories, docs).withColumn("output_path", output_path(F.col("path")))
        return red.withColumn("report", report(F.col("output_path"), F.col("selected"), F.col("tags")))


def expand_policy(policy: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Distinct labels whose category is among ``categories`` (exact match)."""
    cats = sorted(set(categories))
    if not cats:
        return policy.select("label").limit(0)
    return policy.where(F.col("category").isin(*cats)).select("label").distinct()
