"""Reading mail files: decode, validate, normalise, and keep the latest versions.

A listing is a table of raw files: ``doc_id, path, mailbox, modified_at,
arrived_at, length, content``.  A file is readable when it is non-empty and
valid UTF-8; its text is the decoded content with ``\\r\\n`` and lone ``\\r``
turned into ``\\n``.  Unreadable files go to a rejects table instead of
stopping the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .keyed_table import KeyedTable

MAIL_FILES_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("mailbox", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

DOCUMENT_COLUMNS = ["doc_id", "path", "mailbox", "modified_at", "text", "n_chars"]


def read_mail_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a parquet listing of mail files with the explicit listing schema."""
    return spark.read.schema(MAIL_FILES_SCHEMA).parquet(path)


def normalise_newlines(text: Column) -> Column:
    """``\\r\\n`` and then any lone ``\\r`` become ``\\n``; nothing else changes."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def reject_reason(length: Column, content: Column) -> Column:
    """'empty', 'invalid_utf8', or NULL for a readable file."""
    return (
        F.when((length == 0) | (F.length(content) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(content.cast("string")), F.lit("invalid_utf8"))
    )


def decode(content: Column) -> Column:
    """Text of a readable file: UTF-8 decoded, line endings normalised."""
    return normalise_newlines(content.cast("string"))


def _one_per_doc(mail: DataFrame) -> DataFrame:
    # Rows equal in doc_id are exact copies, so any one of them will do.
    return mail.dropDuplicates(["doc_id"])


def ingest_mail_files(mail: DataFrame) -> DataFrame:
    """One document row per distinct readable ``doc_id``.

    Columns: doc_id, path, mailbox, modified_at, text, n_chars.  Both old and
    new versions of a path are kept; each has its own doc_id.  The result is
    hash-partitioned by doc_id, which the later joins with recogniser output
    reuse instead of shuffling the text again.
    """
    readable = mail.where(reject_reason(F.col("length"), F.col("content")).isNull())
    docs = _one_per_doc(readable.select("doc_id", "path", "mailbox", "modified_at", "content"))
    return docs.select(
        "doc_id", "path", "mailbox", "modified_at", decode(F.col("content")).alias("text")
    ).withColumn("n_chars", F.length("text").cast("bigint"))


def quarantine_unreadable_files(mail: DataFrame) -> DataFrame:
    """One row per distinct unreadable doc_id: doc_id, path, length, reason."""
    flagged = mail.select(
        "doc_id", "path", "length", reject_reason(F.col("length"), F.col("content")).alias("reason")
    )
    return _one_per_doc(flagged.where(F.col("reason").isNotNull()))


def readable_ids(mail: DataFrame, keep: list[str]) -> DataFrame:
    """``doc_id`` and the columns to ``keep`` of every distinct readable file; no text is shuffled."""
    readable = mail.where(reject_reason(F.col("length"), F.col("content")).isNull())
    return readable.select("doc_id", *keep).dropDuplicates(["doc_id"])


def latest_readable_ids(mail: DataFrame) -> DataFrame:
    """``(path, doc_id, n_versions)`` of the newest readable version of each path.

    Works on a narrow projection (no text), so choosing versions shuffles
    only ids and times.  Newest means greatest modified_at, then doc_id.
    """
    readable = mail.where(reject_reason(F.col("length"), F.col("content")).isNull()).select(
        "path", "doc_id", "modified_at"
    )
    return readable.groupBy("path").agg(
        F.max_by("doc_id", F.struct("modified_at", "doc_id")).alias("doc_id"),
        F.count_distinct("doc_id").alias("n_versions"),
    )


def latest_documents(mail: DataFrame, docs: DataFrame | None = None) -> DataFrame:
    """Readable documents restricted to the newest version of each path."""
    docs = ingest_mail_files(mail) if docs is None else docs
    ids = latest_readable_ids(mail).select("doc_id")
    return docs.join(ids, "doc_id", "left_semi")


def upsert_latest_versions(mail: DataFrame) -> DataFrame:
    """Documents keyed by path holding each path's newest readable version.

    Columns: path, doc_id, mailbox, modified_at, text, n_versions.  The
    choice depends only on the set of rows, so merging in any order or
    batching, or merging the same rows twice, gives the same table.
    """
    ids = latest_readable_ids(mail)
    docs = ingest_mail_files(mail)
    return docs.join(ids.drop("path"), "doc_id").select(
        "path", "doc_id", "mailbox", "modified_at", "text", "n_versions"
    )


def merge_versions(rows: DataFrame) -> DataFrame:
    """One row per path of old and new rows: the newest version, with the ids of all versions."""
    newest = [c for c in rows.columns if c not in ("path", "versions")]
    return rows.groupBy("path").agg(
        F.max_by(F.struct(*newest), F.struct("modified_at", "doc_id")).alias("row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("versions")))).alias("versions"),
    ).select("path", "row.*", "versions")


def upsert_into(table: KeyedTable, mail: DataFrame) -> DataFrame:
    """Merge a listing into a table keyed by path; see :func:`upsert_latest_versions` for the rows.

    Listings may come in any order and repeatedly: the ids of a path's
    versions are kept, so each counts once.
    """
    readable = mail.where(reject_reason(F.col("length"), F.col("content")).isNull())
    ids = readable.groupBy("path").agg(
        F.max_by("doc_id", F.struct("modified_at", "doc_id")).alias("doc_id"), F.array_sort(F.collect_set("doc_id")).alias("versions")
    )
    rows = ingest_mail_files(mail).join(ids.drop("path"), "doc_id")
    table.merge(rows.select("path", "doc_id", "mailbox", "modified_at", "text", "versions"), merge_versions)
    return table.read().withColumn("n_versions", F.size("versions").cast("bigint")).drop("versions")


def read_text_folder(spark: SparkSession, pattern: str) -> tuple[DataFrame, DataFrame]:
    """Read every file matching a glob or folder whole, as a listing.

    Returns ``(documents, rejects)``.  A pattern that matches nothing gives
    two empty tables rather than an error.  Spark's file source skips names
    starting with ``_`` or ``.``.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    try:
        raw = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(pattern)
        )
    except Exception as exc:  # a glob with no match raises PATH_NOT_FOUND
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        raw = spark.createDataFrame([], schema)
    listing = raw.select(
        F.xxhash64("path").alias("doc_id"),
        "path",
        F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("mailbox"),
        F.col("modificationTime").alias("modified_at"),
        F.col("modificationTime").alias("arrived_at"),
        "length",
        "content",
    )
    return ingest_mail_files(listing), quarantine_unreadable_files(listing)
