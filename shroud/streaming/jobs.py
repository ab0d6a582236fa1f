"""Streaming and incremental jobs over arriving mail files.

Listings are read with ``readStream`` and an explicit schema; every query
keeps a checkpoint under the cluster's checkpoint folder, so a restart
resumes without losing or repeating rows.  Sinks are parquet folders; sinks
that must replace rows (upserts) go through ``foreachBatch`` and write one
folder per batch id, so replaying a batch rewrites the same folder.

Each job function runs its stream to completion (``availableNow``) and
returns the resulting table, which is what a scheduled run produces.  Its
``target`` folder holds the tables and the checkpoint: a later run with the
same folder takes up where the last one stopped.  Without one, a run starts
afresh in a new folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import detect, redaction
from ..plans.archive import Archive
from ..session import DAY_MICROS, scratch_path, stored, utc_day
from ..sources import mail as mail_source
from ..sources import output
from ..sources.keyed_table import KeyedTable, newest_by

DAY_US = 24 * 3600 * 1_000_000


def mail_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The listing as a stream: parquet files named ``mail_files*.parquet``, or
    files in folders of such names, arrive as new batches when they appear."""
    return spark.readStream.schema(mail_source.MAIL_FILES_SCHEMA).parquet(f"{folder.rstrip('/')}/mail_files*.parquet")


def run_to_table(stream: DataFrame, spark: SparkSession, name: str, target: str | None = None) -> DataFrame:
    """Run a stream with a checkpoint into a parquet table; return the table."""
    base = target or scratch_path(spark, name)
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{base}/table")
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table")


def _flag(stream: DataFrame) -> DataFrame:
    return stream.withColumn("reason", mail_source.reject_reason(F.col("length"), F.col("content")))


def stream_quarantine_unreadable(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rejects table of unreadable files, written as they arrive; repeats once."""
    flagged = _flag(mail_stream(spark, folder)).where(F.col("reason").isNotNull())
    rejects = flagged.select("doc_id", "path", "length", "reason").dropDuplicates(["doc_id"])
    return run_to_table(rejects, spark, "stream-rejects", target)


def stream_dedupe_listings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Each file version once, however far apart its repeats arrive (ids kept in state)."""
    listing = mail_stream(spark, folder).select("doc_id", "path", "mailbox", "modified_at", "arrived_at")
    return run_to_table(listing.dropDuplicates(["doc_id"]), spark, "stream-dedupe", target)


def stream_late_file_alerts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """An alert row per file arriving more than a day after its file time."""
    delay = F.unix_micros("arrived_at") - F.unix_micros("modified_at")
    late = (
        mail_stream(spark, folder)
        .where(delay > F.lit(DAY_US))
        .select("doc_id", "path", "mailbox", (delay / F.lit(3600 * 1_000_000.0)).alias("delay_hours"))
        .dropDuplicates(["doc_id"])
    )
    return run_to_table(late, spark, "stream-late", target)


def stream_hourly_arrivals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Files, bytes and unreadable files per mailbox and arrival hour."""
    flagged = _flag(mail_stream(spark, folder)).select("doc_id", "mailbox", "arrived_at", "length", "reason")
    unique = flagged.dropDuplicates(["doc_id"])
    counts = unique.groupBy(F.window("arrived_at", "1 hour").alias("w"), "mailbox").agg(
        F.count("*").alias("n_files"),
        F.sum("length").alias("n_bytes"),
        F.count_if(F.col("reason").isNotNull()).alias("n_unreadable"),
    )
    base = target or scratch_path(spark, "stream-hourly")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/table")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table = spark.read.parquet(f"{base}/table")
    return table.select(F.col("w.start").alias("window_start"), "mailbox", "n_files", "n_bytes", "n_unreadable")


def stream_upsert_latest_versions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Keep a documents table keyed by path current from the file stream.

    A batch only adds its own file versions, in a folder named by its id, so a
    batch replayed after a stop writes the same folder again and earlier rows
    are never touched.  The newest version of each path is chosen on reading.
    """
    base = target or scratch_path(spark, "stream-upsert")

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = mail_source.ingest_mail_files(batch).select("path", "doc_id", "mailbox", "modified_at", "text")
        rows.write.mode("overwrite").parquet(f"{base}/versions/batch={batch_id}")

    query = (
        mail_stream(spark, folder)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return newest_versions(spark.read.parquet(f"{base}/versions"))


def newest_versions(versions: DataFrame) -> DataFrame:
    """The newest row of each path, with the number of its versions; rows may repeat."""
    ids = versions.groupBy("path").agg(
        F.max(F.struct("modified_at", "doc_id")).alias("newest"), F.count_distinct("doc_id").alias("n_versions")
    )
    newest = versions.join(ids.select(F.col("newest.doc_id").alias("doc_id"), "n_versions"), "doc_id")
    return newest.select("path", "doc_id", "mailbox", "modified_at", "text", "n_versions").dropDuplicates(["doc_id"])


def redact_arrivals_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Phone redaction of arriving files; rejects go to their own table."""
    arc = Archive(spark, folder)
    labels = arc.labels(["phones"])
    base = target or scratch_path(spark, "stream-redact")
    dets = redaction.group_model_spans(arc.detections)

    def process(batch: DataFrame, batch_id: int) -> None:
        flagged = _flag(batch)
        flagged.where(F.col("reason").isNotNull()).select("doc_id", "path", "length", "reason").write.mode(
            "overwrite"
        ).parquet(f"{base}/rejects/batch={batch_id}")
        docs = mail_source.ingest_mail_files(batch).join(
            batch.select("doc_id", "arrived_at").dropDuplicates(["doc_id"]), "doc_id"
        )
        with_dets = redaction.attach(docs, dets, "dets", redaction.MODEL_SPAN_TYPE)
        spans = with_dets.withColumn(
            "spans", redaction.resolve(F.col("text"), redaction.builtin_rules(), F.col("dets"))
        )
        red = redaction.entity_pass(spans, labels)
        red.select("doc_id", "path", "arrived_at", F.col("pass1").alias("redacted")).write.mode("overwrite").parquet(
            f"{base}/redacted/batch={batch_id}"
        )

    query = (
        mail_stream(spark, folder)
        .dropDuplicates(["doc_id"])
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/redacted").drop("batch")


def stream_mailbox_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per mailbox (gaps over 30 minutes start a new one).

    The deduplicated listing is kept by a stream; sessions are then cut
    exactly over the whole history.  To keep one busy mailbox out of a
    single task, rows are grouped by mailbox and UTC day: each day's first
    row looks back to the previous day's last time through a small per-day
    table, and session numbers are offset by the count of sessions started
    on earlier days.
    """
    listing = stream_dedupe_listings(spark, folder).select("mailbox", "modified_at")
    gap = F.lit(30 * 60 * 1_000_000)
    t = F.unix_micros("modified_at")
    rows = listing.withColumn("t", t).withColumn("bucket", utc_day(F.col("modified_at")))
    bounds = rows.groupBy("mailbox", "bucket").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    order_b = Window.partitionBy("mailbox").orderBy("bucket")
    bounds = bounds.withColumn("prev_last", F.lag("last_t").over(order_b))
    w = Window.partitionBy("mailbox", "bucket").orderBy("t")
    local = rows.join(bounds, ["mailbox", "bucket"]).withColumn(
        "prev", F.coalesce(F.lag("t").over(w), F.col("prev_last"))
    )
    local = local.withColumn("new", (F.col("prev").isNull() | (F.col("t") - F.col("prev") > gap)).cast("int"))
    local = local.withColumn("local_id", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_bucket = local.groupBy("mailbox", "bucket").agg(F.sum("new").alias("n_new"))
    offsets = per_bucket.withColumn(
        "offset", F.coalesce(F.sum("n_new").over(order_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    numbered = local.join(offsets.select("mailbox", "bucket", "offset"), ["mailbox", "bucket"]).withColumn(
        "session", F.col("offset") + F.col("local_id")
    )
    sessions = numbered.groupBy("mailbox", "session").agg(
        F.min("modified_at").alias("session_start"), F.max("modified_at").alias("last"), F.count("*").alias("n_files")
    )
    return sessions.select(
        "mailbox", "session_start", (F.col("last") + F.expr("INTERVAL 30 MINUTES")).alias("session_end"), "n_files"
    )


def stream_daily_detections_watermark(spark: SparkSession, folder: str, delay_hours: int = 48) -> DataFrame:
    """Daily counts by file time, closing each day once the watermark passes it.

    Rows are taken in arrival order (ties by doc_id); a row's watermark is
    the greatest file time among earlier rows minus ``delay_hours``, and a
    row whose day has ended by then is dropped and counted as such.  The
    running maximum is computed per arrival hour, with earlier hours carried
    in through a small per-hour table, so no task sees the whole stream.
    """
    listing = stream_dedupe_listings(spark, folder).select("doc_id", "arrived_at")
    arc = Archive(spark, folder)
    docs = arc.docs.select("doc_id", "modified_at", "text").join(listing, "doc_id")
    t = F.unix_micros("modified_at")
    hour = F.floor(F.unix_micros("arrived_at") / F.lit(3600 * 1_000_000))
    rows = docs.withColumn("t", t).withColumn("ahour", hour)
    # One row per arrival hour: small enough for an unpartitioned window.
    per_hour = rows.groupBy("ahour").agg(F.max("t").alias("hour_max"))
    per_hour = per_hour.withColumn(
        "before", F.max("hour_max").over(Window.orderBy("ahour").rowsBetween(Window.unboundedPreceding, -1))
    )
    w = Window.partitionBy("ahour").orderBy("arrived_at", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.join(per_hour.select("ahour", "before"), "ahour").withColumn(
        "seen", F.greatest(F.max("t").over(w), F.col("before"))
    )
    day = utc_day(F.col("modified_at"))
    day_end = (F.unix_date(day) + 1).cast("long") * F.lit(DAY_MICROS)
    watermark = F.col("seen") - F.lit(delay_hours * 3600 * 1_000_000)
    flagged = ranked.withColumn("dropped", F.col("seen").isNotNull() & (day_end <= watermark))
    flagged = flagged.withColumn("has_phone", F.size(detect.phone_matches(F.col("text"))) > 0).withColumn(
        "has_date", F.size(detect.date_matches(F.col("text"))) > 0
    )
    return flagged.groupBy(day.alias("day")).agg(
        F.count_if(~F.col("dropped")).alias("n_files"),
        F.count_if(~F.col("dropped") & F.col("has_phone")).alias("n_with_phone"),
        F.count_if(~F.col("dropped") & F.col("has_date")).alias("n_with_date"),
        F.count_if("dropped").alias("n_dropped"),
    )


def write_censored_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Phone-redacted latest versions written as one file per output path."""
    arc = Archive(spark, folder)
    out = out or scratch_path(spark, "censored")
    rows = stored(censored_rows(arc), "censored-rows")
    written = output.write_censored_files(rows, out)
    return written


def censored_rows(arc: Archive) -> DataFrame:
    labels = arc.labels(["phones"])
    red = redaction.entity_pass(arc.resolved(arc.latest_docs), labels)
    return red.select(output.output_path(F.col("path")).alias("output_path"), "doc_id", F.col("pass1").alias("redacted"))


def resume_interrupted_redaction(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Finish a file-writing run that stopped part way.

    Partial files of the writer are removed; files whose bytes already equal
    the redacted text are kept; everything else is (re)written.  The result
    equals one uninterrupted run.
    """
    arc = Archive(spark, folder)
    out = out or scratch_path(spark, "censored")
    output.remove_partial_files(out)
    rows = stored(censored_rows(arc), "censored-rows")
    output.check_collisions(rows)
    # Files whose bytes already equal the text are left as they are.
    rows.select("output_path", "redacted").foreachPartition(output._write_partition(out, skip_complete=True))
    return rows.select("output_path", "doc_id", F.octet_length("redacted").cast("bigint").alias("n_bytes"))


def incremental_batch_redaction(
    spark: SparkSession, folder: str, target: str | None = None, cutoff: str = "2001-07-01 00:00:00"
) -> DataFrame:
    """Daily batch: redact only the rows that arrived since the last run and merge them by output path.

    ``target`` holds the table ``rows`` and the censored ``files``.  In a new
    target, rows that arrived before ``cutoff`` (UTC) are a run of their own.
    A row gives way only to a version with a greater (modified_at, doc_id),
    so running an increment twice changes nothing.  Two paths with one
    output path stop the run.
    """
    target = target or scratch_path(spark, "incremental")
    table = KeyedTable(spark, f"{target}/rows", "output_path")
    arc = Archive(spark, folder)
    if table.mark is None:
        first = int(datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc).timestamp()) * 1_000_000
        _redact_arrivals(arc, table, f"{target}/files", F.unix_micros("arrived_at") < first, first)
    newest = arc.mail.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
    mark = table.mark
    # Rows of the mark's own microsecond are read again, in case some came after the last run.
    _redact_arrivals(arc, table, f"{target}/files", F.unix_micros("arrived_at") >= mark, max(mark, newest or mark))
    return table.read().select("output_path", "doc_id", "redacted", "report")


def _redact_arrivals(arc: Archive, table: KeyedTable, files: str, arrived: Column, mark: int) -> None:
    docs = mail_source.latest_documents(arc.mail.where(arrived))
    rows = arc.archive_output(docs=docs).select("output_path", "path", "doc_id", "modified_at", "redacted", "report")
    rows = stored(rows, "redacted-arrivals")
    output.check_collisions(rows)
    before = table.read()
    if before is not None:
        known = before.select("output_path", F.col("path").alias("known"))
        output.check_collisions(rows.join(known, "output_path").where("path != known"), most=0)
    table.merge(rows, newest_by("output_path", "modified_at", "doc_id"), mark)
    current = table.read().select("output_path", "doc_id")
    output.write_files(rows.join(current, ["output_path", "doc_id"], "left_semi"), files)
