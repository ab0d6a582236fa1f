"""Streaming jobs against row-at-a-time versions written in plain Python."""

import collections
import datetime
import os

import regex
from pyspark.sql import functions as F

from shroud.functions.patterns import DATE_RULES, PHONE_RULES
from shroud.plans import redaction_jobs
from shroud.sources import mail
from shroud.streaming import jobs

from .test_jobs import _plain

UTC = datetime.timezone.utc


def _listing(spark, folder):
    return spark.read.parquet(f"{folder}/mail_files.parquet").dropDuplicates(["doc_id"]).collect()


def test_mailbox_sessions_equal_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.mailbox, r.session_start): (r.session_end, r.n_files) for r in jobs.stream_mailbox_sessions(spark, folder).collect()}
    by = collections.defaultdict(list)
    for r in _listing(spark, folder):
        by[r.mailbox].append(r.modified_at)
    gap = datetime.timedelta(minutes=30)
    expected = {}
    for mailbox, times in by.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last > gap:
                expected[(mailbox, start)] = (last + gap, n)
                start, n = t, 0
            last = t
            n += 1
        expected[(mailbox, start)] = (last + gap, n)
    assert got == expected


def test_daily_watermark_equals_row_at_a_time(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text for r in redaction_jobs.ingest_mail_files(spark, folder).collect()}
    rows = sorted(
        (r for r in _listing(spark, folder) if r.doc_id in texts), key=lambda r: (r.arrived_at, r.doc_id)
    )
    phones = [regex.compile(_plain(p)) for p in PHONE_RULES.values()]
    dates = [regex.compile(_plain(p)) for p in DATE_RULES.values()]
    counts = collections.defaultdict(lambda: [0, 0, 0, 0])
    seen = None
    for r in rows:
        ts = r.modified_at.replace(tzinfo=UTC) if r.modified_at.tzinfo is None else r.modified_at
        day = ts.astimezone(UTC).date()
        day_end = datetime.datetime.combine(day + datetime.timedelta(days=1), datetime.time(), UTC)
        dropped = seen is not None and day_end <= seen - datetime.timedelta(hours=48)
        c = counts[day]
        if dropped:
            c[3] += 1
        else:
            c[0] += 1
            c[1] += any(p.search(texts[r.doc_id]) for p in phones)
            c[2] += any(p.search(texts[r.doc_id]) for p in dates)
        seen = ts if seen is None else max(seen, ts)
    got = {
        r.day: [r.n_files, r.n_with_phone, r.n_with_date, r.n_dropped]
        for r in jobs.stream_daily_detections_watermark(spark, folder).collect()
    }
    assert sum(c[3] for c in counts.values()) > 0
    assert got == dict(counts)


def test_stream_dedupe_and_rejects(spark, small):
    listed = spark.read.parquet(f"{small}/mail_files.parquet")
    deduped = jobs.stream_dedupe_listings(spark, small)
    assert deduped.count() == listed.select("doc_id").distinct().count()
    rejects = {r.doc_id for r in jobs.stream_quarantine_unreadable(spark, small).collect()}
    batch = {r.doc_id for r in redaction_jobs.quarantine_unreadable_files(spark, small).collect()}
    assert rejects == batch
    assert deduped.where(F.col("doc_id").isNull()).count() == 0


def test_streams_go_on_in_their_target_folder(spark, small, tmp_path):
    rows = spark.read.parquet(f"{small}/mail_files.parquet")
    for table in ("detections", "policy"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    # A listing written as a folder; the second one repeats part of the first.
    rows.where("doc_id % 3 < 2").write.parquet(str(tmp_path / "mail_files.parquet"))
    run = {
        "redacted": lambda: jobs.redact_arrivals_stream(spark, str(tmp_path), str(tmp_path / "redacted")),
        "versions": lambda: jobs.stream_upsert_latest_versions(spark, str(tmp_path), str(tmp_path / "versions")),
        "hourly": lambda: jobs.stream_hourly_arrivals(spark, str(tmp_path), str(tmp_path / "hourly")),
    }
    for job in run.values():
        job()
    rows.where("doc_id % 3 > 0").write.parquet(str(tmp_path / "mail_files_2.parquet"))
    again = {name: job() for name, job in run.items()}
    readable = sorted(r.doc_id for r in mail.ingest_mail_files(rows).select("doc_id").collect())
    assert sorted(r.doc_id for r in again["redacted"].collect()) == readable
    expected = mail.upsert_latest_versions(rows).select("path", "doc_id", "n_versions")
    assert sorted(again["versions"].select("path", "doc_id", "n_versions").collect()) == sorted(expected.collect())
    assert again["hourly"].agg(F.sum("n_files")).first()[0] == rows.select("doc_id").distinct().count()
