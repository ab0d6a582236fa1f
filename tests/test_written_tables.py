"""Jobs that leave tables behind."""

from shroud.plans import redaction_jobs


def test_ingest_writes_documents_and_rejects(spark, small, tmp_path):
    docs = redaction_jobs.ingest_mail_files(spark, small, str(tmp_path / "in"))
    stored = spark.read.parquet(str(tmp_path / "in" / "documents"))
    assert stored.columns == docs.columns and stored.count() == docs.count() > 0
    rejects = redaction_jobs.quarantine_unreadable_files(spark, small, str(tmp_path / "bad"))
    key = lambda df: sorted(map(tuple, df.collect()))
    assert key(spark.read.parquet(str(tmp_path / "in" / "rejects"))) == key(rejects) == key(spark.read.parquet(str(tmp_path / "bad")))
