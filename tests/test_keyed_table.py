"""Tables that are merged into, and the jobs that keep one. All mails are made up for the tests."""

import os

from shroud.plans import redaction_jobs
from shroud.streaming import jobs


def test_increments_equal_one_run(spark, small, tmp_path):
    target = str(tmp_path / "out")
    expected = {tuple(r) for r in redaction_jobs.redact_mail_archive(spark, small).select("output_path", "doc_id", "redacted", "report").collect()}
    for _ in range(2):
        assert {tuple(r) for r in jobs.incremental_batch_redaction(spark, small, target).collect()} == expected
    files = {str(p.relative_to(tmp_path / "out" / "files")): p.read_bytes().decode() for p in (tmp_path / "out" / "files").rglob("*") if p.is_file()}
    assert files == {path: redacted for path, _, redacted, _ in expected}
