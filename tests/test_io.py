"""Reading a folder of files and writing one file per document."""

import os

import pytest
from pyspark.sql import functions as F

from shroud.sources import mail as mail_source
from shroud.sources import output


def test_read_folder_decodes_normalises_and_rejects(spark, tmp_path):
    box = tmp_path / "maildir" / "owner-a" / "inbox"
    box.mkdir(parents=True)
    (box / "1.txt").write_bytes("x\r\ny\rz".encode("utf-8"))
    (box / "2.").write_bytes("Call █ 😀".encode("utf-8"))
    # Made-up corrupt bytes: not valid UTF-8.
    (box / "3.txt").write_bytes(b"\xff\xfeA")
    docs, rejects = mail_source.read_text_folder(spark, str(tmp_path / "maildir"))
    texts = {os.path.basename(r.path): r.text for r in docs.collect()}
    assert texts == {"1.txt": "x\ny\nz", "2.": "Call █ 😀"}
    assert [(os.path.basename(r.path), r.reason) for r in rejects.collect()] == [("3.txt", "invalid_utf8")]


def test_read_folder_with_no_match_is_empty(spark, tmp_path):
    docs, rejects = mail_source.read_text_folder(spark, str(tmp_path / "nothing" / "*.txt"))
    assert docs.count() == 0 and rejects.count() == 0


def test_write_files_exact_bytes_and_no_partials(spark, tmp_path):
    rows = spark.createDataFrame(
        [("a/inbox/1.censored", 1, "Text with nothing to hide"), ("b/x.censored", 2, "██ line\n")],
        "output_path string, doc_id long, redacted string",
    )
    out = tmp_path / "out"
    written = {r.output_path: r.n_bytes for r in output.write_censored_files(rows, str(out)).collect()}
    assert (out / "a/inbox/1.censored").read_bytes() == b"Text with nothing to hide"
    assert (out / "b/x.censored").read_bytes() == "██ line\n".encode("utf-8")
    assert written == {"a/inbox/1.censored": 25, "b/x.censored": len("██ line\n".encode("utf-8"))}
    # A leftover temporary file of the writer is removed; real files stay.
    (out / "a/inbox/.tmp123.partial").write_bytes(b"half")
    assert output.remove_partial_files(str(out)) == 1
    assert sorted(p.name for p in (out / "a/inbox").iterdir()) == ["1.censored"]


def test_collision_fails_before_writing(spark, tmp_path):
    rows = spark.createDataFrame(
        [("x/1.censored", 1, "a"), ("x/1.censored", 2, "b")], "output_path string, doc_id long, redacted string"
    )
    with pytest.raises(output.OutputCollision):
        output.write_censored_files(rows, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_reports_written_only_with_destination(spark, tmp_path):
    rows = spark.createDataFrame([("File: /out/a.censored\n\n",)], "report string")
    output.write_reports(rows, None)
    dest = tmp_path / "reports"
    output.write_reports(rows, str(dest))
    assert spark.read.text(str(dest)).where(F.col("value") == "File: /out/a.censored").count() == 1
