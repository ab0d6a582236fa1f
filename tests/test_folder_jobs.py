"""From a folder of files to censored files, with the default recognisers."""

import os

import pytest
import regex
from pyspark.sql import functions as F

from shroud.functions.patterns import INFORMAL_DATE_RULES
from shroud.plans import redaction_jobs

from .test_jobs import _plain, _texts, _word_char

B = "█"
POLICY = [("names", "PERSON"), ("phones", "PHONE"), ("dates", "DATE")]


def _phrases_in(text, entries):
    for phrase, label in entries:
        at = text.find(phrase)
        while at >= 0:
            end = at + len(phrase)
            if (at == 0 or not _word_char(text[at - 1])) and (end == len(text) or not _word_char(text[end])):
                yield at, end, label
            at = text.find(phrase, at + 1)


def _informal(text):
    for name, rule in INFORMAL_DATE_RULES.items():
        for m in regex.finditer(_plain(rule), text):
            yield name, m.start(), m.end(), m.group(0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_informal_dates_equal_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = {(i, *m) for i, text in _texts(spark, folder).items() for m in _informal(text)}
    assert expected and {tuple(r) for r in redaction_jobs.detect_informal_dates(spark, folder).collect()} == expected


def test_informal_date_forms():
    found = lambda text: [m[3] for m in _informal(text)]
    assert found("5 May 2001") == ["5 May 2001"] and found("May 5, 2001") == ["May 5, 2001"]
    assert found("15 May 2001, May 15, Mondays") == [] and found("TODAY") == ["TODAY"]


@pytest.fixture
def tables(spark):
    gazetteer = spark.createDataFrame([("Ada Quill", "PERSON", "phrase")], "phrase string, label string, kind string")
    return gazetteer, spark.createDataFrame(POLICY, "category string, label string")


def test_archive_run_leaves_files_reports_and_rejects(spark, small, tmp_path):
    target = tmp_path / "run"
    rows = {r.output_path: r for r in redaction_jobs.redact_mail_archive(spark, small, str(target)).collect()}
    files = {str(p.relative_to(target / "files")): p.read_bytes().decode() for p in (target / "files").rglob("*") if p.is_file()}
    assert files == {path: r.redacted for path, r in rows.items()}
    assert spark.read.text(str(target / "reports")).where(F.col("value").startswith("File: ")).count() == len(rows)
    rejects = redaction_jobs.quarantine_unreadable_files(spark, small)
    assert spark.read.parquet(str(target / "rejects")).count() == rejects.count()
