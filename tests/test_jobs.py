"""Jobs over the test tables: SQL oracles, brute-force checks and laws."""

import os

import duckdb
import pytest
import regex
from pyspark.sql import functions as F

from shroud.functions.patterns import DATE_RULES, NAME_CANDIDATE, PHONE_PATTERNS, PHONE_RULES
from shroud.plans import redaction_jobs, reports, shared_tables

B = "█"

ORACLES = {
    "detection_score_profile": (reports.detection_score_profile, reports.DETECTION_SCORE_PROFILE_SQL),
    "late_arrivals_by_mailbox": (reports.late_arrivals_by_mailbox, reports.LATE_ARRIVALS_BY_MAILBOX_SQL),
}


def _norm(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 9)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sql_oracle(spark, data_root, name, scale):
    job, sql = ORACLES[name]
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ["annotations", "detections", "token_tags", "mail_files"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert len(got) > 0
    assert _norm(got) == _norm(expected)


WORD = r"[\p{L}\p{Nd}_]"
# A plain spelling of the rules, independent of the library's optimised
# patterns: a two-sided boundary and a flat, longest-first month list.
PLAIN_BOUNDARY = rf"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"
MONTHS = (
    "september|february|november|december|january|october|august|april|march|"
    "sept|june|july|may|jan|feb|mar|apr|jun|jul|aug|sep|oct|nov|dec"
)
PLAIN_MONTH = rf"(?<!{WORD})(?i:{MONTHS})(?!{WORD})"


def _python_pattern(java: str) -> str:
    # Java's \d and \s are ASCII; the regex module's are Unicode.
    return java.replace(r"\d", "[0-9]").replace(r"\s", "[ \\t\\n\\x0b\\f\\r]")


def _plain(rule: str) -> str:
    return _python_pattern(rule).replace("<M>", PLAIN_MONTH).replace(r"\b", PLAIN_BOUNDARY)


def _texts(spark, folder):
    return {r.doc_id: r.text for r in redaction_jobs.ingest_mail_files(spark, folder).select("doc_id", "text").collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_rule_matches_equal_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    texts = _texts(spark, folder)
    expected = set()
    for rules in (PHONE_RULES, DATE_RULES):
        for name, rule in rules.items():
            compiled = regex.compile(_plain(rule))
            for doc_id, text in texts.items():
                for m in compiled.finditer(text):
                    expected.add((doc_id, name, m.start(), m.end(), m.group(0)))
    got = set()
    for job in (redaction_jobs.detect_phones, redaction_jobs.detect_dates):
        got |= {tuple(r) for r in job(spark, folder).collect()}
    assert expected
    assert got == expected


def test_name_candidates_equal_brute_force(spark, small):
    texts = _texts(spark, small)
    compiled = regex.compile(_plain(NAME_CANDIDATE))
    expected = {
        (doc_id, i, m.start(), m.end(), m.group(0))
        for doc_id, text in texts.items()
        for i, m in enumerate(compiled.finditer(text))
    }
    got = {tuple(r) for r in redaction_jobs.name_candidates(spark, small).collect()}
    assert expected and got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_and_rejects_partition_the_listing(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    docs = redaction_jobs.ingest_mail_files(spark, folder)
    rejects = redaction_jobs.quarantine_unreadable_files(spark, folder)
    listed = {r.doc_id for r in spark.read.parquet(f"{folder}/mail_files.parquet").select("doc_id").distinct().collect()}
    good = [r.doc_id for r in docs.select("doc_id").collect()]
    bad = [r.doc_id for r in rejects.select("doc_id").collect()]
    assert len(good) == len(set(good)) and len(bad) == len(set(bad))
    assert set(good) | set(bad) == listed and not set(good) & set(bad)
    assert docs.where(F.col("text").contains("\r")).count() == 0


def test_full_redaction_laws(spark, small):
    out = redaction_jobs.redact_mail_archive(spark, small).collect()
    texts = _texts(spark, small)
    assert out
    for r in out:
        text = texts[r.doc_id]
        assert len(r.redacted) == len(text)
        assert all(a == b or b == B for a, b in zip(text, r.redacted))
        for pattern in PHONE_PATTERNS.values():
            for m in regex.finditer(_python_pattern(pattern), text):
                assert m.group(0) not in r.redacted
        assert r.report.startswith("File: /out/") and r.report.endswith("\n\n")


def test_invariants_check_finds_nothing(spark, small):
    assert redaction_jobs.redaction_invariants_check(spark, small).count() == 0


def test_shared_documents_phone_masking(spark, small):
    rows = shared_tables.mask_phones_documents(spark, small).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert len(rows) == len(docs)
    assert sum(r.n_phones for r in rows) > 0
    for r in rows:
        assert len(r.redacted) == len(docs[r.doc_id])


def test_chunks_rebuild_text(spark, small):
    chunks = redaction_jobs.chunk_long_documents(spark, small).collect()
    texts = _texts(spark, small)
    rebuilt = {}
    for c in sorted(chunks, key=lambda c: (c.doc_id, c.chunk)):
        rebuilt[c.doc_id] = rebuilt.get(c.doc_id, "") + c.chunk_text[:2000]
    assert rebuilt == {k: v for k, v in texts.items() if v}


def _word_char(c):
    import unicodedata

    cat = unicodedata.category(c)
    return cat.startswith("L") or cat == "Nd" or c == "_"


def _gazetteer_rows(spark, folder, kinds):
    rows = spark.read.parquet(f"{folder}/gazetteer.parquet").collect()
    return {(r.phrase.strip(), r.label) for r in rows if r.kind in kinds and r.phrase and r.phrase.strip() and r.label}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recognize_gazetteer_equals_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    texts = _texts(spark, folder)
    expected = set()
    for phrase, label in _gazetteer_rows(spark, folder, {"phrase", "token"}):
        for doc_id, text in texts.items():
            at = text.find(phrase)
            while at >= 0:
                end = at + len(phrase)
                before_ok = at == 0 or not _word_char(text[at - 1])
                after_ok = end == len(text) or not _word_char(text[end])
                if before_ok and after_ok:
                    expected.add((doc_id, at, end, label, phrase))
                at = text.find(phrase, at + 1)
    got = {tuple(r) for r in redaction_jobs.recognize_gazetteer(spark, folder).collect()}
    assert expected and got == expected


def test_tag_tokens_lexicon_equals_brute_force(spark, small):
    texts = _texts(spark, small)
    labels = {}
    for phrase, label in _gazetteer_rows(spark, small, {"token"}):
        labels.setdefault(phrase, set()).add(label)
    expected = set()
    for doc_id, text in texts.items():
        words = [(m.start(), m.end(), m.group(0)) for m in regex.finditer(r"\p{L}+", text)]
        prev = None
        for start, end, word in words:
            for lab in labels.get(word, ()):
                joined = (
                    prev is not None
                    and lab in labels.get(prev[2], ())
                    and text[prev[1]:start] == " "
                )
                expected.add((doc_id, start, end, ("I-" if joined else "B-") + lab))
            prev = (start, end, word)
    got = {tuple(r) for r in redaction_jobs.tag_tokens_lexicon(spark, small).collect()}
    assert expected and got == expected


def test_utc_day_ignores_session_time_zone(spark):
    import datetime

    from shroud.session import utc_day

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ts = datetime.datetime(2001, 7, 1, 2, 30, tzinfo=datetime.timezone.utc)
        day = spark.createDataFrame([(ts,)], "t timestamp").select(utc_day(F.col("t")).alias("d")).first().d
        assert day == datetime.date(2001, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_small_distinct_counts_are_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.mailbox: r.approx_distinct for r in reports.approx_distinct_names_per_mailbox(spark, folder).collect()}
    spans = reports._selected_persons(reports.Archive(spark, folder))
    exact = {r.mailbox: r.n for r in spans.groupBy("mailbox").agg(F.count_distinct("surface").alias("n")).collect()}
    assert got and got == exact


def test_link_name_variants_equals_union_find(spark, small):
    rows = reports.link_name_variants(spark, small).collect()
    surfaces = [r.surface for r in rows]
    assert len(surfaces) == len(set(surfaces)) and surfaces
    words = {s: set(regex.findall(r"\p{L}{2,}", s)) for s in surfaces}
    parent = {s: s for s in surfaces}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in surfaces:
        for b in surfaces:
            if a != b and words[a] and words[a] <= words[b]:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for s in surfaces:
        groups.setdefault(find(s), []).append(s)
    expected = {s: (min(g), len(g)) for g in groups.values() for s in g}
    assert {r.surface: (r.group_id, r.group_size) for r in rows} == expected
    assert any(size > 1 for _, size in expected.values())
