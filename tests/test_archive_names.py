"""Names across the archive, against plain versions that read one file at a time."""

import os

import pytest
import regex
from pyspark.sql import functions as F

from shroud.operators import phrases
from shroud.plans import archive_names, redaction_jobs
from shroud.plans.archive import Archive

B = "█"


def person_names(spark, folder):
    """Distinct person surfaces of every file."""
    arc = Archive(spark, folder)
    rows = arc.resolved().select("doc_id", "text", F.filter("spans", lambda s: s["label"] == "PERSON").alias("p")).collect()
    return {r.doc_id: (r.text, {s.surface for s in r.p}) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_full_names_are_masked_everywhere(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    files = person_names(spark, folder)
    names = {n for _, own in files.values() for n in own if len(regex.findall(r"\p{L}+", n)) > 1}
    before = {r.doc_id: r.redacted for r in redaction_jobs.redact_mail_archive(spark, folder).collect()}
    expected = {}
    for doc_id, redacted in before.items():
        text, out = files[doc_id][0], list(redacted)
        for name in (n for n in names if n in text):
            for m in regex.finditer(rf"(?<![\p{{L}}\p{{Nd}}]){regex.escape(name)}(?![\p{{L}}\p{{Nd}}])", text, overlapped=True):
                out[m.start() : m.end()] = B * len(name)
        expected[doc_id] = ("".join(out), out.count(B) - redacted.count(B))
    assert {r.doc_id: (r.redacted, r.n_added) for r in archive_names.mask_names_archive_wide(spark, folder).collect()} == expected
    assert sum(n for _, n in expected.values()) > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pseudonyms_equal_plain_version(spark, data_root, scale, tmp_path):
    folder = os.path.join(data_root, scale)
    files = person_names(spark, folder)
    words = lambda n: frozenset(regex.findall(r"\p{L}{2,}", n)) or frozenset([n])
    meant = {}
    for doc_id, (_, names) in files.items():
        full = {words(n) for n in names if not any(words(n) < words(m) for m in names)}
        for n in names:
            fits = [f for f in full if words(n) <= f]
            meant[doc_id, n] = " ".join(sorted(fits[0] if len(fits) == 1 else words(n)))
    numbers = {p: k for k, p in enumerate(sorted(set(meant.values())), 1)}
    expected = {}
    for doc_id, (text, names) in files.items():
        one_of = "|".join(map(regex.escape, sorted(names, key=len, reverse=True)))
        change = lambda m: f"[PERSON-{numbers[meant[doc_id, m.group()]]}]"
        rule = rf"(?<![\p{{L}}\p{{Nd}}])(?:{one_of})(?![\p{{L}}\p{{Nd}}])"
        expected[doc_id] = regex.subn(rule, change, text) if names else (text, 0)
    got = archive_names.pseudonymise_archive(spark, folder, str(tmp_path / "persons"))
    assert {r.doc_id: (r.pseudonymised, r.n_replaced) for r in got.collect()} == expected
    assert {r.person: r.number for r in spark.read.parquet(str(tmp_path / "persons")).collect()} == numbers


def test_dictionary_of_any_size(spark):
    # 300,000 made-up names, far more than fit into an expression.
    names = spark.range(300_000).select(F.concat(F.lit("Van N"), "id", F.lit(" Quill")).alias("phrase"))
    texts = spark.createDataFrame([(1, "Van N7 Quill, Van N7 Quills, xVan N8 Quill _Van N299999 Quill"), (2, "Van Quill"), (3, ""), (4, None)], "doc_id long, text string")
    found = {r.doc_id: [tuple(f) for f in r.found] for r in phrases.find_phrases(texts, names).collect()}
    assert found == {1: [(0, 12, "Van N7 Quill"), (44, 61, "Van N299999 Quill")]}
