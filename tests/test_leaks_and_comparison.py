"""Undone masks and compared recognisers, against plain versions position by position."""

import os
from collections import defaultdict
from itertools import combinations

import pytest

from shroud.plans import comparison, leaks, redaction_jobs
from shroud.plans.archive import Archive

B = "█"
SPACE = " \t\n\x0b\f\r"


def exposed_lines(rows):
    copies = defaultdict(list)
    for doc_id, text, redacted in rows:
        at = 0
        for line in text.split("\n"):
            hidden = {k for k, c in enumerate(line) if redacted[at + k] == B != c}
            copies[line].append((doc_id, at, hidden))
            at += len(line) + 1
    found = set()
    for line, some in copies.items():
        anywhere = set().union(*(h for _, _, h in some))
        for doc_id, at, hidden in some:
            if n := sum(line[k] not in SPACE for k in anywhere - hidden):
                found.add((doc_id, at, n, len(some)))
    return found


def test_lines_that_undo_masks(spark):
    long = "Mr Quill " * 20
    rows = [
        (1, "Ada Quill\nhi", f"{B * 9}\nhi"), (2, "x\nAda Quill\nAda Quill", f"x\n{B * 3} Quill\nAda Quill"), (3, "a\nb", f"a{B}b"), (4, "a\nb\n", "a\nb\n"),
        (5, long, long.replace("Quill", B * 5)), (6, long, long), (7, long, long.replace("Mr", B * 2)), (8, "", ""), (9, f"{B}é", f"{B}é"), (10, f"{B}é", B * 2),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, redacted string")
    assert {tuple(r) for r in leaks.undone_masks(table).collect()} == exposed_lines(rows)


def test_lines_and_their_bitmaps(spark):
    # Made-up texts; the mask of the first one covers a line break.
    long = "a" * 59 + "😀b c"
    rows = [(1, f"\nAnn\nBo\n{long}", f"\nA█████\n{long[:59]}██ c"), (2, "x █", "x █"), (3, "y", None), (4, None, None), (None, "", "")]
    found = leaks.lines_of(spark.createDataFrame(rows, "doc_id long, text string, redacted string"))
    bit = lambda k: 1 << 59 - k
    assert [(r.doc_id, r.line_start, r.line, r.hidden, r.space) for r in found.orderBy("doc_id", "line_start").collect()] == [
        (1, 1, "Ann", [bit(1) | bit(2)], [0]),
        (1, 5, "Bo", [bit(0) | bit(1)], [0]),
        (1, 8, long, [bit(59), bit(0)], [0, bit(1)]),
        (2, 0, "x █", None, [bit(1)]),
        (3, 0, "y", None, [0]),
    ]


@pytest.mark.parametrize("scale", ["odd"])
def test_undone_masks_of_an_archive(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = Archive(spark, folder).archive_output().select("doc_id", "text", "redacted").collect()
    expected = exposed_lines(rows)
    assert expected and {tuple(r) for r in leaks.masks_undone_by_copies(spark, folder).collect()} == expected


@pytest.mark.parametrize("scale", ["odd"])
def test_compared_recognisers(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    arc = Archive(spark, folder)
    texts = {r.doc_id: r.text for r in arc.docs.collect()}
    categories = defaultdict(set)
    for r in arc.table("policy").collect():
        categories[r.label].add(r.category)
    gold = [(r.doc_id, r.span_start, r.span_end, r.label) for r in arc.annotations.collect()]
    reviewed = {g[0] for g in gold} & set(texts)
    sources = {
        "gold": gold,
        "gazetteer": [(r.doc_id, r.span_start, r.span_end, r.label) for r in redaction_jobs.recognize_gazetteer(spark, folder).collect()],
        "rules": [(r.doc_id, r.span_start, r.span_end, label) for job, label in ((redaction_jobs.detect_phones, "PHONE"), (redaction_jobs.detect_dates, "DATE")) for r in job(spark, folder).collect()],
        "spans": [(r.doc_id, r.span_start, r.span_end, r.label) for r in arc.detections.collect()],
        "tags": [(r.doc_id, r.span_start, r.span_end, r.tag) for r in arc.token_tags.collect()],
    }
    covered = defaultdict(set)
    for source, spans in sources.items():
        for doc_id, a, b, label in spans:
            if doc_id in reviewed:
                for category in categories.get(label, ()):
                    covered[category, source] |= {(doc_id, k) for k in range(max(a, 0), min(b, len(texts[doc_id]))) if texts[doc_id][k] not in SPACE}
    expected = set()
    for category in set().union(*categories.values()):
        for some in (s for n in range(1, 5) for s in combinations(("gazetteer", "rules", "spans", "tags"), n)):
            found, right = set().union(*(covered[category, s] for s in some)), covered[category, "gold"]
            hit = len(found & right)
            expected.add((category, "+".join(some), len(right), len(found), hit, hit / len(found) if found else None, hit / len(right) if right else None))
    assert {tuple(r) for r in comparison.compare_recognisers(spark, folder).collect()} == expected
