"""The redaction cascade against a plain Python version of the same rules."""

import os

import pytest
import regex

from shroud.functions.patterns import DATE_RULES, PHONE_RULES
from shroud.plans import redaction_jobs

from .test_jobs import _plain, _texts

B = "█"
ALL_LABELS = {"PERSON", "B-PER", "I-PER", "DATE", "PHONE", "ADDRESS", "B-LOC", "I-LOC", "GPE", "FAC", "LOC"}


def _rule_spans(text):
    out = []
    for rules, label in ((PHONE_RULES, "PHONE"), (DATE_RULES, "DATE")):
        for rule in rules.values():
            for m in regex.finditer(_plain(rule), text):
                out.append((m.start(), m.end(), label))
    return out


def _resolve(text, detections):
    cands = [(0, s, e, lab) for s, e, lab in _rule_spans(text)]
    cands += [(1, s, e, lab) for s, e, lab in detections if s is not None and e is not None and 0 <= s < e <= len(text)]
    cands.sort(key=lambda c: (c[0], -(c[2] - c[1]), c[1], c[3] is None, c[3] or ""))
    kept = []
    for _, s, e, lab in cands:
        if all(e <= ks or ke <= s for ks, ke, _ in kept):
            kept.append((s, e, lab))
    return sorted(kept)


def _mask_surfaces(text, surfaces):
    for s in surfaces:
        text = text.replace(s, B * len(s))
    return text


def _mask_ranges(text, ranges):
    chars = list(text)
    for s, e in ranges:
        for i in range(max(s, 0), min(e, len(text))):
            chars[i] = B
    return "".join(chars)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_passes_one_and_two_and_report(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    texts = _texts(spark, folder)
    dets, tags = {}, {}
    for r in spark.read.parquet(f"{folder}/detections.parquet").collect():
        dets.setdefault(r.doc_id, []).append((r.span_start, r.span_end, r.label))
    for r in spark.read.parquet(f"{folder}/token_tags.parquet").collect():
        tags.setdefault(r.doc_id, set()).add((r.span_start, r.span_end, r.tag))
    pass_one = {r.doc_id: (r.redacted, r.n_selected) for r in redaction_jobs.entity_pass(spark, folder).collect()}
    pass_two = {r.doc_id: r.redacted for r in redaction_jobs.token_pass(spark, folder).collect()}
    reports = {r.doc_id: r.report for r in redaction_jobs.stats_report(spark, folder).collect()}
    paths = {r.doc_id: r.path for r in redaction_jobs.ingest_mail_files(spark, folder).collect()}
    assert set(pass_one) == set(texts)
    for doc_id, text in texts.items():
        selected = [s for s in _resolve(text, dets.get(doc_id, [])) if s[2] in ALL_LABELS]
        one = _mask_surfaces(text, [text[s:e] for s, e, _ in selected])
        assert pass_one[doc_id] == (one, len(selected))
        chosen = sorted(t for t in tags.get(doc_id, ()) if t[2] in ALL_LABELS)
        assert pass_two[doc_id] == _mask_ranges(one, [(s, e) for s, e, _ in chosen])
        firsts = {}
        for s, _, lab in selected:
            firsts.setdefault(lab, s)
        tag_firsts = {}
        for s, _, tag in chosen:
            tag_firsts[tag] = min(s, tag_firsts.get(tag, s))
        lines = [f"{lab}: {sum(1 for x in selected if x[2] == lab)} occurrences\n" for lab in sorted(firsts, key=lambda k: (firsts[k], k))]
        lines += [f"{t}: {sum(1 for x in chosen if x[2] == t)} occurrences\n" for t in sorted(tag_firsts, key=lambda k: (tag_firsts[k], k))]
        stem = regex.sub(r"(?<=.)\.[^.]*$", "", paths[doc_id].rsplit("/", 1)[1])
        folder_part = paths[doc_id][len("/data/maildir/"):].rsplit("/", 1)[0]
        assert reports[doc_id] == f"File: /out/{folder_part}/{stem}.censored\n" + "".join(lines) + "\n"


def test_name_recovery_pass_equals_brute_force(spark, small):
    from shroud.functions.patterns import NAME_CANDIDATE

    from .test_jobs import _word_char

    entries = set()
    for r in spark.read.parquet(f"{small}/gazetteer.parquet").collect():
        if r.phrase and r.phrase.strip() and r.label in ALL_LABELS:
            entries.add((r.phrase.strip(), r.label))
    pass_two = {r.doc_id: r.redacted for r in redaction_jobs.token_pass(spark, small).collect()}
    got = {r.doc_id: r.redacted for r in redaction_jobs.name_recovery_pass(spark, small).collect()}
    candidate = regex.compile(_plain(NAME_CANDIDATE))

    def found_in(c):
        hits = []
        for phrase, label in entries:
            at = c.find(phrase)
            while at >= 0:
                end = at + len(phrase)
                if (at == 0 or not _word_char(c[at - 1])) and (end == len(c) or not _word_char(c[end])):
                    hits.append((at, end, label, phrase))
                at = c.find(phrase, at + 1)
        return [h[3] for h in sorted(hits)]

    changed = 0
    for doc_id, text in pass_two.items():
        names = [p for m in candidate.finditer(text) for p in found_in(m.group(0))]
        expected = _mask_surfaces(text, names)
        changed += expected != text
        assert got[doc_id] == expected
    assert changed > 0
