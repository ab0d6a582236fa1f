"""Overlap resolution, policy selection and the three redaction passes.

Spans live in arrays on the document's row.  Recogniser output that comes
as a separate table (detections, token tags) is grouped by doc_id and joined
once; the documents are already hash-partitioned by doc_id, so the join
shuffles only the small span rows.  Everything after that is row-local.

Pass one masks every occurrence of each selected entity's text, pass two
masks exactly the offsets of selected token tags, pass three re-checks
capitalised phrases alone and masks every occurrence of confirmed names.
Each pass reads the previous pass's output; masks keep the text's length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.masking import mask_many_ranges, mask_surfaces, with_masks
from ..functions.patterns import NAME_CANDIDATE_PATTERN
from ..functions.search import compiled, struct_lists, struct_tuples
from .detect import DATES, PHONES, rule_finder
from .recognize import ALL_KINDS, Gazetteer

MODEL_SPAN_TYPE = "array<struct<start:int,end:int,label:string>>"
TAG_TYPE = "array<struct<start:int,end:int,tag:string>>"
SPAN_TYPE = "array<struct<start:int,end:int,label:string,source:string,surface:string>>"
SPAN_FIELDS = {"start": "int", "end": "int", "label": "string", "source": "string", "surface": "string"}
SOURCES = ("rule", "model")

PERSON_LABELS = {"PERSON", "B-PER", "I-PER"}


def _labels(labels: Iterable[str]) -> list[str]:
    return sorted({lab for lab in labels if lab is not None})


def group_model_spans(detections: DataFrame) -> DataFrame:
    """``doc_id, dets``: each document's recogniser spans as one array."""
    return detections.groupBy("doc_id").agg(
        F.collect_list(
            F.struct(
                F.col("span_start").alias("start"), F.col("span_end").alias("end"), F.col("label").alias("label")
            )
        ).alias("dets")
    )


def group_tags(token_tags: DataFrame, tags: Iterable[str] | None = None) -> DataFrame:
    """``doc_id, tags``: each document's distinct token tags as one array."""
    rows = token_tags.select("doc_id", "span_start", "span_end", "tag")
    if tags is not None:
        rows = rows.where(F.col("tag").isin(*_labels(tags)))
    # collect_set removes repeats (for instance a tag reported by two
    # overlapping chunks) map-side, so the tag rows are shuffled once.
    return rows.groupBy("doc_id").agg(
        F.collect_set(
            F.struct(F.col("span_start").alias("start"), F.col("span_end").alias("end"), F.col("tag").alias("tag"))
        ).alias("tags")
    )


def attach(docs: DataFrame, grouped: DataFrame, column: str, array_type: str) -> DataFrame:
    """Left-join per-document arrays; documents without rows get an empty array."""
    return docs.join(grouped, "doc_id", "left").withColumn(
        column, F.coalesce(F.col(column), F.array().cast(array_type))
    )


def resolve(text: Column, rule_spans: Column | Callable[[str], Iterable[tuple]], model_spans: Column) -> Column:
    """Greedy non-overlapping selection of candidate spans.

    Candidates are ordered by priority (rules 0, models 1), length
    descending, start, and label ascending with NULL last; each is kept if it
    shares no position with a span kept before it.  Model spans outside the
    text or empty are ignored.  ``rule_spans`` may be a function that finds
    them in a text, such as :func:`rule_finder` gives; then the text is sent to
    Python once for both.  Returns spans sorted by start with ``source``
    ('rule' or 'model') and ``surface`` (the text slice).
    """

    def keep(text: str, rules: list[tuple], models: list[tuple]) -> list[tuple]:
        n = len(text)
        valid = [m for m in models if None not in m[:2] and 0 <= m[0] < m[1] <= n]
        ranked = sorted(
            (source, start - end, start, label is None, label or "", end)
            for source, found in enumerate((rules, valid))
            for start, end, label in found
        )
        # Kept spans share no position, so only the last one that starts before a candidate's end can touch it.
        kept: list[tuple] = []
        for source, _, start, unlabelled, label, end in ranked:
            at = bisect_left(kept, (end,))
            if not at or kept[at - 1][1] <= start:
                kept.insert(at, (start, end, None if unlabelled else label, SOURCES[source], text[start:end]))
        return kept

    def resolved(texts: list, rules: Iterable, models: pa.Array) -> pa.Array:
        return struct_lists([None if None in row else keep(*row) for row in zip(texts, rules, struct_tuples(models))], SPAN_FIELDS)

    def run(texts: pa.Array, models: pa.Array, rules: pa.Array) -> pa.Array:
        return resolved(texts.to_pylist(), struct_tuples(rules), models)

    def find_and_run(texts: pa.Array, models: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        rules = (None if t is None else [(start, end, label) for start, end, *_, label in rule_spans(t)] for t in texts)
        return resolved(texts, rules, models)

    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["label"].alias("label"))
    models = F.transform(model_spans, place)
    if isinstance(rule_spans, Column):
        return F.arrow_udf(run, SPAN_TYPE)(text, models, F.transform(rule_spans, place))
    return F.arrow_udf(find_and_run, SPAN_TYPE)(text, models)


def builtin_rules() -> Callable[[str], Iterable[tuple]]:
    """The phone and date rules, for :func:`resolve`."""
    return rule_finder(PHONES, DATES)


def select_labels(spans: Column, labels: Iterable[str]) -> Column:
    """Spans whose label is one of ``labels`` (exact; NULL never matches)."""
    wanted = _labels(labels)
    if not wanted:
        return F.slice(spans, 1, 0)
    return F.filter(spans, lambda s: s["label"].isin(*wanted))


def resolve_overlaps(docs: DataFrame, detections: DataFrame, rule_spans: Column | None = None) -> DataFrame:
    """Add ``spans``: rule matches and recogniser spans without overlaps.

    ``rule_spans`` defaults to the built-in phone and date rules; pass
    another array (for instance user token rules) to replace them.
    """
    with_dets = attach(docs, group_model_spans(detections), "dets", MODEL_SPAN_TYPE)
    rules = builtin_rules() if rule_spans is None else rule_spans
    return with_dets.withColumn("spans", resolve(F.col("text"), rules, F.col("dets"))).drop("dets")


def explode_spans(df: DataFrame, column: str = "spans", keep: Iterable[str] = ()) -> DataFrame:
    """One row per span: doc_id, the columns to ``keep``, span_start, span_end, label, source, surface."""
    return df.select("doc_id", *keep, F.explode(column).alias("s")).select(
        "doc_id",
        *keep,
        F.col("s.start").alias("span_start"),
        F.col("s.end").alias("span_end"),
        F.col("s.label").alias("label"),
        F.col("s.source").alias("source"),
        F.col("s.surface").alias("surface"),
    )


def entity_pass(resolved: DataFrame, labels: Iterable[str], source: str = "text", target: str = "pass1") -> DataFrame:
    """Pass one: add ``selected`` spans and the masked text ``target``.

    Each selected span's surface, in start order, is replaced at every
    occurrence in the current text.
    """
    chosen = resolved.withColumn("selected", select_labels(F.col("spans"), labels))
    return chosen.withColumn(
        target, mask_surfaces(F.col(source), F.transform("selected", lambda s: s["surface"]))
    )


def token_pass(df: DataFrame, token_tags: DataFrame, labels: Iterable[str], source: str = "pass1", target: str = "pass2") -> DataFrame:
    """Pass two: mask exactly the offsets of the selected tags.

    Adds ``tags`` (distinct selected tags of the document) and ``target``.
    Tag ranges are clamped to the text; gaps between tags stay visible.
    """
    tag_labels = [lab for lab in _labels(labels) if lab[:2] in ("B-", "I-")]
    if not tag_labels:
        return df.withColumn("tags", F.array().cast(TAG_TYPE)).withColumn(target, F.col(source))
    with_tags = attach(df, group_tags(token_tags, tag_labels), "tags", TAG_TYPE)
    return with_tags.withColumn(target, mask_many_ranges(F.col(source), F.col("tags")))


def mask_recovered_names(text: Column, gazetteer: Gazetteer, labels: Iterable[str], longest_first: bool = False) -> Column:
    """Mask every occurrence of the entities confirmed inside the name candidates of ``text``, in order.

    Entities that begin at one place go shortest first, or ``longest_first``.
    """
    wanted = set(_labels(labels))
    find, candidates = gazetteer.finder(ALL_KINDS), compiled(NAME_CANDIDATE_PATTERN)

    def confirmed(candidate: str) -> list[str]:
        found = [e for e in find(candidate) if e[2] in wanted]
        if longest_first:
            found.sort(key=lambda e: (e[0], -e[1], e[3]))
        return [phrase for *_, phrase in found]

    def run(texts: pa.Array) -> pa.Array:
        # The same phrases come up in many texts.
        known: dict[str, list[str]] = {}

        def names(t: str) -> Iterator[str]:
            for c in candidates.findall(t):
                if c not in known:
                    known[c] = confirmed(c)
                yield from known[c]

        return pa.array([None if t is None else with_masks(t, names(t)) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(text)


def name_recovery_pass(
    df: DataFrame,
    gazetteer: Gazetteer,
    labels: Iterable[str],
    source: str = "pass2",
    target: str = "redacted",
    longest_first: bool = False,
) -> DataFrame:
    """Pass three: mask every occurrence of names confirmed in candidates.

    Runs only when PERSON is selected; otherwise the text passes through.
    Candidates are re-checked in-row against the gazetteer, so no shuffle.
    """
    wanted = _labels(labels)
    if "PERSON" not in wanted:
        return df.withColumn(target, F.col(source))
    return df.withColumn(target, mask_recovered_names(F.col(source), gazetteer, wanted, longest_first))


def redact(
    docs: DataFrame,
    detections: DataFrame,
    token_tags: DataFrame,
    gazetteer: Gazetteer | None,
    labels: Iterable[str],
    rule_spans: Column | None = None,
) -> DataFrame:
    """The full cascade; adds spans, selected, pass1, tags, pass2, redacted.

    Passes whose labels are not selected are left out of the plan.
    """
    wanted = _labels(labels)
    resolved = resolve_overlaps(docs, detections, rule_spans)
    p1 = entity_pass(resolved, wanted)
    p2 = token_pass(p1, token_tags, wanted)
    if gazetteer is None:
        return p2.withColumn("redacted", F.col("pass2"))
    return name_recovery_pass(p2, gazetteer, wanted)
