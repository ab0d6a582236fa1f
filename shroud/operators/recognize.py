"""Recognisers: the dictionary defaults, name candidates and user models.

The default span recogniser and token tagger look words up in a gazetteer.
The gazetteer is configuration of bounded size; it is checked, keyed by each
phrase's first word and sent to the tasks, so matching needs no shuffle.  User models run
through ``mapInPandas`` with the model loaded once per Python worker.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.patterns import NAME_CANDIDATE_PATTERN
from ..functions.search import compiled, find_matches, spans_in, word_finder
from ..functions.spans import WORD, let

# Largest gazetteer that is sent to every task.
MAX_GAZETTEER_ENTRIES = 200_000


def _is_word_char(c: str) -> bool:
    # Same class as spans.WORD: a letter of any script, a decimal digit or _.
    cat = unicodedata.category(c)
    return cat.startswith("L") or cat == "Nd" or c == "_"


def first_word(phrase: str) -> tuple[int, str]:
    """The phrase's first maximal run of word characters (may be empty) and where it begins."""
    at = 0
    while at < len(phrase) and not _is_word_char(phrase[at]):
        at += 1
    end = at
    while end < len(phrase) and _is_word_char(phrase[end]):
        end += 1
    return at, phrase[at:end]


_MATCH = {"start": "int", "end": "int", "label": "string", "phrase": "string"}
_TAG = {"start": "int", "end": "int", "tag": "string"}


def clean_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Distinct ``(phrase, label, kind)`` with phrases trimmed of white space."""
    return (
        gazetteer.select(
            F.regexp_replace("phrase", r"^\s+|\s+$", "").alias("phrase"), "label", "kind"
        )
        .where(F.col("phrase").isNotNull() & (F.length("phrase") > 0) & F.col("label").isNotNull())
        .distinct()
    )


class Gazetteer:
    """Phrase dictionary that finds its phrases in a text column.

    ``entries`` are ``(phrase, label, kind)`` triples.  A phrase occurs where
    its code points appear in the text and the characters before and after
    (if any) are not word characters; occurrences may overlap or nest.  A
    phrase without any word character is never found.
    """

    def __init__(self, entries: Iterable[tuple[str, str, str]]):
        self.entries = sorted({(p, lab, k) for p, lab, k in entries})
        if len(self.entries) > MAX_GAZETTEER_ENTRIES:
            raise ValueError(
                f"gazetteer has {len(self.entries)} entries; at most {MAX_GAZETTEER_ENTRIES} are inlined"
            )

    @classmethod
    def from_dataframe(cls, gazetteer: DataFrame) -> Gazetteer:
        cleaned = clean_gazetteer(gazetteer)
        rows = cleaned.limit(MAX_GAZETTEER_ENTRIES + 1).collect()
        return cls((r["phrase"], r["label"], r["kind"]) for r in rows)

    def finder(self, kinds: set[str] | None = None) -> Callable[[str], list[tuple[int, int, str, str]]]:
        """A function that lists the occurrences in a text: start, end, label and phrase, in this order."""
        # Phrases by their first word: how many characters come before it, the phrase and its labels.
        known: dict[str, list[tuple[int, str, str]]] = {}
        for phrase, label in sorted({(p, lab) for p, lab, k in self.entries if kinds is None or k in kinds}):
            at, lead = first_word(phrase)
            if lead:
                known.setdefault(lead, []).append((at, phrase, label))
        word, words = compiled(WORD), word_finder(known)

        def find(text: str) -> list[tuple[int, int, str, str]]:
            found = []
            for w in words(text):
                for at, phrase, label in known[w[0]]:
                    start = w.start() - at
                    end = start + len(phrase)
                    if start >= 0 and text.startswith(phrase, start) and not word.match(text, end):
                        if not (at and start and word.match(text, start - 1)):
                            found.append((start, end, label, phrase))
            return sorted(found)

        return find

    def find(self, text: Column, kinds: set[str] | None = None) -> Column:
        """Occurrences in ``text``: ``array<struct<start,end,label,phrase>>``.

        Sorted by start, then end, then label.
        """
        return spans_in(text, self.finder(kinds), _MATCH)

    def token_labels(self) -> dict[str, list[str]]:
        """The labels of every token-kind phrase that can equal a word (letters only)."""
        labels: dict[str, list[str]] = {}
        for phrase, label, kind in self.entries:
            if kind == "token" and phrase.isalpha():
                labels.setdefault(phrase, []).append(label)
        return labels


RECOGNISER_KINDS = {"phrase", "token"}
ALL_KINDS = {"phrase", "token", "isolated"}


def recognize_gazetteer(docs: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Default span recogniser: doc_id, span_start, span_end, label, phrase."""
    return docs.select("doc_id", F.explode(gazetteer.find(F.col("text"), RECOGNISER_KINDS)).alias("m")).select(
        "doc_id",
        F.col("m.start").alias("span_start"),
        F.col("m.end").alias("span_end"),
        F.col("m.label").alias("label"),
        F.col("m.phrase").alias("phrase"),
    ).distinct()


def lexicon_tags(text: Column, gazetteer: Gazetteer) -> Column:
    """BIO tags of words found among the gazetteer's token entries.

    A word is a maximal run of letters.  It gets ``I-X`` when the previous
    word also carries X and the two are separated by exactly one space,
    otherwise ``B-X``.  ``array<struct<start,end,tag>>``.
    """
    labels = gazetteer.token_labels()
    words = word_finder(labels, r"\p{L}")

    def tags(t: str) -> Iterator[tuple[int, int, str]]:
        before, last = (), -1
        for w in words(t):
            own = labels[w[0]]
            joined = before if w.start() == last + 1 and t[last] == " " else ()
            for label in own:
                yield *w.span(), ("I-" if label in joined else "B-") + label
            before, last = own, w.end()

    return spans_in(text, tags, _TAG)


def tag_tokens_lexicon(docs: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Default token tagger: doc_id, span_start, span_end, tag."""
    return docs.select("doc_id", F.explode(lexicon_tags(F.col("text"), gazetteer)).alias("t")).select(
        "doc_id",
        F.col("t.start").alias("span_start"),
        F.col("t.end").alias("span_end"),
        F.col("t.tag").alias("tag"),
    ).distinct()


def name_candidate_spans(text: Column) -> Column:
    """Capitalised phrases that may be names, left to right, without overlap."""
    return find_matches(text, NAME_CANDIDATE_PATTERN)


def name_candidates(docs: DataFrame) -> DataFrame:
    """doc_id, seq, span_start, span_end, surface of every name candidate."""
    return docs.select("doc_id", F.posexplode(name_candidate_spans(F.col("text"))).alias("seq", "c")).select(
        "doc_id",
        F.col("seq").cast("int").alias("seq"),
        F.col("c.start").alias("span_start"),
        F.col("c.end").alias("span_end"),
        F.col("c.surface").alias("surface"),
    )


def confirmed_entities(candidate: Column, gazetteer: Gazetteer, labels: Iterable[str]) -> Column:
    """Entities found in ``candidate`` alone whose label is selected."""
    wanted = sorted(set(labels))
    found = gazetteer.find(candidate, ALL_KINDS)
    if not wanted:
        return F.slice(found, 1, 0)
    return F.filter(found, lambda e: e["label"].isin(*wanted))


def confirm_name_candidates(candidates: DataFrame, gazetteer: Gazetteer, labels: Iterable[str]) -> DataFrame:
    """Distinct candidates re-checked alone; one row per kept entity.

    Columns: candidate, entity_start, entity_end, label, entity.  Works on
    distinct strings, so a candidate seen in many documents is checked once.
    """
    distinct = candidates.select(F.col("surface").alias("candidate")).distinct()
    return distinct.select(
        "candidate", F.explode(confirmed_entities(F.col("candidate"), gazetteer, labels)).alias("e")
    ).select(
        "candidate",
        F.col("e.start").alias("entity_start"),
        F.col("e.end").alias("entity_end"),
        F.col("e.label").alias("label"),
        F.col("e.phrase").alias("entity"),
    ).distinct()


# ---------------------------------------------------------------------------
# User-supplied models.


def recognize_with_model(
    docs: DataFrame,
    model_factory: Callable[[], Callable[[str], Iterable[dict]]],
    chunk_size: int | None = None,
    overlap: int = 0,
) -> DataFrame:
    """Run a user model over every text in parallel; one row per entity.

    ``model_factory()`` is called once per Python worker and returns a
    callable taking a text and yielding dicts with ``start``, ``end`` and
    ``label`` (offsets in that text).  With ``chunk_size`` the text is cut
    into overlapping chunks first (see :func:`chunk_texts`), offsets are
    shifted back into the whole text, and each chunk keeps only the spans
    that start in the part it owns: its ``chunk_size`` characters shifted
    right by half the overlap (the first chunk from 0, the last to the end).
    Every span thus comes from one chunk, with at least half the overlap of
    context on either side; one that reaches a chunk's cut end is kept as far
    as the chunk shows it.  Only ids, offsets and text cross to Python, in Arrow
    batches.
    """
    if chunk_size is not None:
        with_len = docs.withColumn("n", F.length("text"))
        half = overlap // 2
        last = F.col("chunk_end") >= F.col("n")
        pieces = chunk_texts(with_len, chunk_size, overlap).join(with_len.select("doc_id", "n"), "doc_id").select(
            "doc_id",
            F.col("chunk_start").alias("offset"),
            F.when(F.col("chunk") == 0, F.lit(0)).otherwise(F.col("chunk_start") + half).alias("owned_start"),
            F.when(last, F.lit(1 << 30)).otherwise(F.col("chunk_start") + chunk_size + half).alias("owned_end"),
            F.col("chunk_text").alias("text"),
        )
    else:
        big = F.lit(1 << 30)
        pieces = docs.select(
            "doc_id", F.lit(0).alias("offset"), F.lit(0).alias("owned_start"), big.alias("owned_end"), "text"
        )

    key = hashlib.sha256(cloudpickle.dumps(model_factory)).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _worker_model(key, model_factory)
        for batch in batches:
            rows = []
            for doc_id, offset, owned_start, owned_end, text in zip(
                batch["doc_id"], batch["offset"], batch["owned_start"], batch["owned_end"], batch["text"]
            ):
                if text is None:
                    continue
                for ent in model(text):
                    start, end = int(ent["start"]) + int(offset), int(ent["end"]) + int(offset)
                    if start < owned_start or start >= owned_end:
                        continue
                    rows.append((int(doc_id), start, end, ent.get("label"), float(ent.get("score", 1.0))))
            yield pd.DataFrame(rows, columns=["doc_id", "span_start", "span_end", "label", "score"])

    out = pieces.mapInPandas(run, "doc_id bigint, span_start int, span_end int, label string, score double")
    return out.groupBy("doc_id", "span_start", "span_end", "label").agg(F.max("score").alias("score"))


def tag_tokens_with_model(
    docs: DataFrame,
    model_factory: Callable[[], Callable[[str], Iterable[dict]]],
    chunk_size: int = 2000,
    overlap: int = 200,
) -> DataFrame:
    """Run a user BIO token tagger over overlapping chunks of every text.

    The model returns dicts with ``start``, ``end``, ``tag`` (or ``label``)
    and optionally ``score`` for one chunk; offsets are shifted into the
    whole text and a token seen in two chunks is reported once with its best
    score.  Columns: doc_id, span_start, span_end, tag, score.
    """

    def factory() -> Callable[[str], Iterable[dict]]:
        model = model_factory()

        def tags(text: str) -> Iterable[dict]:
            for t in model(text):
                yield {"start": t["start"], "end": t["end"], "label": t.get("tag", t.get("label")), "score": t.get("score", 1.0)}

        return tags

    spans = recognize_with_model(docs, factory, chunk_size=chunk_size, overlap=overlap)
    return spans.withColumnRenamed("label", "tag")


_MODELS: dict[str, Callable] = {}


def _worker_model(key: str, factory: Callable[[], Callable]) -> Callable:
    # Python workers are reused across tasks, which each get a new copy of the
    # factory: the key tells that it is the same.  A new model replaces the old.
    if key not in _MODELS:
        _MODELS.clear()
        _MODELS[key] = factory()
    return _MODELS[key]


def chunk_texts(docs: DataFrame, size: int = 2000, overlap: int = 200) -> DataFrame:
    """Overlapping chunks: chunk k covers ``[size*k, min(size*k + size + overlap, n))``.

    One row per doc_id and chunk (an empty text has none); the first ``size``
    characters of the chunks, concatenated, give the text back.
    """
    def chunks_of(n: Column) -> Column:
        ks = F.when(n > 0, F.sequence(F.lit(0), ((n - 1) / size).cast("int"))).otherwise(F.array().cast("array<int>"))
        return F.transform(
            ks,
            lambda k: F.struct(
                k.cast("int").alias("chunk"),
                (k * size).cast("int").alias("chunk_start"),
                F.least(k * size + size + overlap, n).cast("int").alias("chunk_end"),
                F.substring("text", k * size + 1, size + overlap).alias("chunk_text"),
            ),
        )

    chunks = let(F.length("text"), chunks_of)
    # Chunks are built in the row and then exploded, so no row carries the
    # whole text along.
    return docs.select("doc_id", F.explode(chunks).alias("c")).select("doc_id", "c.*")
