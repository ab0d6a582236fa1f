"""Find the phrases of a dictionary table of any size, through a join on words.

Each phrase is looked up by its rarest word, so a common word such as "Van"
never brings every document together with every phrase that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

LETTERS_DIGITS = r"[\p{L}\p{Nd}]"
FOUND_TYPE = "array<struct<start:int,end:int,phrase:string>>"


def _words(text: str, joined_by: str) -> F.Column:
    word = LETTERS_DIGITS if not joined_by else rf"[\p{{L}}\p{{Nd}}{joined_by}]"
    return F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(f"{word}+"), 0))).alias("word")


def candidates(texts: DataFrame, phrases: DataFrame, joined_by: str = "") -> DataFrame:
    """``doc_id`` and ``phrases``: those whose rarest word the text holds and whose other words some text holds."""
    parts = phrases.select("phrase").distinct().select("phrase", _words("phrase", joined_by))
    words = texts.select("doc_id", _words("text", joined_by))
    known = stored(words.join(parts.select("word").distinct(), "word", "left_semi"), "dictionary-words")
    counted = parts.join(known.groupBy("word").count(), "word", "left").fillna(0, ["count"])
    rarest = counted.groupBy("phrase").agg(F.min(F.struct("count", "word")).alias("key")).where("key.count > 0")
    return known.join(rarest.select("phrase", F.col("key.word").alias("word")), "word").groupBy("doc_id").agg(
        F.collect_set("phrase").alias("phrases")
    )


def occurrences(text: str, phrases: list[str], joined_by: str = "") -> Iterator[tuple[int, int, str]]:
    """Every place where a phrase stands between characters that are neither letters, digits nor ``joined_by``."""
    inside = lambda c: c.isalpha() or c.isdecimal() or c in joined_by
    for phrase in phrases:
        at = text.find(phrase)
        while at >= 0:
            end = at + len(phrase)
            if not (at and inside(text[at - 1])) and not (end < len(text) and inside(text[end])):
                yield at, end, phrase
            at = text.find(phrase, at + 1)


def find_phrases(texts: DataFrame, phrases: DataFrame, joined_by: str = "") -> DataFrame:
    """All occurrences of the table's ``phrase`` values in ``texts`` (``doc_id``, ``text``).

    An occurrence has no letter, digit or ``joined_by`` character on either
    side; occurrences may overlap.  Case matters.  Phrases without a letter or
    digit are never found.  Returns ``doc_id`` and ``found``, sorted by place,
    for texts that hold any candidate.  A ``doc_id`` occurs once in ``texts``.
    """

    @F.pandas_udf(FOUND_TYPE)
    def find(text: pd.Series, some: pd.Series) -> pd.Series:
        return pd.Series([sorted(occurrences(t, list(p), joined_by)) for t, p in zip(text, some)])

    both = texts.select("doc_id", "text").join(candidates(texts, phrases, joined_by), "doc_id")
    return both.select("doc_id", find("text", "phrases").alias("found"))
