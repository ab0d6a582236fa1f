"""Grade documents with an ordinal regression on hashed text features.

One weight per feature moves a document along a single scale; ordered cuts on
that scale separate the grades (a cumulative-link model).  Graded ratings
thus share what they say about words, however few there are of one grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18


class Model(NamedTuple):
    weights: np.ndarray
    cuts: np.ndarray
    """Grade g or more has probability sigmoid(score - cuts[g - 1])."""

    def tails(self, score: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... per score."""
        return 1 / (1 + np.exp(np.clip(self.cuts[None, :] - score[:, None], -50, 50)))


def features(text: bytes | None) -> np.ndarray:
    """Buckets of the distinct features of a UTF-8 text; a missing text has only the shape features.

    Features are the words (A-Z lower-cased), their first bytes, which stand
    for the word in its compounds, and how much of the text is in capitals,
    stuttered, repeated or made of symbols, in steps.
    """
    text = text or b""
    low = text.lower()
    words = low.split()
    kinds = set(words)
    heads = {w[:3] for w in kinds} | {w[:5] for w in kinds if len(w) > 5}
    n = max(len(words), 1)
    shares = {
        b"capitals": sum(map(text.count, _CAPITALS)) / max(len(text), 1),
        b"stutters": sum(map(eq, words, words[1:])) / n,
        b"distinct": len(kinds) / n**0.8,
        b"triples": len(set(zip(words, words[1:], words[2:]))) / n,
        b"symbols": sum(map(text.count, _SYMBOLS)) / n,
    }
    shape = {b"\n%s %d" % (name, min(int(10 * share), 20)) for name, share in shares.items()}
    return np.unique(np.fromiter((crc32(f) % BUCKETS for part in (kinds, {b" " + h for h in heads}, shape) for f in part), np.int32))


_CAPITALS = [bytes([c]) for c in b"ETAONRISH"]
_SYMBOLS = [bytes([c]) for c in b"!#*$%&|<>{}="]


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 400, rate: float = 0.5, ridge: float = 1e-4, least: float = 30.0) -> Model:
    """Maximum likelihood with a ridge penalty, by Adam over all rows at once.

    Most words say nothing about the grade, and together they would drown
    those that do: a feature keeps weight 0 unless a likelihood-ratio test
    tells its grades from those of all documents (statistic over ``least``).
    """
    if not rows:
        return Model(np.zeros(BUCKETS, np.float32), np.full(n_grades - 1, -50.0))
    column = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    seen = np.bincount(column * n_grades + grades[row], minlength=BUCKETS * n_grades).reshape(BUCKETS, n_grades)
    shares = np.bincount(grades, minlength=n_grades) / len(grades)
    expected = np.maximum(seen.sum(axis=1, keepdims=True) * shares, 1e-12)
    ratio = 2 * (seen * np.log(np.maximum(seen, 1e-12) / expected)).sum(axis=1)
    keep = (ratio > least)[column]
    names, column = np.unique(column[keep], return_inverse=True)
    row = row[keep]
    # Parameters: the weights, the first cut and the logarithms of the gaps between cuts.
    at = np.concatenate([np.zeros(len(names)), [-1.0], np.zeros(n_grades - 2)])
    mean, square = np.zeros(len(at)), np.zeros(len(at))
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, steps + 1):
        w, gaps = at[: len(names)], np.exp(at[len(names) + 1 :])
        cuts = np.concatenate([[-np.inf], at[len(names)] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(row, w[column], minlength=len(rows))
        above, below = sigmoid(cuts[grades + 1] - score), sigmoid(cuts[grades] - score)
        share = np.maximum(above - below, 1e-12)
        d_above, d_below = above * (1 - above) / share, below * (1 - below) / share
        d_score = (d_above - d_below) / len(rows)
        d_cuts = np.bincount(grades, -d_above, minlength=n_grades)[:-1] + np.bincount(grades, d_below, minlength=n_grades)[1:]
        d_cuts = d_cuts / len(rows)
        slope = np.concatenate([np.bincount(column, d_score[row], minlength=len(names)) + ridge * w, [d_cuts.sum()], gaps * np.cumsum(d_cuts[::-1])[::-1][1:]])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope * slope
        at = at - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[names] = at[: len(names)]
    return Model(weights, at[len(names)] + np.concatenate([[0], np.cumsum(np.exp(at[len(names) + 1 :]))]))


def train(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, most: int = 8000) -> Model:
    """Fit the model to ``ratings`` (``doc_id``, ``grade`` from 0) of documents.

    At most ``most`` rated documents are used, chosen by a hash of their id.
    Rows without a grade are left out.
    """
    chosen = ratings.where("grade is not null").orderBy(F.xxhash64("doc_id"), "grade").limit(most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py()) for t in batch.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["grade", "features"])

    rated = docs.select("doc_id", "text").join(chosen.select("doc_id", F.col("grade").cast("int").alias("grade")), "doc_id")
    table = rated.select("grade", F.col("text").cast("binary")).mapInArrow(run, "grade int, features array<int>").toArrow()
    rows = [np.asarray(r.values, np.int32) for r in table.column("features")]
    return fit(rows, table.column("grade").to_numpy().astype(np.int64), n_grades)


def grade(text: Column, model: Model) -> Column:
    """``expected_grade`` and ``top_share``, the probability of the best grade, of a text column.

    Without rated documents every text has the best grade.
    """
    shape = pa.struct([("expected_grade", pa.float64()), ("top_share", pa.float64())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            tails = model.tails(np.array([model.weights[features(t.as_py())].sum(dtype=np.float64) for t in batch]))
            yield pa.StructArray.from_arrays([tails.sum(axis=1), tails[:, -1]], fields=list(shape))

    return F.arrow_udf(run, "expected_grade double, top_share double")(text.cast("binary"))


def grade_documents(docs: DataFrame, model: Model, least: float = 0.7) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``top_share`` and ``kept`` per row of ``docs``.

    Missing texts are graded as empty ones; repeated rows are graded alike.
    """
    out = docs.select("doc_id", grade(F.col("text"), model).alias("g")).select("doc_id", "g.*")
    return out.withColumn("kept", F.col("top_share") >= least)
