"""Score documents with a language model by partial matching (PPM).

A byte is predicted from the longest context before it that the training text
has; a byte that never followed it costs an escape to the next shorter one,
where the bytes already ruled out no longer take probability.  The training
text no longer changes, so the result of all escapes is worked out once for
every byte and context that occur.  Workers hold the most frequent of these
costs; a text gets the others, like the counts of rare words, by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

ORDER = 4
PAD, END = 255, 254  # neither byte occurs in UTF-8
BLOCK = 1 << 22
# A word that makes up one in so many tokens is frequent: there are at most that many.
FREQUENT = 1 << 16
# So many costs fit in the memory of a worker; the join finds all others.
HELD = 1 << 20


class Costs(NamedTuple):
    """log10 probabilities of runs of ORDER + 1 bytes: of the last byte after the others."""

    grams: np.ndarray
    cost: np.ndarray
    slots: np.ndarray
    """Place in ``grams`` of one of the runs with each hash; its size is a power of two."""

    @classmethod
    def of(cls, grams: np.ndarray, cost: np.ndarray) -> Costs:
        # The spare last entry equals no run, so a search never ends outside.
        order = np.argsort(grams)
        grams, cost = np.append(grams[order], np.iinfo(np.int64).max), np.append(cost[order], np.nan).astype(np.float32)
        slots = np.full(4 << len(grams).bit_length(), len(grams) - 1, np.int32)
        slots[_hashed(grams, len(slots))] = np.arange(len(grams))
        return cls(grams, cost, slots)

    def score(self, data: np.ndarray) -> np.ndarray:
        """The cost of every byte of ``data``, which holds padded texts; NaN where it isn't held."""
        out = np.zeros(len(data), np.float32)
        for at in range(ORDER, len(data), 1 << 18):
            to = min(at + (1 << 18), len(data))
            grams = _grams(data[at - ORDER : to])
            place = self.slots[_hashed(grams, len(self.slots))]
            other = np.flatnonzero(self.grams[place] != grams)
            place[other] = np.searchsorted(self.grams, grams[other])
            out[at:to] = np.where(self.grams[place] == grams, self.cost[place], np.nan)
        out[data == PAD] = 0
        return out


def _hashed(grams: np.ndarray, size: int) -> np.ndarray:
    return (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _grams(data: np.ndarray) -> np.ndarray:
    """All runs of ORDER + 1 bytes as numbers."""
    size = len(data) - ORDER
    out = data[:size].astype(np.int64)
    for k in range(1, ORDER + 1):
        out = out << 8 | data[k : size + k]
    return out


def _padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts with padding before and an end after each, and where each begins."""
    data = np.frombuffer(b"".join(bytes([PAD]) * ORDER + t + bytes([END]) for t in texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + ORDER + 1
    return data, np.cumsum(sizes) - sizes


def _counts(docs: DataFrame) -> DataFrame:
    """Counts of all words (``word``) and of all runs of ORDER + 1 bytes (``gram``) in training texts.

    Runs that only other texts have are listed with a count of 0.
    """

    def rows(words: Counter, grams: Counter) -> pa.RecordBatch:
        n, m = len(words), len(grams)
        columns = [
            pa.array([*words, *[None] * m], pa.binary()),
            pa.array([*[None] * n, *grams], pa.int64()),
            pa.array([*words.values(), *grams.values()], pa.int64()),
        ]
        words.clear()
        grams.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams, waiting, size = Counter(), Counter(), {True: [], False: []}, 0

        def add_grams() -> None:
            for held_out, texts in waiting.items():
                if texts:
                    data = _padded(texts)[0]
                    values, n = np.unique(_grams(data)[data[ORDER:] != PAD], return_counts=True)
                    grams.update(dict(zip(values.tolist(), (n * (not held_out)).tolist())))
                    texts.clear()

        for batch in batches:
            for text, held_out in zip(batch.column(0), batch.column(1).to_pylist()):
                tokens = (text.as_py() or b"").lower().split()
                if not held_out:
                    words.update(tokens)
                waiting[held_out].append(b" ".join(tokens))
                size += len(waiting[held_out][-1])
                if size > BLOCK:
                    add_grams()
                    size = 0
                if len(words) > 400_000 or len(grams) > 1_000_000:
                    yield rows(words, grams)
        add_grams()
        yield rows(words, grams)

    return docs.select(F.col("text").cast("binary"), "held_out").mapInArrow(run, "word binary, gram bigint, n bigint").groupBy("word", "gram").agg(F.sum("n").alias("n"))


def gram_costs(grams: DataFrame) -> DataFrame:
    """Add ``cost``, the log10 probability of the last byte of each ``gram`` after the others.

    ``grams`` has each run of ORDER + 1 bytes once, with its count ``n`` in the
    training text.  Contexts grow by one byte at a time; each step joins what
    the shorter context says about the same byte.
    """
    above = None
    for level in range(ORDER + 1):
        context = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * level) - 1))
        here = grams.select(context.alias("context"), F.col("gram").bitwiseAND(F.lit(255)).alias("byte"), "n")
        here = here.groupBy("context", "byte").agg(F.sum("n").alias("n"))
        same = Window.partitionBy("context")
        sums = {"total": F.sum("n").over(same), "kinds": F.count_if(F.col("n") > 0).over(same)}
        if above is None:
            here = here.withColumns(sums)
            rest, unseen = F.lit(1.0) / F.greatest(257 - F.col("kinds"), F.lit(1)), F.lit(1 / 257)
        else:
            shorter = F.col("context").bitwiseAND(F.lit((1 << 8 * (level - 1)) - 1))
            here = here.withColumn("shorter", shorter).join(above, ["shorter", "byte"])
            here = here.withColumns(sums | {"ruled_out": F.sum(F.when(F.col("n") > 0, F.col("up_n")).otherwise(0)).over(same)})
            # What the shorter context predicts besides the bytes that followed this one.
            fresh = F.col("up_kinds") - F.col("kinds")
            weight = F.col("up_total") - F.col("ruled_out") + fresh
            rest = F.when(fresh == 0, F.col("up_rest")).when(F.col("up_n") > 0, F.col("up_n") / weight).otherwise(fresh / weight * F.col("up_rest"))
            unseen = F.col("up_chance")
        here = here.withColumn("rest", rest)
        below = F.col("total") + F.col("kinds")
        chance = F.when(F.col("total") == 0, unseen).when(F.col("n") > 0, F.col("n") / below).otherwise(F.col("kinds") / below * F.col("rest"))
        here = here.withColumn("chance", chance)
        above = here.select(F.col("context").alias("shorter"), "byte", *[F.col(c).alias(f"up_{c}") for c in ("n", "total", "kinds", "rest", "chance")])
    return here.select(F.shiftleft("context", 8).bitwiseOR(F.col("byte")).alias("gram"), "n", F.log10("chance").alias("cost"))


def _split_costs(costs: DataFrame, held: int) -> tuple[Costs, DataFrame]:
    """The costs of at most ``held`` of the most frequent runs, and the table of all others."""
    # Binary digits of the count; the classes are few, so no sort is needed.
    digits = F.when(F.col("n") > 0, F.length(F.bin("n"))).otherwise(0)
    least, size = 65, 0
    for k, n in sorted(costs.groupBy(digits).count().collect(), reverse=True):
        size += n
        if size > held:
            break
        least = k
    often = costs.where(digits >= least).select("gram", "cost").toArrow()
    return Costs.of(often["gram"].to_numpy(), often["cost"].to_numpy()), costs.where(digits < least)


def score_documents(docs: DataFrame, held: int = HELD) -> DataFrame:
    """Log10 probabilities of all texts under models of those with ``held_out`` false.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``.  A text counts as its
    words (A-Z lower-cased, cut at ASCII white space) and an end.  Returns per
    row ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (partial
    matching).  A missing text is empty; repeated rows are scored alike; with
    no training text, all bytes are equally likely.  Workers hold up to
    ``held`` costs in memory; the scores don't depend on it.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = stored(_counts(docs), "lm-counts")
    words = counts.where("word is not null").select("word", "n")
    ends = docs.where("not held_out").count()
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = total + ends, kinds + (ends > 0)
    below = total + 0.5 * (kinds + 1)
    common = {bytes(w): n for w, n in words.where(F.col("n") * FREQUENT >= total).collect()}
    often, seldom = _split_costs(stored(gram_costs(counts.where("gram is not null").select("gram", "n")), "lm-costs"), held)
    sent = spark.sparkContext.broadcast((common, often))
    end_score = float(np.log10((ends + 0.5) / below))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text, and one for each of its words and byte runs that isn't frequent."""
        common, often = sent.value
        logs = {w: float(np.log10((n + 0.5) / below)) for w, n in common.items()}
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                tokens = [(t.as_py() or b"").lower().split() for t in part.column(1)]
                data, starts = _padded([b" ".join(t) for t in tokens])
                costs = often.score(data)
                scores = np.add.reduceat(np.nan_to_num(costs), starts, dtype=np.float64)
                ends_at = np.flatnonzero(np.isnan(costs))
                runs = sum(data[ends_at - k].astype(np.int64) << 8 * k for k in range(ORDER + 1))
                # The text's number and the run share one integer: a run has 40 bits, the number 9.
                owned, run_times = np.unique((np.searchsorted(starts, ends_at, "right") - 1) << 40 | runs, return_counts=True)
                base, known, row, word, times = [], [], [], [], []
                for k, some in enumerate(tokens):
                    sure, hits = end_score, int(ends > 0)
                    for w, n in Counter(some).items():
                        if w in logs:
                            sure += n * logs[w]
                            hits += n
                        else:
                            row.append(k)
                            word.append(w)
                            times.append(n)
                    base.append(sure)
                    known.append(hits)
                n, m, g = len(tokens), len(word), len(owned)
                of_text = lambda values: pa.concat_arrays([values, pa.nulls(m + g, values.type)])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(np.concatenate([np.arange(n), np.array(row, np.int64), owned >> 40]))),
                        pa.concat_arrays([pa.nulls(n, pa.binary()), pa.array(word, pa.binary()), pa.nulls(g, pa.binary())]),
                        pa.concat_arrays([pa.nulls(n + m, pa.int64()), pa.array(owned & (1 << 40) - 1)]),
                        pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(times, pa.int64()), pa.array(run_times.astype(np.int64))]),
                        of_text(part.column(2)),
                        of_text(part.column(3)),
                        of_text(pa.array([len(t) + 1 for t in tokens], pa.int64())),
                        of_text(pa.array(known, pa.int64())),
                        of_text(pa.array(base, pa.float64())),
                        of_text(pa.array(scores)),
                    ],
                    ["row", "word", "gram", "times", "doc_id", "held_out", "n_tokens", "known", "base", "score"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"row bigint, word binary, gram bigint, times bigint, doc_id {kind}, held_out boolean, n_tokens bigint, known bigint, base double, score double"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("text").cast("binary"), "doc_id", "held_out").mapInArrow(run, shape)
    # The row of a text needs neither count nor cost; its number spreads such rows over all tasks.
    key = F.when(F.col("word").isNotNull(), F.xxhash64("word")).otherwise(F.xxhash64(F.coalesce("gram", "row")))
    rows = rows.withColumn("h", key).drop("word")
    rare = words.where(F.col("n") * FREQUENT < total).select(F.xxhash64("word").alias("h"), "n", F.lit(None).cast("double").alias("cost"))
    rare = rare.union(seldom.select(F.xxhash64("gram"), F.lit(None).cast("bigint"), "cost"))
    rows = rows.join(rare, "h", "left")
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(below))
    return rows.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        F.max("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("known", F.when(F.col("n") > 0, F.col("times")), F.lit(0))).cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        F.sum(F.coalesce("base", F.when(F.col("gram").isNull(), F.col("times") * log))).alias("base_score"),
        F.sum(F.coalesce("score", F.when(F.col("gram").isNotNull(), F.col("times") * F.col("cost")))).alias("score"),
    ).drop("row")
