"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers cut the same bytes.  Wherever a token of each ends at one
byte, the text is cut into a group; tokens of one group are linked.  How many
documents link two ids says which id of the second vocabulary fits one of the
first best, for instance to carry embeddings over.

Tokens of many documents are handled as Arrow columns: lists are flattened,
ends are running sums of token lengths, and a hash join on document and end
finds the common boundaries.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .packing import _byte_names, encoder

# Characters of text aligned together, unless one text has more.
CHARACTERS = 1 << 19
PAIRS = "array<struct<a:int,b:int,times:bigint>>"


class Vocabulary(NamedTuple):
    """Ids of a text, and the bytes that each id stands for."""

    encode: Callable[[str], list[int]]
    tokens: pa.Array


@cache
def byte_level(tokenizer: str) -> Vocabulary:
    """A byte-level BPE tokenizer in JSON; special tokens in a text are plain text."""
    model = json.loads(tokenizer)
    special = {t["content"] for t in model.get("added_tokens", [])}
    vocabulary = {w: i for w, i in model["model"]["vocab"].items() if w not in special}
    model["added_tokens"], model["model"]["vocab"] = [], vocabulary
    names = _byte_names()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for word, i in vocabulary.items():
        tokens[i] = bytes(map(names.__getitem__, word))
    return Vocabulary(encoder(json.dumps(model)), pa.array(tokens, pa.large_binary()))


@cache
def pieces(model: bytes) -> Vocabulary:
    """A SentencePiece model; it puts a space before a text by itself."""
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [own.id_to_piece(i) for i in range(own.get_piece_size())]
    tokens = [bytes([int(n[3:-1], 16)]) if own.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Vocabulary(own.encode, pa.array(tokens, pa.large_binary()))


def _cut(lists: pa.ListArray, tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The bytes of every token of every document, and where each document begins and ends in them."""
    spelled = tokens.take(pc.list_flatten(lists))
    lengths = pc.cast(pc.binary_length(spelled), pa.int64()).to_numpy()
    ends = np.concatenate(([0], np.cumsum(lengths)))
    return spelled, ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


def _same_bytes(texts: list[bytes], spelled: pa.Array, ends: np.ndarray) -> np.ndarray:
    data = memoryview(spelled.buffers()[2] or b"").cast("B")
    return np.array([data[a:b] == t for t, a, b in zip(texts, ends, ends[1:])], bool)


class Side(NamedTuple):
    """All tokens of one tokenizer: their id, and the byte of all documents together at which they end."""

    ids: pa.Array
    end: np.ndarray

    def table(self) -> pa.Table:
        return pa.table({"end": self.end})


def align(texts: list[str | None], first: Vocabulary, second: Vocabulary) -> pa.RecordBatch:
    """Groups and links of every text; see :func:`aligned` for the columns."""
    some = [t or "" for t in texts]
    plain = [(" " + t).encode() if t else b"" for t in some]
    a = pa.array([first.encode(" " + t) if t else [] for t in some], pa.list_(pa.int32()))
    b = pa.array([second.encode(t) if t else [] for t in some], pa.list_(pa.int32()))
    cut_a, cut_b = _cut(a, first.tokens), _cut(b, second.tokens)
    good = _same_bytes(plain, *cut_a) & _same_bytes(plain, *cut_b)
    if not good.all():
        empty = pa.scalar([], pa.list_(pa.int32()))
        a, b = (pc.if_else(pa.array(good), lists, empty) for lists in (a, b))
        cut_a, cut_b = _cut(a, first.tokens), _cut(b, second.tokens)
    # Both sides spell the same bytes and no token is empty, so an end in all
    # documents together stands for a document and an end in it.
    left, right = (Side(pc.list_flatten(x), np.cumsum(pc.cast(pc.binary_length(cut[0]), pa.int64()).to_numpy())) for x, cut in ((a, cut_a), (b, cut_b)))
    common = left.table().join(right.table(), "end", join_type="left semi", use_threads=False)
    is_cut = np.zeros(cut_a[1][-1] + 1, bool)
    is_cut[common["end"].to_numpy()] = True
    ending = [is_cut[side.end] for side in (left, right)]
    groups_of = [np.cumsum(e) - e for e in ending]
    starts = [np.concatenate(([0], np.flatnonzero(e) + 1)).astype(np.int32) for e in ending]
    n_groups = np.diff(np.cumsum(is_cut)[cut_a[1]])
    group_doc = np.repeat(np.arange(len(some)), n_groups)
    names = [pc.binary_join(pa.ListArray.from_arrays(pa.array(at), pc.cast(side.ids, pa.string())), ",") for at, side in zip(starts, (left, right))]
    written = pc.binary_join_element_wise(*names, "|")
    ends = np.concatenate(([0], np.cumsum(n_groups))).astype(np.int32)
    groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), written), ";")

    # Most groups are one token on either side; in the others, equal tokens are counted before the join.
    alone = (np.diff(starts[0]) == 1) & (np.diff(starts[1]) == 1)
    counted = []
    for side, group in zip((left, right), groups_of):
        rest = np.flatnonzero(~alone[group])
        counted.append(pa.table({"group": group[rest], "id": side.ids.take(rest)}).group_by(["group", "id"], use_threads=False).aggregate([([], "count_all")]))
    linked = counted[0].rename_columns(["group", "a", "n"]).join(counted[1].rename_columns(["group", "b", "m"]), "group", join_type="inner", use_threads=False)
    single = np.flatnonzero(alone)
    # One number stands for a document and two ids, which makes grouping and sorting faster.
    sizes = len(first.tokens), len(second.tokens)
    whole = lambda group, a, b: (group_doc[group.to_numpy()] * sizes[0] + a.to_numpy()) * sizes[1] + b.to_numpy()
    links = np.concatenate([whole(linked["group"], linked["a"], linked["b"]), whole(pa.array(single), left.ids.take(starts[0][single]), right.ids.take(starts[1][single]))])
    times = np.concatenate([pc.multiply(linked["n"], linked["m"]).to_numpy(), np.ones(len(single), np.int64)])
    linked = pa.table({"link": links, "times": times}).group_by("link", use_threads=False).aggregate([("times", "sum")]).sort_by("link")
    rest, b_ids = np.divmod(linked["link"].to_numpy(), sizes[1])
    doc, a_ids = np.divmod(rest, sizes[0])
    columns = [pa.array(a_ids.astype(np.int32)), pa.array(b_ids.astype(np.int32)), linked["times_sum"].combine_chunks()]
    pairs = pa.StructArray.from_arrays(columns, ["a", "b", "times"])
    n_links = np.bincount(doc, linked["times_sum"].to_numpy(), len(some)).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pc.cast(pc.list_value_length(a), pa.int64()),
            pc.cast(pc.list_value_length(b), pa.int64()),
            pa.array(n_groups.astype(np.int64)),
            pa.array(n_links),
            pa.array([hashlib.sha256(g.as_buffer()).hexdigest() if ok and n else "" for g, ok, n in zip(groups, good, n_groups)]),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(some) + 1)).astype(np.int32)), pairs),
        ],
        ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"],
    )


def aligned(docs: DataFrame, tokenizer: str, piece_model: bytes) -> DataFrame:
    """Align the tokens of every text under a byte-level BPE ``tokenizer`` and a SentencePiece model.

    Returns per row of ``docs``: ``doc_id``; the numbers ``n_a`` and ``n_b`` of
    tokens, ``n_groups`` and ``n_links``; ``groups_sha256`` of the groups
    written as ``a1,a2|b1;a3|b2,b3``; and ``pairs``, each linked pair of ids with
    the ``times`` it is linked in the text.  A text that is missing or empty, or
    that one tokenizer doesn't give back byte for byte after a leading space, has
    no tokens: zeros, an empty digest and no pairs.  Repeated rows each give a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level(tokenizer), pieces(piece_model)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy())
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHARACTERS, "right")))
                some = batch.slice(at, to - at)
                found = align(some.column(1).to_pylist(), first, second)
                yield pa.RecordBatch.from_arrays([some.column(0), *found.columns], ["doc_id", *found.schema.names])
                at = to

    kind = docs.schema["doc_id"].dataType.simpleString()
    out = f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs {PAIRS}"
    return docs.select("doc_id", "text").mapInArrow(run, out)


def pair_counts(aligned_docs: DataFrame) -> DataFrame:
    """For every linked pair of ids ``a``, ``b``, the documents that link it, and the most for any pair with this ``a``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pc.list_flatten(batch.column(0))
            counts = pa.table({c: pc.struct_field(pairs, c) for c in ("a", "b")}).group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            yield from counts.rename_columns(["a", "b", "documents"]).to_batches()

    counts = aligned_docs.select("pairs").mapInArrow(run, "a int, b int, documents bigint").groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    counts = stored(counts, "pair-counts")
    return counts.join(counts.groupBy("a").agg(F.max("documents").alias("most")), "a")


def rate_alignment(docs: DataFrame, tokenizer: str, piece_model: bytes) -> DataFrame:
    """How well the links of every text agree with the whole corpus.

    Returns the columns of :func:`aligned` except ``pairs``, and ``n_best``, the
    links whose pair is the commonest of its first id (ties included), and
    ``count_sum``, the sum over links of the documents that link their pair.
    """
    found = stored(aligned(docs, tokenizer, piece_model), "aligned-tokens")
    found = found.withColumn("_row", F.monotonically_increasing_id())
    links = found.select("_row", F.explode("pairs").alias("p")).select("_row", "p.*")
    # Sorting every link would take longer than hashing the counts, of which there is one per pair of ids.
    rated = links.join(pair_counts(found).hint("shuffle_hash"), ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("documents") * F.col("times")).alias("count_sum"),
    )
    return found.drop("pairs").join(rated, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
