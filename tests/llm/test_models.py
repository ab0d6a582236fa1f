"""Operators that fit something to the corpus. All texts are made up for the tests."""

import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from shroud.llm import decontamination, lm_scoring, packing, pii, quality_classifier, quality_rules, simhash

GOOD = "the river carries clear water past quiet fields and old stone houses"
BAD = "CLICK win win win $$$ now now free free prize $$$ click"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: missing and empty texts, a missing id, repeated rows, a long text, columns with clashing names."""
    texts = [None, "", " \n\t", GOOD, GOOD, "é 😀 naïve Ünï", "word " * 20_000, "x" * 50_000]
    rows = [(i, t, "n", 1) for i, t in enumerate(texts)] + [(3, GOOD, "n", 1), (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, n int")


@pytest.fixture(scope="module")
def byte_tokenizer():
    """Every byte is a token; ids 0 to 2 are marks."""
    marks = {"<a>": 0, "<b>": 1, "<end>": 2}
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    made = Tokenizer(models.BPE(vocab=marks | {c: i + 3 for i, c in enumerate(letters)}, merges=[]))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    made.decoder = decoders.ByteLevel()
    made.add_special_tokens(list(marks))
    return made.to_str()


def test_packing_keeps_every_token_and_fills_sequences(docs, byte_tokenizer):
    rows = packing.pack(docs, byte_tokenizer, 64).collect()
    own = Tokenizer.from_str(byte_tokenizer)
    expected = Counter()
    for d in docs.collect():
        ids = np.array([*own.encode(d.text or "", add_special_tokens=False).ids, 2], "<u4")
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        expected.update((d.doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1
    assert packing.pack(docs.limit(0), byte_tokenizer, 64).count() == 0


def test_packing_plan_uses_up_all_lengths():
    counts = np.zeros(101, np.int64)
    counts[[5, 20, 30, 50, 70, 95, 100]] = [40, 30, 1000, 7, 1000, 35, 3]
    used = np.zeros(101, np.int64)
    for lengths, times in packing.plan(counts):
        assert sum(lengths) <= 100
        np.add.at(used, lengths, times)
    assert (used == counts).all()


def test_language_model_base_score_equals_plain_version(docs):
    held = docs.withColumn("held_out", F.col("doc_id") == 5)
    got = Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in lm_scoring.score_documents(held).collect())
    tokens = [(r.doc_id, bool(r.held_out), [*(r.text or "").lower().split(), None]) for r in held.collect()]
    seen = Counter(w for _, out, some in tokens if not out for w in some)
    n, below = sum(seen.values()), sum(seen.values()) + 0.5 * (len(seen) + 1)
    expected = Counter(
        (i, out, len(some), sum(w in seen for w in some), n, round(sum(log10((seen[w] + 0.5) / below) for w in some), 4)) for i, out, some in tokens
    )
    assert got == expected


def test_language_model_prefers_text_like_the_corpus(spark):
    rows = [(i, GOOD, False) for i in range(30)] + [(90, "old stone houses past quiet fields", True), (91, "qzx vvk jjw ppq zzt xxk qqv fjj wwz", True)]
    scores = {r.doc_id: r.score for r in lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert scores[91] < 2 * scores[90] < 0


def _plain_costs(train, text):
    """log10 probability of every byte of ``text``, by escapes through all contexts of up to four bytes."""
    follows = defaultdict(Counter)
    for t in train:
        for i in range(4, len(t)):
            for k in range(5):
                follows[t[i - k : i]][t[i]] += 1
    for i in range(4, len(text)):
        chance, ruled_out = 1.0, set()
        for k in range(4, -1, -1):
            fresh = {b: n for b, n in follows.get(text[i - k : i], {}).items() if b not in ruled_out}
            total = sum(fresh.values()) + len(fresh)
            if text[i] in fresh:
                yield log10(chance * fresh[text[i]] / total)
                break
            if fresh:
                chance *= len(fresh) / total
            ruled_out |= set(fresh)
        else:
            yield log10(chance / max(257 - len(ruled_out), 1))


def test_language_model_uses_every_context(spark):
    rng = np.random.default_rng(5)
    # Random letters: far more contexts than any language has in so short a text.
    texts = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 2000)) for _ in range(60)]
    texts += [texts[0][:300] + "é?" + texts[1][:300], ""]
    rows = [(i, t, i >= 58) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    padded = [b"\xff" * 4 + t.encode() + b"\xfe" for t in texts]
    for held in (lm_scoring.HELD, 1000, 0):
        got = {r.doc_id: r.score for r in lm_scoring.score_documents(table, held).collect()}
        assert len(got) == len(texts)
        for i in (0, 58, 60, 61):
            assert got[i] == pytest.approx(sum(_plain_costs(padded[:58], padded[i])), rel=1e-5)


def test_quality_grades_of_unseen_texts(spark, docs):
    rows = [(i, f"{GOOD} {i}" if i % 2 else f"{BAD} {i}", "x") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade string")
    ratings = table.where("doc_id < 300").select("doc_id", F.when(F.col("doc_id") % 2 == 1, 2).when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("grade"))
    model = quality_classifier.train(table, ratings)
    assert (np.diff(model.cuts) > 0).all()
    out = quality_classifier.grade_documents(table.where("doc_id >= 300"), model).collect()
    assert all(r.kept == (r.doc_id % 2 == 1) for r in out)
    assert quality_classifier.grade_documents(docs, model).count() == docs.count()


def test_odd_rows_each_give_a_row(spark, docs):
    benchmark = spark.createDataFrame([("7", GOOD), (None, None), ("8", "")], "item_id string, text string")
    found = decontamination.find_contamination(docs, benchmark, 5).collect()
    assert sorted(r.doc_id for r in found if r.contaminated) == [3, 3, 4]
    for out in (found, quality_rules.ledger(docs).collect(), pii.find_personal_data(docs).collect(), simhash.near_duplicates(docs).collect()):
        assert len(out) == docs.count()
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(200)]
    texts = []
    for _ in range(60):
        base = rng.choice(words, 150).tolist()
        texts += [" ".join(base), " ".join(base[:-1]), " ".join([*base, "end"])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.fingerprint(t.encode(), 4) & (1 << 64) - 1 for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        new = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
        if new == root:
            break
        root = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(table).collect()}
    assert got == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    assert len(set(root)) < len(texts)
