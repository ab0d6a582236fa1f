"""Token alignment against a walk along both token lists. All texts are made up for the tests."""

import hashlib
from collections import Counter

from tokenizers import Tokenizer

from shroud.llm import alignment, queries

TEXTS = [
    "The river carries clear water, and unforgettable mists.", "The river again: water, water.", "Élan naïf coûte 12,50 €", "日本語テスト　１２ ﬁ", "▁x", "a  b\n\nc",
    "<s>hi</s> <|endoftext|> <0x41>", "x\r\ny\t\x00z", "-" * 90 + "=" * 70, " ", "", None, "The river again: water, water.",
]


def walk(text, first, second):
    """Groups of ids between bytes at which a token of each side ends."""
    a, b = first.encode(" " + text), second.encode(text)
    sides = [[(i, v.tokens[i].as_py()) for i in ids] for ids, v in ((a, first), (b, second))]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return []
    ends = []
    for side in sides:
        at, own = 0, []
        for i, token in side:
            at += len(token)
            own.append((at, i))
        ends.append(own)
    groups, before = [], 0
    for cut in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
        groups.append([[i for e, i in own if before < e <= cut] for own in ends])
        before = cut
    return groups


def test_same_as_walk(spark):
    model, piece_model = queries.tokenizer_json(), queries.piece_model()
    first, second = alignment.byte_level(model), alignment.pieces(piece_model)
    groups = [walk(t, first, second) if t else [] for t in TEXTS]
    links = [Counter((a, b) for left, right in some for a in left for b in right) for some in groups]
    documents = Counter(p for some in links for p in some)
    most = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    expected = []
    for i, (some, pairs) in enumerate(zip(groups, links)):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in some)
        expected.append((
            i, sum(len(a) for a, _ in some), sum(len(b) for _, b in some), len(some), sum(pairs.values()),
            hashlib.sha256(written.encode()).hexdigest() if some else "",
            sum(n for p, n in pairs.items() if documents[p] == most[p[0]]), sum(documents[p] * n for p, n in pairs.items()),
        ))
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    assert sorted(tuple(r) for r in alignment.rate_alignment(table, model, piece_model).collect()) == expected
    assert alignment.rate_alignment(table.limit(0), model, piece_model).count() == 0


def test_special_tokens_are_plain_text():
    own = Tokenizer.from_str(queries.tokenizer_json())
    own.encode_special_tokens = True
    encode = alignment.byte_level(queries.tokenizer_json()).encode
    for text in filter(None, TEXTS):
        assert encode(text) == own.encode(text, add_special_tokens=False).ids
