"""Searching texts for the words of a dictionary, and how often a redaction sends its texts to Python."""

from shroud.functions.search import word_finder
from shroud.operators.recognize import Gazetteer
from shroud.operators.redaction import redact


def _starts(words, text, *kind):
    return [(m.start(), m[0]) for m in word_finder(words, *kind)(text)]


def test_only_whole_words_are_found():
    text = "Ann Annex xAnn Ann² éAnn J_ J Zoë,Ann"
    assert _starts({"Ann", "J", "Zoë"}, text) == [(0, "Ann"), (15, "Ann"), (28, "J"), (30, "Zoë"), (34, "Ann")]
    assert _starts({"Ann", "J"}, "Ann7 J_ 7Ann ²Ann", r"\p{L}") == [(0, "Ann"), (5, "J"), (9, "Ann"), (14, "Ann")]
    assert _starts(set(), text) == []


def test_redaction_sends_texts_to_python_three_times(spark, capsys):
    docs = spark.createDataFrame([(1, "Call Ann Lee")], "doc_id long, text string")
    found = spark.createDataFrame([(1, 5, 8, "PERSON")], "doc_id long, span_start int, span_end int, label string")
    tags = spark.createDataFrame([(1, 9, 12, "I-PER")], "doc_id long, span_start int, span_end int, tag string")
    out = redact(docs, found, tags, Gazetteer([("Ann Lee", "PERSON", "phrase")]), ["PERSON", "I-PER"]).select("redacted")
    assert out.first()[0] == "Call ███ ███"
    capsys.readouterr()
    out.explain()
    # For the spans, for pass one, and for passes two and three together.
    assert capsys.readouterr().out.count("ArrowEvalPython") == 3
