"""The built-in phone and date rules, and the name-candidate grammar.

Rules are written with ``\\b`` for a word boundary; ``compile_rule`` swaps it
for the explicit lookarounds of :data:`shroud.functions.spans.BOUNDARY`, so
that a boundary means "exactly one side is a letter of any script, a decimal
digit or _" on every JDK.  ``\\d`` is an ASCII digit and ``\\s`` one of space,
tab, newline, vertical tab, form feed or carriage return (Java's defaults).
"""

from __future__ import annotations

import re

from .spans import BOUNDARY, NOT_AFTER_WORD, NOT_BEFORE_WORD, WORD, trie_alternation

# English month names, the three-letter forms and "sept"; longer forms are
# tried first so that the longest month word that fits is the one matched.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june", "july",
    "august", "september", "october", "november", "december",
]
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
MONTH_EXTRA = ["sept"]

MONTH_WORDS = sorted(set(MONTH_NAMES + MONTH_EXTRA + MONTH_ABBREVIATIONS))


# A month word: case-insensitive, and a whole word on both sides.  The
# one-letter lookahead first lets most positions fail at once.
MONTH = rf"(?=[A-Za-z]){NOT_AFTER_WORD}(?i:{trie_alternation(MONTH_WORDS)}){NOT_BEFORE_WORD}"


def _by_first_letters(words: list[str]) -> str:
    """Any of the words, by its first three letters and then the rest, so that a search can skip to such letters."""
    letters = ["".join(sorted({w[i] for w in words})) for i in range(3)]
    start = "".join(f"[{c}{c.upper()}]" for c in letters)
    rests = [f"(?<={head})" + trie_alternation([w[3:] for w in words if w[:3] == head]) for head in sorted({w[:3] for w in words})]
    return rf"{start}(?<!{WORD}{start})(?i:{'|'.join(rests)}){NOT_BEFORE_WORD}"


# A month and what may stand between it and a number, just before that number.
MONTH_BEFORE_NUMBER = rf"{MONTH}(?:\. |[ /])$"
MONTH_REACH = max(map(len, MONTH_WORDS)) + 2

# Phone rules: name -> pattern (label PHONE).
PHONE_RULES = {
    "PH1": r"\b\d{3}-\d{3}-\d{4}\b",
    "PH2": r"\(\d{3}\)\s*\d{3}-\d{4}\b",
    "PH3": r"\+\d\s+\d{3}-\d{3}-\d{4}\b",
    "PH4": r"\b\d-\d{3}-\d{3}-\d{4}\b",
    "PH5": r"\b\d{3}[. ]\d{3}[. ]\d{4}\b",
    "PH6": r"\b\d{3}\s+\d{3}\s+\d{4}\b",
    "PH7": r"\(?\b\d{3}\)\s*\d{3}-\d{4}\b",
}

# Date rules: name -> pattern (label DATE); <M> stands for MONTH.  The
# spaces are single literal spaces.  No rule checks the calendar.
DATE_RULES = {
    "DT1": r"\b\d{2} <M> \d{4}\b",
    "DT2": r"\b\d{2}/\d{2}/\d{4}\b",
    "DT3": r"\b<M> \d{2}, \d{4}\b",
    "DT4": r"\b<M>/\d{2}/\d{4}\b",
    "DT7": r"\b<M>\. \d{2}\b",
    "DT9": r"\b<M> \d{2}\b",
    "DT10": r"\b\d{2}/\d{2}/\d{2}\b",
    "DT13": r"\b\d{2}\.\d{2}\.\d{4}\b",
}

# Dates that people write in passing and the date rules leave out (label DATE).
INFORMAL_DATE_RULES = {
    "day_first": r"\b\d <M>( \d{4})?\b",
    "month_first": r"\b<M> \d(, \d{4})?\b",
    "slashes": r"\b\d(/\d{1,2}|\d/\d)/(\d{4}|\d{2})\b",
    "weekday": _by_first_letters(["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]),
    "relative": _by_first_letters(["today", "tomorrow", "yesterday"]),
}

# Phone-like digit groups, used to find formats that no phone rule covers.
PHONE_LIKE = r"\+?\(?\d{1,4}\)?(?:[ .-]?\(?\d{2,4}\)?){2,4}"

# Name candidates, capitalised phrases: [Capitalised word, optional comma, one space] Capital, lower-case
# letters, optional stop; optional separator (one space, or optional space,
# capital and hyphen); optional capital, lower-case letters, optional stop.
NAME_FORM = r"[A-Z](?:[a-z]+,?\s[A-Z])?[a-z]*\.?(?:\s|\s?[A-Z]-)?[A-Z]?[a-z]*\.?"
NAME_CANDIDATE = rf"\b(?:{NAME_FORM})\b"


# A digit that begins a word.
NUMBER_PLACES = rf"\d(?<!{WORD}\d)"


def _digit_start(n: int) -> str:
    rest = "" if n == 1 else (r"\d" if n == 2 else rf"\d{{{n - 1}}}")
    return NUMBER_PLACES + rest


def compile_rule(pattern: str) -> str:
    """Java regex for a rule: month placeholder and word boundaries filled in.

    Where the element next to a boundary is itself a word character (a
    digit or a month word), the boundary is the one-sided test "no word
    character on the other side", which means the same and is several times
    cheaper to evaluate at every position than the general two-sided form.
    """
    # A bracket before digits is always at a boundary; this form begins with one character of a kind.
    pattern = pattern.replace(r"\(?\b\d{3}", rf"[(0-9](?<!{WORD}[0-9])(?:(?<=\()\d{{3}}|(?<=[0-9])\d{{2}})")
    # A leading boundary before digits is checked after the first digit
    # (cheap to reject), looking back past it; MONTH carries its own tests.
    p = re.sub(r"\\b\\d\{(\d+)\}", lambda m: _digit_start(int(m.group(1))), pattern)
    p = p.replace(r"\b\d", _digit_start(1)).replace(r"\b<M>", "<M>")
    if p.endswith(r"\b") and (p[:-2].endswith("}") or p[:-2].endswith(r"\d")):
        p = p[:-2] + NOT_BEFORE_WORD
    return p.replace("<M>", MONTH).replace(r"\b", BOUNDARY)


PHONE_PATTERNS = {name: compile_rule(p) for name, p in PHONE_RULES.items()}
DATE_PATTERNS = {name: compile_rule(p) for name, p in DATE_RULES.items()}
INFORMAL_DATE_PATTERNS = {name: compile_rule(p) for name, p in INFORMAL_DATE_RULES.items()}
# A name starts with a capital, so the leading boundary is one-sided and checked after it.
NAME_CANDIDATE_PATTERN = compile_rule(NAME_CANDIDATE.replace(r"\b(?:[A-Z]", rf"[A-Z](?<!{WORD}[A-Z])(?:", 1))
