"""Anchored search against plain regular expressions over the whole text."""

import random
import re

from feedwright.llm.personal_data import BASE_KINDS, anchor_automaton, find_spans, passes_luhn, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
            "card": lambda: 16 <= len(digits) <= 19 and passes_luhn(digits),
            "phone": lambda: 8 <= len(digits) <= 15}[kind]()


def _brute(text):
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text) if _valid(kind, m[0])]


def _base(text):
    return [span for span in find_spans(text, anchor_automaton()) if span[0] in BASE_KINDS]


def test_same_spans_as_regular_expressions_on_random_text():
    draw = random.Random(5)
    # Made up for the test: fragments that touch and overlap in every way.
    parts = ["a", "b.c", "@", "@x.de", ".", "-", "+", "+49 ", "(030) ", "1", "255", "256", "4111 1111 1111 1111", "10.0.0.1",
             " ", "é", "\n", "%", "0", "4012888888881881", "..", "é@ü.de"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert _base(text) == _brute(text), text


def test_odd_texts():
    assert _base("") == []
    assert _base("9" * 100_000) == []
    assert _base("a" * 100_000 + "@") == []
    assert _base("1.2.3." * 3) == _brute("1.2.3." * 3)


def test_cued_items():
    # Made up for the test.
    text = ("see ftp://joe:secret@host.example, IBAN: DE89 3704 0044 0532 0130 00 PAID, account number 12345678, "
            "at 221B Baker Street.")
    found = {kind: text[a:b] for kind, a, b in find_spans(text, anchor_automaton())}
    assert found["login"] == "joe:secret"
    assert found["iban"] == "DE89 3704 0044 0532 0130 00"
    assert found["account"] == "12345678"
    assert found["street"] == "221B Baker Street"


def test_column(spark):
    rows = spark.createDataFrame([(1, "é a@b.de"), (2, None), (3, "")], "id long, text string")
    got = {r.id: [tuple(s) for s in r.found] for r in rows.select("id", personal_data("text").alias("found")).collect()}
    assert got == {1: [("email", 2, 8)], 2: [], 3: []}
