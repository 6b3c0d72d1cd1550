"""Near words and forms against comparing all pairs of words."""

import random
from collections import Counter

import pytest

from feedwright.llm import spelling_variants as module
from feedwright.llm.spelling_variants import near_words, one_edit_apart, spelling_variants


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("short,long,near", [
    ("abc", "abc", False), ("abc", "abd", True), ("abc", "acb", False), ("abc", "xabc", True), ("abc", "abcx", True),
    ("aab", "aaab", True), ("abc", "bcda", False), ("", "a", True)])
def test_one_edit(short, long, near):
    assert one_edit_apart(short, long) is near


@pytest.mark.parametrize("block_words", [20_000, 3])
def test_near_words_equal_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(module, "BLOCK_WORDS", block_words)  # 3: blocks are dealt to several tasks
    monkeypatch.setattr(module, "_TILE", 8)
    draw = random.Random(5)
    words = {"".join(draw.choices("aaabé", k=draw.choice([7, 8, 9]))) for _ in range(400)}
    words = {w: draw.randint(2, 9) for w in sorted(words)}
    want = set()
    for w in words:
        near = [v for v in words if edit_distance(w, v) == 1]
        if near:
            form = min(near, key=lambda v: (-words[v], v))
            want.add((w, len(near), form, words[form]))
    got = near_words(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == want


def test_forms_and_roots(spark):
    counts = Counter({"straßen": 400, "straßena": 40, "straßenab": 4, "Straßen": 5, "STRAßEN": 1, "sevenxy": 1, "shorts": 50,
                      "unrelated": 3})
    text = " 1".join(w for w, n in counts.items() for _ in range(n))
    long = "z" * 300_000
    table = spark.createDataFrame([(1, text, "a"), (2, None, "b"), (3, "", "c"), (4, f"{long} {long}y", "d"), (4, f"{long}.", "d")],
                                  "doc_id long, text string, word string")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(table).collect()}
    assert got.pop(long) == (None, long, 2, 0, None)
    assert got == {
        "straßen": (None, "straßen", 406, 1, None), "straßena": ("straßen", "straßen", 40, 2, 406),
        "straßenab": ("straßena", "straßen", 4, 1, 40), "unrelated": (None, "unrelated", 3, 0, None)}
    assert spelling_variants(table.limit(0)).count() == 0
