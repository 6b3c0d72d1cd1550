"""Templates with variable fields recur; other lines stay as they are."""

import random

from feedwright.llm.line_templates import drop_recurring_lines, without_recurring_lines


def _words(draw, n):
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=7)) for _ in range(n))


def test_recurring_lines_go_and_others_stay(spark):
    draw = random.Random(1)
    passage = _words(draw, 60).split()
    rows, own = [], {}
    for k in range(60):
        own[k] = [_words(draw, draw.randint(1, 30)) for _ in range(4)]
        lines = list(own[k])
        if k % 2:
            lines.insert(1, f"Page {k} of {k * 7}, printed on 2024-01-{k:02d}")
        if k % 3 == 0:
            changed = list(passage)
            changed[20 + k % 8] = f"name{draw.choice('xyz')}"  # a variable field without digits
            lines.append(" ".join(changed))
        if k < 5:
            lines.append("only a few documents have this line in common")
            own[k].append(lines[-1])
        rows.append((k, "\n".join(lines), "s"))
    rows += [(100, None, "s"), (101, "", None), (102, "\n\n", "s"), (None, "x", "s")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    found = {r.doc_id: r for r in drop_recurring_lines(documents).collect()}
    assert len(found) == len(rows)
    kept = 0
    for k in range(60):
        lines = found[k].text.split("\n")
        assert [line for line in lines if line in own[k]] == own[k]
        kept += len(lines) - len(own[k])
        assert found[k].n_dropped == len(rows[k][1].split("\n")) - len(lines)
    assert kept == 2  # one document keeps each of the two templates
    assert (found[100].text, found[101].text, found[102].text, found[None].text) == (None, "", "\n\n", "x")


def test_documents_of_recurring_lines_go(spark):
    rows = [(k, "Licensed under the Apache License, Version 2.0.", 47) for k in range(20)] + [(50, "a b\n\nc", 6), (51, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    found = without_recurring_lines(documents)
    assert found.columns == documents.columns
    got = found.collect()
    assert len(got) == 3 and {50, 51} < {r.doc_id for r in got}
    assert without_recurring_lines(documents.limit(0)).count() == 0


def test_long_lines_recur_from_two_documents_on(spark):
    draw = random.Random(5)
    passage, copied = _words(draw, 60), [_words(draw, 60) for _ in range(3)]
    texts = [f"{_words(draw, 100)}\n{passage}\n{_words(draw, 90)}" for _ in range(3)]
    texts += ["\n".join([*copied, _words(draw, 5)]) for _ in range(2)]  # near-duplicates stay whole
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in drop_recurring_lines(documents).collect()}
    assert sum(passage in r.text for r in found.values()) == 1
    assert sorted(found[k].n_dropped for k in range(3)) == [0, 1, 1]
    assert [found[k].text for k in (3, 4)] == texts[3:]


def test_numbers_and_brackets_are_no_templates(spark):
    texts = [f"{k} {k * 3} {k * 7}\n}}\n    return {k}\nRead all the news of {k} May\n" for k in range(20)]
    documents = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, n_dropped int")
    found = drop_recurring_lines(documents).collect()
    assert sorted(r.n_dropped for r in found) == [0] + [1] * 19
    assert all(r.text.split("\n")[:3] == texts[r.doc_id].split("\n")[:3] for r in found)
    assert without_recurring_lines(documents).select("n_dropped").distinct().count() == 20
