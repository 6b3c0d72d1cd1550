"""Groups equal those of an exact comparison of all pairs."""

import random

from feedwright.llm import near_duplicates as module
from feedwright.llm.near_duplicates import near_duplicates


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def _groups(rows):
    """The smallest id reachable from each text over all similar pairs."""
    sets = {k: _shingles(text) for k, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 7 * len(sets[a] ^ sets[b]) <= len(sets[a]) + len(sets[b])]
    group = {k: k for k in sets}
    for _ in sets:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    return group


def test_large_group_of_changed_copies_takes_few_comparisons(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"w{k}" for k in range(150)]
    rows = []
    for k in range(400):  # copies of a made-up text, each with changes of its own, about half of them too many
        copy = list(words)
        for at in draw.sample(range(150), draw.randint(2, 9)):
            copy[at] = f"x{draw.randint(0, 300)}"
        rows.append((k, " ".join(copy)))
    compared = []
    confirmed = module._confirmed
    monkeypatch.setattr(module, "_confirmed", lambda pairs, texts: compared.append(pairs.count()) or confirmed(pairs, texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == _groups(rows)
    assert sum(compared) < 10 * len(rows)


def test_same_groups_as_all_pairs(spark):
    draw = random.Random(8)
    rows = []
    for _ in range(30):
        words = [f"w{draw.randint(0, 5000)}" for _ in range(draw.randint(20, 200))]
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(draw.randint(0, len(words) // 50)):
                copy[draw.randrange(len(copy))] = "Changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "a b"), (1004, "A  b"), (1005, "b a")]
    sets = {k: _shingles(text) for k, text in rows}
    group = {k: k for k in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if before == group:
            break
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
