"""Spelling variants: words that differ from a much more frequent one by a single letter.

Words are rows of letter counts. The product of two blocks of such rows (a Gram
matrix) gives all squared distances between them at once: 2 for a replaced
letter, 1 for an inserted one. Only pairs at these distances are compared letter
by letter.

A block holds words of one length and of the next, so every pair to look at
stands in one of them. Blocks of all words of a length would make the work grow with the
square of the vocabulary. One edit leaves the first or the second half of a word
as it is, so words are compared only where they share a half.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.storage import stored

LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST_WORD = 7
MIN_OCCURRENCES = 2
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 10
#: Words of a larger block are dealt to several tasks.
BLOCK_WORDS = 20_000
_TASK_ROWS = 100_000
_TILE = 256

_NEAR = "word string, n_near long, form_n long, form string"


def one_edit_apart(short: str, long: str) -> bool:
    """Whether ``long``, as long as ``short`` or one letter longer, differs from it by one replaced or inserted letter."""
    k = next((k for k, (a, b) in enumerate(zip(short, long, strict=False)) if a != b), len(short))
    return short[k + (len(short) == len(long)):] == long[k + 1:] and short != long


def word_counts(documents: DataFrame, text_column: str = "text", shortest: int = SHORTEST_WORD,
                min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """Words of at least ``shortest`` letters with their occurrences ``n`` in all whole texts.

    A word is an unbroken run of Latin letters, accented ones included; A-Z count
    as a-z. Null texts have no words.
    """
    runs = F.regexp_extract_all(text_column, F.lit(f"[{LETTERS}]{{{shortest},}}+"), F.lit(0))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (documents.select(F.explode(runs).alias("word")).groupBy(lower.alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_occurrences))


def _halves(word: Column, n: Column) -> Column:
    """The blocks of a word: those of its length and, as the longer word, those of one letter less."""
    length, blocks = F.length(word), []
    for longer in (0, 1):
        size = length - longer
        half = F.floor(size / 2).cast("int")
        for side, part in ((0, F.substring(word, F.lit(1), half)), (1, F.substring(word, longer + half + 1, size))):
            blocks.append(F.struct(F.xxhash64(size, F.lit(side), part).alias("block"), F.lit(side).alias("side"),
                                   F.lit(bool(longer)).alias("longer"), word.alias("word"), n.alias("n")))
    return F.array(*blocks)


def _dealt(rows: DataFrame) -> DataFrame:
    """Rows of the blocks in which a comparison is needed.

    A large block is dealt by word into parts, and each pair of parts is a block
    of its own, in which only words of different ``part`` are compared. A part
    ``alone`` in its block is compared with itself.
    """
    sizes = stored(rows.groupBy("block").agg(F.count("*").alias("size"), F.count_if(~F.col("longer")).alias("short"))
                   .where("size > 1 and short > 0"), "block_sizes")
    parts = F.ceil(F.col("size") / BLOCK_WORDS)
    own = F.pmod(F.xxhash64("word"), parts)
    blocks = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: F.struct(
        F.xxhash64("block", F.least(own, other), F.greatest(own, other)).alias("block"), (other == own).alias("alone")))
    return rows.join(sizes, "block").select("side", "longer", "word", "n", own.alias("part"), F.inline(blocks))


def _near_in_blocks(rows: pa.Table) -> pa.Table:
    """For the words of whole blocks: near words found there, and the most frequent of them."""
    rows = rows.sort_by([("block", "ascending"), ("word", "ascending")])
    words = rows["word"].to_pylist()
    block, n, part = (rows[c].to_numpy() for c in ("block", "n", "part"))
    side, longer, alone = (rows[c].to_numpy() for c in ("side", "longer", "alone"))
    count = np.zeros(len(words), np.int64)
    best: list[tuple[int, str] | None] = [None] * len(words)

    def note(k: int, other: int) -> None:
        count[k] += 1
        if best[k] is None or (-n[other], words[other]) < best[k]:
            best[k] = (-int(n[other]), words[other])

    def letters(low: int, high: int) -> np.ndarray:
        encoded = [w.encode("latin-1") for w in words[low:high]]
        owner = np.repeat(np.arange(high - low), [len(w) for w in encoded])
        letter = np.frombuffer(b"".join(encoded), np.uint8)
        return np.bincount(owner * 256 + letter, minlength=(high - low) * 256).reshape(-1, 256).astype(float)

    ends = np.searchsorted(block, block, "right")
    for low in range(0, len(words), _TILE):
        high = min(low + _TILE, len(words))
        left = letters(low, high)
        used = left.any(axis=0)
        for start in range(low, int(ends[high - 1]), _TILE):
            stop = min(start + _TILE, int(ends[high - 1]))
            right = left if start == low and stop == high else letters(start, stop)
            distance = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left[:, used] @ right[:, used].T
            rest = np.ix_(range(low, high), range(start, stop))
            i, j = rest
            wanted = np.where(longer[i] == longer[j], 2, 1)
            maybe = ((distance == wanted) & (block[i] == block[j]) & (i < j) & ~(longer[i] & longer[j])
                     & (alone[i] | (part[i] != part[j])))
            for a, b in zip(*np.nonzero(maybe), strict=True):
                a, b = a + low, b + start
                short, long = (b, a) if longer[a] else (a, b)
                half = len(words[short]) // 2
                # a pair that shares both halves counts only in the block of the first
                again = side[a] == 1 and words[short][:half] == words[long][:half]
                if not again and one_edit_apart(words[short], words[long]):
                    note(a, b)
                    note(b, a)
    found = np.flatnonzero(count).tolist()
    return pa.table({"word": pa.array([words[k] for k in found], pa.string()), "n_near": count[found],
                     "form_n": pa.array([-best[k][0] for k in found], pa.int64()),
                     "form": pa.array([best[k][1] for k in found], pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word (``form``, ``form_n``; ties: the smallest) of words with one.

    ``words`` has distinct words of Latin letters and their occurrences ``n``.
    """
    rows = stored(_dealt(words.select(F.inline(_halves(F.col("word"), F.col("n"))))), "word_blocks")
    tasks = math.ceil(rows.count() / _TASK_ROWS)
    found = (rows.withColumn("task", F.pmod("block", F.lit(max(tasks, 1)))).groupBy("task")
             .applyInArrow(lambda group: _near_in_blocks(group.drop_columns("task")), _NEAR))
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last of the forms that it leads to (``root``), for words with a form.

    Each round follows twice as many forms as the one before. Every form is
    ``FORM_RATIO`` times as frequent as its variant, so few rounds are needed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = stored(roots.join(further, "root", "left")
                          .select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "roots")
        roots = followed.drop("moved")
        if followed.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Every word of the texts with the form that it is probably a variant of.

    Two words are near if they differ by one inserted, deleted or replaced
    letter. Returns a row for each word that occurs at least twice and has at
    least seven letters: ``word``, ``form`` (its most frequent near word, if that
    is ten times as frequent, else null), ``root`` (the end of the chain of
    forms, the word itself if it has none), ``n`` (occurrences), ``n_near`` and
    ``form_n``. Null and empty texts, and those without letters, add nothing;
    repeated rows count again. An empty table gives no rows. Other columns are
    not read.
    """
    words = stored(word_counts(documents, text_column), "words")
    near = near_words(words)
    joined = stored(words.join(near, "word", "left"), "near_words")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = joined.select("word", F.when(is_form, F.col("form")).alias("form"), "n",
                          F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"))
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
