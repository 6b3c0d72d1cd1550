"""Boilerplate lines, found with a tree of line templates of fixed depth.

A line's branch is its number of words and its leading words; words with digits
are variable fields and count as equal. Below the branch, the rest of the line is
cut into up to four runs of words. A template recurs in a line when three quarters
of these runs, at the same place of the same branch, stand in many documents;
what differs in the remaining run is a variable field too. Lines that have hardly
any letters outside variable fields, such as rows of numbers and brackets in source
code, are never templates. Templates are counted
with one aggregation over hashes of the runs, so no branch is ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from feedwright.llm.storage import pass_few_rows, stored, unused_name
from feedwright.llm.text_arrays import byte_codes, constants, hash_spans, is_letter, is_not_blank, mix, text_pieces, word_spans
from feedwright.session import read_table

#: Leading words that choose the branch.
DEPTH = 2
#: A run of words recurs if it stands in so many documents.
MIN_DOCUMENTS = 10
#: A line of more words than this recurs from two documents on.
LONG_LINE = 50
#: Share of a line's runs that must recur.
SIMILARITY = 0.75
#: Letters that a template has outside its variable fields, at least.
MIN_LETTERS = 12
_MOST_RUNS = 4
_SHORTEST_RUN = 3
_VARIABLE = np.uint64(1)

_RUN = (StructType().add("line", "integer").add("run", "integer").add("runs", "integer").add("first", "boolean")
        .add("template", "long").add("words", "integer").add("line_words", "integer").add("text_words", "integer"))


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values in each span; texts can be very long, so there is only one array of sums at a time."""
    sums = np.zeros(len(values) + 1, np.int32)
    np.cumsum(values, dtype=np.int32, out=sums[1:])
    return sums[ends] - sums[starts]


def template_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of words of all lines with enough letters: text, line in the text, run in the line, the line's number of runs, the hash,
    and the number of words in the run, in the line and in the text."""
    starts, ends, first = word_spans(data, offsets, is_not_blank())
    words = hash_spans(data, starts, ends, byte_codes(fold_case=True))
    kinds = is_letter().astype(np.int8)
    constant = _sums(kinds[data], starts, ends)
    kinds[:], kinds[48:58] = 0, 1
    variable = _sums(kinds[data], starts, ends) > 0
    words[variable], constant[variable] = _VARIABLE, 0

    breaks = np.flatnonzero(data == 10)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    line = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets)[owner]
    new_line = np.append(True, (line[1:] != line[:-1]) | (owner[1:] != owner[:-1]))[:len(words)]
    begins = np.flatnonzero(new_line)
    count = np.diff(np.append(begins, len(words)))

    branch = count.astype(np.uint64)
    for k, factor in enumerate(constants(DEPTH, 31)):
        leading = words[np.minimum(begins + k, len(words) - 1)] if len(words) else words
        branch = mix(branch + np.where(count > k, leading, 0).astype(np.uint64) * factor)
    rest = np.maximum(count - DEPTH, 0)
    runs = np.clip(rest // _SHORTEST_RUN, 1, _MOST_RUNS)

    place = np.arange(len(words)) - np.repeat(begins, count)
    run = np.maximum(place - DEPTH, 0) * np.repeat(runs, count) // np.repeat(np.maximum(rest, 1), count)
    new_run = np.flatnonzero(new_line | np.append(True, run[1:] != run[:-1])[:len(words)])
    of_line = np.repeat(np.arange(len(begins)), count)[new_run]
    placed = mix(words + place.astype(np.uint64) * constants(1, 37)[0])
    sums = np.add.reduceat(placed, new_run) if len(new_run) else placed
    hashes = mix(mix(sums + run[new_run].astype(np.uint64)) + branch[of_line])
    lengths = np.diff(np.append(new_run, len(words)))
    enough = (np.add.reduceat(constant, begins) if len(begins) else constant)[of_line] >= MIN_LETTERS
    return tuple(column[enough] for column in (
        owner[new_run], line[new_run], run[new_run], runs[of_line], hashes, lengths, count[of_line],
        np.diff(first)[owner[new_run]]))


@F.arrow_udf(ArrayType(_RUN))
def _line_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The runs of each text's lines; ``run`` has the bit of the run's place set, ``first`` is false for repeats in a text."""
    for texts in batches:
        parts, counts = [], [np.zeros(1, np.int64)]
        for data, offsets in text_pieces(texts):
            owner, line, run, runs, hashes, *words = template_runs(data, offsets)
            first = np.zeros(len(hashes), bool)
            first[np.unique(mix(hashes + owner.astype(np.uint64)), return_index=True)[1]] = True
            parts.append((line.astype(np.int32), (1 << run).astype(np.int32), runs.astype(np.int32), first, hashes.view(np.int64),
                          *(w.astype(np.int32) for w in words)))
            counts.append(np.bincount(owner, minlength=len(offsets) - 1))
        columns = [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)] if parts else [
            pa.array([], t) for t in (*[pa.int32()] * 3, pa.bool_(), pa.int64(), *[pa.int32()] * 3)]
        rows = pa.StructArray.from_arrays(columns, names=_RUN.names)
        yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), rows)


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    found = []
    for text, lines in zip(texts.to_pylist(), dropped.to_pylist(), strict=True):
        gone = set(lines or ())
        found.append("\n".join(t for k, t in enumerate(text.split("\n")) if k not in gone) if gone else text)
    return pa.array(found, pa.string())


def recurring_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Lines to drop: ``document`` (a hash of ``doc_id`` and ``text``) and the numbers of its ``lines`` from 0.

    Of the documents that share a template, the one with the lowest hash keeps
    it, so no content vanishes from the corpus. Long lines that fewer than
    ``min_documents`` share stay in documents that consist mostly of shared
    runs: these may be near-duplicates, which are to be found whole.
    """
    runs = stored(pass_few_rows(documents).select(F.xxhash64("doc_id", "text").alias("document"), F.inline(_line_runs("text"))), "runs")
    # Stored aggregates leave the joins two plain shuffles, in which a template of very many lines can be split.
    templates = stored(runs.groupBy("template").agg(F.count_if("first").alias("documents")).where("documents > 1"), "templates")
    shared = stored(runs.join(templates, "template"), "shared_runs")
    copies = shared.groupBy("document").agg((F.sum("words") >= SIMILARITY * F.max("text_words")).alias("copy"))
    common = F.col("documents") >= min_documents
    recurring = stored(shared.where(common | (F.col("line_words") > LONG_LINE)).join(copies, "document")
                       .withColumn("stays", ~common & F.col("copy")), "recurring_runs")
    keepers = stored(recurring.groupBy("template")
                     .agg(F.min(F.struct(~F.col("stays"), "document"))["document"].alias("keeper")), "keepers")
    return (recurring.join(keepers, "template").where("document != keeper and not stays")
            .groupBy("document", "line")
            .agg(F.bit_count(F.bit_or("run")).alias("found"), F.max("runs").alias("runs"))
            .where(F.col("found") >= SIMILARITY * F.col("runs"))
            .groupBy("document").agg(F.collect_list("line").alias("lines")))


def drop_recurring_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS,
                         count_column: str = "n_dropped") -> DataFrame:
    """``documents`` with the recurring lines taken out of ``text``, and their number in ``count_column``.

    All rows stay. Null and empty texts have no lines to drop, and blank lines
    are never dropped. Rows that repeat an id and its text are one document. A
    column that already has the name of ``count_column`` is replaced.
    """
    key, lines = unused_name(documents, "line_key"), unused_name(documents, "line_numbers")
    found = recurring_lines(documents, min_documents).select(F.col("document").alias(key), F.col("lines").alias(lines))
    joined = documents.withColumn(key, F.xxhash64("doc_id", "text")).join(found, key, "left")
    return joined.select(
        *[_without_lines("text", lines).alias("text") if c == "text" else F.col(c)
          for c in documents.columns if c.lower() != count_column.lower()],
        F.coalesce(F.size(lines), F.lit(0)).alias(count_column))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its recurring lines, and how many these were."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def without_recurring_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without recurring lines; a document that consisted of nothing else goes."""
    count = unused_name(documents, "n_dropped")
    cleaned = drop_recurring_lines(documents, count_column=count).where((F.col(count) == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned.select(documents.columns)
