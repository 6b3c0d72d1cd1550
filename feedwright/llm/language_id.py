"""Language identification by segmentation-marginalised unigrams.

The pieces of a fixed public vocabulary have a probability in each language.
A word's probability is the sum over all ways to cut it into pieces, which a
forward pass over its bytes gives without listing them. Piece probabilities
are fitted by expectation maximisation over the same segmentations.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.byte_pair_encoding import Vocabulary, load_vocabulary
from feedwright.llm.samples import bounded_sample, fold
from feedwright.llm.text_arrays import byte_codes, hash_spans, is_letter, text_pieces, word_spans
from feedwright.session import read_table

#: Longest piece that is used, in bytes.
LONGEST_PIECE = 12
#: A longer run of letters is scored in parts of this many bytes.
LONGEST_WORD = 32
UNKNOWN = "und"
DOCUMENTS_PER_LANGUAGE = 300
_ROUNDS = 3
_SMOOTHING = 0.05
_PIECE_BYTES = 4_000_000
_WORDS_AT_ONCE = 20_000
_REMEMBERED_WORDS = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: a row for each piece (by sorted hash), a column for each language."""

    languages: list[str]
    hashes: np.ndarray
    probabilities: np.ndarray


def _vocabulary_hashes(vocabulary: Vocabulary) -> np.ndarray:
    """Hashes of all single bytes and of the pieces made of lower-case letters, with or without a space before."""
    content, ends = vocabulary.piece_bytes.tobytes(), vocabulary.piece_offsets
    pieces = {bytes([b]) for b in range(256)}
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        piece = content[a:b]
        letters = piece.removeprefix(b" ")
        if 0 < b - a <= LONGEST_PIECE and letters == letters.lower() and all(is_letter()[[*letters]]):
            pieces.add(piece)
    ordered = sorted(pieces)
    starts = np.cumsum([0, *map(len, ordered)])
    return np.sort(hash_spans(np.frombuffer(b"".join(ordered), np.uint8), starts[:-1], starts[1:], byte_codes(False)))


class _Words:
    """Distinct words laid out for the passes: longest first, each with a space before it."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray):
        sizes = ends - starts + 1
        self.order = np.argsort(-sizes, kind="stable")
        self.sizes = sizes[self.order]
        self.begins = np.cumsum(self.sizes) - self.sizes
        shift = np.repeat(starts[self.order] - 1 - self.begins, self.sizes)
        text = data[np.maximum(shift + np.arange(len(shift)), 0)]
        text[self.begins] = 32
        left = np.repeat(self.begins + self.sizes, self.sizes) - np.arange(len(text))
        #: For each length and position the number of the piece there, -1 if it is none.
        self.pieces = np.full((LONGEST_PIECE + 1, len(text)), -1, dtype=np.int32)
        codes, likely = byte_codes(False), np.zeros(1 << 20, bool)
        likely[hashes >> np.uint64(44)] = True
        for k in range(1, LONGEST_PIECE + 1):
            at = np.flatnonzero(left >= k)
            found = hash_spans(text, at, at + k, codes)
            maybe = likely[found >> np.uint64(44)]
            at, found = at[maybe], found[maybe]
            number = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            exact = hashes[number] == found
            self.pieces[k, at[exact]] = number[exact]
        #: How many words are at least t bytes long.
        self.active = np.searchsorted(-self.sizes, -np.arange(LONGEST_WORD + 2), "right")
        self.longest = int(self.sizes.max(initial=0))

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """alpha[t, word, language]: probability of the word's first t bytes over all segmentations."""
        alpha = np.zeros((self.longest + 1, len(self.sizes), probabilities.shape[1]))
        alpha[0] = 1
        for t in range(1, self.longest + 1):
            for k in range(1, min(t, LONGEST_PIECE) + 1):
                piece = self.pieces[k, self.begins[:self.active[t]] + t - k]
                here = np.flatnonzero(piece >= 0)
                alpha[t, here] += alpha[t - k, here] * probabilities[piece[here]]
        return alpha

    def likelihood(self, probabilities: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language, in the order in which the words were given."""
        ends = self.forward(probabilities)[self.sizes, np.arange(len(self.sizes))]
        out = np.empty_like(ends)
        out[self.order] = np.log(ends)
        return out

    def expected_counts(self, probabilities: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all words and segmentations; weights: the words' counts."""
        alpha, weights = self.forward(probabilities), weights[self.order]
        words = np.arange(len(self.sizes))
        beta = np.zeros_like(alpha)
        beta[self.sizes, words] = weights / alpha[self.sizes, words]
        counts = np.zeros_like(probabilities)
        for t in range(self.longest, 0, -1):
            for k in range(1, min(t, LONGEST_PIECE) + 1):
                piece = self.pieces[k, self.begins[:self.active[t]] + t - k]
                here = np.flatnonzero(piece >= 0)
                passed = beta[t, here] * probabilities[piece[here]]
                beta[t - k, here] += passed
                for lang, used in enumerate((passed * alpha[t - k, here]).T):
                    counts[:, lang] += np.bincount(piece[here], used, minlength=len(counts))
        return counts


class _KnownWords:
    """Likelihoods of the words met so far; it starts anew when it holds too many."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.likelihoods = np.zeros((0, len(self.model.languages)))

    def likelihood(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language."""
        number, words = pd.factorize(hash_spans(data, starts, ends, byte_codes(False)))
        if len(self.hashes) > _REMEMBERED_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, words)
        new = np.append(self.hashes, np.uint64(0))[at] != words
        example = np.zeros(len(words), np.int64)
        example[number] = np.arange(len(number))
        example = example[new]
        found = [_Words(data, starts[part], ends[part], self.model.hashes).likelihood(self.model.probabilities)
                 for part in np.split(example, range(_WORDS_AT_ONCE, len(example), _WORDS_AT_ONCE))]
        hashes = np.append(self.hashes, words[new])
        order = np.argsort(hashes)
        self.hashes, self.likelihoods = hashes[order], np.concatenate([self.likelihoods, *found])[order]
        return self.likelihoods[np.searchsorted(self.hashes, words)][number]


def train_language_model(labelled: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id",
                         documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fit piece probabilities to the texts of each language (columns ``text``, ``lang`` and the id).

    The fit uses about ``documents_per_language`` documents of each language;
    their word counts come to the driver. Rows without text or language don't
    count.
    """
    rows = labelled.select(id_column, "text", "lang").where("text is not null and lang is not null")
    words = (bounded_sample(rows, "lang", id_column, documents_per_language)
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
             .groupBy("lang", "word").count().toPandas())
    languages = sorted(words["lang"].unique())
    table = words.pivot(index="word", columns="lang", values="count").reindex(columns=languages).fillna(0)
    hashes = _vocabulary_hashes(vocabulary)
    probabilities = np.full((len(hashes), max(len(languages), 1)), 1 / len(hashes))
    if languages:
        encoded = [w.encode("utf-8") for w in table.index]
        ends = np.cumsum([len(w) for w in encoded])
        starts, ends, first = _cut_long_words(np.append(0, ends[:-1]), ends, np.arange(len(ends) + 1))
        weights = np.repeat(table.to_numpy(dtype=float), np.diff(first), axis=0)
        laid_out = _Words(np.frombuffer(b"".join(encoded), np.uint8), starts, ends, hashes)
        for _ in range(_ROUNDS):
            counts = laid_out.expected_counts(probabilities, weights) + _SMOOTHING
            probabilities = counts / counts.sum(axis=0)
    return LanguageModel(languages, hashes, probabilities)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """The likeliest language of a whole text and its posterior probability: struct ``lang``, ``score``.

    A text that is null or has no letter is ``und`` with a score of 0, and so
    is every text if the model has no language. Of equally likely languages
    the first by name is taken.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters, known_words = is_letter(), _KnownWords(model)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for texts in batches:
            best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
            has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for data, offsets in text_pieces(pc.utf8_lower(texts), _PIECE_BYTES):
                starts, ends, first = word_spans(data, offsets, letters)
                starts, ends, first = _cut_long_words(starts, ends, first)
                total = np.zeros((len(starts) + 1, len(names)))
                if len(starts) and model.languages:
                    np.cumsum(known_words.likelihood(data, starts, ends), axis=0, out=total[1:, :-1])
                sums = np.diff(total[first], axis=0)
                sums[:, -1] = -np.inf
                top = sums.argmax(axis=1) if model.languages else np.zeros(len(sums), np.int64)
                with np.errstate(invalid="ignore"):
                    posterior = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                best.append(top)
                scores.append(posterior)
            known = has_letter & bool(model.languages)
            lang = names[np.where(known, np.concatenate(best), len(names) - 1)]
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(np.where(known, np.concatenate(scores), 0.0))],
                names=["lang", "score"])

    return identified(text)


def _cut_long_words(starts: np.ndarray, ends: np.ndarray,
                    first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words into parts that the passes can hold."""
    most = LONGEST_WORD - 1
    parts = -((starts - ends) // most)
    if not len(parts) or parts.max() == 1:
        return starts, ends, first
    begin = np.cumsum(parts) - parts
    step = np.arange(parts.sum()) - np.repeat(begin, parts)
    cut = np.repeat(starts, parts) + step * most
    return cut, np.minimum(cut + most, np.repeat(ends, parts)), np.append(begin, parts.sum())[first]


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model = train_language_model(documents.where(~held_out), vocabulary)
    return (documents.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
