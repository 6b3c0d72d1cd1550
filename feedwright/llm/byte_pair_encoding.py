"""Byte-level byte-pair encoding and decoding with a public vocabulary.

Texts are split into words by the vocabulary's pattern. The bytes of all new
words of a batch then lie in one flat array of symbols and are merged in
rounds: a binary search over the sorted pair keys gives each neighbouring
pair its rank, and every word merges its lowest-ranked pair, until no word
has a pair to merge.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.storage import pass_few_rows, unused_name
from feedwright.llm.text_arrays import text_pieces
from feedwright.session import read_table

#: How the vocabulary splits text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NO_RANK = np.iinfo(np.int64).max
_PIECE_BYTES = 1_000_000
_ROWS_AT_ONCE = 500
_TOKENS_AT_ONCE = 100_000
_REMEMBERED_WORDS = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """Merge rules and pieces of a byte-level BPE vocabulary."""

    byte_ids: np.ndarray  #: id of each single byte
    pair_keys: np.ndarray  #: sorted keys (left id << 32 | right id) of the pairs that merge
    pair_ranks: np.ndarray
    pair_ids: np.ndarray  #: id that the pair merges into
    piece_bytes: np.ndarray  #: bytes of all pieces in id order
    piece_offsets: np.ndarray
    special: dict[str, int]  #: texts that are one token wherever they stand


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: itself if printable, else from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary in the JSON format of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids, merges = content["model"]["vocab"], content["model"]["merges"]
    bytes_of = _printable_bytes()
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    pieces = {i: bytes(bytes_of[c] for c in piece) for piece, i in ids.items()}
    pieces |= {i: text.encode("utf-8") for text, i in special.items()}
    ordered = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
    merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(keys)
    return Vocabulary(
        byte_ids=np.array([ids[c] for c in sorted(bytes_of, key=bytes_of.get)], dtype=np.int64),
        pair_keys=keys[order], pair_ranks=order.astype(np.int64),
        pair_ids=np.array([ids[a + b] for a, b in merges], dtype=np.int64)[order],
        piece_bytes=np.frombuffer(b"".join(ordered), dtype=np.uint8),
        piece_offsets=np.concatenate([[0], np.cumsum([len(p) for p in ordered])]), special=special)


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in one array, and the number of tokens of each word."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(words)), sizes)
    #: Of the pair that begins at each symbol: its rank, and the id it merges into.
    ranks, into = np.empty(len(symbols), np.int64), np.empty(len(symbols), np.int64)
    changed = np.arange(len(symbols))
    done = []
    while len(symbols):
        after = np.minimum(changed + 1, len(symbols) - 1)
        keys = symbols[changed] << 32 | symbols[after]
        at = np.minimum(np.searchsorted(vocabulary.pair_keys, keys), len(vocabulary.pair_keys) - 1)
        known = (vocabulary.pair_keys[at] == keys) & (owner[changed] == owner[after]) & (changed != after)
        ranks[changed] = np.where(known, vocabulary.pair_ranks[at], _NO_RANK)
        into[changed] = vocabulary.pair_ids[at]

        begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.repeat(np.minimum.reduceat(ranks, begins), np.diff(np.append(begins, len(owner))))
        finished = lowest == _NO_RANK
        done.append((symbols[finished], owner[finished]))
        merged = np.flatnonzero((ranks == lowest) & ~finished)
        # In a run such as "aaa" the pairs overlap: the first, third, ... of them merge.
        run_start = np.append(True, np.diff(merged) != 1)[:len(merged)]
        merged = merged[(merged - np.maximum.accumulate(np.where(run_start, merged, 0))) % 2 == 0]
        symbols[merged] = into[merged]

        stale, active = np.zeros(len(symbols), bool), ~finished
        stale[merged] = stale[merged - 1] = True
        active[merged + 1] = False
        symbols, owner, ranks, into = symbols[active], owner[active], ranks[active], into[active]
        changed = np.flatnonzero(stale[active])
    if not done:
        return np.zeros(0, np.int64), sizes
    ids, owner = (np.concatenate(part) for part in zip(*done, strict=True))
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


def _gather(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs values[begin : begin + size], one after another."""
    shift = np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
    return values[shift + np.arange(len(shift))]


class _WordTable:
    """Token ids of the words met so far; it starts anew when it holds too many."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        # Counting by the table's own length would make it refer to itself, and it would outlive its use.
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words in order, and the number of tokens of each."""
        if len(self.number) > _REMEMBERED_WORDS:
            self.clear()
        seen = len(self.number)
        numbers = np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))
        new = list(self.number)[seen:]
        special = self.vocabulary.special
        ids, sizes = merge_words([b"" if w in special else w.encode("utf-8") for w in new], self.vocabulary)
        for k in [k for k, w in enumerate(new) if w in special]:
            ids = np.insert(ids, sizes[:k].sum(), special[new[k]])
            sizes[k] = 1
        self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)
        begins = np.cumsum(self.sizes) - self.sizes
        return _gather(self.ids, begins[numbers], self.sizes[numbers]), self.sizes[numbers]


def _encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Turns texts into lists of token ids."""
    split_words = regex.compile(WORD_PATTERN).findall
    specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
    table = _WordTable(vocabulary)

    def words_of(text: str) -> list[str]:
        if not any(s in text for s in vocabulary.special):
            return split_words(text)
        return [w for part in specials.split(text)
                for w in ([part] if part in vocabulary.special else split_words(part))]

    def encoded(texts: pa.Array) -> pa.Array:
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for data, offsets in text_pieces(texts, _PIECE_BYTES):
            content, words, ends = data.tobytes(), [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                words += words_of(content[a:b].decode("utf-8"))
                ends.append(len(words))
            tokens, sizes = table.encode(words)
            total = np.concatenate([[0], np.cumsum(sizes)])
            ids.append(tokens.astype(np.int32))
            counts.append(np.diff(total[ends], prepend=0))
        return pa.ListArray.from_arrays(
            pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(ids)))

    return encoded


def _decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Turns lists of token ids into texts."""
    begins, sizes = vocabulary.piece_offsets[:-1], np.diff(vocabulary.piece_offsets)

    def decoded(lists: pa.Array) -> pa.Array:
        ends = np.cumsum(np.append(0, lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        tokens = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        parts, lengths = [], [np.zeros(0, np.int64)]
        for low in range(0, len(tokens), _TOKENS_AT_ONCE):
            some = tokens[low:low + _TOKENS_AT_ONCE].astype(np.int64)
            valid = (some >= 0) & (some < len(sizes))
            some = np.where(valid, some, 0)
            lengths.append(np.where(valid, sizes[some], 0))
            parts.append(_gather(vocabulary.piece_bytes, begins[some], lengths[-1]).tobytes())
        content, lengths = b"".join(parts), np.concatenate(lengths)
        at = np.append(0, np.cumsum(lengths))[ends]
        return pa.array([content[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)], pa.string())

    return decoded


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches in smaller ones, so that little is in memory at a time."""
    for batch in batches:
        for low in range(0, len(batch), _ROWS_AT_ONCE):
            yield batch.slice(low, _ROWS_AT_ONCE)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids (array of int) of a whole text; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_encoder(vocabulary), _parts(batches))

    return encoded(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of a list of token ids; bytes that aren't UTF-8 become U+FFFD, ids out of range nothing."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_decoder(vocabulary), _parts(batches))

    return decoded(ids)


def encode_and_decode(text: Column, vocabulary: Vocabulary) -> Column:
    """Struct of ``token_ids`` and the ``decoded_text`` that these give, in one pass."""

    @F.arrow_udf("struct<token_ids:array<int>,decoded_text:string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoded, decoded = _encoder(vocabulary), _decoder(vocabulary)
        for texts in _parts(batches):
            ids = encoded(texts)
            yield pa.StructArray.from_arrays([ids, decoded(ids)], names=["token_ids", "decoded_text"])

    return coded(text)


def default_vocabulary() -> Vocabulary:
    """The 50,257-token byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoded_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``documents`` with its texts as token ids (``token_ids``) and decoded again (``decoded_text``).

    These take the place of columns that already have their names.
    """
    coded = unused_name(documents, "coded")
    others = [c for c in documents.columns if c.lower() not in ("token_ids", "decoded_text")]
    return (pass_few_rows(documents).withColumn(coded, encode_and_decode(F.col("text"), vocabulary))
            .select(*others, f"{coded}.*"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the text decoded from them."""
    encoded = encoded_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                default_vocabulary())
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))
