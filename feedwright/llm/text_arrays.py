"""Words of many texts at once, as numpy arrays over Arrow's UTF-8 buffers.

No Python string is made per word: a batch of texts is one array of bytes, a
word is a start and an end in it, and its identity is a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time, small enough for the working arrays to stay in the CPU cache.
PIECE_BYTES = 400_000
_ROWS_AT_ONCE = 500
_SPAN_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def constants(count: int, seed: int) -> np.ndarray:
    """``count`` fixed odd pseudo-random 64-bit numbers."""
    steps = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1_000_003)
    return mix(steps * np.uint64(_BASE)) | np.uint64(1)


def byte_codes(fold_case: bool) -> np.ndarray:
    """A code for each byte; with ``fold_case``, A-Z have the codes of a-z."""
    codes = constants(256, 7)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def is_not_blank() -> np.ndarray:
    """True for each byte that is part of a white-space separated word."""
    table = np.ones(256, dtype=bool)
    table[[9, 10, 11, 12, 13, 32]] = False
    return table


def is_letter() -> np.ndarray:
    """True for ASCII letters and for every byte of a character beyond ASCII."""
    table = np.zeros(256, dtype=bool)
    table[65:91] = table[97:123] = table[128:] = True
    return table


def text_pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a batch into runs of whole texts: their bytes and the n + 1 offsets of the texts.

    A null text counts as empty. A text longer than a piece is a piece of its own.
    """
    for low in range(0, len(texts), _ROWS_AT_ONCE):
        part = pc.fill_null(texts.slice(low, _ROWS_AT_ONCE), "").cast(pa.large_string())
        _, where, data = part.buffers()
        offsets = np.frombuffer(where, dtype=np.int64)[part.offset:part.offset + len(part) + 1]
        content = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(part):
            last = int(np.searchsorted(offsets, offsets[first] + piece_bytes, "right")) - 1
            last = min(max(last, first + 1), len(part))
            yield content[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            first = last


def word_spans(data: np.ndarray, offsets: np.ndarray,
               in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the n + 1 positions at which each text's words begin."""
    inside = in_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, by prefix sums of a polynomial; starts must ascend."""
    out = np.empty(len(starts), dtype=np.uint64)
    powers = inverse = np.zeros(0, dtype=np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + _SPAN_BYTES, "left")))
        begin, end = int(starts[low]), int(ends[low:high].max())
        if end - begin >= len(powers):
            powers, inverse = (
                np.cumprod(np.full(max(end - begin, _SPAN_BYTES) + 64, base, dtype=np.uint64))
                for base in (_BASE, _INVERSE_BASE))
        sums = np.zeros(end - begin + 1, dtype=np.uint64)
        np.cumsum(codes[data[begin:end]] * powers[:end - begin], out=sums[1:])
        a, b = starts[low:high] - begin, ends[low:high] - begin
        out[low:high] = (sums[b] - sums[a]) * inverse[a]
        low = high
    return mix(out)
