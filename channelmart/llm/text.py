"""Vectorised word splitting and hashing over Arrow text columns.

A word is a maximal run of bytes other than ASCII white space. Everything works
on the UTF-8 bytes of a whole Arrow column at once, so the cost per word is a few
array operations and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: White space that separates words.
SPACES = b"\t\n\x0b\x0c\r "
#: The same word pattern for SQL and ``re``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes hashed in one step; longer words are hashed on their own.
_SPAN = 1 << 20
_RANDOM = np.random.Generator(np.random.PCG64(7))
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]  # A-Z count as a-z
_BYTE_CODE_CASED = _BYTE_CODE.copy()
_BYTE_CODE_CASED[65:91] = _RANDOM.integers(1, 2**63, 26, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    factors = np.full(_SPAN + 1, base % 2**64, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWER = _powers(_BASE)
_INVERSE = _powers(pow(_BASE, -1, 2**64))

_IS_WORD = np.ones(256, np.uint8)
_IS_WORD[list(SPACES)] = 0


class Words(NamedTuple):
    """Words of a column: byte ranges, and the first word of each text (one more at the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts joined, and each text's offset (one more at the end)."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def runs(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of one non-zero ``kind`` that do not cross a text's border."""
    edge = np.zeros(len(kind) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1]) if len(kind) else None
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    full = kind[starts] != 0
    return starts[full], ends[full]


def split_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    starts, ends = runs(_IS_WORD[data], offsets)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, cased: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; A-Z equal a-z unless ``cased``."""
    out = np.empty(len(starts), np.uint64)
    code, i = _BYTE_CODE_CASED if cased else _BYTE_CODE, 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _SPAN, "right")))
        if ends[i] - low > _SPAN:
            word = data[low : ends[i]].tobytes()
            out[i] = int.from_bytes(blake2b(word if cased else word.lower(), digest_size=8).digest(), "little")
        else:
            size = ends[j - 1] - low
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(code[data[low : low + size]] * _POWER[:size], out=sums[1:])
            out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * _INVERSE[starts[i:j] - low]
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += words[k : k + count] * _POWER[2 * k + 1]
    return mix(total)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``start .. start + count`` of all ranges, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def by_size(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text, and at most 4096 rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
            high = min(high, low + 4096)
            yield batch.slice(low, high - low)
            low = high
