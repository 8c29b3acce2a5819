"""Distinct word shingles of whole texts, as hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from channelmart.llm.text import hash_ranges, mix, split_words, window_hashes

#: Words in a shingle. A text with fewer words has one shingle, all of them.
WORDS = 5
#: Bits of a shingle hash; the rest of a 64-bit value holds the text's place in its batch.
HASH_BITS = 52
_MASK = np.uint64((1 << HASH_BITS) - 1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in a row, and the borders between texts.

    Takes at most 4096 texts. A text without words has no shingle.
    """
    words = split_words(texts)
    hashes = hash_ranges(words.data, words.starts, words.ends)
    count = np.diff(words.first)
    windows = window_hashes(hashes, WORDS)
    doc = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    whole = np.ones(len(windows), bool)
    if len(windows):
        whole = doc[: len(windows)] == doc[WORDS - 1 :]
    keys = [(doc[: len(windows)][whole] << np.uint64(HASH_BITS)) | (windows[whole] & _MASK)]
    for size in range(1, WORDS):
        short = np.flatnonzero(count == size)
        if len(short):
            total = np.full(len(short), size, np.uint64)
            for k in range(size):
                total = mix(total + hashes[words.first[short] + k])
            keys.append((short.astype(np.uint64) << np.uint64(HASH_BITS)) | (total & _MASK))
    keys = np.sort(np.concatenate(keys))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    borders = np.searchsorted(keys >> np.uint64(HASH_BITS), np.arange(len(count) + 1, dtype=np.uint64))
    return (keys & _MASK).astype(np.int64), borders
