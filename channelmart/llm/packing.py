"""Word-aligned packing of token ids: as many ids as fit share one 64-bit word.

The top four bits of a word select how many ids it holds; its other 60 bits are
shared equally among them. Ids too wide for the widest share are written as the
escape code, and follow in a list of their own. Decoding takes all words of one
selector at a time, with no loop over ids.
"""

from __future__ import annotations

import numpy as np

#: Ids in one word, by selector.
PER_WORD = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4)
_BITS = tuple(60 // n for n in PER_WORD)
#: Ids in a block, which can be decoded on its own.
BLOCK = 4096
ESCAPE = (1 << _BITS[-1]) - 1
_WIDTH = np.array([int(i).bit_length() for i in range(ESCAPE + 1)], np.uint8)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """64-bit words and escaped ids of ``ids``, and how many of each every block has.

    Blocks hold ``BLOCK`` ids, the last one the rest. All blocks are packed side by
    side: each step closes one word in every block.
    """
    blocks = -(-len(ids) // BLOCK)
    lane = BLOCK + PER_WORD[0]  # zeros at the end, so that no word reaches into the next block
    wide = ids >= ESCAPE
    escaped = np.add.reduceat(wide, np.arange(0, len(ids), BLOCK), dtype=np.int64) if len(ids) else np.zeros(0, np.int64)
    values = np.zeros((blocks, lane), np.uint16)
    flat = np.zeros(blocks * BLOCK, np.uint16)
    flat[: len(ids)] = np.where(wide, ESCAPE, ids)
    values[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    values = np.concatenate([values.ravel(), np.zeros(PER_WORD[0], np.uint16)])
    size = blocks * lane
    widest = {1: _WIDTH[values]}
    for n in (2, 4, 8, 16, 32):
        half = widest[n // 2]
        widest[n] = np.maximum(half[: len(half) - n // 2], half[n // 2 :])
    take = np.full(size, PER_WORD[-1], np.uint8)
    for n, bits in zip(PER_WORD[-2::-1], _BITS[-2::-1]):
        power = 1 << (n.bit_length() - 1)
        most = np.maximum(widest[power][:size], widest[power][n - power : n - power + size])
        take[most <= bits] = n
    at = np.arange(blocks) * lane
    stop = at + np.minimum(BLOCK, len(ids) - np.arange(blocks) * BLOCK)
    closed = []
    while len(at):
        closed.append(at)
        at = at + take[at]
        open_ = at < stop
        if not open_.all():
            at, stop = at[open_], stop[open_]
    where = np.sort(np.concatenate(closed)) if closed else np.empty(0, np.int64)
    words = np.empty(len(where), np.uint64)
    for selector, (n, bits) in enumerate(zip(PER_WORD, _BITS)):
        own = np.flatnonzero(take[where] == n)
        total = np.full(len(own), selector << 60, np.uint64)
        for k in range(n if len(own) else 0):
            total |= values[where[own] + k].astype(np.uint64) << np.uint64(k * bits)
        words[own] = total
    return words, np.bincount(where // lane, minlength=blocks), ids[wide].astype(np.uint32), escaped


def unpack(words: np.ndarray, word_counts: np.ndarray, escaped: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids of consecutive blocks, of which only the last may be short."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    held = np.array(PER_WORD)[selectors]
    starts = np.cumsum(held) - held
    block = np.repeat(np.arange(len(word_counts)), word_counts)
    first = np.cumsum(word_counts) - word_counts
    starts += block * BLOCK - starts[first][block]
    out = np.zeros(len(word_counts) * BLOCK + PER_WORD[0], np.uint32)
    for selector, (n, bits) in enumerate(zip(PER_WORD, _BITS)):
        own = np.flatnonzero(selectors == selector)
        limit = (block[own] + 1) * BLOCK
        for k in range(n if len(own) else 0):
            to = starts[own] + k
            inside = to < limit
            share = (words[own] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
            out[to[inside]] = share[inside]
    out = out[:count]
    out[out == ESCAPE] = escaped
    return out
