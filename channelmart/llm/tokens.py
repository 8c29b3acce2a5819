"""Token ids of whole texts, encoding each distinct word once.

The tokenizer lower-cases, splits at white space and then at changes between
letters, digits and other signs, and encodes each piece on its own. So a text's
ids are the ids of its pieces in a row. Python workers keep the pieces they have
encoded, which makes most of a corpus a table look-up.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from channelmart.llm.text import SPACES, hash_ranges, ragged, runs, text_bytes

_LETTER, _SIGN, _OTHER = 1, 2, 3
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[list(SPACES)] = 0
_KIND[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = _LETTER
_KIND[list(b"!#$%&()*+,-./:;=?@[]^_`{}~")] = _SIGN  # not ' < > | that contractions and special tokens hold
#: Pieces kept by a worker before it starts afresh.
MAX_PIECES = 500_000


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, text offsets, and start, end and kind of the pieces that are encoded alone.

    Words of Latin letters and plain signs are cut where letters meet signs. Any
    other word (digits, apostrophes, other scripts) stays whole.
    """
    data, offsets = text_bytes(texts)
    kind = _KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # the letters À to ÿ, but for the signs × and ÷
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    starts, ends = runs((kind != 0).view(np.uint8), offsets)
    odd = np.concatenate([[0], np.cumsum(kind == _OTHER)])
    odd = np.flatnonzero(odd[ends] > odd[starts])
    kind[ragged(starts[odd], ends[odd] - starts[odd])] = _OTHER
    starts, ends = runs(kind, offsets)
    return data, offsets, starts, ends, kind[starts]


class KnownPieces:
    """Ids of the pieces that this worker has met, encoding each of them once.

    They lie in plain arrays sorted by hash, about 30 bytes for each piece.
    """

    def __init__(self) -> None:
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.at = np.empty(0, np.int64)
        self.count = np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)

    def _encode(self, found: list[str], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and their number for each piece."""
        raise NotImplementedError

    def look_up(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, plain: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given byte ranges in a row, and their number for each range."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > MAX_PIECES:
            self._clear()
        place = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[place] != distinct)
        new = np.union1d(new, np.flatnonzero(place == len(self.hashes)))
        if len(new):
            found = [data[s:e].tobytes().decode() for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            ids, counts = self._encode(found, plain[first[new]])
            before = place[new]
            self.hashes = np.insert(self.hashes, before, distinct[new])
            self.at = np.insert(self.at, before, np.cumsum(counts) - counts + len(self.ids))
            self.count = np.insert(self.count, before, counts)
            self.ids = np.concatenate([self.ids, ids])
            place = np.searchsorted(self.hashes, distinct)
        counts = self.count[place][which].astype(np.int64)
        return self.ids[ragged(self.at[place][which], counts)], counts


class WordEncoder(KnownPieces):
    """Ids of texts by a tokenizers file with word-end tokens, as ``encode`` gives them."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.single = Tokenizer(self.whole.model)
        self.single.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.ends_word = np.zeros(self.whole.get_vocab_size() + 1, bool)
        self.ends_word[[i for token, i in self.whole.get_vocab().items() if token.endswith("</w>")]] = True
        super().__init__()

    def _encode(self, found: list[str], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and their number for each piece."""
        counts = np.empty(len(found), np.int64)
        parts: list[np.ndarray] = []
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        n_plain = int(plain.sum())
        for low in range(0, n_plain, 1000):
            chosen = order[low : min(low + 1000, n_plain)]
            joined = " ".join([found[i].lower() for i in chosen])
            ids = np.array(self.single.encode(joined, add_special_tokens=False).ids, np.uint32)
            last = np.flatnonzero(self.ends_word[ids])
            counts[chosen] = np.diff(last, prepend=-1)
            parts.append(ids)
        for low in range(n_plain, len(order), 1000):
            chosen = order[low : low + 1000]
            lists = [e.ids for e in self.whole.encode_batch_fast([found[i] for i in chosen], add_special_tokens=False)]
            counts[chosen] = [len(ids) for ids in lists]
            parts.append(np.array([i for ids in lists for i in ids], np.uint32))
        flat = np.concatenate(parts) if parts else np.empty(0, np.uint32)
        starts = np.empty(len(found), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return flat[ragged(starts, counts)], counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and their number for each text."""
        data, offsets, starts, ends, kind = pieces(texts)
        hashes = hash_ranges(data, starts, ends)
        odd = np.flatnonzero(kind == _OTHER)  # their ids may depend on case
        hashes[odd] = hash_ranges(data, starts[odd], ends[odd], cased=True)
        ids, counts = self.look_up(data, starts, ends, hashes, kind != _OTHER)
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(total[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker."""
    return WordEncoder(path)
