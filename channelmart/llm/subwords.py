"""Subword ids of single words by a sentencepiece model, encoding each distinct word once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor

from channelmart.llm.tokens import KnownPieces


class SubwordEncoder(KnownPieces):
    """Subword ids of single words by a sentencepiece model."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        super().__init__()

    def _encode(self, found: list[str], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists = self.model.encode(found, num_threads=1)
        return np.array([i for ids in lists for i in ids], np.uint32), np.array([len(ids) for ids in lists], np.int64)


@lru_cache(maxsize=2)
def subword_encoder(path: str) -> SubwordEncoder:
    """The encoder of this Python worker."""
    return SubwordEncoder(path)
