"""Quality rules from word repetition and from how a public vocabulary splits a text.

Clean prose of one language is split into subwords much alike from text to text. The
rules measure characters per subword, the share of subwords that are raw bytes, and the
entropy of a text's subwords relative to its length. A text outside the middle band that
its language shows over the whole corpus is rejected.

Null and empty texts have no words and fail the base rules, as all texts under 20 words
do. A null language is a group of its own. The result has one row for each input row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm import storage
from channelmart.llm.text import by_size, hash_ranges, mix, runs, split_words, text_bytes, window_hashes
from channelmart.llm.subwords import subword_encoder
from channelmart.session import new_work_dir
from channelmart.sources.tables import read_table

#: Words of a window that counts as repeated text.
WINDOW = 8
#: A band reaches this many quartile ranges beyond the quartiles: where the shares of good texts
#: rejected and of bad texts kept have the lowest mean, on one half of the labelled texts.
REACH = 0.8
MEASURES = ("chars_per_token", "byte_share", "entropy")
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _within(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive borders."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[borders])


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window which the text holds twice or more."""
    windows = window_hashes(hashes, WINDOW)
    doc = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    own = np.flatnonzero(doc[: len(windows)] == doc[WINDOW - 1 :]) if len(windows) else np.empty(0, np.int64)
    which, _ = pd.factorize(mix(windows[own] + mix(doc[own] + np.uint64(1))))
    again = own[np.bincount(which)[which] > 1] if len(own) else own
    step = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(step, again, 1)
    np.add.at(step, again + WINDOW, -1)
    return _within(np.cumsum(step)[:-1] > 0, first)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    starts, ends = runs((data != 10).view(np.uint8), offsets)
    full = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[full], ends[full]
    doc = np.searchsorted(offsets, starts, "right") - 1
    lines = pd.Series(mix(hash_ranges(data, starts, ends, cased=True) + mix(doc.astype(np.uint64) + np.uint64(1))))
    return np.bincount(doc[lines.duplicated().to_numpy()], minlength=len(offsets) - 1)


def _entropy(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Entropy of each text's subwords over the most that its length allows."""
    doc = np.repeat(np.arange(len(counts)), counts)
    keys = np.sort((doc << 32) | ids)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys
    times = np.diff(first, append=len(keys))
    of = keys[first] >> 32
    share = times / counts[of]
    bits = np.bincount(of, -share * np.log2(share), len(counts))
    return bits / np.log2(np.maximum(counts, 2))


def _measure(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    encoder = subword_encoder(vocabulary)
    for batch in by_size(batches):
        words = split_words(batch.column("text"))
        _, offsets = text_bytes(batch.column("text"))
        hashes = hash_ranges(words.data, words.starts, words.ends, cased=True)
        ids, per_word = encoder.look_up(words.data, words.starts, words.ends, hashes, np.ones(len(hashes), bool))
        counts = _within(per_word, words.first)
        subwords = np.concatenate([[0], np.cumsum(counts)])
        space = np.isin(words.data, np.frombuffer(b"\t\n\x0b\x0c\r ", np.uint8))
        chars = _within(((words.data & 0xC0) != 0x80) & ~space, offsets)
        some = np.maximum(counts, 1)
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                batch.column("lang"),
                np.diff(words.first),
                chars,
                _within(_SYMBOL[words.data], offsets),
                _repeated_lines(words.data, offsets, words.starts),
                _repeated_words(hashes, words.first),
                chars / some,
                _within(encoder.is_byte[ids], subwords) / some,
                _entropy(ids, counts),
            ],
            names=["doc_id", "lang", *_COUNTS, *MEASURES],
        )


def judge_documents(docs: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Counts, measures and verdict for each of ``docs`` (doc_id, text, lang)."""
    schema = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in _COUNTS) + ", " + ", ".join(f"{c} double" for c in MEASURES)
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = storage.keep(
        measured.mapInArrow(lambda b: _measure(b, vocabulary), schema).withColumn("base_failed", failed), f"{folder}/measured"
    )
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"{c}_at") for c in MEASURES]
    bands = measured.where("not base_failed").groupBy("lang").agg(*quartiles)
    inside = F.lit(True)
    for c in MEASURES:
        low, middle, high = (F.col(f"{c}_at")[i] for i in range(3))
        reach = REACH * F.greatest(high - low, 0.05 * middle, F.lit(0.01))
        inside = inside & F.col(c).between(low - reach, high + reach)
    judged = measured.join(F.broadcast(bands), "lang", "left")  # the bands have a row for each language
    return judged.select(
        "doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"), *MEASURES
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table with the public 32k subword vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return judge_documents(read_table(spark, tables_dir, "documents"), vocabulary, new_work_dir(spark, "fertility"))
