"""Drop lines that many documents share, such as menus, notices and footers.

A line counts as equal to another when both are the same without surrounding white space
and with A-Z in lower case. Steps:

1. Each text gives the hashes of its distinct lines; Spark counts the texts for each hash.
2. Lines found in a fixed share of all texts or more are few whatever the size of the
   corpus. They are broadcast, and each text drops them where it is read.
3. Rarer lines over the threshold are found by a join on their hash. Their texts, and no
   others, are shuffled to meet the lines that they drop.
4. The lines that stay are joined again in their order.

A null or empty text has one empty line. Lines with fewer than ``least_chars`` characters
always stay, so an empty line does. Each row counts as a text of its own, also where a
doc_id is null or repeated. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm import storage
from channelmart.llm.text import SPACES, by_size, hash_ranges, text_bytes
from channelmart.operators.membership import may_be_among
from channelmart.session import new_work_dir
from channelmart.sources.tables import read_table

#: Texts that a line has to be found in before it is dropped, and characters that it needs.
LEAST_TEXTS, LEAST_CHARS = 10, 1
#: Lines that are broadcast, at most: those that make up over one in so many of all lines.
MAX_LISTED = 1 << 18

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


class Lines(NamedTuple):
    """Lines of a column: byte ranges, the first line of each text (one more at the end), and their keys."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    keys: np.ndarray
    #: Whether a line is long enough to be dropped.
    droppable: np.ndarray


def split_lines(texts: pa.Array, least_chars: int = LEAST_CHARS) -> Lines:
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    count = len(breaks) + len(texts)
    inner = np.ones(count, bool)
    inner[first[:-1]] = False
    starts = np.empty(count, np.int64)
    starts[first[:-1]], starts[inner] = offsets[:-1], breaks + 1
    inner[:] = True
    inner[first[1:] - 1] = False
    ends = np.empty(count, np.int64)
    ends[first[1:] - 1], ends[inner] = offsets[1:], breaks

    solid = np.flatnonzero(~_IS_SPACE[data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = np.flatnonzero(high > low)
    key_starts, key_ends = solid[low[filled]], solid[high[filled] - 1] + 1
    keys = np.zeros(count, np.int64)
    keys[filled] = hash_ranges(data, key_starts, key_ends).view(np.int64)
    chars = np.zeros(count, np.int64)
    seen = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # bytes that begin a character
    chars[filled] = seen[key_ends] - seen[key_starts]
    return Lines(data, starts, ends, first, keys, chars >= max(1, least_chars))


def _distinct_lines(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Text and key of the lines that may be dropped, each key once for each text."""
    text = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))[lines.droppable]
    keys = lines.keys[lines.droppable]
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])
    return text[new], keys[new]


def _count_lines(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        _, keys = _distinct_lines(split_lines(batch.column("text"), least_chars))
        yield pa.record_batch([*np.unique(keys, return_counts=True)], names=["line", "texts"])


def _unlisted_lines(batches: Iterator[pa.RecordBatch], listed: np.ndarray, least_chars: int) -> Iterator[pa.RecordBatch]:
    """A row for each text and each of its distinct lines that is not broadcast."""
    for batch in by_size(batches):
        text, keys = _distinct_lines(split_lines(batch.column("text"), least_chars))
        rare = ~np.isin(keys, listed)
        yield pa.record_batch([batch.column("row").take(pa.array(text[rare])), keys[rare]], names=["row", "line"])


def _without(lines: Lines, dropped: np.ndarray) -> pa.Array:
    """The texts without their ``dropped`` lines. Each line takes along the break before it."""
    text = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))
    kept = np.flatnonzero(~dropped)
    opens = np.ones(len(kept), bool)
    opens[1:] = text[kept[1:]] != text[kept[:-1]]
    starts, ends = lines.starts[kept] - ~opens, lines.ends[kept]
    size = len(lines.data) + 1
    edges = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    stays = np.cumsum(edges)[:-1] > 0
    lengths = np.zeros(len(lines.first) - 1, np.int64)
    np.add.at(lengths, text[kept], ends - starts)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    buffers = [None, pa.py_buffer(offsets.astype("<i8").tobytes()), pa.py_buffer(lines.data[stays].tobytes())]
    return pa.LargeStringArray.from_buffers(len(lengths), buffers[1], buffers[2]).cast(pa.string())


def _drop_lines(batches: Iterator[pa.RecordBatch], listed: np.ndarray, least_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        lines = split_lines(batch.column("text"), least_chars)
        dropped = np.isin(lines.keys, listed)
        own = batch.column("lines")
        for i in np.flatnonzero(own.is_valid().to_numpy(zero_copy_only=False)).tolist():
            part = slice(lines.first[i], lines.first[i + 1])
            dropped[part] |= np.isin(lines.keys[part], own[i].values.to_numpy())
        dropped &= lines.droppable
        before = np.concatenate([[0], np.cumsum(dropped)])
        yield pa.record_batch(
            [batch.column("doc_id"), _without(lines, dropped), np.diff(lines.first), np.diff(before[lines.first])],
            names=["doc_id", "text", "n_lines", "n_dropped"],
        )


def drop_shared_lines(
    docs: DataFrame, folder: str, least_texts: int = LEAST_TEXTS, least_chars: int = LEAST_CHARS, max_listed: int = MAX_LISTED
) -> DataFrame:
    """doc_id, text without the lines that ``least_texts`` rows of ``docs`` hold, n_lines before and n_dropped."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = docs.select("text").mapInArrow(lambda b: _count_lines(b, least_chars), "line long, texts long")
    counts = storage.keep(counted.groupBy("line").agg(F.sum("texts").alias("texts")), f"{folder}/lines")
    total = counts.agg(F.coalesce(F.sum("texts"), F.lit(0))).first()[0]
    often = max(least_texts, total // max_listed + 1)  # at most max_listed lines can be as frequent
    listed = np.sort(counts.where(F.col("texts") >= often).select("line").toArrow().column("line").to_numpy())

    keyed = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    rarer = counts.where((F.col("texts") >= least_texts) & (F.col("texts") < often)).select("line")
    unlisted = keyed.select("row", "text").mapInArrow(lambda b: _unlisted_lines(b, listed, least_chars), "row long, line long")
    found = unlisted.join(rarer, "line").groupBy("row").agg(F.collect_set("line").alias("lines"))
    found = storage.keep(found, f"{folder}/rarer")
    marked = may_be_among(keyed, found, ["row"])
    nothing = F.lit(None).cast("array<long>").alias("lines")
    rows = marked.where("among").join(found, "row", "left").select("doc_id", "text", "lines").union(
        marked.where("not among").select("doc_id", "text", nothing)
    )
    return rows.mapInArrow(
        lambda b: _drop_lines(b, listed, least_chars), "doc_id long, text string, n_lines long, n_dropped long"
    )


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop shared lines from the whole ``documents`` table, and digest what stays of each text."""
    kept = drop_shared_lines(read_table(spark, tables_dir, "documents"), new_work_dir(spark, "shared-lines"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
