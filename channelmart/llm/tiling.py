"""Find documents that hold passages of a benchmark, also in another order.

A document and a benchmark item that share a run of ``SEED`` words are tiled greedily:
the longest run of words that both hold is marked, then the longest among the words still
unmarked, down to ``SEED`` words. Runs are found by rolling hashes of windows. The tiles'
share of the item's words decides, so cut and rearranged passages are caught too.

Words are lower-case runs of letters and digits. Items of fewer than ``SEED`` words match
nothing, nor do null or empty texts. Repeated documents and items each count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm.text import by_size, hash_ranges, ragged, runs, text_bytes, window_hashes
from channelmart.sources.tables import read_table

#: Words of the shortest tile.
SEED = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.5
#: Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 8 << 20

_ALPHANUMERIC = np.zeros(256, np.uint8)
_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of SEED words, the first word of each text, and which windows lie in one text."""
    data, offsets = text_bytes(texts)
    starts, ends = runs(_ALPHANUMERIC[data], offsets)
    first = np.searchsorted(starts, offsets)
    windows = window_hashes(hash_ranges(data, starts, ends), SEED)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.flatnonzero(text[: len(windows)] == text[SEED - 1 :]) if len(windows) else np.empty(0, np.int64)
    return windows, first, whole


class Items:
    """Benchmark items, indexed by their windows."""

    def __init__(self, items: pa.Table) -> None:
        texts = items.column("text").combine_chunks()
        windows, first, whole = _windows(texts)
        self.ids = items.column("item_id").to_pylist()
        self.words = np.diff(first)
        item = np.repeat(np.arange(len(texts)), self.words)[whole]
        order = np.argsort(windows[whole], kind="stable")
        self.keys, self.item, self.at = windows[whole][order], item[order], (whole - first[item])[order]

    def shared(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window's place and an index entry with the same words."""
        low = np.searchsorted(self.keys, windows)
        found = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == windows) if len(self.keys) else low[:0]
        count = np.searchsorted(self.keys, windows[found], "right") - low[found]
        return np.repeat(found, count), ragged(low[found], count)


def greedy_tiles(in_text: np.ndarray, in_item: np.ndarray) -> list[tuple[int, int, int]]:
    """Tiles (place in text, place in item, words) from all pairs of places with equal windows.

    Equal windows in a row on both sides form one longer match. Matches are marked from the
    longest on; one that meets marked words goes back with what is left of it.
    """
    order = np.lexsort((in_text, in_text - in_item))
    text, item = in_text[order], in_item[order]
    begins = np.ones(len(text), bool)
    begins[1:] = (text[1:] != text[:-1] + 1) | (item[1:] != item[:-1] + 1)
    first = np.flatnonzero(begins)
    length = np.diff(first, append=len(text)) + SEED - 1
    waiting: dict[int, list[tuple[int, int]]] = {}
    for t, i, n in zip(text[first].tolist(), item[first].tolist(), length.tolist()):
        waiting.setdefault(n, []).append((t, i))
    used_text: set[int] = set()
    used_item: set[int] = set()
    tiles = []
    size = max(waiting, default=0)
    while size >= SEED:
        for t, i in waiting.pop(size, []):
            free = [t + k not in used_text and i + k not in used_item for k in range(size)]
            if all(free):
                tiles.append((t, i, size))
                used_text.update(range(t, t + size))
                used_item.update(range(i, i + size))
                continue
            begin = None
            for k, open_ in enumerate([*free, False]):
                if open_ and begin is None:
                    begin = k
                elif not open_ and begin is not None:
                    if k - begin >= SEED:
                        waiting.setdefault(k - begin, []).append((t + begin, i + begin))
                    begin = None
        size = max(waiting, default=0)
    return tiles


def _matches(texts: pa.Array, items: Items) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """Text, item and tiles of all pairs in which tiles cover enough of the item."""
    windows, first, whole = _windows(texts)
    place, entry = items.shared(windows[whole])
    place = whole[place]
    text = np.searchsorted(first, place, "right") - 1
    pair = text * len(items.ids) + items.item[entry]
    order = np.argsort(pair, kind="stable")
    cuts = np.flatnonzero(np.diff(pair[order])) + 1
    for own in np.split(order, cuts) if len(order) else []:
        item, t = int(items.item[entry[own[0]]]), int(text[own[0]])
        needed = COVERAGE * items.words[item]
        at = np.unique(items.at[entry[own]])
        if np.minimum(np.diff(at, append=at[-1] + SEED), SEED).sum() < needed:
            continue  # even all shared windows together cover too little
        tiles = greedy_tiles(place[own] - first[t], items.at[entry[own]])
        if sum(n for _, _, n in tiles) >= needed:
            yield t, item, tiles


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size, each for one pass over the documents."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for k in range(blocks):
        yield Items(benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).select("item_id", "text").toArrow())


def _report(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        rows = [
            (batch.column("doc_id")[t].as_py(), items.ids[i], sum(n for *_, n in tiles) / int(items.words[i]), len(tiles), max(n for *_, n in tiles))
            for t, i, tiles in _matches(batch.column("text"), items)
        ]
        if rows:
            doc, item, coverage, count, longest = zip(*rows)
            yield pa.record_batch(
                [pa.array(doc, pa.int64()), pa.array(item, pa.int64()), pa.array(coverage), pa.array(count), pa.array(longest)],
                names=["doc_id", "item_id", "coverage", "n_tiles", "longest"],
            )


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, coverage double, n_tiles long, longest long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in benchmark_blocks(benchmark):
        found = found.union(docs.mapInArrow(lambda b, items=items: _report(b, items), schema))
    return found


def _clean(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        keep = np.ones(batch.num_rows, bool)
        keep[[t for t, *_ in _matches(batch.column("text"), items)]] = False
        yield batch.filter(pa.array(keep))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    for items in benchmark_blocks(benchmark):
        docs = docs.mapInArrow(lambda b, items=items: _clean(b, items), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents of the whole ``documents`` table hold."""
    return find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
