"""Scores of whole texts under a backoff n-gram model, run as a weighted automaton.

States are the histories of up to two words. An arc reads a word and carries what its n-gram
adds to the word's probability; a failure arc leads to the next shorter history and carries
the weight of what the history leaves to it (interpolated absolute discounting). All pairs
and triples seen ``MIN_GRAM`` times or more have arcs, so the model grows with the corpus.

No task and not the driver ever holds the whole automaton. Texts are kept in blocks:

1. Each block lists its distinct words, then pairs, then triples, with how often they occur
   in it. The lists are sorted by history, packed, and cut into ranges of histories.
2. For each range, one task adds up the lists of all blocks. It answers each block with the
   total of every n-gram in its list, and what each history leaves to its failure arc.
3. So each block gets exactly the arcs that its texts can take, and every text is walked from
   left to right: the state after a word gives the failure weights for the next one.

Triples are only listed if both their pairs may have been seen often enough. A bit table of
fixed size tells that; with more pairs than bits it spares less work, but changes no result.

Words are lower-cased (A-Z); each text closes with one end token. Null texts count as
empty. A null doc_id counts as the empty text where documents are split by its checksum.
An empty training set gives every token the same probability, an empty table no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm import storage
from channelmart.llm.phrases import bit_table, has_bit
from channelmart.llm.text import by_size, hash_ranges, mix, split_words
from channelmart.session import new_work_dir
from channelmart.sources.tables import read_table

#: Hash that stands for the end of a text.
END = np.int64(-1)
#: Times that a pair or triple needs to be seen.
MIN_GRAM = 2
#: Taken off each n-gram count for what was not seen, and added to each word count.
DISCOUNT, ADDED = 0.5, 0.1
#: Bytes of text in a block, or one longer text.
BLOCK_BYTES = 8 << 20
#: Bits that tell apart the words after one history.
WORD_BITS = np.uint64(40)
_WORD_MASK = np.uint64((1 << 40) - 1)


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, end tokens included, and the first token of each text."""
    words = split_words(texts)
    hashes = hash_ranges(words.data, words.starts, words.ends).view(np.int64)
    hashes[hashes == END] = 1
    out = np.full(len(hashes) + len(texts), END)
    inner = np.ones(len(out), bool)
    first = words.first + np.arange(len(words.first))
    inner[first[1:] - 1] = False
    out[inner] = hashes
    return out, first


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed planes of their bytes, with their count and width in front."""
    values = np.ascontiguousarray(values, "<u8")
    width = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)
    return np.array([len(values), width], "<i8").tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    count, width = np.frombuffer(data, "<i8", 2).tolist()
    out = np.zeros((count, 8), np.uint8)
    planes = pa.decompress(data[16:], count * width, "zstd", asbytes=True)
    out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
    return out.view("<u8").ravel()


BLOCK = "block long, doc_id array<long>, held_out array<boolean>, n_tokens array<long>, tokens binary, words binary"


def _write_blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    parts: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []
    number = size = 0

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches([part.select(["doc_id", "held_out"]) for part, _, _ in parts]).combine_chunks()
        words, place, times = np.unique(np.concatenate([t for _, t, _ in parts]).view(np.uint64), return_inverse=True, return_counts=True)
        often = np.argsort(-times, kind="stable")  # frequent words get small numbers
        rank = np.empty(len(words), np.int64)
        rank[often] = np.arange(len(words))
        lists = [rows.column("doc_id").to_pylist(), rows.column("held_out").to_pylist(), np.concatenate([n for _, _, n in parts]).tolist()]
        key = (TaskContext.get().partitionId() << 32) + number
        return pa.record_batch([[key], *([x] for x in lists), [packed(rank[place])], [packed(words[often])]],
                               schema=pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                                                 ("n_tokens", pa.list_(pa.int64())), ("tokens", pa.binary()), ("words", pa.binary())]))

    for part in by_size(batches):
        tokens, first = _token_hashes(part.column("text"))
        parts.append((part, tokens, np.diff(first)))
        size += part.column("text").nbytes
        if size >= limit:
            yield block()
            parts, size, number = [], 0, number + 1
    if parts:
        yield block()


class Grams(NamedTuple):
    """N-grams of a block by history. ``at`` are the places of their last words in the texts."""

    at: np.ndarray
    history: np.ndarray
    #: The history of each place, and for places with a listed n-gram (``listed``) that n-gram.
    place: np.ndarray
    listed: np.ndarray
    entry: np.ndarray
    #: For each listed n-gram its history's number and its last word in one value.
    found: np.ndarray


def _pair_keys(tokens: np.ndarray) -> np.ndarray:
    return mix(tokens[:-1] * np.uint64(0x9E3779B97F4A7C15) + (tokens[1:] & _WORD_MASK))


def list_grams(tokens: np.ndarray, size: int, table: np.ndarray | None) -> Grams:
    inside = tokens != END.view(np.uint64)
    if size == 1:
        at, history, last = np.arange(len(tokens)), tokens, np.zeros(len(tokens), np.uint64)
        listed = np.ones(len(at), bool)
    elif size == 2:
        at = np.flatnonzero(inside[:-1]) + 1
        history, last, listed = tokens[at - 1], tokens[at], np.ones(len(at), bool)
    else:
        pairs = _pair_keys(tokens)
        often = has_bit(table, pairs)
        at = np.flatnonzero(inside[:-2] & inside[1:-1] & often[:-1]) + 2
        history, last, listed = pairs[at - 2], tokens[at], often[at - 1]
    history, place = np.unique(history, return_inverse=True)
    found, entry = np.unique(((place.astype(np.uint64) << WORD_BITS) | (last & _WORD_MASK))[listed], return_inverse=True)
    return Grams(at, history, place, listed, entry, found)


def _tokens(row: dict) -> np.ndarray:
    return unpacked(row["words"])[unpacked(row["tokens"]).astype(np.int64)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


LISTS = "part long, block long, history binary, follow binary, last binary, times binary"


def _list_block(batches: Iterator[pa.RecordBatch], size: int, parts: int, table: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """The n-grams of each block with their number in training texts, cut into ``parts`` ranges of histories."""
    for row in _rows(batches):
        grams = list_grams(_tokens(row), size, table.value if table else None)
        trained = np.repeat(~np.array(row["held_out"], bool), row["n_tokens"])
        times = np.bincount(grams.entry, trained[grams.at[grams.listed]], len(grams.found)).astype(np.uint64)
        owner = (grams.found >> WORD_BITS).astype(np.int64)
        follow = np.bincount(owner, minlength=len(grams.history))
        cuts = np.searchsorted(grams.history, np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts))
        cuts = np.concatenate([[0], cuts, [len(grams.history)]])
        inner = np.searchsorted(owner, cuts)
        for part in np.flatnonzero(np.diff(cuts)).tolist():
            own, entries = slice(cuts[part], cuts[part + 1]), slice(inner[part], inner[part + 1])
            steps = np.diff(grams.history[own], prepend=np.uint64(0))
            lists = [steps, follow[own], grams.found[entries] & _WORD_MASK, times[entries]]
            yield pa.record_batch([[part], [row["block"]], *([packed(x)] for x in lists)], names=["part", "block", "history", "follow", "last", "times"])


ANSWERS = "block long, size long, part long, counts binary, passed binary, tokens long, distinct long, kept array<long>"


def _answer_part(part: int, rows: list[dict], size: int) -> Iterator[pa.RecordBatch]:
    histories = [np.cumsum(unpacked(r["history"]), dtype=np.uint64) for r in rows]
    follow = [unpacked(r["follow"]).astype(np.int64) for r in rows]
    history, place = np.unique(np.concatenate(histories), return_inverse=True)
    owner = np.repeat(place, np.concatenate(follow)).astype(np.uint64)
    found, entry = np.unique((owner << WORD_BITS) | np.concatenate([unpacked(r["last"]) for r in rows]), return_inverse=True)
    counts = np.bincount(entry, np.concatenate([unpacked(r["times"]) for r in rows]), len(found)).astype(np.uint64)
    tokens, distinct = int(counts.sum()), int((counts > 0).sum())
    if size > 1:
        counts[counts < MIN_GRAM] = 0
    arcs = np.flatnonzero(counts)
    owner = (found[arcs] >> WORD_BITS).astype(np.int64)
    # twice what the arcs of each history take, a whole number
    passed = np.bincount(owner, 2 * counts[arcs].astype(np.float64) - 2 * DISCOUNT, len(history)).astype(np.uint64)
    kept = mix(history[owner] * np.uint64(0x9E3779B97F4A7C15) + (found[arcs] & _WORD_MASK)).view(np.int64) if size == 2 else []
    i = j = 0
    for r, own in zip(rows, follow):
        n, m = len(own), int(own.sum())
        answer = [packed(counts[entry[j : j + m]]), packed(passed[place[i : i + n]])]
        yield pa.record_batch(
            [[r["block"]], [size], [part], *([x] for x in answer), [0 if i else tokens], [0 if i else distinct], pa.array([[] if i else kept], pa.list_(pa.int64()))],
            names=["block", "size", "part", "counts", "passed", "tokens", "distinct", "kept"],
        )
        i, j = i + n, j + m


def _answer(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Totals over all blocks, for the lists of one range of histories after the other."""
    rows: list[dict] = []
    for row in _rows(batches):
        if rows and rows[0]["part"] != row["part"]:
            yield from _answer_part(rows[0]["part"], rows, size)
            rows = []
        rows.append(row)
    if rows:
        yield from _answer_part(rows[0]["part"], rows, size)


def walk(words: np.ndarray, pairs: np.ndarray, triples: np.ndarray, after_word: np.ndarray, after_pair: np.ndarray) -> np.ndarray:
    """Probability of each token on the automaton's path through the texts.

    ``words`` are the probabilities without history, ``pairs`` and ``triples`` what the arcs
    of longer histories add. The state is carried along as the weights of its two failure
    arcs, ``after_pair`` and ``after_word``; both are 1 after the end of a text.
    """
    out = np.empty(len(words))
    from_pair = from_word = 1.0
    for low in range(0, len(words), 1 << 16):
        part = slice(low, low + (1 << 16))
        path = []
        for word, pair, triple, next_pair, next_word in zip(*(x[part].tolist() for x in (words, pairs, triples, after_pair, after_word))):
            path.append(triple + from_pair * (pair + from_word * word))
            from_pair, from_word = next_pair, next_word
        out[part] = path
    return out


def _score_block(row: dict, answers: pa.Table, table: np.ndarray, total: int, distinct: int) -> pa.Table:
    tokens, ends = _tokens(row), np.cumsum(row["n_tokens"])
    answers = answers.sort_by([("size", "ascending"), ("part", "ascending")])
    sizes = answers.column("size").to_numpy()
    times, own, left = [], [], []
    for size in (1, 2, 3):
        grams = list_grams(tokens, size, table)
        counts, passed = (
            np.concatenate([np.empty(0), *(unpacked(answers.column(c)[i].as_py()) for i in np.flatnonzero(sizes == size).tolist())]) for c in ("counts", "passed")
        )
        here = np.zeros(len(tokens))
        here[grams.at[grams.listed]] = counts[grams.entry]
        times.append(here)
        if size > 1:
            before = np.concatenate([[0.0], times[size - 2][:-1]])  # how often the history was seen
            own.append(np.where(here > 0, (here - DISCOUNT) / np.maximum(before, 1), 0))
            share = np.ones(len(tokens))
            share[grams.at - 1] = 1 - passed[grams.place] / 2 / np.maximum(before[grams.at], 1)
            left.append(share)
    word = (times[0] + ADDED) / (total + ADDED * (distinct + 1))
    starts = ends - np.array(row["n_tokens"])
    chances = walk(word, own[0], own[1], left[0], left[1])
    known, base, score = (np.add.reduceat(x, starts) for x in ((times[0] > 0).astype(np.int64), np.log10(word), np.log10(chances)))
    return pa.table([pa.array(row["doc_id"], pa.int64()), row["held_out"], row["n_tokens"], known, base, score],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def score_documents(docs: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score all ``docs`` (doc_id, text, held_out), learning from those that are not held out."""
    texts = docs.select("doc_id", "text", "held_out")
    blocks = storage.keep(texts.mapInArrow(lambda b: _write_blocks(b, block_bytes), BLOCK), f"{folder}/blocks")
    parts = max(1, blocks.count())
    answers, table = [], None
    for size in (1, 2, 3):
        lists = blocks.mapInArrow(lambda b, size=size, table=table: _list_block(b, size, parts, table), LISTS)
        sorted_lists = lists.repartition(parts, "part").sortWithinPartitions("part", "block")
        answers.append(storage.keep(sorted_lists.mapInArrow(lambda b, size=size: _answer(b, size), ANSWERS), f"{folder}/answers-{size}"))
        if size == 2:
            table = bit_table(answers[-1].select(F.explode("kept").alias("key")))
    total, distinct = answers[0].agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def score(block: pa.Table, own: pa.Table) -> pa.Table:
        return _score_block(block.to_pylist()[0], own, table.value, total, distinct)

    given = reduce(DataFrame.union, answers).select("block", "size", "part", "counts", "passed")
    scored = blocks.groupBy("block").cogroup(given.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; a tenth of it, by the checksum of doc_id, is not learned from."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    docs = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", (checksum % 10 == 0).alias("held_out")
    )
    return score_documents(docs, new_work_dir(spark, "backoff-lm"))
