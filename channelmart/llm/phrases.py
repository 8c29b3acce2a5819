"""Find word sequences that occur together more often than their parts would by chance.

Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends; phrases lie
within a piece. Counting works on a prefix-free parse instead of the texts:

1. A run of four words whose hash has a certain form is a trigger. Each piece is cut at its
   triggers into chunks, and a chunk runs to the end of the trigger that opens the next one.
   So copies of a passage give the same chunks wherever they stand.
2. Spark keeps each distinct chunk once, with the number of times it occurs.
3. Phrases are counted in distinct chunks, weighted by these numbers. The words in which two
   chunks overlap begin phrases in the later chunk only, so each occurrence counts once.
4. Lengths are counted in turn. A phrase can only reach the least count when the phrases
   without its first and without its last word do. A bit table of fixed size tells the tasks
   which ones do, so most rare phrases are never shuffled.

Each language counts on its own; a null one counts as ``und``. Null and empty texts have no
phrases. Repeated rows count each time. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmart.llm import storage
from channelmart.llm.text import by_size, hash_ranges, mix, ragged, runs, text_bytes, window_hashes
from channelmart.session import new_work_dir
from channelmart.sources.tables import read_table

#: Words of the longest phrase, and of the overlap between two chunks.
LONGEST = 5
OVERLAP = LONGEST - 1
#: One in so many runs of ``OVERLAP`` words is a trigger.
SPACING = np.uint64(16)
#: Times that a phrase has to occur, and phrases reported for each language.
LEAST, TOP = 100, 2000
#: Bits of the table of frequent phrases: 8 MB, whatever their number.
TABLE_BITS = 1 << 26

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_IN_WORD = np.ones(256, np.uint8)
_IN_WORD[list(b" \t" + _PIECE_ENDS)] = 0
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(_PIECE_ENDS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _chunk_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, count: np.ndarray) -> pa.Array:
    """Words ``first .. first + count`` of each chunk in lower case, with single spaces between."""
    word = ragged(first, count)
    size = ends[word] - starts[word] + 1
    size[np.cumsum(count) - 1] -= 1
    at = ragged(starts[word], size)
    letters = _LOWER[np.append(data, np.uint8(32))[at]]
    borders = np.cumsum(size) - 1
    spaces = np.ones(len(size), bool)
    spaces[np.cumsum(count) - 1] = False
    letters[borders[spaces]] = 32
    offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(size, np.cumsum(count) - count))])
    return pa.LargeStringArray.from_buffers(len(count), pa.py_buffer(offsets.astype("<i8").tobytes()), pa.py_buffer(letters.tobytes())).cast(pa.string())


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of all pieces: lang, chunk, whether it ends its piece, and how often a part of the batch has it."""
    for batch in by_size(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends = runs(_IN_WORD[data], offsets)
        if not len(starts):
            continue
        text = np.searchsorted(offsets, starts, "right") - 1
        piece = np.cumsum(_ENDS_PIECE[data])[starts] + text
        hashes = hash_ranges(data, starts, ends)
        opens = np.ones(len(starts), bool)
        opens[1:] = piece[1:] != piece[:-1]
        runs_of_words = window_hashes(hashes, OVERLAP)
        within = piece[: len(runs_of_words)] == piece[OVERLAP - 1 :]
        opens[: len(runs_of_words)] |= within & (runs_of_words % SPACING == 0)
        first = np.flatnonzero(opens)
        after = np.append(first[1:], len(starts))
        tail = np.ones(len(first), bool)
        tail[:-1] = piece[first[1:]] != piece[first[:-1]]
        count = after - first + np.where(tail, 0, OVERLAP)

        lang = batch.column("lang").take(pa.array(text[first]))
        found = pa.table([lang, _chunk_texts(data, starts, ends, first, count), pa.array(tail)], names=["lang", "chunk", "tail"])
        counted = found.group_by(["lang", "chunk", "tail"]).aggregate([([], "count_all")])
        yield from counted.rename_columns(["lang", "chunk", "tail", "times"]).combine_chunks().to_batches()


def _extend(keys: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Key of the phrases that are one ``word`` longer than those with ``keys``."""
    return mix(keys * np.uint64(0x9E3779B97F4A7C15) + word)


def _phrase_keys(word: np.ndarray, size: int) -> np.ndarray:
    """Key of the phrase of ``size`` words that begins at each word."""
    keys = word
    for k in range(1, size):
        keys = _extend(keys[: len(word) - k], word[k:])
    return keys


def has_bit(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the table: never false for one that is."""
    place = keys & np.uint64(TABLE_BITS - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _count_phrases(batches: Iterator[pa.RecordBatch], size: int, frequent: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Occurrences of phrases of ``size`` words in chunks: ``shorter`` is the phrase without its last word."""
    for batch in by_size(batches, "chunk"):
        data, offsets = text_bytes(batch.column("chunk"))
        starts, ends = runs((data != 32).view(np.uint8), offsets)
        if len(starts) < size:
            continue
        chunk = np.searchsorted(offsets, starts, "right") - 1
        langs = batch.column("lang").dictionary_encode()
        names = text_bytes(langs.dictionary)
        seeds = hash_ranges(names[0], names[1][:-1], names[1][1:])[langs.indices.to_numpy()]
        word = _extend(seeds[chunk], hash_ranges(data, starts, ends))
        after = np.searchsorted(chunk, np.arange(batch.num_rows), "right")
        tail = batch.column("tail").to_numpy(zero_copy_only=False)
        index = np.arange(len(word))
        begins = (index + size <= after[chunk]) & (tail[chunk] | (index < after[chunk] - OVERLAP))
        if size > 1:
            shorter = _phrase_keys(word, size - 1)
            known = has_bit(frequent.value, shorter)
            begins = begins[: len(known) - 1] & known[:-1] & known[1:]
        at = np.flatnonzero(begins)
        times = batch.column("times").to_numpy()[chunk[at]]
        keys = word[at] if size == 1 else _extend(shorter[at], word[at + size - 1])
        order = np.argsort(keys)
        new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        if not len(new):
            continue
        one, n = at[order[new]], np.add.reduceat(times[order], new)
        if size == 1:
            texts = _chunk_texts(data, starts, ends, one, np.ones(len(one), np.int64))
            yield pa.record_batch([word[one].view(np.int64), batch.column("lang").take(pa.array(chunk[one])), texts, n], names=["key", "lang", "phrase", "n"])
        else:
            yield pa.record_batch([shorter[one].view(np.int64), word[one + size - 1].view(np.int64), n], names=["shorter", "last", "n"])


def _add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shorter, last = (batch.column(c).to_numpy().view(np.uint64) for c in ("shorter", "last"))
        yield pa.record_batch([_extend(shorter, last).view(np.int64), *batch.columns], names=["key", *batch.schema.names])


def bit_table(phrases: DataFrame) -> Broadcast:
    """A bit for each phrase, at the place that the low bits of its key name."""
    slot = F.col("key").bitwiseAND(TABLE_BITS - 1) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for bucket, bits in parts.toLocalIterator():
        table[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(table)


def count_phrases(docs: DataFrame, folder: str, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Words of each lang (lang, words), and all phrases that occur ``least`` times: lang, phrase, size, n."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parsed = docs.mapInArrow(_parse, "lang string, chunk string, tail boolean, times long")
    chunks = storage.keep(parsed.groupBy("lang", "chunk", "tail").agg(F.sum("times").alias("times")), f"{folder}/chunks")

    counted = chunks.mapInArrow(lambda b: _count_phrases(b, 1, None), "key long, lang string, phrase string, n long")
    words = storage.keep(counted.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n")), f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    words = words.where(F.col("n") >= least)
    levels = [words]
    for size in range(2, LONGEST + 1):
        frequent = bit_table(levels[-1])
        counted = chunks.mapInArrow(lambda b, size=size, f=frequent: _count_phrases(b, size, f), "shorter long, last long, n long")
        found = counted.groupBy("shorter", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        keyed = found.mapInArrow(_add_keys, "key long, shorter long, last long, n long")
        levels.append(storage.keep(
            keyed.join(levels[-1].select(F.col("key").alias("shorter"), "lang", "phrase"), "shorter")
            .join(words.select(F.col("key").alias("last"), F.col("phrase").alias("word")), "last")
            .select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "key", "n"),
            f"{folder}/phrases-{size}",
        ))
    sized = [level.select("lang", "phrase", F.lit(size).alias("size"), "n") for size, level in enumerate(levels, 1)]
    return totals, reduce(DataFrame.union, sized)


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)")


def rank_phrases(totals: DataFrame, phrases: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each lang by their weakest cut: lang, rank, phrase, a, l, r, n, score.

    Cut into two parts, a phrase scores 1000 a n / (l r), rounded down, for its own count a,
    those of its parts l and r, and all words n. A phrase that only occurs within one longer
    phrase is left out.
    """
    candidates = phrases.where("size > 1").withColumnRenamed("n", "a")
    words = F.split("phrase", " ")
    # a phrase that always stands in a much longer one also always stands in one that is one word longer
    longer = candidates.where("size > 2").select(
        "lang", F.explode(F.array(F.slice(words, 1, F.col("size") - 1), F.slice(words, 2, F.col("size") - 1))).alias("part"), "a"
    )
    longer = longer.select("lang", F.array_join("part", " ").alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    whole = candidates.join(longer, ["lang", "phrase"], "left").where("within is null or within < a")
    cuts = whole.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    scored = cuts.join(F.broadcast(totals.withColumnRenamed("words", "n")), "lang").withColumn(
        "score", F.expr("cast(1000 as decimal(4,0))") * _exact("a") * _exact("n")
    )
    scored = scored.withColumn("score", F.call_function("div", F.col("score"), _exact("l") * _exact("r")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the whole ``documents`` table."""
    totals, phrases = count_phrases(read_table(spark, tables_dir, "documents"), new_work_dir(spark, "phrases"))
    return rank_phrases(totals, phrases)
