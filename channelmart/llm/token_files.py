"""Token-id files: whole texts as packed ids, in document order.

``write_token_files`` encodes every text and writes shards of packed ids whose order
follows ``doc_id``; ``read_token_files`` gives the documents back with their place in
the one long id sequence that training reads. A shard is

* for each group of documents, the packed words and then the escaped ids,
* a footer of little-endian int64 arrays: document ids, whether they are null, ids per
  document, and for each group its documents; for each block its words and escaped ids,
* the lengths of these arrays and eight closing bytes.

Null texts count as empty. A document without text has its end id alone. Rows that
repeat a doc_id follow each other, ordered by text; a null doc_id comes first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmart.llm import storage
from channelmart.llm.packing import BLOCK, pack, unpack
from channelmart.llm.text import by_size
from channelmart.llm.tokens import word_encoder
from channelmart.session import new_work_dir
from channelmart.sources.tables import read_table

MAGIC = b"IDPACK01"
#: The id that closes each document.
END_ID = 1


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer)
    files, root = storage.open_folder(folder)
    files.create_dir(root, recursive=True)
    name = storage.attempt_name("ids", ".bin")
    docs, missing, lengths, group_docs, words, escapes = ([] for _ in range(6))
    with files.open_output_stream(f"{root}/{name}") as out:
        for batch in by_size(batches):
            ids, counts = encoder.encode(batch.column("text"))
            last = np.cumsum(counts + 1) - 1
            closed = np.full(len(ids) + len(counts), END_ID, np.uint32)
            inner = np.ones(len(closed), bool)
            inner[last] = False
            closed[inner] = ids
            packed, per_block, escaped, escaped_per_block = pack(closed)
            out.write(packed.tobytes())
            out.write(escaped.tobytes())
            column = batch.column("doc_id")
            docs.append(column.fill_null(0).to_numpy(zero_copy_only=False))
            missing.append(column.is_null().to_numpy(zero_copy_only=False))
            lengths.append(counts + 1)
            group_docs.append([batch.num_rows])
            words.append(per_block)
            escapes.append(escaped_per_block)
        if not docs:
            return
        footer = [np.concatenate(x).astype("<i8") for x in (docs, missing, lengths, group_docs, words, escapes)]
        for array in footer:
            out.write(array.tobytes())
        out.write(np.array([len(array) for array in footer], "<i8").tobytes() + MAGIC)
    yield pa.record_batch(
        [[TaskContext.get().partitionId()], [name], [len(footer[0])], [int(footer[2].sum())]],
        names=["shard", "file", "n_docs", "n_ids"],
    )


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shards under ``folder``; one row per shard.

    A shard counts once its task has ended: the returned table names the files of the
    attempts that did, so a lost executor leaves at most an unlisted file.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie", "text")
        .drop("tie")
    )
    shards = ordered.mapInArrow(
        lambda batches: _write_shard(batches, f"{folder}/shards", tokenizer),
        "shard long, file string, n_docs long, n_ids long",
    )
    return storage.keep(shards, f"{folder}/listing")


def _read_shard(files, path: str, base: int) -> Iterator[pa.RecordBatch]:
    with files.open_input_file(path) as shard:
        size = shard.size()
        tail = shard.read_at(56, size - 56)
        if tail[48:] != MAGIC:
            raise ValueError(f"{path} is not a token-id file")
        lengths = np.frombuffer(tail[:48], "<i8")
        raw = np.frombuffer(shard.read_at(8 * int(lengths.sum()), size - 56 - 8 * int(lengths.sum())), "<i8")
        docs, missing, counts, group_docs, words, escapes = np.split(raw, np.cumsum(lengths)[:-1])
        at = doc = block = 0
        for n in group_docs.tolist():
            own = counts[doc : doc + n]
            total = int(own.sum())
            blocks = slice(block, block - (-total // BLOCK))
            n_words, n_escaped = int(words[blocks].sum()), int(escapes[blocks].sum())
            data = shard.read_at(8 * n_words + 4 * n_escaped, at)
            ids = unpack(np.frombuffer(data, "<u8", n_words), words[blocks], np.frombuffer(data, "<u4", n_escaped, 8 * n_words), total)
            ends = np.cumsum(own)
            borders = pa.py_buffer(np.concatenate([[0], ends * 4]).astype("<i4").tobytes())
            yield pa.record_batch(
                [
                    pa.array(docs[doc : doc + n], pa.int64(), mask=missing[doc : doc + n].astype(bool)),
                    pa.array(base + ends - own),
                    pa.array(own),
                    pa.BinaryArray.from_buffers(pa.binary(), n, [None, borders, pa.py_buffer(ids.astype("<u4").tobytes())]),
                ],
                names=["doc_id", "start", "n_tokens", "ids"],
            )
            base += total
            at += len(data)
            doc, block = doc + n, blocks.stop


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the shards under ``folder``: doc_id, start, n_tokens, and ids as unsigned 32-bit integers."""
    shards = spark.read.parquet(f"{folder}/listing")
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.select("shard", "file", F.coalesce(before, F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage.open_folder(f"{folder}/shards")
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_shard(files, f"{root}/{row['file']}", row["base"])

    return placed.repartitionByRange(max(1, shards.count()), "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_id_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and digest each document's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return digest_documents(read_table(spark, tables_dir, "documents"), tokenizer)


def digest_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-ids")
    write_token_files(docs, folder, tokenizer)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
