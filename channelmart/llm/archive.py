"""Web archives with a capture index in two levels.

``write_archive`` writes one WARC record for each page, each a gzip member of its own, so
that a record is read by its byte range. Of pages with equal payloads of at least
``MIN_SHARED`` bytes, the one with the largest page_id is stored; the others revisit it.

``write_index`` sorts captures by key, the URL with its host reversed, and writes them in
compressed blocks. The sparse directory has one entry for each block: its first and last
key and its byte range. ``find_captures`` searches the directory by bisection and reads
only the blocks that can hold a key; ``read_records`` reads the records' byte ranges.

Null payloads count as empty. A null url has the empty key. Rows that repeat a page_id get
records of their own; where that page is the stored one, all of them are stored. A page
without page_id revisits as others do, and is stored where all its equals lack an id.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm import storage
from channelmart.session import new_work_dir
from channelmart.sources.tables import read_table

#: Bytes from which equal payloads are stored once.
MIN_SHARED = 1000
#: Captures in one block of the index.
BLOCK_LINES = 1000
#: Bytes that one read of an archive may join, gaps between wanted records included.
READ_BYTES = 4 << 20
_PLACE = "file string, offset long, length long"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host parts from the last to the first, then the port, path and query."""
    plain = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?", "")
    host = F.lower(F.regexp_extract(plain, r"^([^/?#:]*)", 1))
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.when(plain != "", F.concat(reversed_host, F.lit(")"), F.substring(plain, F.length(host) + 1, 1 << 30))).otherwise("")


def _record(row: dict) -> bytes:
    """One WARC record as a gzip member."""
    stored = row["refers_to"] is None
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (payload if stored else b"")
    head = {
        "WARC-Type": "response" if stored else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", lambda space: quote(space[0]), row["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "X-Page-ID": "" if row["page_id"] is None else row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if not stored:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["X-Refers-To-Page-ID"] = row["refers_to"]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def _write_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = storage.open_folder(folder)
    files.create_dir(root, recursive=True)
    name, at = storage.attempt_name("pages", ".warc.gz"), 0
    with files.open_output_stream(f"{root}/{name}", compression=None) as out:
        for batch in batches:
            offsets, lengths = [], []
            for i in range(batch.num_rows):
                record = _record({c: batch.column(c)[i].as_py() for c in batch.schema.names})
                out.write(record)
                offsets.append(at)
                lengths.append(len(record))
                at += len(record)
            yield pa.record_batch(
                [batch.column("key"), pa.array([name] * len(offsets), pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                names=["key", "file", "offset", "length"],
            )


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files; key and place of each record."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digest = pages.select("page_id", F.octet_length(payload).cast("long").alias("bytes"), F.sha1(payload).alias("digest"))
    shared = (
        digest.where(F.col("bytes") >= MIN_SHARED).groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1 and stored is not null").drop("n")
    )
    rows = pages.select(
        "page_id", "url", url_key(F.col("url")).alias("key"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"),
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    typed = rows.join(shared, rows["payload_digest"] == shared["digest"], "left").withColumn("refers_to", refers)
    typed = typed.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).drop("digest", "stored")
    return storage.keep(
        typed.mapInArrow(lambda b: _write_records(b, f"{folder}/archive"), f"key string, {_PLACE}"), f"{folder}/captures"
    )


def _write_blocks(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = storage.open_folder(folder)
    files.create_dir(root, recursive=True)
    name, at = storage.attempt_name("index", ".cdx.z"), 0
    with files.open_output_stream(f"{root}/{name}", compression=None) as out:
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK_LINES):
                part = batch.slice(low, BLOCK_LINES)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as stream:
                    stream.write_batch(part)
                block = zlib.compress(sink.getvalue().to_pybytes(), 6)
                out.write(block)
                keys = part.column("key")
                yield pa.record_batch(
                    [[keys[0].as_py()], [keys[-1].as_py()], [name], [at], [len(block)]],
                    names=["first", "last", "file", "offset", "length"],
                )
                at += len(block)


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort ``captures`` into compressed blocks; one directory entry for each block."""
    placed = captures.select("key", "file", "offset", "length")
    ordered = placed.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    blocks = ordered.mapInArrow(lambda b: _write_blocks(b, f"{folder}/index"), f"first string, last string, {_PLACE}")
    return storage.keep(blocks, f"{folder}/directory")


def _directory(folder: str, low: str, high: str) -> list[dict]:
    """Directory entries of blocks that can hold keys from ``low`` to ``high``, in order."""
    files, root = storage.open_folder(f"{folder}/directory")
    entries = ds.dataset(root, filesystem=files, format="parquet", exclude_invalid_files=False)
    wanted = entries.to_table(filter=(ds.field("last") >= low) & (ds.field("first") <= high))
    return sorted(wanted.to_pylist(), key=lambda e: (e["last"].encode(), e["first"].encode()))


def _find_blocks(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """The blocks that can hold each key, by bisection of the directory."""
    for batch in batches:
        keys = sorted({k for k in batch.column("key").to_pylist() if k is not None}, key=str.encode)
        if not keys:
            continue
        entries = _directory(folder, keys[0], keys[-1])
        lasts = [e["last"].encode() for e in entries]
        found = []
        for key in keys:
            at = bisect_left(lasts, key.encode())
            while at < len(entries) and entries[at]["first"].encode() <= key.encode():
                found.append((key, entries[at]["file"], entries[at]["offset"], entries[at]["length"]))
                at += 1
        if found:
            yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["key", "file", "offset", "length"])


def _ranges(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple[dict, bytes]]:
    """Rows with the bytes that each names, from rows sorted by file and offset; near ranges share a read."""
    files, root = storage.open_folder(folder)
    name, source, held, begin = None, None, b"", 0
    for batch in batches:
        rows = batch.to_pylist()
        for i, row in enumerate(rows):
            start, end = row["offset"], row["offset"] + row["length"]
            if row["file"] != name:
                if source is not None:
                    source.close()
                name, source, held, begin = row["file"], files.open_input_file(f"{root}/{row['file']}"), b"", 0
            if not begin <= start <= end <= begin + len(held):
                upto = end
                for later in rows[i + 1 :]:
                    if later["file"] != name or later["offset"] > upto + 65536 or later["offset"] + later["length"] > start + READ_BYTES:
                        break
                    upto = max(upto, later["offset"] + later["length"])
                begin, held = start, source.read_at(upto - start, start)
            yield row, held[start - begin : end - begin]
    if source is not None:
        source.close()


def _read_blocks(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    place, lines, at = None, None, {}
    for row, block in _ranges(batches, f"{folder}/index"):
        if (row["file"], row["offset"]) != place:
            place = (row["file"], row["offset"])
            lines = pa.ipc.open_stream(zlib.decompress(block)).read_all().combine_chunks()
            at = {}
            for i, key in enumerate(lines.column("key").to_pylist()):
                at.setdefault(key, []).append(i)
        own = at.get(row["key"], [])
        if own:
            yield from lines.slice(own[0], len(own)).to_batches()


def find_captures(keys: DataFrame, folder: str) -> DataFrame:
    """Key and place of all captures of ``keys`` (key), read through the index under ``folder``."""
    sought = keys.select("key").distinct().repartitionByRange("key").sortWithinPartitions("key")
    blocks = sought.mapInArrow(lambda b: _find_blocks(b, folder), f"key string, {_PLACE}")
    return (
        blocks.repartition("file", "offset").sortWithinPartitions("file", "offset")
        .mapInArrow(lambda b: _read_blocks(b, folder), f"key string, {_PLACE}")
    )


def _parse(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _read_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()])))
    rows, size = [], 0
    for _, record in _ranges(batches, f"{folder}/archive"):
        warc, http, payload = _parse(record)
        kind, page, stored = warc["WARC-Type"], warc["X-Page-ID"], warc.get("X-Refers-To-Page-ID")
        full = kind == "response"
        digest = hashlib.sha1(payload).hexdigest() if full else warc["WARC-Payload-Digest"].removeprefix("sha1:")
        count = len(payload) if full else int(http["Content-Length"])
        rows.append(
            (int(page) if page else None, count, digest, kind, int(stored) if stored else None, warc["WARC-Target-URI"], payload if full else None)
        )
        size += len(payload)
        if size > READ_BYTES or len(rows) == 4096:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Pages as the archive under ``folder`` holds them, for ``captures`` (file, offset, length)."""
    part = F.floor(F.col("offset") / (8 * READ_BYTES))
    return (
        captures.select("file", "offset", "length").repartition("file", part).sortWithinPartitions("file", "offset")
        .mapInArrow(
            lambda b: _read_records(b, folder),
            "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary",
        )
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table, then look all its URLs up and read their records."""
    pages = read_table(spark, tables_dir, "pages").withColumn("page_id", F.col("page_id").cast("long"))
    folder = new_work_dir(spark, "archive")
    write_index(write_archive(pages, folder), folder)
    captures = find_captures(pages.select(url_key(F.col("url")).alias("key")), folder)
    return read_records(captures, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
