"""The message lake.

Two layouts are handled:

- *Landed files*: one JSON object (or array of objects) per file, as the
  collector writes them, given as a table ``(path, modified_at, content)`` with
  one row per write. The current version of a path is its latest write.
- *The lake*: JSON Lines files partitioned by UTC posting day, then channel
  (``message_day=<date>/channel=<name>/part-*.json``). Every record keeps all
  eight fields, nulls included, and message dates with offset and microseconds.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions import lakejson
from ..schemas import LAKE_FILE, LANDED_FILE, RECORD_FIELDS

log = logging.getLogger(__name__)

#: Timestamp text written into lake records: microseconds and the zone offset.
LAKE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

#: Folder under which the collector lands message files, relative to the project root.
LANDING_ROOT = "data/raw/messages/"

#: Columns of lake records as read back: the folder day, then the record fields.
LAKE_COLUMNS = ["message_day", "channel_name", "message_id"] + [
    c for c in RECORD_FIELDS if c not in ("message_id", "channel_name")
]

#: Partition folders of the lake, outermost first.
LAKE_PARTITIONS = ("message_day", "channel")


def read_landed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ``*.json`` files under ``folder`` as ``(path, modified_at, content)``.

    The bytes are read unchanged (no decoding), so the scan and the quarantine
    apply to the folder exactly as to a landed-files table. ``path`` is made
    relative to the project root when it contains ``data/raw/messages/``.
    Spark's file listing treats names starting with ``_`` or ``.`` as hidden
    and produces no rows for zero-byte files, so a folder scan never sees
    those two kinds of file.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.json")
            .load(folder)
        )
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        log.warning("landing folder %s does not exist; reading no files", folder)
        return spark.createDataFrame([], LANDED_FILE)
    relative = F.regexp_extract("path", "(" + LANDING_ROOT + ".*)$", 1)
    return files.select(
        F.when(relative != "", relative).otherwise(F.col("path")).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def current_versions(files: DataFrame) -> DataFrame:
    """One row per path: its latest write, with all of that write's columns.

    An aggregate rather than a window, so partial aggregation runs before the
    shuffle. Writes equal in path and time are copies, so the pick is exact.
    """
    rest = [c for c in files.columns if c not in ("path", "modified_at")]
    latest = F.max(F.struct("modified_at", *rest)).alias("v")
    return files.groupBy("path").agg(latest).select("path", "v.*")


def json_files(files: DataFrame) -> DataFrame:
    """Keep the files whose name ends in ``.json``."""
    return files.filter(F.endswith(F.col("path"), F.lit(".json")))


def typed_record(obj: Column) -> Column:
    """The keys of a JSON object and its eight record fields."""
    return F.struct(F.map_keys(obj).alias("keys"), *lakejson.record_fields(obj))


def parse_files(files: DataFrame, record: Callable[[Column], Column] = typed_record) -> DataFrame:
    """Classify and parse each file: ``path, modified_at, status, records``.

    ``records`` holds ``record`` of each JSON object, by default its keys and
    typed fields, so what travels on is compact typed data, not the
    file's text. The parse runs in its own projection, once per file, and the
    status and fields are read from its result.
    """
    content = F.col("content")
    parsed = files.select(
        "path",
        "modified_at",
        "content",
        lakejson.wrapped_as_array(content).alias("_wrapped"),
        lakejson.single_value(content).alias("_single"),
    ).select(
        "path",
        "modified_at",
        "content",
        "_wrapped",
        "_single",
        F.when(F.col("_wrapped").isNull(), lakejson.large_file_objects(content))
        .otherwise(lakejson.file_objects(F.col("_wrapped")))
        .alias("_objects"),
    )
    return parsed.select(
        "path",
        "modified_at",
        lakejson.file_status(content, F.col("_wrapped"), F.col("_single"), F.col("_objects")).alias(
            "status"
        ),
        F.transform("_objects", record).alias("records"),
    )


def scan_records(parsed: DataFrame) -> DataFrame:
    """Typed records of the valid files: ``path, modified_at, pos`` and the eight fields.

    ``pos`` is the element index within an array file (0 for an object file).
    """
    good = parsed.filter(F.col("status") == "ok")
    exploded = good.select("path", "modified_at", F.posexplode("records").alias("pos", "r"))
    return exploded.select("path", "modified_at", "pos", *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS])


def quarantine(parsed: DataFrame) -> DataFrame:
    """Files that cannot be read: ``path, modified_at, reason`` (``empty`` or ``malformed``)."""
    return parsed.filter(F.col("status") != "ok").select(
        "path", "modified_at", F.col("status").alias("reason")
    )


def object_keys(parsed: DataFrame) -> DataFrame:
    """The keys of every record object: ``path, pos, keys``."""
    good = parsed.filter(F.col("status") == "ok")
    exploded = good.select("path", F.posexplode("records").alias("pos", "r"))
    return exploded.select("path", "pos", F.col("r.keys").alias("keys"))


def current_parsed(landed: DataFrame) -> DataFrame:
    """Parsed latest version of every ``.json`` path.

    Files are parsed where they are read and only the parsed result is
    shuffled to pick each path's latest write.
    """
    return current_versions(parse_files(json_files(landed)))


def lake_scan(landed: DataFrame) -> DataFrame:
    """Records of the current landed files: ``path`` plus the eight record fields."""
    return scan_records(current_parsed(landed)).select("path", *RECORD_FIELDS)


def lake_quarantine(landed: DataFrame) -> DataFrame:
    """Current ``.json`` files that the scan rejects, with the reason."""
    return quarantine(current_parsed(landed))


def tune_folder_listing(spark: SparkSession) -> None:
    """Bound the tasks that list lake folders.

    The lake holds one folder per (day, channel), many thousands of them.
    Spark lists that many paths with a distributed job of one task per path;
    capping the job at a few tasks per core keeps listing parallel (needed on
    object stores) without thousands of tiny tasks.
    """
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        return  # a remote session: leave listing to the server's settings
    cap = max(8, 2 * cores)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(cap))


def with_lake_partitions(records: DataFrame) -> DataFrame:
    """Add the folder columns: UTC posting day and a copy of the channel name."""
    return records.withColumn("message_day", F.to_date("message_date")).withColumn(
        "channel", F.col("channel_name")
    )


#: Writes to a local disk without a checksum file beside each file. Without Hadoop's native
#: library, every file made there costs a process; other stores are not affected.
PLAIN_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def folder_writer(rows: DataFrame, folders: Sequence[str], columns: Sequence[str]) -> DataFrameWriter:
    """A writer of ``columns`` into one folder for each value of ``folders``, outermost first.

    Each task gets a range of neighbouring folders, so it makes few outer folders and
    most of these move into place whole. ``_part`` divides the rows of a large folder.
    The number of tasks is not left to adaptive execution, which goes by bytes: here
    the number of files takes the time.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.repartitionByRange(tasks, *folders, "_part")
    return ranges.select(*columns, *folders).write.partitionBy(*folders).options(**PLAIN_LOCAL_FILES)


#: Rows per lake file before a day-and-channel folder is split across tasks.
ROWS_PER_FILE = 1_000_000


def write_lake(
    records: DataFrame, lake_dir: str, mode: str = "append", rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write records as partitioned JSON Lines, keeping null fields and exact times.

    A hot folder (more than ``rows_per_file`` rows, for example one channel's
    busiest day) is split by a hash of the message id into
    ``ceil(rows / rows_per_file)`` parts, which several tasks may share; the
    per-folder counts come from a partial aggregate. ``mode="overwrite"`` uses
    dynamic partition overwrite: only the folders present in ``records`` are replaced.
    """
    spark = records.sparkSession
    tune_folder_listing(spark)
    rows = with_lake_partitions(records.select(*RECORD_FIELDS))
    sizes = rows.groupBy("message_day", "channel").agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.filter(F.col("_n") > rows_per_file).select(
        F.col("message_day").alias("_day"),
        F.col("channel").alias("_channel"),
        F.ceil(F.col("_n") / F.lit(rows_per_file)).cast("int").alias("_files"),
    )
    split = rows.join(
        hot,
        F.col("message_day").eqNullSafe(F.col("_day")) & F.col("channel").eqNullSafe(F.col("_channel")),
        "left",
    )
    salt = F.coalesce(F.pmod(F.xxhash64("message_id"), F.col("_files")), F.lit(0))
    (
        folder_writer(split.withColumn("_part", salt), LAKE_PARTITIONS, RECORD_FIELDS)
        .mode(mode)
        .option("maxRecordsPerFile", rows_per_file)
        .option("ignoreNullFields", False)
        .option("timestampFormat", LAKE_TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .option("partitionOverwriteMode", "dynamic")
        .json(lake_dir)
    )


def landed_folders(files: DataFrame) -> DataFrame:
    """Current files, their bytes and last write per date folder and channel folder.

    Only the path, time and length of each write are carried into the shuffle.
    """
    writes = files.select("path", "modified_at", F.length("content").cast("bigint").alias("bytes"))
    return (
        current_versions(writes)
        .groupBy(*folder_columns())
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("bytes").cast("bigint").alias("bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def folder_columns() -> list[Column]:
    """The date folder and the channel folder of a landed file's ``path``."""
    parts = F.split(F.col("path"), "/")
    return [F.get(parts, 3).alias("day_folder"), F.get(parts, 4).alias("channel_folder")]


#: Bytes of a folder's landed files that are compacted into one file.
COMPACTED_FILE_BYTES = 128 << 20


def compact_landed(landed: DataFrame, out_dir: str, file_bytes: int = COMPACTED_FILE_BYTES) -> DataFrame:
    """Rewrite the records of small landed files into one file per folder, and read them back.

    Every record keeps all its keys, unknown ones included, and its folder. Only a
    folder with more than ``file_bytes`` gets several files. Landed files are left
    in place: they may go once this has returned.
    """
    spark = landed.sparkSession
    tune_folder_listing(spark)
    folder = ["day_folder", "channel_folder"]
    parsed = current_versions(parse_files(json_files(landed), lambda o: F.to_json(o))).filter(F.col("status") == "ok")
    lines = parsed.select("path", *folder_columns(), F.posexplode("records").alias("pos", "value"))
    large = landed_folders(json_files(landed)).filter(F.col("bytes") > file_bytes)
    parts = large.select(*folder, F.ceil(F.col("bytes") / file_bytes).alias("_parts"))
    part = F.coalesce(F.pmod(F.xxhash64("path", "pos"), F.col("_parts")), F.lit(0))
    rows = lines.join(parts, folder, "left").withColumn("_part", part)
    folder_writer(rows, folder, ["value"]).mode("errorifexists").text(out_dir)
    return read_compacted(spark, out_dir)


def read_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """Records of a compacted lake with their folders, keys and the file that holds each."""
    lines = spark.read.schema("value string, day_folder string, channel_folder string").text(folder)
    small = F.try_variant_get(F.try_parse_json("value"), "$", "map<string,variant>")
    large = F.from_json("value", "map<string,variant>", lakejson.ANY_LENGTH)
    objects = lines.select(
        "day_folder", "channel_folder", F.coalesce(small, large).alias("o"), F.col("_metadata.file_path").alias("file")
    )
    return objects.select(
        "day_folder",
        "channel_folder",
        *lakejson.record_fields(F.col("o")),
        F.array_sort(F.map_keys("o")).alias("keys"),
        "file",
    )


def is_missing_path(exc: Exception) -> bool:
    """True when a read failed only because its folder does not exist yet."""
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "does not exist" in text


def read_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read the lake back: ``message_day`` plus the eight record fields.

    A missing lake folder reads as an empty lake.
    """
    tune_folder_listing(spark)
    reader = spark.read.schema(LAKE_FILE).option("timestampFormat", LAKE_TIMESTAMP_FORMAT)
    try:
        df = reader.json(lake_dir)
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        log.warning("lake folder %s does not exist; reading an empty lake", lake_dir)
        df = spark.createDataFrame([], LAKE_FILE)
    return df.select(*LAKE_COLUMNS)
