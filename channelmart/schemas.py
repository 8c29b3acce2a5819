"""Declared schemas of the tables the jobs read and write. Nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

#: Field names of one landed message record, in record order.
RECORD_FIELDS = [
    "message_id",
    "channel_name",
    "message_date",
    "message_text",
    "has_media",
    "image_path",
    "views",
    "forwards",
]

RECORD = StructType(
    [
        StructField("message_id", LongType()),
        StructField("channel_name", StringType()),
        StructField("message_date", TimestampType()),
        StructField("message_text", StringType()),
        StructField("has_media", BooleanType()),
        StructField("image_path", StringType()),
        StructField("views", IntegerType()),
        StructField("forwards", IntegerType()),
    ]
)

RAW = StructType(RECORD.fields + [StructField("loaded_at", TimestampNTZType())])

STAGED = StructType(
    [
        StructField("message_id", LongType()),
        StructField("channel_name", StringType()),
        StructField("message_timestamp", TimestampNTZType()),
        StructField("message_text", StringType()),
        StructField("has_media", BooleanType()),
        StructField("image_path", StringType()),
        StructField("views", IntegerType()),
        StructField("forwards", IntegerType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

FACT_COLUMNS = [
    "message_id",
    "channel_name",
    "channel_category",
    "date_key",
    "message_timestamp",
    "message_text",
    "has_media",
    "image_path",
    "views",
    "forwards",
    "loaded_at",
    "detected_objects",
    "object_count",
]

#: Columns of a stored message fact with their types.
FACT_DDL = (
    "message_id bigint, channel_name string, channel_category string, date_key date, "
    "message_timestamp timestamp_ntz, message_text string, has_media boolean, image_path string, "
    "views int, forwards int, loaded_at timestamp_ntz, detected_objects array<string>, object_count int"
)

DETECTIONS = StructType(
    [
        StructField("image_path", StringType()),
        StructField("message_id", LongType()),
        StructField("detected_objects", ArrayType(StringType())),
        StructField("object_count", IntegerType()),
    ]
)

#: Lake files as the JSON Lines reader sees them: the record plus the folder columns.
LAKE_FILE = StructType(
    RECORD.fields
    + [StructField("message_day", DateType()), StructField("channel", StringType())]
)

LANDED_FILE = StructType(
    [
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("content", BinaryType()),
    ]
)

IMAGE_FILE = StructType(
    [
        StructField("image_path", StringType()),
        StructField("stored_at", TimestampType()),
        StructField("content", BinaryType()),
    ]
)
