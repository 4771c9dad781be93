"""Message topics.

A topic is stored as Parquet files in the record layout of Spark's Kafka
source (``key, value, topic, partition, offset, timestamp, timestamp_type,
headers``), so a folder of files and a Kafka topic are interchangeable
inputs.  Readers always pass the schema explicitly: nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaymark.functions.codec import decode_text

HEADER_TYPE = T.ArrayType(
    T.StructType(
        [T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]
    )
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("headers", HEADER_TYPE),
    ]
)

# The columns that name one record in the log.
POSITION = ["topic", "partition", "offset"]


def read_topic(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Batch read of a topic folder (or one Parquet file) with the message schema.

    ``topic`` keeps one topic of a multi-topic log; the filter is pushed into
    the Parquet scan.  ``file_glob`` keeps only matching file names.
    """
    reader = spark.read.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    df = reader.parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def stream_topic(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a topic folder: new files are picked up as they arrive.

    The schema is fixed, as a streaming file source requires.  Bound a
    micro-batch with ``max_files_per_trigger``.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def distinct_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per log position: records delivered twice count once.

    Copies of a record are identical rows, so a ``distinct`` over the
    position and the needed ``columns`` keeps exactly one row per position.
    It plans as a hash aggregate with no aggregate functions: a map-side
    partial aggregate removes copies that sit in the same file split, and
    the shuffle is keyed by columns that include the position, so it spreads
    evenly whatever the payloads are.  Project before the distinct so that
    only the needed columns travel.
    """
    cols = POSITION + [c for c in (columns or []) if c not in POSITION]
    return df.select(*cols).distinct()


def messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct messages with their decoded text in column ``message``.

    Keeps the position, ``value`` and any extra ``columns``.
    """
    cols = ["value"] + [c for c in (columns or []) if c != "value"]
    return distinct_messages(df, cols).withColumn("message", decode_text("value"))


def kafka_reader_options(
    bootstrap_servers: str, topic: str, starting_offsets: str = "latest", **extra: str
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` reading one topic.

    The Kafka source yields the same columns as :data:`MESSAGE_SCHEMA`, so
    every transform here runs on it unchanged.  ``starting_offsets`` applies
    only to a query without a checkpoint; later starts resume from it.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "includeHeaders": "true",
        **extra,
    }


def kafka_writer_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options for ``writeStream.format("kafka")``: one fixed topic, leader acks."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "1",
        **extra,
    }
