"""Jobs over the message log alone: decoding, keys, validation, summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from relaymark.functions.codec import random_key as fresh_key
from relaymark.functions.codec import stable_key as position_key
from relaymark.functions.codec import utf8_bytes, utf8_status
from relaymark.plans import common
from relaymark.session import run_folder
from relaymark.sources import stores
from relaymark.sources.topics import MESSAGE_SCHEMA, POSITION, distinct_messages

ARCHIVE_SCHEMA = StructType([*MESSAGE_SCHEMA.fields, StructField("day", DateType())])


def decode_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every message of both topics with its payload decoded to text."""
    return common.messages(spark, root, topic=None).select(*POSITION, "message")


def payload_key(spark: SparkSession, root: str) -> DataFrame:
    """'input' messages keyed by their own text, plus its UTF-8 row key."""
    msgs = common.messages(spark, root)
    return msgs.select(
        *POSITION, F.col("message").alias("key"), utf8_bytes("message").alias("row_key")
    )


def stable_key(spark: SparkSession, root: str) -> DataFrame:
    """A replay-proof key per message of both topics, from its log position."""
    pos = distinct_messages(common.log(spark, root))
    return pos.select(*POSITION, position_key().alias("key"))


def random_key(spark: SparkSession, root: str) -> DataFrame:
    """A fresh random version-4 UUID per 'input' message."""
    pos = distinct_messages(common.log(spark, root, common.INPUT))
    return pos.select(*POSITION, fresh_key().alias("key"))


def _checked(spark: SparkSession, root: str) -> DataFrame:
    """Raw log rows with payload status and size (copies kept)."""
    return common.log(spark, root).select(
        *POSITION,
        utf8_status("value").alias("status"),
        F.octet_length("value").cast("int").alias("bytes"),
        "value",
    )


def validated(spark: SparkSession, root: str) -> DataFrame:
    """Status and size of every distinct message of both topics.

    Copies of a record are identical, so they have the same status: the
    status is computed on the raw rows, and only the narrow result columns
    (no payload bytes) are shuffled to drop copies.
    """
    return _checked(spark, root).select(*POSITION, "status", "bytes").distinct()


def payload_validation_to(spark: SparkSession, root: str, quarantine: str) -> DataFrame:
    """Status of every payload; those not 'ok' are written to ``quarantine``.

    The quarantine keeps the raw record (position, status, size and bytes)
    so it can be inspected or replayed after a fix.  Only the bad rows carry
    their payload through a shuffle (to drop copies); the report shuffles
    narrow columns only.
    """
    bad = _checked(spark, root).where(F.col("status") != "ok").distinct()
    bad.write.mode("errorifexists").parquet(quarantine)
    return validated(spark, root)


def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Status and size of every payload; bad ones go to a quarantine folder."""
    from relaymark.session import run_folder

    out = payload_validation_to(spark, root, run_folder(spark, "payload_validation") + "/quarantine")
    return out.select(*POSITION, "status", "bytes")


def redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    """Log positions present in more than one row of the raw log."""
    return (
        common.log(spark, root)
        .groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def partition_end_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, messages, redelivered copies, time range.

    Two aggregates with map-side partial results: rows per position first
    (which removes copies), then per partition.
    """
    per_pos = common.log(spark, root).groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("timestamp").alias("_t0"),
        F.max("timestamp").alias("_t1"),
    )
    return per_pos.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("copies"),
        F.min("_t0").alias("first_ts"),
        F.max("_t1").alias("last_ts"),
    )


def approx_distinct_payloads(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null payloads per topic partition (HyperLogLog++).

    A fixed-size sketch per partition group, merged map-side; ``rsd`` is the
    relative standard deviation (0.01 keeps estimates well inside 5%).
    Copies carry the same payload, so they need no removal first.
    """
    return common.log(spark, root).groupBy("topic", "partition").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_payloads")
    )


def dense_ids(spark: SparkSession, root: str, excluded: str = "heartbeat") -> DataFrame:
    """Kept 'input' messages numbered 0..n-1 in (partition, offset) order.

    Messages with null text or exactly ``excluded`` are dropped first.
    """
    from relaymark.operators.numbering import dense_index

    rows = common.messages(spark, root, distinct=False)
    kept = rows.where(F.col("message").isNotNull() & (F.col("message") != F.lit(excluded)))
    return dense_index(kept.select(*POSITION), ["partition", "offset"], "id", distinct=True)


def utc_day(timestamp: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))


def archive_records(records: DataFrame, archive: str) -> None:
    """Add the records that the archive lacks, as files split by topic, partition and day.

    Archiving the same records again adds nothing, also after a run that broke off. The files hold whole records
    in offset order, and a topic job can read the archive's folder as its topic.
    """
    spark = records.sparkSession
    rows = records.select(MESSAGE_SCHEMA.fieldNames()).withColumn("day", utc_day("timestamp"))
    if stores.folder_exists(spark, archive):
        there = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).select(*POSITION)
        rows = rows.join(there, POSITION, "left_anti")
    split = ["topic", "partition", "day"]
    ordered = rows.repartitionByRange(*split, "offset").distinct().sortWithinPartitions(*split, "offset")
    ordered.write.partitionBy(*split).mode("append").parquet(archive)


def topic_archive(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Archive every record of all topics, whole and once, and read the archive back."""
    archive = archive or f"{run_folder(spark, 'topic_archive')}/archive"
    archive_records(common.log(spark, root), archive)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).select(
        *POSITION, "day", "key", "value", "timestamp", "timestamp_type", "headers")
