"""Moving a topic, and its consumers, to another number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.functions.partitioner import key_partition
from relaymark.operators.numbering import dense_index
from relaymark.operators.running import pieces_between, running_extreme
from relaymark.plans import common
from relaymark.session import run_folder, shared_root
from relaymark.sources import positions
from relaymark.sources.topics import MESSAGE_SCHEMA, distinct_messages


def placed_by_payload(log: DataFrame, partitions: int, columns: list[str] | None = None) -> DataFrame:
    """The messages of one topic with ``new_partition``, chosen by payload, and a gap-free ``new_offset``.

    New partitions are in log time, the latest timestamp that a message's old partition had seen by then. So
    messages of one old partition keep their order even where timestamps go back.
    """
    rows = distinct_messages(log, ["value", "timestamp", *(columns or [])])
    timed = running_extreme(rows, ["topic", "partition"], "offset", "timestamp", "_log_time")
    placed = timed.withColumn("new_partition", key_partition("value", partitions))
    return dense_index(placed, ["_log_time", "partition", "offset"], "new_offset", group=["new_partition"]).drop("_log_time")


def topic_repartition(spark: SparkSession, root: str, partitions: int = 24, topic: str = common.INPUT, folder: str | None = None) -> DataFrame:
    """Copy a topic to one with more partitions, where equal payloads share a partition, and read the copy back.

    The copy is the topic table of a new table folder, so every topic job can read it there. Its records also
    name the partition and offset that they had.
    """
    table = common.table_path(folder or run_folder(spark, "topic_repartition"), "topic_messages")
    placed = placed_by_payload(common.log(spark, root, topic), partitions, ["timestamp_type", "headers"])
    moved = {"key": "value", "partition": "new_partition", "offset": "new_offset"}
    records = placed.select(
        *(F.col(moved.get(c, c)).alias(c) for c in MESSAGE_SCHEMA.fieldNames()),
        F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"))
    records.write.mode("errorifexists").parquet(table)
    return spark.read.schema(records.schema).parquet(table).select(
        F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"),
        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"), "value", "timestamp", "headers")


def repartition_positions(spark: SparkSession, root: str, partitions: int = 24, topic: str = common.INPUT, folder: str | None = None) -> DataFrame:
    """Start positions on the repartitioned topic for all its consumers, saved under their names.

    A consumer starts at its first unread message in each new partition, so it misses none; ``reread`` counts the
    messages from there on that it has read before. Messages are counted between the positions of all consumers,
    so the log isn't joined with every consumer.
    """
    shared_root(spark)
    log, commits, groups = common.log(spark, root, topic), common.commits(spark, root), common.groups(spark, root)
    placed = placed_by_payload(log, partitions).select("partition", "offset", "new_partition", "new_offset")
    starts = positions.start_positions(commits, groups, positions.partition_ends(log)).where(F.col("topic") == topic)
    starts = starts.select("consumer_id", "partition", "start").checkpoint()  # one row for each consumer and partition

    pieces = pieces_between(placed, ["partition"], "offset", starts.select("partition", F.col("start").alias("offset")), "piece")
    firsts = pieces.groupBy("partition", "new_partition", "piece").agg(F.min("new_offset").alias("first"))
    unread = starts.join(firsts, "partition").where("piece >= start").groupBy("consumer_id", "new_partition").agg(F.min("first").alias("first"))
    sizes = placed.groupBy("new_partition").agg(F.count(F.lit(1)).alias("size"))
    readers = positions.consumer_topics(commits, groups).where(F.col("topic") == topic).select("consumer_id").distinct()
    places = readers.withColumn("new_partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
    begins = places.join(unread, ["consumer_id", "new_partition"], "left").join(sizes, "new_partition", "left").select(
        "consumer_id", "new_partition", F.coalesce("first", "size", F.lit(0)).cast("long").alias("next_offset")).checkpoint()

    cuts = begins.select("new_partition", F.col("next_offset").alias("new_offset"))
    counts = pieces_between(pieces, ["new_partition"], "new_offset", cuts, "new_piece").groupBy(
        "partition", "piece", "new_partition", "new_piece").agg(F.count(F.lit(1)).alias("n"))
    again = begins.join(counts, "new_partition").where("new_piece >= next_offset").join(starts, ["consumer_id", "partition"]).where("piece < start")
    reread = again.groupBy("consumer_id", "new_partition").agg(F.sum("n").alias("reread"))

    saved = common.table_path(folder or run_folder(spark, "repartition_positions"), "consumer_offsets")
    begins.join(reread, ["consumer_id", "new_partition"], "left").select(
        "consumer_id", F.lit(topic).alias("topic"), F.col("new_partition").alias("partition"), "next_offset",
        F.current_timestamp().alias("committed_at"), F.coalesce("reread", F.lit(0)).cast("long").alias("reread"),
    ).write.mode("errorifexists").parquet(saved)
    return spark.read.parquet(saved).select("consumer_id", F.col("partition").alias("new_partition"), "next_offset", "reread")
