"""Consumer read positions.

A consumer saves its position per topic partition as a commit row
``(consumer_id, topic, partition, next_offset, committed_at)``; the latest
commit by time (ties: the larger offset) is the saved position, even when it
moved backwards.  Registered consumers (``consumer_id, topic, start_from,
created_at``) say where to start on a partition without a saved position:
``earliest`` starts at offset 0, ``latest`` at the end of the log as it is
at the first start, which skips the backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("consumer_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

GROUP_SCHEMA = T.StructType(
    [
        T.StructField("consumer_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("start_from", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CONSUMER_PARTITION = ["consumer_id", "topic", "partition"]


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def read_groups(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GROUP_SCHEMA).parquet(path)


def saved_positions(commits: DataFrame) -> DataFrame:
    """The saved position per (consumer_id, topic, partition).

    One aggregate with map-side partial results: the maximum of the struct
    ``(committed_at, next_offset)`` is the latest commit, ties broken by the
    larger offset.  Repeated commit rows change nothing.
    """
    return (
        commits.groupBy(*CONSUMER_PARTITION)
        .agg(F.max(F.struct("committed_at", "next_offset")).alias("_last"))
        .select(
            *CONSUMER_PARTITION,
            F.col("_last.next_offset").alias("next_offset"),
            F.col("_last.committed_at").alias("committed_at"),
        )
    )


# Offsets are first put together within blocks of this many, so that a busy partition is spread over several tasks.
OFFSET_BLOCK = 100_000


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges ``partition, first, last`` that touch or overlap."""
    order = Window.partitionBy("partition").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int")
    runs = ranges.select("partition", "first", "last", new.alias("_new"))
    runs = runs.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("partition", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def offset_ranges(rows: DataFrame) -> DataFrame:
    """The runs of consecutive offsets in ``rows``: ``partition, first, last`` (inclusive).

    ``rows`` holds every position once.  Messages read in log order give one
    run for each partition, however many they are.
    """
    blocks = rows.select("partition", "offset", F.floor(F.col("offset") / OFFSET_BLOCK).alias("_block"))
    within = Window.partitionBy("partition", "_block").orderBy("offset")
    runs = blocks.withColumn("_run", F.col("offset") - F.row_number().over(within))
    return merged_ranges(runs.groupBy("partition", "_block", "_run").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")))


def partition_ends(log: DataFrame) -> DataFrame:
    """Per (topic, partition) of a raw log: ``end_offset`` = largest offset + 1."""
    return log.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset")
    )


def consumer_topics(commits: DataFrame, groups: DataFrame) -> DataFrame:
    """The topics each consumer reads, with its start rule.

    A registered consumer reads its registered topic; a consumer that only
    appears in the commits reads every topic it committed on, with an
    unknown (null) start rule.
    """
    registered = groups.select("consumer_id", "topic", "start_from")
    unregistered = (
        commits.select("consumer_id", "topic")
        .distinct()
        .join(groups.select("consumer_id"), "consumer_id", "left_anti")
        .withColumn("start_from", F.lit(None).cast("string"))
    )
    return registered.unionByName(unregistered)


def start_positions(
    commits: DataFrame,
    groups: DataFrame,
    ends: DataFrame,
    consumers: list[str] | None = None,
    latest_reads_nothing: bool = True,
) -> DataFrame:
    """Where each consumer starts on every partition of the topics it reads.

    Columns ``consumer_id, topic, partition, start, end_offset``.  ``start``
    is the saved position; without one it is 0 for ``earliest`` and, for
    ``latest`` or an unknown rule, the partition end (``latest_reads_nothing``)
    or null.  The result has one row per consumer and partition: metadata,
    independent of the number of messages.
    """
    topics = consumer_topics(commits, groups)
    if consumers is not None:
        topics = topics.where(F.col("consumer_id").isin(consumers))
        commits = commits.where(F.col("consumer_id").isin(consumers))
    saved = saved_positions(commits)
    fallback = F.when(F.col("start_from") == "earliest", F.lit(0).cast("long"))
    if latest_reads_nothing:
        fallback = fallback.otherwise(F.col("end_offset"))
    return (
        topics.join(ends, "topic")
        .join(saved.select(*CONSUMER_PARTITION, "next_offset"), CONSUMER_PARTITION, "left")
        .select(
            *CONSUMER_PARTITION,
            F.coalesce(F.col("next_offset"), fallback).alias("start"),
            "end_offset",
            "start_from",
        )
    )


# A broker's marks for the start and the end of a partition.
EARLIEST, LATEST = -2, -1


def broker_starts(commits: DataFrame, groups: DataFrame, ends: DataFrame) -> DataFrame:
    """A start offset for every consumer and every partition of the topics it reads.

    A broker's reader wants all partitions listed.  Those without a saved
    position get the broker's mark for the consumer's start rule; an unknown
    rule counts as ``latest``.
    """
    saved = saved_positions(commits).select(*CONSUMER_PARTITION, "next_offset")
    mark = F.when(F.col("start_from") == "earliest", EARLIEST).otherwise(LATEST).cast("long")
    return (
        consumer_topics(commits, groups)
        .join(ends.select("topic", "partition"), "topic")
        .join(saved, CONSUMER_PARTITION, "left")
        .select(*CONSUMER_PARTITION, F.coalesce("next_offset", mark).alias("start_offset"))
    )


def kafka_starting_offsets(topic: str, starts: list[tuple[int, int | None]]) -> str:
    """The ``startingOffsets`` JSON for Spark's Kafka source.

    ``starts`` holds ``(partition, offset)`` for every partition of the topic
    (see :func:`broker_starts`); None means the partition's end.  It covers only a first start: later starts
    resume from the query's checkpoint.
    """
    import json

    return json.dumps({topic: {str(p): LATEST if o is None else int(o) for p, o in sorted(starts)}})


def messages_from_start(msgs: DataFrame, starts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Messages at or above each consumer's start on their partition.

    ``starts`` has one row per consumer and partition (``consumer_id, topic,
    partition, start``); a message yields one row per consumer that reads
    it.  The start table is metadata-sized and normally broadcast into a
    range filter, so the log is never shuffled by partition, whose sizes
    differ widely.  If its row count does not fit the broadcast threshold,
    it is joined with the partition salted like a frequent key, so a large
    partition is still spread over many tasks.
    """
    from relaymark.operators.skew import rows_fit_broadcast, salted_join
    from relaymark.session import shared_root

    shared_root(msgs.sparkSession)
    # The start table is small but built from joins whose size estimate is
    # far off, so it is written once and its rows are counted instead.
    s = starts.select(
        F.col("consumer_id"),
        F.struct(F.col("topic").alias("t"), F.col("partition").alias("p")).alias("_sp"),
        F.col("start").alias("_start"),
    ).checkpoint(eager=True)
    msgs = msgs.withColumn("_mp", F.struct(F.col("topic").alias("t"), F.col("partition").alias("p")))
    cond = F.col("offset") >= F.col("_start")
    if rows_fit_broadcast(s):
        out = msgs.join(F.broadcast(s), (F.col("_mp") == F.col("_sp")) & cond, "inner")
    else:
        out = salted_join(msgs, s, F.col("_mp"), F.col("_sp"), "inner",
                          ["topic", "partition", "offset"], cond, broadcast_right=False)
    return out.select("consumer_id", "topic", "partition", "offset", *(extra or []))
