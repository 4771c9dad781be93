"""Reports on consumer read positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaymark.plans import common
from relaymark.sources import positions
from relaymark.sources.positions import CONSUMER_PARTITION
from relaymark.sources.topics import POSITION, distinct_messages


def saved_positions(spark: SparkSession, root: str) -> DataFrame:
    """The current saved position of every consumer on every partition it committed."""
    return positions.saved_positions(common.commits(spark, root))


def unregistered_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Consumers that commit positions without being registered."""
    commits = common.commits(spark, root).distinct()
    return (
        commits.join(common.groups(spark, root).select("consumer_id"), "consumer_id", "left_anti")
        .groupBy("consumer_id")
        .agg(F.count(F.lit(1)).alias("commits"), F.max("committed_at").alias("last_commit"))
    )


def position_resets(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a saved position backwards (messages read again).

    Each commit is compared with the one just before it in its consumer
    partition's history (by time, then offset).  The previous commit is
    found by numbering all commits in that order and joining on the
    number, so a consumer that commits very often is not one task's work.
    """
    from relaymark.operators.numbering import with_neighbour

    commits = common.commits(spark, root).distinct()
    prev = with_neighbour(commits, ["committed_at", "next_offset"], CONSUMER_PARTITION,
                          ["next_offset"], step=-1, prefix="previous_")
    return (
        prev.withColumnRenamed("previous_next_offset", "previous_offset")
        .where(F.col("next_offset") < F.col("previous_offset"))
        .select(*CONSUMER_PARTITION, "committed_at", "next_offset", "previous_offset")
    )


def _starts(spark: SparkSession, root: str, latest_reads_nothing: bool) -> DataFrame:
    ends = positions.partition_ends(common.log(spark, root))
    return positions.start_positions(
        common.commits(spark, root), common.groups(spark, root), ends,
        latest_reads_nothing=latest_reads_nothing,
    )


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each consumer is behind the end of each partition it reads."""
    starts = _starts(spark, root, latest_reads_nothing=True)
    return starts.select(
        *CONSUMER_PARTITION,
        F.col("start").alias("position"),
        "end_offset",
        (F.col("end_offset") - F.col("start")).alias("lag"),
    )


def resume_by_name(spark: SparkSession, root: str) -> DataFrame:
    """For every consumer, the messages it reads next when started under its name.

    The start table has one row per consumer and partition (metadata, not
    data) and is broadcast into a range filter on the log when it fits the
    broadcast threshold, so the messages are not shuffled by partition,
    whose sizes differ widely (see
    :func:`relaymark.sources.positions.messages_from_start`).
    """
    starts = _starts(spark, root, latest_reads_nothing=False).where(F.col("start").isNotNull())
    msgs = distinct_messages(common.log(spark, root))
    return positions.messages_from_start(msgs, starts)


def broker_start_offsets(spark: SparkSession, root: str) -> DataFrame:
    """A start offset for every consumer on every partition, as a broker's reader needs it."""
    ends = positions.partition_ends(common.log(spark, root))
    return positions.broker_starts(common.commits(spark, root), common.groups(spark, root), ends)


def backlog_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer, the messages it still has to read, counted by the
    primary-key verdict they will get: the size of its backlog and of the
    misses in it, before it is started.

    The backlog is :func:`resume_by_name`'s rows; they are counted per
    (consumer, payload) first, so the lookup sees each payload once per
    consumer.
    """
    from relaymark.functions.codec import verdict
    from relaymark.operators.lookup import mark_exists

    starts = _starts(spark, root, latest_reads_nothing=False).where(F.col("start").isNotNull())
    msgs = common.messages(spark, root, topic=None).select(*POSITION, "message")
    todo = positions.messages_from_start(msgs, starts, ["message"]).select("consumer_id", "message")
    counts = todo.groupBy("consumer_id", "message").agg(F.count(F.lit(1)).alias("_n"))
    marked = mark_exists(counts, "message", common.keyed(spark, root), "message")
    return marked.groupBy("consumer_id", verdict("found").alias("verdict")).agg(
        F.sum("_n").cast("long").alias("messages"))


def read_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which stretches of the log each consumer has read never, once or more often, by its commit history.

    A commit that raises the position reads the offsets in between once more. Where one ends as the next begins,
    nothing changes; so only starts, resets and ends cut the log, and messages are counted between those cuts.
    """
    from relaymark.operators.numbering import with_neighbour
    from relaymark.operators.running import pieces_between
    from relaymark.session import shared_root

    shared_root(spark)
    place = ["topic", "partition"]
    commits = common.commits(spark, root).distinct()
    steps = with_neighbour(commits, ["committed_at", "next_offset"], CONSUMER_PARTITION, ["next_offset"], step=-1, prefix="previous_")
    earliest = common.groups(spark, root).where("start_from = 'earliest'").select("consumer_id", F.lit(0).cast("long").alias("first"))
    read = steps.join(earliest, "consumer_id", "left").withColumn(
        "from", F.coalesce("previous_next_offset", "first", "next_offset")).where("next_offset > from")
    edges = F.explode(F.create_map(F.col("from"), F.lit(1), F.col("next_offset"), F.lit(-1))).alias("piece", "change")
    changes = read.select(*CONSUMER_PARTITION, edges).groupBy(*CONSUMER_PARTITION, "piece").agg(
        F.sum("change").alias("change")).where("change != 0").checkpoint()

    cuts = changes.select(*place, F.col("piece").alias("offset"))
    pieces = pieces_between(distinct_messages(common.log(spark, root)), place, "offset", cuts, "piece").groupBy(*place, "piece").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"))
    # Pieces and changes, both in order: the changes up to a piece add up to how often it was read.
    order = Window.partitionBy(*CONSUMER_PARTITION).orderBy("piece")
    both = commits.select(*CONSUMER_PARTITION).distinct().join(pieces, place).unionByName(changes, allowMissingColumns=True)
    counted = both.withColumn("reads", F.coalesce(F.sum("change").over(order), F.lit(0))).where("messages is not null")
    turns = counted.withColumn("turn", F.coalesce((F.col("reads") != F.lag("reads").over(order)).cast("int"), F.lit(0)))
    runs = turns.withColumn("run", F.sum("turn").over(order))
    return runs.groupBy(*CONSUMER_PARTITION, "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("messages").alias("messages"), F.first("reads").alias("reads")).drop("run")


def processing_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer and hour, how long messages waited for the first commit past them, and how many still wait.

    The percentiles are exact: messages are numbered by delay within their hour, and the wanted numbers picked.
    """
    from relaymark.functions.codec import utc_hour
    from relaymark.operators.numbering import dense_index
    from relaymark.operators.running import running_extreme

    commits = common.commits(spark, root).distinct()
    earliest = common.groups(spark, root).where("start_from = 'earliest'").select("consumer_id", F.lit(0).cast("long").alias("_0"))
    first = commits.groupBy(*CONSUMER_PARTITION).agg(F.min(F.struct("committed_at", "next_offset")).alias("_c"))
    starts = first.join(earliest, "consumer_id", "left").select(*CONSUMER_PARTITION, F.coalesce("_0", "_c.next_offset").alias("start"))
    msgs = positions.messages_from_start(distinct_messages(common.log(spark, root), ["timestamp"]), starts, ["timestamp"])

    # Going down from the log's end, the earliest commit so far is the first one past a message.
    down = msgs.withColumn("_at", -F.col("offset")).unionByName(
        commits.select(*CONSUMER_PARTITION, (1 - F.col("next_offset")).alias("_at"), "committed_at"), allowMissingColumns=True)
    done = running_extreme(down, CONSUMER_PARTITION, "_at", "committed_at", "_done", largest=False).where("committed_at is null")
    delay = (F.unix_micros("_done") - F.unix_micros("timestamp")) / 1e6
    waits = done.select(*CONSUMER_PARTITION, "offset", utc_hour("timestamp").alias("hour"), F.coalesce(delay, F.lit(float("inf"))).alias("delay"))

    hour = ["consumer_id", "topic", "hour"]
    ranked = dense_index(waits, ["delay", "partition", "offset"], "place", group=hour)
    finite = F.when(F.col("delay") < float("inf"), F.col("delay"))
    totals = ranked.groupBy(*hour).agg(F.count(F.lit(1)).alias("messages"), F.count(finite).alias("_n"), F.max(finite).alias("max_s"))
    wanted = totals.select(*hour, F.explode(F.array(*(F.expr(f"(_n * {p} + 99) div 100 - 1") for p in (50, 95)))).alias("place")).distinct()
    found = ranked.join(wanted, [*hour, "place"]).select(*hour, "place", finite.alias("delay"))
    picked = totals.join(found, hour, "left").groupBy(*hour, "messages", "_n", "max_s").agg(
        *(F.max(F.when(F.col("place") == F.expr(f"(_n * {p} + 99) div 100 - 1"), F.col("delay"))).alias(name) for p, name in ((50, "median_s"), (95, "p95_s"))))
    return picked.select(*hour, "messages", (F.col("messages") - F.col("_n")).alias("open"), "median_s", "p95_s", "max_s")
