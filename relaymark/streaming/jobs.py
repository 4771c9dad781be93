"""A micro-batch job that reads one topic under a consumer name.

:class:`TopicJob` wires the pieces every pipeline needs around a
user-supplied ``transform``:

* **Source.** ``readStream`` over the topic folder with the fixed message
  schema; new files are picked up as they arrive.  Spark's checkpoint
  (``<state>/checkpoint``) records which files each batch read, so a
  restart under the same state folder continues where it stopped.
* **Start position.**  At the first start the job works out where to begin
  on every partition and saves it (``<state>/starts``), so a restart never
  recomputes it: the consumer's saved position from earlier commits, else 0
  for ``earliest`` and the partition's end at that moment for ``latest``
  (the backlog is skipped).  A partition first seen later starts at 0.
* **Per batch** (``foreachBatch``): keep the topic, drop redelivered copies,
  keep offsets at or above the start position, run ``transform``, write the result to ``<output>/batch=<id>``
  with overwrite - a replayed batch replaces its own output, so a file
  output holds every record once - and only then append the new positions
  (``<state>/commits``, snapshotted to ``<state>/positions`` every
  ``COMPACT_EVERY`` batches).  Files may arrive in any offset order: a
  message below the committed position is new unless an earlier batch has
  processed it, which ``<state>/processed`` records as ranges of offsets.  A failure anywhere (an unreadable table, a lost
  executor) fails the batch, and the restart replays it: nothing is lost
  and nothing is reported as a miss.

Positions use the batch id, so a replay sees the positions from before the
batch, not the ones it may already have appended.  Renaming a consumer
starts from the new name's own commits: anything the old name left unread
below them is skipped, by design.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.functions.records import wire
from relaymark.operators.skew import rows_fit_broadcast
from relaymark.session import shared_root
from relaymark.sources import positions as pos
from relaymark.sources.stores import folder_exists, list_versions
from relaymark.sources.topics import distinct_messages, read_topic, stream_topic

COMMIT_COLUMNS = ["consumer_id", "topic", "partition", "next_offset", "committed_at", "batch_id", "messages", "started_at"]
# Positions and processed ranges are snapshotted every this many batches; commits are grouped in
# folders of this many batches, so a batch reads one snapshot and at most
# two folders of commits.
COMPACT_EVERY = 64


class TopicJob:
    """Read ``topic`` from ``source`` as consumer ``consumer`` and write ``transform``'s output.

    ``transform(rows, batch_id)`` receives the batch's new, distinct
    messages (columns of the message schema named in ``columns``) and
    returns the DataFrame to write.  ``prior_commits`` and ``groups`` are
    the position history and the consumer registry the first start
    consults; ``start_from`` overrides the registered rule.  ``after_write``
    is called with the batch id between the write and the position commit
    (auditing hooks and recovery drills use it).  ``ordered`` writes each
    batch in offset order within every source partition (records made by
    :func:`relaymark.functions.records.to_records` carry what it needs).
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        topic: str,
        consumer: str,
        state: str,
        output: str,
        transform: Callable[[DataFrame, int], DataFrame],
        columns: list[str] | None = None,
        prior_commits: DataFrame | None = None,
        groups: DataFrame | None = None,
        start_from: str | None = None,
        file_glob: str | None = None,
        max_files_per_trigger: int | None = None,
        output_format: str = "parquet",
        output_options: dict[str, str] | None = None,
        after_write: Callable[[int], None] | None = None,
        source_format: str = "files",
        source_options: dict[str, str] | None = None,
        ordered: bool = False,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.source = source
        self.topic = topic
        self.consumer = consumer
        self.state = state.rstrip("/")
        self.output = output.rstrip("/")
        self.transform = transform
        self.columns = columns or ["value"]
        self.prior_commits = prior_commits
        self.groups = groups
        self.start_from = start_from
        self.file_glob = file_glob
        self.max_files_per_trigger = max_files_per_trigger
        self.output_format = output_format
        self.output_options = output_options or {}
        self.after_write = after_write
        self.source_format = source_format
        self.source_options = source_options or {}
        self.ordered = ordered
        self.partitions = partitions
        shared_root(spark)  # checkpoints go there

    # -- positions -------------------------------------------------------

    @property
    def starts_path(self) -> str:
        return f"{self.state}/starts"

    @property
    def commits_path(self) -> str:
        return f"{self.state}/commits"

    def _rule(self) -> str | None:
        if self.start_from is not None:
            return self.start_from
        if self.groups is None:
            return None
        rows = (
            self.groups.where(F.col("consumer_id") == self.consumer)
            .select("start_from").limit(1).collect()
        )
        return rows[0][0] if rows else None

    def initial_starts(self) -> DataFrame:
        """Start positions at the first start, saved once and then reused."""
        spark = self.spark
        if folder_exists(spark, self.starts_path + "/_SUCCESS"):
            return spark.read.parquet(self.starts_path)
        rule = self._rule()
        if rule == "earliest":
            # Every partition without a saved position starts at 0, which is
            # also what an unlisted partition gets: no need to scan the log.
            ends = spark.createDataFrame([], "partition int, end_offset bigint")
        else:
            ends = pos.partition_ends(
                read_topic(spark, self.source, self.topic, self.file_glob)
            ).select("partition", "end_offset")
        if self.prior_commits is not None:
            saved = pos.saved_positions(
                self.prior_commits.where(
                    (F.col("consumer_id") == self.consumer) & (F.col("topic") == self.topic)
                )
            ).select("partition", "next_offset")
        else:
            saved = spark.createDataFrame([], "partition int, next_offset bigint")
        fallback = F.lit(0).cast("long") if rule == "earliest" else F.col("end_offset")
        starts = (
            ends.join(saved, "partition", "full_outer")
            .select(
                "partition",
                F.coalesce(F.col("next_offset"), fallback, F.lit(0).cast("long")).alias("start"),
            )
        )
        starts.coalesce(1).write.mode("overwrite").parquet(self.starts_path)
        return spark.read.parquet(self.starts_path)

    def _since_snapshot(self, kind: str, log: str, batch_id: int) -> tuple[DataFrame | None, DataFrame | None]:
        """The newest snapshot of ``kind`` from before the batch, and the rows logged since then by earlier batches."""
        spark = self.spark
        snaps = [b for b in list_versions(spark, f"{self.state}/{kind}") if b < batch_id]
        since = snaps[-1] if snaps else -1
        base = spark.read.parquet(f"{self.state}/{kind}/v={since}") if snaps else None
        epochs = range(max(since, 0) // COMPACT_EVERY, batch_id // COMPACT_EVERY + 1)
        paths = [p for e in epochs if folder_exists(spark, p := f"{log}/epoch={e}")]
        if not paths:
            return base, None
        return base, spark.read.parquet(*paths).where((F.col("batch_id") > since) & (F.col("batch_id") < batch_id))

    def positions_before(self, batch_id: int, starts: DataFrame) -> DataFrame:
        """Per partition: the offset the batch starts from (commits of earlier batches).

        The newest position snapshot taken before the batch, plus the
        commits appended since, so the work per batch stays bounded however
        long the job runs.
        """
        base, own = self._since_snapshot("positions", self.commits_path, batch_id)
        base = starts if base is None else base
        if own is None:
            return base
        latest = own.groupBy("partition").agg(
            F.max(F.struct("batch_id", "next_offset")).alias("_c")
        ).select("partition", F.col("_c.next_offset").alias("_own"))
        return base.join(latest, "partition", "full_outer").select(
            "partition", F.coalesce(F.col("_own"), F.col("start")).alias("start")
        )

    def _compact(self, batch_id: int, starts: DataFrame) -> None:
        """Every ``COMPACT_EVERY`` batches, save the positions and processed ranges as of ``batch_id``."""
        if (batch_id + 1) % COMPACT_EVERY:
            return
        for kind, state in (("processed_up_to", self.processed_before(batch_id + 1)),
                            ("positions", self.positions_before(batch_id + 1, starts))):
            state.coalesce(1).write.mode("overwrite").parquet(f"{self.state}/{kind}/v={batch_id}")

    # -- one batch -------------------------------------------------------

    def processed_before(self, batch_id: int) -> DataFrame | None:
        """Ranges of offsets (``partition, first, last``) that earlier batches processed."""
        base, own = self._since_snapshot("processed_up_to", f"{self.state}/processed", batch_id)
        found = [x.select("partition", "first", "last") for x in (base, own) if x is not None]
        return pos.merged_ranges(found[0].union(found[-1])) if found else None

    def _unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Drop messages that earlier batches processed.

        Only messages below the committed position can be such copies, so
        batches in offset order read nothing here.  The ranges are one for
        each partition, and one more for each gap.
        """
        if rows.where("_late").isEmpty() or (done := self.processed_before(batch_id)) is None:
            return rows
        done = done.withColumnRenamed("partition", "_p").checkpoint()
        done = F.broadcast(done) if rows_fit_broadcast(done) else done
        mine = F.col("_late") & (F.col("partition") == F.col("_p")) & F.col("offset").between(F.col("first"), F.col("last"))
        return rows.join(done, mine, "left_anti")

    def _process(self, starts: DataFrame):
        def run(batch: DataFrame, batch_id: int) -> None:
            started = dt.datetime.now(dt.timezone.utc)
            rows = distinct_messages(
                batch.where(F.col("topic") == F.lit(self.topic)), self.columns
            )
            # One row per partition of the topic: metadata-sized, so broadcast.
            first = F.broadcast(starts.withColumnRenamed("start", "_first"))
            at = F.broadcast(self.positions_before(batch_id, starts))
            new = (
                rows.join(first, "partition", "left")
                .where(F.col("offset") >= F.coalesce(F.col("_first"), F.lit(0)))
                .join(at, "partition", "left")
                .withColumn("_late", F.col("offset") < F.coalesce(F.col("start"), F.lit(0)))
                .drop("_first", "start")
                .persist()
            )
            todo = self._unseen(new, batch_id).drop("_late")
            try:
                out = wire(self.transform(todo, batch_id), self.ordered)
                if self.output_format == "parquet":
                    out.write.mode("overwrite").options(**self.output_options).parquet(
                        f"{self.output}/batch={batch_id}")
                else:  # message sinks only take appends
                    out.write.mode("append").options(**self.output_options).format(
                        self.output_format).save()
                if self.after_write is not None:
                    self.after_write(batch_id)
                epoch = f"epoch={batch_id // COMPACT_EVERY}"
                read = pos.offset_ranges(todo).withColumn("batch_id", F.lit(batch_id).cast("long")).checkpoint()
                read.coalesce(1).write.mode("append").parquet(f"{self.state}/processed/{epoch}")
                commits = read.groupBy("partition").agg(
                    (F.max("last") + 1).alias("next_offset"),
                    F.sum(F.col("last") - F.col("first") + 1).alias("messages"),
                ).join(at, "partition", "left").select(
                    F.lit(self.consumer).alias("consumer_id"),
                    F.lit(self.topic).alias("topic"),
                    "partition",
                    F.greatest("next_offset", "start").alias("next_offset"),
                    F.current_timestamp().alias("committed_at"),
                    F.lit(batch_id).cast("long").alias("batch_id"),
                    "messages",
                    F.lit(started).alias("started_at"),
                )
                commits.coalesce(1).write.mode("append").parquet(f"{self.commits_path}/{epoch}")
                self._compact(batch_id, starts)
            finally:
                new.unpersist()

        return run

    def start(self, available_now: bool = True, processing_time: str | None = None):
        """Start the streaming query and return its handle."""
        if self.source_format == "kafka":
            stream = self.kafka_stream()
            starts = self.spark.createDataFrame([], "partition int, start bigint")
        else:
            starts = self.initial_starts()
            stream = stream_topic(
                self.spark, self.source, self.file_glob, self.max_files_per_trigger
            )
        writer = stream.writeStream.foreachBatch(self._process(starts)).option(
            "checkpointLocation", f"{self.state}/checkpoint"
        )
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(self) -> None:
        """Process everything available now, then stop."""
        q = self.start(available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    def kafka_stream(self) -> DataFrame:
        """The topic read from Kafka (``source`` holds the bootstrap servers).

        The first start begins at the consumer's saved positions through
        ``startingOffsets``.  The Kafka source wants every partition listed
        there, so the job needs to know how many ``partitions`` the topic has;
        those without a saved position follow the start rule.  Afterwards the query's checkpoint holds the
        positions.  ``max_files_per_trigger`` bounds a batch in offsets.
        """
        from relaymark.sources.topics import kafka_reader_options

        rule = self._rule()
        starting = "earliest" if rule == "earliest" else "latest"
        if self.prior_commits is not None:
            starting = self.broker_start(starting)
        opts = kafka_reader_options(self.source, self.topic, starting, **self.source_options)
        reader = self.spark.readStream.format("kafka").options(**opts)
        if self.max_files_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(self.max_files_per_trigger))
        return reader.load()

    def broker_start(self, rule: str) -> str:
        """``startingOffsets`` of a first start: an offset for every partition, or the rule's name without saved ones."""
        own = self.prior_commits.where((F.col("consumer_id") == self.consumer) & (F.col("topic") == self.topic))
        if own.isEmpty():
            return rule
        if self.partitions is None:
            raise ValueError("partitions: say how many the topic has, since the consumer has saved positions")
        group = self.spark.createDataFrame([(self.consumer, self.topic, rule)], "consumer_id string, topic string, start_from string")
        ends = self.spark.range(self.partitions).select(F.lit(self.topic).alias("topic"), F.col("id").cast("int").alias("partition"))
        return pos.kafka_starting_offsets(self.topic, [(r.partition, r.start_offset) for r in pos.broker_starts(own, group, ends).collect()])

    def committed_positions(self) -> DataFrame:
        """The job's own position commits, in the commit-table layout.

        ``messages`` were processed on the partition by batch ``batch_id``,
        which began at ``started_at``.
        """
        return self.spark.read.option("basePath", self.commits_path).parquet(
            f"{self.commits_path}/epoch=*").select(*COMMIT_COLUMNS)

    def batch_times(self) -> DataFrame:
        """Messages and wall time of every committed batch: ``batch_id, rows, wall_ms``.

        A batch that was replayed after its commit counts once, with its last attempt.
        """
        last = self.committed_positions().groupBy("batch_id", "partition").agg(
            F.max_by(F.struct("messages", "started_at", "committed_at"), "committed_at").alias("c"))
        wall = F.unix_micros(F.max("c.committed_at")) - F.unix_micros(F.min("c.started_at"))
        return last.groupBy("batch_id").agg(
            F.sum("c.messages").alias("rows"), F.floor(F.greatest(wall, F.lit(0)) / 1000).cast("long").alias("wall_ms"))
