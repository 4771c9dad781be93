"""Streaming pipelines: relays and lookups that read a topic under a consumer name.

Every pipeline is a :class:`relaymark.streaming.jobs.TopicJob` with its own
transform; the functions named after a pipeline run it over the tables in a
folder (the topic is the ``topic_messages`` file there, the position history
``consumer_offsets`` and the registry ``consumer_groups``), in a fresh run
folder under the shared root, and return its output read back.

* relay: copy a topic under fresh random keys (or stable position keys);
* payload-keyed lookup: ``(payload, MATCH|MISMATCH)`` by the wide table;
* UUID-keyed lookup: ``(random key, MATCH|MISMATCH)`` by the primary-key
  table, dropping the payload on the wire;
* live lookup: the primary-key table as it stood at each message's time.

Lookup tables are read again in every micro-batch, so changes to them are
seen without restarting the stream; when a table cannot be read the batch
fails and is replayed after the restart, never reported as ``MISMATCH``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.functions.codec import decode_text, random_key, stable_key, utf8_bytes, verdict
from relaymark.functions.records import from_records, to_records, wire
from relaymark.operators import asof, history
from relaymark.operators.lookup import fetch_rows
from relaymark.operators.skew import fits_broadcast
from relaymark.plans import common
from relaymark.plans.lookups import keyed_found, payload_keyed_verdicts
from relaymark.session import run_folder
from relaymark.sources import stores
from relaymark.sources.topics import POSITION, distinct_messages
from relaymark.streaming.jobs import TopicJob

TOPIC_FILE = "topic_messages.parquet"
RECORD_SCHEMA = "key binary, value binary, headers array<struct<key:string,value:binary>>"

KEY_MODES = {"random": random_key, "stable": stable_key}


def _decoded(rows: DataFrame) -> DataFrame:
    return rows.withColumn("message", decode_text("value"))


def relay_transform(key: str = "random") -> Callable[[DataFrame, int], DataFrame]:
    """Records ``(key, payload text)``; the incoming producer key is ignored."""
    make_key = KEY_MODES[key]

    def transform(rows: DataFrame, batch_id: int) -> DataFrame:
        msgs = _decoded(rows).withColumn("_key", make_key())
        return to_records(msgs, F.col("_key"), F.col("message"))

    return transform


# A micro-batch with at most this many distinct payloads reads the lookup
# table with a pushed-down key filter instead of a semi join.
LITERAL_KEYS = 1000


def narrowed(table: DataFrame, key, msgs: DataFrame, probe) -> tuple[DataFrame, bool | None]:
    """The table rows a micro-batch can hit, and whether they may be broadcast.

    The batch's distinct keys narrow the table - as a pushed-down filter
    when there are few, else with a semi join - so the table is scanned
    but only its hits leave the scan, and a large table is not shuffled for
    every batch.  The hits are at most the batch's distinct keys; when those
    fit the broadcast threshold, so do the hits.
    """
    probe_keys = msgs.select(probe.alias("_p")).where(F.col("_p").isNotNull()).distinct()
    hits = fetch_rows(table, key, probe_keys, "_p", max_literal_keys=LITERAL_KEYS)
    return hits, (True if fits_broadcast(probe_keys) else None)


# A lookup table: its path, or a function that reads it in every batch.
Table = str | Callable[[SparkSession], DataFrame]


def opened(spark: SparkSession, table: Table, read: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """The table as it stands now; ``read`` opens it when only a path is given."""
    return table(spark) if callable(table) else read(spark, table)


def connected(settings: dict[str, str] | None) -> Callable[[SparkSession], DataFrame] | None:
    """A reader of the store with these connection settings: ``fmt`` (a Spark data source) and its options."""
    return (lambda spark: stores.read_store(spark, **settings)) if settings else None


def payload_keyed_transform(wide_path: Table) -> Callable[[DataFrame, int], DataFrame]:
    """Records ``(payload, verdict)`` by the wide table, read again per batch."""

    def transform(rows: DataFrame, batch_id: int) -> DataFrame:
        msgs = _decoded(rows)
        wide, small = narrowed(opened(rows.sparkSession, wide_path, stores.read_wide), "row_key",
                               msgs, utf8_bytes("message"))
        out = payload_keyed_verdicts(msgs, wide, broadcast_table=small)
        return to_records(out, F.col("key"), F.col("verdict"))

    return transform


def keyed_transform(keyed_path: Table, key: str = "random") -> Callable[[DataFrame, int], DataFrame]:
    """Records ``(random or stable key, verdict)`` by the primary-key table."""
    make_key = KEY_MODES[key]

    def transform(rows: DataFrame, batch_id: int) -> DataFrame:
        msgs = _decoded(rows)
        keyed, small = narrowed(opened(rows.sparkSession, keyed_path, stores.read_keyed), "message",
                                msgs, F.col("message"))
        out = keyed_found(msgs, keyed, broadcast_table=small).withColumn("_key", make_key())
        return to_records(out, F.col("_key"), verdict("found"))

    return transform


def table_and_log(spark: SparkSession, keyed_path: Table, changes_path: Table) -> tuple[DataFrame, DataFrame]:
    """A snapshot of the primary-key table and all changes since then, as they stand now."""
    log = opened(spark, changes_path, asof.read_mutations)
    return (keyed_path(spark), log) if callable(keyed_path) else history.table_and_changes(spark, keyed_path, log)


def live_keyed_transform(keyed_path: Table, changes_path: Table) -> Callable[[DataFrame, int], DataFrame]:
    """Records ``(random key, verdict)`` by the table as it stood at each
    message's timestamp; table, history and change log are read again per batch."""
    from relaymark.plans.lookups import live_verdicts

    def transform(rows: DataFrame, batch_id: int) -> DataFrame:
        msgs = _decoded(rows)
        snapshot, changes = (narrowed(x, "message", msgs, F.col("message"))[0]
                             for x in table_and_log(rows.sparkSession, keyed_path, changes_path))
        marked = live_verdicts(msgs, snapshot, changes).withColumn("_key", random_key())
        return to_records(marked, F.col("_key"), verdict("found"))

    return transform


def topic_job(
    spark: SparkSession,
    root: str,
    name: str,
    topic: str,
    consumer: str,
    transform: Callable[[DataFrame, int], DataFrame],
    columns: list[str] | None = None,
    folder: str | None = None,
    output: str | None = None,
    **kw,
) -> TopicJob:
    """A job over the log file in ``root`` with the position tables there.

    ``output`` is the folder of the output topic, else a folder of the run. With
    ``start_from`` the job ignores the position tables: it starts by that rule.
    With a ``folder`` the job keeps its state and output there, and a later
    call with the same folder goes on where this one stopped.  Without one,
    every call starts anew from the saved positions.
    """
    kw.setdefault("max_files_per_trigger", 64)  # a backlog runs in several bounded batches
    run = folder.rstrip("/") if folder else run_folder(spark, name)
    if "start_from" not in kw or kw["start_from"] is None:  # the position tables decide
        kw.setdefault("prior_commits", common.commits(spark, root))
        kw.setdefault("groups", common.groups(spark, root))
    source, glob = topic_source(spark, root)
    return TopicJob(
        spark, source, topic, consumer, f"{run}/state", output or f"{run}/out", transform,
        columns=columns, file_glob=glob, **kw,
    )


def topic_source(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """Where to stream the log from: the log's own folder when it is one,
    else the table folder filtered to the log's file name."""
    path = common.table_path(root, "topic_messages")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return path, None
    return root, TOPIC_FILE


def _records(job: TopicJob, key: str, value: str) -> DataFrame:
    out = job.spark.read.schema(RECORD_SCHEMA).parquet(job.output).select("key", "value", "headers")
    return from_records(out, key, value)


def topic_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole 'input' topic from offset 0, as files arrive, decoded."""

    def transform(rows, batch_id):
        return _decoded(rows).select(*POSITION, "timestamp", "message")

    job = topic_job(spark, root, "topic_scan", common.INPUT, "topic-scan", transform,
                    ["value", "timestamp"], prior_commits=None, start_from="earliest")
    job.run()
    return spark.read.schema(
        "topic string, partition int, offset bigint, timestamp timestamp, message string"
    ).parquet(job.output).select(*POSITION, "timestamp", "message")


def relay_random_key(spark: SparkSession, root: str, consumer: str = "relay-main",
                     topic: str = common.INPUT, folder: str | None = None) -> DataFrame:
    """Relay new 'input' messages under fresh random keys from the saved position."""
    job = topic_job(spark, root, "relay", topic, consumer, relay_transform("random"), folder=folder)
    job.run()
    return _records(job, "key", "message").select(*POSITION, "key", "message")


def relay_renamed_consumer(spark: SparkSession, root: str) -> DataFrame:
    """The relay under its renamed successor: only that name's positions count,
    so what the old name left unread below them is skipped."""
    return relay_random_key(spark, root, consumer="relay-main-v2")


def rename_recovery(spark: SparkSession, root: str, old: str = "relay-main", new: str = "relay-main-v2",
                    topic: str = common.INPUT, output: str | None = None) -> DataFrame:
    """Relay the messages that were skipped when consumer ``old`` was renamed to ``new``.

    Those are the ones between the last position of the old name and the first of the new one. Messages that
    ``output`` already holds are left out, so a second run adds nothing. No position is saved.
    """
    output = output or f"{run_folder(spark, 'rename_recovery')}/out"
    position = lambda name: F.when(F.col("consumer_id") == name, F.col("next_offset"))
    gaps = common.commits(spark, root).where(F.col("topic") == topic).groupBy("partition").agg(
        F.max(position(old)).alias("_from"), F.min(position(new)).alias("_to")).where("_from is not null")
    log = common.log(spark, root, topic).join(F.broadcast(gaps), "partition")  # one row for each partition of the topic
    skipped = distinct_messages(log.where("offset >= _from and (_to is null or offset < _to)"), ["value"])
    if stores.folder_exists(spark, output):
        relayed = from_records(spark.read.schema(RECORD_SCHEMA).parquet(output)).select(*POSITION)
        skipped = skipped.join(relayed, POSITION, "left_anti")
    # A batch number that no relay uses, so its own batches stay as they are.
    wire(relay_transform("random")(skipped, -1)).write.mode("append").parquet(f"{output}/batch=-1")
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{output}/batch=-1")
    return from_records(records, "key", "message").select(*POSITION, "key", "message")


def audit_relay(spark: SparkSession, root: str, consumer: str = "audit-copy",
                topic: str = common.AUDIT, folder: str | None = None) -> DataFrame:
    """Relay the 'audit' topic for its consumer under stable position keys."""
    job = topic_job(spark, root, "audit_relay", topic, consumer,
                    relay_transform("stable"), folder=folder)
    job.run()
    return _records(job, "key", "message").select(*POSITION, "key", "message")


def lookup_payload_keyed(spark: SparkSession, root: str, consumer: str = "lookup-bytes",
                         topic: str = common.INPUT, folder: str | None = None,
                         store: dict[str, str] | None = None, output: str | None = None, start_from: str | None = None) -> DataFrame:
    """Publish ``(payload, verdict)`` for new 'input' messages by the wide table."""
    job = topic_job(spark, root, "lookup_payload_keyed", topic, consumer,
                    payload_keyed_transform(connected(store) or common.table_path(root, "wide_lookup")),
                    folder=folder, output=output, start_from=start_from)
    job.run()
    return _records(job, "key", "verdict").select(*POSITION, "key", "verdict")


def lookup_uuid_keyed(spark: SparkSession, root: str, consumer: str = "lookup-text",
                      topic: str = common.INPUT, folder: str | None = None,
                      store: dict[str, str] | None = None, output: str | None = None, start_from: str | None = None) -> DataFrame:
    """Publish ``(random key, verdict)`` for new 'input' messages by the
    primary-key table; the payload is not on the wire."""
    job = topic_job(spark, root, "lookup_uuid_keyed", topic, consumer,
                    keyed_transform(connected(store) or common.table_path(root, "lookup_keys")),
                    folder=folder, output=output, start_from=start_from)
    job.run()
    return _records(job, "key", "verdict").select(*POSITION, "key", "verdict")


def lookup_latency_per_batch(spark: SparkSession, root: str, consumer: str = "lookup-text-canary") -> DataFrame:
    """Messages and wall time of each micro-batch of the primary-key lookup, from the job's commit log."""
    job = topic_job(spark, root, "lookup_latency", common.INPUT, consumer,
                    keyed_transform(common.table_path(root, "lookup_keys")))
    job.run()
    return job.batch_times()


def lookup_live_uuid_keyed(spark: SparkSession, root: str, consumer: str = "lookup-text",
                           topic: str = common.INPUT, folder: str | None = None) -> DataFrame:
    """The UUID-keyed lookup while the table changes: each message is judged
    by the table as it stood at the message's time."""
    job = topic_job(
        spark, root, "lookup_live_uuid_keyed", topic, consumer,
        live_keyed_transform(common.table_path(root, "lookup_keys"),
                             common.table_path(root, "lookup_mutations")),
        ["value", "timestamp"],
        folder=folder,
    )
    job.run()
    return _records(job, "key", "verdict").select(*POSITION, "key", "verdict")


class WaitingMessages:
    """Messages that miss the primary-key table, held until their key is added.

    ``transform`` (of a :class:`TopicJob` that writes to ``output``) keeps a
    batch's misses, with the time of their match where the change log already
    tells it. The others wait. :meth:`release` matches waiting messages with
    keys that were added since it last ran. What it releases is stored by
    the log's last change id, so repeating it after a failure changes
    nothing. It reads the waiting messages, but moves only those whose keys
    the new changes name.
    """

    schema = "topic string, partition int, offset long, timestamp timestamp, message string, matched_at timestamp"

    def __init__(self, spark: SparkSession, keyed: Table, changes: Table, output: str, released: str):
        self.spark, self.tables, self.output, self.released = spark, (keyed, changes), output, released

    def _marked(self, msgs: DataFrame) -> DataFrame:
        snapshot, changes = (narrowed(x, "message", msgs, F.col("message"))[0] for x in table_and_log(self.spark, *self.tables))
        return history.mark_next_presence(msgs, "message", "timestamp", history.key_history(snapshot, changes), salt_by=POSITION)

    def transform(self, rows: DataFrame, batch_id: int) -> DataFrame:
        msgs = _decoded(rows).select(*POSITION, "timestamp", "message")
        return self._marked(msgs).where("not found").drop("found")

    def release(self, batch_id: int | None = None) -> None:
        """Match waiting messages with the changes written since the last release."""
        log = opened(self.spark, self.tables[1], asof.read_mutations)
        done = stores.list_versions(self.spark, self.released)
        last = log.agg(F.max("mutation_id")).first()[0]
        if last is None or (done and last <= done[-1]):
            return
        new = asof.valid_mutations(log.where((F.col("mutation_id") > (done[-1] if done else -1)) & (F.col("mutation_id") <= last)))
        added = new.where(F.col("op") == asof.INSERT).select("message").distinct()
        waiting = self.misses().where("matched_at is null").drop("matched_at").join(added, "message", "left_semi")
        found = self._marked(waiting).where("matched_at is not null").select(*POSITION, "matched_at")
        found.write.mode("overwrite").parquet(f"{self.released}/v={last}")

    def misses(self) -> DataFrame:
        """All messages that missed; ``matched_at`` is null while they wait."""
        rows = self.spark.read.schema(self.schema).parquet(self.output)
        paths = [f"{self.released}/v={n}" for n in stores.list_versions(self.spark, self.released)]
        if not paths:
            return rows
        later = self.spark.read.schema("topic string, partition int, offset long, matched_at timestamp").parquet(*paths)
        later = later.groupBy(*POSITION).agg(F.min("matched_at").alias("_later"))
        return rows.join(later, POSITION, "left").withColumn("matched_at", F.coalesce("matched_at", "_later")).drop("_later")


def late_matches(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """'input' messages that miss the primary-key table, and when their key was added."""
    folder = folder or run_folder(spark, "late_matches")
    held = WaitingMessages(spark, common.table_path(root, "lookup_keys"), common.table_path(root, "lookup_mutations"),
                           f"{folder}/out", f"{folder}/released")
    job = topic_job(spark, root, "late_matches", common.INPUT, "late-matches", held.transform, ["value", "timestamp"],
                    folder=folder, prior_commits=None, start_from="earliest", after_write=held.release)
    job.run()
    held.release()
    return held.misses().select(*POSITION, "message", "matched_at")


def topic_sink(spark: SparkSession, root: str) -> DataFrame:
    """Publish every 'input' message as a ``(stable key, payload)`` record.

    Records carry key and value only: the source columns are dropped before
    the write.  The per-batch overwrite keeps the file output free of
    duplicates across restarts.
    """

    def transform(rows, batch_id):
        msgs = _decoded(rows).withColumn("_key", stable_key())
        return to_records(msgs, F.col("_key"), F.col("message"), with_source=False)

    job = topic_job(spark, root, "topic_sink", common.INPUT, "topic-sink", transform,
                    prior_commits=None, start_from="earliest")
    job.run()
    return spark.read.schema("key binary, value binary").parquet(job.output).select("key", "value")


def stream_tap(spark: SparkSession, root: str) -> DataFrame:
    """Running totals per verdict of the primary-key lookup, observed per batch.

    The lookup output is written unchanged; the totals are computed while
    the rows pass (``Dataset.observe``) and appended to a tap table beside
    the output, one row per batch and verdict.
    """
    from pyspark.sql import Observation

    from relaymark.operators.transforms import count_where

    run = run_folder(spark, "stream_tap")
    keyed_path = common.table_path(root, "lookup_keys")
    seen: dict[int, Observation] = {}

    def transform(rows, batch_id):
        keyed = stores.read_keyed(rows.sparkSession, keyed_path)
        out = keyed_found(_decoded(rows), keyed).select(*POSITION, verdict("found").alias("verdict"))
        obs = seen[batch_id] = Observation(f"verdicts_{batch_id}")
        return out.observe(
            obs,
            count_where(F.col("verdict") == "MATCH").alias("MATCH"),
            count_where(F.col("verdict") == "MISMATCH").alias("MISMATCH"),
        )

    def report(batch_id):
        totals = seen.pop(batch_id).get
        rows = [(batch_id, v, int(totals.get(v) or 0)) for v in ("MATCH", "MISMATCH")]
        spark.createDataFrame(rows, "batch_id long, verdict string, messages long") \
            .coalesce(1).write.mode("append").parquet(f"{run}/taps")

    job = topic_job(spark, root, "stream_tap", common.INPUT, "stream-tap", transform,
                    folder=run, start_from="earliest", after_write=report)
    job.run()
    taps = spark.read.parquet(f"{run}/taps").dropDuplicates(["batch_id", "verdict"])
    return taps.groupBy("verdict").agg(F.sum("messages").cast("long").alias("messages"))
