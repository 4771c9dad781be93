"""Batch lookups of the 'input' topic against the two stores.

Every job works on the distinct messages of the topic (records delivered
twice count once) with their payload decoded as UTF-8.  Per-message jobs
use the frequent-key split of :func:`relaymark.operators.lookup.mark_exists`
and drop redelivered copies inside the lookup's own shuffle, so the message
side is shuffled once; report jobs aggregate messages by payload before the
lookup, so the join sees each payload once per group rather than once per
message.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.functions.codec import MATCH, MISMATCH, utc_hour, utf8_bytes, verdict
from relaymark.operators.lookup import mark_exists
from relaymark.operators.transforms import RecordMapper, map_with_store
from relaymark.plans import common
from relaymark.sources import stores
from relaymark.sources.topics import POSITION


def keyed_found(msgs: DataFrame, keyed: DataFrame, found: str = "found", **kw) -> DataFrame:
    """Mark messages whose text the primary-key table holds (exact code points)."""
    return mark_exists(msgs, "message", keyed, "message", found, salt_by=POSITION, **kw)


def wide_found(msgs: DataFrame, wide: DataFrame, found: str = "found", **kw) -> DataFrame:
    """Mark messages whose UTF-8 bytes are the row key of a present wide row."""
    return mark_exists(
        msgs, utf8_bytes("message"), stores.wide_keys(wide), "row_key", found,
        salt_by=POSITION, **kw,
    )


def raw_messages(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """'input' rows with decoded text, copies kept (the lookup drops them)."""
    return common.messages(spark, root, columns=columns, distinct=False).select(
        *POSITION, *(columns or []), "message")


def verdict_label(spark: SparkSession, root: str) -> DataFrame:
    """MATCH or MISMATCH per 'input' message, by the primary-key table."""
    msgs = raw_messages(spark, root)
    marked = keyed_found(msgs, common.keyed(spark, root), distinct_input=True)
    return marked.select(*POSITION, verdict("found").alias("verdict"))


def exists_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Per 'input' message: does the primary-key table hold its text?"""
    msgs = raw_messages(spark, root)
    return keyed_found(msgs, common.keyed(spark, root), distinct_input=True).select(
        *POSITION, "found")


def exists_row_key(spark: SparkSession, root: str) -> DataFrame:
    """Per 'input' message: does the wide table have a present row for its bytes?"""
    msgs = raw_messages(spark, root)
    return wide_found(msgs, common.wide(spark, root), distinct_input=True).select(
        *POSITION, "found")


def payload_keyed_verdicts(msgs: DataFrame, wide: DataFrame, **kw) -> DataFrame:
    """Payload-keyed lookup: ``key`` = the text, ``verdict`` by the wide table."""
    return wide_found(msgs, wide, **kw).select(
        *POSITION, F.col("message").alias("key"), verdict("found").alias("verdict")
    )


def encode_records(spark: SparkSession, root: str) -> DataFrame:
    """Payload-keyed verdicts as wire records: UTF-8 key and value bytes."""
    msgs = raw_messages(spark, root)
    out = payload_keyed_verdicts(msgs, common.wide(spark, root), distinct_input=True)
    return out.select(
        *POSITION, utf8_bytes("key").alias("key"), utf8_bytes("verdict").alias("value")
    )


def lookup_backfill_to(spark: SparkSession, root: str, output: str) -> str:
    """Backfill the payload-keyed lookup over the whole retained topic.

    One batch over every offset, whatever any consumer saved, against a wide
    table that is never broadcast: both sides are shuffled on the key, and
    frequent payloads are salted over several tasks.  Writes Parquet to
    ``output`` and returns that path.
    """
    msgs = raw_messages(spark, root)
    out = payload_keyed_verdicts(msgs, common.wide(spark, root), shuffle_table=True,
                                 distinct_input=True)
    out.write.mode("errorifexists").parquet(output)
    return output


def lookup_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The backfill written to a new run folder, read back."""
    from relaymark.session import run_folder

    path = lookup_backfill_to(spark, root, run_folder(spark, "lookup_backfill") + "/verdicts")
    return spark.read.parquet(path)


def store_membership(keyed: DataFrame, wide: DataFrame) -> DataFrame:
    """One row per key held by either store, as UTF-8 bytes ``k``, with
    ``in_keyed`` and ``in_wide``.  UTF-8 is one-to-one, so equal bytes mean
    equal text: one table answers both lookups."""
    k = keyed.where(F.col("message").isNotNull()).select(
        utf8_bytes("message").alias("k"), F.lit(True).alias("in_keyed"), F.lit(False).alias("in_wide"))
    w = stores.wide_keys(wide).select(
        F.col("row_key").alias("k"), F.lit(False).alias("in_keyed"), F.lit(True).alias("in_wide"))
    return k.unionByName(w).groupBy("k").agg(
        F.max("in_keyed").alias("in_keyed"), F.max("in_wide").alias("in_wide"))


def verdict_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """'input' messages that the wide and the primary-key store judge differently.

    Both stores are merged into one membership table keyed by bytes, so the
    log is shuffled once for both lookups.
    """
    from relaymark.operators.lookup import lookup_rows

    msgs = raw_messages(spark, root)
    table = store_membership(common.keyed(spark, root), common.wide(spark, root))
    both = lookup_rows(msgs, utf8_bytes("message"), table, "k", ["in_keyed", "in_wide"],
                       how="left", salt_by=POSITION, distinct_input=True)
    both = both.withColumn("in_keyed", F.coalesce("in_keyed", F.lit(False))).withColumn(
        "in_wide", F.coalesce("in_wide", F.lit(False)))
    return both.where(F.col("in_wide") != F.col("in_keyed")).select(
        *POSITION, "message",
        verdict("in_wide").alias("wide_verdict"),
        verdict("in_keyed").alias("keyed_verdict"),
    )


def enriched(msgs: DataFrame, wide: DataFrame, keyed: DataFrame, **join) -> DataFrame:
    """Messages with the rows that both stores hold for their text, misses included.

    The stores are first put together, one row for each key, so the messages
    are shuffled once. A flag tells whether a store has the key, as all of its
    values may be null.
    """
    from relaymark.operators.lookup import lookup_rows

    w = stores.present_rows(wide).select(F.col("row_key").alias("k"), F.struct("lookup.dkkey", "meta.owner", "meta.since").alias("_w"))
    k = keyed.where(F.col("message").isNotNull()).select(utf8_bytes("message").alias("k"), F.struct("added_at", "tags").alias("_t"))
    found = lookup_rows(msgs, utf8_bytes("message"), w.join(k, "k", "full_outer"), "k", ["_w", "_t"], how="left", salt_by=POSITION, **join)
    return found.select(*POSITION, "message", F.col("_w").isNotNull().alias("in_wide"), "_w.*", F.col("_t").isNotNull().alias("in_keyed"), "_t.*")


def enriched_messages(spark: SparkSession, root: str, wide: dict[str, str] | None = None, keyed: dict[str, str] | None = None) -> DataFrame:
    """Every 'input' message with what both lookup stores hold for its text.

    ``wide`` and ``keyed`` are the stores' connection settings: ``fmt``, the
    name of a Spark data source, and its options. Without them the tables in
    ``root`` are read. A store that can't be read fails the job.
    """
    tables = {"wide_lookup": wide, "lookup_keys": keyed}
    wide_rows, keyed_rows = (stores.read_store(spark, **(own or {"fmt": "parquet", "path": common.table_path(root, t)})) for t, own in tables.items())
    return enriched(raw_messages(spark, root), wide_rows, keyed_rows, distinct_input=True)


def missed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Texts that the primary-key table lacks, how often and when they came, and the stored keys they nearly equal.

    Near keys differ only in case, in the encoding of accents or in spaces
    around them. Messages are counted by text before anything is looked up.
    """
    from relaymark.functions.caseless import caseless

    msgs = common.messages(spark, root, columns=["timestamp"]).where(F.col("message").isNotNull())
    seen = msgs.groupBy("message").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    keys = common.keyed(spark, root).where(F.col("message").isNotNull()).select("message").distinct()
    near = keys.groupBy(caseless(F.trim("message")).alias("_f")).agg(F.sort_array(F.collect_list("message")).alias("near_keys"))
    missed = seen.join(keys, "message", "left_anti").withColumn("_f", caseless(F.trim("message")))
    return missed.join(near, "_f", "left").select(
        "message", "messages", "first_seen", "last_seen", F.coalesce("near_keys", F.array().cast("array<string>")).alias("near_keys"))


def _payload_counts(msgs: DataFrame, by: list) -> DataFrame:
    """Messages per (group, payload text): the lookup then sees each payload
    once per group instead of once per message."""
    return msgs.groupBy(*by, "message").agg(F.count(F.lit(1)).alias("_n"))


def table_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """For every primary-key table key, how many 'input' messages carry it."""
    msgs = common.messages(spark, root).select(*POSITION, "message")
    hits = _payload_counts(msgs.where(F.col("message").isNotNull()), [])
    table = common.keyed(spark, root).select("message").where(F.col("message").isNotNull())
    return table.join(hits, "message", "left").select(
        "message", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("hits")
    )


def verdict_counts(msgs: DataFrame, keyed: DataFrame, by: list) -> DataFrame:
    """Messages per group and primary-key verdict, only for pairs that occur."""
    counts = _payload_counts(msgs, by)
    marked = mark_exists(counts, "message", keyed, "message")
    return marked.groupBy(*by, verdict("found").alias("verdict")).agg(
        F.sum("_n").cast("long").alias("messages")
    )


def verdict_counts_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key verdicts counted per partition of 'input'."""
    msgs = common.messages(spark, root).select(*POSITION, "message")
    return verdict_counts(msgs, common.keyed(spark, root), ["partition"])


def verdict_counts_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key verdicts counted per UTC hour of message time (late rows
    count in their own, earlier hour)."""
    msgs = common.messages(spark, root, columns=["timestamp"]).withColumn(
        "hour", utc_hour("timestamp")
    )
    return verdict_counts(msgs, common.keyed(spark, root), ["hour"])


def verdict_totals(spark: SparkSession, root: str) -> DataFrame:
    """Messages per verdict over the whole topic; both verdicts always appear."""
    msgs = common.messages(spark, root).select(*POSITION, "message")
    counts = verdict_counts(msgs, common.keyed(spark, root), [])
    labels = spark.createDataFrame([(MATCH,), (MISMATCH,)], "verdict string")
    return labels.join(counts, "verdict", "left").select(
        "verdict", F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages")
    )


def tag_rows(row, hit):
    """The mapping of :func:`lookup_map`: one output row per tag of the hit."""
    return F.transform(
        F.coalesce(hit["tags"], F.array().cast("array<string>")),
        lambda tag, i: F.struct(
            row["topic"].alias("topic"), row["partition"].alias("partition"),
            row["offset"].alias("offset"), i.alias("pos"), tag.alias("tag"),
        ),
    )


def lookup_map(spark: SparkSession, root: str) -> DataFrame:
    """Zero to many rows per message: one per tag of its primary-key row."""
    from relaymark.operators.lookup import map_lookup

    msgs = raw_messages(spark, root)
    table = common.keyed(spark, root).where(
        F.col("tags").isNotNull() & (F.size("tags") > 0)
    ).select("message", "tags")
    return map_lookup(msgs, "message", table, "message", tag_rows, salt_by=POSITION,
                      distinct_input=True)


def primary_key_read(spark: SparkSession, root: str) -> DataFrame:
    """The primary-key rows named by some 'input' payload, each once, as stored.

    Only the distinct payloads matter, so redelivered copies need no removal.
    """
    from relaymark.operators.lookup import fetch_rows

    msgs = common.messages(spark, root, distinct=False).select("message")
    return fetch_rows(common.keyed(spark, root), "message", msgs, "message").select(
        "message", "added_at", "tags"
    )


def wide_row_read(spark: SparkSession, root: str) -> DataFrame:
    """The present wide rows named by the UTF-8 bytes of some 'input' payload."""
    from relaymark.operators.lookup import fetch_rows

    msgs = common.messages(spark, root, distinct=False).select(utf8_bytes("message").alias("k"))
    table = stores.present_rows(common.wide(spark, root))
    return fetch_rows(table, "row_key", msgs, "k").select("row_key", "lookup", "meta")


def live_verdicts(msgs: DataFrame, snapshot: DataFrame, changes: DataFrame, **kw) -> DataFrame:
    """Each message judged against the primary-key table as it stood at the
    message's ``timestamp``."""
    from relaymark.operators.asof import (
        intervals_fit_broadcast, mark_present_at, presence_intervals)

    intervals = presence_intervals(snapshot, changes)
    if intervals_fit_broadcast(snapshot, changes):
        kw.setdefault("broadcast_intervals", True)
    return mark_present_at(msgs, "message", "timestamp", intervals, salt_by=POSITION, **kw)


def live_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every 'input' message against the table as changed up to its own time."""
    msgs = raw_messages(spark, root, ["timestamp"])
    marked = live_verdicts(msgs, common.keyed(spark, root), common.mutations(spark, root),
                           distinct_input=True)
    return marked.select(*POSITION, "message", verdict("found").alias("verdict"))


def verdict_changes(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publish a text's verdict only when it is new or has changed, while the table changes.

    Between two changes of a key its verdict stays the same, so only the first message of each such time
    can count. Messages are reduced to those before they are compared in order.
    """
    from relaymark.functions.records import to_records, wire
    from relaymark.operators.asof import as_of_join, state_ranges
    from relaymark.operators.numbering import with_neighbour
    from relaymark.session import run_folder

    output = output or f"{run_folder(spark, 'verdict_changes')}/out"
    ranges = state_ranges(common.keyed(spark, root), common.mutations(spark, root)).withColumn("since", F.col("valid_from"))
    judged = as_of_join(raw_messages(spark, root, ["timestamp"]), "message", "timestamp", ranges, ["present", "since"],
                        salt_by=POSITION, distinct_input=True)
    order = ["timestamp", "partition", "offset"]
    first = judged.groupBy("message", "since", verdict("present").alias("verdict")).agg(
        F.min(F.struct(*order, "topic")).alias("_first")).select("message", "verdict", "_first.*")
    compared = with_neighbour(first, order, ["message"], ["verdict"], step=-1, prefix="previous_")
    changed = compared.where("previous_verdict is null or verdict != previous_verdict").select(
        *POSITION, "timestamp", F.col("message").alias("key"), "verdict").checkpoint()
    wire(to_records(changed, F.col("key"), F.col("verdict"))).write.mode("errorifexists").parquet(output)
    return changed


def embedded_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored keys inside longer texts, such as notes around an account's token, which an exact lookup misses.

    Each distinct text is searched once, and its keys then go to all of its messages. The messages are joined by
    the digest of their text, so that long notes are not sent again.
    """
    from relaymark.operators.lookup import lookup_rows
    from relaymark.operators.substrings import keys_within, text_digest

    keys = common.keyed(spark, root).where(F.col("message").isNotNull()).select(F.col("message").alias("key"))
    msgs = raw_messages(spark, root).where(F.col("message").isNotNull())
    texts = msgs.select("message").distinct().join(keys, F.col("message") == F.col("key"), "left_anti")
    held = keys_within(texts, keys).groupBy("text").agg(F.collect_list("key").alias("keys"))
    found = lookup_rows(msgs.select(*POSITION, text_digest("message").alias("text")), "text", held, "text", ["keys"],
                        salt_by=POSITION, distinct_input=True)
    return found.select(*POSITION, F.explode("keys").alias("key"))


def ordered_verdicts_to(spark: SparkSession, root: str, output: str) -> str:
    """Primary-key verdicts written in offset order within each source partition.

    ``seq`` is the message's 0-based place in its partition.  The rows are
    range-partitioned by (topic, partition, offset) and sorted inside each
    file, so reading the files of a partition in name order gives offset
    order, while a large partition is still spread over several writers.
    """
    from relaymark.operators.numbering import dense_index

    msgs = raw_messages(spark, root)
    marked = keyed_found(msgs, common.keyed(spark, root), distinct_input=True)
    out = dense_index(
        marked.select(*POSITION, verdict("found").alias("verdict")),
        ["offset"], name="seq", group=["topic", "partition"],
    )
    # dense_index leaves the rows range-partitioned and sorted by
    # (topic, partition, offset); the sort below is then a no-op that only
    # makes the order explicit, and part files follow the ranges in order.
    out.sortWithinPartitions("topic", "partition", "offset").write.mode(
        "errorifexists").parquet(output)
    return output


def ordered_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key verdicts with their place in the partition, written in offset order."""
    from relaymark.session import run_folder

    path = ordered_verdicts_to(spark, root, run_folder(spark, "ordered_verdicts") + "/out")
    return spark.read.parquet(path).select(*POSITION, "verdict", "seq")


def rebalance(spark: SparkSession, root: str, tasks: int = 64) -> DataFrame:
    """'input' messages spread round-robin over ``tasks`` tasks, rows unchanged."""
    from relaymark.operators.transforms import rebalance as spread

    msgs = common.messages(spark, root, columns=["timestamp"])
    return spread(msgs, tasks).select(*POSITION, "timestamp", "message")


class KeyedStoreProbe(RecordMapper):
    """User code that looks payloads up in the primary-key store itself.

    It takes the keys of the task's share of the store once and answers all
    batches of the task from them.
    """

    def setup(self) -> None:
        self._keys = pa.array([], pa.string())

    def open(self, share: pa.Table) -> None:
        self._keys = share.column("message")

    def process(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pc.is_in(batch.column("message"), value_set=self._keys)
        labels = pc.if_else(found, MATCH, MISMATCH)
        return batch.select(POSITION).append_column("verdict", labels)

    def teardown(self) -> None:
        self._keys = None


def map_records(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key verdicts computed by user code that opens its part of the store once per task."""
    msgs = common.messages(spark, root, distinct=False).select(*POSITION, "message")
    keys = common.keyed(spark, root).select("message")
    schema = "topic string, partition int, offset bigint, verdict string"
    return map_with_store(msgs, "message", keys, "message", KeyedStoreProbe(), schema, salt_by=POSITION)
