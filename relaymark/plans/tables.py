"""Jobs that build, check and maintain the lookup stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.functions.codec import utf8_bytes
from relaymark.operators import asof, history
from relaymark.operators.numbering import dense_index
from relaymark.plans import common
from relaymark.session import run_folder
from relaymark.sources import stores

# The instant of the point-in-time read job.
STATE_INSTANT = dt.datetime(2026, 5, 7, 12, 0, 0, tzinfo=dt.timezone.utc)
# Keys tagged with this exact element are left out of the wide-table load.
FROZEN_TAG = "frozen"


def empty_wide_rows(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows without a single cell; lookups treat them as absent."""
    return stores.empty_rows(common.wide(spark, root))


def store_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Keys (as bytes) present in exactly one of the two stores.

    A full outer join of the two distinct key sets; each key occurs at most
    once per side, so no key can skew the join.
    """
    w = stores.wide_keys(common.wide(spark, root)).select(
        F.col("row_key").alias("key")).distinct().withColumn("_w", F.lit(True))
    k = common.keyed(spark, root).where(F.col("message").isNotNull()).select(
        utf8_bytes("message").alias("key")).distinct().withColumn("_k", F.lit(True))
    both = w.join(k, "key", "full_outer")
    return both.select(
        "key",
        F.col("_w").isNotNull().alias("in_wide"),
        F.col("_k").isNotNull().alias("in_keyed"),
    ).where(F.col("in_wide") != F.col("in_keyed"))


def mutation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Change-log rows that cannot be applied, with the reason."""
    return asof.invalid_mutations(common.mutations(spark, root))


def keyed_state_as_of(spark: SparkSession, root: str, instant=STATE_INSTANT) -> DataFrame:
    """The primary-key table as it stood at ``instant``."""
    return asof.state_at(common.keyed(spark, root), common.mutations(spark, root), instant)


def keyed_table_merge_to(spark: SparkSession, root: str, table_dir: str, quarantine: str) -> str:
    """Apply the change log to the snapshot and publish the result.

    The table is the newest version under ``table_dir`` (the snapshot in
    ``root`` when there is none yet).  Invalid changes go to
    ``quarantine``; the merged table becomes the next version, in place of
    the old one: readers switch to it once it is complete, and the old
    version stays readable for scans already running.  The history of
    all keys is published beside it, so that lookups can still judge messages
    from before the merge.  Returns the new version's path.
    """
    changes = common.mutations(spark, root)
    asof.invalid_mutations(changes).write.mode("errorifexists").parquet(quarantine)
    current = table_dir if stores.list_versions(spark, table_dir) else common.table_path(root, "lookup_keys")
    return history.publish(spark, history.key_history(*history.table_and_changes(spark, current, changes)), table_dir)


def keyed_table_merge(spark: SparkSession, root: str) -> DataFrame:
    """The primary-key table after the change log, published as a new version."""
    run = run_folder(spark, "keyed_table_merge")
    keyed_table_merge_to(spark, root, f"{run}/lookup_keys", f"{run}/quarantine")
    return stores.read_latest(spark, f"{run}/lookup_keys", stores.KEYED_SCHEMA)


def key_history_to(spark: SparkSession, root: str, table_dir: str) -> str:
    """Write every version of every key with its validity period as the next version of a table.

    Returns its path.
    """
    known = history.table_and_changes(spark, common.table_path(root, "lookup_keys"), common.mutations(spark, root))
    return stores.write_version(history.key_history(*known), table_dir, key="message")


def key_history(spark: SparkSession, root: str) -> DataFrame:
    """The full history of the primary-key table."""
    path = key_history_to(spark, root, f"{run_folder(spark, 'key_history')}/key_history")
    return spark.read.schema(history.HISTORY_SCHEMA).parquet(path).drop("initial")


def distinct_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct non-null 'input' text (the empty text is a key).

    Copies carry the same text, so they need no removal first: one
    aggregate by text, whose map-side partial results collapse repeats.
    """
    msgs = common.messages(spark, root, distinct=False).select("message")
    return msgs.where(F.col("message").isNotNull()).distinct()


def lookup_table_load_to(spark: SparkSession, root: str, table_dir: str) -> str:
    """Load the primary-key table from the stream's payloads, one row per text.

    The new keys are written over the newest version of ``table_dir``:
    writing an existing key again replaces its row.  Returns the new
    version's path.
    """
    new = distinct_payloads(spark, root).select(
        "message",
        F.lit(None).cast("timestamp").alias("added_at"),
        F.lit(None).cast("array<string>").alias("tags"),
    )
    current = stores.read_latest(spark, table_dir, stores.KEYED_SCHEMA)
    return stores.write_version(stores.upsert(current, new, "message"), table_dir, key="message")


def lookup_table_load(spark: SparkSession, root: str) -> DataFrame:
    """A primary-key table loaded from the distinct payloads of 'input'."""
    run = run_folder(spark, "lookup_table_load")
    lookup_table_load_to(spark, root, f"{run}/lookup_keys")
    return stores.read_latest(spark, f"{run}/lookup_keys", stores.KEYED_SCHEMA).select("message")


def wide_rows_from_keyed(keyed: DataFrame) -> DataFrame:
    """Wide rows for the kept keys: ``row_key`` and a gap-free ``dkkey`` counter.

    A key is kept unless its tags hold the exact element ``frozen`` (null
    tags, empty tags and null elements do not count as ``frozen``).  The
    counter is the key's 0-based rank in byte order of ``row_key``, as
    decimal ASCII text.
    """
    kept = keyed.where(
        F.col("message").isNotNull()
        & ~F.coalesce(F.array_contains(F.col("tags"), FROZEN_TAG), F.lit(False))
    ).select(utf8_bytes("message").alias("row_key")).distinct()
    ranked = dense_index(kept, ["row_key"], "_rank")
    return ranked.select("row_key", F.encode(F.col("_rank").cast("string"), "UTF-8").alias("dkkey"))


def wide_table_load_to(spark: SparkSession, root: str, table_dir: str) -> str:
    """Publish the wide table derived from the primary-key table as a new version."""
    rows = wide_rows_from_keyed(common.keyed(spark, root))
    current = stores.read_latest(
        spark, table_dir, "row_key binary, dkkey binary")
    return stores.write_version(stores.upsert(current, rows, "row_key"), table_dir, key="row_key")


def wide_table_load(spark: SparkSession, root: str) -> DataFrame:
    """The wide table loaded from the kept primary-key rows with a gap-free counter."""
    run = run_folder(spark, "wide_table_load")
    wide_table_load_to(spark, root, f"{run}/wide_lookup")
    return stores.read_latest(spark, f"{run}/wide_lookup", "row_key binary, dkkey binary")
