"""Every version of every key of the primary-key table, with the time it was valid.

The history is worked out from a snapshot of the table and its change log. Of a key's changes at one instant
only the last one written counts. Each ``INSERT`` starts a version, and the key's next change of either kind ends
it. The versions that no change has ended are the table after the whole log.

A table merged from the log no longer tells what it held before. The history does, so it is published beside the
merged table, and :func:`recorded_changes` turns it back into changes: later ones can be added, and messages
older than the merge are still judged by the table of their own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaymark.operators.asof import DELETE, INSERT, MUTATION_SCHEMA, as_of_join, valid_mutations
from relaymark.operators.numbering import index_within, with_neighbour
from relaymark.sources import stores

HISTORY_SCHEMA = T.StructType([
    T.StructField("message", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("initial", T.BooleanType()),
])
#: Folder of a published table that holds the history of each of its versions.
FOLDER = "_history"


def key_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version: ``message``, ``version`` (from 0), ``valid_from``, ``valid_to``, ``tags``, ``initial``.

    ``initial`` marks versions that come from the snapshot, whose ``valid_from`` may be null. Keys that the log never
    names take no part in the ordering; only the log's own rows and the snapshot rows that they change do.
    """
    change = F.max_by(F.struct("op", "tags"), "mutation_id").alias("_c")
    counting = valid_mutations(changes).groupBy("message", "applied_at").agg(change)
    counting = counting.select("message", F.col("applied_at").alias("valid_from"), "_c.tags", F.lit(False).alias("initial"), "_c.op")
    named = counting.select("message").distinct().withColumn("_named", F.lit(True))
    first = snapshot.select("message", F.col("added_at").alias("valid_from"), "tags", F.lit(True).alias("initial")).join(named, "message", "left")
    events = first.where("_named").drop("_named").withColumn("op", F.lit(INSERT)).unionByName(counting).withColumn("_later", ~F.col("initial"))
    order = ["_later", "valid_from"]
    ended = with_neighbour(events, order, ["message"], ["valid_from"]).withColumnRenamed("next_valid_from", "valid_to")
    versions = index_within(ended.where(F.col("op") == INSERT), order, "message", "version")
    unnamed = first.where("_named is null").withColumns({"version": F.lit(0), "valid_to": F.lit(None).cast("timestamp")})
    columns = [F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA]
    return versions.select(columns).unionByName(unnamed.select(columns))


def table_now(history: DataFrame) -> DataFrame:
    """The table after all changes, in the layout of the primary-key table."""
    return history.where("valid_to is null").select("message", F.col("valid_from").alias("added_at"), "tags")


def first_table(history: DataFrame) -> DataFrame:
    """The snapshot that the history started from."""
    return history.where("initial").select("message", F.col("valid_from").alias("added_at"), "tags")


def recorded_changes(history: DataFrame) -> DataFrame:
    """The changes that the history tells of, in the layout of the change log.

    Their ids are negative, so the log's own rows of the same key and instant go before them, and the start of a
    version goes before the end of the one it replaced. Deletes of absent keys left no trace.
    """
    row = lambda id_, at, op, tags: F.struct(F.lit(id_).cast("long").alias("mutation_id"), F.col(at).alias("applied_at"), F.lit(op).alias("op"), "message", tags.alias("tags"))
    started = F.when(~F.col("initial"), row(-1, "valid_from", INSERT, F.col("tags")))
    ended = F.when(F.col("valid_to").isNotNull(), row(-2, "valid_to", DELETE, F.lit(None).cast("array<string>")))
    return history.select(F.explode(F.array_compact(F.array(started, ended))).alias("c")).select("c.*")


def publish(spark: SparkSession, history: DataFrame, table_dir: str) -> str:
    """Write the table as it stands after all changes as the next version, its history first; return its path."""
    versions = stores.list_versions(spark, table_dir)
    beside = f"{table_dir}/{FOLDER}/v={versions[-1] + 1 if versions else 0}"
    history.write.mode("overwrite").parquet(beside)  # a history whose table was never finished is replaced
    return stores.write_version(table_now(spark.read.schema(HISTORY_SCHEMA).parquet(beside)), table_dir, key="message")


def table_and_changes(spark: SparkSession, table_dir: str, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A snapshot and the changes since then, from which the table at any time follows.

    For a table merged from the log they come from its history, and ``log`` adds what it has not seen yet. Any
    other table is itself the snapshot.
    """
    path = stores.table_path(spark, table_dir)
    parent, _, name = path.rpartition("/")
    if not stores.folder_exists(spark, f"{parent}/{FOLDER}/{name}"):
        return stores.read_keyed(spark, path), log
    history = spark.read.schema(HISTORY_SCHEMA).parquet(f"{parent}/{FOLDER}/{name}")
    return first_table(history), recorded_changes(history).unionByName(log.select(MUTATION_SCHEMA.fieldNames()))


def mark_next_presence(df: DataFrame, key: str, at: str, history: DataFrame, found: str = "found", matched_at: str = "matched_at", **join) -> DataFrame:
    """Add whether ``key`` is in the table at time ``at``, and if not, when it is next (null: never, or null key).

    Time is cut where versions start, so every row meets one stretch of its key: it ends with the next version,
    and the key is absent in it from the version's own end. Before a key's first version it is absent as well.
    """
    later = with_neighbour(history, ["version"], ["message"], ["valid_from"])
    stretch = lambda begin, end, gone: F.struct(begin.alias("valid_from"), end.alias("valid_to"), gone.alias("_gone"), end.alias("_next"))
    never, start = F.lit(None).cast("timestamp"), F.col("valid_from")
    own = stretch(F.when(~F.col("initial"), start), F.col("next_valid_from"), F.col("valid_to"))
    before = F.when((F.col("version") == 0) & ~F.col("initial"), stretch(never, start, F.lit("0001-01-01").cast("timestamp")))
    stretches = later.select("message", F.explode(F.array_compact(F.array(own, before))).alias("s")).select("message", "s.*", F.lit(True).alias("_known"))
    joined = as_of_join(df, key, at, stretches, ["_gone", "_next", "_known"], **join)
    there = F.coalesce(F.col("_known") & (F.col("_gone").isNull() | (F.col(at) < F.col("_gone"))), F.lit(False))
    return joined.withColumn(found, there).withColumn(matched_at, F.when(~F.col(found), F.col("_next"))).drop("_gone", "_next", "_known")
