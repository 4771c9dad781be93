"""The primary-key table as it stands at any instant.

The store starts the week as a snapshot (``lookup_keys``) and then applies
a change log (``lookup_mutations``): ``INSERT`` writes or overwrites a key,
``DELETE`` removes it.  Op names compare without case; any other op, or a
change without a key, cannot be applied and is quarantined.  Changes logged
twice are identical rows and count once.

The state of key ``k`` at instant ``t`` is decided by its last valid change
with ``applied_at <= t`` (ties: the larger ``mutation_id``); a key without
such a change keeps its snapshot state.  Three uses:

* :func:`state_at` - the whole table at one instant (a point-in-time read);
* :func:`merge_changes` - the table after the whole log (a compaction);
* :func:`presence_intervals` + :func:`mark_present_at` - an as-of lookup
  that judges every message against the table as it stood at the message's
  own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaymark.operators.skew import ROWS_PER_TASK, rows_fit_broadcast, salted_join
from relaymark.session import shared_root
from relaymark.sources.stores import table_path

MUTATION_SCHEMA = T.StructType(
    [
        T.StructField("mutation_id", T.LongType()),
        T.StructField("applied_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

# A key with more ranges than this is looked up by key and time bucket.
RANGES_PER_BUCKET = 256

# The op names a change may carry, compared without case.
INSERT = "INSERT"
DELETE = "DELETE"


def read_mutations(spark: SparkSession, path: str) -> DataFrame:
    """The change log; a folder without data files is an error, not an empty log."""
    return spark.read.schema(MUTATION_SCHEMA).parquet(table_path(spark, path))


def _distinct(m: DataFrame) -> DataFrame:
    return m.select(*MUTATION_SCHEMA.fieldNames()).distinct()


def invalid_reason() -> Column:
    """'bad_op' for an op other than INSERT/DELETE, else 'null_message' for a
    change without a key, else null."""
    op = F.upper(F.col("op"))
    return F.when(op.isNull() | ~op.isin(INSERT, DELETE), F.lit("bad_op")).when(
        F.col("message").isNull(), F.lit("null_message")
    )


def invalid_mutations(m: DataFrame) -> DataFrame:
    """Changes that cannot be applied, once each, with their ``reason``."""
    return (
        _distinct(m)
        .withColumn("reason", invalid_reason())
        .where(F.col("reason").isNotNull())
        .select("mutation_id", "applied_at", "op", "message", "reason")
    )


def valid_mutations(m: DataFrame) -> DataFrame:
    """Applicable changes, once each, with ``op`` upper-cased."""
    return (
        _distinct(m)
        .where(invalid_reason().isNull())
        .withColumn("op", F.upper(F.col("op")))
    )


def deciding_changes(m: DataFrame, instant=None) -> DataFrame:
    """Per key, the valid change that decides its state at ``instant`` (None: end of log).

    One aggregate with map-side partial results: the maximum of
    ``(applied_at, mutation_id)`` per key.  A key changed many times is
    reduced within each map task before the shuffle.
    """
    v = valid_mutations(m)
    if instant is not None:
        v = v.where(F.col("applied_at") <= F.lit(instant).cast("timestamp"))
    last = F.max_by(
        F.struct("op", "tags", "applied_at"), F.struct("applied_at", "mutation_id")
    )
    return v.groupBy("message").agg(last.alias("_d")).select(
        "message",
        F.col("_d.op").alias("op"),
        F.col("_d.applied_at").alias("applied_at"),
        F.col("_d.tags").alias("tags"),
    )


def state_at(snapshot: DataFrame, m: DataFrame, instant=None) -> DataFrame:
    """Rows ``message, added_at, tags`` present at ``instant`` (None: after the log).

    A key decided by an INSERT takes that change's time as ``added_at`` and
    its tags; a key decided by a DELETE is absent; other keys keep their
    snapshot row.
    """
    decided = deciding_changes(m, instant)
    kept = snapshot.select("message", "added_at", "tags").join(
        decided.select("message"), "message", "left_anti"
    )
    inserted = decided.where(F.col("op") == INSERT).select(
        "message", F.col("applied_at").alias("added_at"), "tags"
    )
    return kept.unionByName(inserted)


def merge_changes(snapshot: DataFrame, m: DataFrame) -> DataFrame:
    """The table after applying the whole change log to the snapshot."""
    return state_at(snapshot, m, None)


def presence_intervals(snapshot: DataFrame, m: DataFrame) -> DataFrame:
    """Half-open time ranges ``[valid_from, valid_to)`` in which a key is present.

    Columns ``message, valid_from, valid_to``; null means unbounded.  Each
    INSERT opens a range that the key's next valid change closes; a snapshot
    key is present from the start until its first valid change.  Ranges of
    one key never overlap, so an as-of probe matches at most one of them.
    The next change of a key is found by numbering all changes in (key,
    time) order and joining each to the next number, so a key changed very
    often is still spread over many tasks.
    """
    from relaymark.operators.numbering import with_neighbour

    v = valid_mutations(m).select("message", "applied_at", "mutation_id", "op")
    changes = with_neighbour(
        v, ["applied_at", "mutation_id"], ["message"], ["applied_at"], step=1, prefix="next_"
    ).withColumnRenamed("next_applied_at", "valid_to")
    inserted = changes.where(F.col("op") == INSERT).select(
        "message", F.col("applied_at").alias("valid_from"), "valid_to"
    )
    first_change = v.groupBy("message").agg(F.min("applied_at").alias("valid_to"))
    initial = (
        snapshot.select("message")
        .where(F.col("message").isNotNull())
        .distinct()
        .join(first_change, "message", "left")
        .select("message", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    )
    return initial.unionByName(inserted).where(
        F.col("valid_to").isNull()
        | F.col("valid_from").isNull()
        | (F.col("valid_from") < F.col("valid_to"))
    )


def state_ranges(snapshot: DataFrame, m: DataFrame) -> DataFrame:
    """For every key of the snapshot or the log, time ranges without gaps in which it is ``present`` or not.

    Columns ``message, valid_from, valid_to, present``; null means unbounded. A new range starts with every change.
    """
    from relaymark.operators.numbering import with_neighbour

    v = valid_mutations(m).select("message", "applied_at", "mutation_id", "op")
    changes = with_neighbour(v, ["applied_at", "mutation_id"], ["message"], ["applied_at"]).select(
        "message", F.col("applied_at").alias("valid_from"), F.col("next_applied_at").alias("valid_to"), (F.col("op") == INSERT).alias("present"))
    held = snapshot.where(F.col("message").isNotNull()).select("message", F.lit(None).cast("timestamp").alias("at"), F.lit(True).alias("held"))
    first = held.unionByName(v.select("message", F.col("applied_at").alias("at"), F.lit(False).alias("held"))).groupBy("message").agg(
        F.min("at").alias("valid_to"), F.max("held").alias("present"))
    ranges = first.withColumn("valid_from", F.lit(None).cast("timestamp")).unionByName(changes)
    return ranges.where("valid_from is null or valid_to is null or valid_from < valid_to")


def intervals_fit_broadcast(snapshot: DataFrame, m: DataFrame) -> bool:
    """True when the presence ranges are provably small enough to broadcast.

    Every range comes from one snapshot key or one change, so the key and
    two timestamps of those input rows bound the ranges' size; that bound
    is checked against the broadcast threshold with the scans' estimates.
    """
    from relaymark.operators.skew import fits_broadcast

    ts = F.lit(None).cast("timestamp")
    bound = snapshot.select("message", ts.alias("a"), ts.alias("b")).unionByName(
        m.select("message", F.col("applied_at").alias("a"), F.col("applied_at").alias("b")))
    return fits_broadcast(bound)


def busy_keys(ranges: DataFrame, per_bucket: int) -> DataFrame:
    """Keys with more than ``per_bucket`` ranges, and time buckets for them.

    ``_low`` and ``_high`` are the key's first and last change in
    microseconds, and ``_width`` is the length of a bucket, chosen so that
    one holds about ``per_bucket`` of the key's ranges.
    """
    low = F.unix_micros(F.coalesce("valid_from", "valid_to"))
    high = F.unix_micros(F.coalesce("valid_to", "valid_from"))
    return (
        ranges.groupBy(F.col("message").alias("_busy"))
        .agg(F.min(low).alias("_low"), F.max(high).alias("_high"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > per_bucket)
        .select("_busy", "_low", "_high",
                (F.floor((F.col("_high") - F.col("_low")) * F.lit(per_bucket) / F.col("_n")) + 1).alias("_width"))
    )


def _bucket(at: Column) -> Column:
    """The bucket of a time; times outside the key's changes count to the outermost ones."""
    clipped = F.greatest(F.col("_low"), F.least(F.col("_high"), F.unix_micros(at)))
    return F.coalesce(F.floor((clipped - F.col("_low")) / F.col("_width")), F.lit(0)).cast("long")


def as_of_join(
    df: DataFrame,
    key: str,
    at: str,
    ranges: DataFrame,
    columns: list[str],
    salt_by: list[str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    distinct_input: bool = False,
    broadcast_ranges: bool | None = None,
    per_bucket: int = RANGES_PER_BUCKET,
) -> DataFrame:
    """Add ``columns`` of the range of ``key`` that holds time ``at`` (nulls: none does).

    ``ranges`` has ``message``, ``valid_from`` (inclusive) and ``valid_to``
    (exclusive); null means unbounded, and ranges of one key must not
    overlap. The rows join on the key, and frequent keys are salted when
    ``salt_by`` names the columns that tell their rows apart. A key with many
    ranges is joined on time buckets as well, so a row meets about
    ``per_bucket`` ranges at most, unless changes crowd into one bucket.
    ``broadcast_ranges`` True broadcasts the ranges (the caller has bounded
    their size), False never does, None decides by the optimizer's estimate.
    """
    right = ranges.select(
        F.col("message").alias("_ik"), F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"), *columns)
    t, k = F.col(at), F.col(key)
    cond = (F.col("_vf").isNull() | (t >= F.col("_vf"))) & (F.col("_vt").isNull() | (t < F.col("_vt")))
    shared_root(df.sparkSession)
    busy = busy_keys(ranges, per_bucket).checkpoint()  # fewer than one row for every per_bucket ranges
    if not busy.isEmpty():
        helpers = busy.columns
        busy = F.broadcast(busy) if rows_fit_broadcast(busy) else busy
        df = df.join(busy, k == F.col("_busy"), "left").withColumn("_at", _bucket(t)).drop(*helpers)
        first, last = _bucket(F.coalesce("_vf", F.timestamp_micros("_low"))), _bucket(F.coalesce("_vt", F.timestamp_micros("_high")))
        right = right.join(busy, F.col("_ik") == F.col("_busy"), "left").withColumn(
            "_in", F.explode(F.sequence(first, last))).drop(*helpers)
        cond = cond & (F.col("_at") == F.col("_in"))
    if salt_by or broadcast_ranges:
        joined = salted_join(df, right, k, F.col("_ik"), "left", salt_by, cond, rows_per_task,
                             distinct_left=distinct_input, broadcast_right=broadcast_ranges)
    else:
        joined = df.join(right, (k == F.col("_ik")) & cond, "left")
    return joined.drop("_ik", "_vf", "_vt", "_at", "_in")


def mark_present_at(
    df: DataFrame,
    key: str,
    at: str,
    intervals: DataFrame,
    found: str = "found",
    broadcast_intervals: bool | None = None,
    **join,
) -> DataFrame:
    """Add boolean ``found``: was ``key`` present in the table at time ``at``?

    ``join`` goes to :func:`as_of_join`; see :func:`intervals_fit_broadcast`
    for a bound on the size of the intervals.
    """
    ranges = intervals.withColumn("_hit", F.lit(True))
    joined = as_of_join(df, key, at, ranges, ["_hit"], broadcast_ranges=broadcast_intervals, **join)
    return joined.withColumn(found, F.col("_hit").isNotNull()).drop("_hit")
