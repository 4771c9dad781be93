"""Joins that stay balanced when one key holds a large share of the rows.

A message log is dominated by a few payloads (a heartbeat, busy accounts).
A plain shuffle join sends every row of a key to one task, so a key with a
third of the rows makes one task do a third of the work.  ``salted_join``
finds the frequent keys first, with one aggregate whose map-side partial
counts collapse repeats, and spreads each of them over enough tasks:

* left rows of a frequent key get a salt ``0..n-1`` from a hash of columns
  that differ between its rows (the log position), where ``n`` is the key's
  row count divided by ``rows_per_task``;
* right rows of that key are repeated once per salt;
* the join is on ``(key, salt)``.

Only the key's 64-bit hash and its salt count are broadcast, at most
one row for every ``rows_per_task`` rows of the left side (about 64 MB for 10^12 rows).  A
hash collision merely salts a rare key too, which changes no result.  Null
keys hash to the seed, so a frequent null key is spread like any other; it
never matches.

``distinct_left`` fuses duplicate removal into the join's shuffle: when the
left rows may hold identical copies (a record delivered twice), the salt
depends only on row values, so copies get the same key and salt and meet in
the same task.  The left side is then shuffled once, by ``(key, salt)``,
and copies are dropped there, instead of a first shuffle by position to
remove copies and a second one by key for the join.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is split over several tasks.
ROWS_PER_TASK = 250_000

# A join's shuffle gets so many partitions that each holds about this many bytes of rows, before compression.
TASK_BYTES = 64 << 20


def key_hash(c: Column) -> Column:
    return F.xxhash64(c)


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30}


def broadcast_limit(spark) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes (-1: never broadcast)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b").strip().lower()
    m = re.fullmatch(r"(-?\d+)\s*([a-z]*)", raw)
    if not m or m.group(2) not in _UNITS:
        return -1
    return int(m.group(1)) * _UNITS[m.group(2)]


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes - the figure Spark
    compares with the broadcast threshold - or None when unknown."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    except Exception:
        return None


def rows_fit_broadcast(df: DataFrame, row_bytes: int = 128) -> bool:
    """True when ``df`` has few enough rows of about ``row_bytes`` bytes to
    fit the broadcast threshold, counted exactly up to that bound.

    For small derived tables (metadata such as start positions) whose
    optimizer estimate is far too high; the count stops at the bound, so it
    never costs more than reading that many rows after ``df`` is computed.
    Give it a materialized (checkpointed) ``df`` so the count does not
    recompute the plan.
    """
    limit = broadcast_limit(df.sparkSession)
    if limit < 0:
        return False
    max_rows = max(1, limit // row_bytes)
    return df.limit(max_rows + 1).count() <= max_rows


def fits_broadcast(df: DataFrame) -> bool:
    """True when the size estimate of ``df`` is within the broadcast threshold."""
    limit = broadcast_limit(df.sparkSession)
    size = estimated_bytes(df)
    return limit >= 0 and size is not None and size <= limit


def row_bytes(df: DataFrame) -> Column:
    """About the bytes of a row in memory: its texts and binary values, and a fixed share for the rest."""
    size = F.lit(64 + 16 * len(df.columns)).cast("long")
    for field in df.schema:
        if field.dataType.typeName() in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
    return size


def shuffle_tasks(spark, size: int | None) -> int:
    """Partitions for a shuffle of ``size`` bytes of rows, at least one for each core.

    Spark joins small partitions by their compressed size. Rows that compress well, such as millions of equal
    payloads, then fill a task's memory, so the number is set by what the rows take up when they are read.
    """
    return max(spark.sparkContext.defaultParallelism, -(-(size or 0) // TASK_BYTES))


def key_counts(df: DataFrame, key: Column) -> DataFrame:
    """Rows ``_n`` and their bytes ``_size`` for each key hash ``_kh``."""
    return df.groupBy(key_hash(key).alias("_kh")).agg(F.count(F.lit(1)).alias("_n"), F.sum(row_bytes(df)).alias("_size"))


def _salts(rows_per_task: int) -> Column:
    return F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_ns")


def frequent_keys(
    df: DataFrame,
    key: Column,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Hashes of the keys with more than ``rows_per_task`` rows, with a salt count.

    Columns ``_kh`` (xxhash64 of the key) and ``_ns`` (number of salts).  Fewer than one row for every
    ``rows_per_task`` rows of ``df`` can pass, so the result can be broadcast.
    """
    return key_counts(df, key).where(F.col("_n") > rows_per_task).select("_kh", _salts(rows_per_task))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    how: str,
    salt_by: list[str] | None,
    condition: Column | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    right_hint: str | None = None,
    distinct_left: bool = False,
    distinct_right: bool = False,
    broadcast_right: bool | None = None,
) -> DataFrame:
    """Join ``left`` and ``right`` on ``left_key == right_key`` (and ``condition``).

    ``how`` is ``inner`` or ``left``; ``left`` is the large, skewed side.
    ``salt_by`` names left columns whose hash spreads the rows of one key
    (for messages, the log position).  ``right_hint`` is a join hint for the
    salted right side, e.g. ``shuffle_merge`` to forbid broadcasting a
    large table.  ``distinct_left`` / ``distinct_right`` drop identical
    rows of a side inside the join's shuffle.  The result has the columns of
    both sides, without helper columns.

    ``broadcast_right`` True broadcasts the right side (the caller has
    bounded its size), False never does, and None (the default) broadcasts
    it when its size estimate is within the broadcast threshold and no hint
    says otherwise.  A broadcast join cannot be skewed, so it needs no
    salting and no frequent-key count.
    """
    if broadcast_right is None:
        broadcast_right = right_hint is None and fits_broadcast(right)
    spark = left.sparkSession
    if broadcast_right:
        small = right.distinct() if distinct_right else right
        big = left
        if distinct_left:
            size = left.agg(F.sum(row_bytes(left))).first()[0]
            big = left.repartition(shuffle_tasks(spark, size), *(salt_by or left.columns)).distinct()
        cond = left_key == right_key
        if condition is not None:
            cond = cond & condition
        return big.join(F.broadcast(small), cond, how)

    frequent = F.when(F.col("_n") > rows_per_task, F.struct("_kh", _salts(rows_per_task)))
    few, size = key_counts(left, left_key).agg(F.collect_list(frequent), F.sum("_size")).first()
    hot = F.broadcast(spark.createDataFrame(few, "_kh long, _ns int"))
    tasks = shuffle_tasks(spark, size)

    lsalted = left.join(hot, key_hash(left_key) == F.col("_kh"), "left")
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.col("_ns").cast("long"))
    lsalted = lsalted.withColumn(
        "_ls", F.when(F.col("_ns").isNotNull(), spread).otherwise(F.lit(0).cast("long"))
    ).drop("_kh", "_ns")

    rsalted = (
        right.join(hot, key_hash(right_key) == F.col("_kh"), "left")
        .withColumn(
            "_rs",
            F.explode(
                F.when(
                    F.col("_ns").isNotNull(),
                    F.sequence(F.lit(0).cast("long"), (F.col("_ns") - 1).cast("long")),
                ).otherwise(F.array(F.lit(0).cast("long")))
            ),
        )
        .drop("_kh", "_ns")
    )
    if distinct_right:
        rsalted = rsalted.withColumn("_rk", right_key).repartition(tasks, "_rk", "_rs").distinct()
        right_key = F.col("_rk")
    if right_hint:
        rsalted = rsalted.hint(right_hint)
    if distinct_left:
        lsalted = lsalted.withColumn("_lk", left_key).repartition(tasks, "_lk", "_ls").distinct()
        left_key = F.col("_lk")
    cond = (left_key == right_key) & (F.col("_ls") == F.col("_rs"))
    if condition is not None:
        cond = cond & condition
    return lsalted.join(rsalted, cond, how).drop("_ls", "_rs", "_lk", "_rk")
