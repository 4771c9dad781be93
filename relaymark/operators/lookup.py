"""Existence lookups of messages in keyed tables.

``mark_exists`` is a mark join: every input row is kept and gains a boolean
``found`` telling whether the table holds its key.  It is neither a semi
join (misses are kept) nor an anti join.  The table side is reduced to its
distinct keys, so a table holding a key twice still yields one row per
message.  The table is broadcast only behind a size check - the
optimizer's estimate against ``spark.sql.autoBroadcastJoinThreshold``, or a
bound the caller proves - and otherwise both sides are shuffled, with
frequent payloads on the message side spread over several tasks by
:func:`relaymark.operators.skew.salted_join`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaymark.operators.skew import ROWS_PER_TASK, salted_join


# Longest key that is sent in a filter, in characters or bytes.
LITERAL_LENGTH = 1000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_keys(table: DataFrame, key: str | Column, alias: str = "_k") -> DataFrame:
    """Distinct non-null keys of a table, as column ``alias``."""
    return table.select(_col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def mark_exists(
    df: DataFrame,
    key: str | Column,
    table: DataFrame,
    table_key: str | Column,
    found: str = "found",
    salt_by: list[str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    shuffle_table: bool = False,
    distinct_input: bool = False,
    broadcast_table: bool | None = None,
) -> DataFrame:
    """Add boolean ``found``: does ``table`` hold this row's ``key``?

    Keys compare exactly (text by code points, binary by bytes); a null key
    is never found.  ``salt_by`` turns on the frequent-key split: name the
    columns that tell the rows of one key apart (the log position).  Leave it
    out for input that holds each key only a few times, such as rows already
    aggregated by key.  ``shuffle_table`` forbids broadcasting the table, for
    tables known to be large.  ``distinct_input`` (with ``salt_by``) says
    that ``df`` may hold identical copies of a row; they are dropped inside
    the join's shuffle, so the input is shuffled once.  ``broadcast_table``
    True broadcasts the table's keys (the caller has bounded their size,
    as for a table narrowed to one batch's keys), None lets the size
    estimate decide.
    """
    hint = "shuffle_merge" if shuffle_table else None
    k = _col(key)
    if salt_by:
        keys = (table.select(_col(table_key).alias("_k")).where(F.col("_k").isNotNull())
                .withColumn("_hit", F.lit(True)))
        joined = salted_join(
            df, keys, k, F.col("_k"), "left", salt_by,
            rows_per_task=rows_per_task, right_hint=hint,
            distinct_left=distinct_input, distinct_right=True,
            broadcast_right=False if shuffle_table else broadcast_table,
        )
    else:
        # Catalyst makes the same size check here when broadcast_table is None.
        keys = distinct_keys(table, table_key).withColumn("_hit", F.lit(True))
        if hint:
            keys = keys.hint(hint)
        elif broadcast_table:
            keys = F.broadcast(keys)
        joined = df.join(keys, k == F.col("_k"), "left")
    return joined.withColumn(found, F.col("_hit").isNotNull()).drop("_k", "_hit")


def fetch_rows(
    table: DataFrame,
    table_key: str | Column,
    probe: DataFrame,
    probe_key: str | Column,
    max_literal_keys: int | None = None,
) -> DataFrame:
    """Rows of ``table`` whose key equals some key of ``probe``, each once.

    The probe's keys are reduced to distinct values first (map-side partial
    aggregation collapses repeated payloads), then the table is narrowed with
    a semi join, so only the table's hits leave the scan.  The probe side
    decides nothing else: table rows are returned as stored.

    With ``max_literal_keys``, a probe with at most that many distinct keys
    (checked with a bounded ``limit``) is turned into a literal ``isin``
    filter instead, which the source receives as a pushed filter: Parquet
    skips row groups whose key range holds none of them, and JDBC sends the
    keys in its query.  A key longer than ``LITERAL_LENGTH`` rules that out.
    Use it where the probe is small and already computed, such as a micro-batch.
    """
    keys = distinct_keys(probe, probe_key)
    if max_literal_keys is not None:
        k = F.col("_k")
        few = keys.limit(max_literal_keys + 1).select(
            F.substring(k, 1, LITERAL_LENGTH), F.length(k) > LITERAL_LENGTH).collect()
        if len(few) <= max_literal_keys and not any(long for _, long in few):
            return table.where(_col(table_key).isin([x for x, _ in few]))
    return table.join(keys, _col(table_key) == F.col("_k"), "left_semi")


def lookup_rows(
    df: DataFrame,
    key: str | Column,
    table: DataFrame,
    table_key: str,
    columns: list[str],
    how: str = "inner",
    salt_by: list[str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    distinct_input: bool = False,
) -> DataFrame:
    """Join each row to the table row of its key and add that row's ``columns``.

    The table must hold each key once.  ``how`` is ``inner`` (rows without a
    table row are dropped) or ``left`` (they get nulls).
    """
    right = table.select(F.col(table_key).alias("_k"), *[F.col(c).alias(f"_t_{c}") for c in columns])
    k = _col(key)
    if salt_by:
        joined = salted_join(df, right, k, F.col("_k"), how, salt_by,
                             rows_per_task=rows_per_task, distinct_left=distinct_input)
    else:
        joined = df.join(right, k == F.col("_k"), how)
    for c in columns:
        joined = joined.withColumnRenamed(f"_t_{c}", c)
    return joined.drop("_k")


def map_lookup(
    df: DataFrame,
    key: str | Column,
    table: DataFrame,
    table_key: str,
    to_rows,
    salt_by: list[str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    distinct_input: bool = False,
) -> DataFrame:
    """A lookup whose mapping turns each (input row, table row) into 0..n rows.

    ``to_rows(row, hit)`` receives two struct columns - the input row and
    the matching table row (null on a miss) - and returns an
    ``array<struct>`` column; its elements become the output rows.  The
    table must hold each key once.
    """
    hit_cols = [c for c in table.columns]
    right = table.select(F.col(table_key).alias("_k"), F.struct(*hit_cols).alias("_hitrow"))
    k = _col(key)
    if salt_by:
        joined = salted_join(df, right, k, F.col("_k"), "left", salt_by,
                             rows_per_task=rows_per_task, distinct_left=distinct_input)
    else:
        joined = df.join(right, k == F.col("_k"), "left")
    row = F.struct(*[F.col(c) for c in df.columns])
    return joined.select(F.inline(to_rows(row, F.col("_hitrow"))))
