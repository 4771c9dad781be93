"""Gap-free row numbers in a global order, without a one-task window.

``row_number()`` over a window without ``PARTITION BY`` pulls every row into
one task.  :func:`dense_index` instead range-partitions the rows by the
order columns, numbers them inside each range, and adds the number of rows
in all earlier ranges:

1. ``repartitionByRange`` + ``sortWithinPartitions`` put the rows in global
   order across ordered partitions; the rows are written once to the
   checkpoint folder, after their ids are assigned, which pins that
   placement and cuts the lineage.  Pinning is what makes the ids safe:
   they depend on the partition a row lands in, and a recomputation - after
   a lost executor, or in a second branch of the same plan, where adaptive
   execution may coalesce the shuffle differently - could place rows in
   other partitions;
2. ``monotonically_increasing_id`` gives every row its partition and its
   place inside the partition;
3. one small aggregate counts rows per partition (and per group), and a
   window over those counts - one row per partition, not per input row -
   turns them into starting numbers, which are broadcast back.

The order columns must identify a row (ties would number arbitrarily).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def dense_index(
    df: DataFrame,
    order: list[str],
    name: str = "id",
    group: list[str] | None = None,
    ranges: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``name``: 0..n-1 in ascending ``order`` (within each ``group``).

    ``distinct`` drops identical rows first, inside the range shuffle: equal
    rows fall in the same range, so no shuffle of their own is needed.
    """
    from relaymark.session import shared_root

    spark = df.sparkSession
    shared_root(spark)
    group = group or []
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in group + order])
    if distinct:
        ranged = ranged.distinct()
    ordered = (
        ranged.sortWithinPartitions(*group, *order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    per_part = ordered.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = per_part.select(
        "_pid", *group, "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_start"),
    )
    # One row per range partition and group: bounded by the number of ranges
    # times the groups that straddle them, so it is broadcast.
    out = ordered.join(F.broadcast(starts), ["_pid", *group])
    return out.withColumn(
        name, (F.col("_start") + F.col("_pos") - F.col("_first")).cast("long")
    ).drop("_mid", "_pid", "_pos", "_start", "_first")


def with_neighbour(
    df: DataFrame,
    order: list[str],
    group: list[str],
    columns: list[str],
    step: int = 1,
    prefix: str = "next_",
    method: str = "auto",
) -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: the value in the row ``step``
    places later in ``order`` within the same ``group`` (``step=-1``: the row
    before), null at the group's edge.

    ``lead``/``lag`` over a window partitioned by the group sends every row
    of a group to one task.  Here the rows are numbered once in
    ``(group, order)`` order with :func:`dense_index`, which balances by
    range, and each row is joined to the row whose number is ``step``
    higher: an equi-join on a unique number, so no group can skew it.
    ``group + order`` must identify a row.

    ``method`` is ``join`` (as above), ``window`` (``lead``/``lag``), or
    ``auto``: the window when the whole input is within the broadcast
    threshold - then no group can be large either - else the join.
    """
    from relaymark.operators.skew import fits_broadcast

    if method == "window" or (method == "auto" and fits_broadcast(df)):
        w = Window.partitionBy(*group).orderBy(*order)
        shift = F.lead if step > 0 else F.lag
        for c in columns:
            df = df.withColumn(prefix + c, shift(c, abs(step)).over(w))
        return df
    idx = dense_index(df, group + order, "_i")
    other = idx.select(
        (F.col("_i") - F.lit(step)).alias("_i"),
        *[F.col(g).alias(f"_g_{g}") for g in group],
        *[F.col(c).alias(f"_n_{c}") for c in columns],
    )
    joined = idx.join(other, "_i", "left")
    same = F.lit(True)
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    for c in columns:
        joined = joined.withColumn(prefix + c, F.when(same, F.col(f"_n_{c}")))
    return joined.drop("_i", *[f"_g_{g}" for g in group], *[f"_n_{c}" for c in columns])


def index_within(df: DataFrame, order: list[str], group: str, name: str = "seq", method: str = "auto") -> DataFrame:
    """Add ``name``: 0..n-1 in ascending ``order`` within each value of ``group``, which is never null.

    For many groups of any size: the rows are numbered over all groups, and
    each group's first number is taken off, joined with its frequent values
    salted. ``method`` is ``join`` (as above), ``window``, or ``auto``: a window
    when the whole input is within the broadcast threshold.
    """
    from relaymark.operators.skew import fits_broadcast, salted_join

    if method == "window" or (method == "auto" and fits_broadcast(df)):
        return df.withColumn(name, (F.row_number().over(Window.partitionBy(group).orderBy(*order)) - 1).cast("long"))
    idx = dense_index(df, [group, *order], "_i")
    first = idx.groupBy(F.col(group).alias("_g")).agg(F.min("_i").alias("_0"))
    joined = salted_join(idx, first, F.col(group), F.col("_g"), "inner", ["_i"])
    return joined.withColumn(name, F.col("_i") - F.col("_0")).drop("_i", "_g", "_0")
