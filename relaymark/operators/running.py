"""Running extremes and range counts over long ordered groups, without a one-task window.

A window over a whole log partition puts all of it in one task. Here the rows are cut into blocks of
offsets. A window runs within each block, and what earlier blocks hold comes from one summary row a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaymark.sources.positions import OFFSET_BLOCK


def running_extreme(df: DataFrame, by: list[str], at: str, value: str, name: str, largest: bool = True, block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``name``: the largest (or smallest) ``value`` among the rows of the same group ``by`` whose ``at`` is not above the row's.

    Null values don't count. ``at`` is a whole number, and few rows share one.
    """
    extreme, both = (F.max, F.greatest) if largest else (F.min, F.least)
    rows = df.withColumn("_block", F.floor(F.col(at) / block))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*by, "_block").agg(extreme(value).alias("_own")).withColumn("_before", extreme("_own").over(earlier)).drop("_own")
    within = extreme(value).over(Window.partitionBy(*by, "_block").orderBy(at))
    return rows.withColumn("_within", within).join(before, [*by, "_block"]).withColumn(name, both("_within", "_before")).drop("_block", "_within", "_before")


def pieces_between(df: DataFrame, by: list[str], at: str, cuts: DataFrame, name: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``name``: the last cut at or below each row's ``at``, or -1 if there is none.

    ``cuts`` has the columns ``by`` and ``at``. So rows can be counted once for all ranges that begin or
    end at a cut, instead of once for every range.
    """
    marks = cuts.select(*by, at).distinct().withColumn("_cut", F.col(at))
    rows = df.withColumn("_cut", F.lit(None).cast("long")).unionByName(marks, allowMissingColumns=True)
    found = running_extreme(rows, by, at, "_cut", name, block=block).where("_cut is null").drop("_cut")
    return found.withColumn(name, F.coalesce(name, F.lit(-1).cast("long")))
