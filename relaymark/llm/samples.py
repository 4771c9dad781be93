"""Samples of a bounded number of rows, for fitting models on the driver."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """The ``size`` rows whose keys have the smallest hashes; all rows, if there are fewer.

    Sorting with a limit takes up to ``size`` rows from every partition. So rows are first counted, and only
    hashes that a sample of this size can reach are sorted. The margin is six standard deviations; where
    many rows share a key, the sample may be smaller.
    """
    order, total = F.xxhash64(key), rows.count()
    reach = size + 6 * math.sqrt(size) + 36
    if reach < total:
        rows = rows.where(order < F.lit(int(reach / total * 2**64) - 2**63))
    return rows.orderBy(order, key).limit(size)
