"""Stream helpers: rebalancing, user code with per-task setup, and taps."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaymark.operators.skew import ROWS_PER_TASK, frequent_keys, key_hash


def rebalance(df: DataFrame, tasks: int) -> DataFrame:
    """Spread rows evenly over ``tasks`` partitions regardless of their content.

    Round-robin repartitioning: a frequent payload is split over all tasks.
    It costs one shuffle, so use it only in front of expensive per-row work.
    """
    return df.repartition(tasks)


class RecordMapper:
    """User code run over a stream of record batches, once set up per task.

    Subclass and override :meth:`setup` (open a connection, load a model),
    :meth:`process` (one Arrow record batch in, one out) and
    :meth:`teardown` (close what setup opened).  The mapper object is
    pickled to every task; ``setup`` runs on the executor, before the first
    batch of the task, and ``teardown`` after the last, also on failure.
    """

    def setup(self) -> None:
        pass

    def open(self, share: pa.Table) -> None:
        """Take the task's share of a store (see :func:`map_with_store`)."""

    def process(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        raise NotImplementedError

    def teardown(self) -> None:
        pass


def map_records(df: DataFrame, mapper: RecordMapper, schema: T.StructType | str) -> DataFrame:
    """Run ``mapper`` over every partition of ``df`` with Arrow batches.

    Rows move to the Python worker in Arrow batches (``mapInArrow``), never
    one at a time.  Works on batch and streaming DataFrames.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper.setup()
        try:
            for batch in batches:
                yield mapper.process(batch)
        finally:
            mapper.teardown()

    return df.mapInArrow(run, schema)


def map_with_store(
    df: DataFrame,
    key: str,
    store: DataFrame,
    store_key: str,
    mapper: RecordMapper,
    schema: T.StructType | str,
    salt_by: list[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run ``mapper`` over ``df``, each task with its own share of ``store``.

    Rows of both sides are dealt by a hash of their keys, so a task's share
    holds every store row that its records can ask for.  The share is handed
    to :meth:`RecordMapper.open` once, before the task's first record, and is
    about the store's size divided by ``spark.sql.shuffle.partitions``.  A key
    with more than ``rows_per_task`` records is spread over several tasks by
    the columns ``salt_by``, and its store rows go to each of them.

    Identical copies of a row count once; they are dropped in the same
    shuffle.  Records with a null key reach the mapper too; store rows with
    one do not.
    """
    hot = F.broadcast(frequent_keys(df, F.col(key), rows_per_task))
    salts = F.coalesce("_ns", F.lit(1))
    records = df.select(F.col(key).alias("_key"), F.struct(*df.columns).alias("_record"),
                        F.xxhash64(*salt_by).alias("_spread"))
    records = records.join(hot, key_hash(F.col("_key")) == F.col("_kh"), "left").select(
        "_key", F.pmod("_spread", salts).cast("int").alias("_salt"), "_record")
    shares = store.where(F.col(store_key).isNotNull()).select(
        F.col(store_key).alias("_key"), F.struct(*store.columns).alias("_stored"))
    shares = shares.join(hot, key_hash(F.col("_key")) == F.col("_kh"), "left").select(
        "_key", F.explode(F.sequence(F.lit(0), salts - 1)).alias("_salt"), "_stored")
    dealt = records.unionByName(shares, allowMissingColumns=True).repartition("_key", "_salt").distinct()
    stored_first = dealt.select("_stored", "_record").sortWithinPartitions(F.col("_record").isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, opened = [], False
        mapper.setup()
        try:
            for batch in batches:
                stored = batch.num_rows - batch.column("_stored").null_count
                if not opened:
                    share.append(batch.column("_stored").slice(0, stored))
                if stored < batch.num_rows:
                    if not opened:
                        mapper.open(pa.Table.from_struct_array(pa.chunked_array(share)))
                        share, opened = [], True
                    yield mapper.process(pa.RecordBatch.from_struct_array(batch.column("_record").slice(stored)))
        finally:
            mapper.teardown()

    return stored_first.mapInArrow(run, schema)


def tap(df: DataFrame, name: str, **metrics: Column) -> DataFrame:
    """Report ``metrics`` (aggregate columns) per batch without changing ``df``.

    ``Dataset.observe``: the values are computed while the rows pass and are
    delivered to the query's progress (streams) or an ``Observation``
    (batch); the output is the input, unchanged.
    """
    return df.observe(name, *[c.alias(k) for k, c in metrics.items()])


def count_where(cond: Column) -> Column:
    """An aggregate that counts rows meeting ``cond``."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")
