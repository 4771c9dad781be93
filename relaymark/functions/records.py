"""Wire records for an output topic.

An output record is ``key binary, value binary, headers`` - the columns a
Kafka sink writes.  The source position travels in a ``source`` header
(``topic:partition:offset``), so a record can be traced to its input
without a ``topic`` or ``partition`` column, which a Kafka sink would take
as the destination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaymark.functions.codec import utf8_bytes

SOURCE_HEADER = "source"


def source_header() -> Column:
    text = F.concat_ws(
        ":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")
    )
    return F.array(F.struct(F.lit(SOURCE_HEADER).alias("key"), utf8_bytes(text).alias("value")))


# Columns a record may carry until the write, for writing in log order.
ORDER_COLUMNS = ["_src_partition", "_src_offset"]


def to_records(df: DataFrame, key: Column, value: Column, with_source: bool = True) -> DataFrame:
    """Text ``key`` and ``value`` encoded as UTF-8 record bytes (nulls stay null).

    The source partition and offset ride along in ``ORDER_COLUMNS`` so a
    writer can keep log order; :func:`wire` drops them before the write.
    """
    cols = [utf8_bytes(key).alias("key"), utf8_bytes(value).alias("value")]
    if with_source:
        cols.append(source_header().alias("headers"))
    cols += [F.col("partition").alias(ORDER_COLUMNS[0]), F.col("offset").alias(ORDER_COLUMNS[1])]
    return df.select(*cols)


def wire(records: DataFrame, ordered: bool = False) -> DataFrame:
    """The columns that go on the wire; with ``ordered`` the records are first
    range-partitioned and sorted by source partition and offset, so each
    output file (or sink task) holds a run of one partition in offset order
    and a large partition is still spread over several writers."""
    present = [c for c in ORDER_COLUMNS if c in records.columns]
    if ordered and len(present) == len(ORDER_COLUMNS):
        records = records.repartitionByRange(*ORDER_COLUMNS).sortWithinPartitions(*ORDER_COLUMNS)
    return records.drop(*present)


def from_records(records: DataFrame, key: str = "key", value: str = "message") -> DataFrame:
    """Decode records written by :func:`to_records` back into
    ``topic, partition, offset, <key>, <value>`` text columns."""
    src = F.filter("headers", lambda h: h["key"] == F.lit(SOURCE_HEADER))[0]["value"]
    parts = F.split(F.col("_src").cast("string"), ":")
    return records.withColumn("_src", src).select(
        parts[0].alias("topic"),
        parts[1].cast("int").alias("partition"),
        parts[2].cast("long").alias("offset"),
        F.col("key").cast("string").alias(key),
        F.col("value").cast("string").alias(value),
    )
