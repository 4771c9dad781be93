"""Table locations and the message views every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relaymark.sources import positions, stores, topics

INPUT = "input"
AUDIT = "audit"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def log(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """The raw message log, copies included."""
    return topics.read_topic(spark, table_path(root, "topic_messages"), topic)


def messages(
    spark: SparkSession,
    root: str,
    topic: str | None = INPUT,
    columns: list[str] | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Messages of ``topic`` (all topics for None) with decoded ``message``.

    Columns: the position, ``value``, ``message`` and any extra ``columns``.
    With ``distinct=False`` redelivered copies are kept, for a lookup that
    drops them inside its own shuffle.
    """
    if distinct:
        return topics.messages(log(spark, root, topic), columns)
    cols = ["value"] + [c for c in (columns or []) if c != "value"]
    return log(spark, root, topic).select(*topics.POSITION, *cols).withColumn(
        "message", topics.decode_text("value"))


def keyed(spark: SparkSession, root: str) -> DataFrame:
    return stores.read_keyed(spark, table_path(root, "lookup_keys"))


def wide(spark: SparkSession, root: str) -> DataFrame:
    return stores.read_wide(spark, table_path(root, "wide_lookup"))


def mutations(spark: SparkSession, root: str) -> DataFrame:
    from relaymark.operators import asof

    return asof.read_mutations(spark, table_path(root, "lookup_mutations"))


def commits(spark: SparkSession, root: str) -> DataFrame:
    return positions.read_commits(spark, table_path(root, "consumer_offsets"))


def groups(spark: SparkSession, root: str) -> DataFrame:
    return positions.read_groups(spark, table_path(root, "consumer_groups"))
