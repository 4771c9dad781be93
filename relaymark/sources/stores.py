"""Lookup stores: a primary-key table and a wide-column table.

* Primary-key table: one row per text key ``message`` plus ``added_at`` and
  ``tags``.
* Wide-column table: one row per binary ``row_key`` with one struct column
  per column family (``lookup.dkkey``, ``meta.owner``, ``meta.since``).  A
  row whose cells are all null holds nothing, so lookups treat it as absent.

Tables are published as versions: every write goes to a new sub-folder
``v=<n>`` and readers take the highest complete version.  A running job
therefore never sees a table half-written, and replacing a table does not
delete the files a concurrent scan is reading.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEYED_SCHEMA = T.StructType(
    [
        T.StructField("message", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

WIDE_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.BinaryType()),
        T.StructField("lookup", T.StructType([T.StructField("dkkey", T.BinaryType())])),
        T.StructField(
            "meta",
            T.StructType(
                [T.StructField("owner", T.BinaryType()), T.StructField("since", T.BinaryType())]
            ),
        ),
    ]
)

_VERSION = re.compile(r"^v=(\d+)$")


def read_store(spark: SparkSession, fmt: str, **options: str) -> DataFrame:
    """Read a lookup store through any Spark data source.

    ``fmt`` is the source name (``jdbc``, ``parquet``, a store connector);
    ``options`` are passed through.  Narrow the result to the keys a batch
    needs with :func:`relaymark.operators.lookup.fetch_rows` (a semi join);
    a literal key filter (``col(k).isin(...)``) is pushed into sources that
    support it, such as JDBC.  A ``path`` of Parquet files may hold versions.
    """
    if fmt == "parquet" and "path" in options:
        options = options | {"path": table_path(spark, options["path"])}
    return spark.read.format(fmt).options(**options).load()


def table_path(spark: SparkSession, path: str) -> str:
    """Where the table's current files are: the newest complete version, or the path itself.

    A folder without data files - a table that is being replaced or was
    never written - is an error, so that a lookup fails instead of missing
    every key.  A table with no rows still has a data file.
    """
    p, fs = _jvm_path(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    if any(_VERSION.match(n) for n in names):
        versions = list_versions(spark, path)
        if not versions:
            raise FileNotFoundError(f"no complete version of the table in {path}")
        return table_path(spark, f"{path}/v={versions[-1]}")
    if not any(n[0] not in "._" for n in names):
        raise FileNotFoundError(f"no data files in {path}")
    return path


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(KEYED_SCHEMA).parquet(table_path(spark, path))


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WIDE_SCHEMA).parquet(table_path(spark, path))


def has_cell() -> Column:
    """True when a wide-column row holds at least one non-null cell."""
    return (
        F.col("lookup.dkkey").isNotNull()
        | F.col("meta.owner").isNotNull()
        | F.col("meta.since").isNotNull()
    )


def present_rows(wide: DataFrame) -> DataFrame:
    """Wide-column rows that hold at least one cell."""
    return wide.where(has_cell())


def empty_rows(wide: DataFrame) -> DataFrame:
    """Wide-column rows whose families are null or hold only null cells."""
    return wide.where(~has_cell()).select("row_key")


def wide_keys(wide: DataFrame) -> DataFrame:
    """The row keys a lookup can find: one ``row_key`` per present row."""
    return present_rows(wide).select("row_key")


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return fs.exists(p)


def list_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Complete versions of a versioned table folder, oldest first."""
    p, fs = _jvm_path(spark, table_dir)
    if not fs.exists(p):
        return []
    found = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if m and fs.exists(st.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = list_versions(spark, table_dir)
    return f"{table_dir}/v={versions[-1]}" if versions else None


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Read the newest complete version of a versioned table."""
    path = latest_version_path(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, table_dir: str, key: str | None = None) -> str:
    """Write ``df`` as the next version of a versioned table; return its path.

    With ``key`` the files are range-partitioned and sorted by it, so a
    reader that filters on the key skips most row groups.
    """
    spark = df.sparkSession
    versions = list_versions(spark, table_dir)
    path = f"{table_dir}/v={(versions[-1] + 1) if versions else 0}"
    if key is not None:
        df = df.repartitionByRange(key).sortWithinPartitions(key)
    df.write.mode("errorifexists").parquet(path)
    return path


def upsert(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Rows of ``current`` with ``changes`` written over them by key.

    Writing an existing key again replaces its row; new keys are added.
    Several changes of one key keep the last one in the order of
    ``changes`` as given by a ``_seq`` column when present, else any one.
    """
    cols = current.columns
    new = changes.select(*cols)
    if "_seq" in changes.columns:
        new = (
            changes.groupBy(key)
            .agg(F.max_by(F.struct(*[c for c in cols if c != key]), F.col("_seq")).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols if c != key])
        )
    else:
        new = new.dropDuplicates([key])
    kept = current.join(new.select(key), key, "left_anti")
    return kept.unionByName(new)
