"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet and read
again as the next stage's ``docs``. All stages but the last return the columns of ``documents``.

Every stage takes rows with the same ``doc_id`` as one document, and gives documents without one an id
of their own (see ``one_row_per_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.llm import near_duplicates, outliers, packing, preferences, suffixes
from relaymark.llm.tokens import default_tokenizer
from relaymark.session import run_folder


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id``, and no text lost.

    Rows with the same id and text are one document, and those without text give way to one that has some. Of
    different texts with one id, that which sorts last keeps it. The others, and rows without an id, get an id from
    a hash of all their columns, 2^62 or more; so documents that came with an id go before them where the smaller
    id wins.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():  # reads the ids only
        return docs
    hashed = F.shiftrightunsigned(F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)), 2) + F.lit(FIRST_MADE_ID)
    rows = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("body"), F.struct("*").alias("row"), hashed.alias("made"))
    last = rows.where("id is not null").groupBy(F.col("id").alias("of")).agg(F.max("body").alias("last"))
    owned = rows.join(last, F.col("id") == F.col("of"), "left").where("of is null or body is not null or last is null")
    own = owned.select(F.when(F.col("of").isNotNull() & F.col("body").eqNullSafe(F.col("last")), F.col("id")).otherwise(F.col("made")).alias("id"), "row")
    one = own.groupBy("id").agg(F.max("row").alias("row"))
    return one.select(*(F.col("id").alias(c) if c == "doc_id" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def chosen(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is kept."""
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers for their language and source."""
    docs = one_row_per_id(docs)
    return chosen(docs, outliers.judge_documents(spark, docs))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier scores below its cut.

    It learns from the labelled ones of all ``documents``, as the bad ones among them may be gone from docs.
    """
    docs = one_row_per_id(docs)
    labels, training = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("labels", "documents"))
    scores = preferences.score_documents(spark, docs, labels, training=one_row_per_id(training))
    return chosen(docs, scores.withColumn("kept", F.col("predicted") == 1))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (5-word shingles, 80 per cent shared)."""
    docs = one_row_per_id(docs)
    return chosen(docs, near_duplicates.near_duplicates(spark, docs))


def repeat_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut byte strings that repeat earlier documents; documents of which nothing is left go."""
    docs = one_row_per_id(docs)
    cut = suffixes.remove_repeats(spark, docs, width=REPEAT_BYTES).select("doc_id", "n_removed", "kept_text")
    rows = docs.select("doc_id", F.struct("*").alias("row"))  # so that no column of docs has the name of a result
    left = rows.join(cut, "doc_id").where((F.col("n_removed") == 0) | (F.trim("kept_text") != ""))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return left.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    docs = one_row_per_id(docs)
    return packing.pack(docs, "doc_id", "text", default_tokenizer())


#: Length from which a repeated byte string is cut. Passages of over 50 words reach it; common phrases, which
#: clean documents share, don't.
REPEAT_BYTES = 200
#: Ids from here on are made for documents that have none.
FIRST_MADE_ID = 1 << 62

STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_dedup),
    ("repeat removal", repeat_removal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result stays in the run's folder."""
    folder, docs = run_folder(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
