"""Statistics of whole texts as column expressions.

Words are runs of characters other than ASCII white space (space, \\t to \\r).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def with_text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its statistics (all long); null and empty texts have zeros.

    n_words; word_chars: code points in words; n_symbols; n_lines: lines with a word; n_dup_lines: of
    them, those equal to an earlier one; n_repeat_words: words in 3-word windows that the text holds
    twice or more. Windows are compared by 64-bit hashes. Columns of these names are replaced.
    """
    stats = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in stats]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(
        *kept,
        F.filter(F.split(body, SPACES), lambda w: w != "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda x: F.trim(F.translate(x, "\t\x0b\x0c\r", "    ")) != "").alias("_lines"),
        (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    n = F.size("_words")
    hashes = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    hashed = split.select(
        *kept, "n_symbols",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(n >= 3, hashes).otherwise(F.array().cast("array<bigint>")).alias("_windows"),
    )
    # A window's place takes the lowest bits of its hash, so that sorting numbers brings equal windows together.
    places = F.expr("shiftleft(1L, length(bin(n_words)))")
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    packed = hashed.withColumn("_places", places).withColumn(
        "_sorted", F.when(some, F.sort_array(F.transform("_windows", lambda h, i: h.bitwiseAND(-F.col("_places")).bitwiseOR(i.cast("long"))))).otherwise(F.array().cast("array<bigint>"))
    )
    place = lambda x: x.bitwiseAND(F.col("_places") - 1).cast("int")

    def equal(x: Column, other: Column) -> Column:
        return (x.bitwiseXOR(other).bitwiseAND(-F.col("_places")) == 0) & (F.get("_windows", place(x)) == F.get("_windows", place(other)))

    again = F.filter("_sorted", lambda x, k: F.coalesce(equal(x, F.get("_sorted", k - 1)), F.lit(False)) | F.coalesce(equal(x, F.get("_sorted", k + 1)), F.lit(False)))
    covered = F.aggregate(
        F.sort_array(F.transform(again, place)),
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words")),
        lambda a, at: F.struct(at.alias("last"), (a["words"] + F.least(F.lit(3), at - a["last"])).alias("words")),
        lambda a: a["words"],
    )
    return packed.withColumn("n_repeat_words", covered).select(*kept, *stats)
