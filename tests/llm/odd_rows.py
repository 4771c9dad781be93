"""Small tables with odd rows; all texts are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, nearly equal, very long and non-ASCII texts."""
    base, shared = words(1, 200), words(2, 40)
    edited = base.replace(base.split()[90], "changed", 1)
    return [
        None, "", " \t\n ", "one", "two words", base, base, edited, base.upper(),
        words(3, 60) + " " + shared, shared + "\n" + words(4, 60), shared + " " + shared,
        "a" * 3000, "é" * 500 + " ü ñ", words(5, 6000), "same line\n" * 60, "<|endoftext|> it's <|end",
        "x\x0by\x0cz w \x1c v", None, "",
    ]


def documents(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    texts = odd_texts() if texts is None else texts
    rows = [(7 * i + 3, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "src", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
