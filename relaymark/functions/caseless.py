"""Comparison of texts without regard to case or to how accents are encoded.

Spark has neither full case folding nor Unicode normalization, so this one function runs in Python, on Arrow
batches. Apply it to distinct texts.
"""

from __future__ import annotations

from unicodedata import normalize

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def folded(text: str) -> str:
    """Equal for two texts exactly if they are a canonical caseless match, as Unicode defines it."""
    return text.lower() if text.isascii() else normalize("NFD", normalize("NFD", text).casefold())


@F.pandas_udf(StringType())
def caseless(texts: pd.Series) -> pd.Series:
    """The folded form of each text; null stays null."""
    return texts.map(folded, na_action="ignore")
