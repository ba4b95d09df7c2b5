"""Unicode normalization checks (Spark has no built-in normalizer), as an Arrow-batched pandas function."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


@pandas_udf("boolean")
def _is_nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.is_normalized("NFC", t))


def is_nfc(text: Column) -> Column:
    """Whether the text equals its NFC normal form; NULL for NULL."""
    return _is_nfc(text)
