"""Text folding for case- and accent-insensitive grouping."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(StringType())
def _fold_batch(titles: pd.Series) -> pd.Series:
    return titles.map(_fold, na_action="ignore")


def fold_case_accents(c: Column | str) -> Column:
    """Canonical decomposition, combining marks removed, then lower case.

    Spark has no Unicode normalization function, so this one step runs as an
    Arrow-batched pandas UDF; white space is kept and NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return _fold_batch(c)
