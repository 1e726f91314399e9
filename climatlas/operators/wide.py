"""Wide layouts: one column per model, as a figure's data table shows them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_models(df: DataFrame, key: str | Sequence[str], models: Sequence[str],
                 value: str = "value") -> DataFrame:
    """Full outer alignment of the models on ``key`` (year or county), one column each.

    The model list is given, so the pivot needs no extra pass to find its columns; a
    model without rows becomes a column of NULL.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*keys).pivot("model", list(models)).agg(F.first(value))
            .select(*keys, *list(models)))
