"""DataFrame union and unpivot helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def unpivot_columns(
    df: DataFrame, columns: Mapping[Any, str], key: str, value: str
) -> DataFrame:
    """Unpivot to one row per non-null value; ``columns`` maps each ``key`` label to its column."""
    id_columns = [name for name in df.columns if name not in columns.values()]
    entries = [
        struct(lit(label).alias(key), col(name).alias(value))
        for label, name in columns.items()
    ]
    unpivoted = df.select(*id_columns, inline(array(*entries)))
    return unpivoted.filter(col(value).isNotNull()).select(key, *id_columns, value)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
