"""Helpers for reading a corpus, assigning row ids and materializing intermediate results."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
)

from linkloom.operators.skew import KeyDistribution
from linkloom.runtime.session import is_broadcastable, scoped_settings
from linkloom.runtime.workspace import materialize
from linkloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Clean up shuffle files as soon as the result is materialized. Keep Arrow batches small, because
# several copies of each are held in memory during transfer to Python.
_STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(7 << 20),
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and clean up the upstream shuffle files."""
    with scoped_settings(rows.sparkSession, _STORE_SETTINGS):
        return materialize(rows)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Assign each row a unique ``row_id`` and nest its original columns in a ``doc`` struct.

    The struct prevents name collisions between the caller's columns and an operator's. If
    ``doc_id`` is unique and non-null, it is used as the row id. Otherwise ids are generated and
    materialized so that they stay stable across task retries.
    """
    doc = struct("*").alias("doc")
    if docs.agg(count_distinct("doc_id") == count("*")).first()[0]:
        return docs.select(col("doc_id").cast("long").alias("row_id"), doc)
    return store(docs.select(monotonically_increasing_id().alias("row_id"), doc))


def select_texts(rows: DataFrame) -> DataFrame:
    """Select ``row_id`` and ``text`` from :func:`with_row_ids` output, treating null text as empty."""
    return rows.select("row_id", null_to_empty("doc.text").alias("text"))


def find_duplicate_keys(rows: DataFrame, key: str, *aggregations: Column) -> DataFrame:
    """Materialize each duplicated ``key`` with its row count ``n_rows`` and any ``aggregations``."""
    counts = rows.groupBy(key).agg(count("*").alias("n_rows"), *aggregations)
    return store(counts.filter(col("n_rows") > 1))


def skew_join_with_counts(
    rows: DataFrame, counts: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to materialized key ``counts``, splitting skewed keys based on ``n_rows``."""
    if is_broadcastable(counts):
        return rows.join(broadcast(counts), key, how)
    return KeyDistribution.from_counts(counts, "n_rows", key).join(rows, counts, how)
