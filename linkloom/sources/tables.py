"""Schemas and Parquet I/O for input tables and job results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.runtime.workspace import new_shared_path

SCHEMAS = {
    "link_lines": "line_pos BIGINT, line_text STRING",
    "title_lines": "line_pos BIGINT, title STRING",
    "page_catalog": "page_id BIGINT, title STRING, redirect_to BIGINT, view_count BIGINT",
    "page_links": "src_id BIGINT, dst_id BIGINT, anchor_text STRING, follow_count BIGINT",
    "link_changes": (
        "change_id BIGINT, src_id BIGINT, dst_id BIGINT, change_kind STRING, "
        "changed_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "topics": "topic_id BIGINT, topic_name STRING",
    "page_topics": "page_id BIGINT, topic_id BIGINT",
    "page_reviews": "review_id BIGINT, page_id BIGINT, verdict STRING, reviewed_at TIMESTAMP",
    "bookmarks": "reader_id BIGINT, page_id BIGINT",
}


def table_path(folder: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits, such as one compressed file, before expensive work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def write_table(df: DataFrame, path: str | None) -> DataFrame:
    """Write a new Parquet table, in the shared folder if ``path`` is None, and read it back."""
    spark = df.sparkSession
    path = path or new_shared_path(spark, "result")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
