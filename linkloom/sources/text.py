"""Readers and writers for text files where line order matters."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from linkloom.functions.text import parse_report_line, format_report_line
from linkloom.operators.ordering import (
    SMALL_TABLE_ROWS,
    number_and_count_rows,
    with_sequence_id,
    range_partition_and_sort,
)
from linkloom.runtime.session import scoped_settings
from linkloom.runtime.workspace import checkpoint

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33
_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)
_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read the lines of a file, folder or glob, in no particular order."""
    return spark.read.text(path).select(col("value").alias(column))


def read_numbered_lines(
    spark: SparkSession, path: str, line_number_col: str, column: str
) -> DataFrame:
    """Read the lines of a file, folder or glob, numbered from 1 across files in path order."""
    return _number_lines_by_split(
        checkpoint(_read_lines_with_splits(spark, path, column)), line_number_col
    )[0]


class NumberedLines:
    """A variant of :func:`read_numbered_lines` for jobs that need only the count and a few lines.

    Only one row per file split is persisted. The files are re-read on each use, with the same
    settings as when they were counted, so that the split boundaries stay the same.
    """

    def __init__(
        self, spark: SparkSession, path: str, line_number_col: str, column: str
    ) -> None:
        self._spark = spark
        self._splitting = {key: spark.conf.get(key) for key in _SPLIT_SETTINGS}
        self._splitting[_MIN_SPLITS_SETTING] = str(
            spark.sparkContext.defaultParallelism
        )
        with scoped_settings(spark, self._splitting):
            self._lines, self.n_lines = _number_lines_by_split(
                _read_lines_with_splits(spark, path, column), line_number_col
            )

    def pick(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the numbered lines and checkpoint the result."""
        with scoped_settings(self._spark, self._splitting):
            return checkpoint(transform(self._lines))


def _read_lines_with_splits(spark: SparkSession, path: str, column: str) -> DataFrame:
    source_cols = ["_metadata.file_path", "_metadata.file_block_start", "value"]
    return with_sequence_id(
        spark.read.text(path).select(*source_cols).toDF("_file", "_offset", column)
    )


def _number_lines_by_split(
    lines_df: DataFrame, line_number_col: str
) -> tuple[DataFrame, int]:
    """Number lines in file path and offset order, since Spark packs splits into tasks by size."""
    decoded_path = url_decode(replace(col("_file"), lit("+"), lit("%2B")))
    return number_and_count_rows(
        lines_df, ["_file", "_offset"], [decoded_path, "_offset"], line_number_col
    )


def write_lines(
    df: DataFrame,
    line: Column,
    path: str,
    order_by: Sequence[Column | str] = (),
    *,
    append: bool = False,
) -> None:
    """Write one line per row to a new folder, or ``append`` new files to an existing one.

    With ``order_by``, the output is globally sorted when the files are read in name order.
    """
    if order_by:
        df = range_partition_and_sort(df, order_by)
    # Readers strip a BOM at the start of a file, so prepend another when it is part of the data.
    is_first_in_file = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    escaped_line = when(
        is_first_in_file & line.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), line),
    )
    lines_df = df.select(escaped_line.otherwise(line).alias("value"))
    lines_df.write.mode("append" if append else "error").option(
        "maxRecordsPerFile", 0
    ).text(path)


def write_report(report_df: DataFrame, path: str, max_rows: int | None = None) -> None:
    """Write ``(title,rank)`` lines to a new folder, in ``position`` order.

    Writes a single file if ``max_rows`` is given and is at most ``SMALL_TABLE_ROWS``.
    """
    line = format_report_line(col("title"), col("rank"))
    if max_rows is not None and max_rows <= SMALL_TABLE_ROWS:
        write_lines(
            report_df.repartition(1).sortWithinPartitions("position"), line, path
        )
    else:
        write_lines(report_df, line, path, ["position"])


def write_partitioned_reports(reports_df: DataFrame, column: str, path: str) -> None:
    """Write one small report per value of ``column``, each to its ``column=value`` partition."""
    sorted_df = reports_df.repartition(column).sortWithinPartitions(column, "position")
    lines_df = sorted_df.select(
        column, format_report_line(col("title"), col("rank")).alias("value")
    )
    lines_df.write.partitionBy(column).text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report into ``line_no``, ``title`` and ``rank`` columns."""
    lines_df = read_numbered_lines(spark, path, "line_no", "line")
    return lines_df.select("line_no", *parse_report_line(col("line")))
