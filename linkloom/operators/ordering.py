"""Top-k selections and global row numbers that never sort a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    struct,
)

from linkloom.operators.skew import KeyDistribution
from linkloom.runtime.session import MAX_PARTITIONS
from linkloom.runtime.workspace import checkpoint, materialize, store_with_metrics

# Up to this k, Spark limits every group to k rows in each task before the shuffle.
MAX_K_PER_GROUP = 1000
# Maximum number of rows to sort in a single task or to broadcast.
SMALL_TABLE_ROWS = 100_000

_SEQUENCE = "_sequence"
_RANGE = "_range"
_GROUP = "_group"


def small_table_window(*order: Column | str) -> WindowSpec:
    """Return a single ordered window over all rows of a table that is known to be small.

    Spark warns about unpartitioned windows, so this one uses a partition key that is always false.
    """
    return Window.partitionBy(spark_partition_id() < 0).orderBy(*order)


def top_k_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in ``order``, with a 1-based ``position``."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k > SMALL_TABLE_ROWS:
        top_rows = with_global_row_number(df, order, "position").filter(
            col("position") <= k
        )
        return top_rows.select(col("position").cast("int"), *df.columns)
    position = F.row_number().over(small_table_window(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group in ``order``, with a 1-based ``position``.

    Each task shuffles at most ``k`` rows per group, so groups of any size are safe. Spark applies
    this optimization only for a small ``k``; for a larger one, all rows are numbered, with skewed
    groups spread across sorted range partitions.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k > MAX_K_PER_GROUP:
        keyed = materialize(df.withColumn(_GROUP, struct(*group)))
        top_rows = with_group_row_number(keyed, _GROUP, order, "position").filter(
            col("position") <= k
        )
        return top_rows.select(*df.columns, col("position").cast("int"))
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def range_partition_and_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` by ``order`` and sort within each partition."""
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_PARTITIONS:
        return df.repartitionByRange(MAX_PARTITIONS, *order).sortWithinPartitions(
            *order
        )
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number across all rows in ``order``."""
    partitioned = range_partition_and_sort(df, order).withColumn(
        _RANGE, spark_partition_id()
    )
    return number_presorted_rows(partitioned, [_RANGE], output_col)


def with_group_row_number(
    df: DataFrame, key: str, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each ``key`` in ``order``. Safe for skewed keys."""
    distribution = KeyDistribution.of(df, key)
    if distribution.hot is None:
        return df.withColumn(
            output_col, F.row_number().over(Window.partitionBy(key).orderBy(*order))
        )
    numbered = with_global_row_number(df, [key, *order], output_col)
    group_starts = numbered.groupBy(key).agg(F.min(output_col).alias("_first"))
    row_number = (col(output_col) - col("_first") + 1).alias(output_col)
    return distribution.join(numbered, group_starts).select(*df.columns, row_number)


def number_presorted_rows(
    df: DataFrame, run_columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number to rows already sorted into contiguous runs within partitions.

    ``run_columns`` identify and order the runs, and are dropped from the result. Only one summary
    row per run is shuffled.
    """
    return number_and_count_rows(
        checkpoint(with_sequence_id(df)), run_columns, run_columns, output_col
    )[0]


def with_sequence_id(df: DataFrame) -> DataFrame:
    """Add a monotonically increasing id that records the row order within each partition."""
    return df.withColumn(_SEQUENCE, monotonically_increasing_id())


def number_and_count_rows(
    df: DataFrame,
    run_columns: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> tuple[DataFrame, int]:
    """Number and count the output of :func:`with_sequence_id`, ordering its runs by ``order``.

    ``df`` is evaluated once here and again with the result, so its partitioning and row order
    must be deterministic.
    """
    run_stats = df.groupBy(*run_columns).agg(
        count("*").alias("_rows"), F.max(_SEQUENCE).alias("_last")
    )
    offset = F.sum("_rows").over(small_table_window(*order)) - col("_last")
    offsets, metrics = store_with_metrics(
        checkpoint,
        run_stats.withColumn("_shift", offset),
        n_runs=count("*"),
        n_rows=F.sum("_rows"),
    )
    with_offsets = df.join(
        broadcast_if_small(offsets, metrics["n_runs"]), [*run_columns]
    )
    data_columns = [
        column for column in df.columns if column not in (*run_columns, _SEQUENCE)
    ]
    row_number = (col(_SEQUENCE) + col("_shift")).alias(output_col)
    return with_offsets.select(row_number, *data_columns), metrics["n_rows"] or 0


def split_by_quantiles(df: DataFrame, by: Column, n_parts: int) -> list[DataFrame]:
    """Split ``df`` into up to ``n_parts`` ascending ranges of the non-null numeric ``by``."""
    if n_parts < 1:
        raise ValueError(f"the number of parts must be at least 1, not {n_parts}")
    fractions = [part / n_parts for part in range(1, n_parts + 1)]
    quantiles = df.agg(percentile_approx(by, fractions, accuracy=20 * n_parts)).first()[
        0
    ]
    boundaries = sorted(set(quantiles[:-1])) if quantiles else []
    parts = []
    for low, high in pairwise([None, *boundaries, None]):
        part = df if low is None else df.filter(by > low)
        parts.append(part if high is None else part.filter(by <= high))
    return parts


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` if its row count bound ``max_rows`` is small."""
    return broadcast(df) if max_rows <= SMALL_TABLE_ROWS else df
