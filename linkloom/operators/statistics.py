"""Order statistics over all ranked pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_pop, stddev_pop, try_divide, when

from linkloom.operators.ordering import broadcast_if_small, with_global_row_number
from linkloom.operators.skew import skew_join
from linkloom.runtime.workspace import checkpoint, create_local_table

REPORTED_DECIMALS = 9


def compute_concentration(ranks: DataFrame) -> DataFrame:
    """Return one row with the rank share of the top 1% and 10% of pages, and the Gini index."""
    n = ranks.count()
    row_number = col("place")
    rank = col("rank")
    total = F.sum("rank")

    def top_share(divisor: int) -> Column:
        n_top = -(-n // divisor)
        return try_divide(F.sum(when(row_number > n - n_top, rank)), total)

    gini = try_divide(F.sum((2 * row_number - n - 1) * rank), total * n)
    return with_global_row_number(ranks, ["rank", "page_id"], "place").agg(
        count("*").alias("n_ranked"),
        total.alias("total_rank"),
        top_share(100).alias("top_1_share"),
        top_share(10).alias("top_10_share"),
        F.round(gini, REPORTED_DECIMALS).alias("gini"),
    )


def compute_percentiles(ranks: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Return the exact ``rank`` quantile for each permille, using the nearest-rank method."""
    if not all(0 <= permille <= 1000 for permille in permilles):
        raise ValueError("every permille must be between 0 and 1000")
    n = ranks.count()
    positions = [(permille, max(1, -(-n * permille // 1000))) for permille in permilles]
    positions_df = create_local_table(
        ranks.sparkSession, positions, "permille INT, place BIGINT"
    )
    numbered = with_global_row_number(ranks, ["rank", "page_id"], "place")
    quantiles = numbered.join(broadcast_if_small(positions_df, len(positions)), "place")
    return quantiles.select("permille", col("rank").alias("threshold"))


def spearman_correlation(points: DataFrame, group_col: str) -> DataFrame:
    """Compute Spearman's ``correlation`` of ``x`` and ``y`` and the ``n_pages`` count per group.

    Ties get their average position. Row numbers are global rather than per group; the resulting
    offset does not affect the correlation. The result is null if either variable is constant.
    """
    checkpointed = checkpoint(points.select(group_col, "page_id", "x", "y"))
    ranked = checkpointed
    for axis in ("x", "y"):
        numbered = with_global_row_number(
            checkpointed.select(group_col, axis, "page_id"),
            [group_col, axis, "page_id"],
            "n",
        )
        midranks = numbered.groupBy(group_col, axis).agg(
            _midrange("n").alias(f"{axis}_place")
        )
        ranked = skew_join(ranked, midranks, [group_col, axis], probe=checkpointed)
    stddev_product = stddev_pop("x_place") * stddev_pop("y_place")
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = when(
        has_variance, try_divide(covar_pop("x_place", "y_place"), stddev_product)
    )
    return ranked.groupBy(group_col).agg(
        count("*").alias("n_pages"),
        F.round(correlation, REPORTED_DECIMALS).alias("correlation"),
    )


def _midrange(column: str) -> Column:
    return (F.min(column) + F.max(column)) / 2
