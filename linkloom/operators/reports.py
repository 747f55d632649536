"""Build ranking reports by joining ranks with page titles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkloom.defaults import TOP_K
from linkloom.functions.numeric import ranking_order
from linkloom.operators.ordering import (
    broadcast_if_small,
    with_global_row_number,
    top_k_rows,
)

REPORT_COLUMNS = ("position", "page_id", "title", "rank")


def top_ranked_pages(ranks: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` pages by rank, with their ``position``."""
    return top_k_rows(ranks, ranking_order(), k)


def with_titles(ranked_pages: DataFrame, titles: DataFrame, max_rows: int) -> DataFrame:
    """Join titles onto ``ranked_pages``, which has at most ``max_rows`` rows.

    A page without a title is dropped and leaves a gap in ``position``.
    """
    extra_columns = [
        column for column in ranked_pages.columns if column not in REPORT_COLUMNS
    ]
    joined = titles.join(broadcast_if_small(ranked_pages, max_rows), "page_id")
    return joined.select(*extra_columns, *REPORT_COLUMNS)


def build_top_report(ranks: DataFrame, titles: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` pages with their titles, dropping any that have no title."""
    return with_titles(top_ranked_pages(ranks, k), titles, k)


def build_full_report(ranks: DataFrame, titles: DataFrame) -> DataFrame:
    """Return every ranked page that has a title, with its position among all ranked pages."""
    ranked_pages = with_global_row_number(ranks, ranking_order(), "position")
    return ranked_pages.join(titles, "page_id").select(*REPORT_COLUMNS)
