"""Export of tables with sparse ids to the line-based dump format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    floor,
    lit,
    repeat,
    sort_array,
    struct,
)

from linkloom.functions.text import replace_line_breaks
from linkloom.operators.links import join_ends
from linkloom.operators.ordering import with_global_row_number
from linkloom.operators.skew import N_SALTS_COLUMN, KeyDistribution


def renumber_pages(catalog: DataFrame) -> DataFrame:
    """Return each page's ``title_line`` and a dense ``new_id`` assigned in title byte order."""
    lines = catalog.select(
        "page_id", replace_line_breaks(col("title")).alias("title_line")
    )
    numbered = with_global_row_number(lines, ["title_line", "page_id"], "new_id")
    return numbered.select("page_id", "new_id", "title_line")


def format_link_lines(links: DataFrame, pages: DataFrame, n_pages: int) -> DataFrame:
    """Build a ``link_line`` for each ``new_id`` that links to any of the renumbered ``pages``.

    Duplicate links are aggregated into counts first. To limit skew, a hot source's targets are then
    range-partitioned and formatted separately, so only the formatted chunks reach a single task.
    """
    pairs = links.select("src", "dst")
    renumbered = join_ends(pairs, pages.select("page_id", "new_id"))
    chunk_id = floor(col("dst_new_id") / (n_pages + 1) * col(N_SALTS_COLUMN))
    counts = KeyDistribution.of(pairs, "src").with_slice_count(renumbered)
    counts = counts.groupBy("src_new_id", chunk_id, "dst_new_id").count()
    target_text = repeat(
        concat(lit(" "), col("to").cast("string")), col("n").cast("int")
    )
    chunks = (
        counts.toDF("new_id", "piece", "to", "n")
        .withColumn("text", target_text)
        .groupBy("new_id", "piece")
        .agg(F.min("to").alias("to"), _concat_targets().alias("text"))
    )
    line = concat(col("new_id").cast("string"), lit(":"), _concat_targets())
    return chunks.groupBy("new_id").agg(line.alias("link_line"))


def _concat_targets() -> Column:
    """Return an aggregate expression that concatenates a group's ``text`` values ordered by ``to``."""
    return array_join(sort_array(collect_list(struct("to", "text")))["text"], "")
