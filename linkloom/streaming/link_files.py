"""Streaming ingestion of link files."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    sort_array,
)
from pyspark.sql.streaming import DataStreamWriter

from linkloom.operators.links import malformed_lines, parse_adjacency
from linkloom.sources.keyed_table import MergeOnReadTable
from linkloom.streaming.base import StreamJob, idempotent_commit_writer

EDGE_SCHEMA = "src BIGINT, dst BIGINT, out_degree BIGINT, repeats BOOLEAN"
_TOTALS_SCHEMA = "page_id BIGINT, n_links BIGINT, n_lines BIGINT, link_weight DOUBLE"


class LinkFileIngestJob(StreamJob):
    """Appends links from incoming text files to ``edges`` and maintains totals per target page.

    Malformed lines are written to ``quarantine``. Totals are computed from the stored edges
    rather than the raw text, so the two stay consistent.
    """

    @property
    def totals(self) -> MergeOnReadTable:
        """Table of link count, input line count and total link weight per target page."""
        return MergeOnReadTable(
            self.spark, f"{self.folder}/totals", _TOTALS_SCHEMA, ["page_id"]
        )

    def writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        lines_df = self.reader().text(self.inbox).toDF("line_text")
        quarantine_writer = malformed_lines(lines_df).writeStream.format("text")
        yield "quarantine", quarantine_writer.option(
            "path", f"{self.folder}/quarantine"
        )

        edge_path = f"{self.folder}/edges"
        yield "edges", _edges(lines_df).writeStream.format("parquet").option(
            "path", edge_path
        )

        edges_df = self.reader().schema(EDGE_SCHEMA).parquet(edge_path)
        totals_df = edges_df.groupBy(col("dst").alias("page_id")).agg(
            count("*").alias("n_links"),
            count_if(~col("repeats")).alias("n_lines"),
            F.sum(1 / col("out_degree")).alias("link_weight"),
        )
        yield "totals", idempotent_commit_writer(
            totals_df, self.totals, self.totals.upsert
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def _edges(lines_df: DataFrame) -> DataFrame:
    """Return one row per link; ``repeats`` flags duplicates after the first within a line."""
    adjacency_df = parse_adjacency(lines_df).select(
        "src", sort_array("neighbors").alias("dst")
    )
    degree = size("dst")
    prev_dst = F.slice(array_prepend("dst", lit(None).cast("bigint")), 1, degree)
    lag_df = adjacency_df.withColumns(
        {"previous": prev_dst, "out_degree": degree.cast("bigint")}
    )
    links_df = lag_df.select("src", "out_degree", inline(arrays_zip("dst", "previous")))
    is_duplicate = col("previous").eqNullSafe(col("dst"))
    return links_df.select("src", "dst", "out_degree", is_duplicate.alias("repeats"))
