"""Jobs that ingest, validate and export dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from linkloom.functions.numeric import or_zero
from linkloom.operators.degrees import compute_degrees
from linkloom.operators.export import format_link_lines, renumber_pages
from linkloom.operators.links import explode_adjacency, malformed_lines, parse_adjacency
from linkloom.operators.quality import audit_lines
from linkloom.runtime.files import publishing
from linkloom.runtime.workspace import materialize, new_shared_path
from linkloom.sources.dump import (
    LINK_FILES,
    TITLE_FILES,
    open_dump,
    read_title_files,
    quarantine_malformed_lines,
)
from linkloom.sources.store import GraphStore
from linkloom.sources.tables import ensure_min_parallelism, write_table
from linkloom.sources.text import read_lines, write_lines

ID_MAPPING = "page_ids.parquet"


def read_adjacency(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load a dump's link files into a typed adjacency table, one row per valid line.

    Malformed lines are written unchanged to ``quarantine``, or fail the job if ``strict``.
    """
    lines = read_lines(spark, open_dump(spark, data_dir).links_path, "line_text")
    quarantine_malformed_lines(malformed_lines(lines), quarantine, strict=strict)
    return write_table(parse_adjacency(lines), output)


def read_titles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load a dump's title files into a page table whose ids are the line numbers."""
    return write_table(
        read_title_files(spark, open_dump(spark, data_dir).titles_path), output
    )


def adjacency_to_edges(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write one row per link occurrence, with its file position and its line's out-degree."""
    lines = ensure_min_parallelism(open_dump(spark, data_dir).placed_link_lines)
    edges = explode_adjacency(parse_adjacency(lines))
    return write_table(
        edges.select("line_pos", "link_no", "src", "dst", "out_degree"), output
    )


def audit_link_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """List the link lines that are malformed or would distort the ranks.

    The output table also includes each line's text.
    """
    dump = open_dump(spark, data_dir)
    findings = audit_lines(
        ensure_min_parallelism(dump.placed_link_lines), dump.n_titles
    )
    return write_table(findings, output).select("line_pos", "finding")


def dump_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a dump in one row, including the page count each PageRank variant divides by."""
    dump = open_dump(spark, data_dir)
    sources = dump.adjacency.groupBy(col("src").alias("page_id")).agg(
        count("*").alias("lines")
    )
    pages = compute_degrees(dump.links, dump.titled_ids).join(
        sources, "page_id", "full"
    )
    has_title = dump.is_titled(col("page_id"))
    is_dead_end = has_title & (col("out_links") == 0)
    is_orphan = has_title & (col("in_links") == 0)
    return pages.agg(
        count_if(has_title).alias("n_titles"),
        lit(dump.link_lines.count()).cast("bigint").alias("n_lines"),
        or_zero(F.sum("lines")).alias("n_valid_lines"),
        count("lines").alias("n_sources"),
        or_zero(F.sum("out_links")).alias("n_links"),
        or_zero(F.sum("out_pages")).alias("n_distinct_links"),
        or_zero(F.sum("self_links")).alias("n_self_links"),
        count_if(~has_title).alias("n_untitled_ids"),
        count_if(is_dead_end).alias("n_dead_ends"),
        count_if(is_orphan).alias("n_orphans"),
        count_if(is_dead_end & is_orphan).alias("n_isolated"),
    )


def export_dump(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Convert a store with sparse ids into a dump that the ranking jobs can read.

    Writes the link files, the title files and an old-to-new id mapping table to ``output``.
    """
    store = GraphStore(spark, data_dir)
    with publishing(spark, output or new_shared_path(spark, "dump")) as staging_dir:
        pages = materialize(renumber_pages(store.catalog))
        lines = materialize(format_link_lines(store.links, pages, store.n_pages))
        write_lines(
            pages, col("title_line"), f"{staging_dir}/{TITLE_FILES}", ["new_id"]
        )
        write_lines(lines, col("link_line"), f"{staging_dir}/{LINK_FILES}")
        pages.select("page_id", "new_id").write.parquet(f"{staging_dir}/{ID_MAPPING}")
    return pages.join(lines, "new_id", "left").select(*pages.columns, "link_line")
