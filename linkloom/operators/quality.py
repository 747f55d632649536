"""Data quality checks to run on a graph before ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    col,
    count,
    count_distinct,
    explode,
    lit,
    size,
    struct,
    when,
)

from linkloom.functions import link_lines
from linkloom.operators.frames import union_all
from linkloom.operators.links import prefix_page_columns
from linkloom.operators.skew import skew_join, with_group_aggregates
from linkloom.runtime.workspace import materialize


def audit_lines(lines: DataFrame, n_titles: int) -> DataFrame:
    """Return one row per ``line_pos`` and ``finding``, with the ``line_text``. Omit clean lines.

    An invalid line reports only its first defect. A valid line reports every applicable finding.
    """
    text = col("line_text")
    src = col("src")
    targets = col("targets")
    is_valid = col("defect").isNull()
    parsed = lines.withColumn(
        "defect", link_lines.get_invalid_reason(text)
    ).withColumns(
        {
            "src": when(is_valid, link_lines.parse_source_id(text)),
            "targets": when(is_valid, link_lines.targets(text)),
        }
    )

    def is_untitled(page_id: Column) -> Column:
        return ~page_id.between(1, n_titles)

    checks = {
        "extra_colon": link_lines.has_second_colon(text),
        "no_targets": size(targets) == 0,
        "repeated_target": size(array_distinct(targets)) < size(targets),
        "self_link": array_contains(targets, src),
        "untitled_source": is_untitled(src),
        "untitled_target": is_untitled(array_min(targets))
        | is_untitled(array_max(targets)),
    }
    failed_checks = [
        when(is_valid & condition, finding) for finding, condition in checks.items()
    ]
    findings = array_compact(array("defect", *failed_checks)).alias("findings")
    checked = materialize(parsed.select("line_pos", "src", findings))

    sources = checked.select("line_pos", "src").filter(src.isNotNull())
    duplicate_sources = with_group_aggregates(
        sources, "src", first_pos=F.min("line_pos")
    ).filter(col("line_pos") > col("first_pos"))
    all_findings = union_all(
        [
            checked.select("line_pos", explode("findings").alias("finding")),
            duplicate_sources.select(
                "line_pos", lit("repeated_source").alias("finding")
            ),
        ]
    )
    return all_findings.join(lines, "line_pos")


def find_missing_targets(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the link targets missing from ``pages``, with their most common ``anchor_text``."""
    anchor_links = links.select("src", "dst", "anchor_text")
    dangling = skew_join(
        anchor_links, prefix_page_columns(pages.select("page_id"), "dst"), "dst", "anti"
    )
    dangling = materialize(dangling.withColumnRenamed("dst", "page_id"))
    counts = dangling.groupBy("page_id").agg(
        count("*").alias("n_links"), count_distinct("src").alias("n_sources")
    )
    anchor_counts = (
        dangling.filter(col("anchor_text") != "")
        .groupBy("page_id", "anchor_text")
        .count()
    )
    most_common_anchor = F.min(struct(-col("count"), "anchor_text"))["anchor_text"]
    anchors = anchor_counts.groupBy("page_id").agg(
        most_common_anchor.alias("common_anchor")
    )
    return counts.join(anchors, "page_id", "left")
