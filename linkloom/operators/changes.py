"""Operators on the link change feed.

These operators keep the feed's column names, ``src_id`` and ``dst_id``. Changes to a link are
applied in order of ``changed_at``, then ``change_id``, regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    struct,
    when,
)

from linkloom.functions.times import micros_between, week_start
from linkloom.operators.frames import union_all
from linkloom.operators.ordering import small_table_window, range_partition_and_sort
from linkloom.runtime.workspace import checkpoint

LINK_KEY_COLUMNS = ("src_id", "dst_id")


def _is_valid_change() -> Column:
    has_link_key = col("src_id").isNotNull() & col("dst_id").isNotNull()
    has_valid_kind = col("change_kind").isin("add", "remove").eqNullSafe(True)
    return has_link_key & has_valid_kind & col("changed_at").isNotNull()


def is_add() -> Column:
    """Return whether a valid change is an addition."""
    return col("change_kind") == "add"


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the additions and removals that have both page ids and a timestamp."""
    return changes.filter(_is_valid_change())


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that ``filter_valid_changes`` rejects."""
    return changes.filter(~_is_valid_change())


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each link's latest valid change and whether it leaves the link ``present``."""
    change = struct(
        col("changed_at").alias("last_changed_at"),
        col("change_id").alias("last_change_id"),
        is_add().alias("present"),
    )
    return (
        filter_valid_changes(changes)
        .groupBy(*LINK_KEY_COLUMNS)
        .agg(F.max(change).alias("last"))
        .select(*LINK_KEY_COLUMNS, "last.*")
    )


def links_before_and_after(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each distinct link and whether it exists ``before`` and ``after`` all ``changes``."""
    initial_links = links.select("src", "dst", lit(True).alias("before"))
    latest_states = (
        get_latest_changes(changes)
        .select(*LINK_KEY_COLUMNS, "present")
        .toDF("src", "dst", "after")
    )
    was_linked = count("before") > 0
    by_link = union_all([initial_links, latest_states]).groupBy("src", "dst")
    return by_link.agg(
        was_linked.alias("before"), coalesce(F.max("after"), was_linked).alias("after")
    )


def links_by_week(
    links: DataFrame, changes: DataFrame, weeks: Mapping[date, str]
) -> DataFrame:
    """Return each distinct link with one boolean per week, true if it exists at that week's end.

    ``weeks`` maps Mondays to column names. ``links`` is the graph before any change.
    """
    change = struct("changed_at", "change_id", is_add().alias("present"))
    latest_state_aggs = [
        F.max(when(col("week") <= lit(monday), change))["present"].alias(name)
        for monday, name in weeks.items()
    ]
    changes_with_week = filter_valid_changes(changes).withColumn(
        "week", week_start("changed_at")
    )
    weekly_states = (
        changes_with_week.groupBy(*LINK_KEY_COLUMNS)
        .agg(*latest_state_aggs)
        .toDF("src", "dst", *weeks.values())
    )
    initial_links = links.select("src", "dst", lit(True).alias("before"))
    is_linked_aggs = [
        coalesce(F.max(name), F.max("before"), lit(False)).alias(name)
        for name in weeks.values()
    ]
    return (
        union_all([initial_links, weekly_states])
        .groupBy("src", "dst")
        .agg(*is_linked_aggs)
    )


def find_reverted_additions(changes: DataFrame, max_gap_micros: int) -> DataFrame:
    """Return each addition whose link is next removed within ``max_gap_micros`` microseconds.

    Changes are range-partitioned evenly by link and time, so a hot link with many changes is spread
    over several tasks. Each partition's first removal is made available to earlier partitions
    through a broadcast of one row per partition.
    """
    sort_keys = [*LINK_KEY_COLUMNS, "changed_at", "change_id"]
    deduplicated = checkpoint(
        filter_valid_changes(changes).select(*sort_keys, "change_kind").distinct()
    )
    partitioned = checkpoint(
        range_partition_and_sort(deduplicated, sort_keys).withColumn(
            "range", spark_partition_id()
        )
    )
    removal = when(~is_add(), struct(*sort_keys))

    later_partitions = small_table_window(desc("range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_removals = partitioned.groupBy("range").agg(F.min(removal).alias("first"))
    boundary_removals = first_removals.select(
        "range", F.min("first").over(later_partitions).alias("handed")
    )
    latest_first = Window.partitionBy("range", *LINK_KEY_COLUMNS).orderBy(
        *map(desc, sort_keys[2:])
    )
    with_next_removal = partitioned.join(
        broadcast(boundary_removals), "range"
    ).withColumn("next", coalesce(F.min(removal).over(latest_first), "handed"))
    same_link = struct("next.src_id", "next.dst_id") == struct(*LINK_KEY_COLUMNS)
    within_max_gap = micros_between("changed_at", "next.changed_at") <= max_gap_micros
    return with_next_removal.filter(is_add() & same_link & within_max_gap).select(
        col("change_id").alias("add_id"),
        col("next.change_id").alias("remove_id"),
        *LINK_KEY_COLUMNS,
        col("changed_at").alias("added_at"),
        col("next.changed_at").alias("removed_at"),
    )
