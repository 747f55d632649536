"""Link validity periods (SCD Type 2), built from an edge table and its change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from linkloom.operators.changes import LINK_KEY_COLUMNS, is_add, filter_valid_changes
from linkloom.operators.frames import union_all
from linkloom.operators.ordering import (
    with_group_row_number,
    small_table_window,
    range_partition_and_sort,
)
from linkloom.runtime.workspace import checkpoint, materialize, release

# Links in the initial snapshot are treated as added at a null timestamp, which sorts first.
_EVENT_ORDER = (*LINK_KEY_COLUMNS, "changed_at", "change_id")


def build_validity_periods(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per link and validity period, with the changes that opened and closed it.

    ``links`` is the initial snapshot, so its periods have no opening change. Adding an existing
    link or removing a missing one is a no-op. Only links that have changes are sorted.
    """
    initial_links = links.select("src", "dst").toDF(*LINK_KEY_COLUMNS).distinct()
    change_events = materialize(
        filter_valid_changes(changes)
        .select(*_EVENT_ORDER, is_add().alias("opens"))
        .distinct()
    )
    initial_events = initial_links.join(
        change_events.select(*LINK_KEY_COLUMNS).distinct(), [*LINK_KEY_COLUMNS], "semi"
    )
    events = materialize(
        union_all([change_events, initial_events.withColumn("opens", lit(True))])
    )
    transitions = materialize(
        _filter_state_changes(events).withColumn("pair", struct(*LINK_KEY_COLUMNS))
    )
    release(change_events, events)

    def max_where(condition: Column, name: str) -> Column:
        return F.max(when(condition, col(name)))

    opens = col("opens")
    period_no = ceil(col("flip_no") / 2).cast("int").alias("period_no")
    periods = (
        with_group_row_number(transitions, "pair", _EVENT_ORDER[2:], "flip_no")
        .groupBy(*LINK_KEY_COLUMNS, period_no)
        .agg(
            max_where(opens, "change_id").alias("opened_by"),
            max_where(opens, "changed_at").alias("valid_from"),
            max_where(~opens, "change_id").alias("closed_by"),
            max_where(~opens, "changed_at").alias("valid_to"),
        )
    )
    unchanged_links = initial_links.join(
        transitions.filter(col("changed_at").isNull()), [*LINK_KEY_COLUMNS], "anti"
    )
    return union_all([periods, unchanged_links.withColumn("period_no", lit(1))])


def _filter_state_changes(events: DataFrame) -> DataFrame:
    """Keep only events that change a link's state, so its open and close events alternate.

    Events are range-partitioned evenly, which spreads a link with very many events across several
    tasks. The last event of each partition is passed to the next through a broadcast table with
    one row per partition.
    """
    partitioned = checkpoint(
        range_partition_and_sort(events, _EVENT_ORDER).withColumn(
            "range", spark_partition_id()
        )
    )
    event = struct(*_EVENT_ORDER, "opens")
    last_events = partitioned.groupBy("range").agg(F.max(event).alias("last"))
    boundary_events = last_events.select(
        "range", lag("last").over(small_table_window("range")).alias("handed")
    )
    link_window = Window.partitionBy("range", *LINK_KEY_COLUMNS).orderBy(
        *_EVENT_ORDER[2:]
    )
    with_previous = partitioned.join(broadcast(boundary_events), "range").withColumn(
        "previous", coalesce(lag(event).over(link_window), "handed")
    )
    is_same_link = struct("previous.src_id", "previous.dst_id") == struct(
        *LINK_KEY_COLUMNS
    )
    was_open = (is_same_link & col("previous.opens")).eqNullSafe(True)
    return with_previous.filter(col("opens") != was_open).select(*events.columns)
