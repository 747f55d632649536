"""A persisted edge table that is updated by merging batches of link changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from linkloom.operators.changes import (
    LINK_KEY_COLUMNS,
    get_latest_changes,
    filter_invalid_changes,
)
from linkloom.runtime.workspace import materialize
from linkloom.sources.keyed_table import MergeOnReadTable
from linkloom.sources.tables import SCHEMAS

_PAIR_SCHEMA = (
    "src_id BIGINT, dst_id BIGINT, at_start BOOLEAN, present BOOLEAN, "
    "last_change_id BIGINT, last_changed_at TIMESTAMP"
)


class EdgeTable:
    """The current state of each edge, with the latest change applied to it.

    Deleted edges are kept as tombstones, so an older, late-arriving insert cannot restore them.
    Merges are therefore idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.pairs = MergeOnReadTable(
            spark, f"{folder}/pairs", _PAIR_SCHEMA, LINK_KEY_COLUMNS
        )
        self.quarantine = MergeOnReadTable(
            spark, f"{folder}/quarantine", SCHEMAS["link_changes"], ["change_id"]
        )

    def start(self, links_df: DataFrame) -> None:
        """Initialize the table with the deduplicated ``links_df``; no-op if already initialized."""
        edges_df = links_df.select("src", "dst").distinct().toDF(*LINK_KEY_COLUMNS)
        initial_state_cols = {
            "at_start": lit(True),
            "present": lit(True),
            "last_change_id": lit(None).cast("bigint"),
            "last_changed_at": lit(None).cast("timestamp"),
        }
        self.pairs.replace(edges_df.withColumns(initial_state_cols), 0)

    def merge(self, changes_df: DataFrame) -> None:
        """Apply valid changes and quarantine invalid ones."""
        self.set_aside(changes_df)
        self.apply(self.decide(changes_df))

    def decide(self, changes_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for edges with a newer change, plus ``was_present``."""
        latest_df = materialize(get_latest_changes(changes_df))
        existing_df = self.pairs.read_keys(latest_df).select(
            *LINK_KEY_COLUMNS, struct("*").alias("old")
        )
        is_newer = col("old.last_change_id").isNull() | (
            struct("last_changed_at", "last_change_id")
            > struct("old.last_changed_at", "old.last_change_id")
        )
        updates_df = latest_df.join(existing_df, [*LINK_KEY_COLUMNS], "left").filter(
            is_newer
        )
        return materialize(
            updates_df.select(
                *latest_df.columns,
                col("old.at_start").eqNullSafe(True).alias("at_start"),
                col("old.present").eqNullSafe(True).alias("was_present"),
            )
        )

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert the rows returned by :meth:`decide`."""
        if not updates_df.isEmpty():
            self.pairs.upsert(updates_df.drop("was_present"))

    def set_aside(self, changes_df: DataFrame) -> None:
        """Quarantine invalid changes, skipping duplicates and those already quarantined."""
        invalid_df = filter_invalid_changes(changes_df).distinct()
        quarantined_df = self.quarantine.read_keys(invalid_df)
        new_invalid_df = materialize(
            invalid_df.join(quarantined_df, "change_id", "anti")
        )
        if not new_invalid_df.isEmpty():
            self.quarantine.upsert(new_invalid_df)

    def links(self) -> DataFrame:
        """Return ``src`` and ``dst`` of the active edges."""
        return (
            self.pairs.read()
            .filter("present")
            .select(*LINK_KEY_COLUMNS)
            .toDF("src", "dst")
        )

    def read(self) -> DataFrame:
        """Return active edges with their ``status`` (kept, updated or inserted) and last change."""
        status = (
            when(col("last_change_id").isNull(), "kept")
            .when(col("at_start"), "updated")
            .otherwise("inserted")
        )
        active_df = self.pairs.read().filter("present")
        return active_df.select(
            *LINK_KEY_COLUMNS,
            status.alias("status"),
            "last_change_id",
            "last_changed_at",
        )
