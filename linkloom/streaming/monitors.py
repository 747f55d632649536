"""Change feed monitors for hourly activity, link bursts and quickly reverted links."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    posexplode,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from linkloom.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_time,
    shift_time,
    micros_between,
)
from linkloom.operators.changes import (
    LINK_KEY_COLUMNS,
    is_add,
    find_reverted_additions,
    filter_invalid_changes,
    filter_valid_changes,
)
from linkloom.operators.membership import bloom_filter_rows
from linkloom.operators.skew import skew_join
from linkloom.runtime import files
from linkloom.runtime.workspace import materialize
from linkloom.sources.keyed_table import MergeOnReadTable
from linkloom.sources.store import GraphStore
from linkloom.streaming.base import (
    StreamJob,
    idempotent_commit_writer,
    deduplicate_stream,
    for_each_batch,
)

LATENESS_THRESHOLD = 10 * MICROS_PER_MINUTE
BURST_WINDOW = "1 hour"
BURST_SLIDE = "15 minutes"
BURST_MIN_SOURCES = 10
REVERT_WINDOW = MICROS_PER_HOUR


class HourlyChangesJob(StreamJob):
    """Counts additions, removals, edited pages and late changes per hour of ``changed_at``.

    A late-arriving change updates the row for its event-time hour. Invalid changes are written
    to ``quarantine``.
    """

    @property
    def hours(self) -> MergeOnReadTable:
        """Table with one row per hour that has at least one valid change."""
        schema = "hour_start TIMESTAMP, n_adds BIGINT, n_removes BIGINT, n_sources BIGINT, n_late BIGINT"
        return MergeOnReadTable(
            self.spark, f"{self.folder}/hours", schema, ["hour_start"]
        )

    def writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        changes_df = self.changes()
        quarantine_writer = filter_invalid_changes(changes_df).writeStream.format(
            "parquet"
        )
        yield "quarantine", quarantine_writer.option(
            "path", f"{self.folder}/quarantine"
        )

        # Explode each change into two facts: the change itself and an edit to its source page in
        # that hour. Deduplicating the facts turns both distinct counts into plain counts.
        facts_df = filter_valid_changes(changes_df).select(
            "*", posexplode(array("change_id", "src_id")).alias("fact", "id")
        )
        is_change = col("fact") == 0
        facts_df = facts_df.select(
            floor_time("changed_at", MICROS_PER_HOUR).alias("hour_start"),
            when(is_change, col("change_kind")).otherwise("source").alias("kind"),
            "id",
            (
                is_change
                & (micros_between("changed_at", "received_at") > LATENESS_THRESHOLD)
            ).alias("is_late"),
        )
        yield "hours", idempotent_commit_writer(
            deduplicate_stream(facts_df), self.hours, self._count
        )

    def result(self) -> DataFrame:
        return self.hours.read()

    def _count(self, facts_df: DataFrame, batch_id: int) -> None:
        kind = col("kind")
        counts_df = facts_df.groupBy("hour_start").agg(
            count_if(kind == "add").alias("n_adds"),
            count_if(kind == "remove").alias("n_removes"),
            count_if(kind == "source").alias("n_sources"),
            count_if("is_late").alias("n_late"),
        )
        self.hours.upsert(self.hours.plus(counts_df), batch_id)


class LinkBurstsJob(StreamJob):
    """Alerts when more pages add links to a page in one hour than link to it in the store."""

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, store: GraphStore
    ) -> None:
        super().__init__(spark, inbox, folder)
        self.store = store
        self.known = MergeOnReadTable(
            spark,
            f"{folder}/known",
            "page_id BIGINT, known_linkers BIGINT",
            ["page_id"],
        )
        key_columns = ["page_id", "window_start"]
        schema = "page_id BIGINT, window_start TIMESTAMP, n_sources BIGINT"
        self.windows = MergeOnReadTable(spark, f"{folder}/windows", schema, key_columns)
        self.alerts = MergeOnReadTable(
            spark, f"{folder}/alerts", f"{schema}, known_linkers BIGINT", key_columns
        )

    def writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        baseline_df = self.store.links.groupBy("dst").agg(count_distinct("src"))
        self.known.replace(baseline_df.toDF("page_id", "known_linkers"), 0)

        additions_df = filter_valid_changes(self.changes()).filter(is_add())
        windowed_df = additions_df.select(
            col("dst_id").alias("page_id"),
            window("changed_at", BURST_WINDOW, BURST_SLIDE)["start"].alias(
                "window_start"
            ),
            "src_id",
        )
        yield "alerts", idempotent_commit_writer(
            deduplicate_stream(windowed_df), self.windows, self._count
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _count(self, sources_df: DataFrame, batch_id: int) -> None:
        deltas_df = sources_df.groupBy(*self.windows.keys).agg(
            count("*").alias("n_sources")
        )
        windows_df = materialize(self.windows.plus(deltas_df))
        candidates_df = windows_df.filter(col("n_sources") >= BURST_MIN_SOURCES)
        joined_df = candidates_df.join(
            self.known.read_keys(candidates_df), "page_id", "left"
        ).fillna(0)
        # Commit the alerts first: until the windows are committed, a retry gets the same counts.
        self.alerts.upsert(
            joined_df.filter(col("n_sources") > col("known_linkers")), batch_id
        )
        self.windows.upsert(windows_df, batch_id)


class RevertedLinksJob(StreamJob):
    """Matches each link addition to its removal, if the removal follows within an hour.

    Valid changes are appended to ``log``, partitioned by day. Each batch reads back only the
    affected and adjacent hours for its own (source, target) pairs and recomputes their matches.
    Appending a batch twice is safe because changes are deduplicated.
    """

    @property
    def matches(self) -> MergeOnReadTable:
        """Table with one row per reverted addition."""
        schema = (
            "add_id BIGINT, remove_id BIGINT, src_id BIGINT, dst_id BIGINT, "
            "added_at TIMESTAMP, removed_at TIMESTAMP"
        )
        return MergeOnReadTable(
            self.spark, f"{self.folder}/matches", schema, ["add_id"]
        )

    def writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        yield "matches", for_each_batch(
            filter_valid_changes(self.changes()), self._match
        )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        log_path = f"{self.folder}/log"
        dated_df = batch_df.withColumn("day", _epoch_day(col("changed_at")))
        dated_df.write.mode("append").partitionBy("day").parquet(log_path)

        period = floor_time("changed_at", REVERT_WINDOW)
        affected_periods = array(
            *[shift_time(period, offset * REVERT_WINDOW) for offset in (-1, 0, 1)]
        )
        keys_df = materialize(
            batch_df.select(
                *LINK_KEY_COLUMNS, explode(affected_periods).alias("period")
            ).distinct()
        )
        days = keys_df.select(_epoch_day(col("period"))).distinct().toLocalIterator()
        partition_dirs = {f"day={day}" for (day,) in days}.intersection(
            files.list_file_names(spark, log_path)
        )
        if partition_dirs:
            log_df = spark.read.schema(batch_df.schema).parquet(
                *[f"{log_path}/{name}" for name in partition_dirs]
            )
            log_df = log_df.withColumn("period", period)
            candidates_df = materialize(
                bloom_filter_rows(log_df, keys_df, keys_df.columns)
            )
            affected_df = skew_join(candidates_df, keys_df, keys_df.columns, "semi")
            self.matches.upsert(
                find_reverted_additions(affected_df, REVERT_WINDOW), batch_id
            )


def _epoch_day(timestamp: Column) -> Column:
    """Return the number of UTC days since the Unix epoch."""
    return (unix_micros(floor_time(timestamp, MICROS_PER_DAY)) / MICROS_PER_DAY).cast(
        "int"
    )
