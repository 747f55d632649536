"""A merge-on-read table with one row per key, where upserts write only the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from linkloom.operators.frames import union_all
from linkloom.operators.membership import semi_join
from linkloom.operators.ordering import top_k_per_group
from linkloom.runtime.files import get_folder_size
from linkloom.runtime.workspace import (
    store_with_count,
    materialize,
    release,
    create_local_table,
)
from linkloom.sources.commits import Commit, CommitLog

# A read merges at most this many deltas. At this limit, the next upsert triggers compaction.
MAX_UPDATES = 20
# Compaction writes a new snapshot once the deltas reach this fraction of the snapshot's size.
REWRITE_SHARE = 0.25
# Snapshots and compacted deltas are hash-partitioned by key into a power-of-two number of
# buckets, each with up to this many rows.
BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 4096

_VERSION = "_version"
# Prefix of the partition column name; the suffix is the number of buckets.
_BUCKET_OF = "bucket_of_"


class MergeOnReadTable:
    """A table stored as the latest full snapshot plus the deltas committed after it."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.spark = spark
        self.commits = CommitLog(spark, root)
        self.schema = schema
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._merged(*self._live_commits())

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``keys_df``, using bucket pruning."""

        @cache
        def get_bucket_ids() -> list[int]:
            return [
                row[0]
                for row in keys_df.select(self._bucket(MAX_BUCKETS))
                .distinct()
                .collect()
            ]

        snapshot, deltas = self._live_commits()
        versions_df = self._versions(snapshot + deltas, get_bucket_ids)
        return self._newest(semi_join(versions_df, keys_df, self.keys))

    def plus(self, increments_df: DataFrame) -> DataFrame:
        """Return the sum of the stored values and increments for each key in ``increments_df``."""
        increments_df = materialize(increments_df)
        sum_cols = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in self.keys
        ]
        return (
            union_all([self.read_keys(increments_df), increments_df])
            .groupBy(*self.keys)
            .agg(*sum_cols)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``. Skipped if the log has already reached ``version``."""
        self._commit(df, version, "full")

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` by key. Skipped if the log has already reached ``version``."""
        snapshot, deltas = self._live_commits()
        if len(deltas) < MAX_UPDATES:
            self._commit(df, version, "update")
            return
        incoming_df = materialize(
            df.withColumn(_VERSION, lit(self.commits.next_number()))
        )
        if self._size(deltas) < REWRITE_SHARE * self._size(snapshot):
            self._commit(self._merged([], deltas, incoming_df), version, "folded")
        else:
            self._commit(self._merged(snapshot, deltas, incoming_df), version, "full")

    def _commit(self, df: DataFrame, version: int | None, kind: str) -> None:
        """Commit ``df``, retaining the previous snapshot and deltas for in-flight readers."""
        snapshot, deltas = self._live_commits()
        version = self.commits.next_number() if version is None else version
        write_fn = (
            df.write.parquet if kind == "update" else partial(self._write_buckets, df)
        )
        if self.commits.commit(version, write_fn, kind) and kind != "update":
            self.commits.expire(keep=[self.commits.latest(), *snapshot, *deltas])

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(n_buckets))

    def _write_buckets(self, df: DataFrame, path: str) -> None:
        stored_df, n_rows = store_with_count(materialize, df)
        n_buckets = min(1 << (n_rows // BUCKET_ROWS).bit_length(), MAX_BUCKETS)
        if n_buckets == 1:
            stored_df.write.parquet(path)
        else:
            bucket_col = f"{_BUCKET_OF}{n_buckets}"
            bucketed_df = stored_df.withColumn(
                bucket_col, self._bucket(n_buckets)
            ).hint("rebalance", bucket_col)
            bucketed_df.write.partitionBy(bucket_col).parquet(path)
        release(stored_df)

    def _live_commits(self) -> tuple[list[Commit], list[Commit]]:
        """Return the latest snapshot, if any, and the deltas that apply on top of it."""
        deltas: list[Commit] = []
        for commit in self.commits.newest_first():
            if commit.kind == "full":
                return [commit], deltas
            if not deltas or deltas[-1].kind != "folded":
                deltas.append(commit)
        return [], deltas

    def _merged(
        self, snapshot: list[Commit], deltas: list[Commit], *incoming_dfs: DataFrame
    ) -> DataFrame:
        base_df = self._versions(snapshot).drop(_VERSION)
        if not deltas:
            return base_df
        changed_df = union_all([self._versions(deltas), *incoming_dfs])
        unchanged_df = base_df.join(changed_df, self.keys, "anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(self._newest(changed_df))

    def _versions(
        self,
        commits: list[Commit],
        get_bucket_ids: Callable[[], list[int]] | None = None,
    ) -> DataFrame:
        """Read ``commits`` with a version column, optionally pruning buckets.

        Bucket ids are modulo ``MAX_BUCKETS``. Pruning is best-effort, so rows from other buckets
        may also be returned.
        """

        def read_commit(commit: Commit) -> DataFrame:
            df = self.spark.read.schema(self.schema).parquet(commit.path)
            if (bucket_col := df.columns[-1]).startswith(_BUCKET_OF):
                n_buckets = int(bucket_col.removeprefix(_BUCKET_OF))
                if get_bucket_ids:
                    df = df.filter(
                        col(bucket_col).isin(
                            {bucket_id % n_buckets for bucket_id in get_bucket_ids()}
                        )
                    )
                df = df.drop(bucket_col)
            return df.withColumn(_VERSION, lit(commit.number))

        if not commits:
            return create_local_table(self.spark, [], f"{self.schema}, {_VERSION} INT")
        return union_all(map(read_commit, commits))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return top_k_per_group(versions_df, self.keys, [desc(_VERSION)], 1).drop(
            _VERSION, "position"
        )

    def _size(self, commits: list[Commit]) -> int:
        return sum(get_folder_size(self.spark, commit.path) for commit in commits)
