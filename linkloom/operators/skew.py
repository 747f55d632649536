"""Salted joins that stay balanced when a few hot keys hold most of the rows.

The row count per key is estimated first. The rows of a hot key are then spread over several
salt values, and the other side of the join is replicated once per salt. The estimate only
affects partitioning: the join result is correct even if the estimate is wrong.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from linkloom.runtime.session import is_broadcastable, partitions_for
from linkloom.runtime.workspace import checkpoint, materialize, store_with_metrics

HOT_KEY_ROWS_SETTING = "spark.linkloom.hotKeyMinRows"
DEFAULT_HOT_KEY_ROWS = 20_000
# The sampling rate is chosen to sample about this many rows of the smallest hot key.
SAMPLES_PER_HOT_KEY = 64
# Salt buckets hash to random partitions, so each is this many times smaller than the hot-key threshold.
SALTS_PER_THRESHOLD = 4

SALT_COLUMN = "_slice"
N_SALTS_COLUMN = "_n_slices"


def get_hot_key_min_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never salted."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of a table's rows across its keys.

    ``hot`` lists the keys that would fill more than half of an average partition, with their
    salt counts. There are at most ``2 * partitions`` such keys, so the list is safe to
    broadcast. It is None when no key is hot.
    """

    keys: tuple[str, ...]
    partitions: int
    hot: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> KeyDistribution:
        """Estimate the distribution from a sample of the key columns. Only large keys are stored."""
        spark = df.sparkSession
        min_rows = get_hot_key_min_rows(spark)
        sample_rate = min(1.0, SAMPLES_PER_HOT_KEY / min_rows)
        sample = df.select(*keys).sample(fraction=sample_rate, seed=1)
        key_counts, stats = store_with_metrics(
            lambda estimates: checkpoint(estimates.filter(col("_rows") > min_rows)),
            sample.groupBy(*keys).agg((count("*") / sample_rate).alias("_rows")),
            total=F.sum("_rows"),
            largest=F.max("_rows"),
        )
        return cls._split(key_counts, keys, stats["total"] or 0, stats["largest"] or 0)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, count_column: str, *keys: str
    ) -> KeyDistribution:
        """Build the distribution from a materialized table of row counts per key."""
        total_rows, max_key_rows = counts.agg(
            F.sum(count_column), F.max(count_column)
        ).first()
        key_counts = counts.select(*keys, col(count_column).alias("_rows"))
        return cls._split(key_counts, keys, total_rows or 0, max_key_rows or 0)

    @classmethod
    def _split(
        cls,
        key_counts: DataFrame,
        keys: tuple[str, ...],
        total_rows: float,
        max_key_rows: float,
    ) -> KeyDistribution:
        spark = key_counts.sparkSession
        partitions = partitions_for(spark, total_rows)
        threshold = max(get_hot_key_min_rows(spark), total_rows / (2 * partitions))
        if max_key_rows <= threshold:
            return cls(keys, partitions, None)
        n_salts = ceil(col("_rows") * SALTS_PER_THRESHOLD / threshold).cast("int")
        hot_keys = key_counts.filter(col("_rows") > threshold).select(
            *keys, n_salts.alias(N_SALTS_COLUMN)
        )
        return cls(keys, partitions, materialize(hot_keys))

    @property
    def join_keys(self) -> list[str]:
        """The key columns, plus the salt column if any key is hot."""
        return [*self.keys] if self.hot is None else [*self.keys, SALT_COLUMN]

    def with_slice_count(self, df: DataFrame) -> DataFrame:
        """Add the salt count for each row's key, which is 1 unless the key is hot."""
        if self.hot is None:
            return df.withColumn(N_SALTS_COLUMN, lit(1))
        joined = df.join(broadcast(self.hot), [*self.keys], "left")
        return joined.withColumn(N_SALTS_COLUMN, coalesce(N_SALTS_COLUMN, lit(1)))

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt is a hash of the row and its input partition ID. This spreads out exact
        duplicates while staying deterministic across task retries. Floating-point columns are
        excluded from the hash because a recomputed sum can differ in its last bit.
        """
        if self.hot is None:
            return df
        hash_columns = [
            name
            for name, dtype in df.dtypes
            if "double" not in dtype and "float" not in dtype
        ]
        row_hash = F.hash(*hash_columns, spark_partition_id())
        salt = pmod(row_hash, col(N_SALTS_COLUMN)).alias(SALT_COLUMN)
        return self.with_slice_count(df).select(*df.columns, salt)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if self.hot is None:
            return df
        all_salts = explode(sequence(lit(0), col(N_SALTS_COLUMN) - 1)).alias(
            SALT_COLUMN
        )
        return self.with_slice_count(df).select(*df.columns, all_salts)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df``, which has this distribution, with a ``lookup`` that has few rows per key."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a {how} join would repeat the replicated rows")
        return (
            self.scatter(df)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop(SALT_COLUMN)
        )

    def join_in_place(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Inner-join with a ``lookup`` that has one row per key, preserving its partitioning by key.

        The lookup rows for hot keys, one per key, are broadcast instead of replicated.
        """
        keys = [*self.keys]
        if self.hot is None:
            return df.join(lookup, keys)
        hot_keys = broadcast(self.hot)
        hot_key_matches = df.join(broadcast(lookup.join(hot_keys, keys, "semi")), keys)
        return (
            df.join(hot_keys, keys, "anti")
            .join(lookup, keys)
            .unionByName(hot_key_matches)
        )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, with a ``lookup`` that has few rows per key.

    A lookup below Spark's broadcast threshold is broadcast, even if the join later runs with
    automatic broadcasts disabled. This avoids a shuffle, so skew is harmless. Otherwise, hot keys
    are detected in an extra pass, so ``df`` should be a scan or a materialized result. If it is
    neither, pass a ``probe`` that has the same keys and is cheap to read.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), keys, how)
    return KeyDistribution.of(df if probe is None else probe, *keys).join(
        df, lookup, how
    )


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add ``aggregates`` to every row, computed over all rows with the same ``key``.

    A window computes them in one shuffle, with hot keys salted. The results for those few keys
    come from a separate partial aggregation instead, and are broadcast as one row per key.
    """
    distribution = KeyDistribution.of(df, key)
    window = Window.partitionBy(*distribution.join_keys)
    window_aggs = {name: agg.over(window) for name, agg in aggregates.items()}
    windowed = distribution.scatter(df).withColumns(window_aggs)
    if distribution.hot is None:
        return windowed
    agg_struct = struct(*[agg.alias(name) for name, agg in aggregates.items()]).alias(
        "_whole"
    )
    hot_key_aggs = (
        df.join(broadcast(distribution.hot), key, "semi").groupBy(key).agg(agg_struct)
    )
    return windowed.join(broadcast(hot_key_aggs), key, "left").select(
        *df.columns,
        *[coalesce(f"_whole.{name}", name).alias(name) for name in aggregates],
    )
