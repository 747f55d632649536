"""SparkSession creation, partition sizing and temporary configuration overrides."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MIN_ROWS_PER_PARTITION = 10_000
MAX_ROWS_PER_PARTITION = 4_000_000
# Part file names use a five-digit index, so beyond this limit they no longer sort by name.
MAX_PARTITIONS = 100_000

# These do not affect results. They clean up old checkpoints and reduce plan-building overhead.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
# These reduce per-task overhead for the many short tasks in a single-machine run.
SINGLE_MACHINE_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Without this, shuffle files stay on disk until the JVM garbage-collects their plan.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``spark-submit`` supplies the master."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def partitions_for(
    spark: SparkSession, n_rows: float, max_rows: int = MAX_ROWS_PER_PARTITION
) -> int:
    """Return a partition count: one per core, adding task waves to stay within ``max_rows`` each."""
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * max_rows))
    max_useful_partitions = math.ceil(n_rows / min(MIN_ROWS_PER_PARTITION, max_rows))
    return max(2, min(max_useful_partitions, n_waves * n_cores, MAX_PARTITIONS))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast threshold."""
    session_state = df.sparkSession._jsparkSession.sessionState()
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        session_state.planner()
        .JoinSelection()
        .canBroadcastBySize(plan, session_state.conf())
    )


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
