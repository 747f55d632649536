"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition is a rank and sorts its digests into runs, one per slice of the digest space.
In every round of a binomial tree merge, ``fan_in`` adjacent ranks send their runs to the lowest
rank, which merges them and keeps one entry per text: its smallest id and its row count. A merge
therefore sees at most ``fan_in`` entries per text, however many duplicates there are. The number
of slices scales with the corpus, so runs stay short. The text itself is never shuffled.

Entries are sorted by a cheap 64-bit digest, but are merged only if their length and SHA-256 also
match.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from linkloom.llm.corpus import (
    skew_join_with_counts,
    bind_once,
    null_to_empty,
    store,
    with_row_ids,
)
from linkloom.runtime.workspace import store_with_metrics, scratch_scope

FAN_IN = 4
# Expected number of entries in a fully merged run.
RUN_ENTRIES = 512

# Matches any whitespace sequence that is not already a single space.
_UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_exact_duplicate_groups(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Group texts that are identical after collapsing consecutive ASCII whitespace to one space.

    Returns one row per input row, with ``doc_id``, ``keep_id`` (the id of the retained row),
    ``group_size``, ``kept`` and the ``text_sha256`` of the normalised text. Exactly one row per
    group is kept, even if rows are fully duplicated: one with the smallest id, nulls last. Null and
    empty texts form one group. Other columns are ignored, and empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError(f"a merge needs at least 2 runs, not {fan_in}")
    normalised = regexp_replace(null_to_empty("text"), _UNEVEN_SPACE, " ")
    hashed_docs = docs.select(
        "doc_id",
        bind_once(normalised, _content_key).alias("content"),
        monotonically_increasing_id().alias("row_id"),
        spark_partition_id().alias("rank"),
    )
    rows, metrics = store_with_metrics(
        store, hashed_docs, n_rows=count("*"), last_rank=F.max("rank")
    )

    runs = _build_sorted_runs(
        rows, n_slices=max(1, math.ceil(metrics["n_rows"] / RUN_ENTRIES))
    )
    stride = 1
    while stride <= (metrics["last_rank"] or 0):
        stride *= fan_in
        runs = _merge_round(runs, stride)
    duplicate_groups = store(runs.select(inline("run")).filter(col("n_rows") > 1))

    is_unique = col("n_rows").isNull()
    return skew_join_with_counts(rows, duplicate_groups, "content", "left").select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keeper.doc_id")).alias("keep_id"),
        coalesce("n_rows", lit(1)).alias("group_size"),
        (is_unique | (col("keeper.row_id") == col("row_id"))).alias("kept"),
        lower(F.hex("content.sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicate_groups`, with all columns unchanged."""
    rows = with_row_ids(docs)
    sort_key = struct(isnull("doc.doc_id").alias("unnamed"), "doc.doc_id", "row_id")
    with scratch_scope(docs.sparkSession) as keep:
        groups = find_exact_duplicate_groups(
            rows.select(sort_key.alias("doc_id"), "doc.text"), fan_in
        )
        duplicate_ids = keep(store(groups.filter(~col("kept")).select("doc_id.row_id")))
    return rows.join(duplicate_ids, "row_id", "anti").select("doc.*")


def _digest(text: Column) -> Column:
    return xxhash64(text)


def _content_key(text: Column) -> Column:
    return struct(
        _digest(text).alias("digest"),
        octet_length(text).alias("n_bytes"),
        unhex(sha2(text, 256)).alias("sha256"),
    )


def _build_sorted_runs(rows: DataFrame, n_slices: int) -> DataFrame:
    """Build a sorted ``run`` per ``rank`` and ``slice``, deduplicated within each rank."""
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    entries = rows.groupBy("rank", "content").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("n_rows")
    )
    return entries.groupBy(
        "rank", pmod("content.digest", lit(n_slices)).alias("slice")
    ).agg(sort_array(collect_list(struct("content", "keeper", "n_rows"))).alias("run"))


def _merge_round(runs: DataFrame, stride: int) -> DataFrame:
    """Round each rank down to a multiple of ``stride`` and merge the runs per rank and slice."""
    target_rank = (col("rank") - col("rank") % stride).alias("rank")
    merged = sort_array(flatten(collect_list("run")))
    return runs.groupBy(target_rank, "slice").agg(
        bind_once(merged, _collapse_adjacent_duplicates).alias("run")
    )


def _collapse_adjacent_duplicates(merged: Column) -> Column:
    """Collapse adjacent entries with equal content into the first, which has the smallest id."""
    size = F.size(merged)

    def is_group_boundary(index: Column) -> Column:
        return ~get(merged, index - 1)["content"].eqNullSafe(
            get(merged, index)["content"]
        )

    def collapse_group(start: Column, end: Column) -> Column:
        entries = F.slice(merged, start + 1, end - start)
        total = aggregate(
            entries, lit(0).cast("long"), lambda acc, entry: acc + entry["n_rows"]
        )
        return merged[start].withField("n_rows", total)

    def collapse_all_groups(bounds: Column) -> Column:
        n_groups = F.size(bounds) - 1
        return zip_with(
            F.slice(bounds, 1, n_groups), F.slice(bounds, 2, n_groups), collapse_group
        )

    return bind_once(
        F.filter(sequence(lit(0), size), is_group_boundary), collapse_all_groups
    )
