"""Line-level deduplication, backed by an index that supports inserting and deleting documents.

The index has three tables. ``references`` maps lines to the documents that contain them, ``counts``
has the exact document frequency of each line, and ``filters`` has one cuckoo filter per shard with
only the repeated lines. Cleaning probes the small filters first and checks only their hits against
the exact counts. The filters are updated only when a line's count crosses the threshold in either
direction, which is what makes deleting from a cuckoo filter safe.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    crc32,
    explode,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from linkloom.llm.blocks import map_blocks, ship_library
from linkloom.llm.corpus import (
    skew_join_with_counts,
    bind_once,
    null_to_empty,
    store,
    with_row_ids,
)
from linkloom.llm.cuckoo import CuckooFilter
from linkloom.operators.skew import skew_join
from linkloom.runtime.files import publishing
from linkloom.runtime.workspace import (
    store_with_count,
    store_with_metrics,
    scratch_scope,
    create_local_table,
)

# Approximate maximum number of keys probed against a filter in one batch.
KEYS_PER_PROBE = 500_000
# Approximate maximum number of keys per filter. Beyond that, the index is resharded.
KEYS_PER_SHARD = 500_000

_TABLES = {
    "references": "key BINARY, doc_id BIGINT",
    "counts": "key BINARY, n_docs BIGINT, keeper BIGINT",
    "filters": "shard INT, content BINARY",
}
_RULE = "min_length INT, min_docs INT, n_shards INT"
_SHARD = pa.schema({"shard": pa.int32(), "content": pa.binary()})


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds and sharding for line deduplication.

    A line is repeated if its key has at least ``min_length`` code points and occurs in at least
    ``min_docs`` documents. The key is the line with ASCII whitespace trimmed and A-Z lowercased.
    ``n_shards`` defaults to the shuffle partition count and grows with the number of repeated lines.
    """

    min_length: int = 40
    min_docs: int = 5
    n_shards: int | None = None


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index. Updates return a new version and leave this one usable.

    Rows with the same ``doc_id`` count as one document. So do all rows with a null id, and that
    document sorts before all others.
    """

    rule: LineDedupConfig
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, rule: LineDedupConfig = LineDedupConfig()
    ) -> LineIndex:
        """Create an empty index."""
        n_shards = rule.n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        tables = {
            name: create_local_table(spark, [], schema)
            for name, schema in _TABLES.items()
        }
        return cls(replace(rule, n_shards=n_shards), **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by :meth:`save`."""
        rule = LineDedupConfig(
            *spark.read.schema(_RULE).parquet(f"{path}/rule").first()
        )
        tables = (
            spark.read.schema(_TABLES[name]).parquet(f"{path}/{name}")
            for name in _TABLES
        )
        return cls(rule, *tables)

    def save(self, path: str) -> None:
        """Write this version to a new directory so that it persists beyond the session."""
        spark = self.counts.sparkSession
        with publishing(spark, path) as staging_path:
            create_local_table(spark, [astuple(self.rule)], _RULE).write.parquet(
                f"{staging_path}/rule"
            )
            for name in _TABLES:
                getattr(self, name).write.parquet(f"{staging_path}/{name}")

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add the lines of ``docs`` to the index. Inserting a document is idempotent."""
        texts = docs.select("doc_id", null_to_empty("text").alias("text"))
        incoming_refs = (
            _hash_long_lines(texts, self.rule.min_length)
            .select("key", "doc_id")
            .distinct()
        )
        new_refs = store(incoming_refs.subtract(self.references))
        counts = _merge_counts(self.counts.unionByName(_references_to_counts(new_refs)))
        return self._version(self.references.unionByName(new_refs), counts)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents as if they had never been inserted. Only ``doc_id`` is required."""
        deleted_ids = docs.select(col("doc_id").alias("gone")).distinct()
        is_deleted = col("doc_id").eqNullSafe(col("gone"))
        remaining_refs = store(self.references.join(deleted_ids, is_deleted, "anti"))
        affected_keys = store(
            self.references.join(deleted_ids, is_deleted, "semi")
            .select("key")
            .distinct()
        )
        # A line's ``keeper`` may have been deleted, so recompute it from the remaining references.
        updated_counts = _merge_counts(
            _references_to_counts(
                skew_join(remaining_refs, affected_keys, "key", "semi")
            )
        )
        return self._version(
            remaining_refs,
            self.counts.join(affected_keys, "key", "anti").union(updated_counts),
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove repeated lines from ``docs``, keeping each in its highest-id indexed document.

        Replaces ``text`` and adds ``n_lines`` (the count before removal) and ``n_dropped``.
        """
        rows = with_row_ids(docs)
        texts = rows.select(
            "row_id", "doc.doc_id", null_to_empty("doc.text").alias("text")
        )
        with scratch_scope(docs.sparkSession) as retain:
            lines, n_lines = store_with_count(
                store, _hash_long_lines(texts, self.rule.min_length)
            )
            probe_keys = lines.groupBy("key").agg(count("*").alias("n_rows"))
            repeated_keys = store(
                self._probe(probe_keys, n_lines).join(
                    self._repeated(self.counts), "key"
                )
            )
            repeated_lines = skew_join_with_counts(lines, repeated_keys, "key")
            duplicates_by_row = repeated_lines.filter(
                ~col("doc_id").eqNullSafe(col("keeper"))
            ).groupBy("row_id")
            dropped_lines = retain(
                store(duplicates_by_row.agg(collect_list("line").alias("dropped")))
            )
        # A shuffle hash join streams the texts, whereas a sort-merge join would have to sort them.
        joined = rows.join(dropped_lines.hint("shuffle_hash"), "row_id", "left")
        return joined.select(_remove_dropped_lines()).select("doc.*")

    def _repeated(self, counts: DataFrame) -> DataFrame:
        return counts.filter(col("n_docs") >= self.rule.min_docs)

    def _sharded(self, keys: DataFrame) -> DataFrame:
        shard = pmod(crc32("key"), lit(self.rule.n_shards)).cast("int")
        return keys.withColumns({"shard": shard, "hash": xxhash64("key")})

    def _probe(self, probe_keys: DataFrame, max_keys: int) -> DataFrame:
        """Return rows whose ``key`` may be in its shard's filter. Large probes run in batches."""
        n_batches = 1 + max_keys // (self.rule.n_shards * KEYS_PER_PROBE)
        keys = self._sharded(probe_keys).withColumn(
            "part", pmod(F.hash("key"), lit(n_batches))
        )
        batch_ids = sequence(lit(0), lit(n_batches - 1))
        replicated_filters = self.filters.withColumn("part", explode(batch_ids))
        cogrouped = keys.groupBy("shard", "part").cogroup(
            replicated_filters.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(_probe_shard, keys.schema).select(
            *probe_keys.columns
        )

    def _version(self, references: DataFrame, counts: DataFrame) -> LineIndex:
        is_repeated = col("n_docs") >= self.rule.min_docs
        stored_counts, metrics = store_with_metrics(
            store, counts, n_repeated=count_if(is_repeated)
        )
        required_shards = math.ceil(metrics["n_repeated"] / KEYS_PER_SHARD)
        base_index = self
        if required_shards > self.rule.n_shards:
            # Allocate twice the required shards so that rebuilds stay rare as the corpus grows.
            base_index = LineIndex.empty(
                counts.sparkSession, replace(self.rule, n_shards=2 * required_shards)
            )
        return LineIndex(
            base_index.rule,
            references,
            stored_counts,
            base_index._filters_for(stored_counts),
        )

    def _filters_for(self, counts: DataFrame) -> DataFrame:
        """Update the filters to match new ``counts``, rebuilding any that overflow at a larger size."""
        ship_library(counts.sparkSession)
        old_keys, new_keys = (
            self._repeated(table).select("key") for table in (self.counts, counts)
        )
        deltas = old_keys.withColumn("change", lit(-1)).union(
            new_keys.withColumn("change", lit(1))
        )
        changes = (
            deltas.groupBy("key")
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )
        cogrouped = (
            self._sharded(changes)
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
        )
        updated = store(cogrouped.applyInArrow(_update_shard, _TABLES["filters"]))
        overflowed = updated.filter(col("content").isNull())
        if overflowed.isEmpty():
            return updated
        members = self._sharded(new_keys).join(overflowed, "shard", "semi")
        rebuilt = members.groupBy("shard").applyInArrow(
            _build_shard, _TABLES["filters"]
        )
        return store(updated.dropna().unionByName(rebuilt))


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Index and clean ``docs`` so that each repeated line remains in only one document.

    Replaces ``text`` and adds or replaces ``n_lines`` and ``n_dropped``. A null or empty text counts
    as one empty line and is returned empty, as is a text that loses all its lines. Rows that share
    an id, including null, count as one document and are all kept. Empty input returns no rows.
    """
    return LineIndex.empty(docs.sparkSession, rule).insert(docs).clean(docs)


def _references_to_counts(references: DataFrame) -> DataFrame:
    return references.select(
        "key", lit(1).alias("n_docs"), col("doc_id").alias("keeper")
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("key")
        .agg(F.sum("n_docs"), F.max("keeper"))
        .toDF(*counts.columns)
    )


def _hash_long_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return each long line's number, the SHA-256 of its key, and its source row's id columns."""
    id_columns = [name for name in texts.columns if name != "text"]

    def hash_batch(batch: pa.RecordBatch) -> dict[str, list | pa.Array]:
        row_indices, line_numbers, keys = [], [], []
        for row_index, text in enumerate(
            batch["text"].cast(pa.large_binary()).to_pylist()
        ):
            # On bytes, lower() and strip() only affect ASCII characters.
            for line_number, line in enumerate(text.lower().split(b"\n")):
                if len((key := line.strip()).decode()) >= min_length:
                    row_indices.append(row_index)
                    line_numbers.append(line_number)
                    keys.append(hashlib.sha256(key).digest())
        source_ids = batch.select(id_columns).take(np.array(row_indices, np.int64))
        return {"line": line_numbers, "key": keys} | {
            name: source_ids[name] for name in id_columns
        }

    schema = ", ".join(
        ["line INT", "key BINARY", *[f"{name} BIGINT" for name in id_columns]]
    )
    return map_blocks(texts, hash_batch, schema)


def _remove_dropped_lines() -> Column:
    """Return the ``doc`` struct without the lines whose numbers are listed in ``dropped``."""
    text = null_to_empty("doc.text")
    dropped = col("dropped")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    lines = split(text, "\n")
    return (
        col("doc")
        .withField(
            "text",
            when(dropped.isNull(), text).otherwise(
                bind_once(lines, join_remaining_lines)
            ),
        )
        .withField("n_lines", size(lines).cast("long"))
        .withField("n_dropped", coalesce(array_size(dropped), lit(0)).cast("long"))
        .alias("doc")
    )


def _make_shard_row(shard: pa.ChunkedArray, content: bytes | None) -> pa.Table:
    return pa.table([shard[:1], [content]], schema=_SHARD)


def _build_shard(members: pa.Table) -> pa.Table:
    return _make_shard_row(
        members["shard"], bytes(CuckooFilter.of(members["hash"].to_numpy()))
    )


def _update_shard(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply inserts and deletes to a shard's filter. ``content`` is null if the filter overflows."""
    if not len(stored):
        return _build_shard(changes)
    cuckoo_filter = CuckooFilter(stored["content"][0].as_py())
    hashes = changes["hash"].to_numpy()
    is_insert = changes["change"].to_numpy() > 0
    cuckoo_filter.delete(hashes[~is_insert])
    return _make_shard_row(
        stored["shard"],
        bytes(cuckoo_filter) if cuckoo_filter.insert(hashes[is_insert]) else None,
    )


def _probe_shard(keys: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(stored):
        return keys[:0]
    cuckoo_filter = CuckooFilter(stored["content"][0].as_py())
    return keys.filter(cuckoo_filter.might_contain(keys["hash"].to_numpy()))
