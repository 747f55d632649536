"""An exact Jaccard similarity join on word shingles, run in size-banded tiles of bounded weight.

Tiling whole size bands would still compare almost every pair, so lossless filters decide which
sets are compared in a tile:

1. Identical sets are deduplicated to one representative.
2. Sets with too many shingles that occur nowhere else cannot match and are pruned.
3. Prefix filtering: with shingles ordered from rare to common, two matching sets share a shingle in
   their prefixes. Sets with the same prefix shingle and size band form a block.

A block of near duplicates has a quadratic number of matching pairs, but few are needed to connect
it. Each set is therefore first compared with a pivot, the most typical set in its blocks. After
that, only blocks that are not yet connected are tiled, and only against their members outside the
main cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linkloom.llm.blocks import get_bytes_and_offsets, map_blocks
from linkloom.llm.corpus import (
    skew_join_with_counts,
    find_duplicate_keys,
    store,
    select_texts,
    with_row_ids,
)
from linkloom.llm.shingles import build_packed_shingle_sets, summarize_shingle_sets
from linkloom.llm.tiles import SimilarityTile
from linkloom.operators.components import connected_components
from linkloom.operators.skew import skew_join
from linkloom.runtime.workspace import store_with_count, release

# Target number of shingles per tile side, and the minimum weight of a set, also in shingles.
TILE_WEIGHT, MIN_SET_WEIGHT = 1 << 19, 1 << 12


@dataclass(frozen=True)
class JaccardConfig:
    """Texts match if their ``width``-word shingles reach a Jaccard similarity of ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                f"{self} needs a width from 1 and a percentage from 1 to 100"
            )

    def band(self, size: Column) -> Column:
        """Return the size band. Matching sets always fall in the same or adjacent bands."""
        return floor(log(size) / math.log(101 / self.percent))


def find_near_duplicate_groups(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept``, replacing any columns of those names.

    Each connected component of matching rows is identified by its smallest ``doc_id``, nulls last.
    Exactly one row per component is ``kept``, even if rows are fully duplicated: one with that id.
    A text that is null or has no words matches nothing. Empty input returns no rows.
    Shingles are compared by their 64-bit hashes.
    """
    rows = with_row_ids(docs)
    members, sets = _find_candidate_sets(rows, similarity)
    clusters = _cluster_sets(sets, similarity)
    joined = skew_join(members, clusters, "set_id", "left").join(
        rows.select("row_id", "doc.doc_id"), "row_id"
    )
    clustered = store(joined.withColumn("class", coalesce("class", "set_id")))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    representatives = find_duplicate_keys(
        clustered, "class", F.min(sort_key).alias("leader")
    )
    assignments = skew_join_with_counts(
        clustered, representatives, "class", "left"
    ).select("row_id", "size", coalesce("leader", sort_key).alias("leader"))
    doc = (
        col("doc")
        .withField("n_shingles", col("size"))
        .withField("component_id", col("leader.doc_id"))
        .withField("kept", col("leader.row_id") == col("row_id"))
    )
    return rows.join(assignments, "row_id").select(doc.alias("doc")).select("doc.*")


def find_near_duplicate_pairs(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets, and the mapping from rows to sets.

    The pairs have ``left_set``, ``right_set`` and their intersection size, ``overlap``. The mapping
    has ``doc_id`` and ``set_id``; rows that share a set also match. Unlike the component output,
    the number of pairs grows quadratically with the size of a near-duplicate group.
    """
    rows = with_row_ids(docs)
    members, sets = _find_candidate_sets(rows, similarity)
    prefixes = _build_prefix_index(sets, similarity).withColumn("label", col("set_id"))

    def find_tile_pairs(tile: SimilarityTile) -> dict[str, np.ndarray]:
        first, second, overlap = np.array(list(tile.links()), np.int64).reshape(-1, 3).T
        left, right = np.sort([tile.ids[first], tile.ids[second]], axis=0)
        return {"left_set": left, "right_set": right, "overlap": overlap}

    schema = "left_set BIGINT, right_set BIGINT, overlap BIGINT"
    pairs = _run_tiles(
        _build_block_tiles(prefixes, similarity),
        sets,
        similarity,
        find_tile_pairs,
        schema,
    )
    return pairs.distinct(), rows.join(members, "row_id").select("doc.doc_id", "set_id")


def _find_candidate_sets(
    rows: DataFrame, similarity: JaccardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``set_id`` and ``size``, and the distinct sets that may have a match."""
    texts = select_texts(rows)
    summaries = store(summarize_shingle_sets(texts, similarity.width))
    non_empty = summaries.filter(col("size") > 0)
    duplicate_digests = find_duplicate_keys(
        non_empty, "digest", F.min("row_id").alias("set_id")
    )
    with_set_ids = skew_join_with_counts(
        non_empty, duplicate_digests, "digest", "left"
    ).unionByName(summaries.filter(col("size") == 0), allowMissingColumns=True)
    members = store(
        with_set_ids.withColumn("set_id", coalesce("set_id", "row_id")).drop("digest")
    )
    release(summaries, duplicate_digests)

    size = col("size")
    distinct_sets = members.filter((col("set_id") == col("row_id")) & (size > 0))
    candidates = distinct_sets.filter(
        100 * (size - col("n_private")) >= similarity.percent * size
    )
    sets = store(
        build_packed_shingle_sets(
            texts.join(store(candidates.select("row_id")), "row_id"), similarity.width
        )
    )
    return members.select("row_id", "size", "set_id"), sets


def _build_prefix_index(sets: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Index the shared shingles in each set's rarest-first prefix. Any match must contain one.

    ``rest`` is the suffix length, including the current shingle. ``typicality`` is the mean number
    of sets per shingle of the set, counting unshared shingles as zero.
    """

    def unpack_postings(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        sizes = batch["size"].to_numpy()
        return {
            "shingle": get_bytes_and_offsets(batch["text"])[0].view(np.int64),
            "set_id": np.repeat(batch["set_id"].to_numpy(), sizes),
            "size": np.repeat(sizes, sizes),
        }

    packed = sets.withColumnRenamed("shingles", "text")
    postings = map_blocks(
        packed, unpack_postings, "shingle BIGINT, set_id BIGINT, size BIGINT"
    )
    frequencies = find_duplicate_keys(postings, "shingle")
    frequency_window = Window.partitionBy("set_id").orderBy(desc("n_rows"), "shingle")
    full_set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = skew_join_with_counts(postings, frequencies, "shingle").select(
        "shingle",
        "set_id",
        "size",
        row_number().over(frequency_window).cast("long").alias("rest"),
        (F.sum("n_rows").over(full_set_window) / col("size")).alias("typicality"),
    )
    prefixes = store(
        ranked.filter(100 * col("rest") >= similarity.percent * col("size"))
    )
    release(frequencies)
    return prefixes


def _cluster_sets(sets: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Assign each set a ``class``: the id of one set in its connected component."""

    def label_by_pivot(tile: SimilarityTile) -> dict[str, np.ndarray]:
        labels = tile.merged_labels()
        is_pivot = tile.members["is_pivot"].to_numpy()
        labels[labels == labels[is_pivot][0]] = tile.ids[is_pivot][0]
        return {"set_id": tile.ids[~is_pivot], "label": labels[~is_pivot]}

    def find_label_edges(tile: SimilarityTile) -> dict[str, np.ndarray]:
        merges = np.unique([tile.labels, tile.merged_labels()], axis=1)
        return dict(zip(("src", "dst"), merges[:, merges[0] != merges[1]]))

    prefixes = _build_prefix_index(sets, similarity)
    pivot_tiles = _build_pivot_tiles(prefixes, similarity)
    pivot_labels = _run_tiles(
        pivot_tiles, sets, similarity, label_by_pivot, "set_id BIGINT, label BIGINT"
    )
    all_sets = sets.select("set_id").join(pivot_labels, "set_id", "left")
    labels = store(all_sets.withColumn("label", coalesce("label", "set_id")))

    block_tiles = _build_block_tiles(prefixes.join(labels, "set_id"), similarity)
    block_edges = _run_tiles(
        block_tiles, sets, similarity, find_label_edges, "src BIGINT, dst BIGINT"
    )
    # A pivot's id labels the sets that matched it, but the pivot itself may have another label.
    pivot_edges = labels.join(
        labels.select(col("label").alias("set_id")).distinct(), "set_id"
    )
    edges, n_edges = store_with_count(
        store, block_edges.union(pivot_edges).filter("src != dst").distinct()
    )
    release(prefixes, sets)
    if not n_edges:
        return labels.toDF("set_id", "class")
    components = connected_components(
        edges, edges.select(col("src").alias("page_id")).limit(0)
    )
    with_components = skew_join(
        labels, components.withColumnRenamed("page_id", "label"), "label", "left"
    )
    return store(
        with_components.select(
            "set_id", coalesce("component_id", "label").alias("class")
        )
    )


def _total_set_weight() -> Column:
    """Return an aggregate expression for the total tile weight of a group of sets."""
    return F.sum(greatest("size", lit(MIN_SET_WEIGHT)))


def _chunk_id(n_chunks_col: str) -> Column:
    return pmod(xxhash64("set_id"), col(n_chunks_col))


def _build_pivot_tiles(prefixes: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Tile each set with its pivot (most typical candidate) and other sets sharing that pivot."""
    pivot_priority = struct("typicality", "set_id")
    shingle_pivots = find_duplicate_keys(
        prefixes, "shingle", F.max(pivot_priority).alias("pivot")
    )
    candidates_by_set = skew_join_with_counts(
        prefixes, shingle_pivots, "shingle"
    ).groupBy("set_id", "size")
    pivots = candidates_by_set.agg(F.max("pivot")["set_id"].alias("pivot"))
    group_key = struct("pivot", similarity.band(col("size")).alias("band"))
    members = store(pivots.filter("set_id != pivot").withColumn("circle", group_key))
    group_stats = members.groupBy("circle").agg(
        count("*").alias("n_rows"),
        ceil(_total_set_weight() / TILE_WEIGHT).alias("n_chunks"),
    )
    assignments = skew_join_with_counts(members, store(group_stats), "circle").select(
        col("circle").withField("chunk", _chunk_id("n_chunks")).alias("tile"),
        explode(array("set_id", "pivot")).alias("set_id"),
    )
    release(shingle_pivots)
    label_columns = {
        "label": col("set_id"),
        "is_pivot": col("set_id") == col("tile.pivot"),
    }
    return assignments.distinct().withColumns(label_columns)


def _find_unresolved_blocks(
    prefixes: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Return the members of each ``block`` whose shingle occurs under more than one ``label``.

    A pair is looked up by its rarest shared shingle, in the size band of its smaller set. The
    overlap is then at most ``rest``, which bounds the size of a set's possible matches there.
    """
    labelled = store(prefixes)
    shingle_stats = labelled.groupBy("shingle").agg(
        count("*").alias("n_rows"),
        F.min("size").alias("least_size"),
        (F.min("label") != F.max("label")).alias("mixed"),
    )
    unresolved = skew_join_with_counts(
        labelled, store(shingle_stats.filter("mixed")), "shingle"
    )
    percent, size = similarity.percent, col("size")
    min_size = greatest(ceil(size * percent / 100), "least_size")
    max_size = least(size, floor(col("rest") * (100 + percent) / percent) - size)
    bands = explode(sequence(similarity.band(min_size), similarity.band(max_size)))
    banded = unresolved.filter(min_size <= max_size).withColumn("band", bands)
    block_key = xxhash64("shingle", "band").alias("block")
    members = store(banded.select(block_key, "set_id", "size", "label"))
    release(labelled)
    return members


def _build_block_tiles(prefixes: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Build tiles that cover every candidate pair of sets with different labels.

    Each block is a grid of tiles. Every set is replicated across one grid column, and sets without
    the main label are also replicated across one grid row.
    """
    members = _find_unresolved_blocks(prefixes, similarity)
    label_stats = members.groupBy("block", "label").agg(
        count("*").alias("n"), _total_set_weight().alias("weight")
    )
    block_stats = label_stats.groupBy("block").agg(
        F.sum("n").alias("n_rows"),
        F.max(struct("weight", "label"))["label"].alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / TILE_WEIGHT).alias("height"),
        ceil(F.sum("weight") / TILE_WEIGHT).alias("width"),
    )
    with_grid = skew_join_with_counts(
        members, store(block_stats.filter(col("height") > 0)), "block"
    )

    width = col("width")
    n_cells = col("width") * col("height")
    column_cells = sequence(_chunk_id("width"), n_cells - 1, width)
    row_cells = sequence(
        _chunk_id("height") * width, (_chunk_id("height") + 1) * width - 1
    )
    cells = when(col("label") == col("main"), column_cells).otherwise(
        array_union(column_cells, row_cells)
    )
    assignments = with_grid.select(
        "block", explode(cells).alias("cell"), "set_id", "label"
    )
    tiles = assignments.groupBy("block", "cell").agg(
        sort_array(collect_set(struct("label", "set_id"))).alias("seats")
    )
    # The same sets usually co-occur under many shingles, so deduplicate tiles to compare them once.
    multi_label_tiles = tiles.filter(
        array_min("seats.label") != array_max("seats.label")
    )
    distinct_tiles = multi_label_tiles.select("seats").distinct()
    return distinct_tiles.select(xxhash64("seats").alias("tile"), inline("seats"))


def _run_tiles(
    seats: DataFrame,
    sets: DataFrame,
    similarity: JaccardConfig,
    compare: Callable[[SimilarityTile], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Join ``sets`` to the assignments in ``seats`` (tile, set_id, label) and compare each tile."""

    def compare_tile(members: pa.Table) -> pa.Table:
        return pa.table(compare(SimilarityTile(members, similarity.percent)))

    return (
        skew_join(store(seats), sets, "set_id")
        .groupBy("tile")
        .applyInArrow(compare_tile, schema)
    )
