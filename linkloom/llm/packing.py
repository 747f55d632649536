"""Bin-pack documents into as few training sequences as possible using a genetic algorithm.

Pieces are sorted by length and assigned to shards round-robin, so that all shards have the same
length distribution and a bounded size. Each shard is optimized by several islands, which Spark runs
as separate groups. After every epoch, a shuffle migrates each island's elite to the next island of
its shard. The search uses only lengths and genomes; token ids are joined back at the end.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from linkloom.llm.corpus import store
from linkloom.llm.genetic import Island
from linkloom.llm.tokens import tokenize_into_pieces
from linkloom.operators.ordering import with_global_row_number
from linkloom.runtime.workspace import store_with_metrics, scratch_scope

SEQUENCE_CAPACITY = 2048
EOS_TOKEN_ID = 0

_GENOME_SCHEMA = "shard BIGINT, island INT, sizes ARRAY<INT>, standing INT, n_bins INT, genome ARRAY<INT>"


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Search budget. Each shard holds up to ``shard_pieces`` pieces and wastes part of a bin."""

    shard_pieces: int = 8192
    n_islands: int = 3
    n_epochs: int = 3
    generations_per_epoch: int = 60
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shard_pieces, self.n_islands, self.n_epochs) < 1:
            raise ValueError(
                f"{self} needs at least one piece per shard, island and epoch"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
    evolution: GeneticSearchConfig = GeneticSearchConfig(),
    *,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize ``docs``, split only those longer than ``capacity``, and pack the pieces.

    Returns the columns of :func:`tokenize_into_pieces` and :func:`pack_pieces`. Every row is packed,
    including duplicates and rows with a null id. A null or empty text yields only the EOS token.
    Other columns are ignored, and empty input returns no rows.
    """
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, capacity, eos_id, with_ids=with_ids
    )
    return pack_pieces(pieces, capacity, evolution)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    evolution: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces are contiguous from offset 0.

    The result is deterministic: ties in ``length`` are broken by the other columns, and all
    randomness is seeded.
    """
    length = col("length")
    stored_pieces, metrics = store_with_metrics(
        store,
        pieces.select(monotonically_increasing_id().alias("piece_id"), "*"),
        n_short=count_if(length < capacity),
        n_unfit=count_if(length.isNull() | ~length.between(1, capacity)),
    )
    if metrics["n_unfit"]:
        raise ValueError(
            f"{metrics['n_unfit']} pieces have no length from 1 to {capacity}"
        )
    n_shards = max(1, math.ceil(metrics["n_short"] / evolution.shard_pieces))
    with scratch_scope(pieces.sparkSession) as retain:
        sort_columns = ["length", "doc_id", "piece", "ids_crc32", "piece_id"]
        ranked = with_global_row_number(
            stored_pieces.select(*sort_columns), sort_columns, "rank"
        )
        short_pieces = ranked.filter(length < capacity).withColumn(
            "shard", (col("rank") - 1) % n_shards
        )
        assignments = retain(
            store(
                _assign_sequence_offsets(
                    ranked,
                    _run_genetic_search(short_pieces, capacity, evolution),
                    n_shards,
                )
            )
        )
    return (
        stored_pieces.drop("sequence_id", "offset")
        .join(assignments, "piece_id")
        .drop("piece_id")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and document start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(col("parts.ids"), lit(b""), lambda acc, part: concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _assign_sequence_offsets(
    ranked: DataFrame, elites: DataFrame, n_shards: int
) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` of each ``piece_id``.

    A full-length piece gets its own sequence. A shard has no more bins than pieces, so each bin
    can use the rank of one of the shard's pieces as its id.
    """

    def to_global_rank(index_column: str) -> Column:
        return col(index_column).cast("long") * n_shards + col("shard") + 1

    bins = elites.select("shard", posexplode("genome").alias("item", "bin")).select(
        to_global_rank("item").alias("rank"), to_global_rank("bin").alias("sequence_id")
    )
    assigned = ranked.join(bins, "rank", "left").withColumn(
        "sequence_id", coalesce("sequence_id", "rank")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("rank"))
    )
    return assigned.select(
        "piece_id", "sequence_id", (end_offset - col("length")).alias("offset")
    )


def _run_genetic_search(
    short_pieces: DataFrame, capacity: int, evolution: GeneticSearchConfig
) -> DataFrame:
    """Return the best ``genome`` per ``shard``. Its items are the shard's pieces in rank order."""
    sizes = sort_array(collect_list(col("length").cast("int"))).alias("sizes")
    island_ids = explode(sequence(lit(0), lit(evolution.n_islands - 1)))
    epoch_input = (
        short_pieces.groupBy("shard").agg(sizes).withColumn("island", island_ids)
    )
    n_partitions = int(
        short_pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    for epoch in range(evolution.n_epochs):
        # Islands are small but compute-heavy, so AQE must not coalesce their partitions by size.
        by_island = epoch_input.repartition(n_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        population = store(
            by_island.applyInArrow(
                lambda rows: _run_epoch(rows, capacity, evolution, epoch),
                _GENOME_SCHEMA,
            )
        )
        elites = population.filter(col("standing") == 0)
        migrants = elites.withColumn(
            "island", (col("island") + 1) % evolution.n_islands
        )
        epoch_input = population.unionByName(migrants.withColumn("standing", lit(-1)))
    best_genome = F.min(struct("n_bins", "island", "genome"))["genome"]
    return elites.groupBy("shard").agg(best_genome.alias("genome"))


def _run_epoch(
    population: pa.Table, capacity: int, evolution: GeneticSearchConfig, epoch: int
) -> pa.Table:
    shard = population["shard"][0].as_py()
    island_id = population["island"][0].as_py()
    sizes = population["sizes"][0].values.to_numpy().astype(np.int64)
    island = Island(sizes, capacity, seed=(evolution.seed, shard, island_id, epoch))
    if epoch == 0:
        island.found()
    else:
        island.admit(
            genome.values.to_numpy()
            for genome in population.sort_by("standing")["genome"]
        )
    island.evolve(evolution.generations_per_epoch)
    genomes = island.genomes
    group_key_rows = population.take([0] * len(genomes))
    return pa.table(
        {
            **{name: group_key_rows[name] for name in ("shard", "island")},
            "sizes": pa.array([sizes] * len(genomes), pa.list_(pa.int32())),
            "standing": pa.array(range(len(genomes)), pa.int32()),
            "n_bins": pa.array([genome.max() + 1 for genome in genomes], pa.int32()),
            "genome": pa.array(genomes, pa.list_(pa.int32())),
        }
    )
