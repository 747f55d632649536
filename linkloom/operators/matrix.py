"""Sparse block matrix representation of the links, for long-running iterative propagation.

Pages are hash-partitioned into blocks, and links are split into one tile per pair of blocks. The
tiles are built and cached once. Both blocks of a tile then know which pages it connects, so a step
shuffles only values, as one compressed message per tile, instead of one keyed row per value. A
message carries either a target's partial sum or a source's own value, whichever covers more of the
tile's links. To avoid skew, the links of a hot source are stored with their targets from the
outset and are never collected in one task.

For loops over many columns it is worth clustering the matrix first, which reassigns each page to
the block that holds most of its neighbours. If blocks then update their state in place, only the
values on the remaining cross-block links are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    floor,
    lit,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
)

from linkloom.functions.homes import (
    LINKS_PER_PAGE,
    move_home,
    build_partition_vote_steps,
)
from linkloom.functions.tiles import (
    N_TILE_KINDS,
    TILE_SCHEMA,
    DANGLING_TILE_KIND,
    MatrixBlock,
    LinkArrays,
    PropagationStep,
    ColumnArrays,
    bundle_links,
    build_tiles,
    rebuild_tiles,
)
from linkloom.operators.frames import union_all
from linkloom.operators.propagation import (
    STEPS_PER_CHECKPOINT,
    Step,
    loop_settings,
    pinned,
    run_steps,
)
from linkloom.operators.skew import N_SALTS_COLUMN, KeyDistribution
from linkloom.runtime.session import partitions_for
from linkloom.runtime.workspace import (
    non_owning_view,
    checkpoint,
    holding,
    materialize,
    release,
    create_local_table,
)

# A matrix with fewer blocks is too small to benefit from clustering.
MIN_CLUSTERED_BLOCKS = 3
# Clustering breaks even once a loop's column count times its step count reaches this value.
MIN_CLUSTERED_MOVES = 75


@dataclass(frozen=True)
class LinkMatrix:
    """Cached tiles, partitioned by block. ``locate`` adds the ``block`` column to page rows."""

    tiles: DataFrame
    locate: Step

    def step(self, steps: Sequence[PropagationStep], columns: Sequence[str]) -> Step:
        """Build a transform that applies all ``steps`` and outputs the given ``columns``.

        The input and output state consist of ``page_id`` and double columns. Pages whose columns
        are all null may be omitted.
        """
        output_schema = _pages_schema(columns)

        def apply_steps(state: DataFrame) -> DataFrame:
            rows = self._with_blocks(state)
            for incoming, outgoing in pairwise([None, *steps, None]):
                superstep = _build_block_superstep(incoming, outgoing, columns)
                rows = self._apply(
                    rows, superstep, TILE_SCHEMA if outgoing else output_schema
                )
            return rows

        return apply_steps

    def run(
        self,
        start: DataFrame,
        steps: Sequence[PropagationStep],
        columns: Sequence[str],
        checkpoint_interval: int = STEPS_PER_CHECKPOINT,
    ) -> DataFrame:
        """Run all ``steps``, storing the state every ``checkpoint_interval`` and at the end."""
        state = non_owning_view(start)
        for batch in batched(steps, checkpoint_interval):
            state, _ = run_steps(state, self.step(batch, columns), 1)
        return state

    def repeat(
        self, start: DataFrame, step: PropagationStep, n_steps: int
    ) -> DataFrame:
        """Run a forward ``step`` in place ``n_steps`` times and checkpoint its ``kept`` columns.

        Each block holds its own state and processes intra-block links without a shuffle. Dangling
        pages may be skipped until the last step, so ``step`` must not depend on their past values.
        """
        tile_columns = self.tiles.columns
        pages_only = self._only(lit(False))
        non_dangling = self._only(col("tile") % N_TILE_KINDS != DANGLING_TILE_KIND)
        blocks = (
            [row.block for row in pages_only.tiles.select("block").collect()]
            if step.totals
            else []
        )

        def to_tile_rows(held: DataFrame) -> DataFrame:
            return held.select("holder", lit(None).cast("bigint"), "data").toDF(
                *tile_columns
            )

        with_blocks = self._with_blocks(start)
        initial = pages_only._deliver(
            with_blocks, lambda tiles, rows: MatrixBlock(tiles).settle(rows, step)
        )
        state = initial.select(col("block").alias("holder"), "data")
        for batch in batched(
            [non_dangling] * (n_steps - 1) + [self][:n_steps], STEPS_PER_CHECKPOINT
        ):
            previous = state
            with holding() as hold:
                for i, matrix in enumerate(batch):
                    state = matrix._in_place(
                        to_tile_rows(hold(state) if i else state), step, blocks
                    )
                state = checkpoint(state)
            release(previous)
        result = checkpoint(self.kept(to_tile_rows(state), step))
        release(state)
        return result

    def launch(self, step: PropagationStep) -> Step:
        """Build a transform from a state to the first ``step``'s shuffled, unprocessed messages."""
        superstep = _build_block_superstep(None, step, ())
        return lambda state: self._deliver(self._with_blocks(state), superstep)

    def relay(self, step: PropagationStep, n_steps: int) -> Step:
        """Build a transform that advances the stored messages of ``step`` by ``n_steps``.

        In the intermediate steps, blocks read their ``kept`` columns from the stored input, and
        only values that have changed since it was stored are shuffled.
        """

        def apply_steps(stored: DataFrame) -> DataFrame:
            rows = stored
            block_state = stored.filter(col("tile").isNull())
            for _ in range(n_steps - 1):
                rows = self._deliver(
                    rows, _build_block_superstep(step, step, (), only_changes=True)
                ).union(block_state)
            return self._deliver(rows, _build_block_superstep(step, step, ()))

        return apply_steps

    def kept(self, messages: DataFrame, step: PropagationStep) -> DataFrame:
        """Extract the ``kept`` columns of the state that produced ``messages``."""
        is_block_row = col("tile").isNull()
        pages_only = replace(self, tiles=self.tiles.filter(is_block_row))
        schema = _pages_schema(step.kept)
        return pages_only._apply(
            messages.filter(is_block_row),
            lambda tiles, rows: MatrixBlock(tiles).kept(rows),
            schema,
        )

    def gather(
        self,
        state: DataFrame,
        weights: Sequence[str],
        func: Callable[[ColumnArrays, ColumnArrays], ColumnArrays],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's page columns and link columns.

        A link has its source's ``slot``, its ``weights`` and the columns of its target. Column
        types are preserved, so ids stay exact. The matrix must be built with ``at_sources``, and
        ``state`` must have one row without nulls for every page.
        """

        def process_block(tiles: pa.Table, rows: pa.Table) -> pa.Table:
            return pa.table(func(*MatrixBlock(tiles).gather(rows, weights)))

        with_blocks = self._with_blocks(state)
        messages = self._apply(
            with_blocks, lambda tiles, rows: MatrixBlock(tiles).offer(rows), TILE_SCHEMA
        )
        return self._apply(messages, process_block, schema)

    def join_ends(
        self,
        state: DataFrame,
        func: Callable[[ColumnArrays, LinkArrays], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Join ``state`` to both endpoints of each link and apply ``func`` in the link's block.

        Unlike :meth:`gather`, this works on any matrix.
        """
        with_blocks = self._with_blocks(state)
        messages = self._apply(
            with_blocks, lambda tiles, rows: MatrixBlock(tiles).offer(rows), TILE_SCHEMA
        )
        return self._apply(
            messages, lambda tiles, rows: func(*MatrixBlock(tiles).links(rows)), schema
        )

    def _in_place(
        self, held: DataFrame, step: PropagationStep, blocks: Sequence[int]
    ) -> DataFrame:
        """Run one step, ending in an aggregate because Spark loses a cogroup's partitioning."""

        @arrow_udf("binary")
        def advance(
            block: pa.Array, tile: pa.Array, data: pa.Array, is_tile: pa.Array
        ) -> bytes:
            rows = pa.table({"block": block, "tile": tile, "data": data})
            return MatrixBlock(rows.filter(is_tile)).advance(
                rows.filter(pc.invert(is_tile)), step
            )

        cross_block = self._only(floor(col("tile") / N_TILE_KINDS) != col("block"))
        messages = cross_block._deliver(
            held, lambda tiles, rows: MatrixBlock(tiles).send_away(rows, step, blocks)
        )
        inputs = [(self.tiles, True), (held, False), (messages, False)]
        rows = union_all(
            df.withColumn("is_tile", lit(is_tile)) for df, is_tile in inputs
        )
        rows = rows.withColumnRenamed("block", "holder")
        return rows.groupBy("holder").agg(advance(*rows.columns).alias("data"))

    def _only(self, condition: Column) -> LinkMatrix:
        """Return a matrix with all pages but only the tiles that match ``condition``."""
        return replace(self, tiles=self.tiles.filter(col("tile").isNull() | condition))

    def _with_blocks(self, state: DataFrame) -> DataFrame:
        return self.locate(state.dropna(subset="page_id"))

    def _deliver(
        self, rows: DataFrame, superstep: Callable[[pa.Table, pa.Table], pa.Table]
    ) -> DataFrame:
        return self._apply(rows, superstep, TILE_SCHEMA).repartition("block")

    def _apply(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        return (
            self.tiles.groupBy("block")
            .cogroup(rows.groupBy("block"))
            .applyInArrow(func, schema)
        )


def should_cluster(n_columns: int, n_steps: int) -> bool:
    """Return whether a loop shuffles enough values to benefit from a clustered matrix."""
    return n_columns * n_steps >= MIN_CLUSTERED_MOVES


@contextmanager
def link_matrix(
    links: DataFrame,
    pages: DataFrame,
    weights: Sequence[str] = (),
    *,
    at_sources: bool = False,
    clustered: bool = False,
) -> Iterator[LinkMatrix]:
    """Partition ``links`` and their ``weights`` columns into tiles, cached for a ``with`` block.

    The matrix covers ``pages`` and all linked pages, and a state must contain no others. Any extra
    columns of ``pages`` are doubles that every step can read. With ``at_sources``, every link is
    stored in its source's block, so the caller must exclude hot sources.

    A weight column missing from ``links`` defaults to ``1 / out_degree`` of the source in forward
    steps. It is stored once per page and computed without shuffling the links.

    A ``clustered`` matrix is partitioned a second time to co-locate linked pages, and a link may
    then be stored at either endpoint.
    """
    spark = links.sparkSession
    uniform_weights = [name for name in weights if name not in links.columns]
    weights = [name for name in weights if name in links.columns]
    links = links.select("src", "dst", *[col(name).cast("double") for name in weights])
    links = links.filter(col("src").isNotNull() & col("dst").isNotNull())
    distribution = KeyDistribution.of(links, "src")
    if at_sources:
        distribution = replace(distribution, hot=None)
    if distribution.hot is not None:
        links, weights = links.withColumns(dict.fromkeys(uniform_weights, lit(1.0))), [
            *weights,
            *uniform_weights,
        ]
    n_blocks = max(
        distribution.partitions, partitions_for(spark, LINKS_PER_PAGE * pages.count())
    )
    clustered = clustered and n_blocks >= MIN_CLUSTERED_BLOCKS
    with loop_settings(spark, n_blocks):
        blocks = _find_block_ids(spark, n_blocks)
        block_of = partial(_hash_to_block, blocks)
        endpoints = links.select(
            posexplode(array("src", "dst")).alias("_end", "page_id")
        )
        page_columns = [name for name in pages.columns if name != "page_id"]
        constants = [F.max(name).alias(name) for name in page_columns]
        out_degree, in_degree = (
            count_if(col("_end") == position) for position in (0, 1)
        )
        constants += [
            try_divide(lit(1.0), out_degree).alias(name) for name in uniform_weights
        ]
        if clustered:
            constants += [out_degree.alias("out_links"), in_degree.alias("in_links")]
        by_page = union_all([pages.dropna(subset="page_id"), endpoints]).groupBy(
            "page_id"
        )
        block_pages = by_page.agg(block_of("page_id").alias("block"), *constants)
        block_links = _assign_link_owners(links, distribution, weights).select(
            block_of("near").alias("block"),
            (N_TILE_KINDS * block_of("far") + col("turned")).alias("tile"),
            "near",
            "far",
            *weights,
        )
        link_batches = block_links.mapInArrow(bundle_links, TILE_SCHEMA)
        cogrouped = link_batches.groupBy("block").cogroup(block_pages.groupBy("block"))
        tile_rows = cogrouped.applyInArrow(
            lambda left, right: build_tiles(left, right, at_sources), TILE_SCHEMA
        )
        tiles = materialize(tile_rows)
    matrix = _cached_matrix(
        tiles, n_blocks, lambda state: state.withColumn("block", block_of("page_id"))
    )
    if not clustered:
        with matrix as hashed_matrix:
            yield hashed_matrix
        return
    with matrix as hashed_matrix:
        tiles, assignments = _cluster_matrix(
            hashed_matrix, blocks, [*page_columns, *uniform_weights]
        )
    block_lookup = assignments.select(
        "page_id", _block_id_at(blocks, col("home").cast("int")).alias("block")
    )
    with _cached_matrix(
        tiles, n_blocks, lambda state: state.join(block_lookup, "page_id")
    ) as matrix:
        yield matrix
    release(assignments)


@contextmanager
def _cached_matrix(
    tiles: DataFrame, n_blocks: int, locate: Step
) -> Iterator[LinkMatrix]:
    with pinned(tiles, ["block"], n_blocks) as cached:
        yield LinkMatrix(cached, locate)
    release(tiles)


def _cluster_matrix(
    matrix: LinkMatrix, blocks: Sequence[int], constants: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign each page a ``home`` block; return the rebuilt, stored tiles and the assignments."""
    vote_schema = _pages_schema(["home", "support"])
    empty_state = create_local_table(matrix.tiles.sparkSession, [], vote_schema)
    assignments = checkpoint(
        matrix.step(build_partition_vote_steps(len(blocks)), ["home", "out_links"])(
            empty_state
        )
    )
    page_state = assignments.select(
        "page_id",
        col("page_id").alias("id"),
        col("home").cast("int"),
        (col("out_links") == 0).alias("is_dead_end"),
    )
    batches = matrix.join_ends(
        page_state, partial(move_home, blocks=blocks, kept=constants), TILE_SCHEMA
    )
    tiles = batches.groupBy("block").applyInArrow(
        lambda rows: rebuild_tiles(rows), TILE_SCHEMA
    )
    return materialize(tiles), assignments


def _assign_link_owners(
    links: DataFrame, distribution: KeyDistribution, weights: Sequence[str]
) -> DataFrame:
    """Assign each link to its source, or to its target (``turned``) if the source is a hot key.

    Duplicate links from a hot source are merged by summing their ``weights``, if there are any.
    """
    source_owned = {"near": col("src"), "far": col("dst"), "turned": lit(0)}
    if distribution.hot is None:
        return links.withColumns(source_owned)
    with_salt_counts = distribution.with_slice_count(links)
    is_hot = col(N_SALTS_COLUMN) > 1
    hot_links = with_salt_counts.filter(is_hot)
    if weights:
        hot_links = hot_links.groupBy("src", "dst").agg(
            *[F.sum(name).alias(name) for name in weights]
        )
    target_owned = {"near": col("dst"), "far": col("src"), "turned": lit(1)}
    return union_all(
        [
            with_salt_counts.filter(~is_hot).withColumns(source_owned),
            hot_links.withColumns(target_owned),
        ]
    )


def _find_block_ids(spark: SparkSession, n_blocks: int) -> list[int]:
    """Find block ids that each hash to a different partition."""
    candidates = spark.range(64 * n_blocks, numPartitions=1)
    min_ids = candidates.groupBy(pmod(F.hash("id"), lit(n_blocks))).agg(F.min("id"))
    return sorted(block_id for _, block_id in min_ids.collect())


def _hash_to_block(blocks: Sequence[int], page: str) -> Column:
    return _block_id_at(
        blocks, pmod(xxhash64(col(page).cast("bigint")), lit(len(blocks)))
    )


def _block_id_at(blocks: Sequence[int], place: Column) -> Column:
    return lit(blocks).cast("array<bigint>")[place]


def _pages_schema(columns: Sequence[str]) -> str:
    return ", ".join(["page_id BIGINT", *[f"`{name}` DOUBLE" for name in columns]])


def _build_block_superstep(
    incoming: PropagationStep | None,
    outgoing: PropagationStep | None,
    columns: Sequence[str],
    only_changes: bool = False,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-block function run between shuffles: finish one step and start the next."""

    def superstep(tiles: pa.Table, rows: pa.Table) -> pa.Table:
        block = MatrixBlock(tiles)
        state = block.receive(rows, incoming) if incoming else block.load(rows)
        return (
            block.send(state, outgoing, only_changes)
            if outgoing
            else block.unload(state, columns)
        )

    return superstep
