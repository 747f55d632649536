"""NumPy kernels that a task runs on one block of a link matrix; see ``operators/matrix.py``.

Values are float64 arrays indexed by ``slot``, a page's position in its block, with NaN for null.
Links between two blocks are grouped into tiles, each split into two halves. The block at the near
end stores the links; the other stores only the ids of the distinct far-end pages. ``line`` indexes
those pages, and a tile's message carries one value for each of them.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle by value, since this package may not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ColumnArrays = dict[str, np.ndarray]
BytePlanes = tuple[str, bytes]

# ``tile`` is ``N_TILE_KINDS * other_block + kind``. The kind is 0 for links stored with their
# sources, 1 for links from hot sources stored with their targets, and 3 for links stored with their
# targets to reduce message size. ``tile`` is null in the row that holds the block's own pages.
N_TILE_KINDS = 4
# Tile kind for links to dangling pages in a clustered matrix. They are stored with their sources.
DANGLING_TILE_KIND = 2
# Sentinel ``tile`` for the delta between a block's retained values and its stored snapshot.
DELTA_TILE_ID = -1
# Sentinel ``tile`` for one block's partial sums of the global totals.
TOTALS_TILE_ID = -2
TILE_SCHEMA = "block BIGINT, tile BIGINT, data BINARY"
# Approximate number of links a task buffers before serializing them.
LINKS_PER_BUNDLE = 1_000_000


class PropagationStep(NamedTuple):
    """One message-passing step along the links, or against them if ``backward`` is set.

    ``sent`` maps each column to send to an optional weight: a link column or a constant column of
    the sender. ``prepare`` derives extra columns before sending. ``update`` takes a page's ``kept``
    and constant columns and the sums it received, and returns the new columns.

    ``combine`` replaces the sum with a custom aggregation. It takes the slot and value of every
    incoming entry, and the block's own columns. Entries map one-to-one to links only in a backward
    step with all links stored at their sources. ``lowest`` aggregates with min instead of sum, and
    works in any kind of step.

    When a step is iterated in place, all pages also receive ``totals`` summed over all blocks.
    """

    sent: Mapping[str, str | None]
    update: Callable[[ColumnArrays, ColumnArrays], ColumnArrays]
    kept: Sequence[str] = ()
    prepare: Callable[[ColumnArrays], ColumnArrays] = dict
    backward: bool = False
    combine: Callable[[np.ndarray, np.ndarray, ColumnArrays], np.ndarray] | None = None
    lowest: bool = False
    totals: Callable[[ColumnArrays], dict[str, float]] | None = None


class LinkArrays(NamedTuple):
    """Per-link arrays: source columns, target columns, weights, and a hot-source flag."""

    src: ColumnArrays
    dst: ColumnArrays
    weights: ColumnArrays
    hot: np.ndarray


def fill_nulls_with_zero(values: np.ndarray) -> np.ndarray:
    """Replace nulls (NaN) with 0."""
    return np.where(np.isnan(values), 0.0, values)


def plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two arrays element-wise. The result is null only where both inputs are null."""
    return np.where(np.isnan(left), right, left + fill_nulls_with_zero(right))


def bundle_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize links by ``block`` so they are shuffled as compressed columns instead of rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= LINKS_PER_BUNDLE:
            yield from _serialize_link_bundles(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from _serialize_link_bundles(pa.Table.from_batches(buffer))


def _serialize_link_bundles(links: pa.Table) -> list[pa.RecordBatch]:
    blocks = links["block"].to_numpy()
    columns = _table_to_arrays(links)
    order = np.lexsort((columns["near"], blocks))
    block_ids, starts = np.unique(blocks[order], return_index=True)
    groups = zip(block_ids.tolist(), np.split(order, starts[1:]))
    return _rows_to_table(
        [
            (block_id, None, _serialize_columns(columns, indices))
            for block_id, indices in groups
        ]
    ).to_batches()


def serialize_by_target_block(pages: ColumnArrays, links: ColumnArrays) -> pa.Table:
    """Serialize pages and links by destination ``block``, as input for :func:`rebuild_tiles`."""
    blocks = pages.pop("block")
    rows = [
        (block_id, 0, _serialize_columns(pages, blocks == block_id))
        for block_id in np.unique(blocks).tolist()
    ]
    link_batches = (
        _serialize_link_bundles(pa.table(links)) if len(links["block"]) else []
    )
    return pa.Table.from_batches([*_rows_to_table(rows).to_batches(), *link_batches])


def rebuild_tiles(bundles: pa.Table) -> pa.Table:
    """Build tiles from the pages and links that were repartitioned to one block."""
    pages = _concat_columns(
        [
            _decode_columns(payload)
            for _, payload in _deserialize_rows(bundles.drop_null())
        ]
    )
    block = pa.repeat(bundles["block"][0], len(pages["page_id"]))
    links = bundles.filter(bundles["tile"].is_null())
    return build_tiles(links, pa.table({"block": block, **pages}), at_sources=False)


def build_tiles(links: pa.Table, pages: pa.Table, at_sources: bool) -> pa.Table:
    """Build the row for a block's ``pages`` and both halves of each tile of its bundled ``links``.

    Unless ``at_sources`` is set, links are stored with their targets where that shrinks messages.
    """
    block = pages["block"][0].as_py()
    rows = [
        (
            block,
            None,
            _serialize_columns(_table_to_arrays(pages.sort_by("page_id")), slice(None)),
        )
    ]
    if not len(links):
        return _rows_to_table(rows)
    weights = _concat_columns(
        [_decode_columns(bundle) for _, bundle in _deserialize_rows(links)]
    )
    tiles, near, far = (weights.pop(name) for name in ("tile", "near", "far"))

    def append_tile(
        owner_block: int,
        tile: int,
        link_indices: np.ndarray,
        local_ids: np.ndarray,
        remote_ids: np.ndarray,
    ) -> None:
        if len(link_indices):
            link_indices = link_indices[
                np.argsort(local_ids[link_indices], kind="stable")
            ]
            near_ids, near_indices = np.unique(
                local_ids[link_indices], return_inverse=True
            )
            far_ids, far_indices = np.unique(
                remote_ids[link_indices], return_inverse=True
            )
            half = {
                "ends": _delta_encode(near_ids),
                "place": _delta_encode(near_indices),
                "line": _to_byte_planes(
                    far_indices.astype(np.min_scalar_type(len(far_ids)))
                ),
                "n_lines": len(far_ids),
                "weights": {
                    name: values[link_indices] for name, values in weights.items()
                },
            }
            rows.append((owner_block, tile, _serialize(half)))
            rows.append(
                (
                    *_get_counterpart_tile(owner_block, tile),
                    _serialize({"ends": _delta_encode(far_ids)}),
                )
            )

    order = np.argsort(tiles, kind="stable")
    tile_ids, starts = np.unique(tiles[order], return_index=True)
    for tile, link_indices in zip(tile_ids.tolist(), np.split(order, starts[1:])):
        if not at_sources and tile % N_TILE_KINDS == 0:
            at_target = _should_aggregate_at_target(
                near[link_indices], far[link_indices]
            )
            append_tile(
                *_get_counterpart_tile(block, tile + 3),
                link_indices[at_target],
                far,
                near,
            )
            link_indices = link_indices[~at_target]
        append_tile(block, tile, link_indices, near, far)
    return _rows_to_table(rows)


def _should_aggregate_at_target(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Flag links that should send their source's value instead of a partial sum for their target.

    Uses a greedy vertex cover: each link picks its higher-degree endpoint, then reuses any
    endpoint that is already in the cover.
    """
    _, src, out_degree = np.unique(src, return_inverse=True, return_counts=True)
    _, dst, in_degree = np.unique(dst, return_inverse=True, return_counts=True)
    dst_in_cover = (
        np.bincount(dst[in_degree[dst] >= out_degree[src]], minlength=len(in_degree))
        > 0
    )
    return np.bincount(src[~dst_in_cover[dst]], minlength=len(out_degree))[src] > 0


class MatrixBlock:
    """One block of the link matrix: its pages and its half of each tile."""

    def __init__(self, rows: pa.Table) -> None:
        self.name = rows["block"][0].as_py()
        payloads = list(_deserialize_rows(rows))
        self.constants = _decode_columns(dict(payloads)[None])
        self.ids = self.constants["page_id"]
        self.stored: ColumnArrays = {}
        self.halves = [(tile, half) for tile, half in payloads if tile is not None]

    def load(self, state: pa.Table) -> ColumnArrays:
        """Convert a table of pages to slot-indexed arrays, summing rows with the same page id."""
        columns = _table_to_arrays(state)
        slots = np.searchsorted(self.ids, columns.pop("page_id"))
        return {
            name: _sum_by_index(slots, values, len(self.ids))
            for name, values in columns.items()
        }

    def send(
        self, state: ColumnArrays, step: PropagationStep, only_changes: bool = False
    ) -> pa.Table:
        """Build one message per tile, plus one with the block's retained columns.

        With ``only_changes``, the retained columns are sent as a delta, so the last full snapshot
        must be delivered again alongside it.
        """
        columns = self.constants | state
        columns |= step.prepare(columns)
        if only_changes:
            changes = {
                name: _diff_values(self.stored[name], columns[name])
                for name in step.kept
            }
            rows = [(self.name, DELTA_TILE_ID, _serialize(changes))]
        else:
            rows = [(self.name, None, _serialize_retained_columns(columns, step))]
        for tile, message in self._parcels(columns, step):
            rows.append((*_get_counterpart_tile(self.name, tile), _serialize(message)))
        return _rows_to_table(rows)

    def receive(self, rows: pa.Table, step: PropagationStep) -> ColumnArrays:
        """Aggregate the messages in ``rows`` and return the block's updated columns."""
        messages = dict(_deserialize_rows(rows))
        columns = self.constants | self._restore(messages)
        return step.update(columns, self._received(columns, messages, step))

    def settle(self, state: pa.Table, step: PropagationStep) -> pa.Table:
        """Serialize the block's retained columns into the single state row of in-place steps."""
        return _rows_to_table(
            [(self.name, None, _serialize_retained_columns(self.load(state), step))]
        )

    def send_away(
        self, state_rows: pa.Table, step: PropagationStep, blocks: Sequence[int]
    ) -> pa.Table:
        """Build an in-place step's outgoing messages, plus partial totals for all ``blocks``."""
        columns = self.constants | self._restore(dict(_deserialize_rows(state_rows)))
        columns |= step.prepare(columns)
        messages = self._parcels(columns, step)
        rows = [
            (*_get_counterpart_tile(self.name, tile), _serialize(message))
            for tile, message in messages
        ]
        if step.totals:
            totals = _serialize(step.totals(columns))
            rows += [(block, TOTALS_TILE_ID, totals) for block in blocks]
        return _rows_to_table(rows)

    def advance(self, rows: pa.Table, step: PropagationStep) -> bytes:
        """Apply an in-place step to the state and messages in ``rows``; serialize the new state."""
        payloads = list(_deserialize_rows(rows))
        messages = dict(payloads)
        columns = self.constants | self._restore(messages)
        columns |= step.prepare(columns)
        messages.update(self._parcels(columns, step, inner=True))
        received = self._received(columns, messages, step)
        for name in messages.get(TOTALS_TILE_ID, ()):
            received[name] = math.fsum(
                payload[name] for tile, payload in payloads if tile == TOTALS_TILE_ID
            )
        return _serialize_retained_columns(
            columns | step.update(columns, received), step
        )

    def kept(self, rows: pa.Table) -> pa.Table:
        """Return the pages with their retained columns, without applying the messages in ``rows``."""
        state = self._restore(dict(_deserialize_rows(rows)))
        return self.unload(state, list(state))

    def offer(self, state: pa.Table) -> pa.Table:
        """Build messages that send page columns to their links. Requires one row for every page."""
        columns = _table_to_arrays(state.sort_by("page_id").drop_columns("page_id"))
        rows = [(self.name, None, _serialize_columns(columns, slice(None)))]
        for tile, half in self.halves:
            if "line" not in half:
                message = _serialize_columns(columns, self._opened(half)["slot"])
                rows.append((*_get_counterpart_tile(self.name, tile), message))
        return _rows_to_table(rows)

    def gather(
        self, rows: pa.Table, weight_cols: Sequence[str]
    ) -> tuple[ColumnArrays, ColumnArrays]:
        """Return the block's columns, and each link's source ``slot``, weights and target columns."""
        messages = {
            tile: _decode_columns(payload) for tile, payload in _deserialize_rows(rows)
        }
        columns = messages[None]
        empty_columns = {name: values[:0] for name, values in columns.items()}
        links = [
            empty_columns
            | {"slot": np.empty(0, np.intp)}
            | dict.fromkeys(weight_cols, np.empty(0))
        ]
        for tile, half in self._halves(at_sources=True):
            dst_columns = {
                name: values.take(half["line"])
                for name, values in messages[tile].items()
            }
            links.append(dst_columns | {"slot": half["slot"]} | half["weights"])
        return self.constants | columns, _concat_columns(links)

    def links(self, rows: pa.Table) -> tuple[ColumnArrays, LinkArrays]:
        """Return the block's columns, and its stored links joined with both endpoints' columns."""
        messages = {
            tile: _decode_columns(payload) for tile, payload in _deserialize_rows(rows)
        }
        columns, parts = messages[None], []
        for tile, half in self.halves:
            if "line" in half:
                slots = self._opened(half)["slot"]
                near = {name: values.take(slots) for name, values in columns.items()}
                far = {
                    name: values.take(half["line"])
                    for name, values in messages[tile].items()
                }
                endpoints = (far, near) if tile % 2 else (near, far)
                parts.append(
                    (
                        *endpoints,
                        half["weights"],
                        np.full(len(slots), tile % N_TILE_KINDS == 1),
                    )
                )
        empty_columns = {name: values[:0] for name, values in columns.items()}
        *column_parts, hot_masks = zip(
            *parts or [(empty_columns, empty_columns, {}, np.empty(0, bool))]
        )
        return self.constants | columns, LinkArrays(
            *map(_concat_columns, column_parts), np.concatenate(hot_masks)
        )

    def unload(self, state: ColumnArrays, column_names: Sequence[str]) -> pa.Table:
        """Convert the named arrays to a table of pages, dropping rows where all of them are null."""
        has_value = ~np.logical_and.reduce(
            [np.isnan(state[name]) for name in column_names]
        )
        columns = {
            name: pa.array(state[name][has_value], from_pandas=True)
            for name in column_names
        }
        return pa.table({"page_id": self.ids[has_value], **columns})

    def _restore(self, messages: Mapping[int | None, Any]) -> ColumnArrays:
        self.stored = {
            name: _decode_nullable(*encoded) for name, encoded in messages[None].items()
        }
        state = dict(self.stored)
        for name, (changed_bitmap, planes) in messages.get(DELTA_TILE_ID, {}).items():
            state[name] = state[name].copy()
            state[name][
                np.unpackbits(changed_bitmap, count=len(self.ids)).view(bool)
            ] = _from_byte_planes(*planes)
        return state

    def _parcels(
        self, columns: ColumnArrays, step: PropagationStep, inner: bool = False
    ) -> Iterator[tuple[int, dict]]:
        aggregate = _min_by_index if step.lowest else _sum_by_index
        outgoing = {
            name: _apply_weight(columns[name], self.constants, weight_col)
            for name, weight_col in step.sent.items()
        }
        for tile, half in self._halves(not step.backward, inner):
            message = {}
            for name, weight_col in step.sent.items():
                values = outgoing[name].take(half["slot"])
                if "line" in half:
                    values = _apply_weight(values, half["weights"], weight_col)
                    values = aggregate(half["line"], values, half["n_lines"])
                message[name] = _encode_nullable(values)
            yield tile, message

    def _received(
        self,
        columns: ColumnArrays,
        messages: Mapping[int | None, Any],
        step: PropagationStep,
    ) -> ColumnArrays:
        halves = self._halves(at_sources=step.backward)
        slots = np.concatenate(
            [np.empty(0, np.intp), *[half["slot"] for _, half in halves]]
        )
        aggregate = _min_by_index if step.lowest else _sum_by_index
        received = {}
        for name, weight_col in step.sent.items():
            incoming = [np.empty(0)]
            for tile, half in halves:
                values = _decode_nullable(*messages[tile].pop(name))
                if "line" in half:
                    values = _apply_weight(
                        values.take(half["line"]), half["weights"], weight_col
                    )
                incoming.append(values)
            if step.combine:
                received[name] = step.combine(slots, np.concatenate(incoming), columns)
            else:
                received[name] = aggregate(
                    slots, np.concatenate(incoming), len(self.ids)
                )
        return received

    def _halves(self, at_sources: bool, inner: bool = False) -> list[tuple[int, dict]]:
        """Return the source- or target-side tile halves; only intra-block ones if ``inner``."""
        return [
            (tile, self._opened(half))
            for tile, half in self.halves
            if (("line" in half) != tile % 2) == at_sources
            and (not inner or tile // N_TILE_KINDS == self.name)
        ]

    def _opened(self, half: dict) -> dict:
        if "ends" in half:
            half["slot"] = np.searchsorted(self.ids, _delta_decode(*half.pop("ends")))
            if "line" in half:
                half["slot"] = half["slot"].take(_delta_decode(*half.pop("place")))
                half["line"] = _from_byte_planes(*half["line"])
        return half


def _get_counterpart_tile(block: int, tile: int) -> tuple[int, int]:
    return tile // N_TILE_KINDS, N_TILE_KINDS * block + tile % N_TILE_KINDS


def _apply_weight(
    values: np.ndarray, weights: ColumnArrays, weight_col: str | None
) -> np.ndarray:
    return values * weights[weight_col] if weight_col in weights else values


def _sum_by_index(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum ``values`` by their index in ``places``. As in SQL, a group with no values is null."""
    not_null = ~np.isnan(values)
    if not not_null.all():
        places = places[not_null]
        values = values[not_null]
    has_value = np.zeros(size, bool)
    has_value[places] = True
    return np.where(has_value, np.bincount(places, values, size), np.nan)


def _min_by_index(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Take the minimum of ``values`` by their index in ``places``. A group with none is null."""
    min_values = np.full(size, np.nan)
    np.fmin.at(min_values, places, values)
    return min_values


def _encode_nullable(values: np.ndarray) -> tuple[int, bytes, BytePlanes]:
    """Encode an array as its length, a validity bitmap and byte planes of its non-null values."""
    not_null = ~np.isnan(values)
    return (
        len(values),
        np.packbits(not_null).tobytes(),
        _to_byte_planes(values[not_null]),
    )


def _decode_nullable(
    size: int, validity_bitmap: bytes, planes: BytePlanes
) -> np.ndarray:
    not_null = np.unpackbits(np.frombuffer(validity_bitmap, np.uint8), count=size).view(
        bool
    )
    values = np.full(size, np.nan)
    values[not_null] = _from_byte_planes(*planes)
    return values


def _diff_values(
    before: np.ndarray, after: np.ndarray
) -> tuple[np.ndarray, BytePlanes]:
    """Compare doubles bitwise and return a bitmap of the changed entries and their new values."""
    changed = before.view(np.int64) != after.view(np.int64)
    return np.packbits(changed), _to_byte_planes(after[changed])


def _to_byte_planes(values: np.ndarray) -> BytePlanes:
    """Return the dtype and the bytes grouped by position (byte shuffle) for better compression."""
    return (
        values.dtype.str,
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(),
    )


def _from_byte_planes(dtype: str, planes: bytes) -> np.ndarray:
    by_position = np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(by_position, axis=1).ravel().view(dtype)


def _delta_encode(sorted_values: np.ndarray) -> tuple[int, BytePlanes]:
    """Encode ascending integers as the first value plus deltas in the smallest dtype that fits."""
    deltas = np.diff(sorted_values.astype(np.int64), prepend=sorted_values[0]).view(
        np.uint64
    )
    return int(sorted_values[0]), _to_byte_planes(
        deltas.astype(np.min_scalar_type(int(deltas.max())))
    )


def _delta_decode(first: int, deltas: BytePlanes) -> np.ndarray:
    return np.cumsum(_from_byte_planes(*deltas).astype(np.int64)) + first


def _serialize_retained_columns(columns: ColumnArrays, step: PropagationStep) -> bytes:
    return _serialize({name: _encode_nullable(columns[name]) for name in step.kept})


def _serialize_columns(columns: ColumnArrays, selection: np.ndarray | slice) -> bytes:
    return _serialize(
        {name: _to_byte_planes(values[selection]) for name, values in columns.items()}
    )


def _decode_columns(payload: Mapping[str, BytePlanes]) -> ColumnArrays:
    return {name: _from_byte_planes(*planes) for name, planes in payload.items()}


def _concat_columns(parts: Sequence[ColumnArrays]) -> ColumnArrays:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _table_to_arrays(table: pa.Table) -> ColumnArrays:
    return {
        name: table[name].to_numpy() for name in table.column_names if name != "block"
    }


def _serialize(payload: Any) -> bytes:
    pickled = pickle.dumps(payload)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def _deserialize_rows(rows: pa.Table) -> Iterator[tuple[int | None, Any]]:
    for tile, data in zip(rows["tile"].to_pylist(), rows["data"]):
        buffer = data.as_buffer()
        uncompressed_size = int.from_bytes(buffer[:8].to_pybytes())
        yield tile, pickle.loads(pa.decompress(buffer[8:], uncompressed_size, "zstd"))


def _rows_to_table(rows: Sequence[tuple[int, int | None, bytes]]) -> pa.Table:
    schema = pa.schema({"block": pa.int64(), "tile": pa.int64(), "data": pa.binary()})
    return pa.table(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )
