"""Compute the shingle sets of a corpus and count the shingles unique to each set."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from linkloom.llm.blocks import (
    ROW_BYTES,
    iter_block_slices,
    get_bytes_and_offsets,
    map_blocks,
)
from linkloom.llm.words import WordBatch, chain, sliding_window_reduce

# Approximate bytes of input text per shingle hash bucket.
BUCKET_TEXT_BYTES = 1 << 23

# Shuffle records store a shingle as a 32-bit hash tag, and its owner as a row index in the block.
_TAG, _OWNER = np.dtype("<u4"), np.dtype("<u2")
_BLOCK_BYTES = ROW_BYTES * np.iinfo(_OWNER).max
_ROSTER = np.dtype(
    [("row_id", "<i8"), ("size", "<i8"), ("n_private", "<i8"), ("digest", "V32")]
)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    ASCII case is ignored. A shorter text yields one shingle, and a text without words yields none.
    """
    sets = []
    for block in iter_block_slices(texts):
        words = WordBatch.of(pc.ascii_lower(texts[block]))
        hashes = words.hashes()
        ngram_hashes = sliding_window_reduce(hashes, width, chain)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= width:
                shingles = ngram_hashes[start : end - width + 1]
            else:
                shingles = sliding_window_reduce(
                    np.pad(hashes[start:end], (0, width - 1)), width, chain
                )[:1]
            ordered = np.sort(shingles.view(np.int64))
            sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
    return sets


def build_packed_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's set ``size`` and packed ``shingles``, with its row id as ``set_id``."""

    def pack_sets(block: pa.RecordBatch) -> dict[str, list | pa.Array]:
        sets = compute_shingle_sets(block["text"], width)
        return {
            "set_id": block["row_id"],
            "size": [len(shingles) for shingles in sets],
            "shingles": [shingles.tobytes() for shingles in sets],
        }

    return map_blocks(texts, pack_sets, "set_id BIGINT, size BIGINT, shingles BINARY")


def summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the set ``size``, SHA-256 ``digest`` and ``n_private`` for each ``row_id``.

    ``n_private`` is a lower bound on the number of shingles that occur in no other row. Computing
    it is the only step that shuffles every shingle in the corpus, so they are packed into one
    record (a parcel) per text block and hash bucket. Shingles are deduplicated within each block,
    which prevents common ones from skewing a bucket. Each bucket then reports which of a block's
    locally unique shingles also occur in other blocks. Tag collisions can cause false positives,
    which is safe because they only lower the bound.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    bucket_bits = (n_bytes // BUCKET_TEXT_BYTES).bit_length()
    reply_schema = "block BIGINT, roster BINARY, owners BINARY"
    parcels = map_blocks(
        texts,
        lambda block: _parcels(block, width, bucket_bits),
        f"{reply_schema}, bucket BIGINT, single BINARY, shared BINARY",
        _BLOCK_BYTES,
    )
    replies = parcels.groupBy("bucket").applyInArrow(
        _find_shared_shingle_owners, reply_schema
    )
    summary_schema = "row_id BIGINT, size BIGINT, n_private BIGINT, digest BINARY"
    return replies.groupBy("block").applyInArrow(_build_set_summaries, summary_schema)


def _parcels(
    block: pa.RecordBatch, width: int, bucket_bits: int
) -> dict[str, list | np.ndarray]:
    """Partition a block's shingles by bucket, split into ``single``-owner and ``shared`` ones.

    An extra record holds the block's per-row metadata (``roster``) and uses a dedicated bucket.
    """
    sets = compute_shingle_sets(block["text"], width)
    row_ids = block["row_id"].to_numpy()
    sizes = [len(shingles) for shingles in sets]
    keys = (np.concatenate(sets).view(np.uint64) >> (32 - bucket_bits)).view(np.int64)
    tags = keys.astype(_TAG)
    owners = np.repeat(np.arange(len(sets), dtype=_OWNER), sizes)
    is_unique, is_first_duplicate = _split_unique_and_duplicates(keys)
    n_unique = np.bincount(owners[is_unique], minlength=len(sets))
    digests = [hashlib.sha256(shingles).digest() for shingles in sets]
    row_metadata = np.array(list(zip(row_ids, sizes, n_unique, digests)), _ROSTER)

    by_bucket = np.sort(keys >> 32 << 32 | np.arange(len(keys)))
    order = by_bucket & 0xFFFFFFFF
    buckets = by_bucket >> 32
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    parts = np.split(order, bucket_starts)
    unique_parts = [part[is_unique[part]] for part in parts]
    return {
        "block": np.full(len(parts), row_ids[0]),
        "roster": [row_metadata.tobytes(), *[b""] * len(bucket_starts)],
        "bucket": np.append(
            row_ids[0] | np.iinfo(np.int64).min, buckets[bucket_starts]
        ),
        "single": [tags[part].tobytes() for part in unique_parts],
        "owners": [owners[part].tobytes() for part in unique_parts],
        "shared": [tags[part[is_first_duplicate[part]]].tobytes() for part in parts],
    }


def _find_shared_shingle_owners(parcels: pa.Table) -> pa.Table:
    """For each record in a bucket, return the ``owners`` of ``single`` shingles seen elsewhere."""
    owners, offsets = _unpack_arrays(parcels["owners"], _OWNER)
    tags = np.concatenate(
        [_unpack_arrays(parcels[name], _TAG)[0] for name in ("single", "shared")]
    )
    is_shared = ~_split_unique_and_duplicates(tags)[0]
    shared_owners = [
        owners[start:end][is_shared[start:end]].tobytes()
        for start, end in pairwise(offsets)
    ]
    replies = parcels.select(["block", "roster"]).append_column(
        "owners", [shared_owners]
    )
    return replies.filter((pc.field("owners") != b"") | (pc.field("roster") != b""))


def _build_set_summaries(replies: pa.Table) -> pa.Table:
    row_metadata = _unpack_arrays(replies["roster"], _ROSTER)[0]
    n_shared = np.bincount(
        _unpack_arrays(replies["owners"], _OWNER)[0], minlength=len(row_metadata)
    )
    return pa.table(
        {
            "row_id": row_metadata["row_id"],
            "size": row_metadata["size"],
            "n_private": row_metadata["n_private"] - n_shared,
            "digest": row_metadata["digest"].tolist(),
        }
    )


def _unpack_arrays(
    packed: pa.ChunkedArray, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a column of packed arrays, and each row's offset into them."""
    data, offsets = get_bytes_and_offsets(packed.combine_chunks())
    return data.view(kind), offsets // kind.itemsize


def _split_unique_and_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the ``keys`` that occur once and for one occurrence of each other key."""
    order = np.argsort(keys)
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = np.diff(keys[order]) != 0
    is_unique = np.ones(len(keys), bool)
    is_first_duplicate = np.zeros(len(keys), bool)
    is_unique[order[~(is_boundary[:-1] & is_boundary[1:])]] = False
    is_first_duplicate[order[is_boundary[:-1] & ~is_boundary[1:]]] = True
    return is_unique, is_first_duplicate
