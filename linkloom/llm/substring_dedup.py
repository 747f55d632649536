"""Remove long repeated passages, detected as compacted paths of a De Bruijn graph.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``. The
graph does not branch where two edges always occur consecutively. Joins compact such repeated edges
into paths, so a passage of any length takes one row per occurrence. Each occurrence is then
verified against the words at its source position.

Most windows occur only once and are removed by a cheap prefilter. Equal windows have the same
minimizer (the shorter word n-gram within them that has the lowest hash), and adjacent windows
usually share one. Only the candidate spans around duplicate minimizers are added to the graph.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lead,
    sequence,
    sort_array,
    struct,
    when,
)

from linkloom.llm.blocks import (
    iter_block_slices,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
)
from linkloom.llm.corpus import (
    skew_join_with_counts,
    null_to_empty,
    find_duplicate_keys,
    store,
    select_texts,
    with_row_ids,
)
from linkloom.llm.words import WordBatch, chain, sliding_window_reduce
from linkloom.runtime.workspace import release, scratch_scope

WINDOW = 35

_SPAN = "STRUCT<start: INT, end: INT>"


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including those within one document or in duplicate rows. Words are
    split on ASCII whitespace and compared exactly. ``text`` is replaced by the remaining words,
    joined by single spaces. ``n_words``, ``n_removed`` and the removed ``spans`` (end-exclusive
    word ranges that may overlap) are added or replaced. A null text becomes an empty string, ids
    may be null, and an empty table returns no rows.
    """
    if window < 1:
        raise ValueError(f"a window needs at least 1 word, not {window}")
    rows = with_row_ids(docs)
    with scratch_scope(docs.sparkSession) as keep:
        candidates = _find_candidate_spans(select_texts(rows), window)
        occurrences = _find_path_occurrences(_edges(candidates, window), window)
        verified = _verify_repeated_spans(occurrences, candidates, window)
        spans = keep(
            store(verified.groupBy("row_id").agg(_collect_spans("start", "end")))
        )

    sorted_spans = coalesce(sort_array("spans"), array().cast(f"ARRAY<{_SPAN}>"))
    remove_udf = arrow_udf(
        _remove_spans, "text STRING, n_words BIGINT, n_removed BIGINT"
    )
    joined = rows.join(spans, "row_id", "left").withColumn(
        "cut", remove_udf(null_to_empty("doc.text"), sorted_spans)
    )
    doc = col("doc")
    for name in "text", "n_words", "n_removed":
        doc = doc.withField(name, col("cut")[name])
    return joined.select(doc.withField("spans", sorted_spans).alias("doc")).select(
        "doc.*"
    )


def _collect_spans(*fields: Column | str) -> Column:
    return collect_list(struct(*fields)).alias("spans")


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return disjoint spans covering all repeated windows; ``origin`` is the first word's index."""
    ngram_size = max(1, window // 3)
    ngrams_per_window = window - ngram_size + 1

    def find_minimizers(block: pa.RecordBatch) -> dict[str, np.ndarray]:
        words = WordBatch.of(block["text"])
        ngrams = sliding_window_reduce(words.hashes(), ngram_size, chain)
        starts = words.window_starts(window)
        # An n-gram is a minimizer iff its hash equals the largest minimum of the windows it is in.
        minima = np.zeros(len(ngrams) + ngrams_per_window - 1, np.uint64)
        minima[starts + ngrams_per_window - 1] = sliding_window_reduce(
            ngrams, ngrams_per_window, np.minimum
        )[starts]
        positions = np.flatnonzero(
            ngrams == sliding_window_reduce(minima, ngrams_per_window, np.maximum)
        )
        row_idx = words.text_at(positions)
        return {
            "minimizer": ngrams[positions].view(np.int64),
            "row_id": block["row_id"].to_numpy()[row_idx],
            "place": (positions - words.offsets[row_idx]).astype(np.int32),
        }

    def extract_spans(block: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        words = WordBatch.of(block["text"])
        row_idx = block["places"].value_parent_indices().to_numpy()
        positions = block["places"].flatten().to_numpy() + words.offsets[row_idx]
        starts = np.maximum(positions - ngrams_per_window + 1, words.offsets[row_idx])
        ends = np.minimum(positions + window, words.offsets[row_idx + 1])
        first_idx = np.flatnonzero(starts >= np.concatenate([[0], ends[:-1]]))
        starts, lengths = (
            starts[first_idx],
            np.maximum.reduceat(ends, first_idx) - starts[first_idx],
        )
        return {
            "row_id": block["row_id"].to_numpy()[row_idx[first_idx]],
            "origin": (starts - words.offsets[row_idx[first_idx]]).astype(np.int32),
            "text": words.joined(
                concat_ranges(starts, lengths), lengths_to_offsets(lengths)
            ),
        }

    minimizers = store(
        map_blocks(texts, find_minimizers, "minimizer BIGINT, row_id BIGINT, place INT")
    )
    duplicates = find_duplicate_keys(minimizers, "minimizer")
    matches = skew_join_with_counts(
        minimizers, duplicates, "minimizer", "semi"
    ).groupBy("row_id")
    match_positions = store(
        matches.agg(sort_array(collect_list("place")).alias("places"))
    )
    release(minimizers, duplicates)
    candidates = texts.join(match_positions, "row_id")
    return store(
        map_blocks(candidates, extract_spans, "row_id BIGINT, origin INT, text STRING")
    )


def _edges(stretches: DataFrame, window: int) -> DataFrame:
    """Return each window's hash as ``edge``, the ``next`` window's hash if any, and its position."""

    def hash_windows(block: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        words = WordBatch.of(block["text"])
        starts = words.window_starts(window)
        edges = sliding_window_reduce(words.hashes(), window, chain)[starts].view(
            np.int64
        )
        row_idx = words.text_at(starts)
        origins = block["origin"].to_numpy()[row_idx]
        return {
            "edge": edges,
            "next": pa.array(np.roll(edges, -1), mask=np.diff(row_idx, append=-1) != 0),
            "row_id": block["row_id"].to_numpy()[row_idx],
            "origin": origins,
            "place": (origins + starts - words.offsets[row_idx]).astype(np.int32),
        }

    schema = "edge BIGINT, next BIGINT, row_id BIGINT, origin INT, place INT"
    return map_blocks(stretches, hash_windows, schema)


def _find_path_occurrences(edges: DataFrame, window: int) -> DataFrame:
    """Find where each maximal non-branching ``path`` of repeated edges starts and ends in the texts.

    A self-join of the graph leaves the edges that open or close a path unmatched. A path always
    occurs in full, so in the source text each opening edge is followed by its closing edge. This
    avoids the many iterations that edge-by-edge contraction would need.
    """
    has_one_successor = (count("next") == count("*")) & (F.min("next") == F.max("next"))
    graph = find_duplicate_keys(
        edges, "edge", when(has_one_successor, F.min("next")).alias("next")
    )
    # Give each branching edge its own join key, so that null does not become a hot key.
    next_key = coalesce("next", bitwise_not("edge")).alias("edge")
    weight = when(col("next").isNotNull(), col("n_rows")).otherwise(-col("n_rows"))
    outgoing = graph.select(
        next_key, weight.alias("n_rows"), col("edge").alias("closing")
    )
    incoming = graph.select("edge", "n_rows", col("edge").alias("opening"))
    unmatched = outgoing.join(incoming, ["edge", "n_rows"], "full").filter(
        col("opening").isNull() | col("closing").isNull()
    )
    endpoints = store(
        unmatched.groupBy(coalesce("opening", "closing").alias("edge")).agg(
            F.max(F.abs("n_rows")).alias("n_rows"),
            (count("opening") > 0).alias("opens"),
            (count("closing") > 0).alias("closes"),
        )
    )
    release(graph)

    window_spec = Window.partitionBy("row_id", "origin").orderBy("place")
    last_pos = when(col("closes"), col("place")).otherwise(
        lead("place").over(window_spec)
    )
    endpoint_occurrences = store(
        skew_join_with_counts(edges.drop("next"), endpoints, "edge")
    )
    paths = endpoint_occurrences.withColumn("end", last_pos + window).filter("opens")
    return paths.select(
        "row_id",
        "origin",
        col("edge").alias("path"),
        col("place").alias("start"),
        "end",
    )


def _verify_repeated_spans(
    occurrences: DataFrame, stretches: DataFrame, window: int
) -> DataFrame:
    """Return the spans whose words are confirmed to be repeated.

    If the occurrences of a path differ, edge hashes have collided. Equal windows still lie on the
    same path, so that path's windows are then verified individually.
    """
    hashed = store(_with_digests(occurrences, stretches))
    variants = hashed.groupBy("path", "digest").count()
    paths = variants.groupBy("path").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n")
    )
    collisions = store(paths.filter(col("n") > 1))
    if collisions.isEmpty():
        return hashed
    start = explode(sequence("start", col("end") - window))
    windows = skew_join_with_counts(hashed, collisions, "path", "semi").withColumn(
        "start", start
    )
    rehashed = store(
        _with_digests(windows.withColumn("end", col("start") + window), stretches)
    )
    repeated = skew_join_with_counts(
        rehashed, find_duplicate_keys(rehashed, "digest"), "digest", "semi"
    )
    return skew_join_with_counts(hashed, collisions, "path", "anti").unionByName(
        repeated
    )


def _with_digests(occurrences: DataFrame, stretches: DataFrame) -> DataFrame:
    """Add the SHA-256 ``digest`` of the words that each occurrence covers."""

    def compute_digests(block: pa.RecordBatch) -> dict[str, list | pa.Array]:
        row_idx = block["spans"].value_parent_indices()
        columns = dict(
            zip(("path", "start", "end"), block["spans"].flatten().flatten())
        )
        columns |= {name: block[name].take(row_idx) for name in ("row_id", "origin")}
        words = [text.encode().split() for text in block["text"].to_pylist()]
        starts, ends = (
            np.subtract(columns[name], columns["origin"]) for name in ("start", "end")
        )
        passages = (
            words[row][start:end]
            for row, start, end in zip(row_idx.tolist(), starts, ends)
        )
        return columns | {
            "digest": [
                hashlib.sha256(b" ".join(passage)).digest() for passage in passages
            ]
        }

    spans = occurrences.groupBy("row_id", "origin").agg(
        _collect_spans("path", "start", "end")
    )
    schema = "row_id BIGINT, origin INT, path BIGINT, start INT, end INT, digest BINARY"
    return map_blocks(
        stretches.join(spans, ["row_id", "origin"]), compute_digests, schema
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_in_block(texts[block], spans[block])
            for block in iter_block_slices(texts)
        ]
    )


def _remove_spans_in_block(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = WordBatch.of(texts)
    text_offsets = words.offsets[spans.value_parent_indices().to_numpy()]
    start_counts, end_counts = (
        np.bincount(text_offsets + bound.to_numpy(), minlength=len(words.values) + 1)
        for bound in spans.flatten().flatten()
    )
    retained_idx = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
    offsets = np.searchsorted(retained_idx, words.offsets)
    columns = [
        words.joined(retained_idx, offsets),
        words.counts,
        words.counts - np.diff(offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
