"""Toxicity scoring on deobfuscated text.

The model is a logistic regression over hashed word and stem features. There is no blocklist; the
features are learned from labelled documents. Weights are non-negative and not normalized by text
length, so a few insults in a long text are detected, and benign padding does not lower the score.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from linkloom.llm.blocks import (
    to_code_points,
    map_blocks,
    map_texts,
    lengths_to_offsets,
)
from linkloom.llm.corpus import null_to_empty, store
from linkloom.llm.deobfuscation import CharNgramModel, is_alphanumeric
from linkloom.llm.words import GOLDEN, chain, sliding_window_reduce
from linkloom.runtime.workspace import store_with_metrics, release

TOXICITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 30_000
# Caps the model size, and therefore the number of features collected per training row.
MAX_FEATURES = 4096
STEM_LENGTHS = (5, 7)

# Log-likelihood ratio above which a feature's association with toxic texts is significant.
MIN_EVIDENCE = 4.0
# Each feature's L2 coefficient is this value divided by its squared log-likelihood ratio.
L2_PENALTY = 3.0
# Perfectly separable labels would push the bias down until no single feature could outweigh it.
MIN_BIAS = -6.0
TRAINING_STEPS, LEARNING_RATE = 300, 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscation model plus the ``weights`` of the hashed features in ``cues``."""

    characters: CharNgramModel
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> ToxicityModel:
        """Fit the character model on all ``docs`` and the classifier on ``labels`` (doc_id, toxic).

        Training uses up to ``max_training_rows`` labelled ids, sampled by hash, with one text each.
        Labels with a null id or value are ignored, and an id is toxic if any of its labels is.
        Without toxic labels no features are selected, and every text scores near 0.
        """
        char_model = CharNgramModel.fit(docs)
        labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
        doc_labels = labels_by_doc.agg(
            (F.max(col("toxic").cast("int")) > 0).alias("toxic")
        )
        sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_training_rows
        )
        labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        texts = labelled.groupBy("doc_id", "toxic").agg(
            F.max(null_to_empty("text")).alias("text")
        )
        examples, metrics = store_with_metrics(
            store,
            _build_training_examples(texts, char_model),
            n_toxic=F.sum(when(col("toxic"), col("n_cues"))),
            n_all=F.sum("n_cues"),
        )

        base_rate = ((metrics["n_toxic"] or 0) + 1) / ((metrics["n_all"] or 0) + 2)
        candidates = _select_candidate_features(examples, base_rate)
        features = candidates["cue"].to_numpy()
        is_toxic, feature_counts = _collect_feature_counts(examples, features)
        release(examples)
        weights, bias = _fit_weights(
            is_toxic, feature_counts, candidates["evidence"].to_numpy()
        )
        return cls(char_model, features[weights > 0], weights[weights > 0], bias)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic."""
        model_bc = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text, lambda texts: pa.array(model_bc.value.score_block(texts)), "double"
        )

    def score_block(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts."""
        feature_counts = _HashedFeatures.of(self.characters.restore(texts)).among(
            self.cues
        )
        return feature_counts.scores(self.weights, self.bias, len(texts))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, replacing any existing column of that name.

    The score depends only on the text, so duplicate rows score the same and other columns may be
    null. Null and empty texts get the lowest score. Empty input returns no rows.
    """
    return docs.withColumn("score", model.score("text"))


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(model.score("text") < threshold)


class _SparseFeatureCounts(NamedTuple):
    """A sparse text-by-feature count matrix in coordinate (COO) format."""

    texts: np.ndarray
    cues: np.ndarray
    counts: np.ndarray

    @property
    def strengths(self) -> np.ndarray:
        return 1 + np.log(self.counts)

    def scores(self, weights: np.ndarray, bias: float, n_texts: int) -> np.ndarray:
        weighted_sums = np.bincount(
            self.texts, weights[self.cues] * self.strengths, n_texts
        )
        return 1 / (1 + np.exp(-bias - weighted_sums))


@dataclass(frozen=True)
class _HashedFeatures:
    """A batch's ``n_words`` word hashes, then its stem hashes, with text indices in ``owners``."""

    owners: np.ndarray
    hashes: np.ndarray
    n_words: int

    @classmethod
    def of(cls, texts: list[str]) -> _HashedFeatures:
        chars = to_code_points(" ".join([*texts, ""]))
        in_word = is_alphanumeric(chars)
        starts, ends = np.flatnonzero(in_word != np.roll(in_word, 1)).reshape(-1, 2).T
        word_offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        text_ids = np.repeat(np.arange(len(texts)), np.diff(word_offsets))

        # Polynomial rolling hash: the hash of any substring is derived from two prefix sums.
        prefix_sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(chars * np.full(len(chars), GOLDEN).cumprod(), out=prefix_sums[1:])
        inv_powers = np.full(
            len(chars), pow(int(GOLDEN), -1, 1 << 64), np.uint64
        ).cumprod()[starts]
        start_sums = prefix_sums[starts]
        parts = [(text_ids, (prefix_sums[ends] - start_sums) * inv_powers)]
        for length in STEM_LENGTHS:
            longer = np.flatnonzero(ends - starts > length)
            stems = (
                prefix_sums[starts[longer] + length] - start_sums[longer]
            ) * inv_powers[longer]
            parts.append((text_ids[longer], ~stems))
        all_text_ids, hashes = map(np.concatenate, zip(*parts))
        return cls(all_text_ids, hashes.view(np.int64), len(starts))

    def among(self, features: np.ndarray) -> _SparseFeatureCounts:
        """Count ``features`` per text, indexed by position in ``features`` and sorted by text."""
        feature_indices = pd.Index(features).get_indexer(self.hashes)
        flat_indices = (self.owners * len(features) + feature_indices)[
            feature_indices >= 0
        ]
        distinct, counts = np.unique(flat_indices, return_counts=True)
        return _SparseFeatureCounts(*np.divmod(distinct, max(len(features), 1)), counts)

    def families(self, n_texts: int) -> np.ndarray:
        """Return each text's near-duplicate key: a MinHash over its word trigrams and full text."""
        text_ids = self.owners[: self.n_words]
        words = self.hashes[: self.n_words].view(np.uint64)
        min_hashes = np.zeros(n_texts, np.uint64)
        np.add.at(min_hashes, text_ids, words)
        same_text = text_ids[:-2] == text_ids[2:]
        np.minimum.at(
            min_hashes,
            text_ids[2:][same_text],
            sliding_window_reduce(words, 3, chain)[same_text],
        )
        return min_hashes.view(np.int64)


def _build_training_examples(
    labelled: DataFrame, char_model: CharNgramModel
) -> DataFrame:
    """Deobfuscate the texts and keep one ``text`` per near-duplicate group and label.

    Without deduplication, every word of a duplicated text would be selected as a feature.
    """
    char_model_bc = labelled.sparkSession.sparkContext.broadcast(char_model)

    def deobfuscate(batch: pa.RecordBatch) -> dict[str, list | np.ndarray | pa.Array]:
        texts = char_model_bc.value.restore(batch["text"])
        hashed = _HashedFeatures.of(texts)
        return {
            "family": hashed.families(len(texts)),
            "toxic": batch["toxic"],
            "text": texts,
            "n_cues": np.bincount(
                hashed.among(pd.unique(hashed.hashes)).texts, minlength=len(texts)
            ),
        }

    schema = "family BIGINT, toxic BOOLEAN, text STRING, n_cues BIGINT"
    duplicate_groups = map_blocks(labelled, deobfuscate, schema).groupBy(
        "family", "toxic"
    )
    deduplicated = duplicate_groups.agg(
        F.max(struct("text", "n_cues")).alias("example")
    )
    return deduplicated.select("family", "toxic", "example.*")


def _select_candidate_features(examples: DataFrame, base_rate: float) -> pa.Table:
    """Select the top ``MAX_FEATURES`` features among those that occur mostly in toxic texts.

    Features are ranked by log-likelihood ratio (``evidence``). ``base_rate`` is the fraction of all
    (text, feature) pairs that come from toxic texts.
    """

    def count_document_frequencies(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        hashed = _HashedFeatures.of(batch["text"].to_pylist())
        features = pd.unique(hashed.hashes)
        feature_counts = hashed.among(features)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[feature_counts.texts]
        return {
            "cue": features,
            "n_toxic": np.bincount(
                feature_counts.cues[is_toxic], minlength=len(features)
            ),
            "n_texts": np.bincount(feature_counts.cues, minlength=len(features)),
        }

    n_toxic = col("n_toxic")
    n_texts = col("n_texts")
    batch_counts = map_blocks(
        examples,
        count_document_frequencies,
        "cue BIGINT, n_toxic BIGINT, n_texts BIGINT",
        1 << 21,
    )
    totals = (
        batch_counts.groupBy("cue")
        .agg(F.sum(n_toxic), F.sum(n_texts))
        .toDF(*batch_counts.columns)
    )
    toxic_rate = n_toxic / n_texts
    non_toxic_term = coalesce(
        (n_texts - n_toxic) * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    llr = (n_toxic * log(toxic_rate / base_rate) + non_toxic_term).alias("evidence")
    significant = totals.where(
        (n_toxic > 1) & (toxic_rate >= max(base_rate, 0.5)) & (llr > MIN_EVIDENCE)
    )
    top_features = (
        significant.select("cue", llr)
        .orderBy(desc("evidence"), "cue")
        .limit(MAX_FEATURES)
    )
    return top_features.toArrow()


def _collect_feature_counts(
    examples: DataFrame, features: np.ndarray
) -> tuple[np.ndarray, _SparseFeatureCounts]:
    """Collect each example's label and feature counts. The texts stay on the executors."""

    def vectorize(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        feature_counts = _HashedFeatures.of(batch["text"].to_pylist()).among(features)
        offsets = lengths_to_offsets(
            np.bincount(feature_counts.texts, minlength=len(batch))
        )
        return {
            "family": batch["family"],
            "toxic": batch["toxic"],
            "cues": pa.ListArray.from_arrays(
                offsets, feature_counts.cues.astype(np.int32)
            ),
            "counts": pa.ListArray.from_arrays(
                offsets, feature_counts.counts.astype(np.int32)
            ),
        }

    schema = "family BIGINT, toxic BOOLEAN, cues ARRAY<INT>, counts ARRAY<INT>"
    rows = map_blocks(examples, vectorize, schema).toArrow().sort_by("family")
    feature_indices = rows["cues"].combine_chunks()
    counts = rows["counts"].combine_chunks()
    matrix = (
        feature_indices.value_parent_indices(),
        feature_indices.flatten(),
        counts.flatten(),
    )
    return rows["toxic"].to_numpy(), _SparseFeatureCounts(
        *[column.to_numpy() for column in matrix]
    )


def _fit_weights(
    labels: np.ndarray, feature_counts: _SparseFeatureCounts, llr: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights using projected AdaGrad.

    The bias is the last element of the parameter vector.
    """
    lower_bounds = np.append(np.zeros(len(llr)), MIN_BIAS)
    params = lower_bounds
    squared_grad_sum = np.full(len(lower_bounds), 1e-8)
    for _ in range(TRAINING_STEPS):
        errors = feature_counts.scores(params[:-1], params[-1], len(labels)) - labels
        grad_terms = errors[feature_counts.texts] * feature_counts.strengths
        penalty = L2_PENALTY * params[:-1] / llr**2
        grad = np.append(
            np.bincount(feature_counts.cues, grad_terms, len(llr)) + penalty,
            errors.sum(),
        )
        squared_grad_sum += grad**2
        params = np.maximum(
            params - LEARNING_RATE * grad / np.sqrt(squared_grad_sum), lower_bounds
        )
    return params[:-1], float(params[-1])
