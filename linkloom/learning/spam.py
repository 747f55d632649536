"""Link graph features for classifying spam pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, lit, log1p, when

from linkloom.functions.numeric import or_zero
from linkloom.operators.frames import union_all
from linkloom.operators.links import reverse, to_simple_graph, with_normalized_weights
from linkloom.operators.propagation import index_links
from linkloom.operators.ranking import taxed_ranking
from linkloom.runtime.workspace import checkpoint, materialize

FEATURES = (
    "log_rank",
    "log_linkers",
    "log_targets",
    "mutual_share",
    "linker_breadth",
    "target_popularity",
    "linker_spam",
    "target_spam",
    "circle_spam",
)


def add_spam_features(links: DataFrame, pages: DataFrame, n_pages: int) -> DataFrame:
    """Add ``FEATURES`` to ``pages``, whose ``vote`` label is 1 for spam, -1 for good, 0 if unknown.

    The features cover a page's PageRank, degrees and link reciprocity, the out-degree of its
    in-neighbors, the in-degree of its out-neighbors, and the labels within two hops. A page's own
    label is excluded from its features to avoid label leakage between training and inference.
    """
    edges = materialize(to_simple_graph(links))
    ranks = taxed_ranking(with_normalized_weights(edges), pages, n_pages).run()
    inward = col("inward")
    outward = col("outward")
    vote = col("vote")
    bidirectional_edges = union_all(
        [
            edges.withColumn("forth", lit(True)),
            reverse(edges).withColumn("forth", lit(False)),
        ]
    )
    neighbors = bidirectional_edges.groupBy("src", "dst").agg(
        bool_or("forth").alias("inward"), bool_or(~col("forth")).alias("outward")
    )

    def smoothed_mean_vote(direction: Column) -> Column:
        return F.sum(when(direction, vote)) / (count_if(direction & (vote != 0)) + 1)

    with index_links(materialize(neighbors)) as index:
        page_ids = index.links.select("page_id").distinct()
        votes = page_ids.join(
            pages.select("page_id", "vote"), "page_id", "left"
        ).fillna(0)
        one_hop_step = index.step(
            log1p(count_if(inward)).alias("log_linkers"),
            log1p(count_if(outward)).alias("log_targets"),
            (count_if(inward & outward) / count("*")).alias("mutual_share"),
            smoothed_mean_vote(inward).alias("linker_spam"),
            smoothed_mean_vote(outward).alias("target_spam"),
            F.sum(vote).alias("votes"),
            (1 / count("*")).alias("vote_weight"),
        )
        one_hop_features = checkpoint(one_hop_step(votes))
        two_hop_step = index.step(
            avg(when(inward, col("log_targets"))).alias("linker_breadth"),
            avg(when(outward, col("log_linkers"))).alias("target_popularity"),
            avg(col("votes") * col("vote_weight")).alias("circle"),
            avg("vote_weight").alias("echo"),
        )
        two_hop_features = checkpoint(two_hop_step(one_hop_features))

    joined = pages
    for feature_df in (ranks, one_hop_features, two_hop_features):
        joined = joined.join(feature_df, "page_id", "left")
    derived_cols = {
        "log_rank": log1p(col("rank") * n_pages),
        "circle_spam": col("circle") - vote * col("echo"),
    }
    feature_cols = [or_zero(name).alias(name) for name in FEATURES]
    return joined.withColumns(derived_cols).select(*pages.columns, *feature_cols)
