"""Link prediction: suggest the links that pages are likely to add.

Candidates come from two kinds of path: reciprocating an incoming link, or linking to a page two
hops away. A path's score is a weighted sum of its type, the number of competing paths and its
target's popularity, with weights learned from previously added links. Each source-target pair
takes the score of its best path.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    rint,
    sequence,
    struct,
    when,
)

from linkloom.learning.logistic import LogisticModel
from linkloom.operators.degrees import count_links
from linkloom.operators.frames import union_all
from linkloom.operators.links import join_ends
from linkloom.operators.ordering import with_group_row_number, top_k_per_group
from linkloom.operators.skew import skew_join
from linkloom.runtime.session import partitions_for
from linkloom.runtime.workspace import materialize

FEATURES = (
    "returned",
    "log_linkers",
    "log_first_choices",
    "log_second_choices",
    "appeal",
)
# Fallback for uninformative training data: favor fewer competing paths and more popular targets.
PRIOR = LogisticModel(0.0, dict(zip(FEATURES, (1.0, -1.0, -1.0, -1.0, 0.1))))
# Adjacency lists are split into chunks of this many targets.
PIECE_LINKS = 32
GRID_WIDTH = 0.25
# Paths of pages whose in- or out-degree exceeds this are spread across partitions to avoid skew.
CROWDED_LINKS = 256


class CandidatePaths:
    """Candidate paths to new targets in a graph with no duplicate links or self-loops."""

    def __init__(self, known_links: DataFrame) -> None:
        self.known = known_links.select("src", "dst")

    def learn(self, new_links: DataFrame, k: int) -> LogisticModel:
        """Fit a model on the candidate paths of the sources in ``new_links``.

        Features are quantized to a coarse grid so that training runs on a small table of counts.
        """
        first_hops = materialize(
            skew_join(self._sized, new_links.select("src").distinct(), "src", "semi")
        )
        active_sources = new_links.select(col("src").alias("dst")).distinct()
        paths = union_all(
            [
                self._returned(skew_join(self._sized, active_sources, "dst", "semi")),
                self._two_clicks(first_hops, k, PRIOR),
            ]
        )
        quantized_cols = {
            name: rint(col(name) / GRID_WIDTH) * GRID_WIDTH for name in FEATURES
        }
        quantized_paths = paths.drop("crowded").withColumns(quantized_cols).distinct()
        candidates = quantized_paths.join(self.known, ["src", "dst"], "anti")
        labels = new_links.select("src", "dst", lit(True).alias("gained"))
        examples = candidates.join(labels, ["src", "dst"], "left")
        model = LogisticModel.fit(examples, FEATURES, col("gained").isNotNull())
        return model if any(model.weights.values()) else PRIOR

    def suggest(self, model: LogisticModel, k: int) -> DataFrame:
        """Return the top ``k`` new targets for each source, with their log odds as ``score``.

        Paths far outnumber links, so they are shuffled only once, by source, into partitions
        small enough to aggregate and rank in memory.
        """
        paths = union_all(
            [self._returned(self._sized), self._two_clicks(self._sized, k, model)]
        )
        score = (model.weighted_sum(FEATURES) + model.intercept).alias("score")
        known_links = self._sized.select("src", "dst", _is_high_degree("src"))
        combined = union_all(
            [paths.select("src", "dst", "crowded", score), known_links]
        )
        salted = combined.withColumn("lane", when(col("crowded"), col("dst"))).drop(
            "crowded"
        )
        n_rows = self._sized.agg(F.sum(_required_second_hops(k) + 2)).first()[0] or 0
        partitioned = salted.repartition(
            partitions_for(combined.sparkSession, n_rows), "src", "lane"
        )
        scored = partitioned.groupBy("src", "lane", "dst").agg(
            F.max("score").alias("score"), bool_or(col("score").isNull()).alias("known")
        )
        top_k = top_k_per_group(
            scored.filter(~col("known")), ["src"], [desc("score"), "dst"], k
        )
        return top_k.select("src", "position", "dst", "score")

    @cached_property
    def _sized(self) -> DataFrame:
        return materialize(join_ends(self.known, materialize(count_links(self.known))))

    @staticmethod
    def _returned(links: DataFrame) -> DataFrame:
        flagged = links.select("*", _is_high_degree("dst"))
        return _select_path_columns(
            flagged.withColumns({"src": col("dst"), "dst": col("src")}),
            returned=lit(1.0),
            log_linkers=log("dst_in_links"),
            appeal=log1p("src_in_links"),
        )

    def _two_clicks(
        self, first_hops: DataFrame, k: int, model: LogisticModel
    ) -> DataFrame:
        """Return the two-hop paths that start with ``first_hops`` and could rank in the top ``k``.

        Paths that share a first hop differ only in their target's ``appeal``. With each adjacency
        list sorted best first, a source needs only ``k`` entries plus those it may already link
        to, which bounds the cost of pages with a very high out-degree.
        """
        second_hops = self._sized.select(
            col("src").alias("via"), "dst", log1p("dst_in_links").alias("appeal")
        )
        order_by = [model.weighted_sum(["appeal"]).desc(), "dst"]
        ranked = with_group_row_number(second_hops, "via", order_by, "place")
        chunks = ranked.groupBy("via", _chunk_index(col("place")).alias("piece")).agg(
            collect_list(struct("place", "dst", "appeal")).alias("targets")
        )
        n_required = _required_second_hops(k)
        chunk_lookups = first_hops.select(
            "src",
            _is_high_degree("src"),
            col("dst").alias("via"),
            "src_out_links",
            "dst_out_links",
            explode(sequence(lit(0), _chunk_index(n_required))).alias("piece"),
        )
        paths = skew_join(
            chunk_lookups.filter(n_required > 0), chunks, ["via", "piece"]
        ).select("src", "crowded", "src_out_links", "dst_out_links", inline("targets"))
        return _select_path_columns(
            paths.filter((col("place") <= n_required) & (col("src") != col("dst"))),
            log_first_choices=log("src_out_links"),
            log_second_choices=log("dst_out_links"),
            appeal=col("appeal"),
        )


def _required_second_hops(k: int) -> Column:
    """Return the number of second hops to consider per first hop to find the top ``k``."""
    return least(col("src_out_links") + 1 + k, col("dst_out_links"))


def _is_high_degree(endpoint: str) -> Column:
    return (
        greatest(f"{endpoint}_in_links", f"{endpoint}_out_links") > CROWDED_LINKS
    ).alias("crowded")


def _chunk_index(place: Column) -> Column:
    return floor((place - 1) / PIECE_LINKS)


def _select_path_columns(paths: DataFrame, **features: Column) -> DataFrame:
    feature_cols = [features.get(name, lit(0.0)).alias(name) for name in FEATURES]
    return paths.select("src", "dst", "crowded", *feature_cols)
