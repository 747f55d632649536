"""Traversal of long page chains, such as paginated lists, without one iteration per page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from linkloom.functions.numeric import or_zero
from linkloom.operators.degrees import count_links
from linkloom.operators.frames import union_all
from linkloom.operators.links import to_simple_graph
from linkloom.operators.propagation import index_links, own, settle, with_self_loops
from linkloom.operators.skew import skew_join
from linkloom.runtime.workspace import store_with_count, materialize

# Up to this depth, plain iteration is cheaper than shortcutting or contracting chains.
SHORT_CHAIN_LENGTH = 50
# Maximum in-degree and out-degree of a chain page: one link each for the next and previous page.
MAX_CHAIN_DEGREE = 2


def relax_levels(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Relax each page's ``level`` until it is at most one above that of every page linking to it.

    ``links`` must be distinct links between ``pages``, without self-loops. A null level represents
    infinity.
    """
    self_loops = pages.select("page_id", lit(0).alias("length"))
    min_level = F.min(col("level") + col("length"))
    with index_links(
        with_self_loops(add_shortcut_links(links, pages.count()), self_loops)
    ) as index:
        step = index.step(
            min_level.alias("level"),
            (~min_level.eqNullSafe(own("level"))).alias("moved"),
            where=col("stay") | col("moved"),
        )
        initial_state = pages.select(
            "page_id", col("level").cast("bigint"), lit(True).alias("moved")
        )
        return settle(initial_state, step, col("moved")).select(
            "page_id", col("level").cast("int")
        )


def add_shortcut_links(links: DataFrame, n_pages: int) -> DataFrame:
    """Return the links plus shortcuts along chains with a ``length`` of 2, 4, 8 and so on.

    Every shortcut represents an existing path, so distances are preserved. Each doubling round adds
    at most four shortcuts per page.
    """
    tiers = [links]
    on_chain = greatest("in_links", "out_links") <= MAX_CHAIN_DEGREE
    while 2 ** len(tiers) < n_pages:
        tier_links = tiers[-1]
        chain_pages = count_links(tier_links).filter(on_chain).select("page_id")
        incoming = skew_join(
            tier_links.withColumnRenamed("dst", "page_id"),
            chain_pages,
            "page_id",
            "semi",
        )
        two_hop_paths = skew_join(
            tier_links.withColumnRenamed("src", "page_id"), incoming, "page_id"
        )
        shortcuts, n_shortcuts = store_with_count(
            materialize, to_simple_graph(two_hop_paths)
        )
        if n_shortcuts == 0:
            break
        tiers.append(shortcuts)
    return union_all(
        tier_links.withColumn("length", lit(2**tier))
        for tier, tier_links in enumerate(tiers)
    )


def propagate_dag_ranks(links: DataFrame, inflows: DataFrame, depth: int) -> DataFrame:
    """Compute each page's ``rank`` in a DAG as its ``inflow`` plus its in-link contributions.

    A link contributes its ``share`` of its source's rank. No path has more than ``depth`` pages.
    """
    if depth > SHORT_CHAIN_LENGTH:
        for _ in range((depth // SHORT_CHAIN_LENGTH).bit_length() + 1):
            links, inflows = _contract_chains(links, inflows)
    rank_delta = F.sum(col("arriving") * col("share"))
    with index_links(with_self_loops(links, inflows.select("page_id"))) as index:
        step = index.step(
            (own("rank") + or_zero(rank_delta)).alias("rank"),
            rank_delta.alias("arriving"),
        )
        initial_state = inflows.select("page_id", "inflow", "inflow").toDF(
            "page_id", "rank", "arriving"
        )
        return settle(initial_state, step, col("arriving").isNotNull()).drop("arriving")


def _contract_chains(
    links: DataFrame, inflows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return links and inflows that produce the same ranks with chains of half the length.

    A page with a single predecessor is bypassed: its inflow is propagated to its targets, and its
    out-links are reassigned to that predecessor.
    """
    in_link_stats = links.groupBy(col("dst").alias("page_id")).agg(
        when(F.min("src") == F.max("src"), F.min("src")).alias("linker"),
        F.sum("share").alias("fed"),
    )
    bypassed = (
        in_link_stats.dropna()
        .join(inflows, "page_id")
        .withColumnRenamed("page_id", "src")
    )
    annotated_links = materialize(skew_join(links, bypassed, "src", "left"))
    share = col("share")
    contributions = (
        annotated_links.select("dst", share * col("inflow"))
        .toDF("page_id", "inflow")
        .dropna()
    )
    updated_inflows = (
        inflows.unionByName(contributions)
        .groupBy("page_id")
        .agg(F.sum("inflow").alias("inflow"))
    )
    rewired_columns = {
        "src": coalesce("linker", "src"),
        "share": coalesce(share * col("fed"), share),
    }
    return annotated_links.withColumns(rewired_columns).select(
        *links.columns
    ), materialize(updated_inflows)
