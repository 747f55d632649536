"""Test that the link matrix computes the same sums as a join and shuffles few rows."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from linkloom.functions.tiles import PropagationStep
from linkloom.learning import topics
from linkloom.operators.matrix import link_matrix
from linkloom.runtime.workspace import checkpoint, create_local_table
from tests.comparison import assert_same_rows
from tests.tables import timestamp_at, write_tables

N_PAGES = 200
PAGE_IDS = range(1, N_PAGES + 1)
LINKS = [(src, dst) for src in PAGE_IDS for dst in Random(src).sample(PAGE_IDS, 12)]


@pytest.fixture(scope="module")
def dense(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("dense"),
        page_catalog=[(page, f"page {page}", None, 1) for page in PAGE_IDS],
        page_links=LINKS,
        link_lines=enumerate(f"{src}: {dst}" for src, dst in LINKS),
        title_lines=enumerate(f"page {page}" for page in PAGE_IDS),
        link_changes=[(1, 1, 2, "add", timestamp_at(hours=1), timestamp_at(hours=1))],
        topics=[(topic, f"topic {topic}") for topic in range(10)],
        page_topics=[(page, page % 10) for page in PAGE_IDS],
        page_reviews=[
            (1, 1, "good", timestamp_at(hours=1)),
            (2, 2, "spam", timestamp_at(hours=1)),
        ],
        bookmarks=[(1, 1), (1, 2), (2, 3)],
    )


@pytest.fixture(scope="module")
def layered(tmp_path_factory):
    """Write a four-layer DAG, so that convergence takes a known number of iterations."""
    links = [
        (src, (src + 49) // 50 * 50 + 1 + dst % 50) for src, dst in LINKS if src <= 150
    ]
    catalog = [(page, None, None, 1) for page in PAGE_IDS]
    return write_tables(
        tmp_path_factory.mktemp("layered"), page_catalog=catalog, page_links=links
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Record the number of rows written by each shuffle in a checkpointed DataFrame's plan."""
    row_counts = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        stack = [df._jdf.queryExecution().executedPlan()]
        while stack:
            node = stack.pop()
            if node.nodeName() == "Exchange":
                row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
            children = node.children()
            stack += [children.apply(i) for i in range(children.size())]
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    return row_counts


@pytest.mark.parametrize("backward", [False, True])
def test_weighted_sums_handle_nulls_duplicates_and_hot_source(
    spark, hot_keys, backward
):
    rng = Random(3)
    pairs = [*LINKS, *[(-(2**62), dst) for dst in PAGE_IDS] * 8]
    links = [(*pair, rng.choice([None, 0.0, 0.5, 2.0])) for pair in pairs]
    values = {page: rng.choice([None, 0.0, 1.0, 3.0]) for page in PAGE_IDS} | {
        -(2**62): 5.0
    }
    expected = Counter()
    for src, dst, weight in links:
        sender, receiver = (dst, src) if backward else (src, dst)
        if weight is not None and values[sender] is not None:
            expected[receiver] += weight * values[sender]

    state_df = create_local_table(
        spark, list(values.items()), "page_id BIGINT, x DOUBLE"
    )
    links_df = create_local_table(spark, links, "src BIGINT, dst BIGINT, share DOUBLE")
    step = PropagationStep(
        {"x": "share"}, lambda _, received: received, backward=backward
    )
    with link_matrix(links_df, state_df.select("page_id"), ["share"]) as matrix:
        assert_same_rows(matrix.run(state_df, [step], ["x"]), expected.items())
