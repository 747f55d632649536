"""Test filtering to internal links when the page catalog is too large to broadcast."""

from itertools import pairwise

from linkloom.runtime.session import is_broadcastable, scoped_settings
from linkloom.sources import store
from tests.comparison import assert_same_rows
from tests.shuffles import plan_of, spy_on_inputs
from tests.tables import write_tables


def test_links_are_not_shuffled_when_few_pages_are_missing(
    spark, tmp_path, monkeypatch
):
    internal_links = [*pairwise(range(50)), (3, 3), (3, 4)]
    links = [*internal_links, (1, -1), (-2, 1), (-1, -2), (None, 1), (1, None)]
    catalog = [(page,) for page in range(50_000)]
    graph_store = store.GraphStore(
        spark, write_tables(tmp_path, page_links=links, page_catalog=catalog)
    )
    plans = spy_on_inputs(monkeypatch, store, "materialize", plan_of)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert not is_broadcastable(graph_store.page_ids)
        assert_same_rows(graph_store.internal_links, internal_links)
    assert "hashpartitioning" not in plans[-1]
