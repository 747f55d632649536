"""Test storage cleanup and join strategies in iterative algorithms."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import lit
from linkloom.operators import personal, propagation, waves
from linkloom.operators.ranking import taxed_ranking
from linkloom.runtime.files import list_file_names
from linkloom.runtime.session import scoped_settings
from linkloom.runtime.workspace import (
    non_owning_view,
    checkpoint,
    materialize,
    release,
    get_shared_folder,
    create_local_table,
)
from tests.tables import make_link_table, make_page_table

RING = [*pairwise([*range(16), 0]), (3, 1)]


def test_release_ignores_dataframes_that_do_not_own_their_storage(spark, tmp_path):
    materialized_df = materialize(make_page_table(spark, [1, 2]))
    materialized_df.write.parquet(f"{tmp_path}/given")
    external_df = spark.read.parquet(f"{tmp_path}/given")
    release(external_df, non_owning_view(materialized_df))
    propagation.settle(materialized_df, lambda pages: pages, lit(False))
    assert external_df.count() == materialized_df.count() == 2


def test_lookups_use_broadcast_joins_under_loop_settings(spark, monkeypatch):
    plans, original_pinned = [], propagation.pinned

    def pinned_spy(df, *args):
        with scoped_settings(spark, propagation._LOOP_SETTINGS):
            plans.append(df.select("*")._jdf.queryExecution().executedPlan().toString())
        return original_pinned(df, *args)

    monkeypatch.setattr(personal, "pinned", pinned_spy)
    monkeypatch.setattr(propagation, "pinned", pinned_spy)
    links = materialize(make_link_table(spark, [*RING, (0, 16), (16, 17), (17, 18)]))
    bookmarks = create_local_table(spark, [(1, 0)], "reader_id BIGINT, page_id BIGINT")
    personal.estimate_personalized_pagerank(links, bookmarks, min_score=0.9)
    assert "BroadcastHashJoin" in plans[-1]
    waves.rank_with_dead_end_pruning(
        links, make_page_table(spark, range(19)), iterations=1
    )
    assert "BroadcastHashJoin" in plans[-1]
    assert not any("SortMergeJoin" in plan for plan in plans)
