"""Test link history against a plain-Python replay of the change feed."""

import random
from collections import defaultdict

from linkloom.plans.updates import link_history
from linkloom.runtime.session import scoped_settings
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.tables import timestamp_at, write_tables


def expected_link_periods(folder):
    periods = defaultdict(list)
    for pair in run_duckdb_query(
        folder, "SELECT DISTINCT src_id, dst_id FROM page_links"
    ):
        if None not in pair:
            periods[pair].append([None] * 4)
    changes_sql = (
        "SELECT changed_at, change_id, src_id, dst_id, change_kind FROM link_changes"
    )
    changes = {row for row in run_duckdb_query(folder, changes_sql) if None not in row}
    for changed_at, change_id, src, dst, kind in sorted(changes):
        history = periods[src, dst]
        is_active = bool(history) and history[-1][2] is None
        if kind == "add" and not is_active:
            history.append([change_id, changed_at, None, None])
        elif kind == "remove" and is_active:
            history[-1][2:] = change_id, changed_at
    return [
        (*pair, period_no, *row)
        for pair, history in periods.items()
        for period_no, row in enumerate(history, 1)
    ]


def test_history_matches_hand_computed_periods(spark, tmp_path):
    noon = timestamp_at(hours=12)
    night = timestamp_at(hours=23)
    changes = [
        (9, 1, 2, "add", timestamp_at(hours=1)),
        (3, 1, 2, "remove", noon),
        (4, 1, 2, "add", noon),
        (4, 1, 2, "add", noon),
        (5, 3, 3, "remove", noon),
        (6, 3, 3, "add", night),
        (7, 3, 3, "remove", night),
        (8, 2, 1, "REMOVE", noon),
        (10, 2, 1, "remove", None),
        (11, 5, 6, "remove", noon),
    ]
    links = [(1, 2), (1, 2), (2, 1), (None, 1)]
    folder = write_tables(tmp_path / "store", page_links=links, link_changes=changes)
    link_history(spark, folder, output=str(tmp_path / "history"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "history")),
        [
            (1, 2, 1, None, None, 3, noon),
            (1, 2, 2, 4, noon, None, None),
            (2, 1, 1, None, None, None, None),
            (3, 3, 1, 6, night, 7, night),
        ],
    )


def test_history_matches_replay_on_sample_data(spark, larger_sample):
    assert_same_rows(
        link_history(spark, larger_sample), expected_link_periods(larger_sample)
    )


def test_history_matches_replay_on_edge_cases(spark, odd):
    assert_same_rows(link_history(spark, odd), expected_link_periods(odd))


def test_history_handles_hot_key_spanning_range_partitions(spark, tmp_path, hot_keys):
    rng = random.Random(2)
    changes = [
        (
            change_id,
            1,
            max(5, change_id % 9),
            rng.choice(["add", "remove"]),
            timestamp_at(hours=rng.randrange(50)),
        )
        for change_id in range(600)
    ]
    folder = write_tables(tmp_path, page_links=[(1, 5), (1, 7)], link_changes=changes)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(link_history(spark, folder), expected_link_periods(folder))
