"""Test that streaming jobs produce the same result regardless of arrival order or crashes."""

from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from linkloom.functions.times import MICROS_PER_HOUR
from linkloom.operators.changes import find_reverted_additions
from linkloom.runtime.session import scoped_settings
from linkloom.sources.commits import CommitLog
from linkloom.sources.store import GraphStore
from linkloom.streaming import replay_sql
from linkloom.streaming.base import deduplicate_stream
from linkloom.streaming.link_files import LinkFileIngestJob
from linkloom.streaming.live_graph import InlinkCountsJob, LiveTopPagesJob
from linkloom.streaming.monitors import (
    HourlyChangesJob,
    LinkBurstsJob,
    RevertedLinksJob,
)
from tests.comparison import assert_matches_sql
from tests.odd_tables import make_edge_case_tables
from tests.tables import timestamp_at, read_part_file_lines, write_rows


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield tmp_path / "inbox"


def crash_after_next_commit(job, monkeypatch):
    """Run ``job`` until its next commit, then fail it before Spark marks the batch complete."""
    original_commit = CommitLog.commit

    def commit_then_crash(commit_log, number, *args):
        if original_commit(commit_log, number, *args):
            raise OSError("made-up crash")
        return False

    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "commit", commit_then_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job.catch_up()


@pytest.mark.parametrize(
    ("job_type", "needs_store", "sql"),
    [
        pytest.param(
            HourlyChangesJob, False, replay_sql.STREAM_HOURLY_CHANGES, id="hours"
        ),
        pytest.param(
            RevertedLinksJob, False, replay_sql.STREAM_REVERTED_LINKS, id="reverts"
        ),
        pytest.param(LinkBurstsJob, True, replay_sql.STREAM_LINK_BURSTS, id="bursts"),
        pytest.param(
            InlinkCountsJob, True, replay_sql.STREAM_INLINK_COUNTS, id="inlinks"
        ),
        pytest.param(
            LiveTopPagesJob, True, replay_sql.STREAM_TOP_PAGES, id="top pages"
        ),
    ],
)
def test_job_handles_out_of_order_changes_and_crash(
    spark, odd, inbox, monkeypatch, job_type, needs_store, sql
):
    store_args = [GraphStore(spark, odd)] if needs_store else []
    make_job = partial(job_type, spark, str(inbox), f"{inbox.parent}/job", *store_args)
    changes = make_edge_case_tables()["link_changes"]
    Random(1).shuffle(changes)

    write_rows(inbox / "first", "link_changes", changes[:100])
    make_job().catch_up()
    write_rows(inbox / "second", "link_changes", changes[100:200])
    crash_after_next_commit(make_job(), monkeypatch)
    write_rows(inbox / "third", "link_changes", changes[200:] + changes[:20])
    make_job().catch_up()

    assert not make_job().result().isEmpty()
    assert_matches_sql(make_job().result(), sql, odd)


def test_link_files_are_ingested_exactly_once(spark, inbox, monkeypatch):
    job_dir = inbox.parent / "job"
    make_job = partial(LinkFileIngestJob, spark, str(inbox), str(job_dir))
    # Each synthetic link file contains one malformed line.
    (inbox / "first").write_text("1: 2 3 2 2\nbad line\n\n")
    crash_after_next_commit(make_job(), monkeypatch)
    (inbox / "second").write_text("1: 2 3 2 2\n4:\n5: x\n")
    make_job().catch_up()
    make_job().catch_up()

    assert sorted(make_job().result().collect()) == [(2, 6, 2, 1.5), (3, 2, 2, 0.5)]
    edges = spark.read.parquet(f"{job_dir}/edges").select("src", "dst", "out_degree")
    assert sorted(edges.collect()) == [(1, 2, 4)] * 6 + [(1, 3, 4)] * 2
    assert sorted(read_part_file_lines(job_dir / "quarantine")) == ["5: x", "bad line"]


def test_late_removal_corrects_revert_match_across_midnight(spark, inbox):
    job = RevertedLinksJob(spark, str(inbox), f"{inbox.parent}/job")
    changes = [(1, "add", -10), (2, "remove", 40), (3, "remove", 5)]
    rows = [
        (n, 8, 9, kind, timestamp_at(minutes=minute), timestamp_at(days=3))
        for n, kind, minute in changes
    ]
    for name, batch_rows, remove_id in (
        ("first", rows[:2], 2),
        ("second", rows[2:], 3),
    ):
        write_rows(inbox / name, "link_changes", batch_rows)
        job.catch_up()
        assert job.result().select("add_id", "remove_id").collect() == [(1, remove_id)]


def test_stream_is_deduplicated_before_shuffle(spark, inbox):
    for name in ("first", "second"):
        (inbox / name).write_text("hot\n" * 5000 + f"{name}\n")
    lines = spark.readStream.option("maxFilesPerTrigger", 1).text(str(inbox))
    output_rows = []
    writer = (
        deduplicate_stream(lines)
        .writeStream.outputMode("update")
        .trigger(availableNow=True)
    )
    query = writer.foreachBatch(
        lambda batch_df, _: output_rows.extend(batch_df.collect())
    ).start(checkpointLocation=f"{inbox.parent}/job")
    query.awaitTermination()
    assert sorted(output_rows) == [("first",), ("hot",), ("second",)]
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [2, 2]


def test_reverts_are_matched_across_range_partitions(spark, odd):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with scoped_settings(spark, settings):
        matches = find_reverted_additions(
            GraphStore(spark, odd).table("link_changes"), MICROS_PER_HOUR
        )
    assert_matches_sql(matches, replay_sql.STREAM_REVERTED_LINKS, odd)


def test_running_job_picks_up_new_files_and_quarantines_invalid_changes(spark, inbox):
    job = HourlyChangesJob(spark, str(inbox), f"{inbox.parent}/job")
    queries = job.start("100 milliseconds")
    try:
        changes = [
            (1, 8, 9, "add", timestamp_at(), timestamp_at(minutes=11)),
            (2, None, 9, "add", timestamp_at(), timestamp_at()),
        ]
        write_rows(inbox.parent / "arriving", "link_changes", changes)
        (inbox.parent / "arriving").rename(inbox / "arrived")
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert job.result().drop("hour_start").collect() == [(1, 0, 1, 1)]
    assert spark.read.parquet(f"{job.folder}/quarantine").select(
        "change_id"
    ).collect() == [(2,)]
