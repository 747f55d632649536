"""Test stopping a ranking run and resuming it from snapshots."""

import pytest

from linkloom.plans.resume import run_with_snapshots
from linkloom.sources.commits import MARKER
from linkloom.sources.dump import open_dump
from tests.comparison import assert_same_rows
from tests.tables import write_text_dump

LINK_LINES = ["1: 2 3 4", "2: 1 4", "3: 3", "4: 2 3"]
N_STEPS = 8


@pytest.fixture
def dump(spark, tmp_path):
    return open_dump(spark, write_text_dump(tmp_path / "dump", LINK_LINES, "abcd"))


def list_checkpoint_steps(folder):
    return sorted(
        int(marker.parent.name[:10]) for marker in folder.glob(f"*/*/{MARKER}")
    )


def test_restart_resumes_from_snapshot_and_completed_run_is_not_rewritten(
    dump, tmp_path
):
    snapshot_dir = tmp_path / "saves"
    run_with_snapshots(dump.taxed_ranking(), str(snapshot_dir), N_STEPS, stop_after=3)
    resumed = run_with_snapshots(dump.taxed_ranking(), str(snapshot_dir), N_STEPS)
    assert list_checkpoint_steps(snapshot_dir) == [3, 8]
    assert_same_rows(
        resumed.drop("iteration"), dump.taxed_ranking().run(N_STEPS).collect()
    )

    mtimes = {path: path.stat().st_mtime_ns for path in snapshot_dir.rglob("*")}
    assert_same_rows(
        run_with_snapshots(dump.taxed_ranking(), str(snapshot_dir), N_STEPS),
        resumed.collect(),
    )
    assert {path: path.stat().st_mtime_ns for path in snapshot_dir.rglob("*")} == mtimes


def test_partially_written_snapshot_is_ignored(dump, tmp_path):
    snapshot_dir = tmp_path / "saves"
    expected = run_with_snapshots(
        dump.taxed_ranking(), str(snapshot_dir), N_STEPS
    ).collect()
    [last_snapshot] = snapshot_dir.glob("*/0000000008-*")
    (last_snapshot / MARKER).unlink()
    for part_file in last_snapshot.glob("part-*"):
        # Truncate the file to simulate a crash mid-write.
        part_file.write_bytes(b"PAR1")
    assert_same_rows(
        run_with_snapshots(dump.taxed_ranking(), str(snapshot_dir), N_STEPS), expected
    )


def test_snapshots_are_not_reused_for_different_inputs_or_parameters(
    spark, dump, tmp_path
):
    snapshot_dir = f"{tmp_path}/saves"
    run_with_snapshots(dump.taxed_ranking(), snapshot_dir, 2)
    changed_links_dir = write_text_dump(
        tmp_path / "relinked", [*LINK_LINES[1:], "1: 2 3 1"], "abcd"
    )
    changed_titles_dir = write_text_dump(tmp_path / "retitled", LINK_LINES, "abcde")
    other_rankings = [
        open_dump(spark, folder).taxed_ranking()
        for folder in (changed_links_dir, changed_titles_dir)
    ]
    for ranking in (dump.taxed_ranking(0.5), *other_rankings):
        resumed = run_with_snapshots(ranking, snapshot_dir, 2).drop("iteration")
        assert_same_rows(resumed, ranking.run(2).collect())
