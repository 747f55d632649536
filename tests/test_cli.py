"""Tests for the command-line interface."""

import pytest

from linkloom.cli import build_parser, main
from linkloom.jobs import discover_jobs
from linkloom.streaming.link_files import LinkFileIngestJob
from tests.tables import read_part_file_lines, write_text_dump

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def dump(tmp_path):
    return write_text_dump(
        tmp_path / "dump", ["1: 2", "2: 1 2"], ["one", "two", "three", "four"]
    )


def test_rank_writes_both_variants_and_can_be_rerun(dump, tmp_path):
    command = ["rank", f"{dump}/links.txt", f"{dump}/titles.txt", f"{tmp_path}/out"]
    assert main([*command, "--iterations", "2", "--k", "1"]) == 0
    (tmp_path / "out" / "notes").write_text("kept")
    assert main([*command, "--iterations", "1", "--beta", "0.5"]) == 0
    assert read_part_file_lines(tmp_path / "out" / "A") == ["(two,0.75)", "(one,0.25)"]
    assert read_part_file_lines(tmp_path / "out" / "B") == [
        "(two,0.3125)",
        "(one,0.1875)",
    ]
    assert (tmp_path / "out" / "notes").read_text() == "kept"


def test_rank_can_be_rerun_with_same_quarantine_path(tmp_path):
    # The second line of each dump is intentionally malformed.
    for bad_line in ("x: 1", "y: 1"):
        dump = write_text_dump(tmp_path / "dump", ["1: 1", bad_line], ["one"])
        paths = [f"{dump}/links.txt", f"{dump}/titles.txt", f"{tmp_path}/out"]
        assert (
            main(
                ["rank", *paths, "--iterations", "1", "--quarantine", f"{tmp_path}/bad"]
            )
            == 0
        )
        assert read_part_file_lines(tmp_path / "bad") == [bad_line]


def test_failure_prints_error_and_returns_nonzero_exit_code(dump, tmp_path, capsys):
    assert (
        main(["rank", f"{dump}/absent.txt", f"{dump}/titles.txt", f"{tmp_path}/out"])
        == 1
    )
    assert "absent.txt" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_run_passes_options_and_saves_result(spark, dump, tmp_path):
    options = ["--beta-percents", "0", "50", "--iterations", "1", "--k", "1"]
    assert (
        main(["run", "damping_sweep", dump, *options, "--save", f"{tmp_path}/saved"])
        == 0
    )
    saved_df = spark.read.parquet(f"{tmp_path}/saved")
    assert sorted(saved_df.collect()) == [
        (0, 1, 1, 0.25, None),
        (50, 1, 2, 0.3125, None),
    ]


def test_stream_processes_available_input_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "links").write_text("1: 2 2\n")
    folders = [f"{tmp_path}/inbox", f"{tmp_path}/job"]
    assert main(["stream", "link_lines", *folders]) == 0
    assert LinkFileIngestJob(spark, *folders).result().collect() == [(2, 2, 1, 1.0)]


def test_run_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())
