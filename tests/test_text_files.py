"""Tests for reading dumps from text files and writing reports and dumps as text."""

import gzip
import logging

import pytest
from pyspark.sql.functions import col, format_string, lit

from linkloom.operators.links import parse_adjacency
from linkloom.plans import top_pages
from linkloom.plans.first_step import count_link_pages
from linkloom.plans.ingest import ID_MAPPING, export_dump, read_adjacency
from linkloom.runtime.files import REPLACED_FOLDER, list_file_names, get_folder_size
from linkloom.runtime.session import scoped_settings
from linkloom.runtime.workspace import get_shared_folder, create_local_table
from linkloom.sources.dump import MalformedLineError, open_dump, read_title_files
from linkloom.sources.text import read_report, write_report
from tests.brute_force import Graph
from tests.comparison import assert_same_rows
from tests.tables import read_part_file_lines, write_text_dump

# Synthetic adjacency lines; the last two are intentionally malformed.
LINK_LINES = ["1: 2 3", "2: 3", "3: 1", " \t", "x: 1 ", "4"]
TITLES = ["one", "two, too", "three"]


@pytest.fixture
def dump(spark, tmp_path):
    return open_dump(spark, write_text_dump(tmp_path / "dump", LINK_LINES, TITLES))


def read_titles(folder):
    return [line[1:].rpartition(",")[0] for line in read_part_file_lines(folder)]


def test_read_title_files_handles_mixed_line_endings(spark, tmp_path):
    (tmp_path / "titles").write_bytes(b"a\r\n\r\n b\nc")
    titles_df = read_title_files(spark, str(tmp_path / "titles"))
    assert sorted(titles_df.collect()) == [(1, "a"), (2, ""), (3, " b"), (4, "c")]


def test_titles_are_numbered_across_splits_and_files_in_path_order(spark, tmp_path):
    id_ranges = {
        "a b": (1, 11),
        "a!": (11, 1001),
        "a+": (1001, 1001),
        "b.gz": (1001, 2001),
    }
    for name, id_range in {**id_ranges, "c%20": (2001, 30_001)}.items():
        content = "".join(f"{number}\n" for number in range(*id_range)).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        titles_df = read_title_files(spark, str(tmp_path))
    assert sorted(titles_df.collect()) == [
        (number, str(number)) for number in range(1, 30_001)
    ]


def test_long_adjacency_line_is_parsed_without_truncation(spark):
    line = "1: " + " ".join(map(str, range(300_000)))
    lines_df = create_local_table(spark, [(line,), (line + " x",)], "line_text STRING")
    [parsed] = parse_adjacency(lines_df).collect()
    assert parsed.neighbors == list(range(300_000))


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path, caplog):
    folder = write_text_dump(tmp_path / "dump", LINK_LINES, TITLES)
    with caplog.at_level(logging.WARNING):
        read_adjacency(
            spark, folder, output=f"{tmp_path}/table", quarantine=f"{tmp_path}/bad"
        )
    output_df = spark.read.parquet(f"{tmp_path}/table")
    assert sorted(output_df.collect()) == [(1, [2, 3]), (2, [3]), (3, [1])]
    assert sorted(read_part_file_lines(tmp_path / "bad")) == ["4", "x: 1 "]
    assert "2 malformed" in caplog.text and "'x: 1 '" in caplog.text


def test_strict_mode_error_includes_malformed_line(spark, tmp_path):
    folder = write_text_dump(tmp_path / "dump", LINK_LINES[:-1], TITLES)
    with pytest.raises(MalformedLineError, match="'x: 1 '"):
        read_adjacency(spark, folder, output=f"{tmp_path}/table", strict=True)
    assert not (tmp_path / "table").exists()


def test_strict_mode_error_includes_invalid_token_at_end_of_long_line(spark, tmp_path):
    folder = write_text_dump(tmp_path, [f"1: {'22 ' * 2000}oops"], [])
    with pytest.raises(MalformedLineError, match="22 oops"):
        read_adjacency(spark, folder, strict=True)


def test_line_count_and_small_title_lookup_write_minimal_intermediate_data(
    spark, tmp_path
):
    def get_bytes_written():
        new_names = (
            set(list_file_names(spark, get_shared_folder(spark))) - existing_names
        )
        return sum(
            get_folder_size(spark, f"{get_shared_folder(spark)}/{name}")
            for name in new_names
        )

    ids = range(1, 50_001)
    folder = write_text_dump(
        tmp_path, LINK_LINES * 1000, [f"title {page}" for page in ids]
    )
    existing_names = set(list_file_names(spark, get_shared_folder(spark)))
    assert (
        count_link_pages(spark, folder).collect() == [(3000,)]
        and get_bytes_written() == 0
    )

    dump = open_dump(spark, folder)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        assert dump.n_titles == len(ids)
    ranked_rows = [(1, 50_000, 0.5), (2, 50_001, 0.3), (3, 23_456, 0.2)]
    report_df = dump.titled(
        create_local_table(
            spark, ranked_rows, "position INT, page_id BIGINT, rank DOUBLE"
        ),
        3,
    )
    assert_same_rows(
        report_df, [(1, 50_000, "title 50000", 0.5), (3, 23_456, "title 23456", 0.2)]
    )
    assert get_bytes_written() < 20_000


def test_iteration_report_supports_more_than_1000_pages(spark, tmp_path):
    ids = range(1, 1101)
    folder = write_text_dump(
        tmp_path, [f"{page}: {page}" for page in ids], map(str, ids)
    )
    reports_df = top_pages.top_pages_by_iteration(spark, folder, iterations=2, k=1001)
    expected = [(iteration, page, page) for iteration in (1, 2) for page in ids[:1001]]
    assert_same_rows(reports_df.select("iteration", "position", "page_id"), expected)


def test_report_lines_are_unescaped_and_sorted_across_files(spark, tmp_path):
    position = col("id") + 1
    report_df = spark.range(5000).select(
        position.alias("position"),
        format_string('a,"%d)', position).alias("title"),
        lit(0.000790436105).alias("rank"),
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_report(report_df.repartition(3), f"{tmp_path}/report")
    assert len(list((tmp_path / "report").glob("part-*"))) > 1
    positions = range(1, 5001)
    assert read_part_file_lines(tmp_path / "report") == [
        f'(a,"{n}),7.90436105E-4)' for n in positions
    ]
    expected = [(n, f'a,"{n})', 0.000790436105) for n in positions]
    assert sorted(read_report(spark, f"{tmp_path}/report").collect()) == expected


def test_existing_report_is_not_overwritten(dump, tmp_path):
    output = tmp_path / "out" / "report"
    top_pages.publish_top_pages(dump, "taxation", str(output), iterations=1)
    assert read_titles(output) == ["three", "one", "two, too"]
    assert len(list(output.glob("part-*"))) == 1

    paths_before = sorted(output.parent.rglob("*"))
    with pytest.raises(FileExistsError):
        top_pages.publish_top_pages(dump, "ideal", str(output))
    assert sorted(output.parent.rglob("*")) == paths_before


def test_reports_are_partitioned_by_iteration_and_sorted(dump, tmp_path):
    top_pages.publish_reports_by_iteration(dump, f"{tmp_path}/steps", iterations=2)
    assert read_titles(tmp_path / "steps" / "iteration=1") == [
        "three",
        "one",
        "two, too",
    ]
    assert read_titles(tmp_path / "steps" / "iteration=2") == [
        "one",
        "three",
        "two, too",
    ]


def test_full_ranking_is_replaced_only_with_overwrite(dump, tmp_path):
    output = f"{tmp_path}/full"
    top_pages.publish_full_ranking(dump, output, iterations=1)
    with pytest.raises(FileExistsError):
        top_pages.publish_full_ranking(dump, output, iterations=2)
    top_pages.publish_full_ranking(dump, output, iterations=2, overwrite=True)
    assert read_titles(output) == ["one", "three", "two, too"]
    [backup_folder] = (tmp_path / REPLACED_FOLDER).iterdir()
    assert read_titles(backup_folder) == ["three", "one", "two, too"]


def test_export_dump_round_trip_preserves_graph(spark, odd, tmp_path):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        exported_df = export_dump(spark, odd, output=f"{tmp_path}/dump")
    dump = open_dump(spark, f"{tmp_path}/dump")
    id_mapping = dict(spark.read.parquet(f"{tmp_path}/dump/{ID_MAPPING}").collect())
    assert_same_rows(dump.titles, exported_df.select("new_id", "title_line").collect())
    assert_same_rows(
        dump.links.select("src", "dst"),
        [(id_mapping[src], id_mapping[dst]) for src, dst in Graph.of_store(odd).links],
    )
    assert all(
        row.neighbors == sorted(row.neighbors) for row in dump.adjacency.collect()
    )
