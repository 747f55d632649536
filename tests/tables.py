"""Helpers for building small test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.skew import HOT_KEY_ROWS_SETTING
from linkloom.runtime.workspace import create_local_table
from linkloom.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
# These settings force tiny tables through the large-scale code paths: hot keys are split and
# automatic broadcast joins are disabled.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
MONDAY = datetime(2025, 2, 3, tzinfo=UTC)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``MONDAY`` (midnight UTC)."""
    return MONDAY + timedelta(**offset)


def write_rows(path: Path | str, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write ``rows`` as one Parquet file with the schema of the input table ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write input tables by name. Trailing columns omitted from a row are set to null."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        write_rows(table_path(str(folder), name), name, rows)
    return str(folder)


def write_text_dump(
    folder: Path, link_lines: Iterable[str], titles: Iterable[str]
) -> str:
    """Write a dump as ``links.txt`` and ``titles.txt``."""
    folder.mkdir(exist_ok=True)
    for filename, lines in (("links.txt", link_lines), ("titles.txt", titles)):
        (folder / filename).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_part_file_lines(folder: Path | str) -> list[str]:
    """Read the lines of a folder's part files, in filename order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [
        line for part in parts for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def make_link_table(spark: SparkSession, pairs: Iterable[tuple[int, int]]) -> DataFrame:
    """Create a links DataFrame with the schema the operators expect."""
    return create_local_table(spark, list(pairs), "src BIGINT, dst BIGINT")


def make_page_table(spark: SparkSession, page_ids: Iterable[int]) -> DataFrame:
    """Create a pages DataFrame with the schema the operators expect."""
    return create_local_table(spark, [(page,) for page in page_ids], "page_id BIGINT")
