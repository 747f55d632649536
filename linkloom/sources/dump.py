"""Readers for dumps: link lines, plus title lines whose line numbers are the page ids."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, substring

from linkloom.defaults import BETA
from linkloom.operators import ranking
from linkloom.operators.links import explode_adjacency, parse_adjacency_permissive
from linkloom.operators.ordering import with_global_row_number
from linkloom.operators.reports import with_titles
from linkloom.runtime import files
from linkloom.runtime.session import partitions_for
from linkloom.runtime.workspace import (
    checkpoint,
    materialize,
    store_with_metrics,
    new_shared_path,
    scratch_path,
)
from linkloom.sources.tables import read_table, ensure_min_parallelism
from linkloom.sources.text import (
    NumberedLines,
    read_lines,
    read_numbered_lines,
    write_lines,
)

log = logging.getLogger(__name__)

LINK_FILES = "links.txt"
TITLE_FILES = "titles.txt"
MAX_LOGGED_LINES = 5
MAX_LOGGED_LINE_LENGTH = 500


class MalformedLineError(ValueError):
    """Raised in strict mode when a link line is malformed."""


class Dump(ABC):
    """The link graph of a dump. Derived data is computed lazily and cached."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @property
    @abstractmethod
    def link_lines(self) -> DataFrame:
        """``line_text`` of every link line."""

    @property
    @abstractmethod
    def placed_link_lines(self) -> DataFrame:
        """``line_text`` of every link line, with a ``line_pos`` that increases in file order."""

    @property
    @abstractmethod
    def titles(self) -> DataFrame:
        """``page_id`` and ``title`` of every title line."""

    @property
    @abstractmethod
    def n_titles(self) -> int:
        """The number of title lines, including empty ones."""

    @property
    @abstractmethod
    def links_path(self) -> str:
        """The path of the link lines in text format."""

    @property
    @abstractmethod
    def titles_path(self) -> str:
        """The path of the title lines in text format."""

    def as_text(self) -> TextDump:
        """Return this dump backed by text files."""
        return TextDump(self.spark, self.links_path, self.titles_path)

    @property
    def titled_ids(self) -> DataFrame:
        """``page_id`` from 1 to the title count, generated without numbering the title lines."""
        n_partitions = partitions_for(self.spark, self.n_titles)
        return self.spark.range(1, self.n_titles + 1, numPartitions=n_partitions).toDF(
            "page_id"
        )

    def titled(self, ranked_df: DataFrame, max_rows: int) -> DataFrame:
        """Join titles to up to ``max_rows`` ranked pages and checkpoint, dropping untitled pages."""
        return checkpoint(with_titles(ranked_df, self.titles, max_rows))

    def is_titled(self, page_id: Column) -> Column:
        """Return a boolean column indicating whether ``page_id`` has a title line."""
        return page_id.between(1, self.n_titles)

    @cached_property
    def _parsed(self) -> tuple[DataFrame, int]:
        parsed_df = parse_adjacency_permissive(ensure_min_parallelism(self.link_lines))
        stored_df, metrics = store_with_metrics(
            materialize, parsed_df, n_valid=count("src")
        )
        return stored_df, metrics["n_valid"]

    @property
    def adjacency(self) -> DataFrame:
        """``src`` and ``neighbors`` of every valid link line."""
        return self._parsed[0].filter(col("src").isNotNull()).select("src", "neighbors")

    @property
    def malformed_lines(self) -> DataFrame:
        """``line_text`` of every link line that is neither valid nor blank."""
        return self._parsed[0].filter(col("line_text").isNotNull()).select("line_text")

    @property
    def n_valid_lines(self) -> int:
        """The number of valid link lines, including those without targets."""
        return self._parsed[1]

    @property
    def links(self) -> DataFrame:
        """``src``, ``dst`` and ``share`` (1 / out-degree of its line) of every listed link."""
        edges_df = explode_adjacency(self.adjacency)
        return edges_df.select("src", "dst", (1 / col("out_degree")).alias("share"))

    def taxed_ranking(
        self, beta: float = BETA, column: str = "rank"
    ) -> ranking.Ranking:
        """Build PageRank with taxation (damping), initialized uniformly over titled pages."""
        return ranking.taxed_ranking(
            self.links, self.titled_ids, self.n_titles, beta, column
        )

    def ideal_ranking(self, column: str = "rank") -> ranking.Ranking:
        """Build PageRank without taxation, initialized uniformly over valid link lines."""
        return ranking.ideal_ranking(
            self.links, self.adjacency, self.n_valid_lines, column
        )

    def both_rankings(self, beta: float = BETA) -> ranking.Ranking:
        """Combine both variants in the same iterations, as columns ``ideal`` and ``taxation``."""
        return self.ideal_ranking("ideal").alongside(
            self.taxed_ranking(beta, "taxation")
        )


class TextDump(Dump):
    """A dump stored as text files. Each path may be a file, a folder or a glob."""

    def __init__(self, spark: SparkSession, links_path: str, titles_path: str) -> None:
        super().__init__(spark)
        self._links_path = links_path
        self._titles_path = titles_path

    @property
    def links_path(self) -> str:
        return self._links_path

    @property
    def titles_path(self) -> str:
        return self._titles_path

    @cached_property
    def link_lines(self) -> DataFrame:
        return read_lines(self.spark, self.links_path, "line_text")

    @cached_property
    def placed_link_lines(self) -> DataFrame:
        return read_numbered_lines(self.spark, self.links_path, "line_pos", "line_text")

    @cached_property
    def titles(self) -> DataFrame:
        return read_title_files(self.spark, self.titles_path)

    @cached_property
    def _title_lines(self) -> NumberedLines:
        return NumberedLines(self.spark, self.titles_path, "page_id", "title")

    @property
    def n_titles(self) -> int:
        return self._title_lines.n_lines

    def titled(self, ranked_df: DataFrame, max_rows: int) -> DataFrame:
        return self._title_lines.pick(
            lambda titles_df: with_titles(ranked_df, titles_df, max_rows)
        )


class TableDump(Dump):
    """A dump archived as the Parquet tables ``link_lines`` and ``title_lines``.

    Text files are restored to the shared folder on demand. Only the titles are sorted on
    restore, because ranks do not depend on the order of the link lines.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder

    @cached_property
    def links_path(self) -> str:
        return self._restore("link_lines", "line_text")

    @cached_property
    def titles_path(self) -> str:
        return self._restore("title_lines", "title", "line_pos")

    @property
    def link_lines(self) -> DataFrame:
        return self.placed_link_lines.select("line_text")

    @cached_property
    def placed_link_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "link_lines")

    @cached_property
    def titles(self) -> DataFrame:
        lines_df = read_table(self.spark, self.folder, "title_lines")
        return with_global_row_number(lines_df, ["line_pos"], "page_id").select(
            "page_id", "title"
        )

    @cached_property
    def n_titles(self) -> int:
        return read_table(self.spark, self.folder, "title_lines").count()

    def _restore(self, table_name: str, column: str, *order_by: str) -> str:
        path = scratch_path(self.spark, table_name)
        write_lines(
            read_table(self.spark, self.folder, table_name), col(column), path, order_by
        )
        return path


def open_dump(spark: SparkSession, folder: str) -> Dump:
    """Open the dump in ``folder``, as text if ``links.txt`` exists and as Parquet otherwise."""
    if files.exists(spark, f"{folder}/{LINK_FILES}"):
        return TextDump(spark, f"{folder}/{LINK_FILES}", f"{folder}/{TITLE_FILES}")
    return TableDump(spark, folder)


def read_title_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as a raw ``title``, with ``page_id`` numbered consecutively across files."""
    return read_numbered_lines(spark, path, "page_id", "title")


def quarantine_malformed_lines(
    malformed_df: DataFrame,
    path: str | None,
    *,
    strict: bool = False,
    overwrite: bool = False,
) -> None:
    """Write malformed link lines unchanged to the quarantine ``path`` and log a truncated sample.

    ``path`` defaults to a new path in the shared folder. An existing quarantine is replaced only
    with ``overwrite``. With ``strict``, raise on the first line instead, quoting it in full.
    """
    if strict:
        if first_row := malformed_df.select("line_text").first():
            raise MalformedLineError(f"malformed link line: {first_row.line_text!r}")
        return
    spark = malformed_df.sparkSession
    path = path or new_shared_path(spark, "malformed")
    with files.publishing(spark, path, overwrite=overwrite) as staging_path:
        write_lines(malformed_df, col("line_text"), staging_path)
    quarantined_df = read_lines(spark, path, "line_text")
    if n_lines := quarantined_df.count():
        sample_rows = quarantined_df.select(
            substring("line_text", 1, MAX_LOGGED_LINE_LENGTH)
        ).take(MAX_LOGGED_LINES)
        examples = ", ".join(repr(text) for (text,) in sample_rows)
        log.warning(
            "%d malformed link lines are in %s, such as %s", n_lines, path, examples
        )
