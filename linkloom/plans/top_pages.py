"""The main jobs, which read link and title files and write reports of the top-ranked pages.

The ``publish_*`` functions take an open dump. The other jobs are wrappers that open the dump in
``data_dir`` and call them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.defaults import BETA, ITERATIONS, TOP_K
from linkloom.functions.numeric import ranking_order
from linkloom.operators.frames import union_all
from linkloom.operators.ordering import top_k_per_group
from linkloom.operators.ranking import Ranking
from linkloom.operators.reports import top_ranked_pages, build_full_report
from linkloom.runtime.files import publishing
from linkloom.runtime.workspace import checkpoint, new_shared_path
from linkloom.sources.dump import Dump, open_dump, quarantine_malformed_lines
from linkloom.sources.text import write_report, write_partitioned_reports

# Output subdirectory for each variant's report when both are published together.
VARIANT_FOLDERS = {"ideal": "A", "taxation": "B"}


def _ranking_for_variant(dump: Dump, variant: str, beta: float) -> Ranking:
    if variant not in VARIANT_FOLDERS:
        raise ValueError(
            f"variant must be one of {', '.join(VARIANT_FOLDERS)}, not {variant!r}"
        )
    return dump.ideal_ranking() if variant == "ideal" else dump.taxed_ranking(beta)


def publish_top_pages(
    dump: Dump,
    variant: str,
    output: str,
    *,
    iterations: int = ITERATIONS,
    beta: float = BETA,
    k: int = TOP_K,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rank ``dump`` by one variant and write its top ``k`` pages to the new directory ``output``.

    Malformed link lines are logged and written to ``quarantine``, or fail the job if ``strict``.
    """
    with publishing(dump.spark, output) as staging_dir:
        quarantine_malformed_lines(dump.malformed_lines, quarantine, strict=strict)
        ranks = _ranking_for_variant(dump, variant, beta).run(iterations)
        report = dump.titled(top_ranked_pages(ranks, k), k)
        write_report(report, staging_dir, k)
    return report


def publish_both_variants(
    dump: Dump,
    output: str,
    *,
    iterations: int = ITERATIONS,
    beta: float = BETA,
    k: int = TOP_K,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the untaxed report to ``output/A`` and the taxed one to ``output/B``.

    Both variants are computed in a single run. Existing reports in those directories are
    overwritten, as is any existing ``quarantine`` output.
    """
    quarantine_malformed_lines(
        dump.malformed_lines, quarantine, strict=strict, overwrite=True
    )
    ranks = dump.both_rankings(beta).run(iterations)

    def select_top_pages(variant: str) -> DataFrame:
        variant_ranks = ranks.select("page_id", col(variant).alias("rank")).dropna()
        return top_ranked_pages(variant_ranks, k).withColumn("variant", lit(variant))

    top_pages = union_all(select_top_pages(variant) for variant in VARIANT_FOLDERS)
    reports = dump.titled(top_pages, k * len(VARIANT_FOLDERS))
    for variant, folder in VARIANT_FOLDERS.items():
        with publishing(
            dump.spark, f"{output}/{folder}", overwrite=True
        ) as staging_dir:
            write_report(reports.filter(col("variant") == variant), staging_dir, k)
    return reports


def publish_reports_by_iteration(
    dump: Dump,
    output: str,
    *,
    iterations: int = ITERATIONS,
    beta: float = BETA,
    k: int = TOP_K,
) -> DataFrame:
    """Write the top ``k`` pages of each taxed PageRank iteration to ``output/iteration=<n>``."""
    with publishing(dump.spark, output) as staging_dir:
        rank_history = (
            dump.taxed_ranking(beta).history(iterations).filter(col("iteration") > 0)
        )
        top_pages = top_k_per_group(rank_history, ["iteration"], ranking_order(), k)
        reports = dump.titled(top_pages, k * iterations)
        write_partitioned_reports(reports, "iteration", staging_dir)
    return reports


def publish_full_ranking(
    dump: Dump,
    output: str,
    *,
    iterations: int = ITERATIONS,
    beta: float = BETA,
    overwrite: bool = False,
) -> DataFrame:
    """Write all ranked pages with a title to part files in ``output``, by descending taxed rank."""
    with publishing(dump.spark, output, overwrite=overwrite) as staging_dir:
        report = checkpoint(
            build_full_report(dump.taxed_ranking(beta).run(iterations), dump.titles)
        )
        write_report(report, staging_dir)
    return report


def top_pages_taxation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report the top ten pages of a dump by taxed rank."""
    dump = open_dump(spark, data_dir).as_text()
    return publish_top_pages(
        dump, "taxation", output or new_shared_path(spark, "report")
    )


def top_pages_ideal(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report the top ten pages of a dump by untaxed rank."""
    dump = open_dump(spark, data_dir).as_text()
    return publish_top_pages(dump, "ideal", output or new_shared_path(spark, "report"))


def top_pages_both(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report the top ten pages of a dump for both PageRank variants."""
    dump = open_dump(spark, data_dir).as_text()
    return publish_both_variants(dump, output or new_shared_path(spark, "reports"))


def top_pages_by_iteration(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    iterations: int = ITERATIONS,
    beta: float = BETA,
    k: int = TOP_K,
) -> DataFrame:
    """Report the top ``k`` pages after each taxed PageRank iteration, to track convergence."""
    dump = open_dump(spark, data_dir).as_text()
    output = output or new_shared_path(spark, "reports")
    return publish_reports_by_iteration(
        dump, output, iterations=iterations, beta=beta, k=k
    )


def full_ranking_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    overwrite: bool = False,
    iterations: int = ITERATIONS,
    beta: float = BETA,
) -> DataFrame:
    """Publish the full taxed ranking with titles, sorted by descending rank."""
    dump = open_dump(spark, data_dir)
    output = output or new_shared_path(spark, "report")
    return publish_full_ranking(
        dump, output, iterations=iterations, beta=beta, overwrite=overwrite
    )
