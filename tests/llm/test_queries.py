"""Tests for the corpus jobs against their reference SQL on the sample tables."""

import pytest

from linkloom.llm import queries, queries_sql
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_copies, queries_sql.EXACT_COPIES),
        (queries.repeated_line_report, queries_sql.REPEATED_LINE_REPORT),
        (queries.repeated_passage_report, queries_sql.REPEATED_PASSAGE_REPORT),
    ],
    ids=["copies", "lines", "passages"],
)
def test_job_matches_reference_sql(spark, larger_sample, job, statement):
    assert_matches_sql(job(spark, larger_sample), statement, larger_sample)
