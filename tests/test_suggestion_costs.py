"""Check that candidate paths are shuffled only once, since they far outnumber links."""

import re
from random import Random

from linkloom.learning import suggestions
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import make_link_table


def test_paths_are_partitioned_by_source_and_skew_handling_preserves_results(
    spark, monkeypatch
):
    rng = Random(1)
    links_df = make_link_table(
        spark, {tuple(rng.sample(range(40), 2)) for _ in range(200)}
    )
    suggestions_df = suggestions.CandidatePaths(links_df).suggest(suggestions.PRIOR, 3)
    plan = suggestions_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(src#\w+, lane#", plan)
    assert not re.search(r"hashpartitioning\(src#\w+, dst#", plan)

    monkeypatch.setattr(suggestions, "CROWDED_LINKS", 5)
    assert_same_rows(
        suggestions.CandidatePaths(links_df).suggest(suggestions.PRIOR, 3),
        collect_rows(suggestions_df),
    )
