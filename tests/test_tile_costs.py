"""Check that links are packed before being shuffled into matrix tiles and stored compactly."""

from itertools import permutations
from random import Random

from pyspark.sql.functions import lit

from linkloom.functions.tiles import PropagationStep
from linkloom.operators import matrix
from linkloom.runtime.workspace import checkpoint
from tests.comparison import assert_same_rows
from tests.shuffles import spy_on_shuffles
from tests.tables import make_link_table, make_page_table


def test_tiling_avoids_shuffling_one_row_per_link(spark, monkeypatch):
    ids = [-(2**63), 2**63 - 1, *Random(1).sample(range(-(10**12), 10**12), 38)]
    links_df = make_link_table(spark, list(permutations(ids, 2))).coalesce(1)
    pages_df = make_page_table(spark, ids)
    monkeypatch.setattr(matrix, "materialize", checkpoint)
    shuffles = spy_on_shuffles(monkeypatch)
    step = PropagationStep({"x": None}, lambda _, contributions: contributions)
    with matrix.link_matrix(links_df, pages_df) as tiled_matrix:
        counts_df = tiled_matrix.run(pages_df.withColumn("x", lit(1.0)), [step], ["x"])
    assert_same_rows(counts_df, [(page, 39.0) for page in ids])
    assert max(shuffle.n_rows for shuffle in shuffles) <= 2 * len(ids)
