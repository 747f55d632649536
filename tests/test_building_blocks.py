"""Tests for skew-safe joins, ordering, column functions and runtime utilities."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, when

from linkloom.functions.numeric import rounded_sort_key
from linkloom.functions.scramble import IdPermutation
from linkloom.operators import membership, ordering
from linkloom.operators.skew import KeyDistribution, skew_join, with_group_aggregates
from linkloom.runtime import workspace
from linkloom.runtime.files import publishing
from linkloom.runtime.session import partitions_for, scoped_settings
from tests.comparison import assert_same_rows
from tests.tables import make_page_table


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 1).when(col("id") % 50 != 1, col("id") % 20)
    return spark.range(600).select(key.alias("key"), (col("id") % 7).alias("value"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("first_key", [0, 2])
def test_hot_key_split_join_matches_plain_join(spark, skewed, hot_keys, how, first_key):
    lookup_df = spark.range(first_key, 12).select(
        col("id").alias("key"), (-col("id")).alias("x")
    )
    distribution = KeyDistribution.of(skewed, "key")
    assert [row.key for row in distribution.hot.collect()] == [1]
    assert_same_rows(
        distribution.join(skewed, lookup_df, how),
        skewed.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize(("n_keys", "is_probed"), [(12, False), (10**10, True)])
def test_skew_join_detects_hot_keys_unless_lookup_table_is_small(
    spark, skewed, monkeypatch, n_keys, is_probed
):
    monkeypatch.setattr(KeyDistribution, "of", Mock(wraps=KeyDistribution.of))
    skew_join(skewed, spark.range(n_keys).toDF("key"), "key")
    assert KeyDistribution.of.called == is_probed


def test_join_in_place_matches_plain_join(spark, skewed, hot_keys):
    lookup_df = spark.range(12).select(col("id").alias("key"), (-col("id")).alias("x"))
    joined_df = KeyDistribution.of(skewed, "key").join_in_place(skewed, lookup_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key").collect())


def test_group_aggregates_are_correct_for_hot_keys(skewed, hot_keys):
    df = skewed.dropna()
    expected = df.join(df.groupBy("key").agg(F.sum("value")), "key").collect()
    assert_same_rows(with_group_aggregates(df, "key", total=F.sum("value")), expected)


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(membership, "FILTER_WORDS_LOG2", 8)
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    candidate_ids = {
        row.id for row in membership.bloom_filter_rows(df, keys_df, ["id"]).collect()
    }
    assert candidate_ids > set(range(0, 100_000, 100)) and len(candidate_ids) < 3000
    assert membership.semi_join(df, keys_df, ["id"]).count() == 1000


def test_rows_are_numbered_across_partitions(spark, hot_keys):
    df = spark.range(900).select(least(col("id") % 9, lit(2)).alias("key"), "id")
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        global_df = ordering.with_global_row_number(df, [desc("id")], "n")
        per_group_df = ordering.with_group_row_number(df, "key", ["id"], "n")
    assert global_df.rdd.getNumPartitions() > 1
    assert all(row.n == 900 - row.id for row in global_df.collect())
    for key in range(3):
        row_numbers = [
            row.n
            for row in per_group_df.filter(col("key") == key).orderBy("id").collect()
        ]
        assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_large_top_k_is_not_collected_in_single_task(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_TABLE_ROWS", 2)
    top_df = ordering.top_k_rows(spark.range(10), [desc("id")], 3)
    assert sorted(top_df.collect()) == [(1, 9), (2, 8), (3, 7)]


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    top_df = ordering.top_k_per_group(skewed, ["key"], [desc("value")], 3)
    assert (
        "row_number(), 3, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


def test_top_k_per_group_large_k_path_returns_same_rows(skewed, hot_keys, monkeypatch):
    order_by = [desc(name) for name in skewed.columns]
    expected = ordering.top_k_per_group(skewed, ["key"], order_by, 30).collect()
    monkeypatch.setattr(ordering, "MAX_K_PER_GROUP", 10)
    assert_same_rows(ordering.top_k_per_group(skewed, ["key"], order_by, 30), expected)


def test_rounded_sort_key_orders_by_nine_significant_digits(spark):
    values = [
        1e-300,
        0.09999999994,
        0.09999999996,
        0.1,
        0.1000000004,
        0.1000000006,
        1.0,
        2048.0,
    ]
    df = workspace.create_local_table(spark, [(value,) for value in values], "x DOUBLE")
    keys = [key for (key,) in df.select(rounded_sort_key("x")).collect()]
    rounded = [float(f"{value:.8e}") for value in values]
    assert [sorted(keys).index(key) for key in keys] == [
        rounded.index(value) for value in rounded
    ]


def test_id_permutation_is_invertible_and_can_pin_lowest_page(spark):
    ids = [*range(-50, 50), 2**32, 2**33, 2**63 - 1, -(2**63)]
    permutation = IdPermutation(3, lowest=17)
    labels_df = make_page_table(spark, ids).withColumn(
        "label", permutation.label(col("page_id"))
    )
    rows = (
        labels_df.withColumn("back", permutation.page(col("label")))
        .orderBy("label")
        .collect()
    )
    assert all(row.back == row.page_id for row in rows)
    assert rows[0].page_id == 17


def test_partition_count_scales_with_row_count():
    session = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=4000))
    partition_counts = [
        partitions_for(session, n_rows) for n_rows in (0, 10**6, 10**9, 10**11, 10**13)
    ]
    assert partition_counts == [2, 100, 4000, 28_000, 100_000]


def make_fake_session(master, conf):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_session("yarn", {}))
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_staged_output_is_not_published_on_failure(spark, tmp_path):
    with pytest.raises(OSError, match="made-up"), publishing(
        spark, f"{tmp_path}/out"
    ) as staging_path:
        spark.range(1).write.parquet(staging_path)
        raise OSError("made-up failure")
    assert list(tmp_path.iterdir()) == []
