"""Tests comparing distributed primitives with brute-force results on skewed and extreme values."""

import itertools
import random
from collections import Counter
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendgauge.distributed import quantiles, staging
from lendgauge.distributed.joins import LookupTable, find_hot_keys
from lendgauge.distributed.ordering import add_row_numbers, add_running_sums
from tests.comparing import assert_same_rows, collect_by_key, rows

QUANTILES = {
    "low": Fraction(0),
    "fifth": Fraction(1, 5),
    "half": Fraction(1, 2),
    "top": Fraction(1),
}


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns)).repartition(6)


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def value_groups():
    rng = random.Random(3)
    return {
        "wide": [rng.lognormvariate(0, 30) * rng.choice((-1, 1)) for _ in range(999)],
        "narrow": [1 + rng.random() * 1e-11 for _ in range(1000)],
        "hot": [7.0] * 700 + [rng.uniform(6.99, 7.01) for _ in range(1300)],
        "zeros": [-0.0, 0.0, 5e-324, -5e-324, 0.0, 1.7e308],
        "single": [4.5],
        None: [1.0, 2.0, 4.0, 8.0],
    }


@pytest.mark.parametrize("listed_values", [quantiles.MAX_LISTED_VALUES, 3])
def test_quantiles_are_exact(spark, monkeypatch, value_groups, listed_values):
    monkeypatch.setattr(quantiles, "MAX_LISTED_VALUES", listed_values)
    pairs = [
        (group, value) for group, values in value_groups.items() for value in values
    ]
    pairs += [("hot", None), ("hot", float("nan")), ("nothing", None)]
    groups, values = zip(*pairs, strict=True)
    actual = quantiles.exact_quantiles(
        table(spark, g=groups, x=values), "x", QUANTILES, by=["g"]
    )
    actual = collect_by_key(actual, "g")
    assert actual.keys() == value_groups.keys()
    for group, group_values in value_groups.items():
        expected = np.quantile(
            group_values, [float(probability) for probability in QUANTILES.values()]
        )
        assert list(actual[group])[1:] == pytest.approx(expected, rel=1e-13, abs=0)


def test_quantiles_treat_frequency_weights_as_repeated_rows(spark):
    values = [1.0, 1.001, 1.002, 5.0, 9.0]
    frequencies = [3, 1, 10**12, 2, 10**12 + 2]
    weighted_df = table(spark, x=values, n=frequencies)
    actual = quantiles.exact_quantiles(
        weighted_df, "x", QUANTILES, frequency="n"
    ).first()
    assert tuple(actual) == pytest.approx((1, 1.002, 3.001, 9))


def test_quantiles_of_empty_input_are_null(spark):
    empty_df = spark.range(0).select(F.col("id").alias("x"))
    assert list(quantiles.exact_quantiles(empty_df, "x", QUANTILES).first()) == [
        None
    ] * len(QUANTILES)


def test_median_handles_infinite_values(spark):
    df = table(spark, x=[float("-inf"), 1.0, 2.0, 3.0, float("inf")])
    assert quantiles.exact_quantiles(df, "x", QUANTILES).first().half == 2


@pytest.mark.usefixtures("as_if_huge")
def test_row_numbers_are_contiguous_across_range_partitions(spark):
    rng = random.Random(4)
    groups = rng.choices(["hot", "hot", "hot", "b", None], k=3000)
    values = [rng.choice((5, rng.randrange(100))) for _ in groups]
    numbered_df = add_row_numbers(
        table(spark, g=groups, x=values), [F.desc("x")], by=["g"]
    )
    by_position = collect_by_key(numbered_df, "g", "row_no")
    for group, size in Counter(groups).items():
        group_values = (x for g, x in zip(groups, values, strict=True) if g == group)
        expected = sorted(group_values, reverse=True)
        assert [by_position[group, i + 1].x for i in range(size)] == expected
        assert by_position[group, 1].group_rows == size


@pytest.mark.usefixtures("as_if_huge")
def test_row_numbering_spreads_identical_rows_across_partitions(spark):
    numbered_df = add_row_numbers(
        spark.range(0, 8000, 1, 16).select(F.lit(1).alias("x")), ["x"]
    )
    assert sorted(row.row_no for row in numbered_df.collect()) == list(range(1, 8001))
    assert max_partition_fraction(numbered_df) < 0.25


@pytest.mark.usefixtures("as_if_huge")
def test_running_sums_accumulate_across_range_partitions(spark):
    rng = random.Random(5)
    groups = rng.choices(["hot", "hot", "b", None], k=2000)
    amounts = [rng.randrange(-50, 100) for _ in groups]
    sums_df = add_running_sums(
        table(spark, g=groups, at=range(2000), v=amounts), ["at"], ["v"], ["g"]
    )
    by_position = collect_by_key(sums_df, "at")
    for group in set(groups):
        positions = [i for i, g in enumerate(groups) if g == group]
        expected = list(itertools.accumulate(amounts[i] for i in positions))
        assert [by_position[i].running_v for i in positions] == expected
        assert {by_position[i].total_v for i in positions} == {expected[-1]}


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 6 WHEN id % 101 != 0 THEN id END"
    return spark.range(0, 4000, 1, 32).selectExpr("id", f"{key_expr} AS k")


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 4000, 3).selectExpr("id AS k", "string(id) AS name")
    joined_df = LookupTable(lookup_df, "k").attach_to(skewed, how)
    assert_same_rows(rows(joined_df), rows(skewed.join(lookup_df, "k", how)))


@pytest.mark.usefixtures("as_if_huge")
def test_salting_spreads_hot_key_across_partitions(spark, skewed):
    assert find_hot_keys(skewed, "k") == {6: 2000}
    lookup_df = spark.range(4000).selectExpr("id AS k")
    assert max_partition_fraction(skewed.join(lookup_df, "k")) > 0.5
    assert max_partition_fraction(LookupTable(lookup_df, "k").attach_to(skewed)) < 0.25


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("kept", ["true", "k != 6"])
def test_pair_with_matches_full_outer_join_without_skew(spark, skewed, kept):
    lookup_df = spark.range(0, 4000, 3).selectExpr(
        "nullif(id, 0) AS k", "string(id) AS name"
    )
    joined_df = LookupTable(lookup_df, "k").pair_with(skewed.filter(kept))
    assert_same_rows(
        rows(joined_df), rows(skewed.filter(kept).join(lookup_df, "k", "full"))
    )
    assert max_partition_fraction(staging.materialize(joined_df)) < 0.25


def test_materialized_size_includes_strings_and_arrays(spark):
    wide_df = spark.range(10).selectExpr(
        "repeat('é', 500) AS text", "array_repeat(id, 100) AS ids"
    )
    assert 10 * (1000 + 400) < staging.materialize_with_size(wide_df)[1] < 10 * 3000
    assert staging.materialize_with_size(wide_df.filter("false"))[1] == 0


def test_collect_small_enforces_row_limit(spark):
    assert len(staging.collect_small(spark.range(5), "things", max_rows=5)) == 5
    with pytest.raises(ValueError, match="at most 5 things"):
        staging.collect_small(spark.range(6), "things", max_rows=5)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
