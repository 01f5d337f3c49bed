"""Tests for skew-aware joins, ordering, connected components, the output store and scratch space."""

import math
import subprocess
import sys
from fractions import Fraction
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reeltone.functions.geometry import ClusterCentres
from reeltone.operators.components import (
    _large_star,
    _min_neighbors,
    connected_components,
)
from reeltone.operators.ordering import (
    exact_quantile,
    with_row_index,
    with_running_totals,
)
from reeltone.operators.skew import SkewSplit, SkewAwareLookup, find_hot_keys
from reeltone.sources.scratch import get_checkpoint_folder, create_scratch_folder
from tests.support import capture_physical_plans, get_physical_plan, rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which half of the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 31 != 0, F.col("id"))
    return spark.range(2000).select(key.alias("key"), "id")


@pytest.fixture
def names(spark):
    return spark.range(0, 1000, 3).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(facts, names, how, tight_limits):
    salted_df = SkewAwareLookup.computed(names, "key").attach(facts, how)
    assert rows(salted_df) == rows(facts.join(names, "key", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_lookup_distributes_hot_key(
    facts, names, hot_key, tight_limits, uncoalesced
):
    joined_df = SkewAwareLookup.computed(names, "key").attach(
        facts.replace(0, hot_key, "key"), "left"
    )
    partition_sizes = rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert len(partition_sizes) == 8 and max(partition_sizes)[0] < 2000 / 4


@pytest.mark.parametrize("spread_by", [None, ["key"]])
def test_salted_lookup_distributes_identical_rows(
    spark, names, spread_by, tight_limits, uncoalesced
):
    facts_df = spark.range(0, 2000, numPartitions=40).select(
        F.lit(0).cast("bigint").alias("key")
    )
    joined_df = SkewAwareLookup.computed(names, "key").attach(
        facts_df, spread_by=spread_by
    )
    partition_sizes = [
        size
        for (size,) in rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 2000 / 3


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark, facts, capsys):
    for width, expect_broadcast in ((10, True), (1_000_000, False)):
        lookup_df = spark.range(100).select(
            F.col("id").alias("key"), F.repeat(F.lit("x"), width)
        )
        SkewAwareLookup.stored(lookup_df.toDF("key", "text"), "key").attach(
            facts
        ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast


def test_group_totals_for_hot_and_regular_keys(facts, tight_limits):
    facts = facts.dropna()
    hot_keys_df = find_hot_keys(facts, ["key"])
    assert rows(hot_keys_df, "key") == [(0,)]
    expected_df = facts.join(facts.groupBy("key").agg(F.sum("id")), "key")
    assert rows(
        SkewSplit.split(facts, ["key"], hot_keys_df).with_totals(total=F.sum("id"))
    ) == rows(expected_df)


def test_row_index_is_contiguous_across_partitions(spark, uncoalesced):
    unsorted_df = spark.range(1000).select(
        (F.col("id") * 7919 % 1000 * 3).alias("value")
    )
    assert rows(with_row_index(unsorted_df, ["value"])) == [
        (3 * i, i) for i in range(1000)
    ]


@pytest.mark.parametrize(
    "share", [Fraction(1, 1000), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
)
def test_exact_quantile_over_full_bigint_range(spark, share):
    random_values = np.random.default_rng(0).integers(-(10**9), 10**9, 200).tolist()
    values = sorted([-(2**63), 2**63 - 1, *random_values, *[5] * 100])
    df = spark.createDataFrame([(value,) for value in values], "value bigint").coalesce(
        2
    )
    assert (
        exact_quantile(df, "value", share) == values[math.ceil(share * len(values)) - 1]
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, leaf) for leaf in range(1000, 1100)),
    ]
    edges += [(-1, -2), (-2, -1), (5000, 5000)]
    actual = rows(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
        )
    )
    expected = [(-2, -2), (-1, -2), *((node, 0) for node in range(300))]
    assert actual == expected + [(node, 1000) for node in (*range(1000, 1100), 2000)]


@pytest.mark.parametrize("limits", ["spark", "tight_limits"])
def test_hub_edges_stay_distributed_across_partitions(spark, request, limits):
    request.getfixturevalue(limits)
    edges_df = spark.range(1, 4001, numPartitions=8).selectExpr(
        "0L AS node", "id AS other"
    )
    result_df = _large_star(edges_df, _min_neighbors(edges_df))
    partition_ids = [
        pid
        for pid, other in rows(result_df, F.spark_partition_id(), "other")
        if other == 0
    ]
    assert (
        len(partition_ids) == 4000
        and max(map(partition_ids.count, set(partition_ids))) < 2000
    )


def test_failed_write_preserves_previous_version(spark, store):
    table = store.table("numbers")
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(spark.range(100).filter(F.isnull(F.assert_true(F.col("id") < 99))))
    assert table.versions() == [0] and table.read().count() == 3

    table.write(spark.range(5))
    assert (table.read().count(), table.read(0).count(), table.read_all().count()) == (
        5,
        3,
        8,
    )


def test_existing_version_is_not_overwritten(spark, store):
    store.table("numbers").write(spark.range(3), version=4)
    assert store.table("numbers").write(spark.range(9), version=4).count() == 3


def test_missing_table_reads_as_empty_only_with_declared_schema(store):
    assert store.table("numbers", "id bigint").read().collect() == []
    with pytest.raises(FileNotFoundError):
        store.table("numbers").read()


def test_task_code_unpickles_without_package_installed(tmp_path):
    pickled_fn = cloudpickle.dumps(ClusterCentres.numbered([[0.0], [4.0]]).within(2))
    worker_script = (
        "import pickle, sys, numpy; sys.modules['reeltone'] = None;"
        "print(*pickle.load(sys.stdin.buffer)(numpy.array([[3.0], [9.0]]))[0])"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=pickled_fn, cwd=tmp_path
    )
    assert stdout.split() == [b"1", b"-1"]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_folder(spark).path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_running_totals_accumulate_across_range_partitions(spark, tight_limits):
    numbers_df = spark.range(2000).repartition(5)
    totals_df = with_running_totals(
        numbers_df, [F.desc("id")], sum=F.col("id"), number=F.lit(1)
    )
    descending_ids = range(1999, -1, -1)
    expected = zip(
        descending_ids, accumulate(descending_ids), range(1, 2001), strict=True
    )
    assert rows(totals_df) == sorted(expected)


def test_counted_lookup_salts_hot_keys_without_scanning_fact_table(spark, tight_limits):
    facts_df = spark.range(300).withColumn(
        "key", F.when(F.col("id") < 100, 0).otherwise(F.col("id"))
    )
    lookup = SkewAwareLookup.counted(
        facts_df.groupBy("key").agg(F.count("*").alias("n_rows")), "key"
    )
    with capture_physical_plans(spark) as plans:
        joined_df = lookup.attach(facts_df)
    assert "_salt" in get_physical_plan(joined_df) and not any(
        "Range" in plan for plan in plans
    )
    assert rows(joined_df, "id", "n_rows") == [
        (n, 100 if n < 100 else 1) for n in range(300)
    ]
