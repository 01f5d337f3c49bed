"""Sharding keeps groups intact and in order while minimising the size of the largest shard."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltone.llm import queries, sharding
from reeltone.llm.tables import read_table
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    table,
    with_clashing_columns,
)
from tests.support import rows


def optimal_max_shard_size(sizes, n_shards):
    """Return the minimum size of the largest shard, by dynamic programming over all split points."""
    prefix_sums = np.array([0, *accumulate(sizes)])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best, end - prefix_sums)[: n + 1].min()
                for n, end in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def shard_texts(docs, n_shards):
    size = sharding.stored_size()
    group = sharding.text_group_key()
    return sharding.assign_shards(docs, n_shards, size=size, group=group)


def assert_contiguous_slots(assignments):
    for shard, n_rows in Counter(shard for shard, _ in assignments).items():
        assert sorted(slot for s, slot in assignments if s == shard) == list(
            range(n_rows)
        )


@pytest.mark.parametrize(
    ("n_groups", "n_shards", "hot_share"),
    [(900, 7, 0), (600, 24, 1 / 3), (40, 39, 0), (50, 1, 0)],
)
def test_minimises_largest_shard_size(spark, n_groups, n_shards, hot_share):
    rng = random.Random(n_groups)
    groups = [
        17 if rng.random() < hot_share else rng.randrange(n_groups) for _ in range(2000)
    ]
    records = [
        (n, group, int(rng.lognormvariate(4, 1.5))) for n, group in enumerate(groups)
    ]
    df = table(spark, "doc_id bigint, team int, weight bigint", records)
    sharded_df = sharding.assign_shards(
        df, n_shards, size=F.col("weight"), group=F.col("team")
    )
    actual = rows(sharded_df, "team", "doc_id", "weight", "shard", "slot")

    group_sizes, shard_sizes = Counter(), Counter()
    for group, _, size, shard, _ in actual:
        group_sizes[group] += size
        shard_sizes[shard] += size
    assignments = [row[3:] for row in actual]
    assert len(actual) == len(records) and assignments == sorted(assignments)
    assert len({(row[0], row[3]) for row in actual}) == len(group_sizes)
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        list(group_sizes.values()), n_shards
    )
    assert sorted(shard_sizes) == list(range(n_shards))
    assert_contiguous_slots(assignments)


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, sample_dir):
    texts = dict(rows(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    actual = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted(
        (r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in actual
    ) == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
    sizes = np.bincount([row.shard for row in actual], [row.size for row in actual])
    assert len(sizes) == 24 and np.abs(sizes - sizes.mean()).max() < max(
        row.size for row in actual
    )
    assert_contiguous_slots([(row.shard, row.slot) for row in actual])


def test_edge_case_rows_get_slots_and_round_trip_through_parquet(spark, tmp_path):
    texts = [(1, None), (2, ""), (3, "x" * 10**6), (4, "é"), (4, "é"), (None, "é")]
    sharded_df = shard_texts(
        with_clashing_columns(documents(spark, texts), "shard", "slot"), 5
    )
    actual = assert_columns_preserved(sharded_df, "shard", "slot")
    assert len({(row.text or "", row.shard) for row in actual}) == 3
    assert sorted(Counter(row.shard for row in actual).values()) == [1, 2, 3]
    assert_contiguous_slots([(row.shard, row.slot) for row in actual])

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(stored_df, "shard", "slot", "text") == rows(
        sharded_df, "shard", "slot", "text"
    )


def test_slot_order_only_reorders_rows_within_shards(spark):
    df = table(
        spark, "doc_id int, g int", [(n, n % 40 if n % 3 else None) for n in range(300)]
    )
    options = {"size": F.lit(1), "group": F.col("g")}
    baseline_df = sharding.assign_shards(df, 6, **options)
    ordered_df = sharding.assign_shards(df, 6, slot_order=-F.col("doc_id"), **options)
    assert rows(ordered_df, "doc_id", "shard") == rows(baseline_df, "doc_id", "shard")
    actual = rows(ordered_df, "shard", "slot", "doc_id")
    assert actual == sorted(actual, key=lambda row: (row[0], -row[2]))
    assert_contiguous_slots([row[:2] for row in actual])


def test_handles_null_groups_and_null_or_non_positive_sizes(spark):
    df = table(
        spark, "doc_id int, g int, w int", [(1, None, None), (2, 1, -5), (3, 2, 0)]
    )
    sharded_df = sharding.assign_shards(df, 2, size=F.col("w"), group=F.col("g"))
    assert rows(sharded_df, "doc_id", "shard", "slot") == [
        (1, 0, 0),
        (2, 0, 1),
        (3, 0, 2),
    ]


def test_empty_table(spark):
    assert shard_texts(documents(spark, []), 3).count() == 0
