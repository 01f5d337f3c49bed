"""Tests that rows round-trip losslessly through packed shuffles."""

import numpy as np

from reeltone import settings
from reeltone.functions.geometry import sort_order
from reeltone.functions.runs import encode_rows
from reeltone.operators.parcels import BUCKET_COLUMN, PackedRows, Parcels, unpack_rows
from reeltone.sources.scratch import create_small_dataframe
from tests.support import rows, measure_shuffle_bytes

INT64_EDGE_VALUES = [-(2**63), -70_000, -1, 0, 1, 255, 256, 2**40, 2**63 - 1]


def test_row_encoding_preserves_sort_order_across_int64_range():
    columns = np.random.default_rng(0).choice(INT64_EDGE_VALUES, size=(3, 500))
    assert (
        np.argsort(encode_rows(*columns), kind="stable") == sort_order(*columns)
    ).all()


def test_packing_preserves_values_with_more_buckets_than_partitions(spark):
    rng = np.random.default_rng(1)
    schema = "a bigint, b bigint, zero bigint, value double"
    a = np.append(rng.choice(INT64_EDGE_VALUES, 600), rng.integers(70_000, size=600))
    columns = a, rng.integers(300, size=1200), [0] * 1200, rng.normal(size=1200)
    df = create_small_dataframe(spark, schema, *columns).repartition(3)
    packed = Parcels.of(df, ["a", "b"], settings.get_max_partitions(spark) + 5)
    assert rows(packed.apply(lambda *columns: columns, schema).coalesce(2)) == rows(df)


def test_packed_rows_preserve_nulls_arrays_and_other_types(spark):
    column_exprs = {
        "number": "id * 30000000000000000",
        "share": "float(id / 7)",
        "flag": "id % 2 = 0",
        "cells": "slice(array(-id, NULL, id), 1, int(id % 4))",
        "words": "array(string(id), NULL)",
        "moment": "timestamp_seconds(id)",
        "both": "named_struct('id', id, 'price', 0.25 * id)",
    }
    nullable_exprs = (
        f"if(id % 5 = 0, NULL, {expr}) AS {name}" for name, expr in column_exprs.items()
    )
    df = spark.range(0, 200, 1, 3).selectExpr("id", *nullable_exprs)
    bucketed_df = df.selectExpr("*", f"int(3 - id % 4) AS {BUCKET_COLUMN}")
    packed = PackedRows.of(bucketed_df, 4, ["id"], ["id", "cells"])
    layout = packed.layout
    unpacked_df = packed.table.groupBy(BUCKET_COLUMN).applyInArrow(
        lambda packed_table: unpack_rows(packed_table, layout), df.schema.toNullable()
    )
    assert rows(unpacked_df) == rows(df)


def test_low_cardinality_doubles_shuffle_under_three_bytes_per_row(spark):
    rng = np.random.default_rng(2)
    values = rng.choice(rng.random(40), 50_000)
    df = create_small_dataframe(
        spark, "a bigint, value double", range(len(values)), values
    )
    round_trip_df = Parcels.of(df, ["a"], 2).apply(lambda *columns: columns, df.schema)
    actual, n_bytes = measure_shuffle_bytes(spark, lambda: rows(round_trip_df))
    assert actual == rows(df) and 0 < n_bytes < 3 * len(values)
