"""Test helpers for comparing results, inspecting query plans and measuring resource usage."""

import io
import tracemalloc
from contextlib import contextmanager, redirect_stdout

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltone.sources.tables import SCHEMAS


def rows(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, with nulls first."""
    collected = df.select(*columns or ["*"]).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_pandas_sorted(df, id_column="track_id"):
    """Convert a DataFrame to pandas, sorted by ``id_column``."""
    return df.toArrow().sort_by(id_column).to_pandas()


def get_physical_plan(df) -> str:
    """Return the physical plan of a DataFrame as text."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def capture_physical_plans(spark):
    """Yield a list filled on exit with the physical plan of every query run, including checkpoints."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return status_store.executionsList().last().executionId() if count else -1

    plans, previous_id = [], get_last_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    assert plans


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and the number of shuffle bytes it wrote."""
    sc = spark._jsc.sc()

    def get_total_shuffle_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    return action(), get_total_shuffle_bytes() - bytes_before


def measure_peak_memory(action) -> int:
    """Run ``action`` and return its peak traced memory in bytes, for this process only."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type_name(field.type) for field in actual.schema] == [
        _normalize_type_name(field.type) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_columns_equal(actual[name], expected[name], name)


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _assert_columns_equal(actual, expected, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_columns_equal(pc.list_flatten(actual), pc.list_flatten(expected), name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        assert actual.equals(expected.cast(actual.type)), f"values differ in {name}"
