"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from reeltone.llm.tables import SCHEMAS
from reeltone.sources.scratch import create_small_dataframe

SYLLABLES = "an ber co del en fa gi ho in ja ko lu mi né or pa qui ro sü ta".split()
COMMON_WORDS = "the of and to a in is it".split()

# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_NAMES = [
    "id",
    "mark",
    "n_rows",
    "node",
    "group",
    "key",
    "digest",
    "length",
    "position",
    "queue",
    "draw",
    "count",
    "start",
    "weight",
    "found",
    "_own_0",
    "_own_1",
    "_range",
    "_salt",
    "_word",
    "n_parts",
    "with.dot",
    "with space",
]


def words(seed, n):
    """Generate ``n`` synthetic words, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(n)
    ]


def generate_text(seed, n):
    return " ".join(words(seed, n))


def table(spark, schema, records):
    """Create a DataFrame from ``records``, spread across three partitions."""
    return create_small_dataframe(
        spark, schema, *zip(*records, strict=True)
    ).repartition(3)


def documents(spark, records):
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return table(spark, "doc_id bigint, text string", list(records))


def with_clashing_columns(df, *result_columns):
    """Add string columns whose names collide with internal columns and ``result_columns``."""
    names = [*CLASHING_NAMES, *(name.upper() for name in result_columns)]
    extra_columns = [F.lit(f"my {name}").alias(name) for name in names]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("a_map")
    )


def assert_columns_preserved(result_df, *result_columns):
    """Assert that columns from :func:`with_clashing_columns` are intact, except ``result_columns``."""
    assert max(Counter(name.lower() for name in result_df.columns).values()) == 1
    assert result_df.columns[len(result_df.columns) - len(result_columns) :] == list(
        result_columns
    )
    result_rows = result_df.collect()
    assert result_rows
    for row in result_rows:
        assert [row[name] for name in CLASHING_NAMES] == [
            f"my {name}" for name in CLASHING_NAMES
        ]
        assert row["a_map"] == {1: 2}
    return result_rows


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))
