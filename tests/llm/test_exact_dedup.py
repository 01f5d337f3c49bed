"""Tests that exact deduplication groups only identical texts, even when others share a prefix."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reeltone.llm import queries, queries_sql
from reeltone.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from reeltone.llm.tables import read_table
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_tables_equal, rows

LONG_TEXT = "é" * 500_000
TEXTS = [
    (1, LONG_TEXT + "a"),
    (2, LONG_TEXT + "b"),
    (3, LONG_TEXT + "a"),
    (4, None),
    (5, ""),
    (6, "Same"),
    (7, "same"),
    (8, "same "),
    (9, "twice"),
    (9, "twice"),
    (9, "other"),
    (None, "twice"),
    (None, "no id"),
    (None, "no id"),
]
RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(queries_sql.EXACT_COPIES, sample_dir)
    assert_tables_equal(queries.exact_copies(spark, sample_dir).toArrow(), expected)


def test_query_matches_grouping_by_full_text(spark, sample_dir):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids_by_text[text or ""].append(doc_id)
    expected = [
        (n, max(ids), len(ids), n == max(ids))
        for ids in ids_by_text.values()
        for n in ids
    ]
    assert rows(
        queries.exact_copies(spark, sample_dir), "doc_id", *RESULT_COLUMNS
    ) == sorted(expected)


@pytest.mark.parametrize("prefix_bytes", [0, 256])
def test_only_identical_texts_are_grouped(spark, prefix_bytes):
    marked_df = mark_exact_duplicates(
        documents(spark, TEXTS), prefix_bytes=prefix_bytes
    )
    assert rows(marked_df, "doc_id", *RESULT_COLUMNS) == [
        (None, None, 2, True),
        (None, None, 2, True),
        (None, 9, 3, False),
        (1, 3, 2, False),
        (2, 2, 1, True),
        (3, 3, 2, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (9, 9, 3, True),
        (9, 9, 3, True),
    ]


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_clashing_columns(documents(spark, TEXTS), *RESULT_COLUMNS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    texts = [row.text for row in assert_columns_preserved(deduped_df)]
    assert sorted(texts) == sorted({text or "" for _, text in TEXTS})


def test_handles_hot_key_shared_by_a_third_of_rows(spark, tight_limits):
    docs = documents(spark, [(n, f"text {n}" if n % 3 else "hot") for n in range(300)])
    result_rows = assert_columns_preserved(
        mark_exact_duplicates(with_clashing_columns(docs, *RESULT_COLUMNS)),
        *RESULT_COLUMNS,
    )
    assert sorted((row.doc_id, row.keep_id, row.group_size) for row in result_rows) == [
        (n, n, 1) if n % 3 else (n, 297, 100) for n in range(300)
    ]


def test_unique_texts_stay_in_partition_when_duplicate_groups_are_shuffled(
    spark, tight_limits
):
    texts = [(n, "x" * n) for n in range(200)] + [(200, ""), (201, None)]
    marked_df = mark_exact_duplicates(documents(spark, texts).coalesce(1))
    duplicates_df = marked_df.filter("group_size > 1")
    assert rows(duplicates_df, "doc_id", "keep_id") == [
        (0, 201),
        (200, 201),
        (201, 201),
    ]
    partition_sizes = [
        size
        for (size,) in rows(marked_df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == len(texts) and max(partition_sizes) > 190


def test_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
