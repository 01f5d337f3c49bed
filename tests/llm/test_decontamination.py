"""Tests that benchmark passages are detected at any position, with no false positives."""

import random
import re
from collections import defaultdict

import pytest

from reeltone.llm import queries, queries_sql
from reeltone.llm.decontamination import drop_contaminated, find_contamination
from reeltone.llm.tables import read_table
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    run_sql,
    table,
    with_clashing_columns,
)
from tests.support import assert_tables_equal, get_physical_plan, rows

# Synthetic benchmark items written for these tests.
QUESTION = "Which river runs through the old town of Zürich before it meets the Aare?"
BENCHMARK_ITEMS = [
    (10, QUESTION, "The Limmat"),
    (10, QUESTION, "The Limmat"),
    (9, "limmat", None),
    (None, "nameless item", ""),
    (7, None, " ?! "),
]
REFORMATTED_QUESTION = "WHICH river, runs_through\nthe old--town of Zürich before it"
RESULT_COLUMNS = ("n_words", "n_hit", "items", "spans", "contaminated")


@pytest.fixture
def items(spark):
    return table(
        spark, "item_id bigint, question string, answer string", BENCHMARK_ITEMS
    )


def find(docs, items, **options):
    return find_contamination(docs, items, item_texts=("question", "answer"), **options)


def test_query_matches_sql_without_shuffling_documents(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    expected = run_sql(queries_sql.BENCHMARK_CONTAMINATION, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(result_df.toArrow(), expected)


def test_match_spans_use_original_text_offsets(spark, items):
    filler = generate_text(1, 200_000)
    texts = [
        (1, f"😀 « {REFORMATTED_QUESTION}!"),
        (2, "Which river runs through the old town of Zürich before"),
        (3, "Which river runs through the old town of ZÜRICH before it"),
        (4, "the Limmat, limmats, the limmat"),
        (4, "the Limmat, limmats, the limmat"),
        (5, f"{filler} {QUESTION}"),
        (6, None),
        (7, ""),
        (None, "A nameless item."),
    ]
    result_df = find(documents(spark, texts), items)
    duplicate_row = (4, 5, 4, ["10", "9"], [(0, 10), (21, 31)], True)
    assert rows(result_df, "doc_id", *RESULT_COLUMNS) == [
        (None, 3, 2, [], [(2, 15)], True),
        (1, 13, 11, ["10"], [(4, 4 + len(REFORMATTED_QUESTION))], True),
        (2, 10, 10, ["10"], [(0, 54)], True),
        (3, 11, 0, [], [], False),
        duplicate_row,
        duplicate_row,
        (
            5,
            200_014,
            14,
            ["10"],
            [(len(filler) + 1, len(filler) + len(QUESTION))],
            True,
        ),
        (6, 0, 0, [], [], False),
        (7, 0, 0, [], [], False),
    ]


def reference_contamination(docs, items):
    def tokenize(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    items_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram[words[start : start + 10]].add(str(item_id))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        spans = (
            range(end - n, end)
            for end in range(len(words) + 1)
            for n in range(1, 11)[:end]
        )
        matches = [
            span for span in spans if words[span.start : span.stop] in items_by_ngram
        ]
        matched_ids = set().union(
            *(items_by_ngram[words[span.start : span.stop]] for span in matches)
        )
        yield doc_id, len(words), len(set().union(*matches)), sorted(matched_ids)


def test_sample_tables_match_brute_force(spark, sample_dir):
    docs, items = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    expected = reference_contamination(rows(docs, "doc_id", "text"), rows(items))
    assert rows(find_contamination(docs, items), "doc_id", *RESULT_COLUMNS[:3]) == list(
        expected
    )


def test_overlapping_and_nested_windows_match_brute_force(spark):
    rng = random.Random(0)
    docs, items = (
        [
            (n, " ".join(rng.choices("ab", k=rng.randint(*length_range))))
            for n in range(count)
        ]
        for count, length_range in ((300, (0, 150)), (25, (5, 13)))
    )
    items_df = table(spark, "item_id bigint, text string", items)
    result_df = find_contamination(documents(spark, docs), items_df)
    assert rows(result_df, "doc_id", *RESULT_COLUMNS[:3]) == list(
        reference_contamination(docs, items)
    )


def test_large_benchmark_uses_single_automaton_and_scan(spark):
    words_expr = "transform(sequence(1, 36), n -> hex(pmod(hash(id, n), 100000)))"
    items = spark.range(50_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    leaked_text = items.filter("item_id = 31415").first().text
    docs = documents(
        spark, [(1, f"{generate_text(1, 20)} {leaked_text}"), (2, generate_text(2, 50))]
    ).checkpoint()
    result_df = find_contamination(docs, items)
    assert (
        get_physical_plan(result_df).count("Scan")
        == get_physical_plan(result_df).count("ArrowEvalPython")
        == 1
    )
    assert rows(result_df, "doc_id", "n_hit", "items") == [
        (1, 36, ["31415"]),
        (2, 0, []),
    ]
    with pytest.raises(ValueError, match="max_item_bytes"):
        find_contamination(docs, items.limit(100), max_item_bytes=10_000)


def test_overlap_shorter_than_window_is_not_flagged(spark, items):
    docs = documents(spark, [(1, " ".join(QUESTION.split()[2:11]))])
    assert rows(find(docs, items), "contaminated") == [(False,)]
    assert rows(find(docs, items, window_words=9), "n_hit") == [(9,)]


def test_empty_tables(spark, items):
    assert find(documents(spark, []), items).count() == 0
    docs = documents(spark, [(1, QUESTION)])
    assert rows(find(docs, items.limit(0)), "n_words", "contaminated") == [(14, False)]


def test_other_columns_pass_through(spark, items):
    docs = with_clashing_columns(
        documents(spark, [(1, QUESTION), (2, "clean")]), *RESULT_COLUMNS
    )
    assert len(assert_columns_preserved(find(docs, items), *RESULT_COLUMNS)) == 2
    clean_df = drop_contaminated(docs, items, item_texts=["question"])
    assert clean_df.columns == docs.columns
    assert [row.doc_id for row in assert_columns_preserved(clean_df)] == [2]
