"""Tests that lines, paragraphs and long passages are deduplicated, keeping the first occurrence."""

import re
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from reeltone.llm import queries
from reeltone.llm.line_dedup import remove_duplicate_spans
from reeltone.llm.tables import read_table
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import rows

LINE = "Ünder the old stone bridge, İ wait."
RESULT_COLUMNS = (
    "deduped_text",
    "removed",
    "removed_chars",
    "line_chars",
    "passage_chars",
)


def one_by_one(texts):
    seen, result = set(), []
    for doc_id, text in texts:
        kept_lines = []
        for line in re.findall(r"[^\n]*\n|[^\n]+", text):
            tokens = tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", line.lower()))
            if not tokens or tokens not in seen:
                kept_lines.append(line)
            seen.add(tokens)
        result.append((doc_id, "".join(kept_lines)))
    return result


@pytest.mark.parametrize("limits", ["spark", "tight_limits"])
def test_line_dedup_matches_sequential_reference(spark, sample_dir, request, limits):
    request.getfixturevalue(limits)
    docs = read_table(spark, sample_dir, "documents")
    texts = rows(docs, "doc_id", "text")
    deduped_df = remove_duplicate_spans(docs.repartition(5), passage_words=None)
    assert rows(deduped_df, "doc_id", "deduped_text") == one_by_one(texts) != texts


@pytest.mark.parametrize("footer", ["All rights reserved.", "Subscribe"])
def test_short_repeated_footer_is_kept_only_in_first_document(spark, footer):
    bodies = [f"{generate_text(n, 12)}\n---\n" for n in range(40)]
    docs = documents(spark, enumerate(body + footer for body in bodies))
    expected = [bodies[0] + footer, *bodies[1:]]
    assert rows(remove_duplicate_spans(docs), "doc_id", "deduped_text") == list(
        enumerate(expected)
    )


def test_query_reports_removed_spans_at_original_offsets(spark, sample_dir):
    texts = dict(rows(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    result_rows = queries.repeated_lines_removed(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result_rows) == sorted(texts)
    line_deduped = dict(one_by_one(texts.items()))
    assert any(row.line_chars and row.passage_chars for row in result_rows)
    for row in result_rows:
        assert row.line_chars == len(texts[row.doc_id]) - len(line_deduped[row.doc_id])
        assert row.passage_chars == len(line_deduped[row.doc_id]) - len(row.text)
        boundaries = [0, *map(int, re.findall(r"\d+", row.removed_spans)), None]
        kept_spans = zip(boundaries[::2], boundaries[1::2], strict=True)
        assert row.text == "".join(
            texts[row.doc_id][start:end] for start, end in kept_spans
        )
        assert row.removed_chars == len(texts[row.doc_id]) - len(row.text)


def find_duplicate_word_offsets(texts, ngram_size):
    """Return the offsets of words in repeated lines and n-grams, excluding first occurrences."""
    first_seen, duplicate_offsets = {}, set()
    for doc_id, text in texts:
        words = list(
            re.finditer(r"[0-9a-z\x80-\U0010ffff]+", text.replace("İ", "i").lower())
        )
        lines = groupby(words, key=lambda word: text.rfind("\n", 0, word.start()))
        ngrams = (words[i : i + ngram_size] for i in range(len(words) - ngram_size + 1))
        for is_line, units in enumerate([ngrams, (list(line) for _, line in lines)]):
            for unit in units:
                key = is_line, *(word[0] for word in unit)
                if first_seen.setdefault(key, (doc_id, unit[-1].end())) <= (
                    doc_id,
                    unit[-1].start(),
                ):
                    offsets = ((doc_id, word.start()) for word in unit)
                    duplicate_offsets.update(
                        offset for offset in offsets if offset >= first_seen[key]
                    )
    return duplicate_offsets


def test_query_removes_all_duplicate_lines_and_passages_without_false_positives(
    spark, sample_dir
):
    texts = dict(rows(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    word_pattern = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
    removed_offsets = set()
    deduped_df = queries.repeated_lines_removed(spark, sample_dir)
    for doc_id, spans in rows(deduped_df, "doc_id", "removed_spans"):
        for span in re.findall(r"(\d+):(\d+)", spans):
            removed_offsets.update(
                (doc_id, w.start())
                for w in word_pattern.finditer(texts[doc_id], *map(int, span))
            )
    assert (
        find_duplicate_word_offsets(texts.items(), 50)
        <= removed_offsets
        <= find_duplicate_word_offsets(texts.items(), 34)
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark, tight_limits):
    docs = documents(
        spark, [(0, LINE)] + [(1, f"{generate_text(1, 300)}\n{LINE}")] * 900
    ).repartition(8)
    deduped_df = remove_duplicate_spans(docs, passage_words=None).filter(
        F.col("removed_chars") == len(LINE)
    )
    deduped_df = deduped_df.filter("line_chars = removed_chars AND passage_chars = 0")
    partition_sizes = Counter(
        rows(deduped_df, F.spark_partition_id(), "deduped_text")
    ).values()
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 600


def test_removes_passages_within_lines_and_keeps_surrounding_text(spark, tight_limits):
    texts = []
    for n in range(30):
        passage = " ".join(f"p{n}x{i}" for i in range(50 + n))
        for copy_index in range(3):
            doc_id = 100 * copy_index + n
            texts.append(
                (
                    doc_id,
                    f"{generate_text(doc_id, 30)} a{doc_id} {passage} z{doc_id} the end",
                )
            )
    actual = dict(
        rows(remove_duplicate_spans(documents(spark, texts)), "doc_id", "deduped_text")
    )
    for doc_id, text in texts:
        if doc_id < 100:
            assert actual[doc_id] == text
        else:
            remaining_positions = {
                int(position) for position in re.findall(r"p\d+x(\d+)", actual[doc_id])
            }
            assert not remaining_positions & set(range(16, 50 + doc_id % 100 - 16))
            assert re.sub(r"p\d+x\d+| ", "", actual[doc_id]) == re.sub(
                r"p\d+x\d+| ", "", text
            )


@pytest.mark.parametrize("sieve_is_full", [False, True])
def test_removes_duplicate_passage_up_to_exact_boundaries(
    spark, tight_limits, monkeypatch, sieve_is_full
):
    if sieve_is_full:
        monkeypatch.setattr("reeltone.llm.line_dedup.MAX_SIEVE_WORDS", 1)
    texts, expected = {}, {}
    for n in range(30):
        passage = [f"é{n}x{i}" for i in range(50 + n)]
        # The first document has only the middle of the passage, so its ends first occur in the second.
        for doc_id, part in (
            (n, passage[5:-5]),
            (100 + n, passage),
            (200 + n, passage),
        ):
            texts[doc_id] = (
                f"{generate_text(doc_id, n)} a{doc_id} {' '.join(part)} z{doc_id}"
            )
        expected |= {
            n: texts[n],
            200 + n: texts[200 + n].replace(" ".join(passage), ""),
        }
    actual = dict(
        rows(
            remove_duplicate_spans(documents(spark, texts.items())),
            "doc_id",
            "deduped_text",
        )
    )
    assert {doc_id: actual[doc_id] for doc_id in expected} == expected
    assert all(f"é{n}x4 " in actual[100 + n] for n in range(30))


@pytest.mark.parametrize("limits", ["spark", "tight_limits"])
def test_frequent_passage_extension_is_the_same_batched_and_unbatched(
    spark, request, limits
):
    request.getfixturevalue(limits)
    passage = " ".join(f"p{i}" for i in range(60))
    suffixes = [" ".join(f"t{n % 5}x{i}" for i in range(n % 13)) for n in range(120)]
    texts = {n: f"a{n} {passage} {suffix} z{n}" for n, suffix in enumerate(suffixes)}
    deduped_df = remove_duplicate_spans(documents(spark, texts.items()).repartition(8))
    removed_offsets = {
        (doc_id, word.start())
        for doc_id, spans in rows(deduped_df, "doc_id", "removed")
        for span in spans
        for word in re.compile(r"\w+").finditer(texts[doc_id], *span)
    }
    assert removed_offsets == find_duplicate_word_offsets(texts.items(), 50)


def test_passage_is_preserved_in_every_duplicate_of_top_ranked_row(spark, tight_limits):
    passage = " ".join(f"p{i}" for i in range(70))
    records = [(n, float(-n), f"a{n} {passage} z{n}") for n in [*range(10), *[9] * 60]]
    docs = table(spark, "doc_id bigint, age double, text string", records).repartition(
        32
    )
    deduped_df = remove_duplicate_spans(docs, rank=F.col("age"))
    expected = [(n, text if n == 9 else f"a{n}  z{n}") for n, _, text in records]
    assert rows(deduped_df, "doc_id", "deduped_text") == expected


@pytest.mark.parametrize("n_words", [33, 34, 35])
def test_lines_with_reordered_words_are_not_duplicates(spark, n_words):
    words = [f"w{i}" for i in range(n_words)]
    lines = []
    for a, b in combinations(range(n_words), 2):
        swapped = words.copy()
        swapped[a], swapped[b] = words[b], words[a]
        lines.append(" ".join(swapped))
    deduped_df = remove_duplicate_spans(
        documents(spark, enumerate([*lines, lines[0].upper()]))
    )
    assert rows(deduped_df, "doc_id", "deduped_text") == list(enumerate([*lines, ""]))


def test_deduplicates_paragraphs_in_rank_order(spark):
    paragraph = "one two three\nfour five six"
    records = [
        (1, None, f"{paragraph}\n\nmine"),
        (2, 5.0, f"{paragraph}\n \n\nOne two three four five six!"),
        (3, 5.0, f"{paragraph}\nand more"),
        (4, 7.0, f"first\r\n\r\n{paragraph}"),
    ]
    docs = table(spark, "doc_id bigint, age double, text string", records)
    deduped_df = remove_duplicate_spans(docs, unit="paragraph", rank=F.col("age"))
    assert rows(deduped_df, "doc_id", "deduped_text") == [
        (1, "mine"),
        (2, f"{paragraph}\n \n\n"),
        (3, f"{paragraph}\nand more"),
        (4, "first\r\n\r\n"),
    ]


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_edge_case_rows(spark, n_partitions):
    long_text = generate_text("long", 200_000)
    texts = [
        (None, LINE),
        (1, f"Yes.\n{LINE}"),
        (1, f"Yes.\n{LINE}"),
        (2, "😀İ\n  üNDER the old stone-bridge i wait\nYes."),
        (3, None),
        (4, ""),
        (5, f"{long_text}\n{LINE}"),
        (6, "la " * 500),
    ]
    docs = with_clashing_columns(documents(spark, texts), *RESULT_COLUMNS).repartition(
        n_partitions
    )
    result_rows = assert_columns_preserved(
        remove_duplicate_spans(docs), *RESULT_COLUMNS
    )
    assert sorted(
        (row.doc_id or 0, row.deduped_text, row.removed) for row in result_rows
    ) == [
        (0, "", [(0, len(LINE))]),
        (1, f"Yes.\n{LINE}", []),
        (1, f"Yes.\n{LINE}", []),
        (2, "😀İ\n", [(3, 43)]),
        (3, None, []),
        (4, "", []),
        (5, f"{long_text}\n", [(len(long_text) + 1, len(long_text) + 1 + len(LINE))]),
        (6, "la " * 34, [(101, 1499)]),
    ]


def test_empty_tables_and_tables_without_words(spark):
    assert remove_duplicate_spans(documents(spark, [])).count() == 0
    assert rows(
        remove_duplicate_spans(documents(spark, [(1, "?")])), *RESULT_COLUMNS
    ) == [("?", [], 0, 0, 0)]
