"""Tests for collocation mining against brute-force n-gram counting in plain Python."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from reeltone.llm import collocations, pair_tiles, phrase_blocks, queries, queries_sql
from tests.llm.support import generate_text, run_sql, table, with_clashing_columns
from tests.support import assert_tables_equal, rows

RESULT_COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def reference_collocations(docs, size, min_count=10, max_words=3, share=Fraction(1, 2)):
    result = []
    for lang in {"und" if lang is None else lang for lang, _ in docs}:
        freq = Counter()
        for text in (
            text or ""
            for doc_lang, text in docs
            if ("und" if doc_lang is None else doc_lang) == lang
        ):
            for segment in re.split(
                r"[.,;:!?\x0A-\x0D]", text.encode().lower().decode()
            ):
                words = re.findall(r"[^ \t]+", segment)
                for length in range(1, max_words + 1):
                    freq.update(
                        tuple(words[i : i + length])
                        for i in range(len(words) - length + 1)
                    )
        n_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            " ".join(p): p
            for p, count in freq.items()
            if len(p) > 1 and count >= min_count
        }
        scored = []
        for text, p in candidates.items():
            superphrases = (
                q
                for t, q in candidates.items()
                if t != text and f" {text} " in f" {t} "
            )
            if not any(freq[q] >= share * freq[p] for q in superphrases):
                splits = [(freq[p[:k]], freq[p[k:]]) for k in range(1, len(p))]
                scores = [
                    10**6 * freq[p] ** 2 // (left * right) for left, right in splits
                ]
                scored.append(
                    (
                        text,
                        freq[p],
                        *splits[scores.index(min(scores))],
                        n_words,
                        min(scores),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[:size], start=1)
        ]
    return sorted(result)


def mine_collocations(spark, docs, size, **options):
    df = with_clashing_columns(
        table(spark, "lang string, text string", docs), "score", "f"
    )
    collocations_df = collocations.mine_collocations(df, **options)
    return rows(
        collocations.select_top_collocations(collocations_df, size), *RESULT_COLUMNS
    )


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(0)
    parts = [
        "New York",
        "new\tyork city",
        "É é",
        "\uffee 😀",
        "😀 \uffee",
        "a",
        "b",
        "c",
        "d\0",
    ]
    parts += [",", "\r\n", "\x0b", "x\xa0y", "of the", "the", "a b c d"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(150)]
    docs = [(rng.choice(["en", "en", "de", None, "und", ""]), text) for text in texts]
    docs += [("en", None), (None, ""), ("fr", " .\t"), ("fr", "too rare")]
    return (
        docs
        + [("de", "Same row")] * 12
        + [("en", "ha " * 300_000), ("en", generate_text(1, 3000))]
    )


def test_registered_query_settings_match_brute_force(spark, docs):
    expected = reference_collocations(docs, queries.PHRASES_PER_LANGUAGE)
    assert {"same row", "ha ha ha"} < {row[2] for row in expected}
    assert mine_collocations(spark, docs, queries.PHRASES_PER_LANGUAGE) == expected


def test_longer_phrases_in_small_blocks_without_broadcasts(
    spark, docs, tight_limits, monkeypatch
):
    monkeypatch.setattr(phrase_blocks, "BLOCK_BYTES", 2000)
    options = {"min_count": 4, "max_words": 4}
    expected = reference_collocations(docs, 60, share=Fraction(2, 3), **options)
    assert (
        mine_collocations(spark, docs, 60, absorbing_share=Fraction(2, 3), **options)
        == expected
    )


@pytest.mark.parametrize("docs", [[], [(None, None), ("en", ""), ("en", "one. " * 20)]])
def test_returns_empty_result_without_phrases(spark, docs):
    assert mine_collocations(spark, docs, 5) == []


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 3 * 10**14 + 1
    counts = [
        (
            large_count,
            [large_count + 1, large_count, large_count],
            [large_count, large_count, large_count],
        ),
        (10, [30, 20, 10], [30, 20, 10]),
    ]
    df = table(spark, "f bigint, heads array<bigint>, tails array<bigint>", counts)
    splits = rows(df.select(collocations._min_split_score().alias("cut")), "cut.*")
    assert splits == [(166_666, 1, 30, 20), (999_999, 1, large_count + 1, large_count)]


def test_dense_and_sparse_tile_counts_match_brute_force():
    left, right = np.random.default_rng(0).zipf(1.2, (2, 200_000)) % [[10**9], [10**7]]
    grid = pair_tiles.TileGrid(10**9, 10**7)
    tile_counts = Counter(
        (grid.cells(left, right) >> pair_tiles.TILE_BITS).tolist()
    ).values()
    assert (
        sum(
            n * pair_tiles.CELLS_PER_OCCURRENCE >= pair_tiles.TILE_CELLS
            for n in tile_counts
        )
        > 1
    )

    cells, counts = pair_tiles.count_cells(grid.cells(left, right))
    pair_counts = zip(zip(*grid.coordinates(cells), strict=True), counts, strict=True)
    assert sorted(pair_counts) == sorted(Counter(zip(left, right, strict=True)).items())
    with pytest.raises(OverflowError):
        pair_tiles.TileGrid(2**33, 2**30)


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(queries_sql.TOP_COLLOCATIONS, sample_dir)
    assert_tables_equal(queries.top_collocations(spark, sample_dir).toArrow(), expected)
