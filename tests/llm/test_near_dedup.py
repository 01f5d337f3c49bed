"""Near-duplicate clusters match those from a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from reeltone.llm import linking, queries, queries_sql
from reeltone.llm.near_dedup import drop_near_copies, mark_near_duplicates
from reeltone.llm.prefix_filter import regroup_by_prefix
from reeltone.llm.signatures import SYMBOL_DTYPE, HammingIndex, shingle_sets
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    run_sql,
    table,
    with_clashing_columns,
    words,
)
from tests.support import assert_tables_equal, rows

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def reference_shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}


def reference_near_dedup(texts, threshold):
    shingles = {doc_id: reference_shingles(text) for doc_id, text in texts}
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([component[a], component[b]])
            component = {
                doc: low if root == high else root for doc, root in component.items()
            }
    return sorted(
        (doc, len(shingles[doc]), root, doc == root) for doc, root in component.items()
    )


def apply_random_edits(text, n_edits, rng):
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_COPIES, sample_dir)
    assert_tables_equal(queries.near_copies(spark, sample_dir).toArrow(), expected)


def test_cluster_much_larger_than_a_tile_matches_brute_force(spark, tight_limits):
    rng = random.Random(3)
    variants = [generate_text("family", 150)]
    while len(variants) < 120:
        variants.append(
            apply_random_edits(
                rng.choice(variants), rng.choice([0, 1, 2, 2, 3, 4]), rng
            )
        )
    texts = variants + [generate_text(n, 40) for n in range(120)]
    texts = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    expected = reference_near_dedup(texts, Fraction(85, 100))
    assert 130 < sum(row[3] for row in expected) < 200
    marked_df = mark_near_duplicates(documents(spark, texts), similarity=0.85)
    assert rows(marked_df, "doc_id", *RESULT_COLUMNS) == expected


def test_templated_texts_match_brute_force_without_comparing_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(5)
    template = generate_text("template", 170)
    texts = [f"{template} {generate_text(n, 30)}" for n in range(200)]
    texts += [apply_random_edits(text, rng.randint(1, 4), rng) for text in texts[:30]]
    texts = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    original_link_tiles = linking._link_tiles
    tiled_row_counts = []

    def spy_link_tiles(tiled_df, payload, predicate_factory):
        tiled_row_counts.append(tiled_df.count() if "text" in payload else 0)
        return original_link_tiles(tiled_df, payload, predicate_factory)

    monkeypatch.setattr(linking, "_link_tiles", spy_link_tiles)
    monkeypatch.setattr("reeltone.llm.near_dedup.TEXT_TILE_DIVISOR", 256)
    expected = reference_near_dedup(texts, Fraction(85, 100))
    assert 200 <= sum(row[3] for row in expected) < 220
    marked_df = mark_near_duplicates(documents(spark, texts), similarity=0.85)
    assert rows(marked_df, "doc_id", *RESULT_COLUMNS) == expected
    # With blocks of eight, an all-pairs comparison would replicate each text to about 30 tiles.
    assert sum(tiled_row_counts) < 2 * len(texts)


def test_prefix_filter_keeps_similar_pairs_in_the_same_group(spark):
    rng, threshold = random.Random(0), Fraction(3, 5)
    sets = {node: set(rng.sample(range(14), rng.randint(1, 9))) for node in range(400)}
    records = [(node % 50, node, sorted(elements)) for node, elements in sets.items()]
    members_df = table(spark, "group bigint, node bigint, held array<bigint>", records)
    groups = dict(
        rows(regroup_by_prefix(members_df, members_df.held, threshold), "node", "group")
    )
    pairs = [(a, b) for a, b in combinations(sets, 2) if a % 50 == b % 50]
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 20 and all(
        groups[a] == groups[b] for a, b in similar_pairs
    )
    assert len(groups) < len(sets)


def test_handles_threshold_boundary_and_edge_case_texts(spark):
    numbered_words = [f"w{n}" for n in range(104)]
    long_doc_words = words("long", 100_000)
    texts = [
        (1, " ".join(numbered_words)),
        (2, " ".join(numbered_words[:84])),
        (3, " ".join(numbered_words[21:])),
        (4, " ".join(long_doc_words)),
        (5, " ".join(long_doc_words[5000:])),
        (6, " ".join(long_doc_words[:60_000] + words("tail", 40_000))),
        (7, "Two  words"),
        (8, "two\nWORDS "),
        (9, "two words more"),
        (10, None),
        (11, None),
        (12, ""),
        (13, " \n"),
        (14, "É a b c d"),
        (15, "é a b c d"),
        (16, "la " * 50),
        (17, "la " * 5),
    ]
    expected = reference_near_dedup(texts, Fraction(4, 5))
    assert [row[2] for row in expected[:8]] == [1, 1, 3, 4, 4, 6, 7, 7]
    marked_df = mark_near_duplicates(
        with_clashing_columns(documents(spark, texts), *RESULT_COLUMNS)
    )
    assert_columns_preserved(marked_df, *RESULT_COLUMNS)
    assert rows(marked_df, "doc_id", *RESULT_COLUMNS) == expected


def test_deduplication_keeps_one_row_per_cluster(spark):
    a, b, c = (generate_text(seed, 100) for seed in "abc")
    texts = [
        (1, a),
        (1, a),
        (1, b),
        (2, a + " end"),
        (None, b + " end"),
        (None, c),
        (3, None),
    ]
    docs = with_clashing_columns(documents(spark, texts), *RESULT_COLUMNS)
    deduped_df = drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    assert_columns_preserved(deduped_df)
    assert rows(deduped_df, "doc_id", "text") == [
        (None, c),
        *sorted([(1, a), (1, b)]),
        (3, None),
    ]


def test_empty_table(spark):
    assert drop_near_copies(documents(spark, [])).count() == 0


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_hamming_radius_share_an_index_key(spark, chunk_errors):
    index = HammingIndex(
        n_symbols=8, chunk_symbols=4, chunk_errors=chunk_errors, bits=1
    )
    signatures = [
        np.array([n >> bit & 1 for bit in range(8)], SYMBOL_DTYPE) for n in range(256)
    ]
    records = [(n, signature.tobytes()) for n, signature in enumerate(signatures)]
    keys = [set() for _ in signatures]
    for node, key in index.entries(
        table(spark, "node int, signature binary", records)
    ).collect():
        keys[node].add(key)
    for a, b in combinations(range(256), 2):
        chunk_distances = [((a ^ b) & 15).bit_count(), ((a ^ b) >> 4).bit_count()]
        assert bool(keys[a] & keys[b]) == (min(chunk_distances) <= chunk_errors)
        assert keys[a] & keys[b] or sum(chunk_distances) > index.radius


def test_signature_distances_follow_binomial_distribution_and_stay_within_radius():
    index = HammingIndex.for_similarity(0.85)
    distances = []
    for pair_id in range(1500):
        numbered_words = [f"p{pair_id}w{n}" for n in range(104)]
        texts = [
            " ".join(tokens).encode()
            for tokens in (numbered_words, numbered_words[:89])
        ]
        a, b = index.signatures(shingle_sets(texts, 5))
        distances.append(np.count_nonzero(a != b))
    assert np.mean(distances) == pytest.approx(0.15 * index.n_symbols, rel=0.03)
    assert np.var(distances) == pytest.approx(0.15 * 0.85 * index.n_symbols, rel=0.15)
    assert max(distances) <= index.radius and index.miss_rate(0.85) < 1e-6
