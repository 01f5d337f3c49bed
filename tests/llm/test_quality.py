"""Importance resampling keeps high-quality documents and samples in proportion to the weights."""

import math
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reeltone.llm import queries
from reeltone.llm.quality import (
    ImportanceModel,
    classify_quality,
    drop_low_quality,
    resample,
)
from reeltone.llm.tables import read_table
from reeltone.llm.tokens import GOLDEN_RATIO_64, MIX_MULTIPLIERS
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, quality int"
RESULT_COLUMNS = ("log_weight", "sampling_key", "rank", "selected")


def mix_hash(value):
    for shift, multiplier in zip(
        (30, 27, 31), (*map(int, MIX_MULTIPLIERS), 1), strict=True
    ):
        value = (value % 2**64 ^ value % 2**64 >> shift) * multiplier
    return value


def reference_word_hash(word):
    head, *tail = (
        int.from_bytes(word[offset : offset + 8], "little")
        for offset in range(0, len(word), 8)
    )
    tail_hash = sum(
        mix_hash(chunk + 8 * n * int(GOLDEN_RATIO_64))
        for n, chunk in enumerate(tail, start=1)
    )
    return mix_hash(head + tail_hash + len(word) * int(GOLDEN_RATIO_64))


def reference_bucket_counts(text, bucket_bits):
    """Count a text's hashed n-grams per bucket, token by token, using plain Python integers."""
    char_classes = [
        rb"[a-z]",
        rb"[A-Z]",
        rb"[0-9]",
        rb"[\x80-\xff]",
        rb"[^a-zA-Z0-9\x80-\xff]",
    ]
    counts = np.zeros(2**bucket_bits, int)
    prev_hash = 0
    shapes = 0
    for token in re.findall(
        rb"([a-zA-Z0-9\x80-\xff]+|([^\x00-\x20])\2*)", text.encode()
    ):
        word_hash = reference_word_hash(token[0].lower())
        first_char_mask, any_char_mask = (
            sum(
                1 << n
                for n, pattern in enumerate(char_classes)
                if match_fn(pattern, token[0])
            )
            for match_fn in (re.match, re.search)
        )
        shape = (
            first_char_mask << 8
            | any_char_mask << 3
            | min(len(token[0]), 9) // 3 << 1
            | (word_hash == prev_hash)
        )
        shapes = (shapes << 16 | shape) % 2**48
        for ngram_type, ngram in enumerate(
            [
                word_hash,
                prev_hash * int(GOLDEN_RATIO_64) + word_hash,
                shapes % 2**32,
                shapes,
            ]
        ):
            counts[
                (ngram + int(GOLDEN_RATIO_64)) * (mix_hash(ngram_type + 1) | 1) % 2**64
                >> 64 - bucket_bits
            ] += 1
        prev_hash = word_hash
    return counts


def spark_hash(*values):
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return digest


def test_default_settings_match_brute_force(spark):
    # Every fifth document is deliberately garbled synthetic text.
    texts = [
        generate_text(n, 60).title().replace(" ", " " if n % 5 else "#!! 7 ")
        for n in range(60)
    ]
    counts = np.array([reference_bucket_counts(text, 14) for text in texts])
    raw = counts.sum(axis=0)
    target = counts[[n for n in range(30) if n % 5]].sum(axis=0)
    expected_keys = counts @ np.log((target + 8) / (raw * target.sum() / raw.sum() + 8))
    for n, text in enumerate(texts):
        text_hash = np.uint64(spark_hash(text.encode(), np.int32(0)))
        uniform = (
            (spark_hash(np.int32(42), np.int64(n), text_hash) >> 12) + 0.5
        ) / 2**52
        expected_keys[n] -= math.log(-math.log(uniform))

    docs = documents(spark, [*enumerate(texts), (None, ""), (61, " \n"), (60, None)])
    labels = table(spark, LABELS_SCHEMA, [(n, int(n % 5 > 0)) for n in range(30)])
    actual = rows(
        classify_quality(docs, labels), "rank", "doc_id", "sampling_key", "selected"
    )
    _, ids, actual_keys, selected = map(list, zip(*actual, strict=True))
    assert ids == [
        *np.argsort(-expected_keys),
        60,
        61,
        None,
    ], "blank texts tie, and go last by id"
    np.testing.assert_allclose(actual_keys[:60], np.sort(expected_keys)[::-1])
    k = max(round(0.8 * 60), [i for i, n in enumerate(ids[:60]) if n < 30][24])
    assert selected == [i < k for i in range(63)]


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(2)) == 0
    docs = read_table(spark, data_dir, "documents").repartition(8)
    scored_df = classify_quality(
        docs, labels.filter(~is_held_out), max_target_docs=1000
    )
    by_quality = scored_df.join(labels.filter(is_held_out), "doc_id").groupBy("quality")
    selection_rates = dict(rows(by_quality.agg(F.avg(F.col("selected").cast("int")))))
    assert selection_rates[1] > 0.97 and selection_rates[0] < 0.1


def test_query_keeps_top_k_with_k_derived_from_labels(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    selection_df = queries.quality_selection(spark, sample_dir)
    n_high_quality = labels.filter("quality = 1").count()
    actual = rows(selection_df, "rank", "sampling_key", "kept")
    ranks, keys, kept_flags = map(list, zip(*actual, strict=True))
    assert ranks == list(
        range(1, read_table(spark, sample_dir, "documents").count() + 1)
    )
    assert keys == sorted(keys, reverse=True)
    labelled_ranks = rows(selection_df.join(labels, "doc_id"), "rank")
    k = max(
        round(n_high_quality / len(labelled_ranks) * len(actual)),
        labelled_ranks[n_high_quality][0] - 1,
    )
    assert kept_flags == [rank <= k for rank in ranks]


def test_overrepresented_low_quality_labels_do_not_drop_clean_documents(spark):
    # The first twenty documents are deliberately garbled synthetic text.
    texts = [
        (n, generate_text(n, 80).replace(" ", "### " if n < 20 else " "))
        for n in range(200)
    ]
    labels = table(spark, LABELS_SCHEMA, [(n, int(n >= 20)) for n in range(40)])
    filtered_df = drop_low_quality(documents(spark, texts), labels)
    assert rows(filtered_df) == texts[20:]


def test_weights_equal_target_to_raw_likelihood_ratio(spark, tight_limits):
    texts = [
        (n, generate_text(n, 30).upper() if n % 4 == 0 else generate_text(n, 30))
        for n in range(80)
    ]
    docs = documents(spark, texts)
    model = ImportanceModel.fit(
        docs.filter("doc_id % 4 = 1"), docs, bucket_bits=6, pseudo_count=2
    )
    counts = np.array([reference_bucket_counts(text, 6) for _, text in texts])
    raw = counts.sum(axis=0)
    target = counts[1::4].sum(axis=0)
    ratios = (target + 2) / (raw * target.sum() / raw.sum() + 2)
    weights = [weight for _, weight in rows(docs, "doc_id", model.log_weight("text"))]
    np.testing.assert_allclose(weights, counts @ np.log(ratios), atol=1e-9)


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    low_weight_counts = reference_bucket_counts("a", 10)
    high_weight_counts = reference_bucket_counts("B!", 10)
    high_weight_mask = (high_weight_counts > 0) & (low_weight_counts == 0)
    model = ImportanceModel(
        high_weight_mask * math.log(3) / high_weight_counts[high_weight_mask].sum()
    )
    text = F.when(F.col("id") % 2 == 0, "B!").otherwise("a")
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    sampled = rows(resample(docs, model, k=1200).filter("selected"), "doc_id", "text")
    assert len(sampled) == 1200
    assert sum(text == "B!" for _, text in sampled) / 1200 == pytest.approx(
        0.75, abs=0.04
    )
    rerun_df = resample(docs.repartition(3), model, share=0.03)
    assert rows(rerun_df.filter("selected"), "doc_id", "text") == sampled


def test_handles_edge_case_rows_and_labels(spark):
    # The low-quality documents are deliberately garbled synthetic text.
    low_quality = [
        (n, generate_text(n, 80).replace(" ", "### ")) for n in range(40, 50)
    ]
    high_quality = [(n, generate_text(n, 80)) for n in range(40)]
    edge_cases = [
        (50, None),
        (51, ""),
        (52, generate_text(52, 3000) * 10),
        high_quality[0],
        (None, generate_text(53, 80)),
    ]
    labels = [(n, int(n < 40)) for n in range(50)] + [
        (40, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    docs = with_clashing_columns(
        documents(spark, high_quality + low_quality + edge_cases), *RESULT_COLUMNS
    )
    actual = assert_columns_preserved(
        classify_quality(docs, table(spark, LABELS_SCHEMA, labels)), *RESULT_COLUMNS
    )
    assert len(actual) == 55 and sum(row.selected for row in actual) == round(0.8 * 53)
    blank_results = [
        (row.log_weight, row.selected) for row in actual if row.doc_id in (50, 51)
    ]
    assert blank_results == [(0, False)] * 2
    assert len({row["rank"] for row in actual if row.doc_id == 0}) == 1

    filtered_df = drop_low_quality(docs, table(spark, LABELS_SCHEMA, labels))
    assert filtered_df.columns == docs.columns
    kept_ids = {row.doc_id for row in assert_columns_preserved(filtered_df)}
    assert kept_ids == {row.doc_id for row in actual if row.selected}
    assert not kept_ids & set(range(40, 50))


def test_empty_tables(spark):
    empty_labels = table(spark, LABELS_SCHEMA, [])
    assert (
        drop_low_quality(documents(spark, [(1, "a"), (2, None)]), empty_labels).count()
        == 2
    )
    assert (
        drop_low_quality(
            documents(spark, []), table(spark, LABELS_SCHEMA, [(1, 1)])
        ).count()
        == 0
    )
