"""Select documents that resemble a target corpus using importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Two hashed bag-of-n-grams models are fitted, one on the target corpus and one on the raw corpus.
A document's importance weight is the ratio of its probabilities under the two models. Taking the
top k by log weight plus Gumbel noise gives a weighted sample without replacement.

The features are token unigrams and bigrams, plus bigrams and trigrams of token shapes. Shapes
capture vocabulary-independent signals that lowercased words miss: all-caps text, runs of
symbols, repeated words and missing short words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.draws import SEED, random_sort_key, is_sampled
from reeltone.functions.numeric import total
from reeltone.llm.batches import (
    limit_arrow_batch_size,
    map_texts,
    chunk_texts,
    to_utf8_bytes,
)
from reeltone.llm.corpus import DOCUMENT_KEY, Corpus
from reeltone.llm.tokens import (
    GOLDEN_RATIO_64,
    WORDS_AND_PUNCTUATION,
    Tokens,
    hash_to_buckets,
)
from reeltone.operators.ordering import with_running_totals
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import materialize_with_metrics

BUCKET_BITS = 14
# Additive smoothing count per target bucket. The raw model gets the same probability mass, so
# buckets with little target data have a ratio near 1.
PSEUDO_COUNT = 8.0
# Maximum number of labelled documents in the target corpus. Their ids are broadcast.
MAX_TARGET_DOCS = 100_000

_RESULT_COLUMNS = ("log_weight", "sampling_key", "rank", "selected")
_COUNTS_SCHEMA = "is_target boolean, bucket bigint, n bigint"
_MAX_SHAPE_LENGTH = 9
_UNIFORM_BITS = 52


@dataclass(frozen=True)
class ImportanceModel:
    """Log probability ratio of the target corpus to the raw corpus for each n-gram bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target_df: DataFrame,
        raw_df: DataFrame,
        *,
        text_column: str = "text",
        bucket_bits: int = BUCKET_BITS,
        pseudo_count: float = PSEUDO_COUNT,
    ) -> ImportanceModel:
        """Fit on the full n-gram counts of both tables, pre-aggregated by bucket in each task.

        If either table has no tokens, all weights are equal.
        """
        n_buckets = 2**bucket_bits
        counts_df = _bucket_counts(raw_df, text_column, False, bucket_bits).union(
            _bucket_counts(target_df, text_column, True, bucket_bits)
        )
        counts = np.zeros((2, n_buckets))
        for is_target, bucket, n in (
            counts_df.groupBy("is_target", "bucket").sum("n").collect()
        ):
            counts[int(is_target), bucket] = n
        totals = counts.sum(axis=1, keepdims=True)
        if not totals.all():
            return cls(np.zeros(n_buckets))
        raw_log_probs, target_log_probs = np.log(
            counts / totals + pseudo_count / totals[1]
        )
        return cls(target_log_probs - raw_log_probs)

    def log_weight(self, text: Column | str) -> Column:
        """Return the log importance weight of the full text, or 0 if it is null or empty."""
        return map_texts(text, "double", lambda: self._log_weights)

    def _log_weights(self, texts: list[bytes]) -> np.ndarray:
        tokens = Tokens.split(texts, WORDS_AND_PUNCTUATION)
        bits = len(self.log_ratios).bit_length() - 1
        scores = sum(
            self.log_ratios[buckets] for buckets in ngram_buckets(tokens, bits)
        )
        return np.bincount(tokens.text_numbers(), scores, len(texts))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    *,
    k: int | None = None,
    share: float | None = None,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all rows of ``docs`` with a ``selected`` flag set by Gumbel top-k sampling.

    Pass either ``k`` or ``share``, the fraction of non-blank rows to select. Also adds
    ``log_weight``, ``sampling_key`` (log weight plus noise) and ``rank`` (1 for the largest key).
    The noise is a hash of ``seed`` and the document, so it is deterministic across reruns and
    task retries. Ranks are computed over key ranges, so k can be as large as the table.

    Null, empty and blank texts get weight 1 and a null key, and rank last. Long texts are not
    truncated. Ties are broken by id, nulls last. Rows with the same id and text share a rank and
    are selected together, which is the only way to exceed k. Empty input gives empty output.
    """
    if (k is None) == (share is None):
        raise ValueError("give exactly one of k and share")
    corpus = Corpus.of_documents(docs, id_column, text_column)
    weighted_df, n_rows = _compute_importance_weights(corpus.rows, model, seed)
    k = round(share * n_rows) if k is None else k
    selection_df = _rank_by_sampling_key(weighted_df).withColumn(
        "selected", F.col("rank") <= k
    )
    return corpus.restore(corpus.with_results(selection_df), *_RESULT_COLUMNS)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_target_docs: int = MAX_TARGET_DOCS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply :func:`resample` with the high-quality labelled documents as the target corpus.

    ``labels`` has columns ``doc_id`` and ``quality`` (0 or 1). The target is a hash sample of at
    most ``max_target_docs`` positives, and the raw model is fitted on all of ``docs``. k is the
    row count times the positive label rate, increased if needed until the number of labelled
    documents selected matches the number of positives. This avoids dropping high-quality
    documents when negatives are over-represented in the labels.

    Labels with nulls or for blank texts are ignored, and a document with conflicting labels
    counts as negative. If no label matches any document, all rows are selected.
    """
    corpus = Corpus.of_documents(docs, id_column, text_column)
    selection_df = _resample_by_labels(corpus.rows, labels, max_target_docs, seed)
    return corpus.restore(corpus.with_results(selection_df), *_RESULT_COLUMNS)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_target_docs: int = MAX_TARGET_DOCS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Filter ``docs`` to the rows selected by :func:`classify_quality`, leaving them unchanged."""
    corpus = Corpus.of_documents(docs, id_column, text_column)
    selection_df = _resample_by_labels(corpus.rows, labels, max_target_docs, seed)
    rejected_df = selection_df.filter("NOT selected").select(
        *DOCUMENT_KEY, "n_rows", "selected"
    )
    flagged_df = corpus.with_exceptions(
        SkewAwareLookup.counted(rejected_df, *DOCUMENT_KEY)
    )
    return corpus.restore(flagged_df.filter("selected IS NULL"))


def ngram_buckets(tokens: Tokens, bits: int) -> list[np.ndarray]:
    """Return the hash bucket of the n-gram ending at each token, one array per n-gram family."""
    words = tokens.hashes()
    prev_words = tokens.neighbors(words, -1)
    length_bins = (
        np.minimum(tokens.ends - tokens.starts, _MAX_SHAPE_LENGTH) // 3
    ).view(np.uint64)
    shapes = tokens.ingredients() << 3 | length_bins << 1 | (words == prev_words)
    shape_bigrams = shapes | tokens.neighbors(shapes, -1) << 16
    shape_trigrams = shape_bigrams | tokens.neighbors(shapes, -2) << 32
    ngrams = (
        words,
        prev_words * GOLDEN_RATIO_64 + words,
        shape_bigrams,
        shape_trigrams,
    )
    return [
        hash_to_buckets(values, bits, family) for family, values in enumerate(ngrams)
    ]


def _resample_by_labels(
    docs: DataFrame, labels: DataFrame, max_target_docs: int, seed: int
) -> DataFrame:
    """Compute the :func:`classify_quality` result for each document."""
    labelled_df, (n_labelled, n_positive) = materialize_with_metrics(
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(F.col("quality") == 1).alias("is_good"))
        .join(docs.filter(_has_tokens()).select("doc_id").distinct(), "doc_id"),
        F.count("*"),
        F.count_if("is_good"),
    )
    # Downsample first so that at most about 2 * max_target_docs ids are sorted at any input size.
    in_sample = is_sampled(
        min(1.0, 2 * max_target_docs / max(n_positive, 1)), "doc_id", seed=seed
    )
    positives_df = labelled_df.filter(F.col("is_good") & in_sample).orderBy(
        random_sort_key("doc_id", seed=seed)
    )
    target_df = docs.join(
        F.broadcast(positives_df.limit(max_target_docs)), "doc_id", "left_semi"
    )

    weighted_df, n_rows = _compute_importance_weights(
        docs, ImportanceModel.fit(target_df, docs), seed
    )
    joined_df = weighted_df.join(
        labelled_df.withColumnRenamed("doc_id", "id"), "id", "left"
    )
    ranked_df = _rank_by_sampling_key(
        joined_df, labelled_so_far=F.isnotnull("is_good").cast("int")
    )
    in_top_k = F.col("rank") <= round(n_rows * n_positive / max(n_labelled, 1))
    return ranked_df.withColumn(
        "selected", in_top_k | (F.col("labelled_so_far") <= n_positive)
    )


def _compute_importance_weights(
    docs: DataFrame, model: ImportanceModel, seed: int
) -> tuple[DataFrame, int]:
    """Return each document's log weight and sampling key, and the non-blank row count."""
    sampling_key = F.when(
        F.col("has_tokens"), F.col("log_weight") + _gumbel_noise(seed)
    )
    weighted_df, (n_rows,) = materialize_with_metrics(
        docs.select(
            *DOCUMENT_KEY, _has_tokens(), model.log_weight("text").alias("log_weight")
        )
        .groupBy(*DOCUMENT_KEY, "has_tokens")
        .agg(F.max("log_weight").alias("log_weight"), F.count("*").alias("n_rows"))
        .withColumn("sampling_key", sampling_key)
        .drop("has_tokens"),
        total(F.when(F.isnotnull("sampling_key"), F.col("n_rows"))),
    )
    return weighted_df, n_rows


def _has_tokens() -> Column:
    return F.col("text").rlike(r"[^\x00-\x20]").alias("has_tokens")


def _rank_by_sampling_key(weighted_df: DataFrame, **sum_columns: Column) -> DataFrame:
    """Add ``rank`` and running totals of ``sum_columns``, ordered by descending sampling key."""
    sort_order = [F.desc("sampling_key"), *DOCUMENT_KEY]
    totals_df = with_running_totals(
        weighted_df, sort_order, rank=F.col("n_rows"), **sum_columns
    )
    return totals_df.withColumn("rank", F.col("rank") - F.col("n_rows") + 1)


def _bucket_counts(
    docs: DataFrame, text_column: str, is_target: bool, bits: int
) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**bits, np.int64)
        for batch in batches:
            for texts in chunk_texts(batch[0]):
                for buckets in ngram_buckets(
                    Tokens.split(texts, WORDS_AND_PUNCTUATION), bits
                ):
                    counts += np.bincount(buckets, minlength=len(counts))
        nonzero = np.flatnonzero(counts)
        target_flags = np.full(len(nonzero), is_target)
        yield pa.record_batch(
            {"is_target": target_flags, "bucket": nonzero, "n": counts[nonzero]}
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(to_utf8_bytes(text_column)).mapInArrow(
        count_ngrams, _COUNTS_SCHEMA
    )


def _gumbel_noise(seed: int) -> Column:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *DOCUMENT_KEY), 64 - _UNIFORM_BITS
    )
    return -F.log(-F.log((hash_bits + 0.5) / 2.0**_UNIFORM_BITS))
