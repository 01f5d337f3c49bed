"""Exact text deduplication using progressively more expensive keys.

Texts are grouped by length, then by a hash of their prefix, and finally by the SHA-256 of their
content. A text that is unique at any stage skips the remaining ones, so only duplicate
candidates are hashed in full, and the aggregations shuffle only counts and hashes. Texts ruled
out by the prefilter are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.llm.corpus import Corpus, with_bloom_filter_flag
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import materialize

PREFIX_BYTES = 256

_PREFILTER_KEY = ("length", "prefix")
_CONTENT_KEY = (*_PREFILTER_KEY, "digest")


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    prefix_bytes: int = PREFIX_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate every row of ``docs`` with its group of identical texts.

    Adds ``keep_id`` (the largest id in the group), ``group_size`` (the group's row count) and
    ``kept`` (whether this row has that id). ``prefix_bytes`` affects performance, not the result.

    Null texts are treated as empty, and long texts are compared in full. Null ids sort lowest, so
    ``keep_id`` is null only if the group has no other id. Duplicate rows all count towards
    ``group_size`` and get the same annotations. Empty input returns an empty result.
    """
    corpus = Corpus.of_documents(docs, id_column, text_column)
    marked_df, _ = _marked(corpus.rows, prefix_bytes)
    return corpus.restore(marked_df, "keep_id", "group_size", "kept")


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    prefix_bytes: int = PREFIX_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one row per text: one copy of the row :func:`mark_exact_duplicates` keeps."""
    corpus = Corpus.of_documents(docs, id_column, text_column)
    marked_df, groups_df = _marked(corpus.rows, prefix_bytes)
    kept_df = marked_df.filter("kept")
    has_duplicate_rows = F.col("n_kept") > 1
    if not groups_df.filter(has_duplicate_rows).isEmpty():
        kept_df = corpus.without_repeats(kept_df, has_duplicate_rows)
    return corpus.restore(kept_df)


def _marked(df: DataFrame, prefix_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return the annotated rows and the groups that have more than one row."""
    content = F.col("text").cast("binary")
    df = df.withColumns(
        {
            "length": F.length(content),
            "prefix": F.xxhash64(F.substring(content, 1, prefix_bytes)),
        }
    )
    keys_df = materialize(df.select("id", *_PREFILTER_KEY))
    length_lookup = SkewAwareLookup.counted(
        _find_duplicate_keys(keys_df, "length"), "length"
    )
    prefixes_df = _find_duplicate_keys(
        length_lookup.attach(keys_df, "left_semi"), *_PREFILTER_KEY
    )

    digest = F.when(F.col("survives"), F.unhex(F.sha2(content, 256))).otherwise(
        F.lit(b"")
    )
    df = with_bloom_filter_flag(
        df, materialize(prefixes_df), _PREFILTER_KEY, "survives"
    ).withColumn("digest", digest)
    group_lookup = SkewAwareLookup.counted(
        _aggregate_duplicate_groups(df.filter("survives")), *_CONTENT_KEY
    )

    keep_id = F.coalesce("keep_id", "doc_id")
    marked_df = (
        _join_duplicate_groups(df, group_lookup)
        .fillna(1, ["n_rows", "n_kept"])
        .withColumns({"keep_id": keep_id, "kept": keep_id.eqNullSafe(F.col("doc_id"))})
        .withColumnRenamed("n_rows", "group_size")
    )
    return marked_df, group_lookup.table


def _join_duplicate_groups(df: DataFrame, group_lookup: SkewAwareLookup) -> DataFrame:
    """Left-join the duplicate groups. If that needs a shuffle, only candidate rows are joined."""
    if group_lookup.is_small():
        return group_lookup.attach(df, "left")
    joined_df = group_lookup.attach(df.filter("survives"), "left", spread_by=["id"])
    return joined_df.unionByName(df.filter("NOT survives"), allowMissingColumns=True)


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys).agg(F.count("*").alias("n_rows")).filter(F.col("n_rows") > 1)
    )


def _aggregate_duplicate_groups(candidates_df: DataFrame) -> DataFrame:
    """Return each duplicated text's row count, largest id and number of rows with that id."""
    return (
        candidates_df.groupBy(*_CONTENT_KEY, "doc_id")
        .count()
        .groupBy(*_CONTENT_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.max(F.struct("doc_id", "count")).alias("last"),
        )
        .filter(F.col("n_rows") > 1)
        .select(*_CONTENT_KEY, "n_rows", "last.*")
        .withColumnsRenamed({"doc_id": "keep_id", "count": "n_kept"})
    )
