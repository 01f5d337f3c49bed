"""Queries that run each corpus operator on a full table with production settings.

Every query takes a Spark session and the table directory; the two span scans also take labelled
spans as training data. The digest columns are fingerprints of texts, ids and spans, so two runs
can be compared without storing their full outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.llm import (
    collocations,
    decontamination,
    exact_dedup,
    fixed_point,
    host_words,
    line_dedup,
    mixing,
    near_dedup,
    personal_data,
    quality,
    secrets,
    sharding,
    url_filter,
    url_rules,
    warc,
)
from reeltone.llm.corpus import text_or_empty
from reeltone.llm.tables import read_table
from reeltone.llm.whitening import Whitening
from reeltone.sources.store import OutputStore

N_SHARDS = 24
STRICT_SIMILARITY = 0.85
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
# Each rule is a host, which also matches its subdomains, followed by a path prefix.
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
PHRASES_PER_LANGUAGE = 2000
N_COMPONENTS = 32
# Embeddings are quantized for comparison, with a step size of 1/64 and an offset of one million.
STEPS_PER_UNIT = 64
STEP_OFFSET = 1_000_000


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the count and spans of words in each document that match benchmark 10-grams."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.find_contamination(
        _read_texts(spark, sf_dir), benchmark_df
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read them back."""
    archive_dir = (OutputStore(spark, out_dir).folder / "archives").path
    warc.write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    return warc.summarize_records(warc.read_chunks(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to_page").alias("refers_to"),
        "url",
        "intact",
    )


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight each document by similarity to the labelled positives and flag those selected."""
    scored_df = quality.classify_quality(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return scored_df.selectExpr(
        "doc_id", "log_weight", "sampling_key", "rank", "selected AS kept"
    )


def repeated_lines_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and long passages across the corpus, keeping the first occurrence."""
    return line_dedup.remove_duplicate_spans(_read_texts(spark, sf_dir)).select(
        "doc_id",
        F.col("deduped_text").alias("text"),
        F.size("removed").cast("bigint").alias("n_removed"),
        "removed_chars",
        _format_spans(F.col("removed"), "start", "end").alias("removed_spans"),
        "line_chars",
        "passage_chars",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group size and the retained document's id."""
    docs = _read_texts(spark, sf_dir).withColumn(
        "text_sha256", _sha256(text_or_empty("text"))
    )
    flagged_df = exact_dedup.mark_exact_duplicates(docs)
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size, co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would
    move every boundary.
    """
    sizes_df = _read_texts(spark, sf_dir).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        sharding.text_group_key().alias("group"),
    )
    return sharding.assign_shards(
        sizes_df, N_SHARDS, size=F.col("size"), group=F.col("group")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_scan(
    spark: SparkSession, sf_dir: str, labelled: DataFrame
) -> DataFrame:
    """Each document's personal data, by the base patterns and a tagger fitted to ``labelled``."""
    tagger = personal_data.CharacterTagger.fit(labelled)
    spans_df = personal_data.find_personal_data(_read_texts(spark, sf_dir), tagger)
    return _build_span_report(spans_df, personal_data.KINDS)


def secret_scan(spark: SparkSession, sf_dir: str, labelled: DataFrame) -> DataFrame:
    """Detect secrets in each document using regex rules and a tagger trained on ``labelled``."""
    tagger = secrets.SecretTagger.fit(labelled)
    return _build_span_report(
        secrets.find_secrets(_read_texts(spark, sf_dir), tagger), secrets.KINDS
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count in the training mix and the target for its source."""
    counts_df = build_training_mix(read_table(spark, sf_dir, "documents")).counts()
    return counts_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.85."""
    flagged_df = near_dedup.mark_near_duplicates(
        _read_texts(spark, sf_dir), similarity=STRICT_SIMILARITY
    )
    return flagged_df.select("doc_id", "n_shingles", "component_id", "kept")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to a classifier.

    Hostnames are segmented using word frequencies from the pages themselves. The classifier is
    trained on the words of allowlisted URLs and of URLs that mention a blocked topic.
    """
    pages = read_table(spark, sf_dir, "pages")
    rules = url_rules.build_rules_table(spark, allow=ALLOWED_URLS, block=BLOCKED_URLS)
    texts = pages.select(host_words.strip_html_tags("html").alias("text"))
    return url_filter.classify_urls(
        pages.select("page_id", "url"), rules, texts
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.array_join("host_words", " ").alias("host_words"),
        "block_log_odds",
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive bigrams and trigrams seen at least ten times."""
    candidates_df = collocations.mine_collocations(
        read_table(spark, sf_dir, "documents")
    )
    ranked_df = collocations.select_top_collocations(
        candidates_df, PHRASES_PER_LANGUAGE
    )
    rank = F.col("rank").cast("bigint")
    return ranked_df.select("lang", rank, "phrase", "a", "l", "r", "n", "score")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize each finite embedding and project it onto the top 32 whitened PCA components.

    ``deviation`` is the squared distance from the mean times ``n`` squared, ``explained`` is the
    component's explained variance ratio, and ``identity_error`` measures how far the output
    covariance is from the identity matrix.
    """
    quantized = fixed_point.quantize(F.col("embedding"), STEPS_PER_UNIT, STEP_OFFSET)
    vectors_df = read_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    vectors_df = OutputStore(spark).save("quantized", vectors_df)
    model = Whitening.fit(vectors_df, N_COMPONENTS)
    valid_df = vectors_df.filter(model.accepts())
    sums = fixed_point.column_sums(valid_df, "embedding")
    deviation = fixed_point.scaled_deviation("embedding", model.n, sums)
    whitened_df = model.transform(valid_df).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    components = F.posexplode("whitened").alias("place", "whitened")
    return whitened_df.select("vec_id", "deviation", components).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained()), "place").alias("explained"),
        F.lit(model.identity_error(valid_df)).cast("double").alias("identity_error"),
    )


def build_training_mix(docs: DataFrame) -> mixing.MixResult:
    """Mix sources with cyclic weights 5, 2, 1, a 150% word budget and at most two epochs each."""
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs, weights, budget_share=BUDGET_SHARE, max_epochs=MAX_EPOCHS
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return spans_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        _sha256(_format_spans(F.col("base_spans"), "kind", "start", "end")).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Serialize ``spans`` to a string, separating fields with colons and spans with commas."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
