"""Near-duplicate detection using MinHash, a multi-index Hamming join, and exact verification.

1. Each text is reduced to a signature of its shingle set. Documents with the same set collapse
   into one node, so exact duplicates add no further cost.
2. Signatures are compared between nodes that share a key of the
   :class:`~reeltone.llm.signatures.HammingIndex`. Pairs within the Hamming radius connect nodes
   into candidate clusters.
3. The texts of each candidate cluster are shuffled together once, and its pairs within the
   radius are verified on their full shingle sets. Texts outside all clusters are not shuffled.
   A cluster with many unlinked members, typical of templated text, is split by an exact prefix
   filter.

Candidate pairs exist only inside tasks (see :mod:`reeltone.llm.linking`), and edges and
components stay in DataFrames throughout.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone import settings
from reeltone.llm.batches import map_texts, chunk_texts, to_utf8_bytes
from reeltone.llm.corpus import DOCUMENT_KEY, Corpus, with_bloom_filter_flag
from reeltone.llm.linking import find_spanning_edges
from reeltone.llm.prefix_filter import regroup_by_prefix
from reeltone.llm.signatures import SYMBOL_DTYPE, HammingIndex, shingle_sets
from reeltone.operators.components import connected_components
from reeltone.operators.skew import (
    SkewSplit,
    SkewAwareLookup,
    find_hot_keys_from_counts,
    get_sample_fraction,
)
from reeltone.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# Comparing full sets costs more than comparing signatures, so its tiles shrink by this factor.
TEXT_TILE_DIVISOR = 4

_SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature binary"


def mark_near_duplicates(
    docs: DataFrame,
    *,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    index: HammingIndex | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate every row of ``docs`` with its near-duplicate group.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``similarity``, and each group is a connected component. Every link is
    verified exactly. The default ``index`` has a false negative rate of one in a million for
    pairs right at the threshold, and a far lower rate for more similar pairs.

    Adds ``n_shingles`` (the shingle set size), ``component_id`` (the smallest id in the group)
    and ``kept`` (whether this document is the group's representative, the one with that id).

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts have an
    empty set and are never linked; long texts are not truncated. Null ids sort last. Rows with
    the same id and text are one document and get the same annotations; different texts with the
    same id are different documents. An empty input produces an empty result.
    """
    corpus = Corpus.of_documents(docs, id_column, text_column)
    assignments = _find_duplicate_groups(
        corpus.rows, MinHashMatcher.of(similarity, shingle_words, index)
    )
    return corpus.restore(
        corpus.with_results(assignments), "n_shingles", "component_id", "kept"
    )


def drop_near_copies(
    docs: DataFrame,
    *,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    index: HammingIndex | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per group, the one :func:`mark_near_duplicates` keeps."""
    corpus = Corpus.of_documents(docs, id_column, text_column)
    assignments = _find_duplicate_groups(
        corpus.rows, MinHashMatcher.of(similarity, shingle_words, index)
    )
    duplicates = SkewAwareLookup.counted(
        assignments.filter("NOT kept OR n_rows > 1"), *DOCUMENT_KEY
    )
    retained = corpus.with_exceptions(duplicates).filter("kept IS NOT FALSE")
    if duplicates.most_rows > 1:
        retained = corpus.without_repeats(retained, F.col("n_rows").isNotNull())
    return corpus.restore(retained)


@dataclass(frozen=True)
class MinHashMatcher:
    """Executor-side logic for sketching texts and comparing signatures and shingle sets."""

    similarity: Fraction
    shingle_words: int
    index: HammingIndex

    @classmethod
    def of(
        cls, similarity: float, shingle_words: int, index: HammingIndex | None
    ) -> MinHashMatcher:
        if not 0 < similarity <= 1 or shingle_words < 1:
            raise ValueError(
                "similarity must lie in (0, 1], and shingle_words be at least 1"
            )
        threshold = Fraction(similarity).limit_denominator(10**6)
        return cls(
            threshold, shingle_words, index or HammingIndex.for_similarity(similarity)
        )

    def sketch(self, texts: list[bytes]) -> list[tuple]:
        sets = shingle_sets(texts, self.shingle_words)
        return [
            (len(shingles), xxhash.xxh3_128_digest(shingles), signature.tobytes())
            for shingles, signature in zip(
                sets, self.index.signatures(sets), strict=True
            )
        ]

    def regroup(self, members: DataFrame) -> DataFrame:
        def hash_shingles(texts: list[bytes]) -> list[np.ndarray]:
            return [
                hashes.view(np.int64)
                for hashes in shingle_sets(texts, self.shingle_words)
            ]

        shingles = map_texts(
            F.col("text").cast("string"), "array<bigint>", lambda: hash_shingles
        )
        return regroup_by_prefix(members, shingles, self.similarity)

    def signature_test(self, members: pa.StructArray) -> Callable:
        buffer = b"".join(members.field("signature").to_pylist())
        signatures = np.frombuffer(buffer, SYMBOL_DTYPE).reshape(len(members), -1)
        return lambda probe, candidates: candidates[
            self.index.is_near(signatures[probe], signatures[candidates])
        ]

    def exact_test(self, members: pa.StructArray) -> Callable:
        filter_by_signature = self.signature_test(members)
        chunks = chunk_texts(members.field("text"))
        sets = [
            shingles
            for chunk in chunks
            for shingles in shingle_sets(chunk, self.shingle_words)
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
        in_probe = np.zeros(len(vocabulary), np.int32)

        def filter_by_jaccard(probe: int, candidates: np.ndarray) -> np.ndarray:
            near = filter_by_signature(probe, candidates)
            if not len(near):
                return near
            in_probe[sets[probe]] = 1
            hits = in_probe[
                np.concatenate([sets[candidate] for candidate in near.tolist()])
            ]
            in_probe[sets[probe]] = 0
            intersection = np.add.reduceat(
                hits, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64
            )
            union = sizes[probe] + sizes[near] - intersection
            return near[
                intersection * self.similarity.denominator
                >= union * self.similarity.numerator
            ]

        return filter_by_jaccard


def _find_duplicate_groups(rows: DataFrame, matcher: MinHashMatcher) -> DataFrame:
    """Return the near-duplicate group assignment of each document."""
    sketch = map_texts("text", _SKETCH_SCHEMA, lambda: matcher.sketch).alias("sketch")
    document = F.struct(*DOCUMENT_KEY, "doc_id").alias("document")
    sketches = materialize(rows.select(document, sketch).select("document", "sketch.*"))
    nodes = materialize(
        sketches.groupBy("digest", "n_shingles")
        .agg(F.min("document"), F.min("signature"), F.count("*"))
        .toDF("digest", "n_shingles", "first", "signature", "n_rows")
        .withColumn("node", F.monotonically_increasing_id())
    )
    tile_rows = settings.TILE_ROWS.get(rows.sparkSession)

    bucket_members = _find_candidate_buckets(
        nodes.filter("n_shingles > 0"), matcher.index
    ).join(nodes, "node")
    candidate_edges = find_spanning_edges(
        bucket_members.select("group", "node", "signature"),
        matcher.signature_test,
        tile_rows,
        F.length("signature"),
    )
    clusters = connected_components(candidate_edges, "node", "root").join(nodes, "node")
    verified_edges = find_spanning_edges(
        _join_texts(clusters, rows),
        matcher.exact_test,
        max(2, tile_rows // TEXT_TILE_DIVISOR),
        F.length("text"),
        matcher.regroup,
    )
    return _assign_representatives(
        sketches, nodes, connected_components(verified_edges, "node", "root")
    )


def _find_candidate_buckets(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Return the members of multi-node buckets, merging buckets that have identical members."""
    fraction = get_sample_fraction(settings.HOT_KEY_ROWS.get(nodes.sparkSession))
    sampled = index.entries(nodes.sample(fraction, seed=0)).groupBy("key")
    hot_keys = find_hot_keys_from_counts(
        sampled.agg((F.count("*") / fraction).alias("n_rows")), ["key"]
    )
    buckets = SkewSplit.split(index.entries(nodes), ["key"], hot_keys)
    with_sizes = buckets.with_totals(
        size=F.count("*"), group=F.bit_xor(F.xxhash64("node"))
    )
    return (
        with_sizes.filter(F.col("size") > 1)
        .select("group", "node")
        .repartition("node")
        .distinct()
    )


def _join_texts(clusters: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each node of a candidate cluster to the text of its first document."""
    group = F.col("component").alias("group")
    candidates = materialize(
        clusters.select("first.id", "first.mark", group, "node", "signature")
    )
    texts = (
        with_bloom_filter_flag(
            rows.select(*DOCUMENT_KEY, "text"), candidates, DOCUMENT_KEY, "is_wanted"
        )
        .filter("is_wanted")
        .dropDuplicates(list(DOCUMENT_KEY))
    )
    joined = candidates.join(texts, list(DOCUMENT_KEY))
    return joined.select(
        "group", "node", "signature", to_utf8_bytes("text").alias("text")
    )


def _assign_representatives(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign each document the first document of its component as its representative."""
    duplicate_nodes = materialize(
        nodes.drop("signature")
        .join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("n_rows") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    representatives = duplicate_nodes.groupBy("component").agg(
        F.min("first"), F.count("*")
    )
    assigned = SkewAwareLookup.counted(
        representatives.toDF("component", "leader", "n_rows"), "component"
    ).attach(
        duplicate_nodes.withColumnRenamed("n_rows", "n_copies"), spread_by=["node"]
    )
    by_digest = SkewAwareLookup.counted(
        assigned.selectExpr("digest", "leader", "n_copies AS n_rows"), "digest"
    )

    documents = sketches.groupBy("document", "digest", "n_shingles").count()
    representative = F.coalesce(
        F.when(F.col("n_shingles") > 0, F.col("leader")), "document"
    )
    return by_digest.attach(documents, "left", spread_by=["document"]).select(
        "document.id",
        "document.mark",
        F.col("count").alias("n_rows"),
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == F.col("document")).alias("kept"),
    )
