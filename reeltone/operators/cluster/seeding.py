"""Deterministic sampling of the vectors used to initialize clustering."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.draws import SEED, random_sort_key
from reeltone.functions.geometry import ClusterCentres, groups
from reeltone.operators.cluster.model_table import ModelTable
from reeltone.operators.ordering import top_n_per_group
from reeltone.sources.scratch import create_small_dataframe


class TooFewVectorsError(ValueError):
    """Raised when there are too few clean vectors to initialize clustering."""

    def __init__(self, needed: int, found: int):
        super().__init__(
            f"at least {needed} clean vectors are needed, but there are only {found}"
        )


@dataclass(frozen=True)
class Seeds(ModelTable):
    """The tracks sampled as initial cluster centres."""

    SCHEMA = "cluster_id int, track_id bigint, features array<double>"

    cluster_id: np.ndarray
    track_id: np.ndarray
    features: np.ndarray

    def centres(self) -> ClusterCentres:
        return ClusterCentres.numbered(self.features)


@dataclass(frozen=True)
class _Candidates(ModelTable):
    SCHEMA = "draw_no int, ticket bigint, priority double, features array<double>"

    draw_no: np.ndarray
    ticket: np.ndarray
    priority: np.ndarray
    features: np.ndarray


def sample_seeds(vectors: DataFrame, k: int, seed: int = SEED) -> Seeds:
    """Sample ``k`` tracks from the first batch, using later batches only if it is too small."""
    sampled = vectors.orderBy("batch_no", random_sort_key("track_id", seed=seed)).limit(
        k
    )
    rows = sampled.select("track_id", "features").collect()
    if len(rows) < k:
        raise TooFewVectorsError(k, len(rows))
    return Seeds(np.arange(k), *map(np.array, zip(*rows, strict=True)))


def sample_tracks(
    vectors: DataFrame,
    k: int,
    size: int,
    earliest_batches: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Return ``k`` independent samples of ``size`` tracks: ``cluster_id``, ``draw_no``, ``track_id``.

    With ``earliest_batches``, a later batch is used only if the earlier ones are too small.
    """
    candidates = vectors.withColumn(
        "cluster_id", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    )
    order_by = [random_sort_key("cluster_id", "track_id", seed=seed)]
    if earliest_batches:
        order_by.insert(0, F.col("batch_no"))
    sampled = top_n_per_group(candidates, ["cluster_id"], order_by, size, "draw_no")
    sampled = sampled.select("cluster_id", "draw_no", "track_id")
    rows = sampled.collect()
    if len(rows) < k * size:
        raise TooFewVectorsError(size, len(rows) // k)
    return create_small_dataframe(
        vectors.sparkSession, sampled.schema, *zip(*rows, strict=True)
    )


def sample_distinct(
    vectors: DataFrame, size: int, far_from: ClusterCentres | None = None
) -> np.ndarray:
    """Sample up to ``size`` distinct vectors; duplicates count once.

    With ``far_from``, each vector is weighted by its squared distance to the nearest of those
    centres, so that small distant clusters are found and existing centres are never sampled.
    """

    def compute_weights(features: np.ndarray) -> list[np.ndarray]:
        return [
            (
                np.ones(len(features))
                if far_from is None
                else far_from.nearest(features)[1] ** 2
            )
        ]

    return sample_distinct_sets(vectors, [size], compute_weights)[0]


def sample_distinct_sets(
    vectors: DataFrame,
    sizes: Sequence[int],
    weight_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    seed: int = SEED,
) -> list[np.ndarray]:
    """Draw one independent weighted sample of distinct vectors per size, in a single pass.

    ``weight_fn`` returns the weights of a batch of vectors for each sample; weight 0 excludes one.
    """

    def select_top(
        draw_no: int, hashes: np.ndarray, priorities: np.ndarray
    ) -> np.ndarray:
        _, distinct = np.unique(hashes, return_index=True)
        return distinct[
            np.argsort(priorities[distinct], kind="stable")[: sizes[draw_no]]
        ]

    def sample_batch(hashes: np.ndarray, features: np.ndarray) -> _Candidates:
        samples = []
        for draw_no, weights in enumerate(weight_fn(features)):
            rows = np.flatnonzero(weights)
            row_hashes = hashes[rows, draw_no]
            priorities = (row_hashes / 2.0**64 + 0.5) / weights[rows]
            top = select_top(draw_no, row_hashes, priorities)
            columns = (
                np.full(len(top), draw_no),
                row_hashes[top],
                priorities[top],
                features[rows[top]],
            )
            samples.append(_Candidates(*columns))
        return _Candidates.concat(samples)

    def merge_samples(candidates: _Candidates) -> _Candidates:
        selected = [
            rows[
                select_top(
                    candidates.draw_no[rows[0]],
                    candidates.ticket[rows],
                    candidates.priority[rows],
                )
            ]
            for rows in groups(candidates.draw_no)
        ]
        return candidates.take(np.concatenate(selected)) if selected else candidates

    hash_exprs = ", ".join(
        f"xxhash64(content, {seed}, {draw_no})" for draw_no in range(len(sizes))
    )
    hashed = vectors.withColumn("content", F.xxhash64("features"))
    keyed = hashed.selectExpr(f"array({hash_exprs}) AS tickets", "features")
    sampled = _Candidates.aggregate(keyed, sample_batch, merge_samples, sum(sizes))
    return [
        sampled.features[sampled.draw_no == draw_no] for draw_no in range(len(sizes))
    ]
