"""Item-based collaborative filtering: predict from a user's own ratings of similar movies."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltone import settings
from reeltone.functions.geometry import to_numpy
from reeltone.functions.numeric import total
from reeltone.functions.ratings import percentage_error, weighted_mean
from reeltone.functions.runs import (
    flatten_lists,
    list_lengths,
    lookup_indices,
    encode_rows,
)
from reeltone.operators.parcels import (
    BUCKET_COLUMN,
    PackedRows,
    Parcels,
    choose_bucket_count,
    hash_bucket,
)
from reeltone.operators.recommend import similarity
from reeltone.operators.recommend.catalog import filter_to_modelled_movies
from reeltone.operators.recommend.histories import (
    CO_RATINGS_PER_ROW,
    MOVIE_PAIR_KEY,
    UserHistories,
)
from reeltone.operators.recommend.ratings import RATING_KEY
from reeltone.operators.skew import (
    SkewSplit,
    SkewAwareLookup,
    find_hot_keys,
    find_hot_keys_from_counts,
)
from reeltone.sources.scratch import materialize
from reeltone.sources.store import OutputStore

NO_PREDICTION = 0.0
LINK_KEY = ["movie_id", "neighbor_id"]
# Minimum number of common raters for a pair to have a similarity.
MIN_COMMON_RATERS = 2
# Estimated size of a pair's two ids, and target size of the pairs saved in each output file.
PAIR_BYTES = 32
FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class NeighborLinks:
    """Movie pairs in both directions, as a ``table`` and ``packed`` into buckets by ``movie_id``.

    Each target is shuffled to its movie's bucket with the user's history still packed in one row.
    This avoids shuffling a row per candidate, as most candidates are not neighbours.
    """

    table: DataFrame
    packed: Parcels

    @classmethod
    def of(cls, table: DataFrame, histories: UserHistories) -> NeighborLinks:
        """Build the links lazily.

        The bucket count is based on the co-rating count, since links and candidates scale with it.
        """
        n_buckets = choose_bucket_count(
            table.sparkSession, histories.n_co_ratings, len(LINK_KEY)
        )
        table = table.select(*LINK_KEY, *table.drop(*LINK_KEY).columns)
        return cls(table, Parcels.of(table, LINK_KEY, n_buckets))

    def matching(self, histories: UserHistories, targets: DataFrame) -> DataFrame:
        """Return the inner join of ``histories.beside(targets)`` and the links."""
        target_blocks = materialize(
            histories.with_blocks(targets.dropna(subset=RATING_KEY)).drop("block")
        )
        load = F.sum(1 + F.size("rated.movie_id") / CO_RATINGS_PER_ROW).alias("n_rows")
        hot_keys = find_hot_keys_from_counts(
            target_blocks.groupBy("movie_id").agg(load), ["movie_id"]
        )
        skew_split = SkewSplit.split(target_blocks, ["movie_id"], hot_keys)
        probe_rows = skew_split.ordinary.select(
            *targets.columns,
            F.col("rated.movie_id").alias("neighbor_ids"),
            F.col("rated.stars").alias("neighbor_stars"),
            hash_bucket("movie_id", self.packed.n_buckets).alias(BUCKET_COLUMN),
        )
        fields = [
            *probe_rows.select(*targets.columns).schema,
            *self.table.drop("movie_id").schema,
        ]
        schema = StructType(fields).add("neighbor_stars", "byte")
        # A user's targets share the same history, which compresses best in adjacent rows.
        packed = PackedRows.of(
            probe_rows, self.packed.n_buckets, RATING_KEY, [*RATING_KEY, "neighbor_ids"]
        )
        matched = self.packed.meet(packed, _match_ratings_to_links, schema)
        if hot_keys is None:
            return matched
        hot_links = SkewAwareLookup.computed(
            self.table.join(hot_keys, "movie_id", "left_semi"), *LINK_KEY
        )
        return matched.unionByName(
            hot_links.attach(histories.one_by_one(skew_split.hot))
        )


@dataclass(frozen=True)
class NeighborModel:
    """The users' ratings of modelled movies, and the movie pairs with a positive similarity.

    A *target* is a row with ``user_id`` and ``movie_id``; targets must not contain duplicate rows.
    Its neighbours are all other movies rated by the user that are similar to the target movie.
    """

    histories: UserHistories
    pairs: SkewAwareLookup
    links: NeighborLinks

    @classmethod
    def of(cls, histories: UserHistories, pairs: SkewAwareLookup) -> NeighborModel:
        return cls(
            histories,
            pairs,
            NeighborLinks.of(similarity.both_directions(pairs.table), histories),
        )

    @classmethod
    def fit(cls, ratings: DataFrame, movies: DataFrame) -> NeighborModel:
        histories = similarity.pack_ratings(filter_to_modelled_movies(ratings, movies))
        pairs = similarity.from_moments(
            similarity.pair_moments(histories, MIN_COMMON_RATERS)
        )
        return cls.of(
            histories,
            SkewAwareLookup.computed(similarity.positive(pairs), *MOVIE_PAIR_KEY),
        )

    @staticmethod
    def is_saved_in(store: OutputStore) -> bool:
        return store.table("model_pairs").exists()

    @classmethod
    def load(cls, store: OutputStore) -> NeighborModel:
        """Load the latest model version from ``store``."""
        version = store.table("model_pairs").latest()
        return cls.of(
            UserHistories.stored(store.table("model_histories").read(version)),
            SkewAwareLookup.stored(
                store.table("model_pairs").read(version), *MOVIE_PAIR_KEY
            ),
        )

    def save(self, store: OutputStore) -> None:
        """Write both tables under one version. The pairs are written last to mark it complete."""
        version = store.table("model_histories").next_version()
        store.table("model_histories").write(self.histories.blocks.table, version)
        # Each of the many partitions holds few pairs after filtering; coalesce to avoid small files.
        n_files = max(
            settings.get_core_count(store.spark), self.pairs.n_bytes // FILE_BYTES
        )
        store.table("model_pairs").write(self.pairs.table.coalesce(n_files), version)

    def preview(self, limit: int = 10) -> list[Row]:
        """Return the ``limit`` most similar pairs, which may include non-positive similarities."""
        top_rows = similarity.top_pairs(self.pairs.table, limit).collect()
        if len(top_rows) == limit:
            return top_rows
        all_pairs = similarity.from_moments(similarity.pair_moments(self.histories))
        return similarity.top_pairs(all_pairs, limit).collect()

    def narrowed_to(self, targets: DataFrame) -> NeighborModel:
        """Prune the model to the rows that ``targets`` need. A large batch keeps all pairs."""
        blocks = self.histories.blocks
        if blocks.is_small() and self.pairs.is_small():
            return self
        histories = replace(
            self.histories, blocks=blocks.narrowed_to(targets.select("user_id"))
        )
        target_keys = targets.select(*RATING_KEY).distinct()
        if self.pairs.is_small() or not _can_broadcast_candidates(
            histories, target_keys
        ):
            return replace(self, histories=histories)
        candidate_keys = _candidate_pairs(histories, target_keys).select(
            *MOVIE_PAIR_KEY
        )
        return self.of(histories, self.pairs.narrowed_to(candidate_keys))

    def neighbors(
        self,
        targets: DataFrame,
        lower_ids_only: bool = False,
        features: SkewAwareLookup | None = None,
    ) -> DataFrame:
        """Return one row per target and neighbour.

        Each row has the target's columns, ``neighbor_id``, ``neighbor_rating``, ``n_common`` and
        ``similarity``. ``features`` is an optional lookup of numeric columns, joined on
        ``neighbor_id``.
        """
        feature_columns = (
            [] if features is None else features.table.drop("neighbor_id").columns
        )
        links = self.links
        is_lower_id = F.col("neighbor_id") < F.col("movie_id")
        if lower_ids_only:
            links = NeighborLinks.of(links.table.filter(is_lower_id), self.histories)
        if self.pairs.is_small():
            matched = self.pairs.attach(_candidate_pairs(self.histories, targets))
        elif features is None or features.is_small():
            matched = links.matching(self.histories, targets)
        else:
            # Join the features first; a later join would shuffle each target's neighbours across
            # all partitions.
            links = NeighborLinks.of(features.attach(links.table), self.histories)
            features = None
            matched = links.matching(self.histories, targets)
        if features is not None:
            matched = features.attach(matched)
        if lower_ids_only:
            matched = matched.filter(is_lower_id)
        rating = (F.col("neighbor_stars") / 2).alias("neighbor_rating")
        neighbor_columns = ["neighbor_id", rating, "n_common", "similarity"]
        return matched.select(*targets.columns, *neighbor_columns, *feature_columns)

    def predict(
        self,
        targets: DataFrame,
        lower_ids_only: bool = False,
        fallback: float = NO_PREDICTION,
    ) -> DataFrame:
        """Add ``n_neighbors`` and ``prediction``, the similarity-weighted mean neighbour rating.

        A target without neighbours, such as one with a null or unknown id, gets ``fallback``.
        """
        neighbors = self.neighbors(targets, lower_ids_only)
        return predict_weighted_mean(neighbors, targets, "neighbor_rating", fallback)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but allows duplicates and predicts each distinct pair once."""
        predictions = SkewAwareLookup.computed(
            self.predict(requests.select(*RATING_KEY).dropna().distinct()), *RATING_KEY
        )
        return (
            predictions.attach(requests, "left")
            .select(*requests.columns, "n_neighbors", "prediction")
            .fillna({"n_neighbors": 0, "prediction": NO_PREDICTION})
        )

    def score(self, ratings: DataFrame, lower_ids_only: bool = False) -> DataFrame:
        """Predict known ratings, add each prediction's ``pct_error``, and checkpoint the result."""
        error = percentage_error(F.col("rating"), F.col("prediction"))
        return materialize(
            self.predict(ratings, lower_ids_only).withColumn("pct_error", error)
        )

    def explain(self, requests: DataFrame) -> DataFrame:
        """Return the neighbours of each requested pair, with their ``weight`` in its prediction."""
        columns = [*RATING_KEY, "neighbor_id", "similarity", "neighbor_rating"]
        targets = requests.select(*RATING_KEY).dropna().distinct()
        neighbors = materialize(self.neighbors(targets).select(*columns))
        skew_split = SkewSplit.split(
            neighbors, RATING_KEY, find_hot_keys(neighbors, RATING_KEY)
        )
        with_totals = skew_split.with_totals(total=F.sum("similarity"))
        return with_totals.select(
            *columns, (F.col("similarity") / F.col("total")).alias("weight")
        )


def predict_weighted_mean(
    neighbors: DataFrame, targets: DataFrame, value_column: str, fallback: float
) -> DataFrame:
    """Add ``n_neighbors`` and ``prediction``, the similarity-weighted mean of ``value_column``."""
    prediction = F.coalesce(weighted_mean(value_column, "similarity"), F.lit(fallback))
    return (
        neighbors.unionByName(targets, allowMissingColumns=True)
        .groupBy(*targets.columns)
        .agg(F.count("similarity").alias("n_neighbors"), prediction.alias("prediction"))
    )


def _candidate_pairs(histories: UserHistories, targets: DataFrame) -> DataFrame:
    movie_id = F.col("movie_id")
    neighbor_id = F.col("neighbor_id")
    pair_columns = {
        "movie_a": F.least(movie_id, neighbor_id),
        "movie_b": F.greatest(movie_id, neighbor_id),
    }
    return (
        histories.beside(targets)
        .filter(neighbor_id != movie_id)
        .withColumns(pair_columns)
    )


def _can_broadcast_candidates(histories: UserHistories, targets: DataFrame) -> bool:
    """Return whether the candidate pairs for ``targets`` are few enough to broadcast."""
    spark = targets.sparkSession
    ((n_candidates,),) = (
        histories.with_blocks(targets).agg(total(F.size("rated.stars"))).collect()
    )
    max_candidates = min(
        settings.TASK_ROWS.get(spark),
        settings.get_broadcast_threshold(spark) / PAIR_BYTES,
    )
    return n_candidates <= max_candidates


def _match_ratings_to_links(
    visitors: pa.Table, movies: np.ndarray, neighbors: np.ndarray, *values: np.ndarray
) -> list:
    """Return the target columns, link columns and stars of each rating that matches a link."""
    rated_ids = flatten_lists(visitors["neighbor_ids"])
    stars = flatten_lists(visitors["neighbor_stars"])
    target_idx = np.repeat(
        np.arange(len(visitors)), list_lengths(visitors["neighbor_ids"])
    )
    target_movie_ids = to_numpy(visitors["movie_id"])[target_idx]
    join_keys = encode_rows(
        np.append(movies, target_movie_ids), np.append(neighbors, rated_ids)
    )
    link_idx = lookup_indices(join_keys[len(movies) :], join_keys[: len(movies)])
    is_matched = link_idx >= 0
    targets = visitors.drop_columns(["neighbor_ids", "neighbor_stars"]).take(
        target_idx[is_matched]
    )
    link_columns = (column[link_idx[is_matched]] for column in (neighbors, *values))
    return [*targets.columns, *link_columns, stars[is_matched]]
