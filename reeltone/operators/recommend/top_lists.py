"""Per-user top-N recommendations of movies that the user has not rated."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions import runs
from reeltone.functions.geometry import to_numpy
from reeltone.functions.numeric import RANK_DECIMALS, rounded_sort_key, total
from reeltone.operators.ordering import top_n_per_group
from reeltone.operators.recommend import similarity
from reeltone.operators.recommend.audiences import Audiences
from reeltone.operators.recommend.ratings import RATING_KEY
from reeltone.operators.skew import SkewSplit, SkewAwareLookup, find_hot_keys
from reeltone.sources.scratch import materialize

LINKS_PER_MOVIE = 20
MIN_LINK_SUPPORT = 5
MIN_LIKED_RATING = 4.0
LISTS_SCHEMA = "user_id bigint, rank int, movie_id bigint, score double, n_links bigint"
# Number of ratings expanded into candidates per batch.
SLICE_ROWS = 8192


def build_movie_links(
    ratings: DataFrame, size: int = LINKS_PER_MOVIE, min_common: int = MIN_LINK_SUPPORT
) -> DataFrame:
    """Return each movie's top ``size`` neighbours with enough co-ratings, as parallel arrays."""
    pairs = similarity.positive(similarity.similarities(ratings, min_common))
    order = [similarity.most_similar_first(), "neighbor_id"]
    return (
        top_n_per_group(similarity.both_directions(pairs), ["movie_id"], order, size)
        .groupBy("movie_id")
        .agg(F.collect_list(F.struct("neighbor_id", "similarity")).alias("links"))
        .select(
            "movie_id",
            F.col("links.neighbor_id").alias("linked_ids"),
            F.col("links.similarity").alias("similarities"),
        )
    )


def recommend(ratings: DataFrame, links: DataFrame, size: int = 10) -> DataFrame:
    """Return each user's top ``size`` unrated movies among the neighbours of their rated movies.

    ``score`` is the similarity-weighted mean rating of the ``n_links`` rated movies that link to
    the candidate. A movie's links are sent once to each audience (block of users) that rated it,
    where candidates are scored and ranked in memory. Only users with too many ratings for one
    task, and ratings with a null ``user_id``, fall back to a join.
    """
    ((n_ratings, n_with_id),) = ratings.agg(F.count("*"), F.count("user_id")).collect()
    link_lookup = SkewAwareLookup.computed(links, "movie_id")
    user_split = SkewSplit.split(
        ratings, ["user_id"], find_hot_keys(ratings, ["user_id"])
    )
    audiences = Audiences.of(user_split.ordinary, "rating", n_ratings)
    recs = audiences.meet(
        link_lookup.table, partial(_recommend_in_memory, size), LISTS_SCHEMA
    )
    if user_split.hot is not None:
        recs = recs.union(_recommend_by_join(user_split.hot, link_lookup, size))
    if n_with_id < n_ratings:
        recs = recs.union(
            _recommend_by_join(ratings.filter(F.isnull("user_id")), link_lookup, size)
        )
    return recs


def _recommend_in_memory(
    size: int,
    links: pa.Table,
    users: np.ndarray,
    movies: np.ndarray,
    ratings: np.ndarray,
) -> list[pa.ChunkedArray]:
    linked_ids, similarities = map(
        runs.flatten_lists, (links["linked_ids"], links["similarities"])
    )
    # Movies without links map to a trailing sentinel entry of length zero.
    lengths = np.append(runs.list_lengths(links["linked_ids"]), 0)
    offsets = np.cumsum(lengths) - lengths
    batches = []
    movie_idx = runs.lookup_indices(movies, to_numpy(links["movie_id"]))
    for rows in runs.iter_run_aligned_slices(users, SLICE_ROWS):
        user_ids, user_idx = np.unique(users[rows], return_inverse=True)
        counts = lengths[movie_idx[rows]]
        link_idx = runs.concat_ranges(offsets[movie_idx[rows]], counts)
        # Append each rated movie with a NaN similarity, which propagates to its sum and excludes it.
        user, rating = (
            np.append(np.repeat(arr, counts), arr) for arr in (user_idx, ratings[rows])
        )
        movie = np.append(linked_ids[link_idx], movies[rows])
        weight = np.append(similarities[link_idx], np.full(len(user_idx), np.nan))

        order, starts = runs.sort_into_runs(user, movie)
        sums = [
            np.add.reduceat(term[order], starts) for term in (weight * rating, weight)
        ]
        is_unrated = ~np.isnan(sums[1])
        score = np.divide(*sums)[is_unrated]
        candidate_idx = order[starts[is_unrated]]
        n_links = runs.run_lengths(starts, len(order))[is_unrated]
        user = user[candidate_idx]
        movie = movie[candidate_idx]

        score_key = np.rint(score * 10.0**RANK_DECIMALS).astype(np.int64)
        rank_order = np.argsort(runs.encode_rows(user, -score_key), kind="stable")
        rank = runs.concat_ranges(1, runs.run_lengths(runs.run_starts(user), len(user)))
        top = rank_order[rank <= size]
        batches.append(
            (
                user_ids[user[top]],
                rank[rank <= size],
                movie[top],
                score[top],
                n_links[top],
            )
        )
    return [pa.chunked_array(column) for column in zip(*batches, strict=True)]


def _recommend_by_join(
    ratings: DataFrame, links: SkewAwareLookup, size: int
) -> DataFrame:
    # Append the rated movie to its own links; its null similarity flags it for exclusion below.
    exploded = F.posexplode(
        F.array_append(F.coalesce("linked_ids", F.array()), F.col("movie_id"))
    )
    candidates = (
        links.attach(ratings, "left")
        .select(
            "user_id", "rating", "similarities", exploded.alias("place", "movie_id")
        )
        .withColumn("similarity", F.get("similarities", "place"))
        .groupBy(*RATING_KEY)
        .agg(
            (F.sum(F.col("similarity") * F.col("rating")) / F.sum("similarity")).alias(
                "score"
            ),
            F.count("*").alias("n_links"),
            F.bool_or(F.isnull("similarity")).alias("is_rated"),
        )
        .filter(~F.col("is_rated"))
    )
    order = [rounded_sort_key(F.col("score")).desc(), "movie_id"]
    ranked = top_n_per_group(candidates, ["user_id"], order, size)
    return ranked.select("user_id", "rank", "movie_id", "score", "n_links")


def compute_exposure(
    recs: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return ``n_ratings`` and ``n_lists`` per movie, with catalogue-wide exposure metrics.

    ``coverage`` is the fraction of movies recommended at least once, and ``gini`` is the Gini
    index of ``n_lists``. The index is computed from a histogram of the distinct counts, whose
    size is roughly the square root of the total number of recommendations.
    """
    tagged_dfs = [
        df.select("movie_id", F.lit(role).alias("role"))
        for role, df in (("movie", movies), ("rating", ratings), ("list", recs))
    ]
    movie_counts = materialize(
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("movie_id")
        .agg(
            *(
                F.count_if(F.col("role") == r).alias(f"n_{r}s")
                for r in ("rating", "list")
            )
        )
    )
    histogram = sorted(movie_counts.groupBy("n_lists").count().collect())
    n_movies = sum(count for _, count in histogram)
    n_below = 0
    gini_numerator = 0
    for n_lists, count in histogram:
        gini_numerator += n_lists * count * (2 * n_below + count - n_movies)
        n_below += count
    n_recs = sum(n_lists * count for n_lists, count in histogram)
    coverage = sum(count for n_lists, count in histogram if n_lists) / max(n_movies, 1)
    gini = gini_numerator / (n_movies * n_recs) if n_recs else None
    return movie_counts.withColumns(
        {"coverage": F.lit(coverage), "gini": F.lit(gini).cast("double")}
    )


def get_liked_pairs(
    ratings: DataFrame, min_rating: float = MIN_LIKED_RATING
) -> DataFrame:
    """Return the user-movie pairs rated at least ``min_rating``."""
    return ratings.filter(F.col("rating") >= min_rating).select(*RATING_KEY)


def compute_hit_rates(
    recs: DataFrame, liked_pairs: DataFrame, sizes: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Return, per list size, the hits in ``liked_pairs`` and the share of its users with a hit."""
    per_user = (
        liked_pairs.join(recs.hint("merge"), RATING_KEY, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_liked"),
            *(
                F.count_if(F.col("rank") <= size).alias(f"hits_{size}")
                for size in sizes
            ),
        )
    )
    results = (
        F.struct(
            F.lit(size).alias("list_size"),
            F.count("*").alias("n_users"),
            total("n_liked").alias("n_liked"),
            total(f"hits_{size}").alias("n_hits"),
            F.avg((F.col(f"hits_{size}") > 0).cast("int")).alias("hit_rate"),
        )
        for size in sizes
    )
    return per_user.agg(F.array(*results).alias("results")).select(F.inline("results"))
