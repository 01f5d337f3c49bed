"""Baseline model of user and movie biases: their rating offsets from the global mean."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.numeric import zero_if_tiny
from reeltone.functions.ratings import clip_to_scale
from reeltone.operators.recommend.ratings import overall_mean
from reeltone.operators.skew import SkewSplit, SkewAwareLookup, find_hot_keys
from reeltone.sources.scratch import cached


@dataclass(frozen=True)
class BiasModel:
    """The global mean (None if there are no ratings) and ``user_bias`` and ``movie_bias`` lookups."""

    mean: float | None
    users: SkewAwareLookup
    movies: SkewAwareLookup

    @classmethod
    def fit(
        cls, ratings: DataFrame, iterations: int = 10, damping: float = 5.0
    ) -> BiasModel:
        """Alternately solve for movie biases and user biases, for ``iterations`` rounds.

        ``damping`` acts as that many extra ratings at the mean, which shrinks the biases of
        users and movies with few ratings toward zero.

        Ratings are partitioned by user once. Each iteration computes user biases within those
        partitions and feeds them into the movie aggregation, so only per-movie partial sums are
        shuffled.
        """
        mean = overall_mean(ratings)
        deviation = F.col("rating") - F.lit(mean).cast("double")

        def compute_movie_biases(df: DataFrame) -> SkewAwareLookup:
            bias = F.sum(deviation - F.col("user_bias")) / (F.count("*") + damping)
            biases = df.groupBy("movie_id").agg(bias.alias("movie_bias"))
            return SkewAwareLookup.computed(biases, "movie_id")

        def with_user_bias(split: SkewSplit) -> DataFrame:
            totals = split.with_totals(
                rest=F.sum(deviation - F.col("movie_bias")), n=F.count("*")
            )
            return totals.withColumn(
                "user_bias", F.col("rest") / (F.col("n") + damping)
            )

        by_user = SkewSplit.split(
            ratings, ["user_id"], find_hot_keys(ratings, ["user_id"])
        )
        partitioned = by_user.ordinary.repartition("user_id").sortWithinPartitions(
            "user_id"
        )
        with cached(partitioned) as cached_df:
            by_user = replace(by_user, ordinary=cached_df)
            ratings_with_bias = ratings.withColumn("user_bias", F.lit(0.0))
            for _ in range(iterations):
                movie_biases = compute_movie_biases(ratings_with_bias)
                ratings_with_bias = with_user_bias(by_user.map(movie_biases.attach))
            user_biases = ratings_with_bias.groupBy("user_id").agg(
                F.max("user_bias").alias("user_bias")
            )
            return cls(
                mean, SkewAwareLookup.computed(user_biases, "user_id"), movie_biases
            )

    def with_baseline(self, targets: DataFrame) -> DataFrame:
        """Add both biases (0 for unseen IDs) and ``baseline``, the global mean plus both biases."""
        bias_cols = ("user_bias", "movie_bias")
        joined = self.movies.attach(self.users.attach(targets, "left"), "left").select(
            *targets.columns,
            *(
                zero_if_tiny(F.coalesce(name, F.lit(0.0))).alias(name)
                for name in bias_cols
            ),
        )
        mean = F.lit(self.mean).cast("double")
        return joined.withColumn(
            "baseline", mean + F.col("user_bias") + F.col("movie_bias")
        )

    def predict(self, targets: DataFrame) -> DataFrame:
        """Add both biases and ``prediction``, the baseline clipped to the rating scale."""
        prediction = clip_to_scale(F.col("baseline"))
        return (
            self.with_baseline(targets)
            .withColumn("prediction", prediction)
            .drop("baseline")
        )
