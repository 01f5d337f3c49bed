"""Evaluate the predictor on a caller-supplied holdout table.

Removing a holdout row from the rating log does not remove its user-movie pair: the user may have
rated the same movie at another time. This causes data leakage, since that other rating contributes
to the similarities used to predict the holdout row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.ratings import (
    to_half_stars,
    is_valid_rating,
    percentage_error,
    root_mean_square,
)
from reeltone.operators.difference import SetDifference
from reeltone.operators.packed_groups import max_and_sum_by_key
from reeltone.operators.recommend.neighbors import NO_PREDICTION, NeighborModel
from reeltone.operators.recommend.ratings import RATING_KEY, RECENCY_ORDER
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import materialize
from reeltone.sources.tables import SCHEMAS, conform_to_schema


@dataclass(frozen=True)
class HoldoutTableSplit:
    """A rating log minus a holdout table, matching rows on user, movie, rating and timestamp."""

    difference: SetDifference
    _pairs: DataFrame

    @classmethod
    def of(
        cls, log: DataFrame, holdout: DataFrame, seal_leaks: bool = False
    ) -> HoldoutTableSplit:
        """Split ``log``; ``seal_leaks`` excludes every rating of a held-out pair from training.

        Both tables may contain duplicates and nulls, and have their columns in any order.
        """
        difference = SetDifference.of(
            *(conform_to_schema(df, SCHEMAS["ratings"]) for df in (log, holdout))
        )
        half_stars = to_half_stars(F.col("rating"))
        remaining = _filter_valid_ratings(difference.remaining()).withColumns(
            {"rating": half_stars, "n_rows": F.lit(0)}
        )
        holdout_keys = _filter_valid_ratings(
            difference.removals("was_stored")
        ).selectExpr(*RATING_KEY, "1L AS n_rows")
        # Holdout rows have a null timestamp and rating here, so any remaining row ranks as newer.
        combined = remaining.unionByName(holdout_keys, allowMissingColumns=True).dropna(
            subset=RATING_KEY
        )
        latest_rating = F.col("rating") / 2
        train_rating = (
            F.when(F.col("n_rows") == 0, latest_rating) if seal_leaks else latest_rating
        )
        pairs = max_and_sum_by_key(combined, RATING_KEY, RECENCY_ORDER)
        pairs = pairs.select(*RATING_KEY, train_rating.alias("trains"), "n_rows")
        return cls(difference, materialize(pairs))

    def visible(self) -> DataFrame:
        """Return the distinct log rows that match no holdout row, including invalid ones."""
        return self.difference.remaining()

    def train(self) -> DataFrame:
        """Return the training set: the latest rating of each pair among the remaining rows."""
        return self._pairs.filter(F.isnotnull("trains")).selectExpr(
            *RATING_KEY, "trains AS rating"
        )

    def score(self, model: NeighborModel) -> DataFrame:
        """Return each distinct, valid holdout row with its prediction and error.

        ``was_stored`` flags rows that match a log row, and ``leaks`` flags rows whose pair is in
        the training set. Each pair is predicted once, however many holdout rows share it. A row
        with a null id has no neighbours.
        """
        is_leaked = F.isnotnull("trains").alias("leaks")
        targets = self._pairs.filter(F.col("n_rows") > 0).select(
            *RATING_KEY, "n_rows", is_leaked
        )
        held_out = _filter_valid_ratings(self.difference.removals("was_stored"))
        return materialize(
            SkewAwareLookup.counted(model.predict(targets), *RATING_KEY)
            .attach(held_out, "left")
            .select(*held_out.columns, "leaks", "n_neighbors", "prediction")
            .fillna({"leaks": False, "n_neighbors": 0, "prediction": NO_PREDICTION})
            .withColumn(
                "pct_error", percentage_error(F.col("rating"), F.col("prediction"))
            )
        )


def accuracy_by_leakage(scored: DataFrame) -> DataFrame:
    """Compute row count and RMSE per ``was_stored`` and ``leaks``, for all and for covered rows.

    A row is covered if it has at least one neighbour.
    """
    error = F.col("rating") - F.col("prediction")
    is_covered = F.col("n_neighbors") > 0
    return scored.groupBy("was_stored", "leaks").agg(
        F.count("*").alias("n"),
        F.count_if(is_covered).alias("n_covered"),
        root_mean_square(error).alias("rmse"),
        root_mean_square(F.when(is_covered, error)).alias("rmse_covered"),
    )


def _filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(is_valid_rating(F.col("rating")))
