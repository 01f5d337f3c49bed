"""Streaming jobs that maintain rating aggregates and serve prediction requests.

These jobs accept arbitrarily late data, so they use no watermark. They track processed rows in
Spark's keyed state or in a stored table, and each batch looks up only its own keys.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.numeric import epoch_day, total
from reeltone.functions.ratings import is_valid_rating
from reeltone.operators.recommend.catalog import modelled_movies
from reeltone.operators.recommend.neighbors import NeighborModel
from reeltone.operators.recommend.ratings import (
    RATING_KEY,
    RECENCY_ORDER,
    current_ratings,
)
from reeltone.operators.skew import SkewAwareLookup, estimate_row_bytes
from reeltone.sources.rating_csv import extract_ratings
from reeltone.sources.runs import live_runs, runs_to_merge
from reeltone.sources.scratch import cached
from reeltone.sources.store import OutputStore
from reeltone.sources.tables import SCHEMAS
from reeltone.streaming.job import StreamJob
from reeltone.streaming.totals import RunningTotals

logger = logging.getLogger(__name__)

# Stored ratings are sorted by hash bucket, so a small batch can skip most Parquet pages.
PAIR_BUCKETS = 4096


class MovieMeansStream(StreamJob):
    """Maintains each movie's mean rating, where a newer rating replaces the user's earlier one.

    Each batch looks up previous ratings in the ``current_ratings`` log, appends the new and
    updated ones to it, and upserts only the deltas into ``movie_totals``. Keyed state is not
    sufficient: it emits the new value for a (user, movie) pair, but not the previous one.
    """

    SCHEMA = SCHEMAS["ratings"]

    def __init__(self, store: OutputStore, inbox: str | None = None):
        super().__init__(store, inbox)
        self._ratings = store.table("current_ratings", f"{self.SCHEMA}, bucket int")
        schema = "movie_id bigint, n_ratings bigint, stars double, last_rated_at bigint"
        self._totals = RunningTotals(store, "movie_totals", schema, last_rated_at=F.max)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_valid_rating(F.col("rating")))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_batch_ids = range(batch_id)
        with cached(
            _find_rating_updates(
                batch_df, self._known(batch_df, live_runs(prior_batch_ids))
            )
        ) as updates:
            run_df = updates.select(*RATING_KEY, "current.*")
            if runs_to_compact := runs_to_merge(prior_batch_ids):
                stored_df = self._ratings.read_all(runs_to_compact).drop("bucket")
                run_df = current_ratings(run_df.unionByName(stored_df))
            bucketed_df = run_df.withColumn(
                "bucket", _pair_bucket()
            ).sortWithinPartitions("bucket")
            self._ratings.write(bucketed_df, batch_id)
            deltas = updates.selectExpr(
                "movie_id",
                "bigint(previous IS NULL) AS n_ratings",
                "current.rating - coalesce(previous.rating, 0) AS stars",
                "current.rated_at AS last_rated_at",
            )
            self._totals.add(deltas, batch_id)

    def means(self, movies: DataFrame) -> DataFrame:
        """Return the rating count, mean and last rating time for each rated, modelled movie."""
        totals = self._totals.read().join(
            modelled_movies(movies), "movie_id", "left_semi"
        )
        mean = (F.col("stars") / F.col("n_ratings")).alias("mean_rating")
        return totals.select("movie_id", "n_ratings", mean, "last_rated_at")

    def _known(self, batch_df: DataFrame, runs: list[int]) -> DataFrame:
        """Read the stored ratings for the keys in ``batch_df``, or a superset if it is very large."""
        stored_df = self._ratings.read_all(runs)
        keys_df = batch_df.select(*RATING_KEY)
        if not runs:
            return stored_df
        n_bytes, buckets = keys_df.agg(
            total(estimate_row_bytes(keys_df)), F.collect_set(_pair_bucket())
        ).first()
        if len(buckets) < PAIR_BUCKETS:
            stored_df = stored_df.filter(
                f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
        key_lookup = SkewAwareLookup(keys_df, tuple(RATING_KEY), n_bytes)
        return (
            key_lookup.attach(stored_df, "left_semi")
            if key_lookup.is_small()
            else stored_df
        )


def _pair_bucket() -> Column:
    return F.pmod(F.xxhash64(*RATING_KEY), F.lit(PAIR_BUCKETS)).cast("int")


def _find_rating_updates(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the new or updated keys with their ``current`` rating and ``previous`` one, if any."""
    current_df, previous_df = (
        ratings.select(*RATING_KEY, F.struct(*RECENCY_ORDER).alias(name))
        for ratings, name in ((incoming_df, "current"), (stored_df, "previous"))
    )
    return (
        current_df.unionByName(previous_df, allowMissingColumns=True)
        .groupBy(*RATING_KEY)
        .agg(F.max("current").alias("current"), F.max("previous").alias("previous"))
        .filter("previous IS NULL OR current > previous")
    )


class ModelStream(StreamJob):
    """Base class for jobs that score every batch against the same stored model.

    A backfill caches the model's packed links, so they are shuffled once rather than for every
    large batch. To get the same effect with :meth:`start`, cache ``model.links.packed.table``.
    """

    def __init__(
        self, store: OutputStore, model: NeighborModel, inbox: str | None = None
    ):
        super().__init__(store, inbox)
        self.model = model

    def backfill(self, df: DataFrame, delivery: Column | None = None) -> None:
        with cached(self.model.links.packed.table):
            super().backfill(df, delivery)


class PredictionStream(ModelStream):
    """Deduplicates requests by ``request_id`` and scores each one once with a stored model."""

    SCHEMA = SCHEMAS["score_requests"]

    def __init__(
        self, store: OutputStore, model: NeighborModel, inbox: str | None = None
    ):
        super().__init__(store, model, inbox)
        self._answers = store.table(
            "answers", f"{self.SCHEMA}, n_neighbors bigint, prediction double"
        )
        self._rejected = store.table("rejected_requests", self.SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["request_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.isnotnull("user_id") & F.isnotnull("movie_id")
        with cached(batch_df) as requests:
            # Counting reads every partition, so Spark commits its state even in a replay.
            logger.info("batch %d has %d new requests", batch_id, requests.count())
            self._rejected.write(requests.filter(~is_valid), batch_id)
            valid_df = requests.filter(is_valid)
            self._answers.write(
                self.model.narrowed_to(valid_df).answer(valid_df), batch_id
            )

    def answers(self) -> DataFrame:
        return self._answers.read_all()

    def rejected(self) -> DataFrame:
        """Return the requests with a null ``user_id`` or ``movie_id``."""
        return self._rejected.read_all()


class ErrorMonitorStream(ModelStream):
    """Scores incoming rating lines against a stored model and tracks its daily prediction error."""

    SCHEMA = SCHEMAS["rating_lines"]

    def __init__(
        self, store: OutputStore, model: NeighborModel, inbox: str | None = None
    ):
        super().__init__(store, model, inbox)
        schema = "day_no bigint, n bigint, n_covered bigint, squared_error double"
        self._days = RunningTotals(store, "daily_errors", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_ratings(stream).dropDuplicates()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as ratings:
            logger.info("batch %d has %d new ratings", batch_id, ratings.count())
            errors = (
                self.model.narrowed_to(ratings)
                .predict(ratings)
                .select(
                    epoch_day(F.col("rated_at")).alias("day_no"),
                    F.lit(1).alias("n"),
                    (F.col("n_neighbors") > 0).cast("int").alias("n_covered"),
                    F.pow(F.col("rating") - F.col("prediction"), 2).alias(
                        "squared_error"
                    ),
                )
            )
            self._days.add(errors, batch_id)

    def daily_errors(self) -> DataFrame:
        """Return counts of all ratings and those with a neighbor, and overall RMSE, per UTC day."""
        rmse = F.sqrt(F.col("squared_error") / F.col("n")).alias("rmse")
        return self._days.read().select("day_no", "n", "n_covered", rmse)
