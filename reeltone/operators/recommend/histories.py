"""User rating histories packed into arrays, to avoid shuffling individual pairs of ratings.

A user with m ratings contributes to m(m-1)/2 movie pairs. A self-join of the ratings would
shuffle each of those *co-ratings* as a separate row. Instead, each rating becomes one *stripe*:
its movie, plus packed arrays of the same user's movies with higher ids (the layout is from Lin
and Dyer, "Data-Intensive Text Processing with MapReduce").
Each task pre-aggregates the co-ratings in its stripes and shuffles the counts to their movie's
bucket in compressed batches, at about three bytes each. All counts for a pair reach the same task.
Stripes are generated in bucket order, so a task aggregates all of its co-ratings for a movie
together, and the batches stay large even though only a slice of the co-ratings is in memory.

Both kinds of skew are handled without capping any user's ratings:

* A long history is split into blocks of bounded size, and each pair of blocks is a unit of work.
* A hot movie with very many co-ratings is salted across several buckets by the partner movie's id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone import settings
from reeltone.functions.geometry import to_numpy
from reeltone.functions.numeric import total
from reeltone.functions.runs import (
    flatten_lists,
    list_lengths,
    hash_partition_ids,
    lookup_indices,
    concat_ranges,
    encode_rows,
    run_lengths,
    run_starts,
    sort_into_runs,
)
from reeltone.operators import parcels
from reeltone.operators.packed_groups import apply_to_groups
from reeltone.operators.parcels import BUCKET_COLUMN, Parcels
from reeltone.operators.recommend.ratings import RATING_KEY
from reeltone.operators.skew import (
    SkewAwareLookup,
    find_hot_keys_from_counts,
    estimate_oversized_keys,
    estimate_row_bytes,
)
from reeltone.sources.scratch import materialize_with_metrics

MOVIE_PAIR_KEY = ["movie_a", "movie_b"]
BLOCK_KEY = ("user_id", "block")
# Minimum number of bytes that a rating adds to the estimated size of its block.
RATING_BYTES = 16
# Number of packed co-ratings that cost a task about as much as one shuffled row.
CO_RATINGS_PER_ROW = 64


@dataclass(frozen=True)
class UserHistories:
    """Each user's rating history, stored as ``n_blocks`` rows (nearly always one).

    A block's ``rated`` struct holds parallel arrays sorted by movie: ``movie_id``, and one array
    for each *value* column of the input ratings.
    """

    blocks: SkewAwareLookup
    long_users: SkewAwareLookup
    n_blocks: int
    n_co_ratings: float

    @classmethod
    def pack(cls, ratings: DataFrame) -> UserHistories:
        """Pack a table with one row per user and movie; all other columns are value columns."""
        rows_per_block = settings.TILE_ROWS.get(ratings.sparkSession)
        long_users = SkewAwareLookup.computed(
            estimate_oversized_keys(ratings, ["user_id"], rows_per_block).toDF(
                "user_id", "n_blocks"
            ),
            "user_id",
        )
        columns = [
            "movie_id",
            *(name for name in ratings.columns if name not in RATING_KEY),
        ]
        block_id = F.pmod(F.xxhash64("movie_id"), F.col("n_blocks"))
        with_block_id = _with_block_count(ratings, long_users).withColumn(
            "block", block_id
        )
        arrays = F.struct(*(F.array(name).alias(name) for name in columns))
        schema = with_block_id.select(
            *BLOCK_KEY, "n_blocks", arrays.alias("rated")
        ).schema.toNullable()
        blocks = apply_to_groups(
            with_block_id, BLOCK_KEY, ["movie_id"], _build_blocks, schema
        )
        blocks, (n_bytes, *counts) = materialize_with_metrics(
            blocks, *_size_metrics(blocks)
        )
        return cls(SkewAwareLookup(blocks, BLOCK_KEY, n_bytes), long_users, *counts)

    @classmethod
    def stored(cls, blocks: DataFrame) -> UserHistories:
        """Rebuild histories from ``blocks`` that were saved to a table."""
        ((n_bytes, *counts),) = blocks.agg(*_size_metrics(blocks)).collect()
        long_users = (
            blocks.filter(F.col("n_blocks") > 1)
            .select("user_id", "n_blocks")
            .distinct()
        )
        return cls(
            SkewAwareLookup(blocks, BLOCK_KEY, n_bytes),
            SkewAwareLookup.computed(long_users, "user_id"),
            *counts,
        )

    @property
    def values(self) -> list[str]:
        return self.blocks.table.schema["rated"].dataType.names[1:]

    def beside(self, targets: DataFrame) -> DataFrame:
        """Join each target, a row with a ``user_id``, to every rating by that user.

        Adds ``neighbor_id`` and a ``neighbor_<value>`` for each value column. Targets are
        repartitioned before their blocks are exploded, so no single user overloads a task.
        """
        packed = self.with_blocks(targets).repartition(*targets.columns, "block")
        return self.one_by_one(packed.drop("block"))

    def with_blocks(self, targets: DataFrame) -> DataFrame:
        """Join each target to every ``block`` of its user, adding that block's ``rated`` struct."""
        block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias(
            "block"
        )
        target_blocks = _with_block_count(targets, self.long_users).select(
            *targets.columns, block_ids
        )
        return self.blocks.attach(target_blocks).select(*target_blocks.columns, "rated")

    def one_by_one(self, df: DataFrame) -> DataFrame:
        """Explode ``rated`` into one row per rating, with the same columns as :meth:`beside`."""
        exploded = df.select(
            "*", F.posexplode("rated.movie_id").alias("place", "neighbor_id")
        )
        return exploded.select(
            *df.drop("rated").columns,
            "neighbor_id",
            *(
                F.get(f"rated.{name}", "place").alias(f"neighbor_{name}")
                for name in self.values
            ),
        )

    def tallies(self) -> Parcels:
        """Count all co-ratings, bucketed so that all rows of a movie pair share one bucket.

        The columns are ``movie_a`` < ``movie_b``, the values of ``movie_a``, the values of
        ``movie_b``, and the number of co-ratings that the row represents.
        """
        spark = self.blocks.table.sparkSession
        value_columns = self.values
        values_per_row = 3 + 2 * max(1, len(value_columns))
        n_buckets = parcels.choose_bucket_count(
            spark, self.n_co_ratings, values_per_row
        )
        max_rows = parcels.max_rows_in_memory(spark, values_per_row)
        hot_keys = self.hot_movies()
        hot_keys = None if hot_keys is None else hot_keys.toArrow()

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tiles in parcels.coalesce_batches(
                batches, max_rows, lambda batch: len(batch[BUCKET_COLUMN].flatten())
            ):
                for base_bucket, n_parts, *columns in _iter_co_ratings(
                    tiles, value_columns, hot_keys, max_rows
                ):
                    yield _pack_with_counts(
                        (base_bucket + hash_partition_ids(columns[1], n_parts))
                        % n_buckets,
                        columns,
                    )

        tiles = self.blocks.table.select("rated", F.col("rated").alias("other_rated"))
        if not self.long_users.is_empty():
            tiles = tiles.union(self._tiles().select(*tiles.columns))
        buckets = F.transform(
            "rated.movie_id", lambda movie_id: parcels.hash_bucket(movie_id, n_buckets)
        )
        return Parcels.made_by(
            pack_partition, tiles.withColumn(BUCKET_COLUMN, buckets), n_buckets
        )

    def unpack(self, stripes: DataFrame) -> DataFrame:
        """Explode ``stripes`` into one row per co-rating."""
        exploded = stripes.select(
            "*", F.posexplode("partners").alias("place", "movie_b")
        )
        return exploded.select(
            "user_id",
            *MOVIE_PAIR_KEY,
            *(f"{name}_a" for name in self.values),
            *(
                F.get(f"partner_{name}", "place").alias(f"{name}_b")
                for name in self.values
            ),
        )

    def hot_movies(self, full_history: bool = False) -> DataFrame | None:
        """Find the movies whose stripes and co-ratings are too large for a single task."""
        blocks = self.blocks.table
        # A movie occurs at most once per block and is paired with each other rating at most once.
        max_load = (
            self.n_blocks + self.blocks.n_bytes / RATING_BYTES / CO_RATINGS_PER_ROW
        )
        if max_load <= settings.HOT_KEY_ROWS.get(blocks.sparkSession):
            return None
        block_size = F.size("rated.movie_id")
        partner_cost = F.col("n_blocks") / CO_RATINGS_PER_ROW
        load = (
            block_size * partner_cost
            if full_history
            else 1 + (block_size - F.col("place") - 1) * partner_cost
        )
        load_by_movie = (
            _explode_by_movie(blocks)
            .groupBy("movie_a")
            .agg(F.sum(load).alias("n_rows"))
        )
        return find_hot_keys_from_counts(load_by_movie, ["movie_a"])

    def stripes(
        self,
        movie_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        full_history: bool = False,
    ) -> DataFrame:
        """Build stripes only for the movies that pass ``movie_filter``.

        A stripe has ``user_id``, ``n_blocks``, ``movie_a`` and each ``<value>_a``, and the
        parallel arrays ``partners`` and ``partner_<value>``. With ``full_history``, a rating's
        stripes hold all of the user's movies, including the rated movie itself.
        """
        blocks = self.blocks.table
        offset = F.lit(0) if full_history else F.col("place") + 1
        within_blocks = self._cut_stripes(
            movie_filter(_explode_by_movie(blocks)), "rated", offset
        )
        if self.long_users.is_empty():
            return within_blocks

        # A movie's index in the merged blocks minus its index in its own block is the number of
        # lower ids in the other block.
        merged_ids = F.sort_array(F.concat("rated.movie_id", "other_rated.movie_id"))
        n_lower = (
            F.array_position("both", F.col("movie_a")).cast("int") - 1 - F.col("place")
        )
        tile_movies = movie_filter(
            _explode_by_movie(self._tiles().withColumn("both", merged_ids))
        )
        offset = F.lit(0) if full_history else n_lower
        return within_blocks.unionByName(
            self._cut_stripes(tile_movies, "other_rated", offset)
        )

    def _tiles(self) -> DataFrame:
        """Join each block of a long history to each of its other blocks, as ``other_rated``."""
        blocks = self.blocks.table
        join_keys = [*BLOCK_KEY, "other_block"]
        replicated = (
            blocks.withColumn(
                "other_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
            )
            .filter(F.col("block") != F.col("other_block"))
            .select(*join_keys, "rated", "n_blocks")
        )
        swapped = replicated.drop("n_blocks").toDF(
            "user_id", "other_block", "block", "other_rated"
        )
        n_cross_pairs = F.pow(F.size("rated.movie_id"), 2) * (F.col("n_blocks") - 1)
        ((n_rows,),) = blocks.agg(total(n_cross_pairs) / CO_RATINGS_PER_ROW).collect()
        n_partitions = settings.estimate_partitions(blocks.sparkSession, n_rows)
        return replicated.repartition(n_partitions, *join_keys).join(
            swapped.repartition(n_partitions, *join_keys).hint("merge"), join_keys
        )

    def _cut_stripes(
        self, movies: DataFrame, partner_column: str, offset: Column
    ) -> DataFrame:
        """Build a stripe per row of ``movies``, skipping the first ``offset`` partners."""

        def slice_partners(name: str) -> Column:
            return F.slice(
                f"{partner_column}.{name}",
                "start",
                F.size(f"{partner_column}.movie_id"),
            )

        return movies.withColumn("start", offset + 1).select(
            "user_id",
            "n_blocks",
            "movie_a",
            *(
                F.get(f"rated.{name}", "place").alias(f"{name}_a")
                for name in self.values
            ),
            slice_partners("movie_id").alias("partners"),
            *(slice_partners(name).alias(f"partner_{name}") for name in self.values),
        )


def with_buckets(
    stripes: DataFrame, hot_keys: DataFrame | None, n_buckets: int
) -> DataFrame:
    """Add each stripe's base bucket and ``n_parts``, the number of buckets its movie spans."""
    bucketed = stripes.withColumn(
        BUCKET_COLUMN, parcels.hash_bucket("movie_a", n_buckets)
    )
    if hot_keys is None:
        return bucketed.withColumn("n_parts", F.lit(1))
    n_parts = F.coalesce(F.col("n_parts").cast("int"), F.lit(1))
    return bucketed.join(hot_keys, "movie_a", "left").withColumn("n_parts", n_parts)


def count_partners(stripes: pa.RecordBatch) -> int:
    return len(stripes["partners"].flatten())


def _build_blocks(ratings: pa.Table, starts: np.ndarray) -> pa.Table:
    block_columns = [*BLOCK_KEY, "n_blocks"]
    offsets = np.append(starts, len(ratings))
    entries = ratings.drop_columns(block_columns)
    arrays = [
        pa.ListArray.from_arrays(offsets, column.combine_chunks())
        for column in entries.columns
    ]
    rated = pa.StructArray.from_arrays(arrays, entries.column_names)
    return ratings.select(block_columns).take(starts).append_column("rated", rated)


def _iter_co_ratings(
    tiles: pa.Table, value_columns: list[str], hot_keys: pa.Table | None, max_rows: int
) -> Iterator[list[np.ndarray]]:
    """Yield about ``max_rows`` co-ratings at a time, from stripes sorted by bucket and movie.

    The columns are the lower movie's base bucket and ``n_parts``, both movie ids, and their values.
    """
    left, right = (tiles[side].combine_chunks() for side in ("rated", "other_rated"))
    movie_ids, *left_values = (
        flatten_lists(left.field(name)) for name in ("movie_id", *value_columns)
    )
    partner_ids, *right_values = (
        flatten_lists(right.field(name)) for name in ("movie_id", *value_columns)
    )
    sizes = [list_lengths(side.field("movie_id")) for side in (left, right)]
    left_tile_idx, right_tile_idx = (
        np.repeat(np.arange(len(tiles)), size) for size in sizes
    )
    encoded_keys = encode_rows(
        np.append(left_tile_idx, right_tile_idx), np.append(movie_ids, partner_ids)
    )
    starts = np.searchsorted(
        encoded_keys[len(movie_ids) :], encoded_keys[: len(movie_ids)], "right"
    )
    lengths = np.cumsum(sizes[1])[left_tile_idx] - starts

    buckets = flatten_lists(tiles[BUCKET_COLUMN])
    n_parts = np.ones(len(movie_ids), np.int32)
    if hot_keys is not None:
        # Movies that are not hot get index -1, which selects the appended default of 1.
        hot_idx = lookup_indices(movie_ids, to_numpy(hot_keys["movie_a"]))
        n_parts[:] = np.append(to_numpy(hot_keys["n_parts"]), 1)[hot_idx]
    order = np.argsort(encode_rows(buckets, movie_ids))
    order = order[lengths[order] > 0]
    for stripes in np.split(order, run_starts(np.cumsum(lengths[order]) // max_rows))[
        1:
    ]:
        left_idx, right_idx = np.repeat(stripes, lengths[stripes]), concat_ranges(
            starts[stripes], lengths[stripes]
        )
        pair_values = [
            *(column[left_idx] for column in left_values),
            *(column[right_idx] for column in right_values),
        ]
        yield [
            buckets[left_idx],
            n_parts[left_idx],
            movie_ids[left_idx],
            partner_ids[right_idx],
            *pair_values,
        ]


def _pack_with_counts(buckets: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    order, group_starts = sort_into_runs(buckets, *columns)
    distinct_idx = order[group_starts]
    bucket_starts = run_starts(buckets[distinct_idx])
    packed_columns = [
        parcels.cut(column[distinct_idx], bucket_starts, i < 2)
        for i, column in enumerate(columns)
    ]
    counts = parcels.cut(run_lengths(group_starts, len(order)), bucket_starts)
    return parcels.build_parcel_batch(
        buckets[distinct_idx[bucket_starts]], [*packed_columns, counts]
    )


def _explode_by_movie(blocks: DataFrame) -> DataFrame:
    return blocks.select("*", F.posexplode("rated.movie_id").alias("place", "movie_a"))


def _with_block_count(df: DataFrame, long_users: SkewAwareLookup) -> DataFrame:
    if long_users.is_empty():
        return df.withColumn("n_blocks", F.lit(1).cast("bigint"))
    return long_users.attach(df, "left").fillna({"n_blocks": 1})


def _size_metrics(blocks: DataFrame) -> list[Column]:
    """Return aggregates for bytes, block count and an approximate co-rating count for planning."""
    co_ratings = F.pow(F.size("rated.movie_id"), 2) * F.col("n_blocks") / 2
    return [total(estimate_row_bytes(blocks)), F.count("*"), total(co_ratings)]
