"""Skew-aware joins and aggregations for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from reeltone import settings
from reeltone.functions.numeric import total
from reeltone.operators.packed_groups import has_packable_columns, semi_join_on_key
from reeltone.sources.scratch import materialize, materialize_with_metrics

# Keys beyond this limit get no skew handling; each of them holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key that is exactly at the row limit.
SAMPLED_ROWS_AT_LIMIT = 100
# Maximum build-side bytes per task for a shuffle hash join; above this, use a sort-merge join.
HASH_TABLE_BYTES = 64 * 2**20
WORD_BYTES = 8
ROW_OVERHEAD_BYTES = 16


def get_sample_fraction(limit: int) -> float:
    """Return the sampling fraction needed to reliably detect keys with over ``limit`` rows."""
    return min(1.0, SAMPLED_ROWS_AT_LIMIT / limit)


def estimate_oversized_keys(
    df: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return keys with more than about ``limit`` rows, and the ``n_parts`` of that size they need.

    Counts are estimated from a sample. This is sufficient because they only affect how a key's
    rows are partitioned, not the result.
    """
    fraction = get_sample_fraction(limit)
    return (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / (fraction * limit)).alias("n_parts"))
        .filter(F.col("n_parts") > 1)
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task and their ``n_parts``, or None if none exist.

    The result has at most :data:`MAX_HOT_KEYS` rows and is marked for broadcast.
    """
    return _select_top_hot_keys(
        estimate_oversized_keys(df, keys, settings.HOT_KEY_ROWS.get(df.sparkSession))
    )


def find_hot_keys_from_counts(
    loads: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Like :func:`find_hot_keys`, but use a table of known or estimated ``n_rows`` per key."""
    n_parts = F.ceil(F.col("n_rows") / settings.HOT_KEY_ROWS.get(loads.sparkSession))
    return _select_top_hot_keys(
        loads.select(*keys, n_parts.alias("n_parts")).filter(F.col("n_parts") > 1)
    )


def _select_top_hot_keys(oversized_keys: DataFrame) -> DataFrame | None:
    top_keys = oversized_keys.orderBy(F.desc("n_parts")).limit(MAX_HOT_KEYS)
    hot_keys, (n_hot_keys,) = materialize_with_metrics(top_keys, F.count("*"))
    if not n_hot_keys:
        return None
    max_parts = settings.MAX_TASKS_PER_CORE * settings.get_core_count(
        hot_keys.sparkSession
    )
    return F.broadcast(
        hot_keys.withColumn("n_parts", F.least("n_parts", F.lit(max_parts)))
    )


def with_salt(
    df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add column ``salt_col``, which distributes the rows of each hot key and is 0 for other keys.

    The salt is a hash of the ``spread_by`` columns (all columns by default) and the source
    partition id. This distributes even duplicate rows, and a retried task assigns each row the
    same salt regardless of row order. Rows with a null in their key never match in a join, so
    they are salted as well.
    """
    row_hash = F.xxhash64(F.spark_partition_id(), *(spread_by or df.columns))
    has_null = reduce(or_, map(F.isnull, keys))
    salt = F.when(has_null, row_hash).otherwise(
        F.pmod(row_hash, F.coalesce("n_parts", F.lit(1)))
    )
    return df.join(hot_keys, list(keys), "left").select(
        *df.columns, salt.alias(salt_col)
    )


@dataclass(frozen=True)
class SkewAwareLookup:
    """A lookup table with one or a few rows per key, for joining to skewed fact tables.

    The table is broadcast if its measured size allows. Otherwise the join shuffles: fact rows of
    each hot key are salted across tasks, and that key's lookup rows are replicated for each salt.
    """

    table: DataFrame
    keys: tuple[str, ...]
    n_bytes: int
    most_rows: int | None = None

    @classmethod
    def stored(cls, table: DataFrame, *keys: str) -> SkewAwareLookup:
        """Build a lookup from a table that is cheap to re-read, such as a scan or a checkpoint."""
        ((n_bytes,),) = table.agg(total(estimate_row_bytes(table))).collect()
        return cls(table, keys, n_bytes)

    @classmethod
    def computed(cls, table: DataFrame, *keys: str) -> SkewAwareLookup:
        """Build a lookup from a derived table, materializing and measuring it in one pass."""
        table, (n_bytes,) = materialize_with_metrics(
            table, total(estimate_row_bytes(table))
        )
        return cls(table, keys, n_bytes)

    @classmethod
    def counted(cls, table: DataFrame, *keys: str) -> SkewAwareLookup:
        """Like :meth:`computed`, for a table whose ``n_rows`` column is the fact count per key."""
        table, metrics = materialize_with_metrics(
            table, total(estimate_row_bytes(table)), F.max("n_rows")
        )
        return cls(table, keys, metrics[0], metrics[1] or 0)

    def is_empty(self) -> bool:
        return self.n_bytes == 0

    def is_small(self) -> bool:
        return self.n_bytes <= settings.get_broadcast_threshold(self.table.sparkSession)

    def filter(self, facts: DataFrame) -> DataFrame:
        """Semi-join ``facts`` to the table; the result is as cheap to re-read as the input.

        Against a large table with a single bigint key, numeric facts are shuffled in packed form,
        and rows of hot keys are filtered with a broadcast join to avoid shuffling them.
        """
        keys = list(self.keys)
        key_types = [
            dtype for df in (facts, self.table) for _, dtype in df.select(*keys).dtypes
        ]
        if (
            self.is_small()
            or key_types != ["bigint", "bigint"]
            or not has_packable_columns(facts)
        ):
            matched = self.attach(facts, "left_semi").select(*facts.columns)
            return matched if self.is_small() else materialize(matched)

        hot_keys = self._hot_keys(facts)
        skew_split = SkewSplit.split(facts.dropna(subset=keys), keys, hot_keys)
        matched = semi_join_on_key(skew_split.ordinary, self.table, *keys)
        if hot_keys is not None:
            matched_hot_keys = F.broadcast(
                self.table.select(*keys).join(hot_keys, keys, "left_semi")
            )
            matched = matched.unionByName(
                facts.join(matched_hot_keys, keys, "left_semi")
            )
        return materialize(matched.select(*facts.columns))

    def narrowed_to(self, filter_df: DataFrame) -> SkewAwareLookup:
        """Prune a large table to the rows that match ``filter_df`` on all of that frame's columns.

        For a small set of keys this scans the table once, where a join would shuffle it.
        """
        if self.is_small():
            return self
        key_lookup = SkewAwareLookup.computed(filter_df.distinct(), *filter_df.columns)
        return SkewAwareLookup.computed(
            key_lookup.attach(self.table, "left_semi"), *self.keys
        )

    def attach(
        self,
        facts: DataFrame,
        how: str = "inner",
        loads: DataFrame | None = None,
        spread_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join the table to ``facts``; ``how`` is inner, left, left_semi or left_anti.

        Unless the lookup was built with :meth:`counted`, hot keys are detected by sampling
        ``facts``, which evaluates it a second time. If that is expensive, pass ``loads``: a
        DataFrame of the keys and the expected fact count for each in ``n_rows``.
        """
        spark, keys = facts.sparkSession, list(self.keys)
        if self.is_small():
            return facts.join(F.broadcast(self.table), keys, how)

        fits_in_memory = (
            self.n_bytes <= HASH_TABLE_BYTES * settings.get_shuffle_partitions(spark)
        )
        strategy = "shuffle_hash" if fits_in_memory else "merge"
        hot_keys = (
            self._hot_keys(facts)
            if loads is None
            else find_hot_keys_from_counts(loads, keys)
        )
        if hot_keys is None:
            return facts.join(self.table.hint(strategy), keys, how)
        salts = F.explode(F.sequence(F.lit(0), F.coalesce("n_parts", F.lit(1)) - 1))
        replicated = (
            self.table.join(hot_keys, keys, "left")
            .withColumn("_salt", salts)
            .drop("n_parts")
        )
        salted = with_salt(facts, hot_keys, keys, "_salt", spread_by)
        return salted.join(replicated.hint(strategy), [*keys, "_salt"], how).drop(
            "_salt"
        )

    def _hot_keys(self, facts: DataFrame) -> DataFrame | None:
        if self.most_rows is None:
            return find_hot_keys(facts, self.keys)
        has_hot_keys = self.most_rows > settings.HOT_KEY_ROWS.get(facts.sparkSession)
        return (
            find_hot_keys_from_counts(self.table, self.keys) if has_hot_keys else None
        )


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split into ``ordinary`` groups, which fit in one task, and ``hot`` groups."""

    keys: list[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def split(
        cls, df: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None
    ) -> SkewSplit:
        """Split ``df`` using the result of :func:`find_hot_keys`."""
        keys = list(keys)
        if hot_keys is None:
            return cls(keys, df, None)
        return cls(
            keys,
            df.join(hot_keys, keys, "left_anti"),
            df.join(hot_keys, keys, "left_semi"),
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> SkewSplit:
        return SkewSplit(
            self.keys,
            transform(self.ordinary),
            None if self.hot is None else transform(self.hot),
        )

    def union(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def in_place(
        self, transform: Callable[[DataFrame], DataFrame], num_partitions: int
    ) -> DataFrame:
        """Apply ``transform``, which expands rows and then aggregates within their groups.

        Ordinary groups are repartitioned by key before they expand, so the aggregation needs no
        extra shuffle. Hot groups keep their current partitioning; they are partially aggregated
        in each task and then shuffled on the full, finer-grained grouping key.
        """
        repartitioned = self.ordinary.repartition(num_partitions, *self.keys)
        return replace(self, ordinary=repartitioned).map(transform).union()

    def with_totals(self, **aggregates: Column) -> DataFrame:
        """Add the given group-level aggregates to every row.

        Ordinary groups use a window. A window holds its whole group in one task, so hot groups
        are aggregated instead, and the one row per group is joined back with a broadcast join.
        """
        window = Window.partitionBy(*self.keys)
        window_cols = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        ordinary = self.ordinary.withColumns(window_cols)
        if self.hot is None:
            return ordinary
        agg_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
        totals = self.hot.groupBy(*self.keys).agg(*agg_cols)
        return ordinary.unionByName(self.hot.join(F.broadcast(totals), self.keys))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a column that estimates the in-memory size of each row of ``df``, in bytes."""
    sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return F.lit(sum(sizes, ROW_OVERHEAD_BYTES))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = F.lit(
            sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = ROW_OVERHEAD_BYTES + WORD_BYTES * F.size(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(ROW_OVERHEAD_BYTES),
            lambda acc, element: acc
            + _estimate_value_bytes(element, data_type.elementType),
        )
    else:
        return WORD_BYTES
    return WORD_BYTES + F.coalesce(payload_bytes, F.lit(0))
