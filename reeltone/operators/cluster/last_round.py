"""The final assignment pass over a batch, which aggregates inliers and separates out outliers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltone import settings
from reeltone.functions.geometry import UNASSIGNED, AssignmentRule, to_arrow, to_numpy
from reeltone.operators.cluster.assignment import assign_clusters
from reeltone.operators.cluster.summaries import ClusterSummaries
from reeltone.sources.scratch import cached


@dataclass(frozen=True)
class FinalPassResult:
    """Cached output of one pass with several rules, so later steps never rescan the batch.

    ``rows`` holds three record types: per-task partial summaries, outliers with their features,
    and inliers with only the passthrough columns listed in ``carried``.
    """

    rows: DataFrame
    n_rules: int
    carried: Sequence[str]

    @classmethod
    @contextmanager
    def over(
        cls,
        batch_df: DataFrame,
        rules: Sequence[AssignmentRule],
        passthrough_cols: Sequence[str] = (),
    ) -> Iterator[FinalPassResult]:
        """Apply ``rules`` and cache the result. Without ``passthrough_cols``, omit inlier rows."""
        vectors = batch_df.select(*dict.fromkeys([*passthrough_cols, "features"]))
        input_ddl = "".join(
            f"{name} {data_type}, " for name, data_type in vectors.dtypes
        )
        schema = StructType.fromDDL(
            f"{input_ddl}is_outlier boolean, ids array<int>, {ClusterSummaries.SCHEMA}"
        )
        arrow_schema = to_arrow_schema(schema)

        def pad_to_schema(**columns: pa.Array) -> pa.RecordBatch:
            n_rows = len(next(iter(columns.values())))
            arrays = [
                columns.get(field.name, pa.nulls(n_rows, field.type))
                for field in arrow_schema
            ]
            return pa.record_batch(arrays, arrow_schema.names).cast(arrow_schema)

        def assign_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = ClusterSummaries.empty()
            for record_batch in filter(len, record_batches):
                features = to_numpy(record_batch["features"])
                ids = np.array([rule(features)[0] for rule in rules])
                summaries += ClusterSummaries.of_each(ids, features)
                is_outlier = (ids == UNASSIGNED).any(axis=0)
                for mask, names in (
                    (is_outlier, record_batch.column_names),
                    (~is_outlier, passthrough_cols),
                ):
                    if names and mask.any():
                        assignments = {
                            "is_outlier": is_outlier[mask],
                            "ids": ids.T[mask],
                        }
                        columns = {
                            name: record_batch[name].filter(mask) for name in names
                        }
                        yield pad_to_schema(**columns, **_as_arrow(assignments))
            if len(summaries):
                yield pad_to_schema(**_as_arrow(vars(summaries)))

        with cached(vectors.mapInArrow(assign_partition, schema)) as result_df:
            yield cls(result_df, len(rules), passthrough_cols)

    def sums(self, model_rows: int) -> list[ClusterSummaries]:
        """Return, for each rule, the summaries of its clusters and of its unassigned vectors."""
        summary_cols = StructType.fromDDL(ClusterSummaries.SCHEMA).names
        partials_df = self.rows.where(F.isnull("is_outlier")).select(*summary_cols)
        summaries = ClusterSummaries.aggregate(
            partials_df, ClusterSummaries, ClusterSummaries.combined, model_rows
        )
        return summaries.each(self.n_rules)

    def outliers(self, n_outliers: int) -> DataFrame:
        """Return the features left unassigned by any rule, coalesced according to their count."""
        n_partitions = math.ceil(
            n_outliers / settings.TILE_ROWS.get(self.rows.sparkSession)
        )
        return self.rows.where("is_outlier").select("features").coalesce(n_partitions)

    def members(self, fallback_rule: AssignmentRule) -> DataFrame:
        """Return the passthrough columns and ``cluster_id`` of every vector.

        Ids come from the first rule, or from ``fallback_rule`` where it left a vector unassigned.
        """
        vectors = self.rows.withColumn("cluster_id", F.get("ids", 0))
        columns = [*self.carried, "cluster_id"]
        cluster_id = F.col("cluster_id")
        fallback_df = assign_clusters(
            vectors.where(cluster_id == UNASSIGNED), fallback_rule
        ).select(*columns)
        return (
            vectors.where(cluster_id != UNASSIGNED).select(*columns).union(fallback_df)
        )


def _as_arrow(columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    return {name: to_arrow(values) for name, values in columns.items()}
