"""Set difference of two DataFrames, comparing all columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.operators.packed_groups import has_packable_columns, max_and_sum_by_key
from reeltone.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class SetDifference:
    """The distinct rows of one DataFrame that do not appear in another.

    Rows are compared on all columns, where null equals null, NaN equals NaN and -0 equals 0.
    A single aggregation over the union yields both the remaining rows and the matched removals;
    ``subtract`` plus ``intersect`` would shuffle both inputs twice. Rows are deduplicated
    map-side, so heavily duplicated rows do not cause skew.
    """

    n_remaining: int
    n_removals: int
    n_matched: int
    _names: list[str]
    _marked: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, removals: DataFrame) -> SetDifference:
        """Subtract ``removals`` from ``rows``, matching columns by name and ignoring extra ones.

        Columns with mismatched types are compared in the wider type.
        """
        columns = rows.columns
        aliases = [f"value_{i}" for i in range(len(rows.columns))]
        if missing := [name for name in columns if name not in removals.columns]:
            raise ValueError(f"the rows to remove lack the columns {missing}")
        renamed = removals.toDF(*(f"own_{i}" for i in range(len(removals.columns))))
        aligned = renamed.select(
            *(f"own_{removals.columns.index(name)}" for name in columns)
        )
        unioned = rows.select("*", F.lit(False)).union(aligned.select("*", F.lit(True)))
        flagged = _marked(unioned.toDF(*aliases, "removes"), aliases)
        conditions = ("NOT is_removed", "is_removed", "is_removed AND is_present")
        flagged, counts = materialize_with_metrics(
            flagged, *(F.count_if(F.expr(cond)) for cond in conditions)
        )
        return cls(*counts, columns, flagged)

    def remaining(self) -> DataFrame:
        """Return the distinct rows that match no removal."""
        remaining_df = self._marked.filter("NOT is_removed")
        return remaining_df.drop("is_present", "is_removed").toDF(*self._names)

    def removals(self, matched_col: str) -> DataFrame:
        """Return the distinct removals, with ``matched_col`` flagging those that match a row."""
        return (
            self._marked.filter("is_removed")
            .drop("is_removed")
            .toDF(*self._names, matched_col)
        )


def _marked(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Deduplicate on ``value_cols`` and add the ``is_present`` and ``is_removed`` flags.

    All-numeric rows use the packed shuffle.
    """
    if not has_packable_columns(df.select(*value_cols)):
        return df.groupBy(*value_cols).agg(
            (~F.min("removes")).alias("is_present"),
            F.max("removes").alias("is_removed"),
        )
    # Adding zero normalizes -0 to 0.
    value_exprs = (
        f"{name} + {dtype}(0) AS {name}"
        for name, dtype in df.select(*value_cols).dtypes
    )
    count_exprs = "bigint(NOT removes) AS n_present", "bigint(removes) AS n_removed"
    counts = max_and_sum_by_key(
        df.selectExpr(*value_exprs, *count_exprs), value_cols, []
    )
    return counts.selectExpr(
        *value_cols, "n_present > 0 AS is_present", "n_removed > 0 AS is_removed"
    )
