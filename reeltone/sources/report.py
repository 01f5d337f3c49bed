"""The text report of the rating job: one line per prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.sources.store import OutputStore

# Format of a report line. The last value is the percentage error, but it is labelled "RMSE"
# because consumers of the report expect that label.
LINE_FORMAT = (
    "Predicted rating for user %s and movie %s: %s | real rating = %s | RMSE = %s"
)
_LINE_IDS_PATTERN = r"user (-?\d+) and movie (-?\d+):"


def append_report(scored_df: DataFrame, store: OutputStore) -> DataFrame:
    """Append one line per scored rating to the ``report`` folder, keeping earlier runs' output.

    Returns ``user_id``, ``movie_id`` and ``line`` for this run, read back from its files.
    """
    line = F.format_string(
        LINE_FORMAT,
        "user_id",
        "movie_id",
        _format_fixed_point("prediction", 2),
        _format_fixed_point("rating", 1),
        _format_fixed_point("pct_error", 2),
    )
    report = store.table("report", "line string", file_format="text")
    written_df = report.write(scored_df.select(line.alias("line")))
    return written_df.select(
        F.regexp_extract("line", _LINE_IDS_PATTERN, 1).cast("bigint").alias("user_id"),
        F.regexp_extract("line", _LINE_IDS_PATTERN, 2).cast("bigint").alias("movie_id"),
        "line",
    )


def _format_fixed_point(column_name: str, decimals: int) -> Column:
    """Format with half-even rounding; casting to nine decimals stops float error hiding ties."""
    return F.bround(F.col(column_name).cast("decimal(18, 9)"), decimals).cast("string")
