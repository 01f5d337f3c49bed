"""Delivered catalog files: ``movieId,title,genres``, one movie per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions import text
from reeltone.sources.files import LoadResult, with_csv_fields
from reeltone.sources.tables import SCHEMAS, conform_to_schema

HEADER = "movieId,title,genres"
FIELDS = ("movie_id", "title", "genres")


def load_catalog_lines(lines: DataFrame) -> LoadResult:
    """Parse catalog lines, keeping the last valid line for each movie.

    Invalid lines are rejected as ``malformed`` (quoting or field count) or ``bad_id``. Headers
    and empty lines are skipped, not rejected. An empty title or genre list becomes null.
    """
    reject_reason = F.when(~F.col("is_well_formed"), "malformed").when(
        F.isnull("movie_id"), "bad_id"
    )
    validated = (
        with_csv_fields(lines, HEADER, FIELDS)
        .withColumn("movie_id", text.to_integer(F.col("movie_id")))
        .withColumn("reason", reject_reason)
    )
    return LoadResult(
        rows=deduplicate_movies(validated.filter(F.isnull("reason"))),
        rejected=validated.filter(F.isnotnull("reason")).select(
            *lines.columns, "reason"
        ),
    )


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Return the latest record for each movie, ordered by ``file_id`` and ``line_no``."""
    latest_record = F.max(F.struct("file_id", "line_no", "title", "genres")).alias(
        "last"
    )
    deduplicated = (
        movies.groupBy("movie_id").agg(latest_record).select("movie_id", "last.*")
    )
    return conform_to_schema(deduplicated, SCHEMAS["movies"])
