"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LINES_SCHEMA = "file_id bigint, line_no bigint, line string"

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp",
    "tracks": "track_id bigint, subset string, genre_top string, title string, notes string",
    "track_features": "track_id bigint, batch_no int, features array<double>",
    "feature_names": "dim bigint, feature string, statistic string, band string",
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "feature_lines": LINES_SCHEMA,
    "track_files": "file_id bigint, body string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order, and cast them to its types."""
    fields = StructType.fromDDL(schema)
    return df.select(*(F.col(field.name).cast(field.dataType) for field in fields))
