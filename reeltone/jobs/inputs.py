"""CSV readers for the end-to-end jobs. Invalid records are quarantined and counted."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltone.operators.ordering import with_row_index
from reeltone.sources import catalog_csv, feature_csv, rating_csv, track_csv
from reeltone.sources.files import (
    LoadResult,
    join_quoted_lines,
    read_lines,
    read_unordered_lines,
)
from reeltone.sources.inferred_csv import LINE_KEY, ParsedCsv
from reeltone.sources.scratch import materialize
from reeltone.sources.store import OutputStore
from reeltone.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

# Vectors per batch: about 400 MB of cache at 208 features, regardless of input size.
BATCH_ROWS = 250_000
# Maps the alternative headers used in source files to table column names.
HEADER_TO_COLUMN = {"userId": "user_id", "movieId": "movie_id", "timestamp": "rated_at"}


def read_catalog(store: OutputStore, path: str) -> DataFrame:
    """Read movies from catalog CSV files, keeping the last line for each id."""
    load_result = catalog_csv.load_catalog_lines(read_lines(store.spark, path))
    return materialize(_quarantine_rejected(load_result, store, "rejected_movie_lines"))


def read_ratings(store: OutputStore, path: str) -> DataFrame:
    """Read the log of valid ratings from ratings CSV files."""
    validated = rating_csv.check_rating_lines(read_unordered_lines(store.spark, path))
    return _quarantine_rejected(
        rating_csv.split_by_status(validated), store, "rejected_rating_lines"
    )


def read_catalog_by_header(store: OutputStore, path: str) -> DataFrame:
    """Like :func:`read_catalog`, but match columns by header name and ignore extra columns."""
    movies = _read_by_header(store, path, SCHEMAS["movies"], "rejected_movie_cells")
    return materialize(catalog_csv.deduplicate_movies(movies.dropna(subset="movie_id")))


def read_ratings_by_header(
    store: OutputStore, path: str, quarantine_table: str = "rejected_rating_cells"
) -> DataFrame:
    """Read the rating log, matching columns by header name and ignoring extra columns.

    Empty values, invalid values and columns missing from a file are read as null.
    """
    return _read_by_header(store, path, SCHEMAS["ratings"], quarantine_table).drop(
        *LINE_KEY
    )


def read_tracks(store: OutputStore, path: str) -> DataFrame:
    """Read tracks from metadata CSV files, keeping the last record for each id."""
    load_result = track_csv.load_track_records(
        join_quoted_lines(read_lines(store.spark, path))
    )
    return track_csv.deduplicate_tracks(
        _quarantine_rejected(load_result, store, "rejected_track_records")
    )


def read_vectors(
    store: OutputStore, path: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Read vectors from feature CSV files, keeping the first valid line for each id.

    Rows are split into batches of ``batch_rows`` in file order and written to table ``vectors``.
    """
    load_result = feature_csv.load_feature_lines(read_lines(store.spark, path))
    vectors = feature_csv.deduplicate_vectors(
        _quarantine_rejected(load_result, store, "rejected_feature_lines")
    )
    indexed = with_row_index(vectors, ["file_id", "line_no"])
    dims = F.size("features")
    ((min_dims, max_dims),) = indexed.agg(F.min(dims), F.max(dims)).collect()
    if min_dims != max_dims:
        raise ValueError(
            f"the files in {path} have from {min_dims} to {max_dims} feature columns"
        )
    batched = indexed.withColumn("batch_no", F.floor(F.col("position") / batch_rows))
    return store.table("vectors", SCHEMAS["track_features"]).write(batched)


def _read_by_header(
    store: OutputStore, path: str, schema: str, quarantine_table: str
) -> DataFrame:
    headers, types = {}, {}
    for field in StructType.fromDDL(schema):
        aliases = (
            header for header, name in HEADER_TO_COLUMN.items() if name == field.name
        )
        headers[field.name] = [*aliases, field.name]
        types |= dict.fromkeys(headers[field.name], field.dataType.simpleString())
    parsed = ParsedCsv.parse(read_lines(store.spark, path), types)
    return _quarantine_rejected(
        LoadResult(parsed.select(**headers), parsed.rejected()), store, quarantine_table
    )


def _quarantine_rejected(
    load_result: LoadResult, store: OutputStore, table_name: str
) -> DataFrame:
    counts = dict(
        store.save(table_name, load_result.rejected).groupBy("reason").count().collect()
    )
    logger.info("%s: %d in all, by reason %s", table_name, sum(counts.values()), counts)
    return load_result.rows
