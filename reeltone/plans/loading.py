"""Queries that load raw CSV text into typed tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.jobs import load_csv
from reeltone.operators.recommend.ratings import upsert_ratings
from reeltone.operators.upsert import upsert
from reeltone.plans.inputs import read_movies, read_ratings
from reeltone.sources import catalog_csv, feature_csv, rating_csv, track_csv
from reeltone.sources.inferred_csv import ParsedCsv
from reeltone.sources.scratch import repartition_if_small
from reeltone.sources.store import OutputStore, VersionedTable
from reeltone.sources.tables import SCHEMAS, conform_to_schema, read_table

SOURCES_WITH_HEADERS = ("rating_lines", "movie_lines")


def ratings_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each incoming rating line into typed columns, or record its rejection reason.

    Writes ``delivered_ratings`` and ``rejected_rating_lines``, which includes the raw text and reason.
    """
    store = OutputStore(spark, out_dir)
    lines = repartition_if_small(read_table(spark, data_dir, "rating_lines"))
    validated_lines = rating_csv.check_rating_lines(lines)
    load_result = rating_csv.split_by_status(validated_lines)
    store.save("delivered_ratings", load_result.rows)
    store.save("rejected_rating_lines", load_result.rejected)
    return validated_lines.drop("line")


def catalog_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming catalog lines into the stored catalog, tagging each movie with its change type.

    Writes ``catalog``, the upsert target for later runs, and ``rejected_movie_lines``.
    """
    store = OutputStore(spark, out_dir)
    catalog = store.table("catalog")
    existing_movies = (
        catalog.read() if catalog.exists() else read_movies(spark, data_dir)
    )
    load_result = catalog_csv.load_catalog_lines(
        read_table(spark, data_dir, "movie_lines")
    )
    store.save("rejected_movie_lines", load_result.rejected)
    return _publish_if_changed(
        upsert(existing_movies, load_result.rows, ["movie_id"]),
        catalog,
        SCHEMAS["movies"],
    )


def inferred_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sources: Sequence[str] = SOURCES_WITH_HEADERS,
) -> DataFrame:
    """Load CSV files using their headers and an inferred schema, returning each cell with its type.

    For each source, writes a typed ``<source>`` table, ``<source>_schema`` and ``<source>_rejected``.
    """
    store = OutputStore(spark, out_dir)
    parsed_by_source = {
        name: load_csv.run(read_table(spark, data_dir, name), store, name)
        for name in sources
    }
    return _union_by_source(
        {name: parsed.cells().drop("text") for name, parsed in parsed_by_source.items()}
    )


def inferred_csv_schema(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = SOURCES_WITH_HEADERS
) -> DataFrame:
    """Preview each column's inferred type, with its numeric, empty and invalid cell counts."""
    parsed_by_source = {
        name: ParsedCsv.parse(read_table(spark, data_dir, name)) for name in sources
    }
    return _union_by_source(
        {
            name: parsed.schema().drop("stored_as")
            for name, parsed in parsed_by_source.items()
        }
    )


def track_metadata_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load subset, genre and title from the incoming track metadata files.

    Writes ``delivered_tracks`` and ``rejected_track_records``.
    """
    store = OutputStore(spark, out_dir)
    records = track_csv.split_into_records(read_table(spark, data_dir, "track_files"))
    load_result = track_csv.load_track_records(records)
    store.save("rejected_track_records", load_result.rejected)
    return store.save("delivered_tracks", load_result.rows).drop("record_no")


def feature_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse incoming feature lines into vectors, rejecting any line with an invalid cell.

    Writes ``delivered_vectors``, ``feature_columns`` and ``rejected_feature_lines``.
    """
    store = OutputStore(spark, out_dir)
    lines = read_table(spark, data_dir, "feature_lines")
    load_result = feature_csv.load_feature_lines(lines)
    store.save("feature_columns", feature_csv.column_names(lines))
    store.save("rejected_feature_lines", load_result.rejected)
    return store.save("delivered_vectors", load_result.rows)


def feature_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, empty and invalid cells in each column of the incoming feature files."""
    return feature_csv.audit_cells(read_table(spark, data_dir, "feature_lines"))


def ratings_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming ratings, tagging each (user, movie) pair with its change type.

    Writes ``current_ratings``: initialized from the stored ratings on the first run, with the
    merged result written as a new version if anything changed.
    """
    table = OutputStore(spark, out_dir).table("current_ratings")
    existing_ratings = (
        table.read() if table.exists() else table.write(read_ratings(spark, data_dir))
    )
    incoming_ratings = rating_csv.extract_ratings(
        read_table(spark, data_dir, "rating_lines")
    )
    return _publish_if_changed(
        upsert_ratings(existing_ratings, incoming_ratings), table, SCHEMAS["ratings"]
    )


def _union_by_source(dfs_by_source: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(name).alias("source"), "*")
        for name, df in dfs_by_source.items()
    )
    return reduce(lambda a, b: a.unionByName(b), tagged_dfs)


def _publish_if_changed(
    merged: DataFrame, table: VersionedTable, schema: str
) -> DataFrame:
    """Write the upsert result as a new version if any row changed or the table does not exist yet."""
    if (
        not table.exists()
        or not merged.filter(F.col("change") != "unchanged").isEmpty()
    ):
        table.write(conform_to_schema(merged, schema))
    return merged
