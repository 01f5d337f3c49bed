"""Parse raw feature CSV files: four header lines, then a track id and its values on each line.

Header lines 1 to 3 give each column's feature, statistic and number. Cells are never quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions import text
from reeltone.functions.vectors import is_valid_vector, is_finite
from reeltone.operators.ordering import top_n_per_group
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.files import LoadResult
from reeltone.sources.scratch import materialize, repartition_if_small
from reeltone.sources.tables import conform_to_schema

HEADER_LINES = 4
COLUMN_NAME_LINES = (1, 2, 3)
VECTORS_SCHEMA = (
    "file_id bigint, line_no bigint, track_id bigint, features array<double>"
)


def load_feature_lines(lines: DataFrame) -> LoadResult:
    """Parse each valid data line into a feature vector, without deduplicating track ids.

    Invalid lines are rejected in full as ``empty_line``, ``wrong_width`` (column count differs
    from line 1 of the file), ``bad_id`` or ``bad_cell``.
    """
    reject_reason = (
        F.when(F.col("record") == "", "empty_line")
        .when(~F.size("cells").eqNullSafe(F.col("width")), "wrong_width")
        .when(F.isnull("track_id"), "bad_id")
        .when(~is_finite(F.col("features")), "bad_cell")
    )
    parsed = _with_vector(
        _with_header_width(_parse_data_lines(lines), lines), padding=" *+"
    )
    rejected_text = F.when(F.isnotnull("reason"), F.col("line")).alias("line")
    validated = materialize(
        parsed.withColumn("reason", reject_reason).select(
            "file_id", "line_no", "track_id", "features", rejected_text, "reason"
        )
    )
    return LoadResult(
        rows=conform_to_schema(validated.filter(F.isnull("reason")), VECTORS_SCHEMA),
        rejected=validated.filter(F.isnotnull("reason")).drop("track_id", "features"),
    )


def extract_vectors(lines: DataFrame, dims: int) -> DataFrame:
    """Parse the data lines that have a valid id and ``dims`` finite values, ignoring headers."""
    parsed = materialize(
        conform_to_schema(
            _with_vector(_parse_data_lines(lines), r"\s*+"), VECTORS_SCHEMA
        )
    )
    return parsed.filter(
        F.isnotnull("track_id") & is_valid_vector(F.col("features"), dims)
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return the first record for each track, ordered by ``file_id`` and ``line_no``."""
    return top_n_per_group(vectors, ["track_id"], ["file_id", "line_no"], 1).drop(
        "rank"
    )


def column_names(lines: DataFrame) -> DataFrame:
    """Return each file's columns as ``file_id``, ``dim`` and ``name``.

    Names have the form ``feature_statistic_number``. Columns missing from any of the three
    header lines are omitted.
    """
    headers = _with_cells(lines.filter(F.col("line_no").isin(*COLUMN_NAME_LINES)))
    cells = headers.select(
        "file_id", "line_no", F.posexplode(_value_cells()).alias("dim", "cell")
    )
    name_parts = (
        F.max(F.when(F.col("line_no") == line_no, F.col("cell")))
        for line_no in COLUMN_NAME_LINES
    )
    return (
        cells.groupBy("file_id", "dim")
        .agg(
            F.concat_ws("_", *name_parts).alias("name"), F.count("*").alias("n_levels")
        )
        .filter(F.col("n_levels") == len(COLUMN_NAME_LINES))
        .drop("n_levels")
    )


def audit_cells(lines: DataFrame) -> DataFrame:
    """Count valid, empty and invalid cells per column name, skipping lines of the wrong width."""
    well_formed = _with_header_width(_parse_data_lines(lines), lines).filter(
        F.size("cells") == F.col("width")
    )
    cells = well_formed.select(
        "file_id", F.posexplode(_value_cells()).alias("dim", "cell")
    )
    file_stats = (
        cells.withColumn("value", text.to_decimal(F.col("cell")))
        .groupBy("file_id", "dim")
        .agg(
            F.count("*").alias("n_cells"),
            F.count("value").alias("n_good"),
            F.count_if(F.trim("cell") == "").alias("n_empty"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    stats_with_names = file_stats.join(
        column_names(lines).hint("merge"), ["file_id", "dim"]
    )
    return stats_with_names.groupBy("name").agg(
        F.sum("n_good").alias("n_good"),
        F.sum("n_empty").alias("n_empty"),
        F.sum(F.col("n_cells") - F.col("n_good") - F.col("n_empty")).alias("n_bad"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    return _with_cells(
        repartition_if_small(lines.filter(F.col("line_no") > HEADER_LINES))
    )


def _with_cells(lines: DataFrame) -> DataFrame:
    """Add ``record`` and ``cells``, stripping a byte-order mark only from a file's first line."""
    line = F.col("line")
    is_first_line = F.col("line_no") == 1
    record = F.when(is_first_line, text.without_line_marks(line)).otherwise(
        text.without_return(line)
    )
    records = lines.withColumn("record", record)
    return records.withColumn("cells", text.once(F.split("record", ",")))


def _value_cells() -> Column:
    return F.slice("cells", 2, F.size("cells"))


def _with_header_width(data_lines: DataFrame, lines: DataFrame) -> DataFrame:
    first_lines = _with_cells(lines.filter(F.col("line_no") == 1))
    widths = first_lines.select("file_id", F.size("cells").alias("width"))
    return SkewAwareLookup.computed(widths, "file_id").attach(data_lines, "left")


def _with_vector(data_lines: DataFrame, padding: str) -> DataFrame:
    """Add ``track_id`` and ``features``, each null unless its text is strictly numeric."""
    first_cell = F.get("cells", 0)
    has_valid_id = text.matches(first_cell, padding + text.INTEGER + padding)
    has_numeric_values = text.matches(
        F.col("record"), f"[^,]*+(?:,{padding}{text.DECIMAL}{padding})*+"
    )
    return data_lines.withColumns(
        {
            "track_id": F.when(has_valid_id, first_cell.try_cast("bigint")),
            "features": F.when(
                has_numeric_values, _value_cells().try_cast("array<double>")
            ),
        }
    )
