"""Load track metadata CSV files, which have two header records and multiline text fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions import text
from reeltone.operators.ordering import top_n_per_group
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.files import LoadResult, join_quoted_lines
from reeltone.sources.scratch import materialize
from reeltone.sources.tables import conform_to_schema

TRACKS_SCHEMA = (
    "file_id bigint, record_no bigint, track_id bigint, "
    "subset string, genre_top string, title string"
)
# Maps each output column to its two-level (group, name) header in the source files.
COLUMN_HEADERS = {
    "subset": ("set", "subset"),
    "genre_top": ("track", "genre_top"),
    "title": ("track", "title"),
}
HEADER_RECORDS = 2
ID_HEADER = "track_id"


def split_into_records(files: DataFrame) -> DataFrame:
    """Split whole files (``file_id``, ``body``) into ``file_id``, ``record_no`` and ``record``."""
    lines = F.posexplode(F.split(F.regexp_replace("body", r"\A\ufeff", ""), "\n"))
    numbered_df = files.select("file_id", lines.alias("line_no", "line"))
    return join_quoted_lines(numbered_df.withColumn("line_no", F.col("line_no") + 1))


def load_track_records(records: DataFrame) -> LoadResult:
    """Parse tracks from numbered CSV records, keeping duplicate ids and records.

    Columns are matched by their two-level header, since their order differs between files. A
    missing column or empty field becomes null. Records are rejected with reason ``open_quote``,
    ``wrong_width`` or ``bad_id``; blank records and the id column's header record are skipped.
    """
    records = materialize(
        records.withColumn("record", text.without_return(F.col("record")))
    )
    records = records.withColumn(
        "fields", text.once(text.split_fields(F.col("record")))
    )
    is_header = F.col("record_no") <= HEADER_RECORDS
    layouts = SkewAwareLookup.computed(
        _build_file_layouts(records.filter(is_header)), "file_id"
    )
    data_df = layouts.attach(records.filter(~is_header & (F.col("record") != "")))

    id_text = text.field_text(F.get("fields", 0))
    values = {
        name: text.field_text(F.get("fields", f"{name}_place"))
        for name in COLUMN_HEADERS
    }
    reason = (
        F.when(text.ends_in_open_quote(F.col("record")), "open_quote")
        .when(F.size("fields") != F.col("width"), "wrong_width")
        .when(F.isnull("track_id"), "bad_id")
    )
    parsed_df = (
        data_df.filter(~id_text.eqNullSafe(ID_HEADER))
        .withColumns({"track_id": text.to_integer(id_text), **values})
        .withColumn("reason", reason)
    )
    rejected_df = parsed_df.filter(F.isnotnull("reason"))
    return LoadResult(
        rows=conform_to_schema(parsed_df.filter(F.isnull("reason")), TRACKS_SCHEMA),
        rejected=rejected_df.select("file_id", "record_no", "record", "reason"),
    )


def deduplicate_tracks(tracks: DataFrame) -> DataFrame:
    """Keep the latest record for each track id, by file and record number."""
    latest_first = [F.desc("file_id"), F.desc("record_no")]
    return top_n_per_group(tracks, ["track_id"], latest_first, 1).drop("rank")


def _build_file_layouts(headers: DataFrame) -> DataFrame:
    """Return each file's ``width`` and the index of each output column (-1 if absent)."""

    def get_header_fields(record_no: int) -> Column:
        field_texts = F.transform("fields", text.field_text)
        return F.max(F.when(F.col("record_no") == record_no, field_texts))

    def find_column_index(group: str, name: str) -> Column:
        matches = F.zip_with(
            "groups",
            "names",
            lambda col_group, col_name: (col_group == group) & (col_name == name),
        )
        return (F.array_position(matches, True) - 1).cast("int")

    files = headers.groupBy("file_id").agg(
        get_header_fields(1).alias("groups"), get_header_fields(2).alias("names")
    )
    indices = (
        find_column_index(*header).alias(f"{name}_place")
        for name, header in COLUMN_HEADERS.items()
    )
    return files.select("file_id", F.size("groups").alias("width"), *indices)
