"""CSV schema inference: columns are matched by header name and typed by majority vote.

Line 1 of each file is its header, and files may differ in their columns and column order.
Spark's CSV reader applies one file's header to all files, and infers a numeric column as string
if a single cell is invalid. Here the majority decides, and invalid cells are quarantined instead.

The text is parsed once. Each record's cells are then aligned to a common column order, so type
inference, the typed table and the quarantine need no further join. Only the type counts are
shuffled, as one row per task and column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions import text
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import (
    materialize,
    repartition_if_small,
    create_small_dataframe,
)

LINE_KEY = ("file_id", "line_no")
# Same limit as Spark's CSV reader. Exceeding it indicates that the files have no header lines.
MAX_COLUMNS = 20_480
# For each supported type: its cell parser, and the output column that holds the parsed value.
TYPE_PARSERS = {
    "bigint": text.to_integer,
    "double": text.to_decimal,
    "string": text.null_if_empty,
}
VALUE_COLUMNS = {
    "bigint": "long_value",
    "double": "double_value",
    "string": "string_value",
}


class InferredField(NamedTuple):
    """A column and its cell counts. ``stored_as`` is its name, made unique case-insensitively."""

    position: int
    column_name: str
    stored_as: str
    data_type: str
    n_files: int
    n_cells: int
    n_empty: int
    n_numbers: int
    n_bad: int

    def value(self) -> Column:
        return TYPE_PARSERS[self.data_type](F.get("cells", self.position))


FIELDS_SCHEMA = (
    "position int, column_name string, stored_as string, data_type string, "
    "n_files bigint, n_cells bigint, n_empty bigint, n_numbers bigint, n_bad bigint"
)


class _TypeCounts(NamedTuple):
    n_cells: int = 0
    n_filled: int = 0
    n_numbers: int = 0
    n_integers: int = 0
    n_fractions: int = 0

    def winner(self) -> str:
        if 2 * self.n_numbers <= self.n_filled:
            return "string"
        return "double" if self.n_fractions else "bigint"

    def n_bad(self, data_type: str) -> int:
        n_valid = {
            "bigint": self.n_integers,
            "double": self.n_numbers,
            "string": self.n_filled,
        }
        return self.n_filled - n_valid[data_type]


@dataclass(frozen=True)
class ParsedCsv:
    """Parsed CSV files, and their ``fields`` in order of first appearance.

    A record is a correctly quoted line after the header with as many fields as that header.
    Empty lines and repeated headers are skipped; duplicate records are kept. Column names are
    matched exactly, and if a file repeats one, the first occurrence is used.
    """

    fields: list[InferredField]
    _lines: DataFrame

    @classmethod
    def parse(
        cls, lines: DataFrame, type_overrides: Mapping[str, str] | None = None
    ) -> ParsedCsv:
        """Parse numbered ``lines``. ``type_overrides`` maps column names to explicit types.

        Any other column is a ``string`` unless over half of its non-empty cells are finite
        decimal numbers. It is then a ``double`` if any has a point or exponent, else a ``bigint``.
        """
        type_overrides = type_overrides or {}
        if unknown := set(type_overrides.values()) - set(TYPE_PARSERS):
            raise ValueError(
                f"types must be among {sorted(TYPE_PARSERS)}, not {sorted(unknown)}"
            )
        headers = materialize(_extract_headers(lines))
        n_files = _count_files_per_column(headers)
        parsed_df = materialize(
            _parse_records(
                repartition_if_small(lines), _build_file_layouts(headers, list(n_files))
            )
        )
        counts_by_position = _count_cell_types(parsed_df)
        fields = []
        for position, (name, stored_as) in enumerate(
            _deduplicate_column_names(n_files).items()
        ):
            counts = counts_by_position.get(position, _TypeCounts())
            data_type = type_overrides.get(name, counts.winner())
            n_empty = counts.n_cells - counts.n_filled
            n_bad = counts.n_bad(data_type)
            stats = n_files[name], counts.n_cells, n_empty, counts.n_numbers, n_bad
            fields.append(InferredField(position, name, stored_as, data_type, *stats))
        return cls(fields, parsed_df)

    def schema(self) -> DataFrame:
        """Return the inferred fields as a DataFrame with :data:`FIELDS_SCHEMA`."""
        return create_small_dataframe(
            self._lines.sparkSession, FIELDS_SCHEMA, *zip(*self.fields, strict=True)
        )

    def table(self) -> DataFrame:
        """Return one typed row per record, with null for missing, empty or invalid cells."""
        values = (field.value().alias(field.stored_as) for field in self.fields)
        return self._lines.filter(F.isnull("reason")).select(*LINE_KEY, *values)

    def select(self, **source_names: Iterable[str]) -> DataFrame:
        """Like :meth:`table`, but return only the given columns, each coalesced from its sources."""
        fields_by_name = {field.column_name: field for field in self.fields}
        values = []
        for name, candidates in source_names.items():
            matches = [
                fields_by_name[source].value()
                for source in candidates
                if source in fields_by_name
            ]
            if not matches:
                raise ValueError(
                    f"no file has a column {' or '.join(candidates)}, only {[*fields_by_name]}"
                )
            values.append(F.coalesce(*matches).alias(name))
        return self._lines.filter(F.isnull("reason")).select(*LINE_KEY, *values)

    def cells(self) -> DataFrame:
        """Return one row per cell (long format), with its ``text`` and typed value."""
        names = F.lit([field.column_name for field in self.fields]).cast(
            "array<string>"
        )
        types = F.lit([field.data_type for field in self.fields]).cast("array<string>")
        cell = F.col("text")
        data_type = F.col("data_type")
        values = {
            VALUE_COLUMNS[type_name]: F.when(data_type == type_name, parser(cell))
            for type_name, parser in TYPE_PARSERS.items()
        }
        is_bad = (cell != "") & (data_type != "string") & F.isnull("long_value")
        return (
            _explode_cells(self._lines)
            .withColumn("column_name", F.get(names, "position"))
            .withColumn("data_type", F.get(types, "position"))
            .withColumns(values)
            .withColumn("is_bad", is_bad & F.isnull("double_value"))
            .select(*LINE_KEY, "column_name", "data_type", "is_bad", *values, "text")
        )

    def rejected(self) -> DataFrame:
        """Return the invalid cells and malformed lines, with their ``text`` and ``reason``.

        Lines have a null ``column_name`` and the reason ``bad_quoting``, ``no_header`` or
        ``wrong_width``. Cells have the reason ``not_a_bigint`` or ``not_a_double``.
        """
        lines = self._lines.filter(F.isnotnull("reason"))
        reason = F.concat(F.lit("not_a_"), "data_type").alias("reason")
        cells = (
            self.cells()
            .filter("is_bad")
            .select(*LINE_KEY, "column_name", "text", reason)
        )
        return cells.unionByName(
            lines.select(*LINE_KEY, "text", "reason"), allowMissingColumns=True
        )


def _with_parsed_cells(lines: DataFrame) -> DataFrame:
    """Add each line's ``record`` and its ``cells``, which are null if its quoting is malformed."""
    records = lines.withColumn(
        "record", text.once(text.without_line_marks(F.col("line")))
    )
    return records.withColumn("cells", text.once(text.strict_fields(F.col("record"))))


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_lines = _with_parsed_cells(lines.filter(F.col("line_no") == 1)).dropna(
        subset="cells"
    )
    return first_lines.selectExpr("file_id", "record AS header", "cells AS headings")


def _count_files_per_column(headers: DataFrame) -> dict[str, int]:
    exploded_names = F.posexplode(F.array_distinct("headings")).alias("place", "name")
    column_counts = (
        headers.select("file_id", exploded_names)
        .groupBy("name")
        .agg(
            F.count("*").alias("n_files"),
            F.min(F.struct("file_id", "place")).alias("first"),
        )
        .orderBy("first")
        .take(MAX_COLUMNS + 1)
    )
    if len(column_counts) > MAX_COLUMNS:
        raise ValueError(
            f"the files name over {MAX_COLUMNS} columns; do they have header lines?"
        )
    return {row.name: row.n_files for row in column_counts}


def _build_file_layouts(headers: DataFrame, column_names: list[str]) -> SkewAwareLookup:
    """Build a lookup of each file's header, width and column indices (``places``, -1 if absent)."""
    indices = F.transform(
        F.lit(column_names).cast("array<string>"),
        lambda name: (F.array_position("headings", name) - 1).cast("int"),
    )
    width = F.size("headings").alias("width")
    layouts = headers.select("file_id", "header", width, indices.alias("places"))
    return SkewAwareLookup.stored(layouts, "file_id")


def _parse_records(lines: DataFrame, layouts: SkewAwareLookup) -> DataFrame:
    """Parse lines into aligned ``cells``; malformed lines get ``text`` and ``reason`` instead."""
    reason = (
        F.when(F.isnull("cells"), "bad_quoting")
        .when(F.isnull("header"), "no_header")
        .when(F.size("cells") != F.col("width"), "wrong_width")
    )
    aligned_cells = F.transform("places", lambda index: F.get("cells", index))
    return (
        _with_parsed_cells(layouts.attach(lines.filter(F.col("line_no") >= 1), "left"))
        .filter((F.col("record") != "") & ~F.col("record").eqNullSafe(F.col("header")))
        .withColumn("reason", reason)
        .select(
            *LINE_KEY,
            "reason",
            F.when(F.isnull("reason"), aligned_cells).alias("cells"),
            F.when(F.isnotnull("reason"), F.col("line")).alias("text"),
        )
    )


def _explode_cells(parsed_df: DataFrame) -> DataFrame:
    cells = parsed_df.select(*LINE_KEY, F.posexplode("cells").alias("position", "text"))
    return cells.filter(F.isnotnull("text"))


def _count_cell_types(parsed_df: DataFrame) -> dict[int, _TypeCounts]:
    cell = F.col("text")
    cells = _explode_cells(parsed_df).withColumn(
        "is_number", text.to_decimal(cell).isNotNull()
    )
    is_number = F.col("is_number")
    has_fraction = cell.rlike("[.eE]")
    counts_df = cells.groupBy("position").agg(
        F.count("*"),
        F.count_if(cell != ""),
        F.count_if(is_number),
        F.count(F.when(is_number & ~has_fraction, cell.try_cast("bigint"))),
        F.count_if(is_number & has_fraction),
    )
    return {position: _TypeCounts(*counts) for position, *counts in counts_df.collect()}


def _deduplicate_column_names(column_names: Iterable[str]) -> dict[str, str]:
    """Map each name to a unique one, adding a numeric suffix on a case-insensitive collision."""
    used_names, unique_names = set(LINE_KEY), {}
    for column_name in column_names:
        base_name = column_name or "unnamed"
        candidates = (
            f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
        )
        unique_names[column_name] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(unique_names[column_name].lower())
    return unique_names
