"""Load CSV files with a header row into a typed table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reeltone.sources.files import join_quoted_lines, read_lines
from reeltone.sources.inferred_csv import ParsedCsv
from reeltone.sources.store import OutputStore

logger = logging.getLogger(__name__)


def run(
    lines: DataFrame,
    store: OutputStore,
    name: str,
    types: Mapping[str, str] | None = None,
) -> ParsedCsv:
    """Parse numbered ``lines``, inferring the type of each column not specified in ``types``.

    Writes the typed table ``name``, the schema and type inference vote counts as
    ``<name>_schema``, and the invalid cells and lines as ``<name>_rejected``.
    """
    parsed = ParsedCsv.parse(lines, types)
    store.save(f"{name}_schema", parsed.schema())
    store.save(f"{name}_rejected", parsed.rejected())
    store.save(name, parsed.table())
    for field in parsed.fields:
        field_stats = field.column_name, field.data_type, field.n_bad, field.n_cells
        logger.info("%s: %r is a %s; %d of %d cells are bad", name, *field_stats)
    return parsed


def run_on_files(
    spark: SparkSession,
    csv_files: str,
    out_dir: str,
    name: str = "records",
    types: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Run the job on a file, directory or glob, and return the inferred schema.

    With ``multi_line``, quoted fields may contain line breaks and ``line_no`` counts records.
    """
    lines = read_lines(spark, csv_files)
    if multi_line:
        lines = join_quoted_lines(lines).toDF(*lines.columns)
    return run(lines, OutputStore(spark, out_dir), name, dict(types or {})).schema()
