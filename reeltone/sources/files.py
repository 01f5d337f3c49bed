"""Read text files as numbered lines or records, the input format of the CSV loaders."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reeltone import settings
from reeltone.functions import text
from reeltone.operators.ordering import with_row_index
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import materialize

RUN_KEY = ("file_id", "run")
RECORD_KEY = ("file_id", "record_no")


class LoadResult(NamedTuple):
    """The output of a loader: typed rows, and rejected text with a ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def read_unordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a UTF-8 file, folder or glob without tracking their order."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def with_csv_fields(
    lines: DataFrame, header: str, field_names: Sequence[str]
) -> DataFrame:
    """Parse each line as one CSV record, skipping empty lines and ``header``.

    Adds a string column for each of ``field_names``, and an ``is_well_formed`` flag.
    """
    record = F.col("record")
    field_cols = (
        text.field_text(F.get("raw", i)).alias(name)
        for i, name in enumerate(field_names)
    )
    return (
        lines.withColumn("record", text.once(text.without_line_marks(F.col("line"))))
        .filter(~record.isin("", header))
        .withColumn("raw", text.once(text.split_fields(record)))
        .withColumn("is_well_formed", text.is_well_formed(record, len(field_names)))
        .select(*lines.columns, "is_well_formed", *field_cols)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, folder or glob as ``file_id``, ``line_no`` and ``line``.

    Files are numbered from 1 in path order, and lines from 1 within each file. A large file
    is read in parallel, and each split's line numbers are offset by the line count of the
    preceding splits.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    splits = materialize(
        lines.groupBy("path", "split").agg(
            F.count("*").alias("n"), F.max("serial").alias("last")
        )
    )
    files = with_row_index(splits.select("path").distinct(), ["path"])
    last_line_no = F.sum("n").over(Window.partitionBy("path").orderBy("split"))
    split_offsets = splits.join(files, "path").select(
        "path",
        "split",
        (F.col("position") + 1).alias("file_id"),
        (last_line_no - F.col("last")).alias("shift"),
    )
    joined_df = SkewAwareLookup.computed(split_offsets, "path", "split").attach(lines)
    return joined_df.select(
        "file_id", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge numbered lines into CSV records: ``file_id``, ``record_no`` and ``record``.

    A quoted field can span any number of lines, provided its quote closes at the end of a field.
    Otherwise it is treated as truncated: it never closes, or closes mid-field on what is really
    the opening quote of another record. Its record then ends at the line that opened the quote,
    and parsing restarts on the next line. This depends only on the content, never on its size.
    """
    run = F.floor(F.col("line_no") / settings.TILE_ROWS.get(lines.sparkSession))
    lines = _with_record_no(
        _with_is_open(_with_will_close(lines.withColumn("run", run)))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return lines.groupBy(*RECORD_KEY).agg(
        F.array_join(sorted_lines, "\n").alias("record")
    )


def _with_will_close(lines: DataFrame) -> DataFrame:
    """Add ``will_close``: whether a quote left open at the end of a line would close properly.

    This depends only on the next line with a closing quote. That line is looked up in the same
    run (a chunk of consecutive lines) first, then in a summary table with one row per run.
    """

    def next_non_null(
        value: Column | str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        desc_window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(value, ignorenulls=True).over(lookahead_window)

    is_valid_close = text.closes_quote_well(F.col("line"))
    first_closing = F.min_by(
        is_valid_close, F.when(is_valid_close.isNotNull(), F.col("line_no"))
    )
    runs = (
        lines.groupBy(*RUN_KEY)
        .agg(first_closing.alias("first_closing"))
        .select(
            *RUN_KEY, next_non_null("first_closing", ["file_id"], "run").alias("beyond")
        )
    )
    will_close = F.coalesce(
        next_non_null(is_valid_close, RUN_KEY, "line_no"), "beyond", F.lit(False)
    )
    return (
        SkewAwareLookup.computed(runs, *RUN_KEY)
        .attach(lines)
        .withColumn("will_close", will_close)
    )


def _with_is_open(lines: DataFrame) -> DataFrame:
    """Add ``is_open``: whether a line ends inside a quoted field that continues on the next line.

    The quote state depends on all preceding lines, which is why Spark reads multiline CSV in a
    single task. To parallelize this, each run is evaluated for both initial states, outside and
    inside quotes. A scan over one row per run then resolves the actual initial state.
    """
    line = F.col("line")
    will_close = F.col("will_close")
    lines = lines.withColumns(
        {
            "open_from_outside": will_close & text.ends_in_open_quote(line),
            "open_from_inside": will_close
            & text.ends_in_open_quote(F.concat(F.lit('"'), line)),
        }
    )
    run_window = Window.partitionBy(*RUN_KEY).orderBy("line_no")
    lines = materialize(
        lines.withColumns(
            {
                "open_from_outside": _is_quote_open_after(run_window, at_start=False),
                "open_from_inside": _is_quote_open_after(run_window, at_start=True),
                "is_last": F.lead("line_no").over(run_window).isNull(),
            }
        )
    )
    file_window = Window.partitionBy("file_id").orderBy("run")
    runs = (
        lines.filter("is_last")
        .withColumn("ends_inside", _is_quote_open_after(file_window, at_start=False))
        .select(
            *RUN_KEY,
            F.lag("ends_inside", default=False)
            .over(file_window)
            .alias("starts_inside"),
        )
    )
    is_open = F.expr("if(starts_inside, open_from_inside, open_from_outside)")
    return (
        SkewAwareLookup.computed(runs, *RUN_KEY)
        .attach(lines)
        .withColumn("is_open", is_open)
    )


def _with_record_no(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``record_no`` per file by counting record ends within and before each run."""
    n_ends = F.count_if(~F.col("is_open"))
    preceding_frame = (Window.unboundedPreceding, -1)
    file_window = Window.partitionBy("file_id").orderBy("run")
    offset = F.sum("n_ends").over(file_window) - F.col("n_ends")
    runs = (
        lines.groupBy(*RUN_KEY)
        .agg(n_ends.alias("n_ends"))
        .select(*RUN_KEY, offset.alias("before"))
    )
    run_window = (
        Window.partitionBy(*RUN_KEY).orderBy("line_no").rowsBetween(*preceding_frame)
    )
    record_no = (F.col("before") + n_ends.over(run_window) + 1).alias("record_no")
    joined_df = SkewAwareLookup.computed(runs, *RUN_KEY).attach(lines)
    return materialize(
        joined_df.select(*RUN_KEY, "line_no", "line", "is_open", record_no)
    )


def _is_quote_open_after(window: WindowSpec, at_start: bool) -> Column:
    """Return the quote state after the rows in ``window``; each row keeps, flips or resets it."""
    from_outside = F.col("open_from_outside")
    from_inside = F.col("open_from_inside")
    is_flipped = F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
    reset_state = F.when(from_outside == from_inside, from_outside != is_flipped)
    last_reset_state = F.last(reset_state, ignorenulls=True).over(window)
    return F.coalesce(last_reset_state, F.lit(at_start)) != is_flipped
