"""Utilities for text spans, given as half-open ``[start, end)`` ranges of code points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

RANGES_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in an array column, like :func:`merge_ranges`."""

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        lower = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        upper = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            lower, upper, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
        )

    # Wrap the sorted bounds in a one-element array so they are sorted once, not once per span.
    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return F.transform(
        F.array(F.struct(starts.alias("starts"), ends.alias("ends"))), merge_sorted
    )[0]


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each contiguous range of ``text`` covered by ``spans`` with ``replacement``.

    Spans may overlap and need not be sorted. A text without spans, including a null text, is
    returned unchanged and is not sent to the Python worker.
    """

    def replace_in_text(value: str, ranges: list[dict]) -> str:
        starts, ends = merge_ranges(
            *np.array([(r["start"], r["end"]) for r in ranges]).T
        )
        uncovered_ranges = zip(
            [0, *ends.tolist()], [*starts.tolist(), None], strict=True
        )
        return replacement.join(value[start:end] for start, end in uncovered_ranges)

    def replace_in_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists, strict=True)
        results = (
            replace_in_text(t.as_py(), s.as_py()) if t.is_valid else None
            for t, s in pairs
        )
        return pa.array(results, pa.string(), size=len(texts))

    udf_input = F.when(F.size(spans) > 0, F.make_valid_utf8(text))
    return F.coalesce(F.arrow_udf(replace_in_batch, "string")(udf_input, spans), text)
