"""Shared utilities for span detection: regex rules, labelled example sampling and table scans."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.draws import SEED, is_sampled
from reeltone.llm.batches import map_texts
from reeltone.llm.corpus import Corpus, text_or_empty

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


class Span(NamedTuple):
    """A labelled, half-open ``[start, end)`` range of code points."""

    kind: str
    start: int
    end: int


class Tagger(Protocol):
    def tag(self, texts: list[bytes]) -> list[list[Span]]:
        """Return the spans found in each UTF-8 encoded text."""


@dataclass(frozen=True)
class RegexRule:
    """A rule that finds leftmost, non-overlapping ``pattern`` matches, filtered by ``accepts``.

    If the pattern starts with a repeated character class, set ``opening`` to that class. A
    pattern that fails at the start of a run of those characters fails throughout the run, so
    skipping the run keeps the search linear in the text length.
    """

    kind: str
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    opening: str | None = None

    def spans(self, text: str) -> Iterator[Span]:
        pattern = (
            f"{self.pattern}|(?P<skipped>{self.opening}+)"
            if self.opening
            else self.pattern
        )
        for match in re.finditer(pattern, text, re.ASCII):
            if match.lastgroup != "skipped" and self.accepts(match):
                yield Span(self.kind, *match.span())


def find_rule_spans(texts: list[bytes], rules: Sequence[RegexRule]) -> list[list[Span]]:
    """Return the rule matches in each text, ordered by rule and then by start offset."""
    spans_by_text = [[] for _ in texts]
    text_array = pa.array(texts, pa.large_binary())
    for rule in rules:
        # Prefilter with Arrow, which detects a match much faster but does not return offsets.
        for i in np.flatnonzero(pc.match_substring_regex(text_array, rule.pattern)):
            spans_by_text[i] += rule.spans(texts[i].decode())
    return spans_by_text


def find_spans(
    docs: DataFrame,
    rules: Sequence[RegexRule],
    tagger: Tagger | None,
    sort_key: Callable[[Span], tuple],
    text_column: str,
) -> DataFrame:
    """Add ``base_spans`` (rule matches) and ``spans`` (rule matches plus tagger predictions).

    Both are sorted by ``sort_key``. Predicted spans contained in a base span are dropped.
    """

    def scan_batch(texts: list[bytes]) -> list[tuple]:
        predictions = tagger.tag(texts) if tagger else [[]] * len(texts)
        return [
            (
                sorted(base, key=sort_key),
                sorted(base + _drop_covered_spans(predicted, base), key=sort_key),
            )
            for base, predicted in zip(
                find_rule_spans(texts, rules), predictions, strict=True
            )
        ]

    corpus = Corpus.of(docs, text=text_or_empty(text_column))
    result = map_texts(
        "text", f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}", lambda: scan_batch
    )
    scanned = corpus.rows.withColumn("found", result).select("*", "found.*")
    return corpus.restore(scanned, "base_spans", "spans")


def sample_excerpts(
    labelled: DataFrame,
    limit: int,
    width: int,
    seed: int = SEED,
    **full_text_columns: Column,
) -> list[tuple]:
    """Sample up to ``limit`` excerpts, with their spans, from a table of ``text`` and ``spans``.

    Texts are sampled by hash and deduplicated. Each yields one candidate excerpt around every
    span and one at a random offset. Excerpts are ``width`` characters long, extended where needed
    to avoid splitting a span. Null texts and null spans are ignored. ``full_text_columns`` are
    evaluated on the full text, and their values follow the spans in each tuple.
    """
    fraction = min(1.0, 2 * limit / max(labelled.count(), 1))
    valid_spans = F.expr("filter(spans, s -> s.kind IS NOT NULL AND s.start < s.end)")
    sampled = (
        labelled.filter(is_sampled(fraction, F.xxhash64("text"), seed=seed))
        .select(
            F.make_valid_utf8("text").alias("text"),
            F.nvl(valid_spans, F.array()).alias("spans"),
        )
        .distinct()
    )

    def jitter_start(span: Column) -> Column:
        return span["start"] - F.pmod(F.xxhash64("size", span), F.lit(width // 2 + 1))

    random_start = F.pmod(F.xxhash64("text"), "size")
    starts = F.array_append(F.transform("spans", jitter_start), random_start)
    max_start = F.col("size") - width
    starts = F.transform(
        starts, lambda start: F.greatest(F.least(start, max_start), F.lit(0))
    )
    excerpts = (
        sampled.withColumns({"size": F.length("text"), **full_text_columns})
        .filter(F.col("size") > 0)
        .withColumn("at", F.explode(F.array_distinct(starts)))
        .withColumn("stop", F.col("at") + width)
        .withColumns(_expand_excerpt_bounds(width // 8))
        .withColumns(_expand_excerpt_bounds(0))
        .selectExpr(
            "substring(text, at + 1, least(stop, size) - at) AS text",
            """transform(filter(spans, s -> s.end > at AND s.start < stop),
                s -> struct(s.kind, greatest(s.start - at, 0), s.end - at)) AS spans""",
            *full_text_columns,
        )
    )
    rows = (
        excerpts.orderBy(F.xxhash64(F.lit(seed), "text", "spans"))
        .limit(limit)
        .collect()
    )
    return [
        (
            text,
            [Span(kind, start, min(end, len(text))) for kind, start, end in spans],
            *extras,
        )
        for text, spans, *extras in rows
    ]


def _expand_excerpt_bounds(margin: int) -> dict[str, Column]:
    """Return the excerpt bounds, each extended ``margin`` past any span it would split."""

    def spans_crossing(bound_column: str) -> Column:
        return F.expr(
            f"filter(spans, s -> s.start < {bound_column} AND {bound_column} < s.end)"
        )

    lower = F.array_min(spans_crossing("at")["start"]) - margin
    upper = F.array_max(spans_crossing("stop")["end"]) + margin
    return {
        "at": F.greatest(F.least("at", lower), F.lit(0)),
        "stop": F.greatest("stop", upper),
    }


def group_spans_by_text(
    n_texts: int, text_indices: np.ndarray, *fields: Sequence
) -> list[list[Span]]:
    """Build spans from parallel arrays of their ``fields`` and group them by text index."""
    spans_by_text = [[] for _ in range(n_texts)]
    for text_index, *span in zip(text_indices.tolist(), *fields, strict=True):
        spans_by_text[text_index].append(Span(*span))
    return spans_by_text


def _drop_covered_spans(spans: list[Span], base_spans: list[Span]) -> list[Span]:
    if not spans or not base_spans:
        return spans
    starts, ends = zip(*sorted(span[1:] for span in base_spans), strict=True)
    max_ends = list(accumulate(ends, max, initial=0))
    return [
        span for span in spans if span.end > max_ends[bisect_right(starts, span.start)]
    ]
