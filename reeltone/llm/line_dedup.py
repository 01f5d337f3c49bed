"""Corpus-wide deduplication of lines, paragraphs and passages.

Each unit is normalised to its lower-cased words, without punctuation or whitespace, and hashed to
a 128-bit digest. Digests are grouped across the corpus. The first occurrence of each is kept, and
the others are removed from their texts at their original offsets.

Line matching misses passages pasted into the middle of a line, so some word n-grams are units
too. They are selected by content using winnowing (Schleimer, Wilkerson and Aiken, 2003), which
picks the same n-grams in every occurrence of a long enough passage. These may not reach the
passage's boundaries, so a second pass extends the n-grams near the edge of a removed span one word
at a time, in all their occurrences, and deduplicates the extended units in the same way.
All extensions of an endpoint are shuffled as one bundle row, unless its n-gram is a hot key, in
which case they are split up to avoid skew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone import settings
from reeltone.functions.numeric import total
from reeltone.llm.batches import chunk_texts, to_utf8_bytes
from reeltone.llm.corpus import DOCUMENT_KEY, MAX_SIEVE_WORDS, Corpus
from reeltone.llm.shuffles import eager_shuffle_cleanup
from reeltone.llm.spans import (
    RANGES_SCHEMA,
    replace_spans,
    merge_ranges,
    merged,
    total_length,
)
from reeltone.llm.tokens import GOLDEN_RATIO_64, LETTERS_AND_DIGITS, Tokens, mix64
from reeltone.operators.skew import MAX_HOT_KEYS, SkewAwareLookup, get_sample_fraction
from reeltone.sources.scratch import materialize_with_metrics

UNIT_DELIMITERS = {"line": rb"\n", "paragraph": rb"\n(?:[ \t\r]*+\n)++"}
PASSAGE_WORDS = 50

_SPAN_COLUMNS = (*DOCUMENT_KEY, "start", "end")
_ORDER_COLUMNS = ("rank", *_SPAN_COLUMNS)
_DIGEST_COLUMNS = ("digest_high", "digest_low")
_OCCURRENCES_SCHEMA = (
    "rank double, id bigint, mark bigint, start bigint, end bigint, before int, after int, "
    "digest_high bigint, digest_low bigint, is_beaten boolean, is_line boolean"
)
# A bundle holds the units of one text that share the same ``digest_low``.
_BUNDLES_SCHEMA = (
    "rank double, id bigint, mark bigint, digest_low bigint, is_beaten boolean, "
    "start array<int>, end array<int>, digest_high array<bigint>"
)
_SPANS_SCHEMA = "id bigint, mark bigint, start bigint, end bigint"
# Each shift selects six bits of a key, which index a bit in the key's Bloom filter cell.
_BLOOM_BIT_SHIFTS = (34, 40, 46, 52, 58)


def remove_duplicate_spans(
    docs: DataFrame,
    *,
    unit: str = "line",
    min_words: int = 1,
    passage_words: int | None = PASSAGE_WORDS,
    rank: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row of ``docs`` with duplicate spans removed from its text.

    ``unit`` is ``line`` or ``paragraph``. Units with fewer than ``min_words`` words are exempt; the
    default is one, since boilerplate is often short. A duplicate unit is removed with its line
    break. Every duplicate passage of at least ``passage_words`` words is removed from its first
    word to its last, as is a shorter one in which the same n-gram is selected; None disables
    passage deduplication. The first occurrence is the one with the lowest numeric ``rank``, then
    the lowest id, then the lowest offset, so duplicates within one text are removed too.

    Adds ``deduped_text``, ``removed`` (the removed spans, as code point offsets into the original)
    and ``removed_chars`` (their total length). That total is split into ``line_chars``, removed as
    whole lines or paragraphs, and ``passage_chars``, removed only as part of a passage.

    Each batch is deduplicated locally first, so even a line shared by a third of all documents
    sends only one candidate per batch to its digest's partition. Only texts with spans to remove
    are shuffled for the join, and a heavily duplicated row is spread across many tasks.

    Null and empty texts are unchanged, and long texts are processed in full. Null ranks and ids
    sort last. Rows with the same id and text are treated as one document at their lowest rank and
    get the same result. Empty input returns an empty result.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {sorted(UNIT_DELIMITERS)}, not {unit!r}")
    rank = F.nanvl(F.lit(rank).cast("double"), F.lit(None))
    corpus = Corpus.of_documents(
        docs,
        id_column,
        text_column,
        rank=F.nvl(rank, F.lit(np.inf)),
        original=F.col(text_column),
    )
    extractor = UnitExtractor(UNIT_DELIMITERS[unit], max(min_words, 1), passage_words)
    texts_df = corpus.rows.select(
        "rank", *DOCUMENT_KEY, to_utf8_bytes("text").alias("text")
    )
    duplicates_df = _find_duplicate_occurrences(
        texts_df.mapInArrow(extractor.occurrences, _OCCURRENCES_SCHEMA)
    )
    if passage_words:
        with eager_shuffle_cleanup(docs.sparkSession):
            spans_df, (n_endpoints,) = materialize_with_metrics(
                _merge_duplicate_spans(duplicates_df), total(F.size("loose_ends"))
            )
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            EndpointBloomFilter.of(spans_df, n_endpoints)
        )
        bundles_df = texts_df.mapInArrow(
            lambda batches: extractor.extensions(bloom_filter.value, batches),
            _BUNDLES_SCHEMA,
        )
        sort_columns = "digest_low", "rank", *DOCUMENT_KEY
        bundles_df = bundles_df.repartition("digest_low").sortWithinPartitions(
            *sort_columns
        )
        extended_df = bundles_df.mapInArrow(_extend_duplicate_spans, _SPANS_SCHEMA)
        duplicates_df = spans_df.select(*_SPAN_COLUMNS, "line_chars").union(
            extended_df.select(*_SPAN_COLUMNS, F.lit(0))
        )
    removed_spans = merged(F.collect_set(F.struct("start", "end"))).alias("removed")
    line_chars = F.sum("line_chars") if passage_words else _line_coverage()
    removals_df = duplicates_df.groupBy(*DOCUMENT_KEY).agg(
        removed_spans, line_chars.alias("line_chars")
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        removal_lookup = SkewAwareLookup.computed(removals_df, *DOCUMENT_KEY)
    result_df = (
        corpus.with_exceptions(removal_lookup)
        .withColumn("removed", F.coalesce("removed", F.array().cast(RANGES_SCHEMA)))
        .withColumn("removed_chars", total_length(F.col("removed")))
        .withColumn("line_chars", F.coalesce("line_chars", F.lit(0)))
        .withColumn("passage_chars", F.col("removed_chars") - F.col("line_chars"))
        .withColumn("deduped_text", replace_spans(F.col("original"), F.col("removed")))
    )
    count_columns = "removed_chars", "line_chars", "passage_chars"
    return corpus.restore(result_df, "deduped_text", "removed", *count_columns)


def _line_coverage() -> Column:
    """Count the distinct code point positions covered by a group's lines or paragraphs."""
    return total_length(
        merged(F.collect_set(F.when(F.col("is_line"), F.struct("start", "end"))))
    )


def _find_duplicate_occurrences(occurrences_df: DataFrame) -> DataFrame:
    """Return all occurrences except the first of each digest."""
    # Duplicates already flagged within their batch need no comparison, so salt them to avoid skew.
    salt = F.when(F.col("is_beaten"), F.xxhash64(*DOCUMENT_KEY, "start"))
    digest_window = Window.partitionBy(*_DIGEST_COLUMNS, salt).orderBy(*_ORDER_COLUMNS)
    position = F.struct(*DOCUMENT_KEY, "start")
    first_position = F.first(position).over(
        digest_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_duplicate = F.col("is_beaten") | (position != first_position)
    return occurrences_df.withColumn("is_later", is_duplicate).filter("is_later")


def _extend_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of all but the first unit of each digest, merged within each bundle.

    Bundles must be sorted by ``digest_low`` and then in occurrence order. Only the first
    occurrences for a batch's last ``digest_low`` then need to be carried into the next batch,
    regardless of how many duplicates follow.
    """
    carryover = np.zeros((0, 5), np.int64)
    for batch in filter(len, batches):
        row = batch["start"].value_parent_indices().to_numpy()
        start, end, high = (
            batch[name].flatten().to_numpy() for name in ("start", "end", "digest_high")
        )
        low, doc_id, mark = (
            batch[name].to_numpy()[row] for name in ("digest_low", *DOCUMENT_KEY)
        )
        is_duplicate = batch["is_beaten"].to_numpy(zero_copy_only=False)[row]
        candidates = np.flatnonzero(~is_duplicate)
        units = np.vstack(
            [carryover, np.column_stack([low, high, doc_id, mark, start])[candidates]]
        )
        first_indices = _first_occurrence_indices(units[:, 0], units[:, 1])
        # Copies of a row have units at identical positions, which must not count as duplicates.
        is_duplicate[candidates] = (units != units[first_indices]).any(axis=1)[
            len(carryover) :
        ]
        carryover = units[
            (first_indices == np.arange(len(units))) & (units[:, 0] == low[-1])
        ]

        starts, ends = merge_ranges(
            (row << 32 | start)[is_duplicate], (row << 32 | end)[is_duplicate]
        )
        documents = batch.select(DOCUMENT_KEY).take(starts >> 32)
        yield pa.record_batch(
            [*documents.columns, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], _SPAN_COLUMNS
        )


def _first_occurrence_indices(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the index of each digest's first occurrence; equal ``low`` values must be adjacent."""
    order = np.argsort(high, kind="stable")
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_first][np.cumsum(is_first) - 1]
    return first_indices


def _merge_duplicate_spans(duplicates_df: DataFrame) -> DataFrame:
    """Merge duplicate units into contiguous spans and collect their extendable endpoints.

    ``loose_ends`` lists the n-gram endpoints whose extension could reach beyond the span. The high
    half of an n-gram's digest identifies its left endpoint, and the low half its right endpoint.
    ``sampled`` holds a random sample of unit digests, used to detect hot keys.
    """
    fraction = get_sample_fraction(settings.TILE_ROWS.get(duplicates_df.sparkSession))
    sampled_digest = F.when(F.rand(seed=0) < fraction, F.array(*_DIGEST_COLUMNS))
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    left_endpoint = F.when(
        F.col("start") - F.col("before") < F.col("opening"), F.col("digest_high")
    )
    right_endpoint = F.struct(
        (F.col("end") + F.col("after")).alias("reach"), "digest_low"
    )
    extendable_rights = F.filter(
        "rights", lambda endpoint: endpoint["reach"] > F.col("end")
    )["digest_low"]
    return (
        duplicates_df.withColumn("opening", span_start)
        .withColumn("opening", F.max("opening").over(doc_window))
        .withColumn("sampled", sampled_digest)
        .groupBy(*DOCUMENT_KEY, "opening")
        .agg(
            F.max("end").alias("end"),
            F.collect_set(left_endpoint).alias("lefts"),
            F.collect_set(right_endpoint).alias("rights"),
            F.flatten(F.collect_set("sampled")).alias("sampled"),
            _line_coverage().alias("line_chars"),
        )
        .select(
            *DOCUMENT_KEY,
            F.col("opening").alias("start"),
            "end",
            F.array_union("lefts", extendable_rights).alias("loose_ends"),
            "sampled",
            "line_chars",
        )
    )


@dataclass(frozen=True)
class EndpointBloomFilter:
    """A Bloom filter of extendable endpoints. False positives do not affect the result.

    ``crowded`` holds the hot keys: endpoints of the most frequent n-grams. They only affect how
    units are partitioned.
    """

    cells: np.ndarray
    crowded: np.ndarray

    @classmethod
    def of(cls, spans_df: DataFrame, n_endpoints: int) -> EndpointBloomFilter:
        cells = np.zeros(min(MAX_SIEVE_WORDS, n_endpoints + 1), np.int64)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BLOOM_BIT_SHIFTS
        )
        cell_masks = (
            spans_df.select(F.explode("loose_ends").alias("key"))
            .groupBy(F.pmod("key", F.lit(len(cells))).alias("cell"))
            .agg(F.bit_or(F.expr(bitmask_sql)).alias("marks"))
            .toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["marks"].to_numpy()
        threshold = settings.TILE_ROWS.get(spans_df.sparkSession)
        counts_df = (
            spans_df.select(F.explode("sampled").alias("key")).groupBy("key").count()
        )
        hot_keys_df = counts_df.filter(
            F.col("count") > threshold * get_sample_fraction(threshold)
        )
        top_keys = hot_keys_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).toArrow()
        return cls(cells, top_keys["key"].to_numpy())

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bitmasks = np.bitwise_or.reduce(
            [1 << (keys >> shift & 63) for shift in _BLOOM_BIT_SHIFTS]
        )
        return self.cells[keys % len(self.cells)] & bitmasks == bitmasks


@dataclass(frozen=True)
class UnitExtractor:
    """Extracts deduplication units (lines, paragraphs and n-grams) from texts.

    Each unit is an array row holding its text index, start and end, start and end when fully
    extended, the two digest halves, and whether it is a line or paragraph.
    """

    unit_end: bytes
    min_words: int
    passage_words: int | None

    def occurrences(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each batch's units, flagging duplicates of an earlier unit in the same batch."""
        for batch in filter(len, batches):
            documents = batch.drop_columns("text")
            unit_chunks = []
            row_offset = 0
            for texts in chunk_texts(batch["text"]):
                unit_chunks.append(
                    self._units(texts) + [row_offset, 0, 0, 0, 0, 0, 0, 0]
                )
                row_offset += len(texts)
            yield _to_occurrence_batch(
                documents,
                *_mark_batch_duplicates(documents, np.concatenate(unit_chunks)),
            )

    def extensions(
        self, sieve: EndpointBloomFilter, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield bundles of extended n-grams, deduplicated per chunk and extension length."""
        for batch in filter(len, batches):
            row_offset = 0
            for texts in chunk_texts(batch["text"]):
                documents = batch.drop_columns("text").slice(row_offset, len(texts))
                units_by_length = filter(len, self._extended(sieve, texts))
                if results := [
                    _merge_overlapping_duplicates(
                        *_mark_batch_duplicates(documents, units)
                    )
                    for units in units_by_length
                ]:
                    units, is_duplicate = map(
                        np.concatenate, zip(*results, strict=True)
                    )
                    yield _to_bundle_batch(
                        documents, *_merge_overlapping_duplicates(units, is_duplicate)
                    )
                row_offset += len(texts)

    def _units(self, texts: list[bytes]) -> np.ndarray:
        """Return the lines or paragraphs, followed by the n-grams selected by winnowing."""
        words = _tokenize_words(texts)
        hashes = words.hashes()
        text_indices = words.text_numbers()
        units = lines = self._between_breaks(words)
        if self.passage_words:
            units = np.concatenate(
                [lines, _winnow(words, hashes, text_indices, self.passage_words)]
            )
        text_indices = text_indices[units[:, :1]]
        byte_ranges = np.hstack(
            [units[:, 2:], self._reach(words, units, text_indices[:, 0])]
        )
        spans = words.code_points(byte_ranges, text_indices)
        is_line = np.arange(len(units)) < len(lines)
        digests = _unit_digests(hashes, units, self.passage_words)
        return np.column_stack([text_indices, spans, digests, is_line])

    def _extended(
        self, sieve: EndpointBloomFilter, texts: list[bytes]
    ) -> Iterator[np.ndarray]:
        """Yield the selected n-grams grown at each extendable endpoint by one word, two, and so on.

        The high half of the digest hashes every added word. The low half hashes only the first,
        which keeps an endpoint's units in one partition; for a hot key it hashes all of them, which
        spreads the units across partitions.
        """
        words = _tokenize_words(texts)
        hashes = words.hashes()
        text_indices = words.text_numbers()
        ngrams = _winnow(words, hashes, text_indices, self.passage_words)
        digests = _unit_digests(hashes, ngrams, self.passage_words)
        ngram_index, side = np.nonzero(sieve.passes(digests))
        first = ngrams[ngram_index, 0]
        last = ngrams[ngram_index, 1] - 1
        text_index = text_indices[first]
        key = digests[ngram_index, side]
        chained_hash = digests[ngram_index, 1 - side]
        starts, ends = words.code_points(
            np.stack([words.starts, words.ends]), text_indices
        )
        is_hot_key = np.isin(key, sieve.crowded)
        for step in range(_winnowing_margin(self.passage_words)):
            first, last = first - (1 - side), last + side
            added_hash = hashes.take(np.where(side, last, first), mode="clip")
            chained_hash = mix64(chained_hash.view(np.uint64) + added_hash).view(
                np.int64
            )
            key = np.where(is_hot_key | (step == 0), key + chained_hash, key)
            in_bounds = (first >= words.bounds[text_index]) & (
                last < words.bounds[text_index + 1]
            )
            span = starts.take(first, mode="clip"), ends.take(last, mode="clip")
            yield np.column_stack(
                [text_index, *span, *span, chained_hash, key, np.zeros_like(key)]
            )[in_bounds]

    def _reach(
        self, words: Tokens, units: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Return each unit's fully extended byte range; lines of n-gram length count as n-grams."""
        if not self.passage_words:
            return units[:, 2:]
        margin = _winnowing_margin(self.passage_words)
        first = np.maximum(units[:, 0] - margin, words.bounds[text_indices])
        last = np.minimum(units[:, 1] + margin, words.bounds[text_indices + 1]) - 1
        extended_ranges = np.column_stack([words.starts[first], words.ends[last]])
        return np.where(
            np.diff(units[:, :2]) == self.passage_words - margin,
            extended_ranges,
            units[:, 2:],
        )

    def _between_breaks(self, words: Tokens) -> np.ndarray:
        """Return the word range and byte range of each line or paragraph."""
        delimiter = re.compile(self.unit_end)
        starts = []
        ends = []
        text_starts = words.text_starts.tolist()
        for start, next_start in zip(text_starts, text_starts[1:], strict=False):
            breaks = [
                match.end()
                for match in delimiter.finditer(words.data, start, next_start - 1)
            ]
            starts += [start, *breaks]
            ends += [*breaks, next_start - 1]
        byte_ranges = np.column_stack([starts, ends])
        word_ranges = np.searchsorted(words.starts, byte_ranges)
        return np.hstack([word_ranges, byte_ranges])[
            word_ranges[:, 1] - word_ranges[:, 0] >= self.min_words
        ]


def _tokenize_words(texts: list[bytes]) -> Tokens:
    # The dotted capital I is the only letter that lower-cases to two code points.
    lowercased = [text.decode().replace("İ", "i").lower().encode() for text in texts]
    return Tokens.split(lowercased, LETTERS_AND_DIGITS)


def _unit_digests(
    hashes: np.ndarray, units: np.ndarray, passage_words: int | None
) -> np.ndarray:
    """Return both halves of each unit's digest, which is the same for a line and an equal n-gram."""
    ngram_size = (
        passage_words - _winnowing_margin(passage_words) if passage_words else 0
    )
    has_ngram_size = units[:, 1] - units[:, 0] == ngram_size
    other_digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in units[~has_ngram_size, :2].tolist()
    ]
    digests = np.empty((len(units), 2), np.int64)
    digests[~has_ngram_size] = np.frombuffer(b"".join(other_digests), np.int64).reshape(
        -1, 2
    )
    digests[has_ngram_size] = _ngram_digests(
        hashes, units[has_ngram_size, 0], ngram_size
    )
    return digests


def _ngram_digests(
    hashes: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Compute two multilinear hashes of the n-gram at each of ``starts``, vectorized."""
    weights = (
        mix64(np.arange(1, 2 * ngram_size + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
    )
    sums = np.zeros((2, len(starts)), np.uint64)
    for offset, weight_pair in enumerate(weights.reshape(ngram_size, 2, 1)):
        sums += weight_pair * hashes[offset:].take(starts)
    return mix64(sums).view(np.int64).T


def _winnowing_margin(window_size: int) -> int:
    """Return the number of words in a window that lie outside its selected n-gram."""
    return (window_size - 1) // 3


def _winnow(
    words: Tokens, hashes: np.ndarray, text_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Select the n-gram with the minimum hash in each sliding window of ``window_size`` words."""
    n_candidates = _winnowing_margin(window_size) + 1
    ngram_size = window_size - n_candidates + 1
    prefix_sums = np.cumsum(np.append(np.uint64(0), hashes))
    min_hashes = (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]) >> 32 << 32
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    selected = (
        min_hashes[text_indices[: len(min_hashes)] == text_indices[window_size - 1 :]]
        & 0xFFFFFFFF
    ).view(np.int64)
    first = selected[np.diff(selected, prepend=-1) > 0]
    return np.column_stack(
        [
            first,
            first + ngram_size,
            words.starts[first],
            words.ends[first + ngram_size - 1],
        ]
    )


def _mark_batch_duplicates(
    documents: pa.RecordBatch, units: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one batch's ``units`` and a mask flagging all but the first of each digest.

    Units with a unique digest are not sorted. They keep their order, which compresses better.
    """
    high = units[:, 5]
    order = np.argsort(high)
    ties = np.flatnonzero(np.diff(high[order]) == 0)
    if not len(ties):
        return units, np.zeros(len(units), bool)
    has_match = np.zeros(len(units), bool)
    has_match[order[ties]] = has_match[order[ties + 1]] = True
    unique_units, (ranked_units, is_duplicate) = units[~has_match], _rank_by_digest(
        documents, units[has_match]
    )
    return np.concatenate([unique_units, ranked_units]), np.append(
        np.zeros(len(unique_units), bool), is_duplicate
    )


def _rank_by_digest(
    documents: pa.RecordBatch, units: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``units`` sorted by digest and then in occurrence order, with a duplicate mask."""
    rank, doc_id, mark = (column.to_numpy() for column in documents.columns)
    doc_rank = np.argsort(np.lexsort([mark, doc_id, rank]))
    row, start, end, _, _, high, low, _ = units.T
    units = units[np.lexsort([-end, doc_rank[row] << 32 | start, high])]
    row, start, end, _, _, high, low, _ = units.T

    is_duplicate = np.zeros(len(row), bool)
    is_duplicate[1:] = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
    first_indices = np.flatnonzero(~is_duplicate)[np.cumsum(~is_duplicate) - 1]
    # In repetitive text a duplicate can overlap the first occurrence, which must stay intact.
    is_same_doc = (
        is_duplicate
        & (doc_id[row] == doc_id[row[first_indices]])
        & (mark[row] == mark[row[first_indices]])
    )
    start[:] = np.where(is_same_doc, np.maximum(start, end[first_indices]), start)
    return units[start < end], is_duplicate[start < end]


def _merge_overlapping_duplicates(
    units: np.ndarray, is_duplicate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping duplicate units, since repetitive text produces one per word."""
    row, start, end = units[is_duplicate, :3].T
    spans = np.column_stack(merge_ranges(row << 32 | start, row << 32 | end))
    offsets = spans & 0xFFFFFFFF
    merged_units = np.hstack(
        [spans[:, :1] >> 32, offsets, offsets, np.zeros((len(spans), 3), np.int64)]
    )
    units = np.concatenate([merged_units, units[~is_duplicate]])
    return units, np.arange(len(units)) < len(merged_units)


def _to_occurrence_batch(
    documents: pa.RecordBatch, units: np.ndarray, is_duplicate: np.ndarray
) -> pa.RecordBatch:
    row, start, end, extended_start, extended_end, high, low, is_line = units.T
    before = (start - extended_start).astype(np.int32)
    after = (extended_end - end).astype(np.int32)
    columns = [
        *documents.take(row).columns,
        start,
        end,
        before,
        after,
        high,
        low,
        is_duplicate,
    ]
    names = [
        *_ORDER_COLUMNS,
        "before",
        "after",
        *_DIGEST_COLUMNS,
        "is_beaten",
        "is_line",
    ]
    return pa.record_batch([*columns, is_line.astype(bool)], names)


def _to_bundle_batch(
    documents: pa.RecordBatch, units: np.ndarray, is_duplicate: np.ndarray
) -> pa.RecordBatch:
    """Build :data:`_BUNDLES_SCHEMA` rows. A text's known duplicates form one salted bundle."""
    row, start, end, _, _, high, low, _ = units.T
    low = np.where(is_duplicate, documents["mark"].to_numpy()[row] + row, low)
    order = np.lexsort([low, is_duplicate, row])
    bundle_keys = np.column_stack([row, is_duplicate, low])[order]
    bundle_starts = np.flatnonzero(np.diff(bundle_keys, axis=0, prepend=-1).any(axis=1))
    offsets = np.append(bundle_starts, len(order))
    first = order[bundle_starts]
    fields = start.astype(np.int32), end.astype(np.int32), high
    list_arrays = [pa.ListArray.from_arrays(offsets, field[order]) for field in fields]
    columns = [
        *documents.take(row[first]).columns,
        low[first],
        is_duplicate[first],
        *list_arrays,
    ]
    names = [
        *documents.column_names,
        "digest_low",
        "is_beaten",
        "start",
        "end",
        "digest_high",
    ]
    return pa.record_batch(columns, names)
