"""Collocation mining: find phrases whose words co-occur far more often than they occur separately.

Frequent words are assigned ids by descending frequency, and adjacent id pairs are counted as cells
of a tiled matrix (:mod:`reeltone.llm.pair_tiles`). Frequent bigrams are then ranked and extended
by one word to count trigrams, and so on. A phrase is never more frequent than its subphrases, so
pruning infrequent ones at each level is lossless. All counts are exact.

Raw text is never shuffled: only partial counts and, for large vocabularies, compressed word ids.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone import settings
from reeltone.functions.numeric import total
from reeltone.llm import pair_tiles
from reeltone.llm.pair_tiles import TileGrid
from reeltone.llm.phrase_blocks import NO_ID, PhraseBlock, PhraseBlockSource
from reeltone.llm.shuffles import eager_shuffle_cleanup
from reeltone.operators.ordering import top_n_per_group, with_row_index
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import materialize_with_metrics

UNKNOWN_LANGUAGE = "und"
MIN_COUNT = 10
MAX_WORDS = 3
SCORE_SCALE = 1_000_000
ABSORPTION_THRESHOLD = Fraction(1, 2)


class _NgramLevel(NamedTuple):
    """Frequent n-grams of one length, with ``id`` assigned by descending count ``f`` per language.

    ``column`` is the id of the last word. ``row`` and ``rest`` are ids in the previous level: the
    n-gram without its last word and without its first word, respectively. ``heads`` and ``tails``
    are the counts of its prefixes and suffixes of 1, 2, ... words.
    """

    table: DataFrame
    size: int
    n_occurrences: int


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    absorbing_share: Fraction = ABSORPTION_THRESHOLD,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Find all phrases of 2 to ``max_words`` words with at least ``min_count`` uses in a language.

    Texts are lowercased (A-Z only), phrases do not cross ``.,;:!?`` or line breaks, and overlapping
    occurrences are all counted. Output columns:

    * ``lang``, the space-separated ``phrase``, its ``n_words``, and its count ``a``;
    * ``l`` and ``r``: the counts of the left and right parts at the lowest-scoring split (the first
      on a tie), and that ``score``: ``floor(1000000 * a * a / (l * r))``, in exact arithmetic;
    * ``n``: the total word count for the language;
    * ``is_absorbed``: whether a longer phrase in the result contains this one and has at least
      ``absorbing_share`` of its count.

    A null language becomes ``und``. Null and empty texts have no words, long texts are not
    truncated, and duplicate rows are each counted. No other columns are read, and empty input
    produces empty output.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    lang = F.coalesce(F.col(language_column).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    text = F.col(text_column).cast("string")
    blocks = PhraseBlockSource.of_words(
        docs.select(F.make_valid_utf8(lang).alias("lang"), text.alias("text"))
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        unigrams, language_totals = _count_words(blocks, min_count)
        level, tables = unigrams, []
        for _ in range(1, max_words):
            grid = TileGrid(level.size, unigrams.size)
            blocks = blocks.extended(level.table, grid)
            level = _count_next_level(level, blocks, grid, min_count)
            tables.append(level.table)

    phrases = reduce(
        lambda a, b: a.union(b),
        map(_with_max_extension_count, tables, [*tables[1:], None]),
    )
    threshold = Fraction(absorbing_share).limit_denominator(SCORE_SCALE)
    is_absorbed = (
        _to_wide_decimal("f_longer") * threshold.denominator
        >= _to_wide_decimal("f") * threshold.numerator
    )
    return language_totals.attach(phrases.withColumn("cut", _min_split_score())).select(
        "lang",
        "phrase",
        F.size("heads").alias("n_words"),
        F.col("f").alias("a"),
        "cut.l",
        "cut.r",
        "n",
        "cut.score",
        F.coalesce(is_absorbed, F.lit(False)).alias("is_absorbed"),
    )


def select_top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` non-absorbed phrases per language, with a 1-based ``rank``.

    Phrases are ordered by descending score, then descending count, then byte order. Candidates are
    pruned over progressively fewer hash buckets, so a skewed language is never sorted in one task.
    """
    spark = collocations.sparkSession
    order = [F.desc("score"), F.desc("a"), "phrase"]
    candidates = collocations.filter(~F.col("is_absorbed")).drop("is_absorbed")
    n_buckets = settings.get_shuffle_partitions(spark)
    while n_buckets > 1:
        bucket = F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        candidates = top_n_per_group(candidates, ["lang", bucket], order, top_n).drop(
            "rank"
        )
        n_buckets //= max(2, settings.FAN_IN.get(spark))
    return top_n_per_group(candidates, ["lang"], order, top_n)


def _count_words(
    blocks: PhraseBlockSource, min_count: int
) -> tuple[_NgramLevel, SkewAwareLookup]:
    """Return the frequent unigrams and a lookup of the total word count ``n`` per language."""

    def count_block(block: PhraseBlock) -> pa.RecordBatch:
        keys, counts = block.keys.value_counts().flatten()
        return pa.record_batch(
            {"lang": pa.repeat(block.lang, len(keys)), "key": keys, "f": counts}
        )

    freq_sum = F.sum("f").alias("f")
    counts = (
        blocks.emit(count_block, "lang string, key string, f bigint")
        .groupBy("lang", "key")
        .agg(freq_sum)
    )
    # Collapse each language's infrequent words into a single row with a null key.
    key = F.when(F.col("f") >= min_count, F.col("key")).alias("key")
    counts, metrics = materialize_with_metrics(
        counts.groupBy("lang", key).agg(freq_sum), F.count("key"), total("f")
    )
    language_totals = SkewAwareLookup.computed(
        counts.groupBy("lang").agg(F.sum("f").alias("n")), "lang"
    )
    phrase_cols = {"phrase": F.col("key"), "heads": F.array("f"), "tails": F.array("f")}
    no_id = F.lit(NO_ID).cast("bigint")
    id_cols = {"column": F.col("id"), "row": no_id, "rest": no_id}
    return (
        _NgramLevel(
            _rank_by_frequency(counts.dropna()).withColumns(phrase_cols | id_cols),
            *metrics,
        ),
        language_totals,
    )


def _count_next_level(
    prev_level: _NgramLevel, blocks: PhraseBlockSource, grid: TileGrid, min_count: int
) -> _NgramLevel:
    """Count the frequent n-grams in ``blocks``, each extending a ``prev_level`` n-gram by one word."""
    n_partitions = pair_tiles.choose_partition_count(
        blocks.rows.sparkSession, prev_level.n_occurrences
    )

    def count_block(block: PhraseBlock) -> pa.RecordBatch:
        cells, counts = pair_tiles.count_cells(block.keys.drop_null().to_numpy())
        return pair_tiles.partition_counts(cells, counts, n_partitions)

    partial_counts = blocks.emit(count_block, pair_tiles.PARTIAL_COUNTS_SCHEMA)
    cells = pair_tiles.find_frequent_cells(
        partial_counts, grid, n_partitions, min_count
    )
    cells, metrics = materialize_with_metrics(cells, F.count("*"), total("f"))
    return _NgramLevel(
        _rank_by_frequency(_decode_phrases(cells, prev_level.table)), *metrics
    )


def _rank_by_frequency(counts: DataFrame) -> DataFrame:
    return with_row_index(counts, ["lang", F.desc("f"), "key"], "id")


def _decode_phrases(cells: DataFrame, prev_ngrams: DataFrame) -> DataFrame:
    prefixes = prev_ngrams.selectExpr(
        "id AS row", "rest AS middle", "lang", "phrase", "heads"
    )
    last_word = "substring_index(phrase, ' ', -1) AS word"
    suffixes = prev_ngrams.selectExpr(
        "row AS middle", "column", "id AS rest", last_word, "tails"
    )
    with_prefix = SkewAwareLookup.stored(prefixes, "row").attach(
        cells, spread_by=["key"]
    )
    joined = SkewAwareLookup.stored(suffixes, "middle", "column").attach(
        with_prefix, spread_by=["key"]
    )
    return joined.select(
        *cells.columns,
        "lang",
        "rest",
        F.concat_ws(" ", "phrase", "word").alias("phrase"),
        *(F.array_append(name, F.col("f")).alias(name) for name in ("heads", "tails")),
    )


def _with_max_extension_count(
    phrases: DataFrame, longer: DataFrame | None
) -> DataFrame:
    """Add ``f_longer``, the count of the most frequent one-word extension of each phrase.

    Longer extensions can be skipped: each contains a one-word extension that is at least as frequent.
    """
    phrases = phrases.select("id", "lang", "phrase", "f", "heads", "tails")
    if longer is None:
        return phrases.withColumn("f_longer", F.lit(None).cast("bigint"))
    subphrases = longer.select(F.explode(F.array("row", "rest")).alias("id"), "f")
    max_counts = subphrases.groupBy("id").agg(F.max("f").alias("f_longer"))
    return phrases.join(max_counts.hint("merge"), "id", "left")


def _min_split_score() -> Column:
    n_words = F.size("heads")

    def score_split(k: Column) -> Column:
        left = F.element_at("heads", k)
        right = F.element_at("tails", n_words - k)
        numerator = _to_wide_decimal("f") * _to_wide_decimal("f") * SCORE_SCALE
        denominator = _to_wide_decimal(left) * _to_wide_decimal(right)
        score = F.call_function("div", numerator, denominator)
        return F.struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    return F.array_min(F.transform(F.sequence(F.lit(1), n_words - 1), score_split))


def _to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that its products can exceed 64 bits without overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19, 0)")
