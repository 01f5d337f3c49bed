"""Word segmentation of host names, e.g. ``cheapflightstoday`` into ``cheap flights today``.

The Viterbi algorithm finds the most probable word sequence under a unigram model. The model
holds word counts from a text corpus and stays in a DataFrame: each distinct name looks up the
counts of its substrings through a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.numeric import total
from reeltone.llm.corpus import text_or_empty, with_bloom_filter_flag
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)

# A name is a run of letters. DNS labels have at most 63 characters, so longer runs are split.
NAME_PATTERN = "[a-z]{1,63}"
# The probability of an out-of-vocabulary word is divided by this factor for each letter.
UNKNOWN_LETTER_ODDS = 26
# Minimum relative corpus frequency assigned to a caller-supplied known word.
KNOWN_WORD_SHARE = 1e-5


def strip_html_tags(html: Column | str) -> Column:
    """Replace each tag in ``html`` with a space, which is sufficient for counting words."""
    return F.regexp_replace(html, "<[^<>]*+>", " ")


def split_hosts(
    hosts: DataFrame,
    texts: DataFrame,
    known_words: Iterable[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Segment each distinct lower-case ``host`` value into an ordered ``host_words`` array.

    Digits, punctuation and non-ASCII letters act only as separators. ``texts`` is tokenized into
    runs of ASCII letters; null texts contribute no words and duplicate texts each count. If the
    corpus has no words, names are left unsplit. A host without letters gets an empty array.
    """
    host_id = F.monotonically_increasing_id()
    hosts = materialize(hosts.select("host").distinct().withColumn("host_no", host_id))
    exploded_names = F.posexplode(
        F.regexp_extract_all("host", F.lit(NAME_PATTERN), 0)
    ).alias("place", "name")
    names_df = hosts.select("host_no", exploded_names)
    texts = texts.select(text_or_empty(text_column).alias("text"))
    segmented_df = _split_names(names_df.select("name").distinct(), texts, known_words)
    ordered_words = F.flatten(
        F.sort_array(F.collect_list(F.struct("place", "words")))["words"]
    )
    by_host = (
        SkewAwareLookup.computed(segmented_df, "name")
        .attach(names_df)
        .groupBy("host_no")
    )
    words_df = by_host.agg(ordered_words.alias("words")).hint("merge")
    host_words = F.coalesce("words", F.array().cast("array<string>")).alias(
        "host_words"
    )
    return hosts.join(words_df, "host_no", "left").select("host", host_words)


def segment_name(name: str, counts: Mapping[str, float], n_words: float) -> list[str]:
    """Return the most probable segmentation of ``name``; ties prefer the longer last word."""
    log_total = math.log(n_words + 1)
    costs = [0.0]
    backpointers = [0]

    def word_cost(word: str) -> float:
        if word in counts:
            return log_total - math.log(counts[word])
        return log_total + 1 + len(word) * math.log(UNKNOWN_LETTER_ODDS)

    for end in range(1, len(name) + 1):
        min_cost, start = min(
            (costs[start] + word_cost(name[start:end]), start) for start in range(end)
        )
        costs.append(min_cost)
        backpointers.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def _split_names(
    names_df: DataFrame, texts: DataFrame, known_words: Iterable[str]
) -> DataFrame:
    length = F.length("name")
    substrings_df = materialize(
        names_df.withColumn("first", F.explode(F.sequence(F.lit(1), length)))
        .withColumn(
            "size", F.explode(F.sequence(F.lit(1), length - F.col("first") + 1))
        )
        .select("name", F.substr("name", "first", "size").alias("word"))
    )
    count_lookup, n_words = _count_words(
        texts, substrings_df.select("word"), known_words
    )

    def segment_batch(names: pa.Array, word_counts: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), word_counts.to_pylist(), strict=True)
        words = [segment_name(name, dict(entries), n_words) for name, entries in pairs]
        return pa.array(words, pa.list_(pa.string()))

    count_map = F.map_from_entries(
        F.collect_set(F.when(F.isnotnull("n"), F.struct("word", "n")))
    )
    name_counts_df = (
        count_lookup.attach(substrings_df, "left")
        .groupBy("name")
        .agg(count_map.alias("found"))
    )
    words = F.arrow_udf(segment_batch, "array<string>")("name", "found")
    return name_counts_df.select("name", words.alias("words"))


def _count_words(
    texts: DataFrame, candidates_df: DataFrame, known_words: Iterable[str]
) -> tuple[SkewAwareLookup, int]:
    """Return the count ``n`` of each candidate ``word`` that occurs, and the total word count.

    Words rejected by a Bloom filter of the candidates are counted under a single null key, which
    avoids shuffling them.
    """
    tokens = F.regexp_extract_all("text", F.lit("[A-Za-z]++"), 0)
    words_df = texts.select(F.explode(tokens).alias("run")).select(
        F.lower("run").alias("word")
    )
    flagged_df = with_bloom_filter_flag(words_df, candidates_df, ["word"], "is_wanted")
    corpus_counts_df = flagged_df.groupBy(
        F.when(F.col("is_wanted"), F.col("word")).alias("word")
    ).count()
    corpus_counts_df, (n_words,) = materialize_with_metrics(
        corpus_counts_df, total("count")
    )
    known_df = create_small_dataframe(texts.sparkSession, "word string", known_words)
    known_df = known_df.withColumn(
        "count", F.lit(max(1, math.ceil(KNOWN_WORD_SHARE * n_words)))
    )
    counts_df = (
        corpus_counts_df.dropna()
        .union(known_df)
        .groupBy("word")
        .agg(F.max("count").alias("n"))
    )
    return SkewAwareLookup.computed(counts_df, "word"), n_words
