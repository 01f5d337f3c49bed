"""Helpers for isolating an input DataFrame's columns and joining results back to its rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.operators.ordering import top_n_per_group
from reeltone.operators.skew import SkewAwareLookup

# Composite document key: the id (nulls sort last) and a hash of the text. Rows that match on
# both are duplicates of one document; rows that only share an id are distinct documents.
DOCUMENT_KEY = ("id", "mark")
MAX_ID = 2**63 - 1

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
MAX_SIEVE_WORDS = 2**21
KEYS_PER_BLOOM_WORD = 4
BLOOM_BITS_PER_KEY = 3


@dataclass(frozen=True)
class Corpus:
    """A DataFrame whose input columns have positional aliases so working columns cannot collide."""

    rows: DataFrame
    names: dict[str, str]

    @classmethod
    def of(cls, df: DataFrame, **working_columns: Column) -> Corpus:
        """Alias the columns of ``df`` by position and add ``working_columns``."""
        names = {f"_own_{index}": name for index, name in enumerate(df.columns)}
        return cls(
            df.select("*", *working_columns.values()).toDF(*names, *working_columns),
            names,
        )

    @classmethod
    def of_documents(
        cls,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        **working_columns: Column,
    ) -> Corpus:
        """Like :meth:`of`, adding ``doc_id``, ``text`` (empty if null) and :data:`DOCUMENT_KEY`."""
        doc_id = F.col(id_column).cast("bigint")
        text = text_or_empty(text_column)
        return cls.of(
            docs,
            doc_id=doc_id,
            text=text,
            id=F.coalesce(doc_id, F.lit(MAX_ID)),
            mark=F.xxhash64(text, doc_id.isNull()),
            **working_columns,
        )

    def with_results(self, results: DataFrame) -> DataFrame:
        """Join the rows to ``results``, which must have one row per :data:`DOCUMENT_KEY`.

        ``results`` must also include ``n_rows``, the number of input rows for each document.
        """
        return SkewAwareLookup.counted(results, *DOCUMENT_KEY).attach(
            self.rows, spread_by=DOCUMENT_KEY
        )

    def with_exceptions(self, sparse_results: SkewAwareLookup) -> DataFrame:
        """Left-join the rows to results that exist for only a minority of documents.

        A Bloom filter selects the rows that may match. All other rows bypass the join, so a filter
        that keeps most of a corpus does not shuffle it.
        """
        flagged = with_bloom_filter_flag(
            self.rows, sparse_results.table, DOCUMENT_KEY, "may_be_listed"
        )
        joined = sparse_results.attach(
            flagged.filter("may_be_listed"), "left", spread_by=DOCUMENT_KEY
        )
        return joined.unionByName(
            flagged.filter("NOT may_be_listed"), allowMissingColumns=True
        )

    def without_repeats(self, rows: DataFrame, has_duplicates: Column) -> DataFrame:
        """Deduplicate ``rows`` by document key, shuffling only the rows that have duplicates."""
        tiebreaker = F.struct(*self.names).cast("string")
        deduplicated = top_n_per_group(
            rows.filter(has_duplicates), DOCUMENT_KEY, [tiebreaker], 1, "_place"
        )
        return rows.filter(~has_duplicates).unionByName(deduplicated.drop("_place"))

    def restore(self, rows: DataFrame, *result_columns: str) -> DataFrame:
        """Select the input columns under their original names, followed by ``result_columns``.

        A result column replaces any input column with the same name.
        """
        input_columns = [
            F.col(column).alias(name)
            for column, name in self.names.items()
            if name.lower() not in result_columns
        ]
        return rows.select(*input_columns, *result_columns)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def with_bloom_filter_flag(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that flags rows whose key may be in ``lookup_df``.

    Use this to prefilter wide rows without shuffling them. The broadcast Bloom filter has a
    bounded size; its false positive rate rises as it fills, but it has no false negatives.
    ``lookup_df`` is evaluated twice.
    """
    n_words = min(MAX_SIEVE_WORDS, lookup_df.count() // KEYS_PER_BLOOM_WORD + 1)
    word_index = F.pmod(F.xxhash64(*keys), F.lit(n_words)).alias("_word")
    bit_positions = (
        F.pmod(F.hash(F.lit(seed), *keys), F.lit(64))
        for seed in range(BLOOM_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = lookup_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    might_contain = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    joined = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.select(*rows.columns, might_contain.alias(name))
