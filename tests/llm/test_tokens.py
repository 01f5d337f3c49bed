"""The vectorised tokeniser and the span helpers match plain Python behaviour."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reeltone.llm import batches, corpus, spans
from reeltone.llm.tokens import NON_WHITESPACE, WORDS_AND_PUNCTUATION, Tokens
from tests.llm.support import table
from tests.support import rows

TEXTS = st.lists(st.text("abAB1 \t\n\x00é😀#=", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_token_offsets_match_regex_and_hashes_match_token_equality(texts):
    tokens = Tokens.split([text.encode() for text in texts], NON_WHITESPACE)
    text_indices = tokens.text_numbers()
    starts, ends = (
        tokens.code_points(offsets, text_indices)
        for offsets in (tokens.starts, tokens.ends)
    )
    expected = [
        (n, *m.span())
        for n, text in enumerate(texts)
        for m in re.finditer(r"\S+", text)
    ]
    assert list(zip(text_indices, starts, ends, strict=True)) == expected
    lowercased = [texts[n][a:b].encode().lower() for n, a, b in expected]
    hashes = tokens.hashes().tolist()
    assert (
        len(set(zip(lowercased, hashes, strict=True)))
        == len(set(lowercased))
        == len(set(hashes))
    )


def test_hash_depends_on_every_byte_of_a_long_token():
    base = b"x" * 100
    variants = [
        base,
        base + b"\x00",
        *(base[:n] + b"y" + base[n + 1 :] for n in range(100)),
    ]
    assert len(set(Tokens.split(variants, NON_WHITESPACE).hashes())) == len(variants)


def test_punctuation_is_tokenised_and_neighbors_respect_text_boundaries():
    tokens = Tokens.split([b'a=="b', b"", b"c"], WORDS_AND_PUNCTUATION)
    offsets = zip(tokens.starts, tokens.ends, strict=True)
    assert [tokens.data[a:b] for a, b in offsets] == [b"a", b"==", b'"', b"b", b"c"]
    values = np.arange(1, 6)
    assert tokens.neighbors(values, -2).tolist() == [0, 0, 1, 2, 0]
    assert tokens.neighbors(values, 1).tolist() == [2, 3, 4, 0, 0]


def test_chunking_keeps_every_text_intact():
    texts = [b"", b"a" * 3 * batches.CHUNK_BYTES, b"b", *[b"c" * 200_000] * 9, b""]
    chunks = list(batches.chunk_texts(pa.array(texts)))
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[:-1])) < batches.CHUNK_BYTES for chunk in chunks)


def test_spans_are_merged_and_replaced_by_code_point_offset(spark):
    records = [
        (1, "😀0123456789", [(6, 8), (1, 3), (2, 4), (4, 5), (6, 7)]),
        (2, "untouched", []),
        (3, None, []),
    ]
    df = table(spark, f"n int, text string, spans {spans.RANGES_SCHEMA}", records)
    redacted_text = spans.replace_spans(F.col("text"), F.col("spans"), "_")
    assert rows(df, "n", spans.merged(F.col("spans")), redacted_text) == [
        (1, [(1, 5), (6, 8)], "😀_4_789"),
        (2, [], "untouched"),
        (3, [], None),
    ]


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    def get_passing_ids():
        flagged_df = corpus.with_bloom_filter_flag(
            spark.range(5000), spark.range(500), ["id"], "passes"
        )
        return {key for (key,) in rows(flagged_df.filter("passes"), "id")}

    passing_ids = get_passing_ids()
    assert set(range(500)) <= passing_ids and len(passing_ids) < 650
    monkeypatch.setattr(corpus, "MAX_SIEVE_WORDS", 2)
    assert set(range(500)) <= get_passing_ids()
