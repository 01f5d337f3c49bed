"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Texts are tokenized into words (runs of ASCII letters, digits and non-ASCII characters), with A-Z
lowercased. Each sliding window of words in a benchmark item becomes a pattern in the automaton,
which scans each document once regardless of the number of patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.geometry import groups
from reeltone.functions.numeric import total
from reeltone.llm.automaton import WordAutomaton
from reeltone.llm.batches import map_texts, to_utf8_bytes
from reeltone.llm.corpus import Corpus
from reeltone.llm.spans import RANGES_SCHEMA, merge_ranges
from reeltone.llm.tokens import LETTERS_AND_DIGITS, Tokens, positions_within_groups
from reeltone.operators.skew import estimate_row_bytes
from reeltone.sources.scratch import materialize_with_metrics

WINDOW_WORDS = 10
# Maximum total size of benchmark text. Each byte uses about 17 bytes of memory per Python worker.
MAX_ITEM_BYTES = 64 * 2**20

_SEPARATOR_BYTES = bytes(b for b in range(256) if not LETTERS_AND_DIGITS[b])
_FINDINGS_SCHEMA = (
    f"n_words bigint, n_hit bigint, items array<string>, spans {RANGES_SCHEMA}"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    item_texts: Sequence[str] = ("text",),
    item_id_column: str = "item_id",
    window_words: int = WINDOW_WORDS,
    max_item_bytes: int = MAX_ITEM_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate each row of ``docs`` with the benchmark items it matches.

    ``item_texts`` lists the columns of ``items`` to search for, such as a question and an answer.
    A text with fewer than ``window_words`` words forms a single window. Added columns:

    * ``n_words``, and ``n_hit``: the number of words covered by at least one matching window;
    * ``items``: the ids of the matched items, as sorted strings;
    * ``spans``: the match ranges in the original text, in code points;
    * ``contaminated``: whether there is any match.

    A single automaton is used regardless of input size. Each Python worker loads it once, and the
    corpus is scanned once without a shuffle. The item size is checked before broadcasting, and a
    ``ValueError`` is raised above ``max_item_bytes`` (about 250,000 questions by default).

    Null and empty texts have no words in either input, and long texts are not truncated. An item
    with a null id produces matches but is not listed. Duplicate items count once, while duplicate
    documents each keep their row. If ``items`` is empty, no document is contaminated.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be at least 1, not {window_words}")
    corpus = Corpus.of_documents(docs, id_column, text_column)
    benchmark_items = _collect_benchmark_items(
        items, item_id_column, item_texts, max_item_bytes
    )
    automaton_bc = docs.sparkSession.sparkContext.broadcast(
        _build_automaton(benchmark_items, window_words)
    )
    findings = map_texts(
        "text", _FINDINGS_SCHEMA, lambda: partial(_scan_texts, *automaton_bc.value)
    )
    annotated = corpus.rows.withColumn("found", findings).select("*", "found.*")
    annotated = annotated.withColumn("contaminated", F.col("n_hit") > 0)
    return corpus.restore(
        annotated, "n_words", "n_hit", "items", "spans", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, leaving the rest unchanged."""
    corpus = Corpus.of_documents(docs, id_column, text_column)
    annotated = find_contamination(corpus.rows, items, **options)
    return corpus.restore(annotated.filter(~F.col("contaminated")))


def _collect_benchmark_items(
    items: DataFrame, id_column: str, texts: Sequence[str], max_bytes: int
) -> pa.Table:
    """Collect the distinct ``(item, text)`` pairs to the driver, failing above ``max_bytes``."""
    text = F.explode(
        F.array(*(to_utf8_bytes(F.col(name).cast("string")) for name in texts))
    )
    pairs = items.select(
        F.col(id_column).cast("string").alias("item"), text.alias("text")
    )
    pairs, (n_bytes,) = materialize_with_metrics(
        pairs.distinct(), total(estimate_row_bytes(pairs))
    )
    if n_bytes > max_bytes:
        raise ValueError(
            f"the items take {n_bytes} bytes; split them or raise max_item_bytes"
        )
    return pairs.toArrow()


def _build_automaton(
    items: pa.Table, window_words: int
) -> tuple[dict, pa.Array, np.ndarray]:
    """Build an automaton of all windows; return its arrays, item ids and each window's item index."""
    tokens, words = _tokenize_lowercase(items["text"].to_pylist())
    n_words = np.diff(tokens.bounds)
    n_windows = np.maximum(n_words - window_words + 1, n_words > 0)
    owners = np.repeat(np.arange(len(items), dtype=np.int32), n_windows)
    starts = tokens.bounds[owners] + positions_within_groups(n_windows)
    automaton = WordAutomaton.build(
        words, starts, np.minimum(n_words, window_words)[owners]
    )
    return vars(automaton), items["item"].combine_chunks(), owners


def _tokenize_lowercase(texts: list[bytes]) -> tuple[Tokens, pa.Array]:
    """Tokenize ``texts`` and return the token offsets and the lowercased words."""
    tokens = Tokens.split(texts, LETTERS_AND_DIGITS)
    offsets = np.cumsum(np.append(0, tokens.ends - tokens.starts))
    buffers = map(
        pa.py_buffer, (offsets, tokens.data.lower().translate(None, _SEPARATOR_BYTES))
    )
    return tokens, pa.Array.from_buffers(
        pa.large_binary(), len(tokens), [None, *buffers]
    )


def _scan_texts(
    arrays: dict, item_ids: pa.Array, owners: np.ndarray, texts: list[bytes]
) -> list[tuple]:
    automaton, (tokens, words) = WordAutomaton(**arrays), _tokenize_lowercase(texts)
    first_indices, last_indices, states = automaton.matches(words, tokens.bounds)
    text_indices = np.searchsorted(tokens.bounds, last_indices, side="right") - 1
    spans = tokens.code_points(
        np.array([tokens.starts[first_indices], tokens.ends[last_indices]]),
        text_indices,
    )
    findings = [(n_words, 0, [], []) for n_words in np.diff(tokens.bounds).tolist()]
    for hits in groups(text_indices):
        text_index = text_indices[hits[0]]
        merged_first, merged_last = merge_ranges(
            first_indices[hits], last_indices[hits]
        )
        matched_items = item_ids.take(
            np.unique(owners[automaton.patterns_of(states[hits])])
        )
        findings[text_index] = (
            findings[text_index][0],
            int((merged_last - merged_first + 1).sum()),
            sorted(set(matched_items.drop_null().to_pylist())),
            list(zip(*merge_ranges(*spans[:, hits]), strict=True)),
        )
    return findings
