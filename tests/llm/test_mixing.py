"""Source mixing meets each source's target and interleaves sources evenly across the schedule."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reeltone.functions.draws import SEED
from reeltone.llm import queries
from reeltone.llm.corpus import DOCUMENT_KEY, Corpus
from reeltone.llm.mixing import cyclic_weights, mix_sources
from reeltone.llm.tables import read_table
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import get_physical_plan, rows

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"
RESULT_COLUMNS = ("size", "source_size", "target", "copies", "taken")


def reference_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets by redistributing the budget until none exceeds its epoch cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            s: max_epochs * sizes[s]
            for s, share in shares.items()
            if share > max_epochs * sizes[s]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_meets_redistributed_targets_without_python_udfs(spark, data_root, scale):
    sample_dir = str(data_root / scale)
    docs = rows(read_table(spark, sample_dir, "documents"), "doc_id", "source", "text")
    doc_sizes = {doc_id: len(text.encode().split()) for doc_id, _, text in docs}
    sizes = Counter()
    for doc_id, source, _ in docs:
        sizes[source] += doc_sizes[doc_id]
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert any(targets[source] == 2 * size for source, size in sizes.items())

    mix = queries.source_mix(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mix))
    by_source = defaultdict(list)
    for row in mix.collect():
        assert (row.size, row.source_size) == (
            doc_sizes.pop(row.doc_id),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)
        assert (
            2 * abs(row.taken - row.copies * row.size) <= row.size
            and 0 <= row.copies <= 2
        )
        by_source[row.source].append(row)
    assert not doc_sizes
    # Consume each source's words in shuffled document order, for up to two epochs, until its target is met.
    keyed_df = Corpus.of_documents(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ).rows
    shuffle_keys = dict(
        rows(keyed_df, "doc_id", F.xxhash64(F.lit(SEED), *DOCUMENT_KEY))
    )
    for source, source_rows in by_source.items():
        remaining = sum(row.taken for row in source_rows)
        taken = Counter()
        assert -1 <= remaining - targets[source] < len(sizes)
        for row in 2 * sorted(source_rows, key=lambda row: shuffle_keys[row.doc_id]):
            taken[row.doc_id] += min(row.size, remaining)
            remaining -= min(row.size, remaining)
        assert {row.doc_id: row.taken for row in source_rows} == taken


def test_source_with_oversized_document_meets_its_target(spark):
    records = [(n, "lumpy", "a few words") for n in range(200)] + [
        (200, "lumpy", "w " * 60_000)
    ]
    records += [(300 + n, "even", "w " * 300) for n in range(200)]
    weights = table(spark, WEIGHTS_SCHEMA, [("lumpy", 1.0), ("even", 1.0)])
    mix = mix_sources(table(spark, DOCS_SCHEMA, records), weights, budget_share=0.75)
    assert rows(mix.counts().groupBy("source").sum("taken")) == [
        ("even", 45225),
        ("lumpy", 45225),
    ]
    assert mix.documents().where("doc_id = 200").count() == 1


def test_schedule_follows_fair_queuing_regardless_of_partitioning(spark, request):
    records = [
        (n, "hot" if n % 2 else f"s{n % 3}", generate_text(n, 5 + n % 11))
        for n in range(300)
    ]
    weights = table(
        spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("s0", 2.0), ("s1", 1.0), ("s2", 0.5)]
    )
    options = {"budget_share": 0.9, "max_epochs": 3}
    mix = mix_sources(table(spark, DOCS_SCHEMA, records), weights, **options)
    counts = {row.doc_id: row for row in mix.counts().collect()}
    schedule = rows(mix.schedule)

    words_by_source = Counter()
    words_by_doc = Counter()
    for i, (position, doc_id, epoch, size, finish_time) in enumerate(schedule):
        doc = counts[doc_id]
        assert (position, epoch) == (i, words_by_source[doc.source] // doc.source_size)
        assert size == doc.size or int(doc.target) - words_by_source[doc.source] in (
            0,
            size,
        )
        words_by_source[doc.source] += size
        words_by_doc[doc_id] += size
        assert finish_time == pytest.approx(words_by_source[doc.source] / doc.target)
    assert [entry[4] for entry in schedule] == sorted(entry[4] for entry in schedule)
    assert (
        0
        <= 0.9 * sum(doc.size for doc in counts.values()) - words_by_source.total()
        < 4
    )
    assert all(
        abs(words_by_source[doc.source] - doc.target) < 4 for doc in counts.values()
    )
    copies = Counter(
        {n: int(n_words / counts[n].size + 0.5) for n, n_words in words_by_doc.items()}
    )
    assert Counter(doc_id for (doc_id,) in rows(mix.documents(), "doc_id")) == copies
    hot_ids = [entry[1] for entry in schedule if entry[1] % 2]
    assert hot_ids != sorted(hot_ids)

    request.getfixturevalue("tight_limits")
    rerun_mix = mix_sources(
        table(spark, DOCS_SCHEMA, records[::-1]), weights, **options
    )
    assert rows(rerun_mix.schedule) == schedule
    assert rows(rerun_mix.documents()) == rows(mix.documents())


def test_handles_edge_case_rows_and_weights(spark):
    records = [
        (1, None, "a b"),
        (2, "", "a b c"),
        (3, "x", None),
        (4, "x", " \t"),
        (5, "x", "w " * 100_000),
        (None, "x", "no id"),
        (None, "x", "no id"),
        (6, "unlisted", "a"),
        (7, "nan", "a"),
        (8, "zero", "a"),
    ]
    weights = [
        (None, 1.0),
        ("", 2.0),
        ("x", 1.0),
        ("x", None),
        ("nan", math.nan),
        ("zero", 0.0),
    ]
    docs = with_clashing_columns(table(spark, DOCS_SCHEMA, records), *RESULT_COLUMNS)
    mix = mix_sources(
        docs, table(spark, WEIGHTS_SCHEMA, weights), budget_share=5, max_epochs=2
    )
    assert_columns_preserved(mix.counts(), *RESULT_COLUMNS)
    assert rows(mix.counts(), "doc_id", *RESULT_COLUMNS) == [
        (None, 2, 100_004, 200_008.0, 2, 4),
        (None, 2, 100_004, 200_008.0, 2, 4),
        (1, 2, 2, 4.0, 2, 4),
        (2, 3, 3, 6.0, 2, 6),
        (3, 0, 100_004, 200_008.0, 0, 0),
        (4, 0, 100_004, 200_008.0, 0, 0),
        (5, 100_000, 100_004, 200_008.0, 2, 200_000),
        (6, 1, 1, 0.0, 0, 0),
        (7, 1, 1, 0.0, 0, 0),
        (8, 1, 1, 0.0, 0, 0),
    ]
    assert mix.documents().columns == docs.columns and mix.documents().count() == 10


def test_cyclic_weights_sort_sources_by_code_point_with_nulls_last(spark):
    docs = table(
        spark, "source string", [(s,) for s in [None, "a", "B", "😀", "￿", "a", ""]]
    )
    assert dict(rows(cyclic_weights(docs, (5, 2, 1, 7)))) == {
        "": 5,
        "B": 2,
        "a": 1,
        "￿": 7,
        "😀": 5,
        None: 2,
    }


def test_empty_table(spark):
    assert (
        queries.build_training_mix(table(spark, DOCS_SCHEMA, [])).counts().count() == 0
    )
