"""End-to-end tests that each corpus pipeline stage takes effect and retains clean documents."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reeltone.llm.tables import SCHEMAS, read_table
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import rows

# Synthetic corpus. The low-quality documents are deliberately garbled.
BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = {n: generate_text(n, 100) for n in range(60)}
LOW_QUALITY_DOCS = {
    n: generate_text(n, 100).upper().replace(" ", "!! ") for n in range(100, 112)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: CLEAN_DOCS[1] + " and one more line"}
CONTAMINATED_DOCS = {
    300: f"{generate_text(300, 50)} {BENCHMARK_ITEM} {generate_text(301, 50)}"
}
EDGE_CASE_DOCS = {
    400: None,
    401: "",
    402: generate_text(402, 20_000),
    None: generate_text(403, 100),
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | EDGE_CASE_DOCS
        ).items(),
        (2, CLEAN_DOCS[2]),
    ]
    sources = ["a", "b", "c", None]
    tables = {
        "documents": [
            (*text, None, sources[n % 4], None) for n, text in enumerate(texts)
        ],
        "labels": [
            (n, int(n not in LOW_QUALITY_DOCS), 0)
            for n in CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | EDGE_CASE_DOCS
        ],
        "benchmark": [(1, BENCHMARK_ITEM), (2, None)],
    }
    for name, records in tables.items():
        table(spark, SCHEMAS[name], records).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, corpus_dir, store):
    result_columns = (
        "rank",
        "selected",
        "kept",
        "spans",
        "contaminated",
        "size",
        "target",
        "copies",
    )
    docs = with_clashing_columns(
        read_table(spark, corpus_dir, "documents"), *result_columns
    )
    columns, stage_ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store.save(name, stage(spark, docs, corpus_dir))
        stage_ids[name] = Counter(row.doc_id for row in assert_columns_preserved(docs))

    non_blank_ids = {*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, 402, None}
    assert non_blank_ids <= set(stage_ids["quality"]) <= non_blank_ids | {400, 401}
    assert stage_ids["quality"] - stage_ids["near_dedup"] == Counter(
        [*DUPLICATE_DOCS, 2]
    )
    assert stage_ids["near_dedup"] - stage_ids["decontamination"] == Counter(
        [*CONTAMINATED_DOCS]
    )
    assert (
        set(stage_ids["mixing"]) <= set(stage_ids["decontamination"])
        and max(stage_ids["mixing"].values()) == 2
    )
    assert stage_ids["sharding"] == stage_ids["mixing"] and docs.columns == [
        *columns,
        "shard",
        "slot",
    ]


def test_sample_corpus_produces_balanced_shards(spark, sample_dir, store):
    sharded_df = corpus_pipeline.run(spark, sample_dir, store.folder.path)
    sizes = [
        size
        for _, size in rows(
            sharded_df.groupBy("shard").agg(F.sum(F.octet_length("text")))
        )
    ]
    assert len(sizes) == 24 and max(sizes) < 1.25 * sum(sizes) / 24
    duplicate_slot_gaps = (
        sharded_df.toPandas()
        .groupby("doc_id")
        .slot.agg(np.ptp)
        .loc[lambda gap: gap > 0]
    )
    assert len(duplicate_slot_gaps) > 100 and (duplicate_slot_gaps == 1).mean() < 0.15
    stage_dfs = [read_table(spark, sample_dir, "documents")]
    stage_dfs += [store.table(name).read() for name, _ in corpus_pipeline.STAGES[:-1]]
    counts = [docs.distinct().count() for docs in stage_dfs]
    assert counts == sorted(set(counts), reverse=True) and counts[-1] > 0.6 * counts[0]


def test_empty_input_produces_empty_output(spark, corpus_dir, store):
    docs = table(spark, SCHEMAS["documents"], [])
    for name, stage in corpus_pipeline.STAGES:
        docs = store.save(name, stage(spark, docs, corpus_dir))
    assert docs.count() == 0
