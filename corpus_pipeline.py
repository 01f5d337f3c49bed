"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUT

Each stage is written to Parquet and read back as the next stage's input. This truncates lineage,
so losing an executor recomputes only part of one stage. Every stage except the last preserves its
input schema, including extra columns. Edge cases are documented per stage; long texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reeltone.llm import decontamination, near_dedup, quality, queries, sharding
from reeltone.llm.tables import read_table
from reeltone.session import get_or_create_session
from reeltone.sources.store import OutputStore


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents most similar to those labelled good; the labels determine how many.

    Null and empty texts rank last. Duplicate rows are kept or dropped together, and ties are
    broken by lowest id.
    """
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (five-word shingle similarity >= 0.8).

    Texts with no words never match and are kept. Duplicate rows are reduced to one, and null ids
    sort last.
    """
    return near_dedup.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with the benchmark.

    Null and empty texts are kept. Rows are checked independently, so duplicates are kept or
    dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, emitting each row zero, one or two times.

    Null is treated as a separate source, and texts with no words are dropped. Duplicate rows are
    sampled together, and ties are broken by source. The document that crosses a source's target
    is kept if at least half of it is needed.
    """
    return queries.build_training_mix(docs).documents()


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Identical texts share a shard (null is treated as empty), and each duplicate row gets its own
    slot. Slots are shuffled so that copies of a document are not read consecutively in training;
    ties are broken by text and id.
    """
    return sharding.assign_shards(
        docs,
        queries.N_SHARDS,
        size=sharding.stored_size(),
        group=sharding.text_group_key(),
        slot_order=sharding.shuffled_slot_order(queries.MAX_EPOCHS),
    )


STAGES = [
    ("quality", select_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to ``out_dir`` or a scratch directory."""
    store = OutputStore(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.save(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="folder of documents, labels and benchmark")
    parser.add_argument("out_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    run(get_or_create_session(), args.tables, args.out_dir)


if __name__ == "__main__":
    main()
