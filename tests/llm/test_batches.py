"""Tests that texts are passed to Python in size-limited Arrow batches, without truncation."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reeltone.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
    map_texts,
)
from tests.support import rows


@pytest.fixture(autouse=True)
def no_batch_limit(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    yield
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def test_batch_size_stays_near_byte_limit(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    limit_arrow_batch_size(spark)
    texts = spark.range(0, 40, numPartitions=1).selectExpr(
        "repeat('x', 1000000 + int(id)) AS text"
    )
    batch_sizes = rows(texts.mapInArrow(get_batch_sizes, "n_bytes bigint"))
    assert len(batch_sizes) > 1 and max(batch_sizes)[0] < 2 * BATCH_BYTES


def test_preserves_session_limit_and_does_not_truncate_oversized_texts(spark):
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "1000")
    length_col = map_texts(
        F.repeat(F.lit("x"), 5000), "int", lambda: lambda texts: list(map(len, texts))
    )
    assert rows(spark.range(3).select(length_col)) == [(5000,)] * 3
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "1000"
