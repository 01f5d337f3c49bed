"""Read and write WARC archives as a chunked record table.

For both reads and writes, a payload is split into rows of ``record_id``, ``chunk_no`` and at most
``chunk_bytes`` of data. The writer compresses and hashes chunks incrementally and the reader emits
each chunk with a running digest, so neither buffers a whole record, regardless of its size. A table
that was read can be filtered and written back, even if its records are too large for a single cell.

Tasks stream files through ``pyarrow.fs``, so the folder must be on a filesystem it can access from
the executors: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from reeltone import settings
from reeltone.functions.numeric import total
from reeltone.llm import warc_format
from reeltone.llm.corpus import with_bloom_filter_flag
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.filesystem import HadoopFolder
from reeltone.sources.scratch import materialize, materialize_with_metrics

CHUNK_BYTES = 64 * 2**10
# Target uncompressed payload size per archive.
ARCHIVE_BYTES = 2**30
HTML_CONTENT_TYPE = "text/html; charset=utf-8"
UNKNOWN_URL = "about:blank"

CHUNKS_SCHEMA = (
    "archive string, record_no bigint, record_id string, record_type string, url string, "
    "date string, page_id bigint, refers_to string, declared_digest string, header binary, "
    "chunk_no bigint, data binary, bytes_so_far bigint, digest_so_far string, is_last boolean"
)
_MANIFEST_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
# SHA-1 is vulnerable to collision attacks, so the deduplication key includes a second hash.
_PAYLOAD_KEY = ("sha1", "payload_bytes", "checksum")
_CAPTURE_COLUMNS = ("page_id", "url", "date", "content_type", *_PAYLOAD_KEY)
_HEADER_CHUNK_NO = -1
_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 512
_ROWS_PER_SLICE = 64

# Writes one record to a stream, given its rows sorted by ``chunk_no``.
RecordWriter = Callable[[BinaryIO, Iterator[dict]], None]


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    fetched_at: datetime | None = None,
    content_type: str = HTML_CONTENT_TYPE,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one record per row of ``pages`` to ``folder``, which must not already exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the others as revisits that refer to it and store no payload.
    Records are hash-partitioned into archives by record id, so duplicate payloads cause no skew,
    and a Bloom filter drops nearly all revisit payloads before that shuffle.
    Each task writes to a hidden temporary file and renames it, and retries write identical bytes.

    Returns the manifest: ``archive``, ``n_records`` and ``n_bytes``.

    The payload can be text (stored as UTF-8) or binary, and null is treated as empty. A null or
    empty URL is written as ``about:blank``. Spaces, control characters and non-ASCII characters
    in URLs are percent-encoded. A null id sorts last and reads back as null. Duplicate rows each
    get a record, and all but one are revisits regardless of payload size. Empty input produces an
    empty folder.
    """
    spark = pages.sparkSession
    target = _create_output_folder(pages.sparkSession, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col(id_column).cast("bigint").alias("page_id"),
        F.coalesce(F.nullif(url_column, F.lit("")), F.lit(UNKNOWN_URL)).alias("url"),
        F.lit(date).alias("date"),
        F.lit(content_type).alias("content_type"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.length(payload).cast("bigint").alias("payload_bytes"),
        F.xxhash64(payload).alias("checksum"),
        payload.alias("payload"),
    )
    records, (n_bytes, max_duplicates) = materialize_with_metrics(
        _assign_record_ids(captures),
        total("payload_bytes"),
        F.coalesce(F.max("copy"), F.lit(0)),
    )
    duplicate_payloads = _find_duplicate_payloads(records, min_revisit_bytes)
    records = _with_refers_to(records, duplicate_payloads)
    payloads = captures.select(_record_id(F.lit(0)).alias("record_id"), "payload")
    if not duplicate_payloads.is_empty():
        responses = records.where("refers_to IS NULL")
        payloads = with_bloom_filter_flag(
            payloads, responses, ["record_id"], "is_stored"
        ).where("is_stored")
    chunks = _split_into_chunks(payloads, chunk_bytes)
    # Duplicate rows emit chunks under the same record id, so deduplicate first if that is a hot key.
    if max_duplicates > settings.HOT_KEY_ROWS.get(spark):
        chunks = chunks.distinct()
    headers = records.select(
        "record_id",
        F.lit(_HEADER_CHUNK_NO).alias("chunk_no"),
        F.struct("*").alias("record"),
    )
    parts = headers.unionByName(chunks, allowMissingColumns=True)
    n_archives = max(
        math.ceil(n_bytes / archive_bytes), settings.get_shuffle_partitions(spark)
    )
    return _write_parts(parts, ["record_id"], n_archives, target, _write_capture)


def write_chunks(
    chunks: DataFrame, folder: str, n_archives: int | None = None
) -> DataFrame:
    """Write a table from :func:`read_chunks` to ``folder``, which must not already exist.

    Records of any type and size are written byte for byte as they were read, into ``n_archives``
    files (by default, one per shuffle partition). Returns the same manifest as
    :func:`write_archives`.

    Duplicate rows are dropped, extra columns are ignored, and empty input produces an empty
    folder. A missing or modified chunk raises an error that identifies the record.
    """
    spark = chunks.sparkSession
    keys = ["archive", "record_no", "record_id"]
    parts = chunks.select(
        *keys, "chunk_no", "header", "data", "digest_so_far", "is_last"
    )
    n_archives = n_archives or settings.get_shuffle_partitions(spark)
    target = _create_output_folder(spark, folder)
    return _write_parts(parts, keys, n_archives, target, warc_format.copy_record)


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into a table with :data:`CHUNKS_SCHEMA`.

    Every record has at least one row, and each row repeats the record's header fields. ``data``
    holds the payload without any HTTP header, and ``digest_so_far`` is the base32 SHA-1 of the
    payload through the end of that chunk. ``header`` is set only in chunk 0 and holds all bytes
    before the payload. A corrupt archive raises an error that identifies the file.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,warc.gz}")
    paths, (n_files,) = materialize_with_metrics(
        files.load(folder).select("path"), F.count("*")
    )
    schema = to_arrow_schema(StructType.fromDDL(CHUNKS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for chunks in _batch_chunks(_read_archive(row["path"], chunk_bytes)):
                yield pa.RecordBatch.from_pylist(chunks, schema)

    return paths.repartitionByRange(max(n_files, 1), "path").mapInArrow(
        read_partition, CHUNKS_SCHEMA
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table, with revisits resolved to their responses.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payload. For a revisit,
    that is the payload of the response identified by ``refers_to_page``. ``intact`` indicates
    whether the computed digest matches the declared one. All four columns are null for a revisit
    whose response is missing.
    """
    records = materialize(chunks.where("is_last").drop("header", "data"))
    payload_stats = ["bytes_so_far AS payload_bytes", "digest_so_far AS payload_digest"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    stored = records.where(~is_revisit)
    revisits = records.where(is_revisit)
    originals = stored.selectExpr(
        "record_id AS refers_to", "page_id AS refers_to_page", *payload_stats
    )
    referenced = originals.join(revisits.select("refers_to").distinct(), "refers_to")
    lookup = SkewAwareLookup.computed(
        referenced.dropDuplicates(["refers_to"]), "refers_to"
    )
    return (
        lookup.attach(revisits, "left")
        .unionByName(stored.selectExpr("*", *payload_stats), allowMissingColumns=True)
        .withColumn("intact", F.col("payload_digest") == F.col("declared_digest"))
        .drop("declared_digest", "chunk_no", "bytes_so_far", "digest_so_far", "is_last")
    )


def _record_id(copy_index: Column) -> Column:
    """Build a name-based UUID from the capture columns and the row's index among its duplicates."""
    digest = F.md5(
        F.to_json(F.struct(*_CAPTURE_COLUMNS, copy_index.cast("bigint").alias("copy")))
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _assign_record_ids(captures: DataFrame) -> DataFrame:
    copy_index = F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy")
    numbered = (
        captures.groupBy(*_CAPTURE_COLUMNS)
        .count()
        .select(*_CAPTURE_COLUMNS, copy_index)
    )
    return numbered.withColumn("record_id", _record_id(F.col("copy")))


def _find_duplicate_payloads(
    records: DataFrame, min_revisit_bytes: int
) -> SkewAwareLookup:
    """Build a lookup from each duplicated payload to the ``original`` record that stores it."""
    sort_key = F.struct(F.isnull("page_id"), "page_id", "copy", "record_id")
    return SkewAwareLookup.counted(
        records.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy(*_PAYLOAD_KEY)
        .agg(
            F.min(sort_key)["record_id"].alias("original"), F.count("*").alias("n_rows")
        )
        .where(F.col("n_rows") > 1),
        *_PAYLOAD_KEY,
    )


def _with_refers_to(
    records: DataFrame, duplicate_payloads: SkewAwareLookup
) -> DataFrame:
    """Add ``refers_to``: the id of the record storing the payload, or null if this one does."""
    refers_to = F.nullif(F.coalesce("original", _record_id(F.lit(0))), "record_id")
    joined = duplicate_payloads.attach(records, "left", spread_by=["record_id"])
    return joined.select(*_CAPTURE_COLUMNS, "record_id", refers_to.alias("refers_to"))


def _split_into_chunks(payloads: DataFrame, chunk_bytes: int) -> DataFrame:
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("payload"), F.lit(1)), F.lit(chunk_bytes)
    )
    return (
        payloads.select("*", F.posexplode(starts).alias("chunk_no", "start"))
        .withColumn("data", F.substring("payload", F.col("start"), chunk_bytes))
        .select("record_id", "chunk_no", "data")
    )


def _create_output_folder(spark: SparkSession, path: str) -> HadoopFolder:
    folder = HadoopFolder(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    folder.create()
    return folder


def _write_parts(
    parts: DataFrame,
    keys: Sequence[str],
    n_archives: int,
    target: HadoopFolder,
    write: RecordWriter,
) -> DataFrame:
    """Repartition by the record ``keys``, sort each record's chunks and write the archives."""
    write_partition = partial(_write_partition, target.qualified(), keys, write)
    return materialize(
        parts.repartition(n_archives, *keys)
        .sortWithinPartitions(*keys, "chunk_no")
        .withColumn(
            "file_name", F.format_string("part-%05d.warc.gz", F.spark_partition_id())
        )
        .mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def _write_capture(out: BinaryIO, parts: Iterator[dict]) -> None:
    warc_format.write_record(
        out, next(parts)["record"], (chunk["data"] for chunk in parts)
    )


def _write_partition(
    location: str,
    keys: Sequence[str],
    write: RecordWriter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for archive, rows in groupby(_rows(batches), itemgetter("file_name")):
        fs, folder = _open_location(location)
        temp_path = f"{folder}/_{archive}.{uuid.uuid4().hex}"
        n_records = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as out:
            for _, parts in groupby(rows, itemgetter(*keys)):
                write(
                    out,
                    (
                        next(group)
                        for _, group in groupby(parts, itemgetter("chunk_no"))
                    ),
                )
                n_records += 1
            n_bytes = out.tell()
        fs.move(temp_path, f"{folder}/{archive}")
        yield pa.record_batch(
            [[archive], [n_records], [n_bytes]], schema=_MANIFEST_SCHEMA
        )


def _read_archive(location: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = _open_location(location)
    metadata = {"archive": path.rpartition("/")[2]}
    with io.BufferedReader(fs.open_input_stream(path), CHUNK_BYTES) as stream:
        try:
            yield from (
                metadata | chunk
                for chunk in warc_format.read_chunks(stream, chunk_bytes)
            )
        except (OSError, ValueError) as error:
            raise warc_format.DamagedArchive(
                f"cannot read {location}: {error}"
            ) from error


def _open_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(
        quote(location, safe=":/@").replace("s3a://", "s3://", 1)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _batch_chunks(chunks: Iterator[dict]) -> Iterator[list[dict]]:
    batch, n_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        n_bytes += _ROW_BYTES + len(chunk["header"] or b"") + len(chunk["data"])
        if n_bytes >= _BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
