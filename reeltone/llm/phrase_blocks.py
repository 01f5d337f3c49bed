"""Represent a corpus as blocks of word positions, each keyed by the n-gram that ends there.

Texts are lowercased (A-Z only) and split into segments at ``.,;:!?`` and line breaks. Words are
delimited by spaces and tabs, and phrases never cross a segment boundary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.geometry import groups, to_numpy
from reeltone.llm.batches import limit_arrow_batch_size, to_utf8_bytes
from reeltone.llm.pair_tiles import CellBloomFilter, TileGrid
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.store import OutputStore

# Bytes of text a task processes at a time. A longer text is still processed whole.
BLOCK_BYTES = 2**23
BLANKS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
NO_ID = -1

_BLANK, _BREAK, _WORD = range(3)
_BYTE_CLASSES = bytes(
    _BLANK if b in BLANKS else _BREAK if b in PHRASE_DELIMITERS else _WORD
    for b in range(256)
)


@dataclass(frozen=True)
class PhraseBlock:
    """A batch of texts in one language, stored as parallel arrays with one entry per word.

    ``keys`` identify the phrase ending at each word. For unigrams the key is the word itself.
    For longer phrases it is the grid cell of (prefix id, word id), or null if either is missing.
    """

    lang: str
    keys: pa.Array
    opens_piece: np.ndarray
    word_ids: np.ndarray | None = None

    @classmethod
    def of_texts(cls, lang: str, texts: list[bytes]) -> PhraseBlock:
        data = b"\n".join([b"", *texts, b""]).lower()
        classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
        starts, ends = np.flatnonzero(np.diff(classes == _WORD)).reshape(-1, 2).T
        offsets = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
        buffers = [
            None,
            *map(
                pa.py_buffer,
                (offsets, data.translate(None, BLANKS + PHRASE_DELIMITERS)),
            ),
        ]
        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[np.searchsorted(starts, np.flatnonzero(classes == _BREAK))] = (
            True
        )
        words = pa.Array.from_buffers(pa.string(), len(starts), buffers)
        return cls(lang, words, is_segment_start[:-1])

    def extended(
        self, frequent_keys: pa.Array, frequent_ids: pa.Array, grid: TileGrid
    ) -> PhraseBlock:
        """Return the block of phrases one word longer, given the ids of the frequent keys."""
        ids = (
            frequent_ids.take(pc.index_in(self.keys, frequent_keys))
            .fill_null(NO_ID)
            .to_numpy()
        )
        word_ids = ids if self.word_ids is None else self.word_ids
        prefix_ids = np.roll(ids, 1)
        is_missing = self.opens_piece | (prefix_ids == NO_ID) | (word_ids == NO_ID)
        keys = pa.array(grid.cells(prefix_ids, word_ids), mask=is_missing)
        return PhraseBlock(self.lang, keys, self.opens_piece, word_ids)

    def packed(self, sieve: CellBloomFilter | None) -> pa.RecordBatch:
        """Serialize to one row: distinct ``keys`` that may be frequent, and the rest compressed."""
        keys = self.keys
        if sieve:
            keys = pc.if_else(sieve.passes(keys.fill_null(0).to_numpy()), keys, None)
        encoded = keys.dictionary_encode()
        sink = pa.BufferOutputStream()
        arrays = {
            "places": encoded.indices,
            "opens": self.opens_piece,
            "word_ids": self.word_ids,
        }
        table = pa.table(
            {name: array for name, array in arrays.items() if array is not None}
        )
        encoding_options = {
            "use_dictionary": False,
            "use_byte_stream_split": ["places", "word_ids"],
        }
        pq.write_table(table, sink, compression="zstd", **encoding_options)
        distinct_keys = pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        )
        content = sink.getvalue().to_pybytes()
        return pa.record_batch(
            {"lang": [self.lang], "keys": distinct_keys, "content": [content]}
        )

    @classmethod
    def unpacked(cls, lang: str, content: pa.Buffer) -> PhraseBlock:
        """Deserialize a packed block, with each key replaced by its index in the distinct keys."""
        key_indices, *other_columns = (
            pq.ParquetFile(content).read(use_threads=False).columns
        )
        return cls(lang, key_indices.combine_chunks(), *map(to_numpy, other_columns))


@dataclass(frozen=True)
class PhraseBlockSource:
    """A DataFrame and the function that tasks use to read its rows as blocks."""

    rows: DataFrame
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[PhraseBlock]]

    @classmethod
    def of_words(cls, texts: DataFrame) -> PhraseBlockSource:
        """Create a unigram source from ``texts``, a DataFrame of ``lang`` and ``text``."""
        limit_arrow_batch_size(texts.sparkSession)
        return cls(
            texts.select("lang", to_utf8_bytes("text").alias("text")), _iter_word_blocks
        )

    def emit(
        self, to_batch: Callable[[PhraseBlock], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``to_batch`` to each block and return the resulting rows as a DataFrame."""
        read = self.read
        return self.rows.mapInArrow(
            lambda batches: map(to_batch, read(batches)), schema
        )

    def extended(self, ranking: DataFrame, grid: TileGrid) -> PhraseBlockSource:
        """Extend the phrases by one word; ``ranking`` has ``lang``, ``key`` and ``id``.

        The ranking is broadcast if its measured size is small enough. Otherwise the blocks are
        serialized and stored, and a join looks up only the ids of each block's distinct keys.
        """
        ids = SkewAwareLookup.stored(ranking.select("lang", "key", "id"), "lang", "key")
        return (
            self._with_shared(ids.table, grid)
            if ids.is_small()
            else self._joined(ids, grid)
        )

    def _with_shared(self, ranking: DataFrame, grid: TileGrid) -> PhraseBlockSource:
        broadcast_ids = ranking.sparkSession.sparkContext.broadcast(
            _group_by_language(ranking.toArrow())
        )
        read_prefixes = self.read

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[PhraseBlock]:
            for block in read_prefixes(batches):
                if block.lang in broadcast_ids.value:
                    yield block.extended(*broadcast_ids.value[block.lang], grid)

        return PhraseBlockSource(self.rows, read)

    def _joined(self, ids: SkewAwareLookup, grid: TileGrid) -> PhraseBlockSource:
        key_type = dict(ids.table.dtypes)["key"]
        bloom_filter = (
            None
            if key_type == "string"
            else CellBloomFilter.of(ids.table, "key", grid.n_rows)
        )
        schema = f"lang string, keys array<{key_type}>, content binary"
        rows = self.emit(partial(PhraseBlock.packed, sieve=bloom_filter), schema)
        numbered = rows.withColumn("block", F.monotonically_increasing_id())
        blocks = OutputStore(rows.sparkSession).save("blocks", numbered)
        block_keys = blocks.select(
            "block", "lang", F.posexplode("keys").alias("place", "key")
        )
        ids_by_block = (
            ids.attach(block_keys, spread_by=["block"])
            .groupBy("block")
            .agg(F.collect_list(F.struct("place", "id")).alias("known"))
        )

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[PhraseBlock]:
            for batch in batches:
                for lang, content, matched_ids in zip(*batch.columns, strict=True):
                    block = PhraseBlock.unpacked(lang.as_py(), content.as_buffer())
                    yield block.extended(*matched_ids.values.flatten(), grid)

        joined = blocks.join(ids_by_block.hint("merge"), "block")
        return PhraseBlockSource(joined.select("lang", "content", "known"), read)


def _iter_word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[PhraseBlock]:
    pending, n_bytes = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(*batch.to_pydict().values(), strict=True):
            pending[lang].append(text)
            n_bytes += len(text) + 1
            if n_bytes >= BLOCK_BYTES:
                yield from _flush_pending_blocks(pending)
                n_bytes = 0
    yield from _flush_pending_blocks(pending)


def _flush_pending_blocks(pending: dict[str, list[bytes]]) -> Iterator[PhraseBlock]:
    while pending:
        yield PhraseBlock.of_texts(*pending.popitem())


def _group_by_language(ranking: pa.Table) -> dict[str, tuple[pa.Array, pa.Array]]:
    langs, keys, ids = (column.combine_chunks() for column in ranking.columns)
    lang_groups = groups(langs.dictionary_encode().indices.to_numpy())
    return {
        langs[rows[0]].as_py(): (keys.take(rows), ids.take(rows))
        for rows in lang_groups
    }
