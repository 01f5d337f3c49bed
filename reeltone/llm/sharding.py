"""Cutting an ordered table into shards whose largest is as small as it can be.

Rows form groups that must stay together. With the groups laid end to end, a capacity is
feasible if filling one shard after another up to it reaches the end, and a binary search finds
the smallest feasible one.

The ends of the groups stay in a table of pages. The search holds the bounds of each page and
fetches only pages in which a cut may fall, about ``sqrt(groups * shards)`` numbers at a time.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.draws import SEED
from reeltone.llm.corpus import Corpus, text_or_empty
from reeltone.operators.ordering import with_row_index, with_running_totals
from reeltone.sources.scratch import materialize_with_metrics, create_small_dataframe
from reeltone.sources.store import OutputStore

# Bytes that a stored document takes besides its text.
RECORD_OVERHEAD = 8


def stored_size(text_column: str = "text") -> Column:
    """Bytes that a document takes in a shard; a null text has none of its own."""
    return F.octet_length(text_or_empty(text_column)).cast("bigint") + RECORD_OVERHEAD


def text_group_key(text_column: str = "text") -> Column:
    """A group key that keeps equal texts together and puts the groups in a shuffled order."""
    return F.unhex(F.md5(text_or_empty(text_column)))


def shuffled_slot_order(
    max_copies: int, id_column: str = "doc_id", seed: int = SEED
) -> Column:
    """A slot order that also parts the copies of a document, which must lie in a row in a file.

    Identical rows differ only in where they lie, so this order depends on the stored files.
    """
    return F.xxhash64(
        F.lit(seed), id_column, F.monotonically_increasing_id() % max_copies
    )


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    *,
    size: Column,
    group: Column,
    slot_order: Column | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Every row with its ``shard``, from 0, and its ``slot`` in that shard, gapless from 0.

    Rows are ordered by ``group`` and then by id. Each shard is a run of whole groups, and no
    other such cutting has a smaller largest sum of ``size``. Within that capacity each cut is
    as near as it can be to an even share of what is left, so one huge group does not leave the
    last shards empty. A large group is one row while the cuts are chosen, and is spread over
    many tasks while its rows are numbered. With ``slot_order`` the shards hold the same rows,
    but their slots follow that value instead of the groups.

    A null or negative size counts as 0. Null is a group like any other, and nulls sort first.
    Repeated rows get a slot each. With fewer groups than shards some shards are empty, and an
    empty table gives an empty result.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    size = F.greatest(size.cast("bigint"), F.lit(0))
    corpus = Corpus.of(
        rows, size=size, group=group, id=F.col(id_column), turn=F.lit(slot_order)
    )
    ends = PagedGroupOffsets.of(corpus.rows, n_shards)
    capacity = find_min_capacity(ends, n_shards)
    stops = ends.exactly(
        lambda: [
            ends.rows_to(cut)
            for cut in _find_shard_boundaries(ends, n_shards, capacity)
        ]
    )
    if slot_order is None:
        numbered = with_row_index(corpus.rows.drop("size", "turn"), ["group", "id"])
    else:
        stretch = _group_range_index(ends.groups_ending_at(stops)[:-1])
        stretches = corpus.rows.drop("size").withColumn("stretch", stretch)
        numbered = with_row_index(stretches, ["stretch", "turn", "group", "id"])
    return corpus.restore(_assign_slots(numbered, stops), "shard", "slot")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a result of :func:`assign_shards` as ``shard=N`` folders of Parquet files."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


class PagedGroupOffsets:
    """The running size at the end of each group, read page by page.

    A question about a page that has not been read gets a guess, and the page is noted in
    ``missing``. A whole walk can thus ask for all its pages in one job, and then be repeated.
    """

    def __init__(self, totals: DataFrame, pages: DataFrame, largest: int):
        bounds = sorted(pages.select("page", "first", "last").collect())
        self.largest = largest
        self.total = bounds[-1].last if bounds else 0
        self.missing: set[int] = set()
        self._totals = totals
        self._pages = pages
        self._firsts = [page.first for page in bounds]
        self._lasts = [page.last for page in bounds]
        self._ends: dict[int, list[int]] = {}
        self._rows: dict[int, list[int]] = {}

    @classmethod
    def of(cls, rows: DataFrame, n_shards: int) -> PagedGroupOffsets:
        """Sum the ``size`` of each ``group`` of ``rows`` and store the running totals."""
        groups, (n_groups, largest) = materialize_with_metrics(
            rows.groupBy("group").agg(
                F.sum("size").alias("size"), F.count("*").alias("n_rows")
            ),
            F.count("*"),
            F.coalesce(F.max("size"), F.lit(0)),
        )
        page_size = math.isqrt(n_groups // n_shards) + 1
        totals = with_running_totals(
            groups, ["group"], end=F.col("size"), rows=F.col("n_rows"), number=F.lit(1)
        )
        pages = totals.groupBy(
            F.expr(f"(number - 1) div {page_size}").alias("page")
        ).agg(
            F.min("end").alias("first"),
            F.max("end").alias("last"),
            F.sort_array(F.collect_list("end")).alias("ends"),
            F.sort_array(F.collect_list("rows")).alias("rows"),
        )
        stored = OutputStore(rows.sparkSession).save(
            "group_ends", pages.sortWithinPartitions("page")
        )
        return cls(totals, stored, largest)

    def groups_ending_at(self, n_rows: list[int]) -> list:
        """The keys of the groups that end after so many rows, in order."""
        found = (
            self._totals.filter(F.col("rows").isin(n_rows))
            .select("rows", "group")
            .collect()
        )
        return [group for _, group in sorted(found)]

    def below(self, offset: int, hopeful: bool = True) -> int:
        """The last end at or before ``offset``; a guess is too high if ``hopeful``, else low."""
        page = bisect_right(self._firsts, offset) - 1
        if page < 0:
            return 0
        if offset >= self._lasts[page]:
            return self._lasts[page]
        if not self._has(page):
            return offset if hopeful else self._firsts[page]
        return self._ends[page][bisect_right(self._ends[page], offset) - 1]

    def above(self, offset: int) -> int:
        """The first end at or after ``offset``, which must not exceed the total."""
        if offset <= 0:
            return 0
        page = bisect_left(self._lasts, offset)
        if offset <= self._firsts[page]:
            return self._firsts[page]
        if not self._has(page):
            return offset
        return self._ends[page][bisect_left(self._ends[page], offset)]

    def rows_to(self, offset: int) -> int:
        """Number of rows in the groups that end at or before ``offset``."""
        page = bisect_right(self._firsts, offset) - 1
        if page < 0 or not self._has(page):
            return 0
        return self._rows[page][bisect_right(self._ends[page], offset) - 1]

    def exactly(self, walk: Callable[[], list[int]]) -> list[int]:
        """The result of ``walk``, repeated until it has needed no guess."""
        while True:
            self.missing.clear()
            result = walk()
            if not self.missing:
                return result
            self.read_missing()

    def read_missing(self) -> None:
        wanted = self._pages.filter(F.col("page").isin(sorted(self.missing)))
        for page, ends, rows in wanted.select("page", "ends", "rows").collect():
            self._ends[page], self._rows[page] = ends, rows

    def _has(self, page: int) -> bool:
        if page not in self._ends:
            self.missing.add(page)
        return page in self._ends


def find_min_capacity(ends: PagedGroupOffsets, n_shards: int) -> int:
    """The least capacity at which the groups fit, in order, into ``n_shards`` shards."""
    even = -(-ends.total // n_shards)
    capacities = range(max(even, ends.largest), even + ends.largest + 1)
    return capacities[
        bisect_left(capacities, True, key=lambda c: _fits_in_shards(ends, n_shards, c))
    ]


def _fits_in_shards(ends: PagedGroupOffsets, n_shards: int, capacity: int) -> bool:
    """The greedy check. Pages are read only while high and low guesses disagree."""

    def reaches_end(hopeful: bool) -> bool:
        filled = 0
        for _ in range(n_shards):
            filled = ends.below(filled + capacity, hopeful)
        return filled == ends.total

    while not reaches_end(hopeful=False):
        ends.missing.clear()
        if not reaches_end(hopeful=True):
            return False
        ends.read_missing()
    return True


def _find_shard_boundaries(
    ends: PagedGroupOffsets, n_shards: int, capacity: int
) -> list[int]:
    """The running size at which each shard ends, with no shard above ``capacity``."""
    # Counted from the back: the shards after a cut must hold the rest, and each should get some.
    earliest, latest = [ends.total], [ends.total]
    for _ in range(n_shards - 1):
        earliest.append(ends.above(earliest[-1] - capacity))
        latest.append(ends.below(latest[-1] - 1))
    cuts = [0]
    for n_after in reversed(range(n_shards)):
        start = cuts[-1]
        even = start + (ends.total - start) // (n_after + 1)
        nearest = min(
            ends.below(even), ends.above(even), key=lambda end: abs(end - even)
        )
        at_least = max(earliest[n_after], ends.above(min(start + 1, ends.total)))
        cuts.append(
            max(at_least, min(nearest, latest[n_after], ends.below(start + capacity)))
        )
    return cuts[1:]


def _group_range_index(lasts: list, first: int = 0) -> Column:
    """How many of the ascending keys ``lasts`` come before a row's group, by binary search."""
    if not lasts:
        return F.lit(first)
    middle, group = len(lasts) // 2, F.col("group")
    is_later = (
        group.isNotNull() if lasts[middle] is None else group > F.lit(lasts[middle])
    )
    later = _group_range_index(lasts[middle + 1 :], first + middle + 1)
    return F.when(is_later, later).otherwise(_group_range_index(lasts[:middle], first))


def _assign_slots(numbered: DataFrame, stops: list[int]) -> DataFrame:
    """Join each ``position`` to its shard, through cells that few shards overlap."""
    width = stops[-1] // len(stops) + 1
    schema = "shard int, first bigint, stop bigint"
    shards = (
        create_small_dataframe(
            numbered.sparkSession, schema, range(len(stops)), [0, *stops[:-1]], stops
        )
        .filter("first < stop")
        .withColumn(
            "cell",
            F.expr(f"explode(sequence(first div {width}, (stop - 1) div {width}))"),
        )
    )
    inside = F.expr(
        f"position div {width} = cell AND position >= first AND position < stop"
    )
    return numbered.join(F.broadcast(shards), inside).withColumn(
        "slot", F.expr("position - first")
    )
