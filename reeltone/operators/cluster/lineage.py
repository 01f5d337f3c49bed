"""Mapping from every cluster id ever assigned to its current cluster after merges."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from reeltone import settings
from reeltone.operators.cluster.assignment import relabel
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import create_small_dataframe
from reeltone.sources.store import OutputStore, VersionedTable

SCHEMA = "given_id int, cluster_id int"


def lineage_table(store: OutputStore) -> VersionedTable:
    return store.table("lineage", SCHEMA)


@dataclass(frozen=True)
class Lineage:
    """Tracks merges so that member rows keep their original cluster id and are never rewritten.

    ``recent`` maps the ids used since the last compaction to the current clusters. Older ids are
    stored in one ``version`` of a table, where each maps directly to an id in ``recent``. Any id
    therefore resolves in at most two lookups, and memory use stays bounded regardless of the
    number of batches.
    """

    recent: dict[int, int] = field(default_factory=dict)
    version: int | None = None

    def next_id(self) -> int:
        return max(self.recent, default=-1) + 1

    def adding(self, ids: Iterable[int]) -> Lineage:
        return Lineage(
            self.recent | {given_id: given_id for given_id in ids}, self.version
        )

    def merged(self, id_mapping: Mapping[int, int]) -> Lineage:
        return Lineage(
            {
                given_id: id_mapping[current_id]
                for given_id, current_id in self.recent.items()
            },
            self.version,
        )

    def trimmed(self) -> Lineage:
        """Keep only the current cluster ids and the highest id, which :meth:`next_id` needs."""
        required_ids = {*self.recent.values(), self.next_id() - 1}
        return Lineage(
            {
                given_id: current_id
                for given_id, current_id in self.recent.items()
                if given_id in required_ids
            }
        )

    def compacted(self, table: VersionedTable) -> Lineage:
        """Return an equivalent lineage, moving retired ids to ``table`` if over the limit."""
        retained = self.trimmed().recent
        retired = {
            given_id: current_id
            for given_id, current_id in self.recent.items()
            if given_id not in retained
        }
        if len(retired) <= settings.RETIRED_IDS.get(table.folder.spark):
            return self
        version = table.next_version()
        table.write(self._after_stored(table, retired).hint("rebalance"), version)
        return Lineage(retained, version)

    def resolve(
        self, members_df: DataFrame, table: VersionedTable | None = None
    ) -> DataFrame:
        """Map members of any batch to current cluster ids. ``table`` is the compaction table."""
        if self.version is None:
            return relabel(members_df, self.recent)
        id_lookup = SkewAwareLookup.computed(
            self._after_stored(table, self.recent), "given_id"
        )
        keyed_df = members_df.withColumnRenamed("cluster_id", "given_id")
        return id_lookup.attach(keyed_df).select(*members_df.columns)

    def _after_stored(
        self, table: VersionedTable, new_mapping: Mapping[int, int]
    ) -> DataFrame:
        mapping_df = create_small_dataframe(
            table.folder.spark, SCHEMA, new_mapping.keys(), new_mapping.values()
        )
        if self.version is None:
            return mapping_df
        return relabel(table.read(self.version), self.recent).union(mapping_df)
