"""Build the exact Ward dendrogram of standardized track features and cut it at each k."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltone.jobs import inputs
from reeltone.operators.cluster import features
from reeltone.operators.cluster.choose_k import K_RANGE
from reeltone.operators.cluster.ward_tree import WardTree
from reeltone.sources.scratch import materialize
from reeltone.sources.store import OutputStore


def run(
    vectors: DataFrame,
    tracks: DataFrame,
    store: OutputStore,
    subset: str | None = "small",
    dropped: Iterable[int] = features.UNINFORMATIVE_POSITIONS,
    ks: Sequence[int] = K_RANGE,
) -> DataFrame:
    """Return the Ward merges for ``subset``, or for all tracks if it is None.

    Writes ``ward_merges`` and ``ward_cuts`` (each track's cluster for every k in ``ks``).
    """
    selected = (
        vectors
        if subset is None
        else features.filter_by_subset(vectors, tracks, subset)
    )
    selected = materialize(
        features.drop_positions(selected.select("track_id", "features"), dropped)
    )
    tree = WardTree.build(features.standardize(selected))
    store.save("ward_cuts", tree.cuts(selected, ks))
    return store.save("ward_merges", tree.merges)


def run_on_files(
    spark: SparkSession, tracks_file: str, features_file: str, out_dir: str, **options
) -> DataFrame:
    """Run the job on CSV files, passing ``options`` to :func:`run`."""
    store = OutputStore(spark, out_dir)
    tracks = inputs.read_tracks(store, tracks_file)
    return run(inputs.read_vectors(store, features_file), tracks, store, **options)
