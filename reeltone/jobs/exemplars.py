"""Select a few exemplar tracks to represent each cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltone.jobs import inputs
from reeltone.operators.cluster.assignment import DEFAULT_NUM_CLUSTERS, assign_clusters
from reeltone.operators.cluster.description import build_scatter_plot_table
from reeltone.operators.cluster.exemplars import EXEMPLARS_PER_CLUSTER, Exemplars
from reeltone.sources.scratch import cached, repartition_if_small
from reeltone.sources.store import OutputStore


def run(
    vectors: DataFrame,
    store: OutputStore,
    k: int = DEFAULT_NUM_CLUSTERS,
    size: int = EXEMPLARS_PER_CLUSTER,
    passes: int = 10,
) -> DataFrame:
    """Return each cluster's final exemplar tracks, with their copy counts and distances.

    Writes ``exemplars`` (including their features) and ``scatter`` (scatter plot coordinates).
    """
    with cached(repartition_if_small(vectors)) as vectors:
        exemplars = Exemplars.draw(vectors, k, size).after_passes(vectors, passes)
        centres = exemplars.centres()
        store.save(
            "scatter",
            build_scatter_plot_table(
                assign_clusters(vectors, centres.nearest), centres
            ),
        )
    store.save("exemplars", exemplars.to_frame(store.spark))
    return exemplars.holdings(store.spark).drop("batch_no")


def run_on_files(
    spark: SparkSession, features_file: str, out_dir: str, **options: int
) -> DataFrame:
    """Run the job on CSV files, passing ``options`` to :func:`run`."""
    store = OutputStore(spark, out_dir)
    return run(inputs.read_vectors(store, features_file), store, **options)
