"""Split groups of candidate sets by their rarest elements, without losing any similar pair.

Texts generated from one template all resemble each other, but few are near-duplicates. With each
set sorted by ascending element frequency, two sets of Jaccard similarity t must share an element
in their prefixes: the first ``1 - t`` of the larger set and the first ``(1 - t) / (1 + t)`` of the
smaller (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Template
elements sort last, so they produce no candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.operators.components import connected_components
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import materialize

_ELEMENT_KEY = ("group", "element")


def regroup_by_prefix(
    members: DataFrame, elements: Column, similarity: Fraction
) -> DataFrame:
    """Split ``members`` into smaller groups, dropping those that cannot match any other member.

    Each member has a ``group``, a unique ``node``, and an array of distinct ``elements``.
    """
    sets = materialize(members.select("group", "node", elements.alias("elements")))
    size = F.size("elements").cast("bigint").alias("size")
    exploded = sets.select(
        "group", "node", size, F.explode("elements").alias("element")
    )
    shared_elements = (
        exploded.groupBy(*_ELEMENT_KEY)
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("n_rows", "element")))[
        "element"
    ]
    sorted_sets = (
        SkewAwareLookup.counted(shared_elements, *_ELEMENT_KEY)
        .attach(exploded, spread_by=["node"])
        .groupBy("group", "node", "size")
        .agg(by_frequency.alias("shared"))
        .select("*", F.size("shared").alias("n_shared"))
    )

    def is_in_prefix(min_overlap: Fraction) -> Column:
        """Check whether this element and those after it cover ``min_overlap`` of the set."""
        n_remaining = (F.col("n_shared") - F.col("place")).cast("bigint")
        return (
            n_remaining * min_overlap.denominator
            >= F.col("size") * min_overlap.numerator
        )

    in_index_prefix = is_in_prefix(2 * similarity / (1 + similarity)).alias(
        "in_smaller"
    )
    prefixes = materialize(
        sorted_sets.select("*", F.posexplode("shared").alias("place", "element"))
        .filter(is_in_prefix(similarity))
        .select(*_ELEMENT_KEY, "node", in_index_prefix)
    )
    anchor = F.min(F.when(F.col("in_smaller"), F.col("node"))).alias("anchor")
    anchors = (
        prefixes.groupBy(*_ELEMENT_KEY)
        .agg(anchor, F.count("*").alias("n_rows"))
        .dropna()
    )
    edges = SkewAwareLookup.counted(anchors, *_ELEMENT_KEY).attach(
        prefixes, spread_by=["node"]
    )
    groups = connected_components(edges, "node", "anchor").toDF("node", "group")
    return members.drop("group").join(groups, "node")
