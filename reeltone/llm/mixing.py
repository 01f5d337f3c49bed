"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated once per allowed epoch. A
document's virtual finish time is the cumulative word count at its end in that queue, divided by
the source's target. Sorting all queues by finish time interleaves them so that every segment of
the mix has the target proportions, and the mix ends when the budget is exhausted. The document
that crosses a source's target is split into two queue entries, so that even a very long document
cannot prevent the source from reaching its target.

The implementation uses only DataFrame operations. Running totals are computed over row ranges,
so a skewed source is spread across many tasks. Sources stay in a DataFrame, so there can be any
number of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.draws import SEED
from reeltone.functions.numeric import total
from reeltone.llm.corpus import DOCUMENT_KEY, Corpus
from reeltone.operators.ordering import with_running_totals
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Relative tolerance, so rounding error in the targets cannot push their last words over budget.
ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`.

    ``schedule`` is the training order, with a zero-based ``position``, ``doc_id``, a zero-based
    ``epoch``, the scheduled word count ``size``, and the virtual ``finish`` time.
    """

    schedule: DataFrame
    _corpus: Corpus
    _counted: DataFrame

    def counts(self) -> DataFrame:
        """Return every input row with its word count ``size``, its source's ``source_size`` and
        ``target``, the number of words ``taken``, and the nearest whole number of ``copies``.
        """
        result_columns = ("size", "source_size", "target", "copies", "taken")
        return self._corpus.restore(self._counted, *result_columns)

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, whole and unchanged, repeated once per copy."""
        copy = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._corpus.restore(self._counted.withColumn("copy", copy))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixResult:
    """Mix ``docs`` according to ``weights``, a DataFrame of ``source`` and ``weight``.

    The budget is ``budget_share`` times the total word count, allocated to sources by weight.
    Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed to the other sources by weight. The mix never exceeds the budget, and every
    source ends less than one word short of its target, since its last document may be partially
    included. The result depends only on the rows and ``seed``.

    Null is treated as a regular source. A source without a positive, finite weight has target 0,
    and one that is listed twice gets the larger weight. Null and empty texts have no words and
    are never selected, and a very long text contributes only what its source still needs. Rows
    with the same source, id and text form one queue entry and split its words evenly, rounded
    down. Null ids are allowed, ties in finish time are broken by source, and an empty input
    produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    corpus = Corpus.of_documents(
        docs, id_column, text_column, queue=_source_join_key(source_column)
    )
    size = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint")
    rows = corpus.rows.withColumns(
        {"size": size, "draw": F.xxhash64(F.lit(seed), *DOCUMENT_KEY)}
    )
    entries, (n_words,) = materialize_with_metrics(
        rows.groupBy("queue", "draw").agg(
            F.min("doc_id").alias("doc_id"),
            F.sum("size").alias("size"),
            F.count("*").alias("n_repeats"),
        ),
        total(F.col("size")),
    )
    budget = float(budget_share * n_words)
    targets = SkewAwareLookup.counted(
        _compute_source_targets(entries, weights, budget, max_epochs), "queue"
    )
    queued = targets.attach(entries, spread_by=["draw"])
    schedule = _build_schedule(queued, budget, max_epochs)

    # Each source contributes a prefix of its queue, so its last scheduled entry determines the
    # words taken from every document. This avoids joining the texts by document key.
    last_entries = schedule.groupBy("queue").agg(
        F.max(F.struct("epoch", "draw", "upto")).alias("last")
    )
    cutoffs = SkewAwareLookup.counted(
        targets.table.join(last_entries, "queue", "left"), "queue"
    )
    shuffle_key, size = F.col("draw"), F.col("size")
    last_epoch_words = (
        F.when(shuffle_key < F.col("last.draw"), size)
        .when(shuffle_key == F.col("last.draw"), F.col("last.upto"))
        .otherwise(0)
    )
    counted = (
        cutoffs.attach(rows, spread_by=["draw"])
        .withColumn(
            "taken", F.coalesce(F.col("last.epoch") * size + last_epoch_words, F.lit(0))
        )
        .withColumn(
            "copies", F.expr("int((2 * taken + size) div greatest(2 * size, 1))")
        )
    )
    return MixResult(
        schedule.select("position", "doc_id", "epoch", "size", "finish"),
        corpus,
        counted,
    )


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights by repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = materialize(docs.select(F.col(source_column).alias("source")).distinct())
    numbered = with_running_totals(
        sources, [F.asc_nulls_last("source")], number=F.lit(1)
    )
    cycle_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def _source_join_key(source_column: str) -> Column:
    """Build a non-null join key from the source column."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")
    )


def _compute_source_targets(
    entries: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each queue's ``source_size``, ``n_rows``, ``target`` and word offset ``ahead``.

    Targets are ``min(cap, level * weight)``, computed by water-filling. With sources sorted by
    descending size per weight, assume that those after some split point are capped and the
    others share the remaining budget. Every split point gives a lower bound on the level, and
    the true split point gives it exactly, so the level is the maximum over all split points.
    """
    weight = F.col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & (weight < float("inf")))
        .groupBy(_source_join_key("source").alias("queue"))
        .agg(F.max(weight).alias("weight"))
    )
    eligible_size = F.when(F.col("weight").isNotNull(), F.col("source_size")).otherwise(
        0
    )
    sources, (n_eligible_words,) = materialize_with_metrics(
        entries.groupBy("queue")
        .agg(F.sum("size").alias("source_size"), F.sum("n_repeats").alias("n_rows"))
        .join(valid_weights, "queue", "left"),
        total(eligible_size),
    )
    order = [(F.col("source_size") / F.col("weight")).desc_nulls_last(), "queue"]
    sources = with_running_totals(
        sources, order, sizes=eligible_size, weights=F.col("weight")
    )
    remaining = budget - max_epochs * (n_eligible_words - F.col("sizes"))
    ((level,),) = (
        sources.filter("weight IS NOT NULL")
        .agg(F.max(remaining / F.col("weights")))
        .collect()
    )
    share = (level or 0.0) * F.coalesce("weight", F.lit(0.0))
    return sources.select(
        "queue",
        "source_size",
        "n_rows",
        F.least(share, max_epochs * F.col("source_size").cast("double")).alias(
            "target"
        ),
        (F.col("sizes") - eligible_size).alias("ahead"),
    )


def _build_schedule(queued: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Return the entries of all epochs that fit the budget, numbered in finish time order."""
    eligible = queued.filter("size > 0 AND target > 0").drop("n_rows")
    cumulative = with_running_totals(eligible, ["ahead", "draw"], words=F.col("size"))
    end = F.col("epoch") * F.col("source_size") + F.col("words") - F.col("ahead")
    start = end - F.col("size")
    quota = F.floor("target")
    split_at = F.when((start < quota) & (quota < end), quota).otherwise(end)
    segments = (
        cumulative.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .select(
            "*",
            F.stack(F.lit(2), start, split_at, split_at, end).alias("first", "stop"),
        )
        .filter("first < stop")
        .select(
            *("queue", "draw", "doc_id", "epoch"),
            (F.col("stop") - F.col("first")).alias("size"),
            F.call_function("div", F.col("stop") - start, F.col("n_repeats")).alias(
                "upto"
            ),
            (F.col("stop") / F.col("target")).alias("finish"),
        )
    )
    order = ["finish", "queue", "epoch", "draw"]
    merged = with_running_totals(segments, order, spent=F.col("size"), number=F.lit(1))
    within_budget = F.col("spent") <= budget * (1 + ROUNDING_TOLERANCE)
    return merged.filter(within_budget).withColumn("position", F.col("number") - 1)
