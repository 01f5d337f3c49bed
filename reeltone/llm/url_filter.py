"""Allow or block web pages based only on their URLs.

URLs that match a rule take its verdict (:mod:`reeltone.llm.url_rules`). The rest are scored by a
multinomial naive Bayes classifier over the words of their host and path. Host names are first
segmented into words (:mod:`reeltone.llm.host_words`), so what is learned from
``casino-bonus.example`` also applies to ``bestcasinobonus.example``.

Scoring runs once per *site*, a distinct combination of host and path words, so a heavily skewed
host is pre-aggregated before any shuffle. The model weights are kept in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.numeric import total
from reeltone.llm.corpus import Corpus
from reeltone.llm.host_words import NAME_PATTERN, split_hosts
from reeltone.llm.url_rules import (
    ALLOW,
    BLOCK,
    apply_rules,
    ascii_lower,
    parse_url_parts,
)
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import materialize, materialize_with_metrics

# Words that mark a URL as unwanted: gambling, drug sales, pornography, piracy, fraud and spam.
BLOCKED_WORDS = (
    "casino",
    "poker",
    "roulette",
    "blackjack",
    "jackpot",
    "gambling",
    "betting",
    "bets",
    "viagra",
    "cialis",
    "pills",
    "steroids",
    "porn",
    "porno",
    "xxx",
    "hentai",
    "escorts",
    "camgirls",
    "warez",
    "keygen",
    "torrents",
    "phishing",
    "malware",
    "clickbait",
    "backlinks",
    "spam",
)
# Set high because naive Bayes is overconfident and a false positive drops all of a host's pages.
BLOCK_PROBABILITY = 0.9
SMOOTHING = 0.1
SITE_KEY = ("host", "path_words")


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes model with the prior log odds of blocking and a ``weight`` per ``token``."""

    prior: float
    weights: SkewAwareLookup

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        smoothing: float = SMOOTHING,
        ignored: DataFrame | None = None,
    ) -> NaiveBayes:
        """Fit on all ``examples``, which have ``tokens`` and counts ``n_block`` and ``n_allow``.

        Any ``token`` in ``ignored`` is excluded from the model. ``examples`` is scanned twice.
        """
        class_sums = [total(name).alias(name) for name in ("n_block", "n_allow")]
        examples = examples.filter("n_block + n_allow > 0")
        ((n_blocked, n_allowed),) = examples.agg(*class_sums).collect()
        counts = (
            examples.withColumn("token", F.explode("tokens"))
            .groupBy("token")
            .agg(*class_sums)
        )
        if ignored is not None:
            counts = counts.join(ignored.hint("merge"), "token", "left_anti")
        counts, (vocab_size, *totals) = materialize_with_metrics(
            counts, F.count("*"), *class_sums
        )
        log_p_block, log_p_allow = (
            F.log(
                (F.col(name) + smoothing)
                / (class_total + smoothing * max(vocab_size, 1))
            )
            for name, class_total in zip(("n_block", "n_allow"), totals, strict=True)
        )
        weights = counts.select("token", (log_p_block - log_p_allow).alias("weight"))
        return cls(
            math.log((n_blocked + 1) / (n_allowed + 1)),
            SkewAwareLookup.stored(weights, "token"),
        )

    def log_odds(self, df: DataFrame, id_column: str) -> DataFrame:
        """Compute ``log_odds`` per id from its ``tokens``, ignoring out-of-vocabulary tokens."""
        tokens = df.select(id_column, F.explode_outer("tokens").alias("token"))
        # Decimal sums are order-independent, so the verdict never depends on the query plan.
        weight_sum = total(F.col("weight").cast("decimal(18, 12)")).cast("double")
        weighted = self.weights.attach(tokens, "left")
        return weighted.groupBy(id_column).agg(
            (self.prior + weight_sum).alias("log_odds")
        )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    texts: DataFrame,
    labelled: DataFrame | None = None,
    *,
    unwanted_words: Sequence[str] = BLOCKED_WORDS,
    block_probability: float = BLOCK_PROBABILITY,
    url_column: str = "url",
) -> DataFrame:
    """Add a ``verdict`` to each page from its matching ``rule``, falling back to the classifier.

    Also adds ``host``, ``path``, ``host_words`` and ``block_log_odds``, the classifier's score,
    which is set even when a rule matches. The classifier blocks a page if the predicted
    probability exceeds ``block_probability``.

    Word frequencies from the ``text`` column of ``texts`` are used to segment host names. The
    classifier is trained on ``labelled``, a table of ``url`` and ``verdict``. If that is omitted,
    labels are derived from ``pages``: blocked if the URL contains one of ``unwanted_words`` as a
    delimited word, otherwise the verdict of the matching rule. Blocking one host's ``/archive/``
    is not evidence against the rest of that host or against other archives, so rules that block
    only a subpath produce no labels, and words in rule paths are ignored unless they are in
    ``unwanted_words``. Each site counts once per label. The classifier never blocks unless the
    training data contains both classes.

    A URL that is null, empty or missing ``://`` has no host, path or rule, and is allowed. Long
    URLs are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    if not 0 < block_probability < 1:
        raise ValueError(
            f"block_probability must lie between 0 and 1, not {block_probability}"
        )
    corpus = Corpus.of(pages, url=F.col(url_column))
    rows = _with_path_words(apply_rules(corpus.rows, rules))
    if labelled is None:
        site_rows = rows.select(
            *SITE_KEY, F.lit(1).alias("n_rows"), _training_label(unwanted_words)
        )
        ignored = _label_leaking_tokens(rules, unwanted_words)
    else:
        ignored = None
        training = _with_path_words(
            labelled.select("url", "verdict").withColumns(parse_url_parts("url"))
        )
        unlabelled = rows.select(*SITE_KEY, F.lit(1).alias("n_rows"))
        site_rows = unlabelled.unionByName(
            training.select(*SITE_KEY, "verdict"), allowMissingColumns=True
        )

    sites, has_both_classes = _aggregate_sites(site_rows, texts, unwanted_words)
    model = NaiveBayes.fit(sites, ignored=ignored)
    log_odds = model.log_odds(sites.filter("n_rows > 0"), "site_no").hint("merge")
    scored = sites.join(log_odds, "site_no").select(
        *SITE_KEY, "n_rows", "host_words", "log_odds"
    )
    classified = SkewAwareLookup.counted(scored, *SITE_KEY).attach(
        rows, spread_by=["url"]
    )
    exceeds_threshold = F.col("log_odds") > math.log(
        block_probability / (1 - block_probability)
    )
    should_block = (
        exceeds_threshold & F.lit(has_both_classes) & (F.concat(*SITE_KEY) != "")
    )
    verdict = F.coalesce("verdict", F.when(should_block, BLOCK).otherwise(ALLOW))
    classified = classified.withColumns(
        {"verdict": verdict, "block_log_odds": F.col("log_odds")}
    )
    return corpus.restore(
        classified, "host", "path", "rule", "verdict", "host_words", "block_log_odds"
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    texts: DataFrame,
    labelled: DataFrame | None = None,
    *,
    url_column: str = "url",
    **options,
) -> DataFrame:
    """Return the rows of ``pages`` that :func:`classify_urls` allows, unchanged."""
    corpus = Corpus.of(pages, url=F.col(url_column))
    classified = classify_urls(corpus.rows, rules, texts, labelled, **options)
    return corpus.restore(classified.filter(F.col("verdict") == ALLOW))


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(NAME_PATTERN), 0)


def _with_path_words(urls: DataFrame) -> DataFrame:
    return urls.withColumn(
        "path_words", F.array_join(_extract_words(ascii_lower(F.col("path"))), " ")
    )


def _path_tokens(words: Column) -> Column:
    return F.transform(words, lambda word: F.concat(F.lit("/"), word))


def _label_leaking_tokens(rules: DataFrame, unwanted_words: Sequence[str]) -> DataFrame:
    """Return the path tokens that rules match on, which would leak the label into training."""
    blocklist = F.lit(list(unwanted_words)).cast("array<string>")
    words = F.array_except(_extract_words(ascii_lower(F.col("path"))), blocklist)
    return rules.select(F.explode(_path_tokens(words)).alias("token")).distinct()


def _training_label(unwanted_words: Sequence[str]) -> Column:
    blocklist = F.lit(list(unwanted_words)).cast("array<string>")
    is_unwanted = F.arrays_overlap(
        _extract_words(F.concat_ws(" ", *SITE_KEY)), blocklist
    )
    blocks_subpath = (F.col("verdict") == BLOCK) & F.col("rule").rlike("/.")
    return (
        F.when(is_unwanted, BLOCK)
        .when(~blocks_subpath, F.col("verdict"))
        .alias("verdict")
    )


def _aggregate_sites(
    site_rows: DataFrame, texts: DataFrame, known_words: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return each site's page count, labels and ``tokens``, and whether both classes occur.

    The same word yields different tokens in a path and in a host.
    """
    label_flags = [
        F.max(F.col("verdict").eqNullSafe(verdict).cast("int")).alias(f"n_{verdict}")
        for verdict in (BLOCK, ALLOW)
    ]
    sites = site_rows.groupBy(*SITE_KEY).agg(
        total("n_rows").alias("n_rows"), *label_flags
    )
    sites, class_counts = materialize_with_metrics(
        sites, total("n_block"), total("n_allow")
    )
    host_lookup = SkewAwareLookup.computed(
        split_hosts(sites, texts, known_words), "host"
    )
    path_tokens = _path_tokens(_extract_words("path_words"))
    new_columns = {
        "site_no": F.monotonically_increasing_id(),
        "tokens": F.concat("host_words", path_tokens),
    }
    return materialize(host_lookup.attach(sites).withColumns(new_columns)), all(
        class_counts
    )
