"""URL allow and block rules that match on host and path prefix."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.llm.corpus import Corpus, text_or_empty
from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import create_small_dataframe

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"
_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"


def build_rules_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a rules table from lines such as ``example.org/private/``."""
    lines = [*((line, ALLOW) for line in allow), *((line, BLOCK) for line in block)]
    parts = [(*line.partition("/"), verdict) for line, verdict in lines]
    rules = [(host, slash + path, verdict) for host, slash, path, verdict in parts]
    return create_small_dataframe(spark, RULES_SCHEMA, *zip(*rules, strict=True))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_url_parts(url_column: str) -> dict[str, Column]:
    """Extract the ``host`` and ``path`` columns from a URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased,
    and the path follows it. Both are empty if the URL is null or has no ``://``.
    """
    url = text_or_empty(url_column)
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return {"host": ascii_lower(host), "path": path}


def apply_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add each row's ``host`` and ``path``, and its best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns and can be any size. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest rule
    wins, with ties broken by the longer host and then in favor of blocking. If no rule matches,
    ``rule`` and ``verdict`` are null. A null rule path is treated as empty, and rules without a
    host or a valid verdict are ignored.

    Pages are joined only on their own host suffixes, so they are never compared with unrelated
    rules. Null and empty URLs match no rule, long URLs are not truncated, and duplicate rows are
    preserved.
    """
    corpus = Corpus.of(pages, **parse_url_parts(url_column))
    rule_lookup = SkewAwareLookup.computed(_group_rules_by_host(rules), "ending")
    depths = (
        rule_lookup.table.select(F.size(F.split("ending", r"\."))).distinct().collect()
    )
    empty_rules = F.array().cast(rule_lookup.table.schema["listed"].dataType)
    rows = corpus.rows.withColumn("fitting", empty_rules)
    for (depth,) in sorted(depths):
        with_suffix = rows.withColumn("ending", F.substring_index("host", ".", -depth))
        matches = F.filter("listed", lambda rule: F.startswith("path", rule["start"]))
        rows = (
            rule_lookup.attach(with_suffix, "left", spread_by=["host", "path"])
            .withColumn(
                "fitting", F.concat("fitting", F.coalesce(matches, empty_rules))
            )
            .drop("listed")
        )
    best_match = F.array_max("fitting")
    rows = rows.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )
    return corpus.restore(rows, "host", "path", "rule", "verdict")


def _group_rules_by_host(rules: DataFrame) -> DataFrame:
    """Collect each host's rules as structs whose maximum is the highest-precedence rule."""
    host = ascii_lower(F.col("host"))
    path_prefix = F.coalesce("path", F.lit(""))
    rule = F.struct(
        F.length(F.concat(host, path_prefix)).alias("length"),
        F.length(host).alias("host_length"),
        F.col("verdict"),
        F.concat(host, path_prefix).alias("rule"),
        path_prefix.alias("start"),
    )
    valid_rules = rules.filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.groupBy(host.alias("ending")).agg(
        F.collect_set(rule).alias("listed")
    )
