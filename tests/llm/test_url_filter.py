"""Tests for URL rules, host segmentation and the URL classifier. All URLs are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest

from reeltone.llm import host_words, queries, url_filter
from reeltone.llm.url_rules import RULES_SCHEMA, apply_rules, build_rules_table
from tests.llm.support import assert_columns_preserved, table, with_clashing_columns
from tests.support import rows

RESULT_COLUMNS = ("host", "path", "rule", "verdict", "host_words", "block_log_odds")
SPAM_WORDS = "casino bonus jackpot pills cheap winner".split()
BENIGN_WORDS = "library garden science museum recipe history".split()
NEUTRAL_WORDS = "best online daily world my the".split()


def reference_url_verdict(url):
    """Return the expected host, path, longest matching rule and verdict under the query's rules."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host = host.encode().lower().decode()
    path = slash + path
    matches = [(0, None, None)]
    for verdict, rules in (
        ("allow", queries.ALLOWED_URLS),
        ("block", queries.BLOCKED_URLS),
    ):
        for rule in rules:
            host_suffix, _, path_prefix = rule.partition("/")
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(
                f"/{path_prefix}"
            ):
                matches.append((len(rule), rule, verdict))
    return host, path, *max(matches)[1:]


def make_pages_df(spark, urls):
    return table(spark, "page_id bigint, url string", list(enumerate(urls)))


@pytest.fixture
def texts(spark):
    sentences = [" ".join(SPAM_WORDS + BENIGN_WORDS + NEUTRAL_WORDS).title()] * 9 + [
        "on line, his story",
        None,
        "",
    ]
    return table(spark, "text string", [(text,) for text in sentences])


def test_edge_case_urls_match_reference_and_preserve_columns(spark, texts):
    urls = [
        None,
        "",
        "a.org/",
        "://",
        "http://a.org",
        "http://a.org?x=/",
        "HTTP://A.Example.ORG/es/x",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://example.org/en/12#/es/",
        "http://example.org/en/2",
        "http://a.com/de/",
        "http://com/fr/?u=http://b.org/",
        "http://telecom/de/",
        "http://a.org:80/",
        "http://É.org/é\n",
        "?a://b.org/#",
        "x://org./",
        f"http://{'a.' * 20_000}{'b' * 500}.org/{'c/' * 20_000}",
        *["http://a.com/de/"] * 3,
    ]
    rules_df = build_rules_table(spark, queries.ALLOWED_URLS, queries.BLOCKED_URLS)
    pages_df = with_clashing_columns(make_pages_df(spark, urls), *RESULT_COLUMNS)
    classified_rows = assert_columns_preserved(
        url_filter.classify_urls(pages_df, rules_df, texts), *RESULT_COLUMNS
    )
    for url, row in zip(urls, sorted(classified_rows), strict=True):
        *expected_fields, verdict = reference_url_verdict(url)
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
        assert row.host or row.verdict == "allow"


def test_rule_tie_breaking_without_broadcast_joins(spark, tight_limits):
    rules = [("a.org", "/", "allow"), ("org", "/ab", "block"), ("B.org", None, "allow")]
    rules += [("b.org", "", "block")] * 2 + [(None, "/", "block"), ("c.org", "/", None)]
    urls = ["x://a.org/ab"] * 90 + ["x://b.org", "x://c.org/", None]
    result_df = apply_rules(
        make_pages_df(spark, urls), table(spark, RULES_SCHEMA, rules)
    )
    assert Counter(rows(result_df, "rule", "verdict")) == {
        ("a.org/", "allow"): 90,
        ("b.org", "block"): 1,
        (None, None): 2,
    }


def test_viterbi_finds_most_likely_segmentation():
    rng = random.Random(0)
    words = ["".join(letters) for n in (1, 2, 3) for letters in product("ab", repeat=n)]
    counts = {word: rng.randint(1, 400) for word in words}

    def probability(segmentation):
        return math.prod(counts.get(word, 0) / 5000 for word in segmentation)

    for _ in range(40):
        name = "".join(rng.choices("ab", k=9))
        all_splits = (
            [0, *(n for n in range(1, 9) if mask >> n & 1), 9]
            for mask in range(0, 512, 2)
        )
        max_probability = max(
            probability([name[a:b] for a, b in pairwise(offsets)])
            for offsets in all_splits
        )
        segments = host_words.segment_name(name, counts, 4999)
        assert "".join(segments) == name and probability(segments) == pytest.approx(
            max_probability
        )


def test_hosts_are_segmented_using_corpus_vocabulary(spark, texts):
    expected = {
        "": [],
        "10.0.0.1": [],
        "bestonlinecasino24.zzqx": ["best", "online", "casino", "zzqx"],
        "my-historyzzqxpoker": ["my", "history", "zzqx", "poker"],
    }
    hosts_df = table(spark, "host string", [(host,) for host in expected] * 2)
    assert dict(rows(host_words.split_hosts(hosts_df, texts, ["poker"]))) == expected


def test_log_odds_match_naive_bayes_formula(spark):
    examples = [
        (["a", "a", "b"], 2, 0),
        (["b", "c"], 1, 1),
        (["c"], 0, 3),
        (["d"], 0, 0),
    ]
    train_df = table(spark, "tokens array<string>, n_block int, n_allow int", examples)
    test_df = table(
        spark, "id int, tokens array<string>", [(1, ["a", "c", "c", "d"]), (2, [])]
    )
    expected_odds = 4 / 5 * (5 / 11) / (1 / 8) * ((2 / 11) / (5 / 8)) ** 2
    scores = rows(
        url_filter.NaiveBayes.fit(train_df, smoothing=1).log_odds(test_df, "id")
    )
    assert scores == [
        (1, pytest.approx(math.log(expected_odds))),
        (2, pytest.approx(math.log(4 / 5))),
    ]


def test_accuracy_on_held_out_concatenated_hosts(spark, texts, tight_limits):
    rng, labels = random.Random(1), {}
    for verdict, topic_words in [("block", SPAM_WORDS), ("allow", BENIGN_WORDS)] * 100:
        words = rng.sample(rng.sample(topic_words, 2) + rng.sample(NEUTRAL_WORDS, 2), 4)
        labels[f"https://{''.join(words)}.example/{rng.choice(NEUTRAL_WORDS)}"] = (
            verdict
        )
    train_df = table(
        spark, "url string, verdict string", [*[*labels.items()][:60], (None, None)]
    )
    test_df = make_pages_df(spark, list(labels)[60:])
    classified_df = url_filter.classify_urls(
        test_df, build_rules_table(spark), texts, train_df, unwanted_words=()
    )
    verdicts = rows(classified_df, "url", "verdict")
    assert sum(labels[url] == verdict for url, verdict in verdicts) >= 0.97 * (
        len(labels) - 60
    )


def test_trains_on_rules_and_unwanted_words_without_labels(spark, texts):
    benign_urls = [f"http://{a}-{b}.org/" for a in BENIGN_WORDS for b in NEUTRAL_WORDS]
    spam_urls = [f"http://casino-{b}.net/" for b in SPAM_WORDS + NEUTRAL_WORDS]
    new_urls = ["http://mycasinobonus.example/", "http://mygardenlibrary.example/"]
    pages_df = make_pages_df(spark, benign_urls + spam_urls + new_urls)
    allowed_df = url_filter.drop_blocked(
        pages_df, build_rules_table(spark, allow=["org/"]), texts
    )
    assert allowed_df.columns == pages_df.columns
    assert {url for (url,) in rows(allowed_df, "url")} == {*benign_urls, new_urls[1]}


def test_blocked_path_does_not_penalize_its_host_or_path_tokens(spark, texts):
    sections = ("news", "archive", "casino")
    matched_urls = [
        f"http://{name}.town.example/{part}/"
        for name in BENIGN_WORDS + NEUTRAL_WORDS
        for part in sections
    ]
    matched_urls += [f"http://hamlet.example/archive/{name}/" for name in NEUTRAL_WORDS]
    benign_urls = ["http://village.example/archive/", "http://hamlet.example/news/"]
    blocklist = [
        "town.example/archive/",
        "town.example/casino/",
        "hamlet.example/archive/",
    ]
    rules_df = build_rules_table(spark, allow=["town.example/"], block=blocklist)
    pages_df = make_pages_df(
        spark, [*matched_urls, *benign_urls, "http://harbour.example/casino/"]
    )
    allowed_urls = {
        url
        for (url,) in rows(url_filter.drop_blocked(pages_df, rules_df, texts), "url")
    }
    assert allowed_urls == {
        *(url for url in matched_urls if url.endswith("/news/")),
        *benign_urls,
    }


def test_blocked_host_penalizes_its_tokens(spark, texts):
    blocklist = [f"winner-{name}.example/" for name in NEUTRAL_WORDS]
    allowlist = [f"{a}-{b}.example/" for a in BENIGN_WORDS for b in NEUTRAL_WORDS[:2]]
    new_urls = ["http://dailywinner.example/", "http://bestgarden.example/"]
    pages_df = make_pages_df(
        spark, [*(f"http://{site}" for site in blocklist + allowlist), *new_urls]
    )
    rules_df = build_rules_table(spark, allow=allowlist, block=blocklist)
    classified_df = url_filter.classify_urls(
        pages_df, rules_df, texts, unwanted_words=()
    ).filter("rule IS NULL")
    assert dict(rows(classified_df, "url", "verdict")) == {
        new_urls[0]: "block",
        new_urls[1]: "allow",
    }


@pytest.mark.parametrize(
    "urls", [[], [*(f"x://a{n}.org/" for n in range(30)), "x://a.net/"]]
)
def test_only_rules_block_without_usable_training_data(spark, texts, urls):
    rules_df = build_rules_table(spark, block=["org/"])
    allowed_df = url_filter.drop_blocked(
        make_pages_df(spark, urls), rules_df, texts.limit(0)
    )
    assert [url for (url,) in rows(allowed_df, "url")] == urls[-1:]


def test_query_classifies_every_page(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id")
    classified_rows = sorted(queries.url_verdicts(spark, sample_dir).collect())
    for url, row in zip(pages["url"].to_pylist(), classified_rows, strict=True):
        *expected_fields, verdict = reference_url_verdict(url)
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == (
            verdict or ["allow", "block"][row.block_log_odds > math.log(9)]
        )
    spam_rows = [
        row
        for row in classified_rows
        if set(row.host_words.split()) & set(url_filter.BLOCKED_WORDS)
    ]
    assert {row.verdict for row in spam_rows if not row.rule} == {"block"}
    assert {
        row.verdict for row in classified_rows if not row.rule and row not in spam_rows
    } == {"allow"}
