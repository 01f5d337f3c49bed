"""PII and secret detection: rules match the reference regexes, and trained taggers add more spans.

All addresses, numbers, keys and passwords in this file are synthetic test data.
"""

import hashlib
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reeltone.llm import personal_data, queries, secrets
from reeltone.llm.spans import replace_spans
from reeltone.llm.tables import read_table
from reeltone.llm.tagging import SPANS_SCHEMA, Span, find_rule_spans, sample_excerpts
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import get_physical_plan, rows

LABELLED_SCHEMA = f"text string, spans {SPANS_SCHEMA}"
# Template placeholders: 9 is a digit, x is a letter and * is either. Pipes delimit the labelled span.
PII_TEMPLATES = [
    ("phone", "|(999) 999-9999|"),
    ("email", "|xxxxx [at] xxxxxx [dot] org|"),
    ("passport", "|P-999999-99|"),
    (None, "9999-99-99"),
    (None, "(9999)"),
]
SECRET_TEMPLATES = [
    ("secret", "Bearer |************************|"),
    ("secret", "|mk_live_********************|"),
    ("secret", "pwd='|xxxxxxx99|'"),
    (None, "xxxx_xxxxx_xxx"),
    (None, "name='xxxxxxxx' 9999-99-99"),
]


def is_valid_card_number(digits):
    weighted = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def reference_pii_spans(text):
    def find_matches(kind, pattern, is_valid):
        return [(kind, *m.span()) for m in re.finditer(pattern, text) if is_valid(m[0])]

    def extract_digits(value):
        return re.findall("[0-9]", value)

    return [
        *find_matches(
            "email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool
        ),
        *find_matches(
            "ip", r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255
        ),
        *find_matches(
            "card",
            "[0-9]([ -]?[0-9])+",
            lambda s: is_valid_card_number(extract_digits(s)),
        ),
        *find_matches(
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 8 <= len(extract_digits(s)) <= 15,
        ),
    ]


def reference_secret_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(assign_pattern, text, re.I | re.A)
            if len(m[2]) >= 8
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 16
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 32
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_examples(templates, seed, n_examples, max_context_words):
    rng, examples = random.Random(seed), []
    alphabets = {"9": string.digits, "x": string.ascii_lowercase}
    alphabets["*"] = string.ascii_letters + string.digits
    for kind, template in rng.choices(templates, k=n_examples):
        prefix, suffix = (
            generate_text(rng.random(), rng.randint(0, max_context_words))
            for _ in range(2)
        )
        value = "".join(
            rng.choice(alphabets.get(character, character)) for character in template
        )
        text = f"{prefix} {value} {suffix}".strip()
        spans = [Span(kind, text.find("|"), text.rfind("|") - 1)] if kind else []
        examples.append((text.replace("|", ""), spans))
    return examples


@pytest.fixture(scope="module")
def character_tagger(spark):
    labelled_df = table(
        spark, LABELLED_SCHEMA, generate_examples(PII_TEMPLATES, 0, 2000, 12)
    )
    return personal_data.CharacterTagger.fit(labelled_df, n_steps=400)


@pytest.fixture(scope="module")
def secret_tagger(spark):
    return secrets.SecretTagger.fit(
        table(spark, LABELLED_SCHEMA, generate_examples(SECRET_TEMPLATES, 0, 2000, 40))
    )


@pytest.fixture(params=["personal data", "secrets"])
def scanner(request):
    if request.param == "secrets":
        return (
            secrets.find_secrets,
            request.getfixturevalue("secret_tagger"),
            SECRET_TEMPLATES,
        )
    tagger = request.getfixturevalue("character_tagger")
    return personal_data.find_personal_data, tagger, PII_TEMPLATES


FRAGMENTS = [
    *"a_@.-+ (é٣\n:='\"",
    "b.c",
    "1",
    "007",
    "256",
    "1.2.",
    "+49 30 ",
    "4111 1111 ",
    "1111-1111",
    "4111111111111111",
    "token",
    "API_KEY=",
    "to\N{KELVIN SIGN}en=",
    "ſecret=",
    "Passwd: ",
    "AKIA",
    "X" * 11,
    "f0" * 15,
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=2000, deadline=None)
def test_rules_match_reference_regexes(text):
    assert find_rule_spans([text.encode()], personal_data.RULES) == [
        reference_pii_spans(text)
    ]
    assert sorted(*find_rule_spans([text.encode()], secrets.RULES)) == sorted(
        reference_secret_spans(text)
    )


def test_rules_scan_long_runs_in_linear_time_and_find_adjacent_matches():
    text = f"{'7' * 300_000} {'0' * 5000}1.2.3.4 a@b.c_d@e.f"
    spans = find_rule_spans([text.encode()], personal_data.RULES)[0]
    assert [(kind, text[start:end][-7:]) for kind, start, end in spans] == [
        ("email", "a@b.c"),
        ("email", "_d@e.f"),
        ("ip", "1.2.3.4"),
    ]


def test_reloaded_tagger_finds_held_out_spans_in_longer_texts(spark, scanner, tmp_path):
    find_spans, fitted_tagger, templates = scanner
    fitted_tagger.save(spark, str(tmp_path / "model"))
    tagger = type(fitted_tagger).load(spark, str(tmp_path / "model"))
    held_out = generate_examples(templates, 1, 400, 300)
    scanned_df = find_spans(
        documents(spark, [(n, text) for n, (text, _) in enumerate(held_out)]), tagger
    )
    actual = {
        (n, *span) for n, spans in rows(scanned_df, "doc_id", "spans") for span in spans
    }
    expected = {(n, *span) for n, (_, spans) in enumerate(held_out) for span in spans}
    assert len(actual & expected) >= 0.97 * len(actual | expected)


def test_finds_spans_across_window_boundaries(character_tagger):
    filler = generate_text(0, 400)
    phone_number = "(030) 555-0142"
    starts = range(personal_data.CORE_CHARS - 45, personal_data.CORE_CHARS + 30)
    texts = [
        f"{filler[: start - 1]} {phone_number} {filler}".encode() for start in starts
    ]
    assert character_tagger.tag(texts) == [
        [("phone", start, start + len(phone_number))] for start in starts
    ]


def test_handles_edge_case_rows(spark, scanner):
    find_spans, tagger, templates = scanner
    ((value, (span,)),) = generate_examples(templates[:1], 2, 1, 0)
    long_prefix = generate_text("long", 200_000) + " "
    texts = [
        (1, None),
        (2, ""),
        (3, value),
        (3, value),
        (4, long_prefix + value),
        (None, "😀\x00 \n"),
    ]
    docs = with_clashing_columns(documents(spark, texts), "base_spans", "spans")
    actual = assert_columns_preserved(find_spans(docs, tagger), "base_spans", "spans")
    assert sorted((row.doc_id or 0, row.spans) for row in actual) == [
        (0, []),
        (1, []),
        (2, []),
        (3, [span]),
        (3, [span]),
        (4, [(span.kind, len(long_prefix) + span.start, len(long_prefix) + span.end)]),
    ]
    assert tagger.tag([b""]) == [[]]
    assert find_spans(documents(spark, []), tagger).count() == 0


@pytest.mark.parametrize(
    "records", [[], [(None, None), ("", []), ("text", [None, (None, 0, 2)])]]
)
@pytest.mark.parametrize("model", [personal_data.CharacterTagger, secrets.SecretTagger])
def test_tagger_fitted_without_labels_returns_no_spans(spark, model, records):
    assert model.fit(table(spark, LABELLED_SCHEMA, records)).tag([b"pwd='abc123'"]) == [
        []
    ]


def test_training_sample_is_bounded_and_preserves_labels(spark):
    labelled_df = table(
        spark, LABELLED_SCHEMA, generate_examples(PII_TEMPLATES[:1], 3, 500, 100)
    )
    sample = sample_excerpts(labelled_df, 40, 64)
    assert len(sample) == 40 and all(
        len(text) <= 64 + 21 * len(spans) for text, spans in sample
    )
    assert {end - start for _, spans in sample for _, start, end in spans} == {14}
    assert sample == sample_excerpts(labelled_df.repartition(7), 40, 64)
    assert sum(bool(spans) for _, spans in sample) > 10
    for text, spans in sample:
        assert re.findall(r"\d", "".join(text[a:b] for _, a, b in spans)) == re.findall(
            r"\d", text
        )


def test_secret_longer_than_excerpt_size_is_learned_and_detected_in_full(spark):
    templates = [
        ("secret", f"key: |{'/'.join(['*' * 39] * 40)}*|"),
        *SECRET_TEMPLATES[3:],
    ]
    labelled_df = table(
        spark, LABELLED_SCHEMA, generate_examples(templates, 4, 200, 150)
    )
    sample = sample_excerpts(
        labelled_df, 1000, secrets.EXAMPLE_CHARS, whole=F.length("text")
    )
    assert {end - start for _, spans, _ in sample for _, start, end in spans} == {1600}
    assert any(len(text) < full_length for text, _, full_length in sample)

    held_out = generate_examples(templates[:1], 5, 20, 150)
    actual = secrets.SecretTagger.fit(labelled_df).tag(
        [text.encode() for text, _ in held_out]
    )
    assert actual == [spans for _, spans in held_out]


def test_detected_spans_can_be_redacted(spark):
    scanned_df = secrets.find_secrets(
        documents(spark, [(1, f"é token={'ab' * 16}, done")]), None
    )
    assert rows(scanned_df, replace_spans(F.col("text"), F.col("spans"), "[key]")) == [
        ("é [key], done",)
    ]


@pytest.mark.parametrize(
    ("query", "find", "plain", "kinds"),
    [
        (
            queries.secret_scan,
            secrets.find_secrets,
            reference_secret_spans,
            secrets.KINDS,
        ),
        (
            queries.personal_data_scan,
            personal_data.find_personal_data,
            reference_pii_spans,
            personal_data.KINDS,
        ),
    ],
)
def test_queries_preserve_all_rule_based_spans(
    spark, sample_dir, query, find, plain, kinds
):
    docs = read_table(spark, sample_dir, "documents")
    report_df = query(spark, sample_dir, find(docs, None))
    assert "Exchange" not in get_physical_plan(report_df)
    for (_, text), (_, *counts, digest, spans) in zip(
        rows(docs, "doc_id", "text"), rows(report_df), strict=True
    ):
        base_spans = [":".join(map(str, span)) for span in plain(text)]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans) for kind in kinds
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
