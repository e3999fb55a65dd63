"""Tests that the random forest separates secrets from false positives. All credentials here are fake and grant no access."""

import random
import string

import pytest
from pyspark.sql.functions import lit

from pairplay.llm import secret_scan
from pairplay.llm.secret_features import FeatureExtractor, find_candidates
from pairplay.session import create_small_df
from tests.checks import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_words,
    with_conflicting_columns,
)

SCHEMA = "candidate STRING, before STRING, after STRING, path STRING, is_secret BOOLEAN"
DICTIONARY = sorted({word for word in generate_words(0, 300) if len(word) >= 4})
SECRET_KEY = "9f3c1a7be24d8056c9e1f4a2b7d03c58e6a1f920"
SMALL_MODEL_SETTINGS = secret_scan.Settings(trees=15, depth=8)


def make_labelled_findings(spark, seed: int, count: int):
    """Build labelled findings where some cases differ only by surrounding context, file path or dictionary coverage."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        hex_token = "".join(rng.choices("0123456789abcdef", k=40))
        dictionary_words = "".join(rng.choices(DICTIONARY, k=4))
        random_letters = "".join(
            rng.choices(string.ascii_lowercase, k=len(dictionary_words))
        )
        rows += [
            (hex_token, 'token = "', '" and', "app/main.py", True),
            (hex_token, 'commit = "', '" and', "app/main.py", False),
            (hex_token, 'token = "', '" and', "tests/fixtures/main.py", False),
            (random_letters, "password: ", "", "app/main.py", True),
            (dictionary_words, "password: ", "", "app/main.py", False),
        ]
    return create_small_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.fit(
        make_labelled_findings(spark, 1, 150), DICTIONARY, SMALL_MODEL_SETTINGS
    )


def test_classifies_held_out_findings_accurately(spark, model):
    held_out = make_labelled_findings(spark, 2, 100).withColumnRenamed(
        "is_secret", "truth"
    )
    conflicting_columns = {"features": lit("mine"), "probability": lit("old")}
    predictions = secret_scan.classify(held_out.withColumns(conflicting_columns), model)
    assert predictions.filter("is_secret = truth AND features = 'mine'").count() >= 490


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('é🎵 key="hunter2hunter2", n=1', [("hunter2hunter2", "assignment")]),
        ("db://me:pa55word@host", [("pa55word", "url_password")]),
        (f"語 {SECRET_KEY}. Fifteen_letters.", [(SECRET_KEY, "long_token")]),
        (
            f"-----BEGIN RSA PRIVATE KEY-----\n{SECRET_KEY}\n{SECRET_KEY}==\n-----END",
            [(f"{SECRET_KEY}\n{SECRET_KEY}==", "private_key")],
        ),
        ("nothing to see: a = b", []),
        (
            "password=k9#Tz2q; DB_PWD := 7",
            [("k9#Tz2q", "assignment"), ("7", "assignment")],
        ),
        (
            '{"passphrase": "my old cat, he is; fat"}',
            [("my old cat, he is; fat", "assignment")],
        ),
        (
            "'password' => 'k9#Tz2q!Lm4x', 'user' => 'me'",
            [("k9#Tz2q!Lm4x", "assignment")],
        ),
        (
            r'env["SECRET"] = "beginning \" and end"',
            [(r"beginning \" and end", "assignment")],
        ),
        ('password = "", title = "a b", pwd = "open', [("open", "assignment")]),
    ],
)
def test_finds_each_candidate_once_with_correct_span(text, expected):
    assert [
        (text[start:stop], rule) for start, stop, rule in find_candidates(text)
    ] == expected


def test_coverage_is_fraction_of_characters_in_dictionary_words():
    assert FeatureExtractor(["pass", "sword"]).coverage("xxPassWord") == 0.8
    assert (
        FeatureExtractor([]).coverage("word")
        == FeatureExtractor(["word"]).coverage("")
        == 0
    )


def test_common_words_returns_most_frequent_words(spark):
    docs = documents(
        spark,
        [
            "Beta alpha beta the the the the",
            f"gamma BETA alpha {SECRET_KEY}",
            None,
            "delta",
        ],
    )
    assert secret_scan.common_words(docs, 3) == ["beta", "alpha", "delta"]


def test_redacts_only_secrets_with_edge_case_rows_and_columns(spark, model):
    raw_text = f'🎵 token = "{SECRET_KEY}" and commit = "{SECRET_KEY}" and token = "{SECRET_KEY[::-1]}" and'
    expected_text = (
        '🎵 token = "[SECRET]" and commit = "'
        + SECRET_KEY
        + '" and token = "[SECRET]" and'
    )
    padding = "word " * 200_000
    docs = documents(
        spark,
        [raw_text, raw_text, padding + raw_text, *EDGE_CASE_TEXTS[:8]],
        [1, 1, None, 1, None, *range(2, 8)],
    )
    docs = with_conflicting_columns(docs)
    findings_df = secret_scan.scan(docs, model, path="source")
    assert {row.preview for row in findings_df.collect()} == {"9f3c...", "029f..."}
    redacted_df = secret_scan.redact(docs, findings_df)
    assert redacted_df.columns == docs.columns and preserves_conflicting_columns(
        redacted_df
    )
    assert_same_rows(
        redacted_df.select("text"),
        [
            (text,)
            for text in (
                expected_text,
                expected_text,
                padding + expected_text,
                *EDGE_CASE_TEXTS[:8],
            )
        ],
    )


@pytest.mark.parametrize(
    ("labels", "verdict"),
    [([], True), ([None], True), ([False, False], False), ([True], True)],
)
def test_fit_handles_missing_or_single_class_labels(spark, labels, verdict):
    train_df = create_small_df(
        spark, [(None, None, None, None, label) for label in labels], SCHEMA
    )
    findings_df = secret_scan.scan(
        documents(spark, [SECRET_KEY]),
        secret_scan.fit(train_df, [], SMALL_MODEL_SETTINGS),
        path="source",
    )
    assert collect_sorted(findings_df.select("start", "length", "is_secret")) == [
        (0, 40, verdict)
    ]


def test_empty_input_has_no_findings(spark, model):
    assert secret_scan.scan(documents(spark, []), model, path="source").collect() == []
