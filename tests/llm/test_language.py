"""Tests for language identification: held-out accuracy and equivalence to kernel ridge regression."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from pairplay.llm import language, queries, tables
from pairplay.llm.language import Settings
from pairplay.session import create_small_df
from tests.checks import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def docs(spark, small):
    return tables.read(spark, small, tables.DOCUMENTS)


@pytest.fixture(scope="module")
def model(docs):
    return language.fit(docs, Settings(landmarks=64, sample_size=400))


def test_identifies_language_of_held_out_documents(spark, small, docs):
    predictions = (
        queries.identify_languages(spark, small).join(docs, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == docs.count()
        and 0.28 < len(held_out) / len(predictions) < 0.39
    )
    assert (held_out.lang_pred == held_out.lang).groupby(
        held_out.lang
    ).mean().min() >= 0.95
    assert predictions.score.between(0, 1).all()


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    # Two synthetic languages.
    train_texts = {
        "abba baab": "x",
        "abab a": "x",
        "bb ab": "x",
        "cddc dc": "y",
        "ccd d": "y",
        "dab cd": "y",
    }
    query_texts = ["ab ba", "DC CD", "abcd dd"]

    def kernel(left, right):
        a, b = (
            {
                f" {t.lower()} "[i : i + n]
                for n in (1, 2, 3)
                for i in range(len(t) + 3 - n)
            }
            for t in (left, right)
        )
        return len(a & b) / np.sqrt(len(a) * len(b))

    gram, cross_kernel = (
        np.array([[kernel(left, right) for right in train_texts] for left in texts])
        for texts in (train_texts, query_texts)
    )
    expected_scores = cross_kernel @ np.linalg.solve(
        gram + 0.1 * np.eye(6), np.array([[*train_texts.values()]]).T == ["x", "y"]
    )
    train_df = create_small_df(
        spark,
        [(0, *row) for row in train_texts.items()] * 2,
        "doc_id BIGINT, text STRING, lang STRING",
    )
    fitted_model = language.fit(train_df, Settings(longest_gram=3, ridge=0.1))
    predictions = (
        language.predict_language(documents(spark, query_texts), fitted_model)
        .orderBy("doc_id")
        .toPandas()
    )
    assert predictions.lang_pred.tolist() == [
        "xy"[label_index] for label_index in expected_scores.argmax(axis=1)
    ]
    assert predictions.score.tolist() == pytest.approx(
        expected_scores.max(axis=1), abs=1e-3
    )


def test_model_is_independent_of_partitioning(docs, model):
    refitted_model = language.fit(
        docs.repartition(5), Settings(landmarks=64, sample_size=400)
    )
    assert np.allclose(refitted_model.weights, model.weights, atol=1e-5)


def test_text_without_letters_is_undetermined(spark, model):
    predictions = language.predict_language(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2, [None] * 18)),
        model,
    )
    assert predictions.count() == 18 and preserves_conflicting_columns(
        predictions, replaced=("score",)
    )
    for row in predictions.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in model.languages
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


def test_long_text_is_not_truncated(spark, docs, model):
    german = docs.where("lang = 'de' AND n_chars > 3000").first().text
    assert (
        language.predict_language(documents(spark, ["the " * 500_000 + german]), model)
        .first()
        .lang_pred
        == "de"
    )


def test_long_text_is_not_rejected(spark, docs, model):
    english = [
        row.text
        for row in docs.where("lang = 'en' AND n_chars > 1000")
        .orderBy("doc_id")
        .collect()
    ]
    # Random identifiers keep adding unseen n-grams, simulating the names and numbers in a long book.
    rng = random.Random(0)
    parts = [
        f"{text[:1000]} {rng.randbytes(12).hex()}"
        for text in rng.choices(english, k=5000)
    ]
    input_df = documents(spark, [" ".join(parts[:30]), " ".join(parts)])
    short_row, long_row = (
        language.predict_language(input_df, model)
        .select("doc_id", "score")
        .orderBy("doc_id")
        .collect()
    )
    assert long_row.score == pytest.approx(short_row.score, abs=0.15)
    assert sorted(
        collect_sorted(
            language.filter_identified(input_df, model).select("doc_id", "lang")
        )
    ) == [(0, "en"), (1, "en")]


def test_filter_drops_unidentified_documents_and_sets_language(spark, docs, model):
    french = docs.where("lang = 'fr' AND n_chars > 3000").first().text
    input_df = with_conflicting_columns(
        documents(spark, [french, "12 34", None, "это другой язык", "語言"])
    )
    filtered_df = language.filter_identified(input_df, model)
    assert filtered_df.columns == input_df.columns and preserves_conflicting_columns(
        filtered_df
    )
    assert collect_sorted(filtered_df.select("doc_id", "lang")) == [(0, "fr")]


def test_predicts_undetermined_without_usable_training_data(spark, model):
    input_df = documents(spark, ["word", "123"])
    for unusable_df in (
        input_df.limit(0),
        input_df.withColumn("lang", expr("IF(text = '123', lang, NULL)")),
    ):
        assert {
            row.lang_pred
            for row in language.predict_language(
                input_df, language.fit(unusable_df)
            ).collect()
        } == {"und"}
    assert language.predict_language(input_df.limit(0), model).collect() == []
