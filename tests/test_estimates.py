"""Approximate results and model predictions stay within their error bounds of the exact answer."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from pairplay.errors import NotConvergedWarning
from pairplay.operators import classifier, recommend
from pairplay.operators.inverted_file import InvertedFile
from pairplay.plans.lines import read_pairs
from pairplay.plans.linkage import profiles, scoring
from pairplay.plans.music import plays
from pairplay.session import create_small_df
from pairplay.sources.location import Location
from pairplay.sources.models import Model, ModelStore
from tests.checks import (
    assert_same_rows,
    get_reference_rows,
    defined_table,
    collect_sorted,
    within_sampling_error,
)
from tests.datasets import make_file_rows, make_pair_line, write_folder


@pytest.fixture(params=["small", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_non_null_scores(folder):
    values = defined_table("score_values", folder).to_pandas().dropna()
    return {
        index: group.to_numpy() for index, group in values.groupby("score_index").score
    }


def test_approx_quantiles_are_within_rank_error(spark, folder):
    scores = load_non_null_scores(folder)
    estimates = profiles.approx_score_quantiles(spark, folder).collect()
    assert len(estimates) == 7 * len(scores)
    for index, pct, n, estimate in estimates:
        assert n == len(scores[index]) and estimate in scores[index]
        assert (scores[index] < estimate).sum() <= (pct / 100 + 0.001) * n + 1
        assert (scores[index] <= estimate).sum() >= (pct / 100 - 0.001) * n - 1


def test_sampled_profile_is_within_sampling_error(spark, small):
    scores = load_non_null_scores(small)
    estimates = profiles.sampled_score_profile(spark, small).collect()
    assert (
        len(estimates) == 9
        and len({row.n_present + row.n_missing for row in estimates}) == 1
    )
    for index, n, _, mean, _ in estimates:
        assert within_sampling_error(n, len(scores[index]) / 10)
        assert abs(mean - scores[index].mean()) <= 5 * scores[index].std() / n**0.5


def test_full_sample_standard_error_matches_formula(spark, awkward):
    scores = load_non_null_scores(awkward)
    for row in profiles.sampled_score_profile(spark, awkward, fraction=1).collect():
        values = scores.get(row.score_index)
        assert row.std_error == (
            None
            if values is None
            else pytest.approx(values.std(ddof=1) / len(values) ** 0.5)
        )


def test_listener_estimates_deduplicate_users_across_inputs(spark, folder):
    users = defaultdict(list)
    for _, user, artist, count in get_reference_rows(
        "complete_plays", folder
    ) + get_reference_rows("ingest_plays", folder):
        if count > 0:
            users[artist].append(user)
    estimates = plays.approx_artist_listeners(spark, folder).collect()
    assert {artist: n_rows for artist, n_rows, _ in estimates} == {
        artist: len(rows) for artist, rows in users.items()
    }
    for artist, _, listeners in estimates:
        assert listeners == pytest.approx(len(set(users[artist])), rel=0.05, abs=1)


@pytest.mark.parametrize("spread_of_lengths", [0, 1])
def test_approx_recommendations_meet_recall_target_and_prune_candidates(
    spark, spread_of_lengths
):
    rng = np.random.default_rng(1)
    users = rng.normal(size=(5000, 10))
    artists = rng.normal(size=(20_000, 10))
    artists *= rng.lognormal(0, spread_of_lengths, (20_000, 1)) / np.linalg.norm(
        artists, axis=1, keepdims=True
    )

    def make_factors_df(key, vectors):
        return create_small_df(
            spark, enumerate(vectors.tolist()), f"{key} BIGINT, features ARRAY<DOUBLE>"
        )

    model = Model(
        make_factors_df("user_id", users), make_factors_df("artist_id", artists)
    )
    hits = recommend.recommend_artists_approx(model).join(
        recommend.recommend_artists(model), ["user_id", "artist_id"]
    )
    assert hits.count() >= 0.95 * 50_000
    ivf = InvertedFile(model.artists, seed=42)
    candidate_counts = (
        ivf.index.visits(users, ivf.budget(model.users, 10, 0.97)) @ ivf.index.sizes
    )
    assert candidate_counts.sum() <= len(users) * len(artists) / 10


def test_approx_recommendations_match_with_and_without_broadcast(
    spark, awkward, request
):
    model = ModelStore(Location(spark, awkward)).load("current")
    ivf = InvertedFile(model.artists, seed=42)
    budget = ivf.budget(model.users, 10, 0.8)
    broadcast_result = collect_sorted(ivf.top(model.users, 10, 0.8))
    request.getfixturevalue("at_scale")
    request.getfixturevalue("monkeypatch").setattr(ivf, "budget", lambda *_: budget)
    assert_same_rows(ivf.top(model.users, 10, 0.8), broadcast_result)


@pytest.mark.parametrize(
    ("module", "job"), [(classifier, scoring.learn_matches_without_flags)]
)
def test_fit_warns_when_not_converged(spark, tiny, monkeypatch, module, job):
    monkeypatch.setattr(module, "_MOST_ITERATIONS", 1)
    with pytest.warns(NotConvergedWarning):
        job(spark, tiny)


def test_classifier_meets_auc_and_f1_targets_on_held_out_pairs(spark, small):
    result = scoring.learn_match_classifier(spark, small).toPandas()
    n_pos = result.matched.sum()
    n_neg = (~result.matched).sum()
    assert (
        result.probability.rank()[result.matched].sum() - n_pos * (n_pos + 1) / 2
    ) / n_pos / n_neg >= 0.99
    assert (
        2 * (result.matched & result.predicted).sum() / (n_pos + result.predicted.sum())
        >= 0.85
    )


def test_unsupervised_classifier_meets_auc_and_f1_targets(spark, small):
    result = scoring.learn_matches_without_flags(spark, small).toPandas()
    n_pos = result.matched.sum()
    n_neg = (~result.matched).sum()
    assert (
        result.probability.rank()[result.matched].sum() - n_pos * (n_pos + 1) / 2
    ) / n_pos / n_neg >= 0.97
    assert (
        2 * (result.matched & result.predicted).sum() / (n_pos + result.predicted.sum())
        >= 0.75
    )


def test_unsupervised_classifier_ignores_labels(spark, awkward):
    pairs = read_pairs(spark, awkward, "pos")
    baseline, flipped = (
        collect_sorted(
            classifier.unsupervised_probabilities(df).select("pos", "probability")
        )
        for df in (pairs, pairs.withColumn("matched", ~pairs.matched))
    )
    assert len(baseline) == pairs.count() and all(
        0 <= probability <= 1 for _, probability in baseline
    )
    assert_same_rows(flipped, baseline)


def test_classifier_scores_every_pair(spark, awkward):
    result = scoring.learn_match_classifier(spark, awkward).collect()
    pairs = get_reference_rows("ingest_pairs", awkward)
    assert {tuple(row[:3]) for row in result} == {
        (pos, (a + b) % 5, matched) for pos, a, b, _, matched in pairs
    }
    assert all(
        0 <= row.probability <= 1 and row.predicted == (row.probability >= 0.5)
        for row in result
    )


def test_held_out_fold_labels_do_not_leak_into_its_predictions(spark, tmp_path):
    def predict_folds(name, flipped_fold):
        lines = [
            make_pair_line(i, 0, i % 7 / 6, (i % 7 > 4) != (i % 5 == flipped_fold))
            for i in range(200)
        ]
        result = scoring.learn_match_classifier(
            spark, write_folder(tmp_path / name, pair_lines=make_file_rows(lines))
        )
        return [
            collect_sorted(result.where(f"fold = {fold}").select("pos", "probability"))
            for fold in (2, 3)
        ]

    baseline = predict_folds("honest", None)
    flipped = predict_folds("flipped", 2)
    assert baseline[0] == flipped[0] and baseline[1] != flipped[1]
