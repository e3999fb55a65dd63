"""Shuffle volume of recommendations and reports when the catalogue is too large to broadcast. All rows are synthetic."""

from pairplay import limits
from pairplay.functions.expressions import uniform
from pairplay.operators import recommend
from pairplay.sources.models import Model
from pairplay.sources.scratch import stage
from tests.checks import assert_same_rows
from tests.traffic import measured

N_USERS, N_ARTISTS, RANK = 4000, 20_010, 10


def make_synthetic_model(spark) -> Model:
    """Build a model in which the artists with the smallest ids score highest for every user."""
    features = ", ".join(uniform(1, "id", str(i)) for i in range(RANK))
    users = spark.range(N_USERS).selectExpr(
        "id AS user_id", f"array({features}) AS features"
    )
    artists = spark.range(N_ARTISTS).selectExpr(
        "id AS artist_id", f"array_repeat(1 / (id + 1), {RANK}) AS features"
    )
    return Model(users, artists).staged()


def test_user_vectors_are_not_shuffled_when_highest_norm_artists_determine_top_k(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 1000 * (RANK + 1) * 8)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    model = make_synthetic_model(spark)
    with measured(spark) as metrics:
        top_artists = recommend.recommend_artists(model, 1).select(
            "user_id", "artist_id"
        )
        assert_same_rows(top_artists, [(user, 0) for user in range(N_USERS)])
    assert metrics.shuffled_bytes < N_USERS * RANK * 8


def test_name_lookup_for_few_artists_does_not_shuffle_predictions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    id_exprs = ["id DIV 5 AS user_id", "id + 10 AS artist_id"]
    totals = stage(spark.range(5 * N_USERS).selectExpr(*id_exprs, "1L AS plays"))
    names = stage(
        spark.range(1, N_ARTISTS).selectExpr(
            "id AS artist_id", "concat('artist ', id) AS name"
        )
    )
    report = recommend.build_spot_check(make_synthetic_model(spark), totals, names)
    expected = [
        (user, list_name, position, artist, f"artist {artist}" if artist else None)
        for user in range(N_USERS)
        for list_name, first_id in [("preferred", 10 + 5 * user), ("predicted", 0)]
        for position, artist in enumerate(range(first_id, first_id + 5), 1)
    ]
    with measured(spark) as metrics:
        assert_same_rows(recommend.explode_spot_check(report), expected)
    # Preferred artists are shuffled to join their names, then by user along with one packed prediction list per user.
    assert metrics.shuffled_rows < 17 * N_USERS
