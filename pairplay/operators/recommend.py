"""Top-k recommendations: artists for users, users for artists, and similar artists."""

from pyspark.sql import DataFrame

from pairplay.functions import vectors
from pairplay.functions.expressions import named_columns
from pairplay.operators import listening, sampling
from pairplay.operators.catalog import attach_names, filter_names_by_artist
from pairplay.operators.inverted_file import InvertedFile
from pairplay.operators.neighbours import find_nearest_neighbours
from pairplay.operators.search import PackedExclusions, TiledSearch, VectorSearch
from pairplay.skew import skew_join
from pairplay.sources.models import Model
from pairplay.sources.scratch import stage

LIST_LENGTH = 10

# Very few users have played this many of the top artists, so the long tail is searched only for those who have.
_POPULAR_HEAD_SIZE = 50_000

# Cosine similarities that are equal to this many decimals are treated as ties.
_SIMILARITY_DECIMALS = 9


def recommend_artists(
    model: Model,
    count: int = LIST_LENGTH,
    known: DataFrame | PackedExclusions | None = None,
) -> DataFrame:
    """Return the top-scoring artists for each user, excluding the ``user_id, artist_id`` pairs in ``known``."""
    return VectorSearch(model.artists).top(model.users, count, exclude=known)


def recommend_users(
    model: Model, count: int = LIST_LENGTH, known: DataFrame | None = None
) -> DataFrame:
    """Return the top-scoring users for each artist, excluding the ``user_id, artist_id`` pairs in ``known``."""
    return TiledSearch(model.users).top(model.artists, count, exclude=known)


def recommend_artists_approx(
    model: Model,
    count: int = LIST_LENGTH,
    recall: float = 0.97,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Return each user's approximate top artists, probing only enough clusters for the expected ``recall``."""
    return InvertedFile(model.artists, seed).top(model.users, count, recall)


def recommend_popular_artists(
    play_totals: DataFrame, users: DataFrame, count: int = LIST_LENGTH
) -> DataFrame:
    """Return the artists with the most listeners for each user, excluding those in the user's ``play_totals``.

    ``users`` must be distinct. Popularity is a rank-1 factor model, so the exact search applies: for a user
    who has played all the top artists, it continues as far down the ranking as needed.
    """
    artists = stage(
        listening.count_listeners(play_totals).selectExpr(
            "artist_id", "array(double(listeners)) AS features"
        )
    )
    users = stage(users.selectExpr("user_id", "array(1D) AS features"))
    known = skew_join(play_totals, users.select("user_id"), "user_id", "left_semi")
    recommendations = VectorSearch(artists, head_size=_POPULAR_HEAD_SIZE).top(
        users, count, exclude=known
    )
    return recommendations.selectExpr(
        "user_id", "place", "artist_id", "bigint(score) AS listeners"
    )


def normalize_factors(factors: DataFrame) -> DataFrame:
    """L2-normalize the vectors. Zero vectors cannot be normalized and are dropped."""
    id_column = factors.columns[0]
    with_norms = factors.selectExpr(
        "*", f"{vectors.l2_norm('features')} AS length"
    ).filter("length > 0")
    # Referencing the norm inside the lambda would recompute it for every feature.
    # try_divide is needed because Spark may evaluate the division before the filter.
    normalized_expr = "zip_with(features, array_repeat(length, size(features)), (x, divisor) -> try_divide(x, divisor))"
    return with_norms.selectExpr(id_column, f"{normalized_expr} AS features")


def find_similar_artists(
    artists: DataFrame, names: DataFrame, count: int = LIST_LENGTH
) -> DataFrame:
    """Return each artist's nearest neighbours by cosine similarity, with their names."""
    neighbours = find_nearest_neighbours(
        normalize_factors(artists), count, _SIMILARITY_DECIMALS
    )
    with_names = attach_names(
        neighbours.withColumnRenamed("item", "artist_id"),
        filter_names_by_artist(artists, names),
        costly=True,
    )
    return with_names.selectExpr(
        "query AS artist_id",
        "place",
        "artist_id AS similar_id",
        "name AS similar_name",
        "score AS similarity",
    )


def add_explanations(
    recommendations: DataFrame, model: Model, plays: DataFrame
) -> DataFrame:
    """Add the user's most similar favourite artist to each recommendation, as ``because_id`` and ``similarity``.

    Favourites are the five artists with the highest positive play totals among those with a non-zero
    vector in the model, so each recommendation is compared with at most five vectors. Both columns
    are null if the user has no such favourite or the recommended artist's vector is missing or zero.
    """
    unit_vectors = normalize_factors(model.artists)
    favourites = (
        skew_join(
            listening.top_played(listening.get_positive_totals(plays, unit_vectors)),
            unit_vectors,
            "artist_id",
            costly=True,
        )
        .groupBy("user_id")
        .agg(
            *named_columns(favourites="collect_list(struct(artist_id AS id, features))")
        )
    )
    cosines = f"transform(favourites, f -> struct(f.id, {vectors.dot('f.features', 'features', model.rank)} AS cosine))"
    sort_keys = f"transform({cosines}, f -> struct(-round(f.cosine, {_SIMILARITY_DECIMALS}), f.id, f.cosine))"
    return (
        skew_join(recommendations, unit_vectors, "artist_id", "left", costly=True)
        .join(favourites, "user_id", "left")
        .selectExpr(
            *recommendations.columns,
            f"IF(features IS NULL, NULL, array_min({sort_keys})) AS nearest",
        )
        .selectExpr(
            *recommendations.columns,
            "nearest.id AS because_id",
            "nearest.cosine AS similarity",
        )
    )


def build_spot_check(
    model: Model, play_totals: DataFrame, names: DataFrame
) -> DataFrame:
    """Build ``preferred`` and ``predicted`` arrays of ``id, name`` for each user with play totals and a vector.

    ``preferred`` holds the five most played artists. ``predicted`` holds the first five non-preferred artists
    among the top ten by score, which is equivalent to the top five after excluding the preferred ones.
    """
    favourites = stage(
        listening.top_played(play_totals).join(model.users.select("user_id"), "user_id")
    )
    active_users = favourites.filter("place = 1")
    scoring_model = model
    # The join shuffles all user vectors each time the search reads them, so apply it only if it filters out users.
    if active_users.count() < model.users.count():
        scoring_model = Model(
            model.users.join(active_users, "user_id", "left_semi"), model.artists
        )
    predictions = stage(
        recommend_artists(
            scoring_model, listening.FAVOURITE_COUNT, known=favourites
        ).drop("score")
    )
    artist_ids = stage(
        favourites.select("artist_id").union(predictions.select("artist_id")).distinct()
    )
    filtered_names = stage(filter_names_by_artist(artist_ids, names))
    preferred = attach_names(favourites, filtered_names)
    # Far fewer artists are recommended than played, so their names can still be broadcast when the others cannot.
    predicted = attach_names(
        predictions, stage(filter_names_by_artist(predictions, filtered_names))
    )
    columns = ["user_id", "place", "artist_id", "name"]

    def build_artist_list_expr(condition: str) -> str:
        entry = "struct(place, struct(artist_id AS id, name) AS artist)"
        return f"sort_array(collect_list({entry}) FILTER (WHERE {condition})).artist"

    return (
        preferred.selectExpr(*columns, "true AS is_preferred")
        .union(predicted.selectExpr(*columns, "false"))
        .groupBy("user_id")
        .agg(
            *named_columns(
                preferred=build_artist_list_expr("is_preferred"),
                predicted=build_artist_list_expr("NOT is_preferred"),
            )
        )
    )


def explode_spot_check(report: DataFrame) -> DataFrame:
    """Flatten a spot-check report to one row per user, list and rank."""
    return (
        report.selectExpr(
            "user_id",
            "stack(2, 'preferred', preferred, 'predicted', predicted) AS (list_name, artists)",
        )
        .selectExpr("user_id", "list_name", "posexplode(artists) AS (i, artist)")
        .selectExpr(
            "user_id",
            "list_name",
            "i + 1 AS place",
            "artist.id AS artist_id",
            "artist.name AS name",
        )
    )
