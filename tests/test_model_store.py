"""Tests for saving and loading models by name."""

import json

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.mllib.recommendation import ALS as RddALS

from pairplay.errors import IncompleteOutputError, ModelNotFoundError
from pairplay.jobs import JOBS
from pairplay.sources.location import Location
from pairplay.sources.models import Model, ModelStore
from pairplay.sources.tables import ARTIST_FACTORS, USER_FACTORS
from tests.checks import collect_sorted
from tests.datasets import make_edge_case_tables, write_folder
from tests.stops import SimulatedCrash, stop_at

RATINGS = [
    (user, artist, 1.0 + user)
    for user in range(4)
    for artist in range(4)
    if user != artist
]


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(Location(spark, tmp_path))


def make_model(spark, user_features=(1.0, 2.0)):
    user_factors = spark.createDataFrame(
        [(1, user_features and list(user_features))], USER_FACTORS.schema
    )
    return Model(
        user_factors, spark.createDataFrame([(1, [0.0, 0.0])], ARTIST_FACTORS.schema)
    )


def test_save_persists_rank_and_rejects_duplicate_name(spark, store, tmp_path):
    store.save("v1.0_a-b", make_model(spark))
    assert (
        json.loads((tmp_path / "models/v1.0_a-b/model.json").read_text())["rank"]
        == store.load("v1.0_a-b").rank
        == 2
    )
    with pytest.raises(FileExistsError):
        store.save("v1.0_a-b", make_model(spark))


@pytest.mark.parametrize(
    "name", ["", ".", "..", "a/b", "../a", "/a", "a\\b", "a*", "_a", "a\n", "file:a"]
)
def test_rejects_invalid_model_name(spark, store, name):
    with pytest.raises(ValueError):
        store.save(name, make_model(spark))
    with pytest.raises(ValueError):
        store.load(name)


@pytest.mark.parametrize(
    "name",
    [name for name, job in JOBS.items() if "model" in (job.__kwdefaults__ or {})],
)
def test_jobs_raise_on_unknown_model(spark, tiny, name):
    with pytest.raises(ModelNotFoundError, match="nobody"):
        JOBS[name](spark, tiny, model="nobody")


@pytest.mark.parametrize(
    "features", [(1.0,), (1.0, 2.0, 3.0), (1.0, None), (1.0, float("nan")), None]
)
def test_save_rejects_invalid_factor_vectors(spark, store, features):
    with pytest.raises(ValueError, match="rank 2"):
        store.save("odd", make_model(spark, features))
    assert not store.exists("odd")


def test_load_rejects_rank_mismatch(spark, store, tmp_path):
    for table_name, factors_df in {
        "user_factors": make_model(spark).users,
        "artist_factors": make_model(spark).artists,
    }.items():
        factors_df.write.parquet(f"{tmp_path}/models/odd/{table_name}")
        with pytest.raises(IncompleteOutputError):
            store.load("odd")
    (tmp_path / "models/odd/model.json").write_text('{"rank": 3}')
    with pytest.raises(ValueError, match="rank 3"):
        store.load("odd")


def test_load_rejects_model_without_success_marker(spark, store, tmp_path):
    store.save("copied", make_model(spark))
    (tmp_path / "models/copied/artist_factors/_SUCCESS").unlink()
    with pytest.raises(IncompleteOutputError):
        store.load("copied")


def test_interrupted_save_leaves_no_model_and_can_be_retried(spark, store):
    with stop_at(Location, "move_to"), pytest.raises(SimulatedCrash):
        store.save("again", make_model(spark))
    with pytest.raises(ModelNotFoundError):
        store.load("again")
    store.save("again", make_model(spark))
    assert collect_sorted(store.load("again").vectors()) == collect_sorted(
        make_model(spark).vectors()
    )


def test_loads_spark_mllib_als_model(spark, store, tmp_path):
    als_model = RddALS.trainImplicit(
        spark.sparkContext.parallelize(RATINGS, 1),
        rank=2,
        iterations=1,
        blocks=1,
        seed=1,
    )
    als_model.save(spark.sparkContext, f"{tmp_path}/models/old")
    loaded_model = store.load("old")
    assert loaded_model.rank == 2
    assert collect_sorted(loaded_model.users) == sorted(
        (i, list(vector)) for i, vector in als_model.userFeatures().collect()
    )
    assert collect_sorted(loaded_model.artists) == sorted(
        (i, list(vector)) for i, vector in als_model.productFeatures().collect()
    )


def test_loads_spark_ml_als_model(spark, store, tmp_path):
    als_model = ALS(rank=2, maxIter=1, seed=1).fit(
        spark.createDataFrame(RATINGS, ["user", "item", "rating"])
    )
    als_model.save(f"{tmp_path}/models/new")
    assert collect_sorted(store.load("new").artists) == collect_sorted(
        als_model.itemFactors
    )
