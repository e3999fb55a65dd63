"""Save and load matrix factorization models by name."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame

from pairplay.errors import IncompleteOutputError, ModelNotFoundError
from pairplay.session import run_concurrently
from pairplay.sources.location import Location
from pairplay.sources.scratch import stage
from pairplay.sources.tables import ARTIST_FACTORS, USER_FACTORS, Input, read_table

# Reserved name for the model whose two factor tables are at the root of a data folder.
CURRENT = "current"

# Alias for the model most recently promoted to serving in a store.
SERVING = "serving"

_MANIFEST = "model.json"
_NATIVE_LAYOUT = ("user_factors", "artist_factors")

# Paths of the (id, features) tables saved by Spark's RDD-based recommender and by its newer ALSModel.
_SPARK_LAYOUTS = (("data/user", "data/product"), ("userFactors", "itemFactors"))


@dataclass(frozen=True)
class Model:
    """Factor tables ``user_id, features`` and ``artist_id, features``. A user-artist score is the dot product."""

    users: DataFrame
    artists: DataFrame
    declared_rank: int | None = None

    @cached_property
    def rank(self) -> int:
        """The number of features per vector, or 0 if the model has no vectors and no declared rank."""
        if self.declared_rank is not None:
            return self.declared_rank
        sample = self.artists.first() or self.users.first()
        return len(sample.features or ()) if sample else 0

    def vectors(self) -> DataFrame:
        """Return the union of both factor tables as ``side, id, features``."""
        users = self.users.selectExpr("'user' AS side", "user_id AS id", "features")
        return users.union(self.artists.selectExpr("'artist'", "artist_id", "features"))

    def staged(self) -> Model:
        """Return a copy materialized in the scratch folder, truncating the lineage of both factor tables."""
        tables = run_concurrently(
            self.users.sparkSession,
            [partial(stage, self.users), partial(stage, self.artists)],
        )
        return Model(*tables, self.declared_rank)

    def verify(self) -> tuple[int, int]:
        """Validate the vectors and return the user and artist counts.

        Raises ``ValueError`` unless every vector has an id and exactly ``rank`` finite values.
        """
        valid = f"id IS NOT NULL AND size(features) = {self.rank} AND forall(features, x -> abs(x) < double('inf'))"
        counts = [
            "count_if(side = 'user')",
            "count_if(side = 'artist')",
            f"count_if(({valid}) IS NOT TRUE)",
        ]
        n_users, n_artists, n_invalid = self.vectors().selectExpr(*counts).first()
        if n_invalid:
            raise ValueError(
                f"{n_invalid} vectors do not fit a model of rank {self.rank}"
            )
        return n_users, n_artists


class ModelStore:
    """A model registry that stores each model in ``ROOT/models/NAME``."""

    def __init__(self, root: Location):
        self.root = root

    def folder(self, name: str) -> Location:
        """Return the model's folder. The name must be a single plain path segment."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
            raise ValueError(
                f"a model name must be one plain path segment, not {name!r}"
            )
        return self.root / "models" / name

    def exists(self, name: str) -> bool:
        return self.folder(name).exists()

    def require_free(self, name: str) -> None:
        """Raise if the name is invalid, reserved or in use. Call this before a long training run to fail fast."""
        if name in (CURRENT, SERVING):
            raise ValueError(f"the names {CURRENT!r} and {SERVING!r} are reserved")
        self.folder(name).require_absent()

    def save(
        self, name: str, model: Model, metadata: Mapping[str, Any] | None = None
    ) -> Model:
        """Save both factor tables, the rank and any metadata, and return the stored model.

        The written vectors are validated, and the model cannot be loaded until it is fully published.
        """
        self.require_free(name)
        with self.folder(name).publishing() as staging_dir:
            users, artists = (staging_dir / table for table in _NATIVE_LAYOUT)
            run_concurrently(
                self.root.spark,
                [
                    lambda: model.users.write.parquet(users.path),
                    lambda: model.artists.write.parquet(artists.path),
                ],
            )
            _read_native_layout(staging_dir, model.rank).verify()
            (staging_dir / _MANIFEST).write_text(
                json.dumps({**(metadata or {}), "rank": model.rank})
            )
        return _read_native_layout(self.folder(name), model.rank)

    def notes(self, name: str) -> dict[str, Any]:
        """Return the model's metadata, or an empty dict if the model is missing or was saved by Spark MLlib."""
        manifest = self.folder(name) / _MANIFEST
        return json.loads(manifest.read_text()) if manifest.exists() else {}

    def put_in_service(
        self, store: ModelStore, name: str, rationale: Mapping[str, Any]
    ) -> None:
        """Promote a complete model from any store to ``serving``. Every promotion is logged with its rationale."""
        resolved_store, name = store.resolve(name)
        promotion = json.dumps(
            {"store": resolved_store.root.full_path(), "model": name, **rationale}
        )
        (self.root / "service" / f"{len(self.decisions()):06d}.json").publish_text(
            promotion + "\n"
        )

    def decisions(self) -> list[dict[str, Any]]:
        """Return the promotions logged by ``put_in_service``, oldest first."""
        folder = self.root / "service"
        return [
            json.loads((folder / name).read_text())
            for name in folder.names("[0-9]*.json")
        ]

    def resolve(self, name: str) -> tuple[ModelStore, str]:
        """Resolve a name or alias to a store and model name. ``serving`` is ``current`` until the first promotion."""
        if name != SERVING:
            return self, name
        if promotions := self.decisions():
            return (
                ModelStore(Location(self.root.spark, promotions[-1]["store"])),
                promotions[-1]["model"],
            )
        return self, CURRENT

    def load_side(self, name: str, factor_input: Input) -> DataFrame:
        """Load a model's ``USER_FACTORS`` or ``ARTIST_FACTORS``. A data folder only needs the requested table."""
        store, name = self.resolve(name)
        if name != CURRENT:
            model = store.load(name)
            return model.users if factor_input is USER_FACTORS else model.artists
        if (location := factor_input.find(store.root)) is None:
            raise ModelNotFoundError(f"{store.root} holds no {factor_input.name}")
        return read_table(location, factor_input.schema)

    def load(self, name: str) -> Model:
        """Load a model saved by this store or by Spark MLlib, raising if it is incomplete or corrupt."""
        if name == SERVING:
            store, name = self.resolve(name)
            return store.load(name)
        if name == CURRENT:
            return Model(
                self.load_side(name, USER_FACTORS), self.load_side(name, ARTIST_FACTORS)
            )

        folder = self.folder(name)
        if not folder.exists():
            raise ModelNotFoundError(
                f"model {name!r} was not found in {self.root / 'models'}"
            )
        if (folder / _MANIFEST).exists():
            model = _read_native_layout(
                folder, json.loads((folder / _MANIFEST).read_text())["rank"]
            )
        else:
            model = _read_spark_layout(folder)
        model.verify()
        return model


def _is_complete(folder: Location, layout: tuple[str, str]) -> bool:
    return all((folder / table / "_SUCCESS").exists() for table in layout)


def _read_native_layout(folder: Location, rank: int) -> Model:
    if not _is_complete(folder, _NATIVE_LAYOUT):
        raise IncompleteOutputError(f"{folder} is not a completely written model")
    users, artists = (folder / table for table in _NATIVE_LAYOUT)
    return Model(
        users.read_parquet(USER_FACTORS.schema),
        artists.read_parquet(ARTIST_FACTORS.schema),
        rank,
    )


def _read_spark_layout(folder: Location) -> Model:
    layout = next(
        (layout for layout in _SPARK_LAYOUTS if _is_complete(folder, layout)), None
    )
    if layout is None:
        raise IncompleteOutputError(f"{folder} is not a completely written model")

    def read_factors(table: str, id_col: str) -> DataFrame:
        vectors = folder.spark.read.parquet((folder / table).path)
        return vectors.selectExpr(
            f"CAST(id AS BIGINT) AS {id_col}",
            "CAST(features AS ARRAY<DOUBLE>) AS features",
        )

    metadata = "".join(
        (folder / "metadata" / part).read_text()
        for part in (folder / "metadata").names("part-*")
    )
    rank = json.loads(metadata)["rank"] if metadata else None
    return Model(
        read_factors(layout[0], "user_id"), read_factors(layout[1], "artist_id"), rank
    )
