"""A versioned Parquet table with one row per key and atomic upserts."""

from collections import deque
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from pairplay import limits
from pairplay.errors import IncompleteOutputError
from pairplay.session import run_concurrently, create_small_df
from pairplay.sources.location import Location
from pairplay.sources.scratch import short_lived_stages, stage

# Lists the size and table-relative path of every Parquet file in a version.
_MANIFEST = "contents.tsv"

# A long-running job retains this many of its own versions so that in-flight reads can finish.
_VERSIONS_KEPT = 10


class KeyedTable:
    """A directory of numbered table versions, each committed by a single rename.

    ``combine`` aggregates rows of ``schema`` to one row per key and must be commutative and associative,
    like sum or max. The ``keys`` columns must not be null. Rows are aggregated on write, so a read is a
    plain scan. Upserts are copy-on-write: files containing an incoming key are rewritten, and the new
    version references the other files in place.

    The first write sets the schema. Jobs that declare a subset of the columns can read but not write,
    which prevents two kinds of job from maintaining the same table.

    A long-running job, such as a stream, deletes the superseded versions it wrote. Versions from earlier
    runs and versions that record input files are retained.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.folder = folder
        self.schema = schema
        self._keys = list(keys)
        self._combine = combine
        self._own_versions: list[Location] = []
        self._recently_needed: deque[set[str]] = deque(maxlen=_VERSIONS_KEPT)

    def versions(self) -> list[str]:
        """Return the names of all committed versions, oldest first."""
        return self.folder.names("[0-9]*")

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has never been written."""
        versions = self.versions()
        return int(versions[-1]) + 1 if versions else 0

    def read(self) -> DataFrame:
        """Read the latest version. The result is empty if the table has never been written."""
        return self._scan(list(self._contents()), self.schema)

    def applied_files(self) -> DataFrame:
        """Return the ``file_name`` of every input file recorded as processed."""
        file_log_paths = [
            f"{version}/files"
            for version in self.versions()
            if (self.folder / version / "files").exists()
        ]
        return self._scan(file_log_paths, "file_name STRING")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, aggregated by key."""
        self._publish(self.next_version(), df, untouched={}, files=None)

    def upsert(
        self,
        df: DataFrame,
        *,
        version: int | None = None,
        files: DataFrame | None = None,
    ) -> None:
        """Insert rows with new keys and merge the rest into the existing rows.

        The write is skipped if the table has already reached ``version``, which makes replaying a
        micro-batch idempotent. Input ``files`` are recorded in the same commit as their rows.
        """
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version:
            return
        manifest = self._contents()
        untouched = _exclude_smallest_files(manifest)
        with short_lived_stages(self.folder.spark):
            if untouched:
                df = stage(self._combine(df))
                touched = self._files_holding(df, list(untouched))
                untouched = {
                    path: size
                    for path, size in untouched.items()
                    if path.rpartition("/")[2] not in touched
                }
            existing_df = self._scan(
                [path for path in manifest if path not in untouched], self.schema
            )
            self._publish(version, df.unionByName(existing_df), untouched, files)

    def _files_holding(self, df: DataFrame, paths: list[str]) -> set[str]:
        """Return the names of the files that contain any key in ``df``, reading only their key columns."""
        existing_keys = self._scan(paths, self.schema).selectExpr(
            *self._keys, "_metadata.file_name AS stored_in"
        )
        matched_files = (
            existing_keys.join(df, self._keys, "left_semi")
            .select("stored_in")
            .distinct()
        )
        return {row.stored_in for row in matched_files.collect()}

    def _publish(
        self,
        version: int,
        df: DataFrame,
        untouched: dict[str, int],
        files: DataFrame | None,
    ) -> None:
        self._require_own_schema()
        target = self.folder / f"{version:010d}"
        with target.publishing() as staging:
            writes = [lambda: self._combine(df).write.parquet((staging / "rows").path)]
            if files is not None:
                writes.append(lambda: files.write.parquet((staging / "files").path))
            run_concurrently(self.folder.spark, writes)
            new_file_sizes = (staging / "rows").sizes("part-*")
            manifest = untouched | {
                f"{target.name}/rows/{name}": size
                for name, size in new_file_sizes.items()
            }
            (staging / _MANIFEST).write_text(
                "".join(f"{size}\t{path}\n" for path, size in manifest.items())
            )

        self._recently_needed.append(
            {target.name, *(path.partition("/")[0] for path in manifest)}
        )
        if files is None:
            self._own_versions.append(target)
        referenced_versions = set().union(*self._recently_needed)
        for expired in [
            location
            for location in self._own_versions
            if location.name not in referenced_versions
        ]:
            expired.withdraw()
            self._own_versions.remove(expired)

    def _require_own_schema(self) -> None:
        schema_file = self.folder / "_schema"
        if not schema_file.exists():
            schema_file.publish_text(self.schema)
        elif (stored_schema := schema_file.read_text()) != self.schema:
            raise FileExistsError(
                f"{self.folder} is maintained by another job, with the columns {stored_schema}"
            )

    def _contents(self) -> dict[str, int]:
        """Read the latest version's manifest as a mapping of file path to size."""
        versions = self.versions()
        if not versions:
            return {}
        manifest_file = self.folder / versions[-1] / _MANIFEST
        if not manifest_file.exists():
            raise IncompleteOutputError(
                f"{self.folder / versions[-1]} was not completely written"
            )
        return {
            path: int(size)
            for size, path in (
                line.split("\t") for line in manifest_file.read_text().splitlines()
            )
        }

    def _scan(self, paths: list[str], schema: str) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            return create_small_df(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *((self.folder / path).path for path in paths)
        )


def _exclude_smallest_files(manifest: dict[str, int]) -> dict[str, int]:
    """Return the manifest without its smallest files, which each upsert compacts to avoid small-file buildup."""
    paths_by_size = sorted(manifest, key=manifest.get)
    cumulative_sizes = accumulate(manifest[path] for path in paths_by_size)
    return {
        path: manifest[path]
        for path, total in zip(paths_by_size, cumulative_sizes)
        if total > limits.SWEPT_BYTES
    }
