"""Split a table into size-bounded shards using extendible hashing (Fagin et al., 1979).

Every row has a hash address: bits of its key's hash, followed by bits of the full row's hash. A bucket
holds the rows whose addresses share a prefix. Starting from a single bucket, only oversized buckets are
split on the next bit. As a table grows, only the shards that overflow change, and rows with the same key
stay in one shard unless they alone exceed the size limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log2
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from pairplay import limits
from pairplay.functions.expressions import named_columns
from pairplay.skew import skew_join
from pairplay.sources.location import Location
from pairplay.sources.scratch import short_lived_stages, stage

_KEY_BITS, _ROW_BITS = 40, 22
_ADDRESS_BITS = _KEY_BITS + _ROW_BITS

_DIRECTORY_SCHEMA = "shard STRING, depth INT, prefix BIGINT, n_rows BIGINT, n_bytes BIGINT, oversized BOOLEAN"


@dataclass(frozen=True)
class _DirectoryPage:
    """One page of the hash directory: ``slots`` maps the first ``depth`` bits of an address to its bucket."""

    depth: int
    slots: DataFrame
    n_slots: int
    overflows: bool


def row_bytes(df: DataFrame) -> Column:
    """Estimate uncompressed row size: the byte length of strings, binaries and nested values (as JSON), else 8."""

    def column_bytes(name: str, dtype: str) -> Column:
        if dtype in ("string", "binary") or "<" in dtype:
            return coalesce(
                octet_length(
                    to_json(_quoted_column(name))
                    if "<" in dtype
                    else _quoted_column(name)
                ),
                lit(0),
            )
        return lit(8)

    return reduce(
        add, [column_bytes(name, dtype).cast("bigint") for name, dtype in df.dtypes]
    )


def assign_shards(df: DataFrame, max_bytes: int, key: str = "doc_id") -> DataFrame:
    """Add or overwrite the ``shard`` column. Each shard is named after the bits of its hash prefix.

    No shard exceeds ``max_bytes`` as measured by ``row_bytes``, except that an oversized row gets its own
    shard. Null is treated as a regular key. Duplicate rows are preserved; if they exceed one shard, hashing
    cannot separate them, so they are distributed across numbered overflow shards. The result does not
    depend on row order, and an empty table has no shards.
    """
    hashed = _add_hash_address(df, key)
    pages = list(_build_directory(stage(hashed.drop("row")), max_bytes))
    return _assign_buckets(hashed, pages, max_bytes).select("row.*", "shard")


def write_shards(
    df: DataFrame, target: Location, max_bytes: int, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per shard (see ``assign_shards``) to a new folder and return the shard directory."""
    with short_lived_stages(df.sparkSession), target.publishing() as staging_folder:
        hashed = _add_hash_address(df, key)
        sizes = stage(hashed.drop("row"))
        pages = list(_build_directory(sizes, max_bytes))
        sharded = _assign_buckets(hashed, pages, max_bytes).select("row.*", "shard")
        sharded.repartition("shard").write.partitionBy("shard").parquet(
            (staging_folder / "rows").path
        )
        (staging_folder / "schema.ddl").write_text(sharded.schema.toNullable().toDDL())
        totals = named_columns(
            n_rows="count(*)",
            n_bytes="sum(n_bytes)",
            oversized=f"sum(n_bytes) > {max_bytes}",
        )
        entries = (
            _assign_buckets(sizes, pages, max_bytes)
            .groupBy("shard", "bucket.depth", "bucket.prefix")
            .agg(*totals)
        )
        entries.write.parquet((staging_folder / "directory").path)
    return read_shard_directory(target)


def read_shard_directory(folder: Location) -> DataFrame:
    """Read one row per shard with its ``prefix``, prefix length (``depth``), size and ``oversized`` flag."""
    return (folder / "directory").read_parquet(_DIRECTORY_SCHEMA)


def read_shards(folder: Location) -> DataFrame:
    """Read all stored rows, including the ``shard`` column."""
    return (folder / "rows").read_parquet(
        StructType.fromDDL((folder / "schema.ddl").read_text())
    )


def read_by_key(folder: Location, value: object, key: str = "doc_id") -> DataFrame:
    """Read the rows whose key equals ``value``, scanning only the shards whose prefix matches its hash."""
    df = read_shards(folder)
    lookup_key = lit(value).cast(df.schema[key].dataType)
    bits = f"least(depth, {_KEY_BITS})"
    prefix_matches = f"shiftright(prefix, depth - {bits}) = shiftright(key_hash, {_KEY_BITS} - {bits})"
    entries = (
        read_shard_directory(folder)
        .withColumn("key_hash", _key_hash(lookup_key))
        .filter(prefix_matches)
        .collect()
    )
    return df.filter(
        col("shard").isin([entry.shard for entry in entries])
        & _quoted_column(key).eqNullSafe(lookup_key)
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _key_hash(key: Column) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - _KEY_BITS)


def _slot(depth: int) -> Column:
    return shiftright("address", _ADDRESS_BITS - depth)


def _add_hash_address(df: DataFrame, key: str) -> DataFrame:
    df = df.drop("shard")
    # Spark's hash rejects maps and skips nulls, so serialize maps to JSON and add a null flag per column.
    values = [
        to_json(_quoted_column(name)) if "map<" in dtype else _quoted_column(name)
        for name, dtype in df.dtypes
    ]
    row_hash = xxhash64(
        *values, *[_quoted_column(name).isNull() for name in df.columns]
    )
    hashed = df.select(
        struct("*"), row_bytes(df), row_hash, _key_hash(_quoted_column(key))
    )
    address = f"shiftleft(key_hash, {_ROW_BITS}) | shiftrightunsigned(row_hash, {64 - _ROW_BITS}) AS address"
    return hashed.toDF("row", "n_bytes", "row_hash", "key_hash").selectExpr(
        "row", "n_bytes", "row_hash", address
    )


def _build_directory(sizes: DataFrame, max_bytes: int) -> Iterator[_DirectoryPage]:
    """Yield directory pages, splitting buckets until each fits in ``max_bytes`` or has a single address.

    Each pass sums bytes by prefix, at a depth sufficient for uniformly distributed rows, and derives the
    splits from those sums. Only rows in buckets that are still oversized need another pass.
    """
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    depth = 0
    largest_bytes = sizes.agg(F.sum("n_bytes")).first()[0]
    while largest_bytes is not None:
        # At least double the depth on each pass to get past the bits shared by all rows of a hot key.
        next_depth = min(
            depth + max(ceil(log2(max(largest_bytes / max_bytes, 1))) + 1, depth),
            _ADDRESS_BITS,
        )
        slot_stats = named_columns(
            n_bytes="sum(n_bytes)",
            n_rows="count(*)",
            low="min(address)",
            high="max(address)",
        )
        slots = stage(sizes.groupBy(_slot(next_depth).alias("slot")).agg(*slot_stats))
        resolved = stage(_resolve_buckets(slots, depth, next_depth, max_bytes))
        n_slots, overflows = resolved.selectExpr(
            "count(*)", "any(bucket.overflows)"
        ).first()
        if n_slots:
            yield _DirectoryPage(next_depth, resolved, n_slots, overflows)

        oversized = slots.join(resolved, "slot", "left_anti")
        depth = next_depth
        largest_bytes = oversized.agg(F.max("n_bytes")).first()[0]
        if largest_bytes is not None:
            remaining = skew_join(
                sizes.withColumn("slot", _slot(depth)),
                stage(oversized),
                "slot",
                "left_semi",
            )
            sizes = stage(remaining.drop("slot"))


def _resolve_buckets(
    slots: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each ``slot`` to its ``bucket``, the shortest prefix that needs no split. Omit slots that have none."""
    prefixes = slots.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    prefixes = prefixes.withColumn(
        "prefix", expr(f"shiftright(slot, {max_depth} - depth)")
    )
    fits = f"sum(n_bytes) <= {max_bytes}"
    flags = named_columns(
        is_final=f"{fits} OR min(low) = max(high)",
        overflows=f"NOT {fits} AND sum(n_rows) > 1",
    )
    final_prefixes = prefixes.groupBy("depth", "prefix").agg(*flags).filter("is_final")
    shortest_prefix = named_columns(bucket="min(struct(depth, prefix, overflows))")
    return (
        prefixes.join(final_prefixes, ["depth", "prefix"])
        .groupBy("slot")
        .agg(*shortest_prefix)
    )


def _assign_buckets(
    hashed: DataFrame, pages: list[_DirectoryPage], max_bytes: int
) -> DataFrame:
    """Add each row's ``bucket`` and ``shard``."""
    assigned = hashed.withColumn(
        "bucket",
        lit(None).cast("struct<depth: int, prefix: bigint, overflows: boolean>"),
    )
    for page in pages:
        df = assigned.withColumn("slot", _slot(page.depth))
        slots = page.slots.toDF("slot", "found")
        can_broadcast = page.n_slots <= limits.BROADCAST_ROWS
        joined = (
            df.join(broadcast(slots), "slot", "left")
            if can_broadcast
            else skew_join(df, slots, "slot", "left")
        )
        assigned = joined.withColumn("bucket", coalesce("bucket", "found")).drop(
            "slot", "found"
        )
    assigned = assigned.withColumn(
        "shard", expr("'b' || lpad(bin(bucket.prefix), bucket.depth, '0')")
    )
    if not any(page.overflows for page in pages):
        return assigned
    return assigned.filter("NOT bucket.overflows").unionByName(
        _assign_overflow_shards(assigned.filter("bucket.overflows"), max_bytes)
    )


def _assign_overflow_shards(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Distribute identical rows across overflow shards.

    The rows are counted and then regenerated per shard, so no single task has to process them all.
    """
    rows_per_shard = f"greatest({max_bytes} DIV greatest(n_bytes, 1), 1)"
    shards = duplicates.groupBy(*duplicates.columns).count()
    shards = shards.withColumn(
        "number", expr(f"explode(sequence(0, (count - 1) DIV {rows_per_shard}))")
    )
    return (
        shards.withColumn("shard", expr("concat_ws('-', shard, hex(row_hash), number)"))
        .repartition("shard")
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(1, least({rows_per_shard}, count - number * {rows_per_shard})))"
            ),
        )
        .select(*duplicates.columns)
    )
