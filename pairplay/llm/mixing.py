"""Sample a corpus to match target weights over a hierarchy of groups, such as domain, language and source.

A token budget is allocated top-down by weight. Each leaf group is then sampled in seeded random order,
over multiple epochs if needed, until its budget is reached. Only built-in Spark operations are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from pairplay.functions.expressions import named_columns
from pairplay.skew import skew_join
from pairplay.sources.scratch import stage

_MAX_SAMPLE_KEY = (1 << 62) - 1


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: its grouping column and the relative weights of sibling nodes.

    ``weights`` is keyed by node name or by full path as a tuple, and a path takes precedence. All other
    nodes, including those with a null name, use ``default``. Nodes with weight 0 are never sampled.
    """

    column: str | Column
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            isfinite(weight) and weight >= 0
            for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError("weights must be finite and not negative")


@dataclass(frozen=True)
class Recipe:
    """Mixture configuration. The target size is ``total_tokens`` or, if unset, ``share`` of the corpus's tokens.

    Each leaf is sampled for at most ``max_epochs`` epochs. The total is capped at the corpus's capacity.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or min(self.total_tokens or 0, self.share, self.max_epochs) < 0
        ):
            raise ValueError(
                "a recipe needs a level, and its amounts must not be negative"
            )


def word_count(text: str | Column = "text") -> Column:
    """Count whitespace-separated words, as a proxy when no token count is available."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def compute_budgets(
    docs: DataFrame, recipe: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Return ``path``, ``n_docs``, ``n_tokens``, ``capacity``, ``target`` and ``budget`` for every node.

    ``target`` is the allocation by weight alone, ignoring capacity. A node's shortfall is redistributed
    to its siblings by weight, and only what they cannot absorb goes to the siblings of their parent.
    Budgets are integers and sum exactly. The root has an empty path. Empty input returns no rows.
    """
    return reduce(
        DataFrame.unionByName,
        _compute_level_budgets(_document_sizes(docs, recipe, token_count), recipe),
    )


def sample_mixture(
    docs: DataFrame, recipe: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Return the sampled documents with all their columns, one row per zero-based ``epoch`` they appear in.

    ``token_count`` defaults to the word count of ``text``; null and negative values are treated as 0.
    Documents are never truncated, so a leaf's last one may exceed its budget. Order within an epoch
    depends only on the seed and ``doc_id``, so a leaf's rows with equal or null ids are sampled together.
    Leaves without tokens and empty input produce no rows. An existing ``epoch`` column is replaced.

    Sampling does not sort or shuffle the documents. A cutoff is computed for each leaf's final partial
    epoch, and each document's sample key is compared with that cutoff.
    """
    sizes = stage(_document_sizes(docs, recipe, token_count))
    leaves = _compute_level_budgets(sizes, recipe)[-1].filter("budget > 0")
    leaves = stage(
        leaves.selectExpr(
            "path",
            "n_docs",
            "budget DIV n_tokens AS whole",
            "budget % n_tokens AS rest",
        )
    )
    cutoffs = stage(
        leaves.select("path", "whole").join(
            _find_sample_cutoffs(sizes, leaves, recipe.seed), "path", "left"
        )
    )

    keyed_docs = docs.select(
        struct("*").dropFields("epoch").alias("doc"),
        "doc_id",
        _path(recipe).alias("path"),
    )
    n_epochs = col("whole") + when(
        _sample_key(recipe.seed) <= col("last_turn"), 1
    ).otherwise(0)
    return (
        skew_join(keyed_docs, cutoffs, "path")
        .filter(n_epochs > 0)
        .select("doc.*", explode(sequence(lit(0), n_epochs - 1)).alias("epoch"))
    )


def _path(recipe: Recipe) -> Column:
    columns = [
        col(level.column) if isinstance(level.column, str) else level.column
        for level in recipe.levels
    ]
    return array(*[column.cast("string") for column in columns])


def _document_sizes(
    docs: DataFrame, recipe: Recipe, token_count: Column | None
) -> DataFrame:
    size = greatest(
        (word_count() if token_count is None else token_count).cast("bigint"), lit(0)
    )
    return docs.select("doc_id", _path(recipe).alias("path"), size.alias("n_tokens"))


def _node_weight(level: Level, depth: int) -> Column:
    """Return the weight of the node at the given depth of ``path``."""

    def lookup_weight(key: Column, key_type: type) -> Column:
        entries = [
            (name, weight)
            for name, weight in level.weights.items()
            if isinstance(name, key_type)
        ]
        values = [
            value
            for name, weight in entries
            for value in (list(name) if key_type is tuple else name, float(weight))
        ]
        return (
            try_element_at(create_map(*map(lit, values)), key) if entries else lit(None)
        )

    by_path = lookup_weight(F.slice("path", 1, depth), tuple)
    by_name = lookup_weight(get("path", depth - 1), str)
    return coalesce(by_path, by_name, lit(float(level.default)))


def _compute_level_budgets(sizes: DataFrame, recipe: Recipe) -> list[DataFrame]:
    """Return one DataFrame of node budgets per depth, starting at the root.

    A node's capacity is the sum over its leaves, so its budget is capped only when all of them are
    exhausted. This ensures that a shortfall is redistributed among siblings before it propagates up.
    """
    weights = [
        _node_weight(level, depth) for depth, level in enumerate(recipe.levels, 1)
    ]
    capacity = when(
        array_min(array(*weights)) > 0, floor(col("n_tokens") * recipe.max_epochs)
    ).otherwise(0)
    leaves = stage(
        sizes.groupBy("path").agg(
            *named_columns(n_docs="count(*)", n_tokens="sum(n_tokens)")
        )
    )
    leaves = leaves.withColumn("capacity", capacity)

    def aggregate_to_depth(depth: int) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("n_docs", "n_tokens", "capacity")]
        return leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(*sums)

    total = (
        F.round(col("n_tokens") * recipe.share)
        if recipe.total_tokens is None
        else lit(recipe.total_tokens)
    )
    root_columns = {
        "target": total.cast("double"),
        "budget": least(total.cast("bigint"), "capacity"),
    }
    levels = [aggregate_to_depth(0).withColumns(root_columns)]
    for depth, weight in enumerate(weights, 1):
        nodes = aggregate_to_depth(depth).withColumns(
            {"weight": weight, "parent": F.slice("path", 1, depth - 1)}
        )
        parents = levels[-1].selectExpr(
            "path AS parent", "target AS parent_target", "budget AS parent_budget"
        )
        levels.append(
            _allocate_sibling_budgets(nodes.join(parents, "parent")).select(
                levels[0].columns
            )
        )
    return levels


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weight, capped at capacity (weighted water-filling).

    Siblings are ordered by capacity per unit of weight. Each yields a candidate rate, in tokens per unit
    of weight, assuming all earlier siblings are at capacity. The maximum rate allocates the full budget.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(try_divide("capacity", "weight"), "path")
    preceding_capacity = F.sum("capacity").over(asc_window) - col("capacity")
    desc_window = sibling_window.orderBy(
        try_divide("capacity", "weight").desc(), desc("path")
    )
    rate = try_divide(
        col("parent_budget") - preceding_capacity, F.sum("weight").over(desc_window)
    )
    weight_fraction = coalesce(
        try_divide("weight", F.sum("weight").over(sibling_window)), lit(0.0)
    )

    # Distribute the tokens lost by rounding down using the largest remainder method.
    remainder_window = sibling_window.orderBy(
        expr("budget = capacity"), expr("budget - exact"), "path"
    )
    round_up = row_number().over(remainder_window) <= col("parent_budget") - F.sum(
        "budget"
    ).over(sibling_window)
    return (
        nodes.withColumns(
            {"rate": rate, "target": col("parent_target") * weight_fraction}
        )
        .withColumn(
            "exact",
            least("capacity", col("weight") * F.max("rate").over(sibling_window)),
        )
        .withColumn("budget", floor("exact"))
        .withColumn("budget", col("budget") + round_up.cast("int"))
    )


def _sample_key(seed: int) -> Column:
    """Return a document's pseudorandom sort key for its leaf's partial epoch, whose index is ``whole``."""
    return shiftrightunsigned(xxhash64(lit(seed), "whole", "doc_id"), 2)


def _find_sample_cutoffs(sizes: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Return ``path, last_turn``: the sample key at which each leaf's partial epoch reaches ``rest`` tokens.

    The keys of n documents are split into sqrt(n) ranges. One running sum finds the boundary range and a
    second finds the document within it, which limits a ten-billion-document leaf to 100,000 rows per task.
    """
    keyed_sizes = skew_join(sizes, leaves.filter("rest > 0"), "path").withColumn(
        "turn", _sample_key(seed)
    )
    keyed_sizes = keyed_sizes.withColumn(
        "range", expr(f"turn DIV ({_MAX_SAMPLE_KEY} DIV ceil(sqrt(n_docs)))")
    )
    boundary_ranges = stage(
        _find_budget_boundary(keyed_sizes, "range")
    ).withColumnRenamed("range", "last_range")
    boundary_rows = skew_join(keyed_sizes.drop("rest"), boundary_ranges, "path").filter(
        "range = last_range"
    )
    return _find_budget_boundary(boundary_rows, "turn").selectExpr(
        "path", "turn AS last_turn"
    )


def _find_budget_boundary(keyed_sizes: DataFrame, order_col: str) -> DataFrame:
    """Per leaf, find the ``order_col`` value where cumulative tokens reach ``rest``, and the budget left before it."""
    totals = keyed_sizes.groupBy("path", "rest", order_col).agg(
        *named_columns(n_tokens="sum(n_tokens)")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("n_tokens")
    boundary = totals.withColumn("rest", col("rest") - preceding_tokens).filter(
        "rest BETWEEN 1 AND n_tokens"
    )
    return boundary.select("path", order_col, "rest")
