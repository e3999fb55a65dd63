"""Dense arithmetic on the block of vectors that one task holds."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores are computed in slices of about this shape, which stay in the processor's cache.
_QUERIES_AT_ONCE, _QUERIES_PER_SORT = 256, 128
_FIRST_ITEMS, _MOST_ITEMS = 512, 4096

# No temporary array holds many more numbers than this.
MAX_BATCH_ELEMENTS = 1 << 21

# A generous bound on the relative rounding error of a matrix product.
ROUNDING_TOLERANCE = 1e-12

NO_EXCLUSIONS = (np.empty(0, np.int64), np.empty(0, np.int64))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, rank: int) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), rank)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_indices(ids: np.ndarray, wanted: np.ndarray, by_id: np.ndarray) -> np.ndarray:
    """Where in ``ids``, which ``by_id`` sorts, each of the wanted ids is."""
    return by_id[np.searchsorted(ids, wanted, sorter=by_id)]


class ItemBlock(NamedTuple):
    """Item vectors from the longest to the shortest. ``copy_no`` numbers equal vectors from 0 in id order."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    copy_no: np.ndarray
    by_id: np.ndarray


class RankingConfig(NamedTuple):
    """Lists of ``count`` items by falling score, rounded to ``decimals`` if given; ties go to the smaller id."""

    count: int
    decimals: int | None = None

    @property
    def tie_width(self) -> float:
        """How far apart two tied scores can be."""
        return 0.0 if self.decimals is None else 10.0**-self.decimals


def build_item_block(ids: np.ndarray, vectors: np.ndarray) -> ItemBlock:
    """Put item vectors in the order in which they are searched."""
    lengths = _lengths(vectors)
    order = np.lexsort((ids, vectors.sum(axis=1), -lengths))
    ids, vectors, index = ids[order], vectors[order], np.arange(len(ids))
    differs = (vectors != np.roll(vectors, 1, axis=0)).any(axis=1)
    return ItemBlock(
        ids,
        vectors,
        lengths[order],
        index - np.maximum.accumulate(index * differs),
        np.argsort(ids),
    )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0.0)


def top_k_items(
    items: ItemBlock,
    query_ids: np.ndarray,
    queries: np.ndarray,
    banned: tuple[np.ndarray, np.ndarray],
    ranking: RankingConfig,
    floors: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Each query's best items as ``query, place, item, score``.

    ``banned`` pairs query rows with ids of items that they must not get. Items that score below a
    query's floor may be left out.
    """
    floors = np.full(len(queries), -np.inf) if floors is None else floors.copy()
    known = np.flatnonzero(np.isin(banned[1], items.ids))
    order = known[np.argsort(banned[0][known], kind="stable")]
    banned_rows = banned[0][order]
    banned_columns = find_indices(items.ids, banned[1][order], items.by_id)
    found = []
    for start in range(0, max(len(queries), 1), _QUERIES_AT_ONCE):
        part = slice(start, start + _QUERIES_AT_ONCE)
        own = slice(*np.searchsorted(banned_rows, [part.start, part.stop]))
        lists = _TopKAccumulator(
            items,
            queries[part],
            floors[part],
            banned_rows[own] - start,
            banned_columns[own],
            ranking,
        )
        lists.search()
        found.append(
            (
                query_ids[part][lists.rows],
                lists.places,
                items.ids[lists.columns],
                lists.scores,
            )
        )
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*found)],
        ["query", "place", "item", "score"],
    )


class _TopKAccumulator:
    """The best items found so far for a slice of queries. Queries are rows and items are columns."""

    def __init__(
        self,
        items: ItemBlock,
        queries: np.ndarray,
        floors: np.ndarray,
        banned_rows: np.ndarray,
        banned_columns: np.ndarray,
        ranking: RankingConfig,
    ):
        self._items = items
        self._queries = queries
        self._floors = floors
        self._ranking = ranking
        self._banned_rows = banned_rows
        self._banned_columns = banned_columns
        self._lengths = _lengths(queries)
        # Of any number of items that tie, a query can only need this many: those with the smallest ids.
        self._needed = ranking.count + np.bincount(banned_rows, minlength=len(queries))
        self.rows = self.columns = self.places = np.empty(0, np.int32)
        self.scores = np.empty(0)

    def search(self) -> None:
        """Walk from long items to short ones, until none is long enough to beat any query's last place."""
        self._offer(*self._shortlist_for_zero_vectors())
        start = 0
        while start < len(self._items.ids):
            ceilings = self._lengths * self._items.lengths[start]
            margins = ceilings * ROUNDING_TOLERANCE + self._ranking.tie_width
            unsettled = np.flatnonzero(
                (self._lengths > 0) & (ceilings + margins >= self._floors)
            )
            if not len(unsettled):
                return
            stop = start + min(max(_FIRST_ITEMS, 3 * start), _MOST_ITEMS)
            # A stretch of nothing but late copies of one vector is of use to few queries, if any.
            rows = unsettled[
                self._needed[unsettled] > self._items.copy_no[start:stop].min()
            ]
            self._offer(*self._shortlist(rows, start, stop, margins[rows]))
            start = stop

    def _shortlist(
        self, rows: np.ndarray, start: int, stop: int, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The combinations of these queries and this range of items that may deserve a place, by a matrix product."""
        products = self._queries[rows] @ self._items.vectors[start:stop].T
        hit = (self._banned_columns >= start) & (self._banned_columns < stop)
        hit[hit] = np.isin(self._banned_rows[hit], rows)
        products[
            np.searchsorted(rows, self._banned_rows[hit]),
            self._banned_columns[hit] - start,
        ] = -np.inf

        bar = self._floors[rows]
        count = self._ranking.count
        width = products.shape[1]
        if start == 0 and width >= count:
            bar = np.maximum(bar, np.partition(products, -count, axis=1)[:, -count])
        bar = np.maximum(bar - margins, np.finfo(float).min)
        down, across = np.divmod(np.flatnonzero(products >= bar[:, None]), width)
        useful = self._items.copy_no[start + across] < self._needed[rows[down]]
        return rows[down[useful]], start + across[useful]

    def _shortlist_for_zero_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """All items tie for a zero vector, so its candidates are simply the smallest ids that are not banned."""
        sizes = np.where(
            self._lengths == 0, np.minimum(self._needed, len(self._items.ids)), 0
        )
        rows = np.repeat(np.arange(len(sizes)), sizes)
        columns = self._items.by_id[_ranks_within_rows(rows) - 1]
        banned = (self._banned_columns * len(sizes) + self._banned_rows)[
            sizes[self._banned_rows] > 0
        ]
        allowed = ~np.isin(columns * len(sizes) + rows, banned)
        return rows[allowed], columns[allowed]

    def _offer(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Rank candidates among the items found so far, and raise the floor of every full list to its last place."""
        if not len(rows):
            return
        rows = np.r_[self.rows, rows]
        columns = np.r_[self.columns, columns]
        count, decimals = self._ranking
        scores = _exact_scores(self._queries[rows], self._items.vectors[columns])
        order = np.lexsort(
            (
                self._items.ids[columns],
                -(scores if decimals is None else scores.round(decimals)),
                rows,
            )
        )
        kept = order[_ranks_within_rows(rows[order]) <= count]
        self.rows, self.columns, self.scores = rows[kept], columns[kept], scores[kept]
        self.places = _ranks_within_rows(self.rows)
        np.maximum.at(
            self._floors,
            self.rows[self.places == count],
            self.scores[self.places == count],
        )


def _exact_scores(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Added up term by term, so that equal vectors tie exactly; a matrix product does not promise that."""
    return sum((queries * items).T, np.zeros(len(queries)))


def _ranks_within_rows(sorted_rows: np.ndarray) -> np.ndarray:
    """Number the entries of each row from 1."""
    return (
        np.arange(1, len(sorted_rows) + 1) - np.searchsorted(sorted_rows, sorted_rows)
    ).astype(np.int32)


def top_k_in_cells(
    ids: np.ndarray,
    items: np.ndarray,
    sizes: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    visits: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    """Like ``best_items``, among the cells that each query ``visits``. The items lie in cells of these ``sizes``."""
    leading = np.full((len(queries), count), -np.inf)
    margins = (
        _lengths(queries)
        * np.abs(items).max(initial=0)
        * items.shape[1]
        * ROUNDING_TOLERANCE
    )
    found: list[tuple[np.ndarray, ...]] = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    ]

    def settle() -> tuple[np.ndarray, ...]:
        rows, columns, products = map(np.concatenate, zip(*found))
        rivals = products >= (leading.min(axis=1) - margins)[rows]
        rows, columns = rows[rivals], columns[rivals]
        scores = _exact_scores(queries[rows], items[columns])
        order = np.lexsort((ids[columns], -scores, rows))
        kept = order[_ranks_within_rows(rows[order]) <= count]
        return rows[kept], columns[kept], scores[kept]

    n_found = 0
    for visitors, size, stop in zip(
        visits.T, sizes.tolist(), np.cumsum(sizes).tolist()
    ):
        everyone = np.flatnonzero(visitors)
        for rows in (
            np.array_split(everyone, 1 + len(everyone) * size // MAX_BATCH_ELEMENTS)
            if len(everyone)
            else ()
        ):
            products = queries[rows] @ items[stop - size : stop].T
            leading[rows] = best = np.partition(
                np.hstack([leading[rows], products]), -count, axis=1
            )[:, -count:]
            down, across = np.nonzero(products >= (best[:, 0] - margins[rows])[:, None])
            found.append((rows[down], stop - size + across, products[down, across]))
            # Only where very many items tie do the candidates pile up.
            if (n_found := n_found + len(down)) > MAX_BATCH_ELEMENTS:
                found, n_found = [settle()], 0
    rows, columns, scores = settle()
    return pa.record_batch(
        [query_ids[rows], _ranks_within_rows(rows), ids[columns], scores],
        ["query", "place", "item", "score"],
    )


def nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest centre."""
    halves = (centres * centres).sum(axis=1) / 2
    slices = np.array_split(
        vectors, 1 + len(vectors) * len(centres) // MAX_BATCH_ELEMENTS
    )
    return np.concatenate(
        [(some @ centres.T - halves).argmax(axis=1) for some in slices]
    ).astype(np.int32)


def k_means(
    sample: np.ndarray, count: int, seed: int = 0, steps: int = 8
) -> np.ndarray:
    """At most ``count`` centres after a few of Lloyd's steps: enough for cells that only serve to save work."""
    centres = np.random.default_rng(abs(seed)).permutation(np.unique(sample, axis=0))[
        :count
    ]
    for _ in range(steps):
        homes = nearest_centroids(sample, centres)
        members = np.bincount(homes)
        centres = np.column_stack(
            [np.bincount(homes, column)[members > 0] for column in sample.T]
        )
        centres /= members[members > 0, None]
    return centres


def count_lower_scores(
    queries: np.ndarray, items: np.ndarray, marks: pa.ListArray
) -> np.ndarray:
    """For each query, how many items score below each of its ``low, high`` marks, summed; between counts half.

    The items are taken in blocks from the longest down. A mark beyond the reach of all that are left is
    decided against them at once, and a query whose marks are all decided is not scored any further.
    """
    low, high = (bound.to_numpy() for bound in marks.flatten().flatten())
    owners = np.repeat(np.arange(len(queries)), marks.value_lengths().to_numpy())
    lengths = _lengths(items)
    query_lengths = _lengths(queries)
    beaten = np.zeros(len(queries))
    longest_first, start = np.argsort(-lengths), 0
    while start < len(items) and len(owners):
        reach = (
            query_lengths[owners]
            * lengths[longest_first[start]]
            * (1 + ROUNDING_TOLERANCE)
        )
        beaten += (len(items) - start) * np.bincount(
            owners[low > reach], minlength=len(queries)
        )
        undecided = (low <= reach) & (high >= -reach)
        owners = owners[undecided]
        low = low[undecided]
        high = high[undecided]

        stop = start + min(max(_FIRST_ITEMS, start), _MOST_ITEMS)
        wins = _count_in_block(
            queries, items[longest_first[start:stop]], owners, low, high
        )
        beaten = beaten + np.bincount(owners, wins, len(queries))
        start = stop
    return beaten


def _count_in_block(
    queries: np.ndarray,
    block: np.ndarray,
    owners: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Each mark's wins over one block of items, by a binary search that all marks of some queries make in step."""
    rows, firsts, own_row = np.unique(owners, return_index=True, return_inverse=True)
    bounds = np.stack([low, np.nextafter(high, np.inf)])
    wins = np.zeros(len(owners))
    width = len(block)
    cuts = [*firsts[::_QUERIES_PER_SORT], len(owners)]
    for first_row, own in zip(
        range(0, len(rows), _QUERIES_PER_SORT), map(slice, cuts, cuts[1:])
    ):
        scores = queries[rows[first_row : first_row + _QUERIES_PER_SORT]] @ block.T
        scores.sort(axis=1)
        below = np.zeros(bounds[:, own].shape, np.int64)
        before = (own_row[own] - first_row) * width - 1
        for bit in reversed(range(width.bit_length())):
            tried = np.minimum(below + (1 << bit), width)
            below = np.where(scores.take(before + tried) < bounds[:, own], tried, below)
        wins[own] = below.sum(axis=0) / 2
    return wins


def normal_equations(
    vectors: np.ndarray, picks: np.ndarray, boosts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """For consecutive groups of the given sizes, ``[Σ boost·y·yᵀ | Σ (1 + boost)·y]`` over ``y = vectors[pick]``."""
    rank = vectors.shape[1]
    starts = np.cumsum(sizes) - sizes
    equations = np.empty((len(sizes), rank, rank + 1))
    for size in np.unique(sizes):
        alike = np.flatnonzero(sizes == size)
        for groups in np.array_split(
            alike, 1 + len(alike) * int(size) * rank // MAX_BATCH_ELEMENTS
        ):
            members = starts[groups, None] + np.arange(size)
            y = vectors[picks[members]]
            boosted = y * boosts[members][:, :, None]
            equations[groups, :, :rank] = boosted.transpose(0, 2, 1) @ y
            equations[groups, :, rank] = (y + boosted).sum(axis=1)
    return equations


def pack_equations(equations: np.ndarray) -> np.ndarray:
    """Each ``[A | b]`` as one row, without the numbers below the diagonal of the symmetric ``A``."""
    down, across = np.triu_indices(equations.shape[1], m=equations.shape[2])
    return equations[:, down, across]


def unpack_equations(folded: np.ndarray, rank: int) -> np.ndarray:
    """The reverse of ``fold_equations``."""
    down, across = np.triu_indices(rank, m=rank + 1)
    squares = np.empty((len(folded), rank + 1, rank + 1))
    squares[:, down, across] = squares[:, across, down] = folded
    return squares[:, :rank]


def solve_equations(
    equations: np.ndarray, gram: np.ndarray, ridges: np.ndarray
) -> np.ndarray:
    """Solve each ``[A | b]`` for ``(gram + A + ridge·I)·x = b``."""
    left = equations[:, :, :-1] + gram + ridges[:, None, None] * np.eye(len(gram))
    try:
        return np.linalg.solve(left, equations[:, :, -1:])[:, :, 0]
    except np.linalg.LinAlgError:
        # Without regularization a system can have many solutions; take the shortest.
        return (np.linalg.pinv(left) @ equations[:, :, -1:])[:, :, 0]
