"""Latent semantic analysis of TF-IDF passage vectors, fitted on the full corpus using randomised SVD."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pairplay.llm.batches import (
    Batches,
    lengths_to_offsets,
    sum_over_partitions,
    slice_by_text_size,
)
from pairplay.llm.passages import N_TERM_BUCKETS, Sparse, split_passages

_OVERSAMPLING = 16

# A term is selected if its weight in any query is at least this fraction of that query's RMS term weight.
_MIN_RELATIVE_WEIGHT = 0.7


class CorpusStatistics(NamedTuple):
    """Per-term IDF over passages, the passage count, and the typical L2 norm of a TF-IDF row."""

    idf: np.ndarray
    n_passages: int
    typical_norm: float


class QueryBlock(NamedTuple):
    """Queries sharing a latent space: rows from ``normalise_rows`` and the column map from ``select_term_columns``."""

    rows: Sparse
    columns: np.ndarray

    def probe_shape(self, rank: int) -> tuple[int, int]:
        n_columns = int(self.columns.max()) + 1
        return n_columns, min(rank + _OVERSAMPLING, n_columns)

    def space_bytes(self, rank: int) -> int:
        """Return the maximum bytes broadcast to fit or search: the column map plus a vector per column and query."""
        n_columns, n_probes = self.probe_shape(rank)
        return self.columns.nbytes + 4 * n_probes * (n_columns + self.rows.height)


def compute_corpus_statistics(texts: DataFrame, width: int) -> CorpusStatistics:
    """Compute corpus statistics from the number of passages containing each term."""

    def count_frequencies(batches: Batches) -> np.ndarray:
        totals = np.zeros(N_TERM_BUCKETS + 1, np.int64)
        for counts in _term_counts(batches, width):
            np.add.at(totals, counts.columns, 1)
            totals[N_TERM_BUCKETS] += counts.height
        return totals

    totals = sum_over_partitions(
        texts.select("text"), count_frequencies, (N_TERM_BUCKETS + 1,)
    )
    frequencies = totals[:N_TERM_BUCKETS]
    n_passages = int(totals[N_TERM_BUCKETS])
    idf = 1 + np.log((1 + n_passages) / (1 + frequencies))
    idf[0] = 0
    return CorpusStatistics(
        idf.astype(np.float32),
        n_passages,
        float(np.sqrt(frequencies @ idf**2 / max(n_passages, 1))),
    )


def tf_idf(counts: Sparse, idf: np.ndarray) -> Sparse:
    """Convert term counts to TF-IDF weights using logarithmic term frequency."""
    return counts._replace(
        values=(1 + np.log(counts.values.astype(np.float32))) * idf.take(counts.columns)
    )


def select_term_columns(queries: Sparse) -> np.ndarray:
    """Map terms with significant weight in any TF-IDF query to column indices, and all other terms to -1.

    Excluded terms, mostly stop words and words absent from all queries, contribute to a passage's norm
    but have little effect on its dot product with a query.
    """
    rms_weights = queries.row_norms() / np.sqrt(
        np.bincount(queries.rows, queries.values > 0)
    )
    is_selected = np.zeros(N_TERM_BUCKETS, bool)
    is_selected[
        queries.columns[
            queries.values >= _MIN_RELATIVE_WEIGHT * rms_weights[queries.rows]
        ]
    ] = True
    return np.where(is_selected, np.cumsum(is_selected) - 1, -1).astype(np.int32)


def normalise_rows(weights: Sparse, column_map: np.ndarray) -> Sparse:
    """L2-normalise TF-IDF rows, then keep only the selected columns."""
    mapped_columns = column_map.take(weights.columns)
    selected = np.flatnonzero(mapped_columns >= 0)
    rows = weights.rows[selected]
    return Sparse(
        rows,
        mapped_columns[selected],
        weights.values[selected] / weights.row_norms()[rows],
        weights.height,
    )


def randomised_svd(
    texts: DataFrame,
    blocks: Sequence[QueryBlock],
    statistics: CorpusStatistics,
    *,
    width: int,
    rank: int,
    power_iterations: int = 0,
    seed: int = 0,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the top singular values and right singular vectors of each block's queries stacked with all passages.

    The normalised query rows get the same total weight as the corpus rows, so a large corpus cannot
    dominate them. Tasks accumulate ``A'A P``, where A is the stacked matrix and P is a random matrix, and the
    factors are derived from that sum alone (Halko, Martinsson and Tropp, 2011, section 5.4). All blocks
    share one pass over the corpus, plus one pass per power iteration.
    """
    products = [
        np.random.default_rng(seed).standard_normal(block.probe_shape(rank))
        for block in blocks
    ]
    for _ in range(1 + power_iterations):
        probes = [
            np.ascontiguousarray(np.linalg.qr(product).Q, np.float32)
            for product in products
        ]
        products = _corpus_gram_products(
            texts, statistics.idf, [block.columns for block in blocks], probes, width
        )
        for product, block, block_probes in zip(products, blocks, probes, strict=True):
            product /= max(statistics.n_passages, 1)
            product += _gram_product(block.rows, block_probes) / block.rows.height
    return [
        _svd_factors(block_probes, product, rank)
        for block_probes, product in zip(probes, products, strict=True)
    ]


def _svd_factors(
    probes: np.ndarray, product: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    core = probes.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    mask = values > 1e-5 * values[-1]
    basis, singular_values, _ = np.linalg.svd(
        product @ (vectors[:, mask] / np.sqrt(values[mask])), full_matrices=False
    )
    return singular_values[:rank], np.ascontiguousarray(basis[:, :rank], np.float32)


def _corpus_gram_products(
    texts: DataFrame,
    idf: np.ndarray,
    column_maps: list[np.ndarray],
    probes: list[np.ndarray],
    width: int,
) -> list[np.ndarray]:
    inputs_bc = texts.sparkSession.sparkContext.broadcast((idf, column_maps, probes))
    n_values = sum(block_probes.size for block_probes in probes)

    def sum_gram_products(batches: Batches) -> np.ndarray:
        idf, column_maps, probes = inputs_bc.value
        totals = np.zeros(n_values)
        for counts in _term_counts(batches, width):
            weights = tf_idf(counts, idf)
            for acc, column_map, block_probes in zip(
                _unflatten_like(totals, probes), column_maps, probes, strict=True
            ):
                acc += _gram_product(normalise_rows(weights, column_map), block_probes)
        return totals

    totals = sum_over_partitions(texts.select("text"), sum_gram_products, (n_values,))
    inputs_bc.unpersist()
    return _unflatten_like(totals, probes)


def _unflatten_like(values: np.ndarray, matrices: list[np.ndarray]) -> list[np.ndarray]:
    """Split a flat array into consecutive views with the same shapes as ``matrices``."""
    chunks = np.split(
        values, lengths_to_offsets([matrix.size for matrix in matrices])[1:-1]
    )
    return [
        chunk.reshape(matrix.shape)
        for chunk, matrix in zip(chunks, matrices, strict=True)
    ]


def _gram_product(rows: Sparse, probes: np.ndarray) -> np.ndarray:
    return rows.transposed(len(probes)).times(rows.times(probes))


def _term_counts(batches: Batches, width: int) -> Iterator[Sparse]:
    for batch in slice_by_text_size(batches):
        for passages in split_passages(batch["text"], width):
            yield passages.term_counts()
