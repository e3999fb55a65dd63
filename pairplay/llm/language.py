"""Language identification by kernel ridge regression on a string kernel.

The kernel of two texts is the number of character n-grams, of all lengths up to a limit, that occur in
both, normalised so that a text has 1 with itself: the blended-spectrum presence kernel of Ionescu,
Popescu and Cahill (2014). Each language is regressed against the rest on the kernels with a few landmark
texts, which is the Nyström approximation (Williams and Seeger, 2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from pairplay.llm.batches import Batches, sum_over_partitions
from pairplay.session import create_small_df
from pairplay.sources.scratch import short_lived_stages, stage

UNDETERMINED = "und"

# An n-gram is known by the top bits of a multiplicative hash.
_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MATMUL_BATCH_SIZE = 16
_CHARS_PER_BATCH = 1 << 15

# A text with far more distinct n-grams than the landmarks is unlike all of them, whatever its language.
_NGRAMS_PER_WINDOW = 1 << 13


@dataclass(frozen=True)
class Settings:
    """``sample_size`` bounds the labelled texts that are learned from. They and the landmarks are shared
    equally among the languages, so a rare language is not crowded out."""

    longest_gram: int = 4
    landmarks: int = 512
    sample_size: int = 16_000
    ridge: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Model:
    """``weights`` is the landmarks' n-gram matrix times their coefficients, with a column per language.

    One product with it gives what the kernels with all landmarks, times the coefficients, would give.
    """

    languages: list[str]
    weights: np.ndarray
    longest_gram: int


def fit(docs: DataFrame, settings: Settings = Settings()) -> Model:
    """Learn from the ``text`` and ``lang`` of a seeded sample of the documents; ``doc_id`` only helps to draw it.

    Rows without a language or a letter are left out, and repeated texts count once. With no rows left,
    the model knows no language. More languages than landmarks raise ``ValueError``.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    counts = dict(
        labelled.groupBy("lang").count().limit(settings.landmarks + 1).collect()
    )
    if len(counts) > settings.landmarks:
        raise ValueError(
            f"there are more languages than the {settings.landmarks} landmarks"
        )

    with short_lived_stages(docs.sparkSession):
        sample = stage(_draw_sample(labelled, counts, settings))
        chosen = sample.filter(col("place") * len(counts) <= settings.landmarks).select(
            "lang", "place", "grams"
        )
        chosen = sorted(chosen.collect())
        if not chosen:
            return Model(
                [], np.zeros((_FEATURES, 0), np.float32), settings.longest_gram
            )
        languages = sorted({row.lang for row in chosen})
        landmarks = _to_bit_matrix([row.grams for row in chosen])
        coefficients = _fit_kernel_ridge(sample, landmarks, languages, settings.ridge)

    weights = np.zeros((_FEATURES, len(languages)))
    for landmark, coefficient in zip(landmarks, coefficients, strict=True):
        grams = np.flatnonzero(np.unpackbits(landmark.view(np.uint8)))
        weights[grams] += coefficient / np.sqrt(len(grams))
    return Model(languages, weights.astype(np.float32), settings.longest_gram)


def predict_language(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, judged by the whole ``text`` and nothing else.

    A long text is judged in windows that cover all of it, by the mean of their outputs weighted by length.
    A text that is null or has no letter gets ``und`` and 0, as do all texts if the model knows no language.
    A tie goes to the language that sorts first. Every row stays, and columns of these two names are replaced.
    """
    # The column of ones counts each text's n-grams in the same product.
    shared = docs.sparkSession.sparkContext.broadcast(
        np.vstack([model.weights.T, np.ones(_FEATURES, np.float32)])
    )
    names = np.array([*model.languages, UNDETERMINED], object)
    longest_gram = model.longest_gram

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        totals = np.zeros((len(texts), len(names) - 1))
        lengths = np.zeros(len(texts))
        windows = _iter_windows(texts, longest_gram)
        while len(names) > 1 and (some := list(islice(windows, _MATMUL_BATCH_SIZE))):
            rows, sizes, present = map(np.array, zip(*some, strict=True))
            sums = present.astype(np.float32) @ shared.value.T
            np.add.at(
                totals, rows, sums[:, :-1] / np.sqrt(sums[:, -1:]) * sizes[:, None]
            )
            np.add.at(lengths, rows, sizes)
        best = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if len(judged := np.flatnonzero(lengths)):
            outputs = totals[judged] / lengths[judged, None]
            best[judged], scores[judged] = outputs.argmax(axis=1), outputs.max(axis=1)
        columns = [
            pa.array(names[best], pa.string()),
            pa.array(scores.clip(0, 1).round(4)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # As a generator, the prediction is made once even if a later filter reads it too.
    return docs.drop("lang_pred", "score").select("*", inline(array(predict("text"))))


def filter_identified(
    docs: DataFrame, model: Model, min_score: float = 0.4
) -> DataFrame:
    """The documents whose language is determined with at least ``min_score``, with that language as ``lang``."""
    judged = predict_language(docs.select(struct("*").alias("doc"), "text"), model)
    accepted = judged.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    return accepted.select(
        col("doc").withField("lang", col("lang_pred")).alias("doc")
    ).select("doc.*")


def _draw_sample(
    labelled: DataFrame, counts: dict[str, int], settings: Settings
) -> DataFrame:
    """``lang, grams, place``: each language's quota of distinct n-gram sets, as bits, numbered in random order."""
    quota = max(settings.sample_size // max(len(counts), 1), 1)
    sizes = create_small_df(
        labelled.sparkSession, counts.items(), "lang STRING, n_docs BIGINT"
    )

    @arrow_udf("binary")
    def gram_bits(texts: pa.Array) -> pa.Array:
        packed = [None] * len(texts)
        for row, _, present in _iter_windows(
            texts, settings.longest_gram, full_at=np.inf
        ):
            packed[row] = np.packbits(present).tobytes()
        return pa.array(packed, pa.binary())

    return (
        labelled.join(broadcast(sizes), "lang")
        .filter(
            pmod(xxhash64(lit(settings.seed), "doc_id", "text"), col("n_docs")) < quota
        )
        .filter(col("text").rlike(r"\p{L}"))
        .select("lang", "text")
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy(xxhash64("text"))),
        )
        .filter(col("place") <= quota)
        .repartition(labelled.sparkSession.sparkContext.defaultParallelism, "place")
        .select(
            "lang",
            "place",
            explode(array_compact(array(gram_bits("text")))).alias("grams"),
        )
    )


def _fit_kernel_ridge(
    sample: DataFrame, landmarks: np.ndarray, languages: list[str], ridge: float
) -> np.ndarray:
    """Solve ``(K'K + ridge * L) a = K'Y``: K holds the sample's kernels with the landmarks, and L their own."""
    shared = sample.sparkSession.sparkContext.broadcast(landmarks)
    count = len(landmarks)
    shape = (count, count + len(languages))

    def normal_equations(batches: Batches) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            for part in pa.table(batch).to_batches(max_chunksize=1024):
                kernels = _kernel_matrix(
                    _to_bit_matrix(part["grams"].to_pylist()), shared.value
                )
                targets = np.array(part["lang"].to_pylist(), object)[
                    :, None
                ] == np.array(languages, object)
                total += kernels.T @ np.hstack([kernels, targets])
        return total

    gram, moments = np.hsplit(
        sum_over_partitions(sample, normal_equations, shape), [count]
    )
    shared.unpersist()
    # In the basis that whitens L this is ordinary ridge regression, and landmarks that add nothing drop out.
    values, vectors = np.linalg.eigh(_kernel_matrix(landmarks, landmarks))
    useful = values > 1e-8 * values[-1]
    basis = vectors[:, useful] / np.sqrt(values[useful])
    return basis @ np.linalg.solve(
        basis.T @ gram @ basis + ridge * np.eye(useful.sum()), basis.T @ moments
    )


def _kernel_matrix(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """The normalised kernel of every text with every landmark, from their n-gram bits."""
    common = np.array(
        [
            np.bitwise_count(landmarks & text).sum(axis=1, dtype=np.uint32)
            for text in texts
        ]
    )
    return common / np.sqrt(
        np.outer(
            np.bitwise_count(texts).sum(axis=1), np.bitwise_count(landmarks).sum(axis=1)
        )
    )


def _to_bit_matrix(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint64).reshape(len(packed), -1)


def _iter_windows(
    texts: pa.Array, longest_gram: int, full_at: float = _NGRAMS_PER_WINDOW
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Cover the texts that have a letter: for each window its text's position, its length and which n-grams it has.

    A window grows by whole pieces until it has ``full_at`` distinct n-grams. A short last piece stays with it.
    """
    for row, value in enumerate(texts):
        if not (text := value.as_py()) or not any(map(str.isalpha, text)):
            continue
        text = f" {text.lower()} "
        first = 0
        marks = np.zeros(_FEATURES, bool)
        for start in range(0, len(text), _CHARS_PER_BATCH):
            stop = start + _CHARS_PER_BATCH
            _mark_ngrams(marks, text[start : stop + longest_gram - 1], longest_gram)
            if (
                len(text) - stop >= _CHARS_PER_BATCH
                and np.count_nonzero(marks) >= full_at
            ):
                yield row, stop - first, marks
                first, marks = stop, np.zeros(_FEATURES, bool)
        yield row, len(text) - first, marks


def _mark_ngrams(marks: np.ndarray, piece: str, longest_gram: int) -> None:
    codes = np.frombuffer(piece.encode("utf-32-le"), "<u4").astype(np.uint64)
    hashes = np.full(len(codes) + 1, _MULTIPLIER)
    for shift in range(longest_gram):
        hashes = (hashes[:-1] + codes[shift:]) * _MULTIPLIER
        marks[(hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)] = True
