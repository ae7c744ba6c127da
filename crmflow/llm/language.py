"""Language identification with string kernels.

The blended spectrum presence kernel counts the character n-grams, up to a maximum length, shared
by two texts, normalized by the geometric mean of their distinct n-gram counts. The Nystroem method
approximates it using kernel values against a few landmark texts, and a one-vs-rest ridge
regression is trained on those features for each language.

N-grams are hashed into a fixed number of features to bound the model size. A batch of texts is a
binary presence matrix, and its kernel values are its product with the landmarks' presence matrix.
For inference, the product of the landmark matrix and the regression coefficients is precomputed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, posexplode, xxhash64

from crmflow.llm.arrays import to_list_array, lengths_to_offsets, sorted_distinct
from crmflow.llm.frames import uniform_hash, with_struct_fields, working_tables
from crmflow.llm.tasks import map_texts, iter_text_slices, sanitize_text
from crmflow.operators.versions import top_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXT_BATCH_SIZE = 64
_FEATURE_BATCH_SIZE = 4096
_CHARACTERS_AT_ONCE = 1 << 18
_TRAINING_TASKS = 32


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a weight matrix of shape (n-gram features, languages)."""

    languages: Sequence[str]
    longest_gram: int
    weights: np.ndarray


def fit_language_model(
    examples: DataFrame,
    max_ngram_length: int = 4,
    landmarks: int = 512,
    l2_penalty: float = 0.01,
    max_examples_per_language: int = 4000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a sample of about ``max_examples_per_language`` full texts per language.

    Examples are sampled by text hash and deduplicated. Landmarks are selected from the sample, with
    the same number per language. Rows with a null language or no letters are ignored; if no rows
    remain, the model has no languages.
    """
    spark = examples.sparkSession
    labelled_df = examples.select(
        sanitize_text(text_column).alias("text"),
        col(language_column).cast("string").alias("lang"),
    ).filter("lang IS NOT NULL")
    counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} holds more than {MAX_LANGUAGES} different values"
        )
    sample_fractions = map_from_arrays(
        lit([language for language, _ in counts]).cast("array<string>"),
        lit([max_examples_per_language / count for _, count in counts]).cast(
            "array<double>"
        ),
    )
    sampled_df = labelled_df.filter(
        uniform_hash("text") < sample_fractions[col("lang")]
    )

    with working_tables(spark) as store:
        train_df = store(sampled_df.filter(col("text").rlike(r"\p{L}")).distinct())
        landmarks_per_language = max(1, landmarks // max(1, len(counts)))
        landmarks_df = top_per_key(
            train_df,
            ["lang"],
            [xxhash64(lit(1), "text")],
            landmarks_per_language,
            "place",
        )
        ngrams = map_texts(
            spark,
            "text",
            partial(_build_ngram_lists, longest=max_ngram_length),
            "array<int>",
        )
        landmark_table = landmarks_df.select(
            "lang", "place", ngrams.alias("grams")
        ).toArrow()
        if not landmark_table.num_rows:
            return LanguageModel(
                (), max_ngram_length, np.zeros((_NUM_FEATURES, 0), np.float32)
            )
        landmark_table = landmark_table.sort_by(
            [("lang", "ascending"), ("place", "ascending")]
        )
        languages = landmark_table["lang"].unique().to_pylist()
        kernel = LandmarkKernel(
            [ngrams.values.to_numpy() for ngrams in landmark_table["grams"]]
        )
        gram_matrix, moments = _compute_normal_equations(
            train_df, kernel, languages, max_ngram_length
        )

    # Nystroem features are kernel values times the inverse square root of the landmark kernel.
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.among_landmarks())
    above_tolerance = eigenvalues > 1e-8 * eigenvalues[-1]
    inv_sqrt = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    regularised = inv_sqrt.T @ gram_matrix @ inv_sqrt + l2_penalty * np.eye(
        inv_sqrt.shape[1]
    )
    coefficients = inv_sqrt @ np.linalg.solve(regularised, inv_sqrt.T @ moments)
    return LanguageModel(
        tuple(languages), max_ngram_length, kernel.folded(coefficients)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its ``score``.

    The score is that language's share of the positive regression outputs across all languages.
    Prediction uses the full text and no other column. Null texts and texts without letters get
    ``und`` and 0, as do all texts if the model has no languages. Ties go to the language that sorts
    first. Duplicate rows are preserved. Existing columns with either output name are overwritten
    and all others pass through. Empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predictions = map_texts(
        docs.sparkSession,
        text_column,
        lambda texts: _predict(texts.to_pylist(), broadcast_model.value),
        "lang_pred string, score double",
        max_rows=_TEXT_BATCH_SIZE,
    )
    return with_struct_fields(docs, predictions)


def hash_ngrams(text: str, longest: int) -> np.ndarray:
    """Return the sorted, distinct n-gram feature indices of the lowercased, space-padded text."""
    padded = f" {text.lower()} "
    indices = np.zeros(0, np.uint32)
    for start in range(0, len(padded), _CHARACTERS_AT_ONCE):
        window = padded[start : start + _CHARACTERS_AT_ONCE + longest - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        index_chunks = [indices]
        for offset in range(min(longest, len(code_points))):
            hashes = hashes[:-1]
            hashes = ((hashes ^ hashes >> 15) + code_points[offset:]) * _HASH_MULTIPLIER
            index_chunks.append(hashes >> (32 - _FEATURE_BITS))
        indices = sorted_distinct(np.concatenate(index_chunks))
    return indices.view(np.int32)


class LandmarkKernel:
    """String kernel between texts and landmarks, backed by a bit-packed presence matrix."""

    def __init__(self, landmarks: Sequence[np.ndarray]) -> None:
        self._norms = _norms(landmarks)
        self._bits = np.zeros((_NUM_FEATURES, (len(landmarks) + 7) // 8), np.uint8)
        for i, indices in enumerate(landmarks):
            self._bits[indices, i // 8] |= 128 >> i % 8

    def values(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the (texts, landmarks) kernel matrix for texts encoded by ``hash_ngrams``."""
        return _multiply_presence_matrix(texts, self._rows) / np.outer(
            _norms(texts), self._norms
        )

    def among_landmarks(self) -> np.ndarray:
        """Return the pairwise kernel matrix of the landmarks."""
        overlaps = sum(rows.T @ rows for _, rows in self._used_rows())
        return overlaps / np.outer(self._norms, self._norms)

    def folded(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients into equivalent per-feature weights."""
        weights = np.zeros((_NUM_FEATURES, coefficients.shape[1]), np.float32)
        for indices, rows in self._used_rows():
            weights[indices] = rows @ (coefficients / self._norms[:, None])
        return weights

    def _rows(self, indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            self._bits[indices], axis=1, count=len(self._norms)
        ).astype(np.float32)

    def _used_rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        active_indices = np.flatnonzero(self._bits.any(axis=1))
        for start in range(0, len(active_indices), _FEATURE_BATCH_SIZE):
            indices = active_indices[start : start + _FEATURE_BATCH_SIZE]
            yield indices, self._rows(indices)


def _compute_normal_equations(
    train_df: DataFrame, kernel: LandmarkKernel, languages: list[str], longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``K.T @ K`` and ``K.T @ Y`` for the sample's kernel rows K and one-hot labels Y."""
    broadcast_kernel = train_df.sparkSession.sparkContext.broadcast(kernel)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            slices = iter_text_slices(batch["text"], max_rows=4 * _TEXT_BATCH_SIZE)
            ngrams = (
                [hash_ngrams(text, longest) for text in chunk.to_pylist()]
                for chunk in slices
            )
            kernel_rows = np.vstack(
                [broadcast_kernel.value.values(chunk) for chunk in ngrams]
            )
            # Normalize rows so that short texts, whose kernel values are small, still affect the fit.
            kernel_rows /= np.sqrt(np.square(kernel_rows).mean(axis=1, keepdims=True))
            targets = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
                languages
            )
            batch_sums = kernel_rows.T @ np.hstack([kernel_rows, targets])
            sums = batch_sums if sums is None else sums + batch_sums
        if sums is not None:
            yield pa.record_batch({"row": np.arange(len(sums)), "sums": list(sums)})

    matrix_entries = (
        train_df.coalesce(_TRAINING_TASKS)
        .mapInArrow(aggregate_partition, "row long, sums array<double>")
        .select("row", posexplode("sums"))
        .groupBy("row", "pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .sort_by([("row", "ascending"), ("pos", "ascending")])
    )
    broadcast_kernel.unpersist()
    totals = (
        matrix_entries["total"]
        .to_numpy()
        .reshape(matrix_entries["row"][-1].as_py() + 1, -1)
    )
    return totals[:, : len(totals)], totals[:, len(totals) :]


def _predict(texts: list[str], model: LanguageModel) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    valid_rows = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
    if valid_rows and model.languages:
        ngrams = [hash_ngrams(texts[i], model.longest_gram) for i in valid_rows]
        # Skip dividing by the text's norm: it affects neither the argmax nor the normalized score.
        raw_scores = _multiply_presence_matrix(
            ngrams, lambda indices: model.weights[indices].astype(float)
        )
        clipped_scores = np.maximum(raw_scores, 1e-12)
        labels[valid_rows] = np.array(model.languages, object)[
            raw_scores.argmax(axis=1)
        ]
        scores[valid_rows] = (
            clipped_scores.max(axis=1) / clipped_scores.sum(axis=1)
        ).round(6)
    return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _multiply_presence_matrix(
    texts: Sequence[np.ndarray], get_rows: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Multiply the texts' presence matrix by the ``get_rows`` matrix, over active features only."""
    is_active = np.zeros(_NUM_FEATURES, bool)
    is_active[np.concatenate(texts)] = True
    active_indices = np.flatnonzero(is_active)
    index_map = np.empty(_NUM_FEATURES, np.intp)
    index_map[active_indices] = np.arange(len(active_indices))
    presence = np.zeros((len(texts), len(active_indices)), np.uint8)
    for row, indices in zip(presence, texts, strict=True):
        row[index_map.take(indices)] = 1
    product = 0
    for start in range(0, len(active_indices), _FEATURE_BATCH_SIZE):
        batch_slice = slice(start, start + _FEATURE_BATCH_SIZE)
        rows = get_rows(active_indices[batch_slice])
        product = product + presence[:, batch_slice].astype(rows.dtype) @ rows
    return product


def _build_ngram_lists(texts: pa.StringArray, longest: int) -> pa.ListArray:
    ngrams = [hash_ngrams(text, longest) for text in texts.to_pylist()]
    return to_list_array(
        np.concatenate(ngrams), lengths_to_offsets([len(indices) for indices in ngrams])
    )


def _norms(texts: Sequence[np.ndarray]) -> np.ndarray:
    return np.sqrt([len(indices) for indices in texts])
