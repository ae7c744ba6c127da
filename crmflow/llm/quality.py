"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping heuristic labelling functions vote on each document, and a label model combines their
votes. Its posterior probabilities are the soft labels for a logistic regression on hashed word
features, which then scores all documents. The classifier does not use the votes as features, so it
generalizes to low-quality text that only resembles what the heuristics flag.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, sqrt, try_divide, when, xxhash64

from crmflow.llm.arrays import Words, to_list_array, sum_segments
from crmflow.llm.frames import uniform_hash
from crmflow.llm.tasks import map_texts
from crmflow.llm.text_features import (
    FEATURE_BITS,
    MEASURES,
    measure_texts,
    extract_word_features,
)
from crmflow.llm.weak_labels import LabelModel, fit_label_model, logistic

# Maps the ``MEASURES`` struct and the text to named votes: true, false, or null to abstain.
Labellers = Callable[[Column, Column], Mapping[str, Column]]

_NUM_FEATURES = 1 << FEATURE_BITS
# Added to the word count to smooth frequencies, so very short texts provide only weak evidence.
_DAMPING_WORDS = 8
_EXAMPLES_PER_SHARD = 2500
_TRAINING_STEPS = 120
_RIDGE = 1e-6
_BIAS_FEATURE = 0.3


def prose_labellers(measures: Column, _text: Column) -> dict[str, Column]:
    """Return heuristic votes that detect prose in space-delimited languages.

    Each heuristic abstains on texts that are too short for its ratio to be reliable.
    """

    def vote_on_ratio(
        numerator: str, denominator: str, low: float, high: float, min_words: int
    ) -> Column:
        ratio = try_divide(measures[numerator], measures[denominator])
        return when(measures["words"] >= min_words, ratio.between(low, high))

    is_varied = measures["distinct_words"] >= 2.5 * sqrt(measures["words"])
    return {
        "mostly_letters": vote_on_ratio("letters", "characters", 0.75, 1, min_words=5),
        "few_symbols": vote_on_ratio("symbols", "characters", 0, 0.12, min_words=10),
        "few_capitals": vote_on_ratio("capitals", "letters", 0, 0.5, min_words=3),
        "little_clutter": vote_on_ratio(
            "cluttered_words", "words", 0, 0.25, min_words=3
        ),
        "words_have_letters": vote_on_ratio(
            "lettered_words", "words", 0.75, 1, min_words=5
        ),
        "usual_word_length": vote_on_ratio("characters", "words", 3, 12, min_words=10),
        "has_short_words": vote_on_ratio(
            "short_words", "words", 0.15, 0.9, min_words=20
        ),
        "has_sentences": vote_on_ratio(
            "sentence_ends", "words", 0.01, 0.4, min_words=40
        ),
        "no_stutter": vote_on_ratio("repeated_words", "words", 0, 0.3, min_words=5),
        "no_dominant_word": vote_on_ratio(
            "top_word_count", "words", 0, 0.25, min_words=20
        ),
        "varied_words": when(measures["words"] >= 20, is_varied),
    }


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the logistic regression trained on its posteriors."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def fit_quality_model(
    docs: DataFrame,
    labellers: Labellers = prose_labellers,
    max_examples: int = 20_000,
    text_column: str = "text",
) -> QualityModel:
    """Fit the label model on all documents and the classifier on about ``max_examples`` of them.

    Texts are sampled by hash and deduplicated, then split into shards that are fitted in parallel
    and whose weights are averaged. Null and blank texts are ignored. With no training examples,
    the model predicts the prior probability that a document is good.
    """
    spark = docs.sparkSession
    texts = docs.select(col(text_column).alias("text"))
    measures_schema = ", ".join(f"{name} long" for name in MEASURES)
    measures = map_texts(spark, "text", measure_texts, measures_schema).alias(
        "measures"
    )
    votes = labellers(col("measures"), col("text"))
    label_model = fit_label_model(
        texts.select("text", measures).filter("measures.words > 0"), votes
    )

    sample_fraction = min(1.0, max_examples / max(label_model.rows_seen, 1))
    num_shards = max(
        1, math.ceil(min(label_model.rows_seen, max_examples) / _EXAMPLES_PER_SHARD)
    )
    example_schema = (
        f"measures struct<{measures_schema}>, slots array<int>, values array<float>"
    )
    shard_models = (
        texts.filter(uniform_hash("text") < sample_fraction)
        .distinct()
        .select(
            "text",
            map_texts(spark, "text", _extract_features, example_schema).alias(
                "example"
            ),
        )
        .select("text", "example.*")
        .filter("measures.words > 0")
        .withColumns({"label": label_model.posterior(votes), "at": xxhash64("text")})
        .select("slots", "values", "label", "at")
        .withColumn("shard", pmod("at", lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(_fit_shard, "shard int, weights array<double>")
        .toArrow()
        .sort_by("shard")
    )
    if not shard_models.num_rows:
        prior_log_odds = math.log(label_model.good_share / (1 - label_model.good_share))
        return QualityModel(label_model, np.zeros(_NUM_FEATURES), prior_log_odds)
    weights = np.mean(
        [shard.values.to_numpy() for shard in shard_models["weights"]], axis=0
    )
    return QualityModel(label_model, weights[:-1], float(weights[-1] * _BIAS_FEATURE))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``quality_score`` in [0, 1] and a ``keep`` flag for scores of at least ``min_score``.

    Long texts are not truncated. Null or blank texts score 0. Identical texts get the same score,
    and duplicate rows are preserved. Existing columns with either output name are overwritten and
    all others pass through. Empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.StringArray) -> pa.Array:
        words = Words.of(texts)
        word_scores = broadcast_model.value.weights.take(
            extract_word_features(words)
        ).sum(axis=0)
        mean_scores = sum_segments(word_scores, words.offsets, float) / (
            words.counts + _DAMPING_WORDS
        )
        return pa.array(
            logistic(mean_scores + broadcast_model.value.bias).round(6)
            * (words.counts > 0)
        )

    scores = map_texts(docs.sparkSession, text_column, score_batch, "double")
    scored_df = docs.withColumn("quality_score", scores)
    return scored_df.withColumn("keep", col("quality_score") >= min_score)


def _extract_features(texts: pa.StringArray) -> pa.StructArray:
    """Return each text's measures, sparse feature indices and smoothed feature frequencies."""
    words = Words.of(texts)
    keys, counts = np.unique(
        words.owners << FEATURE_BITS | extract_word_features(words), return_counts=True
    )
    text_indices = keys >> FEATURE_BITS
    offsets = text_indices.searchsorted(np.arange(len(texts) + 1))
    feature_indices = to_list_array((keys % _NUM_FEATURES).astype(np.int32), offsets)
    values = to_list_array(
        (counts / (words.counts[text_indices] + _DAMPING_WORDS)).astype(np.float32),
        offsets,
    )
    return pa.StructArray.from_arrays(
        [measure_texts(texts), feature_indices, values], ["measures", "slots", "values"]
    )


def _fit_shard(examples: pa.Table) -> pa.Table:
    """Fit a soft-label logistic regression with Nesterov momentum. The last weight is the bias."""
    examples = examples.sort_by("at")
    index_lists = examples["slots"].combine_chunks()
    labels = examples["label"].to_numpy()
    feature_indices = index_lists.values.to_numpy().astype(np.intp)
    offsets = index_lists.offsets.to_numpy()
    values = examples["values"].combine_chunks().values.to_numpy().astype(float)
    # The loss curvature is bounded by a quarter of the feature vectors' mean squared norm.
    step_size = 4 / (values @ values / len(labels) + _BIAS_FEATURE**2)
    weights = lookahead = np.zeros(_NUM_FEATURES + 1)
    for iteration in range(_TRAINING_STEPS):
        log_odds = (
            sum_segments(lookahead.take(feature_indices) * values, offsets, float)
            + lookahead[-1] * _BIAS_FEATURE
        )
        errors = (logistic(log_odds) - labels) / len(labels)
        gradient = np.bincount(
            feature_indices, errors.repeat(np.diff(offsets)) * values, _NUM_FEATURES + 1
        )
        gradient[-1] = errors.sum() * _BIAS_FEATURE
        prev_weights = weights
        weights = lookahead - step_size * (gradient + _RIDGE * lookahead)
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return pa.table({"shard": examples["shard"][:1], "weights": [weights]})
