"""A weak supervision label model that estimates labeller accuracy from agreement alone.

Each heuristic labeller votes good or bad on a row, or abstains. Votes are conditionally independent
given the row's latent class. There is one good class and several bad classes, since rules that
detect one type of bad row fire together and miss the other types.

Spark counts each vote pattern across the whole table. Expectation-maximisation (EM) then runs on
those counts, of which there are at most ``3 ** n`` for ``n`` labellers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, lit, sequence, when, zip_with

MAX_LABELLERS = 12

# Pseudocounts of (negative, positive) votes for the good class and for each bad class.
# They regularise the estimates when the table is tiny or has no bad rows.
_PRIOR_ON_GOOD = (0.5, 20.0)
_PRIOR_ON_BAD = (0.5, 0.5)
_PRIOR_GOOD_ROWS, _PRIOR_BAD_ROWS = 3.0, 1.0
_MAX_STEPS = 300
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Class priors and each labeller's negative vote rate per class. Class 0 is the good class."""

    labellers: Sequence[str]
    shares: np.ndarray
    objections: np.ndarray
    rows_seen: int

    @property
    def good_share(self) -> float:
        """The estimated fraction of good rows."""
        return float(self.shares[0])

    def accuracies(self) -> dict[str, tuple[float, float]]:
        """Return each labeller's accuracy on good rows and on bad rows, excluding abstentions."""
        bad_accuracy = np.average(self.objections[1:], axis=0, weights=self.shares[1:])
        accuracy_pairs = zip(
            (1 - self.objections[0]).tolist(), bad_accuracy.tolist(), strict=True
        )
        return dict(zip(self.labellers, accuracy_pairs, strict=True))

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        vote_array = array(*[votes[name] for name in self.labellers])
        class_priors = lit(self.shares)
        negative_rates = array(*map(lit, self.objections))

        def vote_likelihood(vote: Column, negative_rate: Column) -> Column:
            return (
                when(vote, 1 - negative_rate).when(~vote, negative_rate).otherwise(1.0)
            )

        def joint_probability(class_id: Column) -> Column:
            likelihoods = zip_with(
                vote_array, negative_rates[class_id], vote_likelihood
            )
            return aggregate(
                likelihoods, class_priors[class_id], lambda acc, x: acc * x
            )

        class_ids = sequence(lit(0), lit(len(self.shares) - 1))
        marginal = aggregate(
            class_ids, lit(0.0), lambda acc, x: acc + joint_probability(x)
        )
        return joint_probability(lit(0)) / marginal


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Fit the model on all rows. A vote is true for good, false for bad and null to abstain."""
    if not 0 < len(votes) <= MAX_LABELLERS:
        raise ValueError(f"Between 1 and {MAX_LABELLERS} labellers are needed")
    encoded_votes = [
        when(vote, 1).when(~vote, -1).otherwise(0) for vote in votes.values()
    ]
    histogram = sorted(
        df.groupBy(array(*encoded_votes).alias("pattern")).count().collect()
    )
    patterns = np.array([pattern for pattern, _ in histogram]).reshape(
        len(histogram), len(votes)
    )
    counts = np.array([count for _, count in histogram], float)[:, None]
    positives = (patterns > 0).astype(float)
    negatives = (patterns < 0).astype(float)
    vote_pseudocounts = np.array([_PRIOR_ON_GOOD] + [_PRIOR_ON_BAD] * len(votes))
    negative_prior = vote_pseudocounts[:, :1]
    positive_prior = vote_pseudocounts[:, 1:]
    class_pseudocounts = np.array(
        [_PRIOR_GOOD_ROWS] + [_PRIOR_BAD_ROWS / len(votes)] * len(votes)
    )

    # Initialise EM with one bad class per labeller, assuming that a single negative vote is
    # probably noise and two are probably not.
    p_good = logistic(4 * (1.5 - negatives.sum(axis=1, keepdims=True)))
    posteriors = np.hstack(
        [p_good, (1 - p_good) * _normalize_weights(negatives + 1e-3)]
    )
    for _ in range(_MAX_STEPS):
        expected_counts = (counts * posteriors).T
        class_priors = _normalize_weights(
            expected_counts.sum(axis=1) + class_pseudocounts
        )
        negative_counts = expected_counts @ negatives + negative_prior
        negative_rates = negative_counts / (
            negative_counts + expected_counts @ positives + positive_prior
        )
        log_likelihoods = (
            negatives @ np.log(negative_rates).T
            + positives @ np.log1p(-negative_rates).T
        )
        previous = posteriors
        posteriors = _normalize_weights(class_priors * np.exp(log_likelihoods))
        if np.abs(posteriors - previous).max(initial=0) < _TOLERANCE:
            break
    return LabelModel(
        tuple(votes), class_priors, negative_rates, rows_seen=int(counts.sum())
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
