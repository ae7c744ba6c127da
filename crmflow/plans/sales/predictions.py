"""Predict deal outcomes using features from each deal's first staged row.

To avoid target leakage, later versions supply only the label. Closed deals last updated before
``test_from`` form the training set, later ones form the test set, and the rest are only scored.
"""

import logging
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    max_by,
    min_by,
    percentile_approx,
    struct,
    when,
)

from crmflow.functions import stages
from crmflow.functions.coerce import coerce_number
from crmflow.functions.dates import to_day
from crmflow.operators.nested import with_contact_links
from crmflow.operators.records import filter_keyed
from crmflow.scratch import cached, materialize
from crmflow.sources.inputs import Inputs
from crmflow.sources.staging import STAGING_ARRIVAL_ORDER, read_staging

logger = logging.getLogger(__name__)

TEST_START_DATE = date(2024, 3, 1)

_FEATURE_COLUMNS = ("amount", "dealtype", "pipeline", "description", "associations")
_OUTCOME_COLUMNS = ("dealstage", "days_to_close", "updated_at")
_NUMERIC_FEATURES = ("log_amount", "log_contacts")
# Number of hash buckets for words. Each category in the training set gets its own feature.
_NUM_WORD_FEATURES = 1 << 12
# L2 regularization strength, relative to the weight of a single training example.
_WIN_PRIOR = 2.0
_DAYS_PRIOR = 6.0
# Values outside the outer training set quantiles are treated as data entry errors and clipped.
_QUANTILE_PROBABILITIES = [0.02, 0.5, 0.98]

_CATEGORIES_SQL = """array_distinct(concat(
    array(concat_ws('=', 'type', dealtype), concat_ws('=', 'pipeline', pipeline)),
    transform(coalesce(array_compact(links.type), array()), role -> 'link=' || role)
))"""
_WORDS_SQL = r"array_distinct(regexp_extract_all(lower(nvl(description, '')), r'[\p{L}\p{M}]+', 0))"


def predict_deal_wins(
    spark: SparkSession, input_dir: Inputs, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict each deal's win probability and log the ROC AUC on the test set."""
    is_won = when(stages.is_closed(), stages.is_won())
    deals = _build_labelled_deals(spark, input_dir, is_won, test_from)
    deals = deals.withColumn("label", F.col("outcome").cast("double"))
    (win_rate,) = _filter_training_deals(deals).agg(avg("label")).first()
    if win_rate in (None, 0, 1):
        scored = deals.withColumn(
            "prediction", lit(0.5 if win_rate is None else win_rate)
        )
    else:
        scored = _fit_and_predict(deals, LogisticRegression(), _WIN_PRIOR)
        scored = scored.withColumn("prediction", vector_to_array("probability")[1])

    result = materialize(
        scored.selectExpr(
            "id", "used_for", "outcome AS won", "prediction AS win_chance"
        )
    )
    logger.info(
        "Area under the ROC curve on the test deals: %s", area_under_roc(result)
    )
    return result


def predict_days_to_close(
    spark: SparkSession, input_dir: Inputs, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict each deal's days to close and log the mean absolute error on the test set.

    The linear model is fitted on log-transformed days, so it estimates the median.
    """
    days = coerce_number(F.col("days_to_close"))
    deals = _build_labelled_deals(
        spark, input_dir, when(stages.is_closed() & (days >= 0), days), test_from
    )
    log_days = log1p("outcome")
    _, [(low, median, high)] = _compute_training_quantiles(deals, log_days)
    if low < high:
        labelled = deals.withColumn("label", _clip(log_days, low, high))
        scored = _fit_and_predict(labelled, LinearRegression(), _DAYS_PRIOR)
    else:
        scored = deals.withColumn("prediction", lit(median))

    predicted_days = expm1(_clip(F.col("prediction"), low, high)).alias(
        "predicted_days"
    )
    result = materialize(
        scored.select(
            "id", "used_for", F.col("outcome").alias("actual_days"), predicted_days
        )
    )
    logger.info(
        "Mean absolute error on the test deals: %s days", mean_absolute_error(result)
    )
    return result


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the test ROC AUC of ``predict_deal_wins``, or None unless both classes are present."""
    test_set = predictions.filter("used_for = 'test'").withColumn(
        "label", F.col("won").cast("double")
    )
    if not test_set.agg(F.min("won") < F.max("won")).first()[0]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="win_chance").evaluate(
        test_set
    )


def mean_absolute_error(predictions: DataFrame) -> float | None:
    """Return the test MAE of ``predict_days_to_close`` in days, or None for an empty test set."""
    test_set = predictions.filter("used_for = 'test'")
    return test_set.selectExpr("avg(abs(predicted_days - actual_days))").first()[0]


def _build_labelled_deals(
    spark: SparkSession, input_dir: Inputs, outcome: Column, test_from: date
) -> DataFrame:
    """Return each deal's features, latest ``outcome`` and dataset split (``used_for``)."""
    arrival_order = struct(*STAGING_ARRIVAL_ORDER)
    deals = (
        filter_keyed(read_staging(spark, input_dir))
        .groupBy("id")
        .agg(
            min_by(struct(*_FEATURE_COLUMNS), arrival_order).alias("earliest"),
            max_by(
                struct(*_OUTCOME_COLUMNS), struct("updated_at", arrival_order)
            ).alias("newest"),
        )
        .select("id", "earliest.*", "newest.*")
    )
    split = (
        when(isnull("outcome"), "score")
        .when(to_day("updated_at") >= lit(test_from), "test")
        .otherwise("train")
    )
    return materialize(
        with_contact_links(deals)
        .withColumn("outcome", outcome)
        .withColumn("used_for", split)
        .selectExpr(
            "id",
            "outcome",
            "used_for",
            "ln(amount) AS log_amount",
            "ln(1 + zeroifnull(array_size(array_distinct(links.id)))) AS log_contacts",
            f"{_CATEGORIES_SQL} AS categories",
            f"{_WORDS_SQL} AS words",
        )
    )


def _filter_training_deals(deals: DataFrame) -> DataFrame:
    return deals.filter("used_for = 'train'")


def _compute_training_quantiles(
    deals: DataFrame, *columns: Column | str
) -> tuple[int, list[list[float]]]:
    """Return the training set size and the low, median and high quantiles of each column."""
    # Round the values so that the sketches do not vary with row order.
    sketches = [
        percentile_approx(F.round(col, 1), _QUANTILE_PROBABILITIES) for col in columns
    ]
    count, *quantiles = (
        _filter_training_deals(deals).agg(F.count("*"), *sketches).first()
    )
    return count, [values or [0.0, 0.0, 0.0] for values in quantiles]


def _fit_and_predict(
    deals: DataFrame,
    estimator: LogisticRegression | LinearRegression,
    reg_strength: float,
) -> DataFrame:
    """Fit preprocessing and the estimator on the training set; predict ``label`` for all deals."""
    count, quantiles = _compute_training_quantiles(deals, *_NUMERIC_FEATURES)
    for name, (low, median, high) in zip(_NUMERIC_FEATURES, quantiles, strict=True):
        deals = deals.withColumn(name, _clip(coalesce(name, lit(median)), low, high))
    feature_stages = [
        CountVectorizer(inputCol="categories", outputCol="flags", vocabSize=2**31 - 1),
        HashingTF(
            inputCol="words", outputCol="hashed_words", numFeatures=_NUM_WORD_FEATURES
        ),
        # Normalize so that a description has the weight of one category, regardless of length.
        Normalizer(inputCol="hashed_words", outputCol="wording"),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "flags", "wording"], outputCol="features"
        ),
    ]
    featurized = (
        Pipeline(stages=feature_stages)
        .fit(_filter_training_deals(deals))
        .transform(deals)
    )
    estimator.setParams(regParam=reg_strength / count, standardization=False, tol=1e-4)
    with cached(
        _filter_training_deals(featurized).select("label", "features")
    ) as training_set:
        return estimator.fit(training_set).transform(featurized)


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
