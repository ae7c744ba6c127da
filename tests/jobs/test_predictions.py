import math
import random
import statistics
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from crmflow.plans.sales.predictions import (
    area_under_roc,
    mean_absolute_error,
    predict_days_to_close,
    predict_deal_wins,
)
from crmflow.sources.staging import read_staging
from tests.builders import day, collect_rows, staged, collect_values

PREDICTIONS = [
    (predict_deal_wins, "win_chance"),
    (predict_days_to_close, "predicted_days"),
]


def make_closed_deal(deal_no, version, won, days_to_close, **closing_overrides):
    """Return the initial and closing staging rows for a deal."""
    initial_row = {
        "id": str(deal_no),
        "dealtype": f"type {deal_no % 2}",
        "amount": 100 + deal_no,
    }
    outcome = {
        "dealstage": "closedwon" if won else "closedlost",
        "days_to_close": str(days_to_close),
    }
    return [
        initial_row,
        {**initial_row, **outcome, **closing_overrides, "updated_at": day(version)},
    ]


def test_win_model_exceeds_auc_threshold_on_test_set(spark, sample_dir):
    predictions_df = predict_deal_wins(spark, sample_dir)
    test_df = predictions_df.filter("used_for = 'test'")
    won_scores, lost_scores = (
        collect_values(test_df.filter(condition), "win_chance")
        for condition in ("won", "NOT won")
    )
    auc = statistics.mean(
        (a > b) + (a == b) / 2 for a in won_scores for b in lost_scores
    )
    assert auc > 0.65
    assert area_under_roc(predictions_df) == pytest.approx(auc, abs=0.005)


def test_days_to_close_model_beats_median_baseline_on_test_set(spark, sample_dir):
    predictions_df = predict_days_to_close(spark, sample_dir)
    median = statistics.median(
        collect_values(predictions_df.filter("used_for = 'train'"), "actual_days")
    )
    test_rows = collect_rows(
        predictions_df.filter("used_for = 'test'"), "actual_days", "predicted_days"
    )
    mae = statistics.mean(
        abs(float(actual) - predicted) for actual, predicted in test_rows
    )
    assert mae < 0.8 * float(
        statistics.mean(abs(actual - median) for actual, _ in test_rows)
    )
    assert mean_absolute_error(predictions_df) == pytest.approx(mae)


@pytest.mark.parametrize(("predict", "column"), PREDICTIONS)
def test_no_leakage_from_test_labels_or_future_features(spark, inputs, predict, column):
    def get_predictions(seed):
        rng = random.Random(seed)
        train_deals = [
            make_closed_deal(n, 0.99, n % 2, n, amount=rng.randrange(999))
            for n in range(40)
        ]
        test_deals = [
            make_closed_deal(n, 1, rng.randrange(2), rng.randrange(99))
            for n in range(40, 60)
        ]
        rows = staged(*[row for deal in train_deals + test_deals for row in deal])
        return dict(
            collect_rows(predict(spark, inputs(deals_staging=rows)), "id", column)
        )

    expected = get_predictions(seed=1)
    assert len(set(expected.values())) > 1
    assert get_predictions(seed=2) == pytest.approx(expected)


@pytest.mark.parametrize(("predict", "column"), PREDICTIONS)
@pytest.mark.parametrize("closed", [0, 1, 2])
def test_all_deals_are_scored_with_minimal_training_data_and_missing_features(
    spark, inputs, predict, column, closed
):
    train_rows = [
        row for n in range(closed) for row in make_closed_deal(n, None, n % 2, n)
    ]
    edge_case_deal = {
        "id": "odd",
        "amount": -1,
        "dealtype": "unseen",
        "associations": "{",
        "description": "",
    }
    predictions_df = predict(
        spark,
        inputs(deals_staging=staged(*train_rows, edge_case_deal, {"id": "bare"}, {})),
    )
    assert (
        collect_values(predictions_df, "used_for") == ["score"] * 2 + ["train"] * closed
    )
    assert all(
        0 <= value <= 1 and math.isfinite(value)
        for value in collect_values(predictions_df, column)
    )


@pytest.fixture(params=["many deal types", "large sample"])
def many_deals(request, inputs, sample_dir):
    """Return an input directory with over 1,000 deals in each of the training and test sets."""
    if request.param == "large sample":
        return str(Path(sample_dir).with_name("sf0.1"))
    rng, rows = random.Random(0), []
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    for deal_no in range(3000):
        deal_type = deal_no % 100
        is_large = rng.randrange(2)
        won = rng.random() < 0.05 + 0.7 * (deal_type % 2) + 0.2 * is_large
        days_to_close = (10 if deal_type % 2 else 100) + rng.randrange(5)
        features = {"dealtype": f"type {deal_type}", "amount": 100 + 900 * is_large}
        features["description"] = " ".join(rng.sample(vocabulary, 40))
        rows.append(
            {
                **make_closed_deal(deal_no, deal_no // 1500, won, days_to_close)[1],
                **features,
            }
        )
    return inputs(deals_staging=staged(*rows))


def test_both_models_beat_their_baselines(spark, many_deals):
    staging_df = read_staging(spark, many_deals).orderBy("staged_no", ascending=False)
    initial_type_by_id = dict(staging_df.select("id", "dealtype").collect())
    deals = collect_rows(predict_deal_wins(spark, many_deals))
    train_deals = [deal for deal in deals if deal[1] == "train"]
    labels_by_type = defaultdict(list)
    for deal_id, _, won, _ in train_deals:
        labels_by_type[initial_type_by_id[deal_id]].append(won)
    win_rates = defaultdict(lambda: np.mean([deal[2] for deal in train_deals]))
    win_rates |= {
        deal_type: np.mean(labels) for deal_type, labels in labels_by_type.items()
    }
    test_ids, _, won, win_probs = map(
        np.array, zip(*[deal for deal in deals if deal[1] == "test"])
    )

    def compute_auc(scores):
        return np.mean(np.sign(scores[won, None] - scores[~won])) / 2 + 0.5

    assert min(len(train_deals), len(test_ids)) >= 1000
    assert compute_auc(win_probs) > max(
        0.6,
        compute_auc(
            np.array([win_rates[initial_type_by_id[deal_id]] for deal_id in test_ids])
        ),
    )

    predictions_df = predict_days_to_close(spark, many_deals)
    median = statistics.median(
        collect_values(predictions_df.filter("used_for = 'train'"), "actual_days")
    )
    actual_days = collect_values(
        predictions_df.filter("used_for = 'test'"), "actual_days"
    )
    assert mean_absolute_error(predictions_df) < 0.8 * float(
        np.mean([abs(days - median) for days in actual_days])
    )
