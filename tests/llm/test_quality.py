import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from crmflow.llm.frames import read_table
from crmflow.llm.quality import fit_quality_model, prose_labellers, score_quality
from crmflow.llm.queries import document_quality
from crmflow.llm.weak_labels import fit_label_model
from tests.builders import make_df, collect_rows, collect_values
from tests.llm.corpus import generate_prose, make_texts_df, add_conflicting_columns

# Synthetic corruptions that turn a list of words into low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word}@@~" for word in words),
    lambda words: " ".join(f"{word.upper()}?!" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(words[:1] * 60),
)


def generate_clean_and_junk_texts(seed, count):
    rng = random.Random(seed)
    clean_texts = [
        generate_prose(rng, rng.choice([4, 30, 80, 300]), lang)
        for lang in ("aa", "cc") * count
    ]
    return clean_texts, [
        corrupt(generate_prose(rng).split())
        for corrupt in TEXT_CORRUPTIONS * (count // 10)
    ]


@pytest.fixture(scope="module")
def model(spark):
    clean_texts, junk_texts = generate_clean_and_junk_texts(seed=1, count=200)
    train_df = add_conflicting_columns(
        make_texts_df(spark, [*clean_texts, *junk_texts, None, ""]), "measures", "label"
    )
    return fit_quality_model(train_df, max_examples=400)


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    true_accuracies = dict(
        a=(0.95, 0.9), b=(0.9, 0.85), c=(0.99, 0.7), d=(0.97, 0.8), e=(0.8, 0.9)
    )
    rng = np.random.default_rng(0)
    is_good = rng.random(30_000) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(
        is_good[:, None], *np.array(list(true_accuracies.values())).T
    )
    vote_matrix = np.where(
        rng.random(is_correct.shape) < 0.15, None, is_correct == is_good[:, None]
    )
    schema = ", ".join(f"{name} boolean" for name in ("is_good", *true_accuracies))
    votes_df = make_df(spark, schema, np.column_stack([is_good, vote_matrix]).tolist())

    vote_cols = {name: col(name) for name in true_accuracies}
    label_model = fit_label_model(votes_df, vote_cols)
    assert label_model.good_share == pytest.approx(0.7, abs=0.03)
    for name, accuracies in label_model.accuracies().items():
        assert accuracies == pytest.approx(true_accuracies[name], abs=0.06)
    assert (
        votes_df.filter(
            (label_model.posterior(vote_cols) > 0.5) == col("is_good")
        ).count()
        > 0.96 * 30_000
    )


def test_drops_unseen_junk_and_keeps_unseen_clean_texts(spark, model):
    clean_texts, junk_texts = generate_clean_and_junk_texts(seed=2, count=50)
    filtered_df = score_quality(
        make_texts_df(spark, clean_texts + junk_texts), model
    ).filter("keep")
    assert collect_values(filtered_df, "doc_id") == list(range(len(clean_texts)))
    assert model.labels.rows_seen == 480


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = make_texts_df(spark, generate_clean_and_junk_texts(seed=3, count=100)[0])
    assert all(
        collect_values(score_quality(docs_df, fit_quality_model(docs_df)), "keep")
    )


def test_scorer_generalizes_beyond_labeller_keywords(spark):
    def build_labellers(features, text):
        keyword_votes = {word: ~text.contains(word) for word in ("casino", "bonus")}
        return {
            **keyword_votes,
            "few_symbols": prose_labellers(features, text)["few_symbols"],
        }

    rng = random.Random(4)
    spam_texts = [
        f"{generate_prose(rng, 20)} casino bonus {'jackpot spins ' * 6}"
        for _ in range(40)
    ]
    train_df = make_texts_df(
        spark, [generate_prose(rng, 30) for _ in range(160)] + spam_texts
    )
    test_df = make_texts_df(
        spark,
        [generate_prose(rng, 30), f"{generate_prose(rng, 20)} {'jackpot spins ' * 8}"],
    )
    scored_df = score_quality(test_df, fit_quality_model(train_df, build_labellers))
    assert collect_rows(scored_df, "doc_id", "keep") == [(0, True), (1, False)]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    clean_text = generate_prose(random.Random(5), 2000)
    text_with_junk_suffix = (
        f"{clean_text} {TEXT_CORRUPTIONS[0](clean_text.split() * 200)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, clean_text),
        (4, clean_text),
        (4, clean_text),
        (5, text_with_junk_suffix),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "keep", "quality_score"
    )
    scored_df = score_quality(docs_df, model)
    assert scored_df.columns == docs_df.columns
    assert collect_values(scored_df.filter("keep"), "doc_id") == [None, 4, 4]
    assert collect_values(scored_df.filter("doc_id <= 3"), "quality_score") == [0, 0, 0]


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = make_texts_df(spark, [])
    empty_model = fit_quality_model(empty_df)
    assert score_quality(empty_df, empty_model).count() == 0
    assert collect_values(
        score_quality(make_texts_df(spark, ["x"]), empty_model), "quality_score"
    ) == [0.75]


def test_sample_corpus_predictions_match_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    scored_df = document_quality(spark, sample_dir).join(labels_df, "doc_id")
    keep_rate_by_label = dict(
        collect_rows(scored_df.groupBy("quality").agg(avg(col("keep").cast("int"))))
    )
    assert keep_rate_by_label[1] > 0.99
    assert keep_rate_by_label[0] < 0.05
