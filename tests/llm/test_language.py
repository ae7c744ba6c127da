import math
import random
import zlib

import numpy as np
import pytest

from crmflow.llm import language
from crmflow.llm.frames import read_table
from crmflow.llm.language import (
    LandmarkKernel,
    fit_language_model,
    hash_ngrams,
    identify_language,
)
from crmflow.llm.queries import document_languages
from tests.builders import make_df, collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    generate_prose,
    make_texts_df,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_examples(seed, docs_per_language, words=40):
    rng = random.Random(seed)
    return [
        (doc_id, generate_prose(rng, words, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * docs_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "xx"),
        (None, "123", "yy"),
        (None, "no language", None),
    ]
    train_df = add_conflicting_columns(
        make_df(spark, LABELLED_SCHEMA, generate_examples(1, 60) * 2 + invalid_rows),
        "place",
        "count",
    )
    return fit_language_model(train_df, landmarks=50, max_examples_per_language=80)


def test_kernel_matches_cosine_similarity_of_ngram_sets():
    texts = ["abab", "Baby bab", "жаба ab", "x"]
    padded = [f" {text.lower()} " for text in texts]
    ngram_sets = [
        {p[i : i + n] for n in (1, 2, 3) for i in range(len(p) - n + 1)} for p in padded
    ]
    expected = np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets]
            for a in ngram_sets
        ]
    )
    ngram_hashes = [hash_ngrams(text, 3) for text in texts]
    kernel = LandmarkKernel(ngram_hashes)
    assert kernel.values(ngram_hashes) == pytest.approx(expected)
    assert kernel.among_landmarks() == pytest.approx(expected)

    coefficients = np.arange(8.0).reshape(4, 2)
    scores = kernel.folded(coefficients)[ngram_hashes[1]].sum(axis=0) / math.sqrt(
        len(ngram_sets[1])
    )
    assert scores == pytest.approx(expected[1] @ coefficients)


def test_ngram_hashes_are_independent_of_chunk_size(monkeypatch):
    text = generate_prose(random.Random(0), 50)
    expected = hash_ngrams(text, 4)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert hash_ngrams(text, 4).tolist() == expected.tolist()


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == tuple(SYLLABLES)
    predictions_df = identify_language(
        make_df(spark, LABELLED_SCHEMA, generate_examples(2, 40, words=5)), model
    )
    assert (
        predictions_df.filter("lang_pred = lang AND score BETWEEN 0.5 AND 1").count()
        == 120
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    digit_prefixed_text = "1 " * 400_000 + generate_prose(random.Random(3), lang="cc")
    docs_df = make_texts_df(spark, [None, "", "12 ?! ²", digit_prefixed_text])
    docs_df = add_conflicting_columns(docs_df.union(docs_df), "score", "lang_pred")
    predictions_df = identify_language(docs_df, model)
    assert predictions_df.columns == docs_df.columns
    assert collect_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0")
    ) == sorted(
        [(0, "und", False), (1, "und", False), (2, "und", False), (3, "cc", True)] * 2
    )


def test_handles_empty_training_and_prediction_input(spark):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    empty_model = fit_language_model(empty_df)
    assert identify_language(empty_df, empty_model).count() == 0
    assert collect_rows(
        identify_language(make_texts_df(spark, ["a"]), empty_model)
    ) == [(0, "a", "und", 0)]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "secret" if zlib.crc32(str(doc_id).encode()) % 5 == 0 else lang)
        for doc_id, text, lang in generate_examples(4, 30)
    ]
    make_df(spark, LABELLED_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_rows(
        document_languages(spark, str(tmp_path)), "doc_id", "held_out", "lang_pred"
    )
    assert actual == [
        (doc_id, lang == "secret", list(SYLLABLES)[doc_id % 3])
        for doc_id, _, lang in rows
    ]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    held_out_df = (
        document_languages(spark, sample_dir).filter("held_out").join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98
