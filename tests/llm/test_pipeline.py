import random

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES, keep_known_languages, run
from crmflow.llm.frames import read_table
from tests.builders import make_df, collect_rows, collect_values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_prose,
    add_conflicting_columns,
)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, tmp_path, output_dir
):
    rng = random.Random(0)
    clean_rows = [
        (
            doc_id,
            generate_prose(rng, 30_000 if doc_id == 7 else 120, lang),
            lang,
            "web" if doc_id % 10 else "books",
            0,
        )
        for doc_id, lang in enumerate(list(SYLLABLES) * 60)
    ]
    clean_rows.append((180, generate_prose(rng, lang="cc"), None, None, None))
    # Deliberately corrupted, empty and duplicated documents.
    junk_rows = [
        (200 + n, " ".join(["ko##"] * (50 + n)), "aa", "web", 0) for n in range(20)
    ]
    empty_rows = [(300, None, "aa", "web", 0), (301, "", "aa", "web", 0)]
    numeric_rows = [(400, "12", "aa", "web", 0)]
    duplicate_rows = [
        clean_rows[0],
        (501, *clean_rows[1][1:]),
        (502, f"{clean_rows[2][1]} more", *clean_rows[2][2:]),
    ]
    docs_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        clean_rows + junk_rows + empty_rows + numeric_rows + duplicate_rows,
    )
    docs_df = add_conflicting_columns(docs_df, "keep", "score", "row", "token_ids")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    tokens_df = run(spark, str(tmp_path), output_dir)
    quality_df, language_df, deduplicated_df, mixed_df, _ = (
        read_table(spark, output_dir, name) for name, _ in PIPELINE_STAGES
    )
    for stage_df in (quality_df, language_df, deduplicated_df, mixed_df):
        assert stage_df.columns == list(DOCUMENT_COLUMNS)
    assert collect_values(quality_df, "doc_id") == [0, *range(181), 400, 501, 502]
    assert collect_values(language_df, "doc_id") == [0, *range(181), 501, 502]
    assert collect_rows(deduplicated_df) == [
        *clean_rows[:-1],
        (180, clean_rows[-1][1], "cc", None, None),
    ]
    assert mixed_df.filter("source = 'books'").count() > 1.5 * 18
    assert collect_values(tokens_df, "doc_id") == collect_values(mixed_df, "doc_id")
    assert tokens_df.filter("n_tokens < 80 OR n_tokens != size(token_ids)").count() == 0


@pytest.mark.parametrize(("name", "stage"), PIPELINE_STAGES)
def test_stage_handles_empty_input(spark, name, stage):
    assert (
        stage(
            spark,
            add_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, []), "keep"),
            "unused",
        ).count()
        == 0
    )


def test_language_filter_keeps_alphabetic_texts_when_corpus_is_unlabelled(spark):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(["a", "1", None])
    ]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, rows)
    assert collect_values(keep_known_languages(spark, docs_df, "unused"), "doc_id") == [
        0
    ]
