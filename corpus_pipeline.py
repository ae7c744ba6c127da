"""From raw documents to shuffled token ids: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Models
are fitted on each stage's own input. The first stage drops null and blank texts, and the third
removes duplicate rows. Nulls in other columns and texts of any length are accepted. Columns other
than ``DOCUMENT_COLUMNS`` are dropped, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from crmflow.llm.bpe import build_codec, encode
from crmflow.llm.frames import read_table
from crmflow.llm.jaccard import drop_near_duplicates
from crmflow.llm.language import fit_language_model, identify_language
from crmflow.llm.mixing import mix_sources
from crmflow.llm.quality import fit_quality_model, score_quality
from crmflow.scratch import resolve_output_dir
from crmflow.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null and blank texts."""
    return (
        score_quality(docs, fit_quality_model(docs))
        .filter("keep")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or a low language score; fill null ``lang`` with the prediction.

    If there are no language labels to train on, keep all texts containing at least one letter.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    confident_df = identify_language(docs, model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return confident_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources in proportion to the square root of their size, and shuffle the result.

    Upsampled rows keep their original ``doc_id``.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), temperature=2.0).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, token count and decoded length in bytes."""
    return encode(docs, build_codec(docs), with_decoded=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "bigint(octet_length(decoded)) AS decoded_bytes",
    )


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("mixing", balance_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``.

    Each stage's output is written to a new Parquet table and read back.
    """
    run_dir = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}.parquet")
        docs = read_table(spark, run_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="new folder for the stages' tables"
    )
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
