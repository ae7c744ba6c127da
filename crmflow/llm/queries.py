"""Queries that run the operators on full tables in a corpus directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from crmflow.llm.bpe import build_codec, encode
from crmflow.llm.frames import read_table
from crmflow.llm.jaccard import find_near_duplicate_groups
from crmflow.llm.language import fit_language_model, identify_language
from crmflow.llm.mixing import mix_sources
from crmflow.llm.quality import fit_quality_model, score_quality
from crmflow.llm.range_join import find_near_duplicate_vectors
from crmflow.llm.threshold_search import quantize, find_top_inner_products


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score documents with a classifier trained on heuristic labels and flag which to keep."""
    docs = read_table(spark, input_dir, "documents")
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def best_matching_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 10 matches by quantized inner product for each embedding whose id ends in 00."""
    embeddings = read_table(spark, input_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", scale=1024).alias("embedding")
    )
    return find_top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, input_dir, "documents")
    return encode(docs, build_codec(docs), with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group embeddings linked by cosine similarity >= 0.9 and flag each group's lowest id as kept."""
    return find_near_duplicate_vectors(
        read_table(spark, input_dir, "embeddings"), min_cosine=0.9
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training.

    Documents with a null id are also held out.
    """
    in_first_fold = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id", "text", "lang", coalesce(in_first_fold, lit(True)).alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, input_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=4, threshold=0.85)


def balanced_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample a shuffled corpus of the same size, weighting each source by sqrt(source size)."""
    return mix_sources(read_table(spark, input_dir, "documents"), temperature=2.0)
