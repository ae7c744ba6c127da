import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from crmflow.llm.frames import read_table
from crmflow.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from crmflow.llm.queries import balanced_mixture
from tests.builders import make_df, collect_rows, collect_values
from tests.llm.corpus import add_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def docs(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 17000 THEN 'books' END AS source"
    )
    return spark.range(21_000).selectExpr("id AS doc_id", "'text' AS text", source_expr)


def test_poisson_quantile_matches_reference(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
            if mean
            else 0
        )

    cases = [
        (p, m)
        for p in (1e-9, 0.1, 0.5, 0.9, 1 - 1e-9)
        for m in (0.0, 0.01, 1.0, 7.5, 2000.0)
    ]
    cases_df = make_df(spark, "level double, mean double", cases)
    result_df = cases_df.withColumn(
        "count", poisson_quantile(col("level"), col("mean"))
    )
    assert collect_rows(result_df) == sorted(
        (*case, reference_quantile(*case)) for case in cases
    )


def test_mixture_matches_source_weights_and_is_globally_shuffled(docs):
    mixed = (
        mix_sources(docs, {"web": 1, "books": 2, None: 1, "absent": 9})
        .toArrow()
        .to_pydict()
    )
    proportions = {
        source: row_count / 21_000
        for source, row_count in Counter(mixed["source"]).items()
    }
    assert proportions == pytest.approx(
        {"web": 0.25, "books": 0.5, None: 0.25}, abs=0.015
    )
    assert mixed["shuffle_key"] == sorted(mixed["shuffle_key"])
    assert mixed["source"][:2000].count("books") == pytest.approx(1000, abs=90)

    copy_counts = Counter(mixed["doc_id"])
    assert set(zip(mixed["doc_id"], mixed["copy_no"], strict=True)) == {
        (doc_id, copy_no)
        for doc_id, total in copy_counts.items()
        for copy_no in range(total)
    }
    book_copy_counts = [copy_counts[doc_id] for doc_id in range(16_000, 17_000)]
    assert sum((n - 10.5) ** 2 for n in book_copy_counts) / 1000 == pytest.approx(
        10.5, rel=0.15
    )


def test_sampling_rates_respect_temperature_size_and_total(docs):
    rates = collect_rows(
        compute_sampling_rates(docs, temperature=2, total=7000), "source", "rate"
    )
    assert dict(rates) == pytest.approx({"web": 0.25, "books": 1, None: 0.5})
    size = when(col("source") == "web", 1).when(col("source") == "books", 4)
    rates = collect_rows(
        compute_sampling_rates(docs, {"books": 1, None: 1}, size=size), "source", "rate"
    )
    assert dict(rates) == {"web": 0, "books": 5, None: 0}


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def sample_ids(df, seed):
        return mix_sources(df, seed=seed).select("doc_id").toArrow()

    assert (
        sample_ids(docs, 1) == sample_ids(docs.repartition(5), 1) != sample_ids(docs, 2)
    )


def test_handles_edge_case_rows_conflicting_columns_and_high_sampling_rates(spark):
    rows = [(None, None, None), (1, "", "a"), (1, "", "a"), (2, "long " * 2000, "b")]
    docs_df = add_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "row", "rate", "seed", "copy_no"
    )
    mixed_df = mix_sources(docs_df, temperature=1, total=4000)
    assert mixed_df.columns == [*docs_df.columns, "shuffle_key"]
    assert collect_rows(mixed_df.select("doc_id", "text", "source").distinct()) == [
        rows[0],
        *rows[2:],
    ]
    copy_numbers = collect_values(mixed_df.filter("doc_id = 1"), "copy_no")
    max_copies = len(set(copy_numbers))
    min_copies = len(copy_numbers) - len(set(copy_numbers))
    assert (
        copy_numbers == sorted([*range(max_copies), *range(min_copies)])
        and 900 < min_copies < max_copies < 1100
    )
    assert len(copy_numbers) == pytest.approx(2000, rel=0.15)


def test_handles_empty_input_or_weights_and_rejects_negative_weights(spark, docs):
    assert (
        mix_sources(make_df(spark, DOCUMENT_SCHEMA, [])).count()
        == mix_sources(docs, {}).count()
        == 0
    )
    with pytest.raises(ValueError, match="Weights"):
        mix_sources(docs, {"web": -1})


def test_mixture_approximately_preserves_sample_corpus_size(spark, sample_dir):
    doc_count = read_table(spark, sample_dir, "documents").count()
    assert balanced_mixture(spark, sample_dir).count() == pytest.approx(
        doc_count, rel=0.12
    )


def test_large_duplicate_group_keeps_weight_without_partition_skew(spark):
    docs_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "'x' AS text",
        "if(id % 3 = 0, 'a', 'b') AS source",
    )
    mixed_df = mix_sources(docs_df, {"a": 1, "b": 1})
    duplicates_df = mixed_df.select(
        "source", spark_partition_id().alias("task")
    ).filter("source = 'a'")
    partition_sizes = [
        row_count
        for _, row_count in collect_rows(duplicates_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == pytest.approx(4500, rel=0.05)
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * min(
        partition_sizes
    )
    assert collect_rows(
        mix_sources(docs_df.repartition(3), {"a": 1, "b": 1})
    ) == collect_rows(mixed_df)
