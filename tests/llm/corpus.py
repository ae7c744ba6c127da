"""Helpers for building small test corpora. All texts are synthetic and use invented languages."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ["ta", "ko", "mi", "ru", "ne", "sha", "yo", "ki"],
    "bb": ["sch", "ber", "ung", "ei", "tz", "ö", "lich", "au"],
    "cc": ["до", "ра", "ни", "ст", "ло", "ве", "ка", "чи"],
}


def generate_prose(rng: random.Random, num_words: int = 80, lang: str = "aa") -> str:
    """Generate random text in sentences of up to ten words."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 10]) for start in range(0, num_words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one that needs quoting."""
    return df.select("*", *[lit("mine").alias(name) for name in (*names, "odd.`name")])


def query_corpus(corpus_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables in ``corpus_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def compute_component_ids(
    ids: list[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum ID in each node's connected component. Edges index into ``ids``."""
    component_ids, edges = list(ids), list(edges)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
