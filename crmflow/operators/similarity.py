"""An exact similarity join on trigram sets that avoids an all-pairs comparison.

Uses prefix filtering (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection", 2008): with each name's trigrams sorted by ascending frequency, two similar names must
share a trigram in their prefixes. Frequent trigrams, such as those of "ltd", therefore generate no
candidates. Candidate pairs are pruned with a few integer operations before being emitted.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
)

from crmflow.functions.evaluation import with_column_no_pushdown
from crmflow.functions.text import trigrams
from crmflow.operators.joins import lookup_join
from crmflow.scratch import materialize
from crmflow.settings import get_shuffle_partitions

# Names sharing a trigram are salted into blocks of about this size, each with its own join key.
NAMES_PER_BLOCK = 2000

# These columns form a 128-bit fingerprint in which each trigram of a name flips one bit.
_BITMAP_COLUMNS = [f"bits_{index}" for index in range(2)]
_TRIGRAM_KEY = ["scope", "gram"]


def find_similar_pairs(
    names: DataFrame,
    scope_col: str,
    threshold: float,
    block_size: int = NAMES_PER_BLOCK,
) -> DataFrame:
    """Find all pairs ``name_a < name_b`` within a scope with Jaccard ``similarity >= threshold``.

    ``names`` must have one row per ``scope_col`` and ``name``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    # Shuffle numeric IDs instead of variable-length names. The checkpoint keeps the IDs stable.
    indexed_names = materialize(
        names.select(
            col(scope_col).alias("scope"),
            monotonically_increasing_id().alias("number"),
            "name",
            trigrams("name").alias("grams"),
        )
    )
    pairs = _generate_candidate_pairs(
        materialize(_build_prefixes(indexed_names, min_similarity)),
        min_similarity,
        block_size,
    )
    for side in ("a", "b"):
        name_lookup = indexed_names.toDF("scope", side, f"name_{side}", f"grams_{side}")
        pairs = lookup_join(pairs, name_lookup, ["scope", side], "inner")
    return (
        with_column_no_pushdown(
            pairs, "shared", size(array_intersect("grams_a", "grams_b"))
        )
        .withColumn("either", expr("size(grams_a) + size(grams_b) - shared"))
        .filter(_meets_threshold("shared", "either", min_similarity))
        .selectExpr(
            "scope",
            "least(name_a, name_b)",
            "greatest(name_a, name_b)",
            "shared / either",
        )
        .toDF(scope_col, "name_a", "name_b", "similarity")
    )


def _build_prefixes(names: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return each name's rarest trigrams, with the count ``remaining`` from each one onwards."""
    postings = names.selectExpr(
        "scope", "number", "size(grams) AS size", "explode(grams) AS gram"
    )
    frequencies = postings.groupBy(*_TRIGRAM_KEY).agg(count("*").alias("frequency"))
    name_window = Window.partitionBy("number").orderBy(desc("frequency"), "gram")
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fingerprint = {
        column: expr(f"bit_xor(if(bit div 64 = {index}, shiftleft(1L, bit), 0))").over(
            full_window
        )
        for index, column in enumerate(_BITMAP_COLUMNS)
    }
    return (
        lookup_join(postings, frequencies, _TRIGRAM_KEY, "inner")
        .withColumn("bit", pmod(F.hash("gram"), lit(64 * len(_BITMAP_COLUMNS))))
        .withColumns({"remaining": row_number().over(name_window), **fingerprint})
        .filter(
            (col("frequency") > 1)
            & _meets_threshold("remaining", "size", min_similarity)
        )
        .drop("frequency", "bit")
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, min_similarity: Fraction, block_size: int
) -> DataFrame:
    """Return the IDs ``a`` and ``b`` of names that share a prefix trigram and may be similar."""
    # Minimum intersection size of a similar pair, as a fraction of the sum of the two set sizes.
    min_overlap = min_similarity / (1 + min_similarity)
    # The shorter name must share a larger fraction of its trigrams, so a shorter prefix suffices.
    shorter = prefixes.filter(_meets_threshold("remaining", "2 * size", min_overlap))
    shorter = shorter.withColumn("size_class", _size_class("size"))
    min_class = _size_class(
        f"greatest(1, size * {min_similarity.numerator}L div {min_similarity.denominator})"
    )
    max_class = _size_class(
        f"least(size, remaining * {min_overlap.denominator}L div {min_overlap.numerator} - size)"
    )
    longer = prefixes.withColumn("size_class", explode(sequence(min_class, max_class)))

    bucket_keys = [*_TRIGRAM_KEY, "size_class"]
    block_counts = shorter.groupBy(*bucket_keys).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    # The join is CPU-bound, so fix the partition count to stop AQE from coalescing by data size.
    shorter, longer = (
        lookup_join(side, block_counts, bucket_keys, "inner")
        .withColumn("block", expr(block_expr))
        .repartition(
            get_shuffle_partitions(prefixes.sparkSession), *bucket_keys, "block"
        )
        for side, block_expr in [
            (shorter, "pmod(xxhash64(number), blocks)"),
            (longer, "explode(sequence(0, blocks - 1))"),
        ]
    )
    joined = longer.alias("l").join(
        shorter.alias("s").hint("merge"), [*bucket_keys, "block"]
    )
    candidates = joined.filter(_could_overlap(min_overlap))
    return candidates.selectExpr("scope", "s.number AS a", "l.number AS b").distinct()


def _could_overlap(min_overlap: Fraction) -> Column:
    """Check cheap upper bounds on the overlap of a shorter name ``s`` and a longer name ``l``."""
    # Each differing bit implies at least one trigram that appears in only one of the names.
    hamming_distance = " + ".join(
        f"bit_count(s.{column} ^ l.{column})" for column in _BITMAP_COLUMNS
    )
    total_size = "s.size + l.size"
    return (
        _meets_threshold(
            f"{total_size} - ({hamming_distance})", total_size, 2 * min_overlap
        )
        & _meets_threshold("least(s.remaining, l.remaining)", total_size, min_overlap)
        & expr("s.size < l.size OR (s.size = l.size AND s.number < l.number)")
    )


def _size_class(size_expr: str) -> Column:
    """Assign a size to a logarithmic bucket about 8% wide."""
    return expr(f"int(12 * ln({size_expr}))")


def _meets_threshold(numerator: str, denominator: str, threshold: Fraction) -> Column:
    """Check ``numerator / denominator >= threshold`` using fast, exact integer arithmetic."""
    return expr(
        f"({numerator}) * {threshold.denominator}L >= ({denominator}) * {threshold.numerator}L"
    )
