"""Exact Jaccard similarity join on word shingles, using vertical partitioning.

The 64-bit shingle hash space is split into equal ranges (fragments), which divide each document's
shingle set into segments. Partial overlaps are computed independently per fragment, then summed
per pair. Three filters prune the candidate pairs without changing the connected components:

1. Early pruning: the leading fragments are scanned first. A set that already has too many unshared
   shingles there to reach the threshold cannot match anything. This prunes most of a corpus.
2. Prefix filtering: similar sets must share one of their rarest shingles, so only those are
   indexed. Boilerplate common to many documents sorts last and generates no candidates.
3. Leader comparison: the sets in each posting list are first compared with two leaders. After that,
   only sets in different components are compared, with more partners on each iteration until all
   pairs are covered. Large near-duplicate groups thus merge without an all-pairs comparison.

Identical sets are treated as a single set throughout.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from crmflow.llm.arrays import Words, to_list_array, lengths_to_offsets, sorted_distinct
from crmflow.llm.frames import (
    Materializer,
    join_materialized,
    find_linked_components,
    private_name,
    working_tables,
)
from crmflow.llm.tasks import map_texts
from crmflow.operators.joins import BatchKeys, lookup_join
from crmflow.operators.versions import drop_identical_duplicates, earliest_per_key
from crmflow.scratch import materialize

FRAGMENTS = 16

# Shingles in at most this many sets are treated as equally rare, so only the rest need ranking.
_RARE_SHINGLE_THRESHOLD = 8
# Initial number of cross-group comparisons per set, and its growth factor per iteration.
_INITIAL_PARTNERS = 64
_PARTNER_GROWTH_FACTOR = 8
_ENTRIES_PER_TASK = 4096
# Signature length in 64-bit words. Each bit is the parity of one hash bucket's shingle count.
_SIGNATURE_WORDS = 16
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_FRAGMENT_UPPER_BOUNDS = np.array(
    [(i << 64) // FRAGMENTS - (1 << 63) - 1 for i in range(1, FRAGMENTS + 1)]
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles`` and near-duplicate ``component_id`` of each input row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each document is represented
    by its distinct shingles of ``shingle_words`` words; a shorter document forms a single shingle.
    Two documents match if their Jaccard similarity is at least ``threshold``. ``component_id`` is
    the smallest id in the document's connected component, including its own.

    Null or blank texts have no shingles and match nothing. Long texts are not truncated. Rows with
    duplicate ids are separate documents. Rows with a null id match normally, but nulls are ignored
    when choosing the component id. Other columns are ignored. Empty input gives an empty result.
    """
    with working_tables(docs.sparkSession) as store:
        members = _assign_duplicate_groups(
            _select_keyed_text(docs, id_column, text_column),
            shingle_words,
            threshold,
            store,
        )
        return materialize(
            members.select(
                col("key.id").alias(id_column),
                col("size").cast("long").alias("n_shingles"),
                coalesce("first_id", "key.id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Null ids sort last, and exact duplicates are reduced to one row. Rows with null or blank text
    are always kept. All columns pass through unchanged.
    """
    key_col = private_name("key")
    row_number_col = private_name("place")
    with working_tables(docs.sparkSession) as store:
        members = _assign_duplicate_groups(
            _select_keyed_text(docs, id_column, text_column),
            shingle_words,
            threshold,
            store,
        )
        duplicate_counts = store(
            members.filter("group_rows > 1").groupBy("group", "key").count()
        )
        canonical_keys = store(
            earliest_per_key(duplicate_counts, ["group"], ["key.id", "key.hash"])
        )
        excluded_keys = duplicate_counts.join(
            canonical_keys.filter("count = 1"), "key", "left_anti"
        )
        excluded_keys = materialize(excluded_keys.select(col("key").alias(key_col)))
        keys_to_dedupe = materialize(
            canonical_keys.filter("count > 1").select(col("key").alias(key_col))
        )

    keyed_df = docs.withColumn(key_col, _row_key(id_column, text_column))
    unique_df = join_materialized(keyed_df, excluded_keys, [key_col], "left_anti").drop(
        key_col
    )
    if keys_to_dedupe.isEmpty():
        return unique_df
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    duplicates_df = join_materialized(
        keyed_df, keys_to_dedupe, [key_col], "left_semi"
    ).withColumn(row_number_col, row_number)
    return unique_df.union(
        duplicates_df.filter(col(row_number_col) == 1).drop(key_col, row_number_col)
    )


@dataclass(frozen=True)
class _SimilarityThreshold:
    """A Jaccard similarity threshold, evaluated with exact integer arithmetic."""

    share: Fraction

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        union_size = size.cast("long") + other_size - overlap
        return (
            overlap.cast("long") * self.share.denominator
            >= union_size * self.share.numerator
        )

    def slack(self, size: str) -> Column:
        """Return the maximum number of a set's shingles that a matching set can be missing."""
        max_distance = 1 - self.share
        return expr(
            f"int({size} * {max_distance.numerator}L div {max_distance.denominator})"
        )

    @property
    def leading_fragments(self) -> int:
        """The number of fragments expected to hold 1.5 times as many shingles as the slack."""
        return min(FRAGMENTS, max(1, math.ceil((1 - self.share) * FRAGMENTS * 3 / 2)))


def _row_key(id_column: str, text_column: str) -> Column:
    """Build an (id, text hash) key that distinguishes documents with null or duplicate ids."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("hash"))


def _select_keyed_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(_row_key(id_column, text_column), text_column).toDF(
        "key", "text"
    )


def _assign_duplicate_groups(
    keyed_df: DataFrame, shingle_words: int, min_similarity: float, store: Materializer
) -> DataFrame:
    """Return each row's ``key``, ``size``, ``group``, ``first_id`` and ``group_rows``."""
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold lies above 0 and at most at 1"
        )
    threshold = _SimilarityThreshold(
        Fraction(min_similarity).limit_denominator(1_000_000)
    )

    def build_shingle_sets(df: DataFrame, fragments: int) -> DataFrame:
        build_segments = partial(
            _build_shingle_segments, shingle_words=shingle_words, fragments=fragments
        )
        schema = "digest binary, size int, signature array<long>, segments array<array<long>>"
        sets = map_texts(df.sparkSession, "text", build_segments, schema)
        return df.select("key", sets.alias("shingles")).select("key", "shingles.*")

    leading_segments = store(
        build_shingle_sets(keyed_df, threshold.leading_fragments).drop("signature")
    )
    distinct_sets = store(
        leading_segments.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("key").alias("key"),
            F.min("key.id").alias("id"),
            count("*").alias("rows"),
        )
    )
    candidate_keys = store(
        _find_candidate_keys(leading_segments, distinct_sets, threshold)
    )
    sets = build_shingle_sets(
        join_materialized(keyed_df, candidate_keys, ["key"], "left_semi"), FRAGMENTS
    ).drop("key")
    sets = store(
        drop_identical_duplicates(sets, ["digest"]).withColumn(
            "node", monotonically_increasing_id()
        )
    )

    labels = _cluster_similar_sets(sets, threshold, store)
    labels = join_materialized(sets.select("digest", "node"), labels, ["node"], "inner")
    distinct_sets = join_materialized(
        distinct_sets, labels.drop("node"), ["digest"]
    ).withColumn("group", coalesce(col("group").cast("string"), F.hex("digest")))
    group_stats = distinct_sets.groupBy("group").agg(
        F.min("id").alias("first_id"), F.sum("rows").alias("group_rows")
    )
    digest_groups = lookup_join(
        distinct_sets.select("digest", "group"), group_stats, ["group"]
    )
    return lookup_join(leading_segments.drop("segments"), digest_groups, ["digest"])


def _build_shingle_segments(
    texts: pa.StringArray, shingle_words: int, fragments: int
) -> pa.Array:
    """Return each text's shingle set digest, size, signature and first ``fragments`` segments."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    digests = []
    sizes = []
    segment_values = []
    segment_ends = []
    parities = np.zeros((len(texts), 64 * _SIGNATURE_WORDS), np.uint8)
    for parity, (start, end) in zip(
        parities, pairwise(words.offsets.tolist()), strict=True
    ):
        width = min(shingle_words, end - start)
        shingles = np.zeros(end - start - width + 1 if width else 0, np.int64)
        for offset in range(start, start + width):
            shingles = (
                shingles * _HASH_MULTIPLIER + hashes[offset : offset + len(shingles)]
            )
        shingles = sorted_distinct(shingles)
        ends = shingles.searchsorted(_FRAGMENT_UPPER_BOUNDS[:fragments], "right")
        parity[:] = np.bincount(shingles & (len(parity) - 1), minlength=len(parity)) & 1
        digests.append(xxhash.xxh3_128_digest(shingles))
        sizes.append(len(shingles))
        segment_values.append(shingles[: ends[-1]])
        segment_ends.append(ends)
    segments = to_list_array(
        np.concatenate(segment_values),
        lengths_to_offsets(np.diff(segment_ends, prepend=0).ravel()),
    )
    signatures = np.packbits(parities).view(np.int64)
    return pa.StructArray.from_arrays(
        [
            pa.array(digests, pa.binary()),
            pa.array(sizes, pa.int32()),
            to_list_array(signatures, np.arange(len(texts) + 1) * _SIGNATURE_WORDS),
            to_list_array(segments, np.arange(len(texts) + 1) * fragments),
        ],
        ["digest", "size", "signature", "segments"],
    )


def _find_candidate_keys(
    leading_segments: DataFrame,
    distinct_sets: DataFrame,
    threshold: _SimilarityThreshold,
) -> DataFrame:
    """Return one row key for each distinct set that passes the leading-fragment filter."""
    set_hash = xxhash64("digest").alias("owner")
    unshared_counts = (
        leading_segments.select(set_hash, explode(flatten("segments")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(count("*").alias("unshared"))
    )
    # Sets with colliding 64-bit hashes were counted together, so they cannot be pruned safely.
    has_collision = count("*").over(Window.partitionBy("owner")) > 1
    is_within_slack = zeroifnull("unshared") <= threshold.slack("size")
    return (
        distinct_sets.select("key", "size", set_hash)
        .join(unshared_counts, "owner", "left")
        .withColumn("linkable", is_within_slack | has_collision)
        .filter("linkable")
        .select("key")
    )


def _cluster_similar_sets(
    sets: DataFrame, threshold: _SimilarityThreshold, store: Materializer
) -> DataFrame:
    """Return the connected component (``group``) of each ``node`` with at least one match."""
    index = store(
        _with_leaders(store(_build_prefixes(sets, threshold, store)), threshold)
    )
    pairs = store(_pairs(index.withColumn("other", explode("leaders")), threshold))
    labels = store(find_linked_components(_count_overlaps(pairs, sets, threshold)))

    num_partners = _INITIAL_PARTNERS
    while True:
        index = store(_filter_multi_group_postings(index, labels, sets))
        (max_minority_count,) = index.agg(F.max("outsiders")).first()
        if not max_minority_count:
            return labels
        pairs = store(
            _pairs(
                _generate_cross_group_candidates(index, num_partners, threshold),
                threshold,
            )
        )
        if not pairs.isEmpty():
            edges = _count_overlaps(pairs, sets, threshold).union(
                labels.filter("node != group")
            )
            labels = store(find_linked_components(edges))
        if max_minority_count <= num_partners:
            return labels
        num_partners *= _PARTNER_GROWTH_FACTOR


def _build_prefixes(
    sets: DataFrame, threshold: _SimilarityThreshold, store: Materializer
) -> DataFrame:
    """Return each set's prefix: its ``slack + 1`` rarest shingles, each with its ``position``."""
    postings = sets.select("node", explode(flatten("segments")).alias("shingle"))
    frequent_shingles = store(
        postings.groupBy("shingle")
        .count()
        .filter(col("count") > _RARE_SHINGLE_THRESHOLD)
    )
    suffixes = (
        join_materialized(postings, frequent_shingles, ["shingle"], "inner")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "tail"
            )
        )
    )
    suffix = coalesce("tail", array().cast("array<long>"))
    rarest_first = concat(array_except(flatten("segments"), suffix), suffix)
    prefix = F.slice(rarest_first, 1, threshold.slack("size") + 1)
    return sets.join(suffixes, "node", "left").select(
        "node", "size", posexplode(prefix).alias("position", "shingle")
    )


def _with_leaders(prefixes: DataFrame, threshold: _SimilarityThreshold) -> DataFrame:
    """Apply the positional filter to the postings and attach up to two ``leaders`` per shingle.

    A pair's overlap is bounded by the shingles remaining in either set from their first common
    shingle onward. At that shingle, the smaller set of a matching pair is an anchor: it has enough
    remaining to match a set of its own size. One leader is the anchor with the lowest position,
    likely the original of a duplicate group. The other is sampled by hash, so it most likely
    belongs to the largest group.
    """
    size = col("size")
    remaining = col("size") - col("position")
    is_anchor = threshold.is_met(remaining, size, size)
    entry = struct("position", "node", "size")
    shingle_stats = (
        prefixes.groupBy("shingle")
        .agg(
            count("*").alias("entries"),
            F.min(when(is_anchor, size)).alias("least_size"),
            F.min(when(is_anchor, entry)).alias("central"),
            min_by(entry, when(is_anchor, xxhash64("node"))).alias("drawn"),
        )
        .filter("entries > 1 AND least_size IS NOT NULL")
    )
    return (
        lookup_join(prefixes, shingle_stats, ["shingle"], "inner")
        .filter(threshold.is_met(remaining, size, col("least_size")))
        .select(
            "shingle",
            entry.alias("entry"),
            array_distinct(array("central", "drawn")).alias("leaders"),
        )
    )


def _filter_multi_group_postings(
    index: DataFrame, labels: DataFrame, sets: DataFrame
) -> DataFrame:
    """Keep postings whose shingle spans multiple groups, adding ``group`` and ``signature``.

    Each row also gets its shingle's posting count (``entries``), its ``largest`` group, and the
    number of postings outside that group (``outsiders``).
    """
    postings = index.select("shingle", "entry", "entry.node")
    postings = join_materialized(postings, labels, ["node"]).withColumn(
        "group", nvl("group", "node")
    )
    multi_group_shingles = (
        postings.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("entries"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            max_by("group", struct("count", "group")).alias("largest"),
        )
        .filter("outsiders > 0")
    )
    postings = lookup_join(postings, multi_group_shingles, ["shingle"], "inner")
    return lookup_join(postings, sets.select("node", "signature"), ["node"])


def _generate_cross_group_candidates(
    postings: DataFrame, num_partners: int, threshold: _SimilarityThreshold
) -> DataFrame:
    """Pair each posting with about ``num_partners`` postings outside its shingle's largest group.

    If there are at most ``num_partners`` of those, all are used. The Hamming distance between two
    signatures is a lower bound on the size of the sets' symmetric difference, which prunes most
    candidates immediately.
    """
    num_buckets = ceil(col("outsiders") / num_partners)
    num_salts = ceil(col("entries") / (num_buckets * _ENTRIES_PER_TASK))
    bucketed_postings = postings.withColumn(
        "cell", pmod(xxhash64("node", "shingle"), num_buckets)
    )
    minority_postings = bucketed_postings.filter("group != largest").select(
        "shingle",
        "cell",
        explode(sequence(lit(0), num_salts - 1)).alias("piece"),
        col("entry").alias("other"),
        col("group").alias("other_group"),
        col("signature").alias("other_signature"),
    )
    signature = col("signature")
    other_signature = col("other_signature")
    hamming_distance = sum(
        bit_count(signature[i].bitwiseXOR(other_signature[i]))
        for i in range(_SIGNATURE_WORDS)
    )
    size = col("entry.size")
    other_size = col("other.size")
    return (
        bucketed_postings.withColumn("piece", pmod(xxhash64("node"), num_salts))
        .join(minority_postings, ["shingle", "cell", "piece"])
        .filter("group != other_group")
        .filter(
            threshold.is_met(
                shiftright(size + other_size - hamming_distance, 1), size, other_size
            )
        )
    )


def _pairs(candidates: DataFrame, threshold: _SimilarityThreshold) -> DataFrame:
    """Return the distinct candidate pairs that pass the positional filter.

    ``a`` is the probing entry. ``b`` is the leader or minority-group node, which may appear in a
    very large number of pairs.
    """
    max_overlap = expr(
        "least(entry.size - entry.position, other.size - other.position)"
    )
    return (
        candidates.filter("entry.node != other.node")
        .filter(threshold.is_met(max_overlap, col("entry.size"), col("other.size")))
        .selectExpr("entry.node AS a", "other.node AS b")
        .groupBy(struct(least("a", "b"), greatest("a", "b")).alias("pair"))
        .agg(F.min("a").alias("a"), F.max("b").alias("b"))
    )


def _count_overlaps(
    pairs: DataFrame, sets: DataFrame, threshold: _SimilarityThreshold
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and return the pairs that meet the threshold."""

    def explode_segments(side: str) -> DataFrame:
        return (
            BatchKeys(pairs.select(col(side).alias("node")), ["node"])
            .touched(sets)
            .select("node", "size", posexplode("segments"))
            .toDF(side, f"{side}_size", "fragment", f"{side}_segment")
            .filter(F.size(f"{side}_segment") > 0)
        )

    # Join the leader side last: its rows then include segment data, making skewed partitions large
    # enough for Spark to detect and split.
    joined_df = lookup_join(pairs.drop("pair"), explode_segments("a"), ["a"], "inner")
    joined_df = lookup_join(
        joined_df, explode_segments("b"), ["b", "fragment"], "inner"
    )
    return (
        joined_df.groupBy("a", "b", "a_size", "b_size")
        .agg(F.sum(F.size(array_intersect("a_segment", "b_segment"))).alias("overlap"))
        .filter(threshold.is_met(col("overlap"), col("a_size"), col("b_size")))
        .select("a", "b")
    )
