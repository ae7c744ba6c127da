"""Read and validate extracts: attempts to list all of an account's records via cursor pagination.

A readable page is *reachable* if it is page 0 and was fetched without a cursor, or if it was
fetched with the cursor returned by the preceding reachable page. An extract is *complete* if a
reachable page returns no cursor. Only reachable pages are considered valid.
"""

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, min_by, struct, when
from pyspark.sql.types import StructType

from crmflow.operators.joins import lookup_join
from crmflow.operators.records import filter_active, select_properties
from crmflow.operators.versions import latest_per_key
from crmflow.schemas import CONTACT_PROPERTIES, DEAL_PROPERTIES, prune_record_schema
from crmflow.scratch import materialize
from crmflow.sources.inputs import Inputs
from crmflow.sources.pages import (
    EXTRACT_KEY,
    PAGE_KEY,
    FieldMappings,
    prefilter_pages,
    parse_selected_pages,
    parse_pages,
    scan_records,
    get_field_mappings,
    union_pages,
)

# To limit skew when joining pages to their chain status, long extracts are split into segments
# of this many pages, each with its own join key.
_PAGES_PER_SEGMENT = 256


class IncompleteExtractError(RuntimeError):
    """Raised in strict mode when an extract's pagination chain is broken."""


def check_page_chain(pages_df: DataFrame) -> DataFrame:
    """Return one row per extract with ``reached_pages``, ``complete`` and ``resume_cursor``.

    ``pages_df`` must have ``readable``, ``after_cursor`` and ``next_cursor``. Each link depends
    only on two adjacent pages and the chain ends at its first broken link, so two aggregations
    find the end without sorting an extract in a single task, regardless of its page count.
    """
    # Emit two rows per page: its request cursor for its own link, and its next cursor for the next.
    cursors_df = pages_df.selectExpr(
        *EXTRACT_KEY,
        """inline(array(
            struct(page_no AS link, readable AS landed, after_cursor AS sent, NULL AS offered),
            struct(page_no + 1 AS link, false AS landed, NULL AS sent, next_cursor AS offered)
        ))""",
    )
    links_df = cursors_df.groupBy(*EXTRACT_KEY, "link").agg(
        *[F.max(name).alias(name) for name in ("landed", "sent", "offered")]
    )
    is_valid_link = expr(
        "(landed AND if(link = 0, sent IS NULL, sent = offered)) IS TRUE"
    )
    link = col("link")
    broken_link = when((link > 0) & ~is_valid_link, link)
    chain_ends_df = links_df.groupBy(*EXTRACT_KEY).agg(
        bool_or((link == 0) & is_valid_link).alias("started"),
        F.min(broken_link).alias("end"),
        min_by("offered", broken_link).alias("last_cursor"),
    )
    return chain_ends_df.selectExpr(
        *EXTRACT_KEY,
        "if(started, `end`, 0) AS reached_pages",
        "started AND last_cursor IS NULL AS complete",
        "if(started, last_cursor, NULL) AS resume_cursor",
    )


def reached_pages(
    pages_df: DataFrame, chains_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the reachable pages of the extracts in ``chains_df``, with its ``extra_cols``."""
    segments_df = chains_df.selectExpr(
        *EXTRACT_KEY,
        *extra_cols,
        "reached_pages",
        f"explode(sequence(0, reached_pages div {_PAGES_PER_SEGMENT})) AS stretch",
    )
    pages_df = pages_df.withColumn("stretch", expr(f"page_no div {_PAGES_PER_SEGMENT}"))
    return (
        lookup_join(pages_df, segments_df, [*EXTRACT_KEY, "stretch"], "inner")
        .filter("page_no >= 0 AND page_no < reached_pages")
        .drop("stretch", "reached_pages")
    )


class Extracts:
    """Partially parsed ``pages`` and the validation status of their pagination ``chains``.

    Every page must be read before any can be validated. The first pass keeps only the cursors and
    the record fields in the pruned schema ``outline``, and checkpoints that small table. This is
    enough for reports. Jobs that need full records select pages from it and reparse only those.
    The first pass also computes the ``over_copies`` aggregates across each page's duplicates.
    """

    def __init__(
        self,
        raw_pages_df: DataFrame,
        outline: StructType | None = None,
        spellings: FieldMappings = (),
        over_copies: Sequence[Column] = (),
    ) -> None:
        self.raw_pages = raw_pages_df
        self._spellings = spellings
        pruned_df = parse_pages(
            raw_pages_df, outline or prune_record_schema(), spellings, over_copies
        )
        self.pages = materialize(pruned_df.drop("body"))
        self.chains = materialize(check_page_chain(self.pages))

    def landed_before(self, cutoff: Column) -> Self:
        """Return the extracts limited to pages that landed before ``cutoff``, without reparsing."""
        snapshot = copy(self)
        snapshot.raw_pages = self.raw_pages.filter(col("landed_at") < cutoff)
        snapshot.pages = self.pages.filter(col("landed_at") < cutoff)
        snapshot.chains = materialize(check_page_chain(snapshot.pages))
        return snapshot

    def complete(self) -> DataFrame:
        """Return the chains of complete extracts."""
        return self.chains.filter("complete")

    def incomplete(self) -> DataFrame:
        """Return the chains of incomplete extracts."""
        return self.chains.filter("NOT complete")

    def current(self) -> DataFrame:
        """Return the chain of each account's latest complete extract."""
        return get_latest_extract_per_account(self.complete())

    def reached(
        self, chains_df: DataFrame | None = None, *extra_cols: str
    ) -> DataFrame:
        """Return reachable pages of the given chains (default: all), with their ``extra_cols``."""
        return reached_pages(
            self.pages, self.chains if chains_df is None else chains_df, *extra_cols
        )

    def outlined_records(self, chains_df: DataFrame | None = None) -> DataFrame:
        """Return the ``outline`` fields of active records on the given chains' reachable pages."""
        return filter_active(scan_records(self.reached(chains_df)))

    def whole_records(self, pages_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return fully parsed active records from the given pages, with the pages' ``extra_cols``.

        Other pages are prefiltered to avoid shuffling their bodies.
        """
        selected_df = materialize(pages_df.select(*PAGE_KEY, *extra_cols))
        return self._records(
            prefilter_pages(self.raw_pages, selected_df), selected_df, *extra_cols
        )

    def all_records(self) -> DataFrame:
        """Return ``whole_records`` for all reachable pages.

        Skips the prefilter, which would remove too few pages to be worthwhile.
        """
        return self._records(self.raw_pages, self.reached().select(*PAGE_KEY))

    def require_complete(self) -> None:
        """Raise ``IncompleteExtractError`` if any chain is broken."""
        count, example = self.incomplete().agg(F.count("*"), F.max(struct("*"))).first()
        if count:
            raise IncompleteExtractError(
                f"{count} incomplete extracts, such as {example.asDict()}"
            )

    def _records(
        self, raw_pages_df: DataFrame, selected_df: DataFrame, *extra_cols: str
    ) -> DataFrame:
        parsed_df = parse_selected_pages(raw_pages_df, selected_df, self._spellings)
        return filter_active(scan_records(parsed_df, *extra_cols))


def read_extracts(
    spark: SparkSession,
    inputs: Inputs,
    *object_types: str,
    outline: StructType | None = None,
    strict: bool = False,
    over_copies: Sequence[Column] = (),
) -> Extracts:
    """Read and validate extracts of the given object types. If ``strict``, all must be complete."""
    raw_pages_df = union_pages(spark, inputs, *object_types)
    extracts = Extracts(raw_pages_df, outline, get_field_mappings(inputs), over_copies)
    if strict:
        extracts.require_complete()
    return extracts


def get_latest_extract_per_account(chains_df: DataFrame) -> DataFrame:
    """Return the most recently started extract for each account and object type."""
    return latest_per_key(chains_df, ["object_type", "account_id"], ["extract_id"])


def scan_contacts(extracts: Extracts) -> DataFrame:
    """Return every account's active contacts, with only the standard contact properties."""
    contacts_df = extracts.whole_records(extracts.reached(extracts.current()))
    return select_properties(contacts_df, CONTACT_PROPERTIES)


def scan_deals(extracts: Extracts) -> DataFrame:
    """Return every account's active deals, with only the standard deal properties."""
    deals_df = extracts.whole_records(extracts.reached(extracts.current()))
    return select_properties(deals_df, DEAL_PROPERTIES)
