"""Read and parse saved API list responses for contacts and deals, one page per row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from crmflow.functions.evaluation import with_column_no_pushdown
from crmflow.functions.json_text import array_entries, try_parse_json
from crmflow.operators.joins import BatchKeys
from crmflow.operators.records import is_active, tag_object_type, union_by_name
from crmflow.operators.versions import drop_identical_duplicates
from crmflow.schemas import (
    PAGE_SCHEMA,
    RECORD_SCHEMA,
    STRING,
    prune_record_schema,
    build_schema,
)
from crmflow.sources.inputs import Inputs, get_input_folders, read_parts, require_input

PAGE_INPUTS = {"contacts": "contact_pages", "deals": "deal_pages"}

EXTRACT_KEY = ("object_type", "account_id", "extract_id")
PAGE_KEY = (*EXTRACT_KEY, "page_no")
# Sort key for record arrival order; ``pos`` is the record's index within its page.
PAGE_ARRIVAL_ORDER = ("extract_id", "account_id", "page_no", "pos")

# One mapping per input folder, from standard record field names to the names used in its pages.
FieldMappings = Sequence[Mapping[str, str]]


def union_pages(spark: SparkSession, inputs: Inputs, *object_types: str) -> DataFrame:
    """Union the raw pages of all folders, adding ``object_type`` and a zero-based ``folder_no``."""
    for object_type in object_types:
        require_input(spark, inputs, PAGE_INPUTS[object_type])
    return union_by_name(
        tag_object_type(df, object_type).withColumn("folder_no", lit(folder_no))
        for object_type in object_types
        for folder_no, folder in enumerate(get_input_folders(inputs))
        for df in read_parts(spark, folder, PAGE_INPUTS[object_type])
    )


def get_field_mappings(inputs: Inputs) -> FieldMappings:
    """Return the ``field_names`` mapping of each input folder."""
    return [folder.field_names for folder in get_input_folders(inputs)]


def require_single_field_mapping(inputs: Inputs) -> None:
    """Raise ``ValueError`` if field mappings differ, as the raw pages could not share a table."""
    first_mapping, *other_mappings = get_field_mappings(inputs)
    if any(mapping != first_mapping for mapping in other_mappings):
        raise ValueError(
            "Folders that spell record fields differently need an output each"
        )


def parse_pages(
    pages_df: DataFrame,
    record_schema: StructType = RECORD_SCHEMA,
    spellings: FieldMappings = (),
    duplicate_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate and parse pages, adding ``results``, ``next_cursor`` and ``duplicate_aggs``.

    A page is ``readable`` if its entire body is a JSON object with a ``results`` array. Non-object
    entries become records with no field values. Only unreadable pages keep their ``body``.
    """
    if record_schema == RECORD_SCHEMA:
        return parse_bodies(
            drop_identical_duplicates(pages_df, PAGE_KEY, duplicate_aggs),
            record_schema,
            spellings,
        )
    # Parse first: deduplication shuffles, and a few parsed fields are far smaller than the body.
    return drop_identical_duplicates(
        parse_bodies(pages_df, record_schema, spellings), PAGE_KEY, duplicate_aggs
    )


def parse_selected_pages(
    pages_df: DataFrame, selected_df: DataFrame, spellings: FieldMappings = ()
) -> DataFrame:
    """Deduplicate and parse only the pages listed in ``selected_df``, keeping its columns."""
    # Deduplication leaves the bodies sorted by the join key, so the merge join won't reshuffle them.
    bodies_df = drop_identical_duplicates(pages_df, PAGE_KEY).join(
        selected_df.hint("merge"), list(PAGE_KEY)
    )
    return parse_bodies(bodies_df, RECORD_SCHEMA, spellings)


def prefilter_pages(pages_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Filter out pages not in ``selected_df`` at scan time. Best effort: some may remain.

    Broadcasts the selected page keys if there are few enough, falling back to their extract keys.
    """
    keys = BatchKeys(selected_df, PAGE_KEY)
    if not keys.is_small:
        keys = BatchKeys(selected_df.select(*EXTRACT_KEY).distinct(), EXTRACT_KEY)
    return keys.touched(pages_df) if keys.is_small else pages_df


def parse_bodies(
    pages_df: DataFrame, record_schema: StructType, spellings: FieldMappings = ()
) -> DataFrame:
    """Parse page bodies like ``parse_pages``, but without deduplicating."""
    folders_by_field_names: dict[tuple[str, ...], list[int]] = {}
    for folder_no, mapping in enumerate(spellings or [{}]):
        field_names = tuple(mapping.get(name, name) for name in record_schema.names)
        folders_by_field_names.setdefault(field_names, []).append(folder_no)
    (field_names, _), *other_groups = folders_by_field_names.items()
    page = _parse_body(record_schema, field_names)
    for field_names, folder_nos in other_groups:
        page = when(
            col("folder_no").isin(folder_nos), _parse_body(record_schema, field_names)
        ).otherwise(page)
    return with_column_no_pushdown(pages_df, "page", page).selectExpr(
        "* EXCEPT (body, page)",
        "nvl2(page, NULL, body) AS body",
        "page IS NOT NULL AS readable",
        "page.results",
        "page.paging.next.after AS next_cursor",
    )


def scan_records(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode pages into one row per record: page key, ``extra_cols``, ``pos`` and its fields."""
    entries_df = parsed_df.select(
        *PAGE_KEY, *extra_cols, posexplode("results").alias("pos", "record")
    )
    return entries_df.select(*PAGE_KEY, *extra_cols, "pos", "record.*")


def get_unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages that failed to parse, in their raw form."""
    return parsed_df.filter("NOT readable").select(*PAGE_SCHEMA.names, "object_type")


def scan_unreadable_pages(pages_df: DataFrame) -> DataFrame:
    """Find and deduplicate unreadable raw pages without materializing all parsed pages."""
    return drop_identical_duplicates(
        get_unreadable_pages(parse_bodies(pages_df, prune_record_schema())), PAGE_KEY
    )


def active_record_count() -> Column:
    """Return the number of active records on a parsed page, or null if it is unreadable."""
    return array_size(F.filter("results", lambda record: is_active(record["archived"])))


def _build_body_schema(element_type: DataType) -> StructType:
    return build_schema(
        results=ArrayType(element_type),
        paging=build_schema(next=build_schema(after=STRING)),
    )


def _parse_body(record_schema: StructType, field_names: Sequence[str]) -> Column:
    """Parse ``body`` as a page whose records use ``field_names``; null if it is unreadable."""
    source_schema = build_schema(
        **{name: f.dataType for name, f in zip(field_names, record_schema, strict=True)}
    )
    body = col("body")
    target_schema = _build_body_schema(record_schema)

    def cast_if_has_results(page: Column, result: Column) -> Column:
        return when(page["results"].isNotNull(), result.cast(target_schema))

    # One non-object entry makes the whole array fail to parse, so fall back to per-entry parsing.
    def parse_each_entry(page: Column) -> Column:
        records = transform(
            array_entries(body, "results"), lambda e: from_json(e, source_schema)
        )
        return cast_if_has_results(page, struct(records, page["paging"]))

    return coalesce(
        try_parse_json(
            body,
            _build_body_schema(source_schema),
            then=lambda page: cast_if_has_results(page, page),
        ),
        try_parse_json(body, _build_body_schema(STRING), then=parse_each_entry),
    )
