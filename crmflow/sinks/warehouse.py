"""Manage the staging, rejects and final tables for one object type in an output folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, current_timestamp, isnull, lit, struct
from pyspark.sql.types import StructType

from crmflow import files
from crmflow.concurrency import run_concurrently
from crmflow.functions.json_text import nested_to_json
from crmflow.operators.conform import add_missing_columns, conform, conform_records
from crmflow.operators.flatten import quoted
from crmflow.operators.merge import merge_changes, deduplicate_by_version, upsert
from crmflow.schemas import (
    CONTACT_STAGING_TABLE_SCHEMA,
    DEAL_STAGING_TABLE_SCHEMA,
    FINAL_CONTACT_SCHEMA,
    FINAL_DEAL_SCHEMA,
)
from crmflow.scratch import resolve_output_dir
from crmflow.sinks.keyed import KeyedTable
from crmflow.sinks.tables import VersionedTable
from crmflow.sources.inputs import Inputs, has_input, get_input_folders, read_input
from crmflow.sources.staging import read_staging

_SCHEMAS = {
    "contacts": (CONTACT_STAGING_TABLE_SCHEMA, FINAL_CONTACT_SCHEMA),
    "deals": (DEAL_STAGING_TABLE_SCHEMA, FINAL_DEAL_SCHEMA),
}


def to_rejects(df: DataFrame, reason: Column | str) -> DataFrame:
    """Convert rows of any schema to rejects with a ``reason`` and the full ``row`` as JSON."""
    return df.select(
        lit(reason).alias("reason"), nested_to_json(struct("*")).alias("row")
    )


def get_null_key_rejects(df: DataFrame) -> DataFrame:
    """Return rows with a null id as rejects, since a merge would reinsert them on every run."""
    return to_rejects(df.filter(isnull("id")), "null_id")


class Warehouse:
    """Target tables for load jobs. The input folder is treated as read-only."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: Inputs,
        output_dir: str | None = None,
        object_type: str = "deals",
        streamed: bool = False,
    ) -> None:
        self._spark = spark
        self._streamed = streamed
        self._input_dir = input_dir
        self._final_name = f"{object_type}_final"
        self.staging_schema, self.final_schema = _SCHEMAS[object_type]
        self.folder = resolve_output_dir(spark, output_dir)
        self.staging = self.table(f"{object_type}_staging")
        self.rejects = self.table(f"{object_type}_rejects")
        self.final = self.keyed_table(self._final_name, ["id"], self.final_schema)

    def table(self, name: str) -> VersionedTable:
        """Return a versioned table in the output folder."""
        return VersionedTable(
            self._spark, f"{self.folder}/{name}", streamed=self._streamed
        )

    def keyed_table(
        self, name: str, key_cols: Sequence[str], schema: StructType
    ) -> KeyedTable:
        """Return a table in the output folder that is updated by key."""
        return KeyedTable(
            self._spark, f"{self.folder}/{name}", key_cols, schema, self._streamed
        )

    def all_staged_deals(self) -> DataFrame:
        """Read staged deals from the input and output folders. May contain duplicates."""
        folders = get_input_folders(self._input_dir)
        output_is_input = any(
            files.is_same_path(self._spark, folder.path, self.folder)
            for folder in folders
        )
        output_folders = (
            [self.folder] if self.staging.exists() and not output_is_input else []
        )
        return read_staging(self._spark, [*folders, *output_folders])

    def staging_copy(self) -> DataFrame:
        """Return the source rows for a staging overwrite, without losing or double-reading any.

        Before the first overwrite this is ``all_staged_deals``. After it, this is the output
        staging table, including any added columns.
        """
        if not self.staging.was_replaced():
            return self.all_staged_deals()
        output_staging_df = self._spark.read.parquet(self.staging.folders()[0])
        schema = add_missing_columns(output_staging_df, self.staging_schema).schema
        return read_staging(self._spark, self.folder, schema)

    def initial_final(self) -> DataFrame:
        """Return the baseline for loads: the input's final table, or an empty one if missing."""
        if has_input(self._spark, self._input_dir, self._final_name):
            return read_input(self._spark, self._input_dir, self._final_name)
        return conform(self._spark.range(0), self.final_schema)

    def adopt_final(self) -> None:
        """Copy the initial final table to the output folder if none exists there."""
        if not self.final.exists():
            initial_df = self.initial_final()
            self.final.rebuild(initial_df, initial_df.count())

    def current_final(
        self, before: str | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the final table, currently or ``before`` a tag. Defaults to the standard schema."""
        schema = schema or self.final_schema
        if self.final.exists(before):
            return self.final.read(schema, before)
        return conform(self.initial_final(), schema)

    def append_staging(
        self, records_df: DataFrame, tag: str | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Append records conformed to the staging schema plus ``keep``, and read them back."""
        timestamped_df = records_df.withColumn("loaded_at", current_timestamp())
        return self.staging.append(
            conform_records(timestamped_df, self.staging_schema, keep), tag
        )

    def publish_final(
        self, staged_df: DataFrame, arrival_cols: Sequence[str], tag: str | None = None
    ) -> DataFrame:
        """Upsert staged rows into the final table and return the updated table.

        The first merge in an output folder writes the full table; later ones write only changes.
        """
        if self.final.exists(before=tag):
            self.publish_changes(staged_df, arrival_cols, tag)
            return self.current_final()
        initial_df = self.initial_final()
        max_rows = initial_df.select().union(staged_df.select()).count()
        return self.final.rebuild(
            upsert(initial_df, deduplicate_by_version(staged_df, arrival_cols)),
            max_rows,
            tag,
        )

    def publish_changes(
        self, staged_df: DataFrame, arrival_cols: Sequence[str], tag: str | None = None
    ) -> DataFrame:
        """Publish only the inserted and updated rows of a merge to the output's final table."""
        keys = self.final.keys_of(staged_df)
        changes_df = merge_changes(
            self.final.lookup(keys, before=tag),
            deduplicate_by_version(staged_df, arrival_cols),
        )
        return self.final.update(changes_df, keys.count, tag)

    def widen_final(
        self, enrichment_df: DataFrame, join_keys: Sequence[str], **defaults: str
    ) -> DataFrame:
        """Publish the final table with the columns of ``enrichment_df`` (one row per join key).

        Columns added by other jobs are preserved in the table but are not returned.
        """
        new_cols = enrichment_df.drop(*join_keys).columns
        final_df = (
            self.final.read() if self.final.exists() else self.initial_final()
        ).drop(*new_cols)
        fill_exprs = {
            name: coalesce(name, lit(value)) for name, value in defaults.items()
        }
        joined_df = final_df.join(enrichment_df, list(join_keys), "left").withColumns(
            fill_exprs
        )
        enriched_df = joined_df.select(*map(quoted, final_df.columns + new_cols))
        published_df = self.final.rebuild(enriched_df, final_df.count())
        return published_df.select(*self.final_schema.names, *map(quoted, new_cols))

    def merge(
        self,
        staged_df: DataFrame,
        arrival_cols: Sequence[str],
        extra_rejects_df: DataFrame | None = None,
        tag: str | None = None,
    ) -> DataFrame:
        """Run ``publish_final`` and append rows with a null id to the rejects table."""
        rejects_df = get_null_key_rejects(staged_df)
        if extra_rejects_df is not None:
            rejects_df = rejects_df.unionByName(extra_rejects_df)
        final_df, _ = run_concurrently(
            self._spark,
            lambda: self.publish_final(staged_df, arrival_cols, tag),
            lambda: self.rejects.append(rejects_df, tag),
        )
        return final_df
