"""Orchestrate the nightly run: both exports, the catalog and the deal load."""

import logging
import uuid
from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from crmflow.concurrency import run_concurrently
from crmflow.operators.records import union_by_name
from crmflow.plans.catalog.export import write_catalog
from crmflow.plans.exports.records import write_contact_export, write_deal_export
from crmflow.plans.loads.deals import load_extracts_to_warehouse
from crmflow.schemas import LONG, build_schema
from crmflow.scratch import resolve_output_dir
from crmflow.sinks.tables import VersionedTable, publish
from crmflow.sinks.warehouse import Warehouse
from crmflow.sources.extracts import Extracts, read_extracts
from crmflow.sources.inputs import Inputs, read_input

logger = logging.getLogger(__name__)

# Jobs in a chain share their parsed pages and run sequentially. The chains run concurrently.
_JOB_CHAINS = (
    ("export_contacts",),
    ("export_deals", "load_deals"),
    ("build_property_catalog",),
)
JOB_NAMES = tuple(name for chain in _JOB_CHAINS for name in chain)

_OUTPUT_COUNT_COLUMNS = (
    "exported_contacts",
    "exported_deals",
    "staged_deals",
    "catalog_rows",
)
_COUNT_COLUMNS = (
    *_OUTPUT_COUNT_COLUMNS,
    "broken_contact_extracts",
    "broken_deal_extracts",
)
_RUN_SUMMARY_SCHEMA = build_schema(
    account_id=LONG, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)


def run_all_jobs(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    run_id: str | None = None,
    only: Sequence[str] = JOB_NAMES,
) -> DataFrame:
    """Run both exports, the catalog and the deal load, and report their counts per account.

    ``only`` selects the jobs to run. Each completed job writes a checkpoint with its counts to
    ``runs/<run_id>``. A failed job fails the run; restarting with the same ``run_id`` skips
    the jobs that have a checkpoint.
    """
    if unknown := set(only) - set(JOB_NAMES):
        raise ValueError(f"Unknown jobs {sorted(unknown)}; choose from {JOB_NAMES}")
    run = _NightlyRun(
        spark,
        input_dir,
        resolve_output_dir(spark, output_dir),
        run_id or uuid.uuid4().hex,
    )
    job_chains = [[name for name in chain if name in only] for chain in _JOB_CHAINS]
    run_concurrently(spark, *[partial(run.finish, chain) for chain in job_chains])
    return run.write_report()


class _NightlyRun:
    """A single nightly run. Each job method writes its outputs and returns per-account counts."""

    def __init__(
        self, spark: SparkSession, input_dir: Inputs, output_dir: str, run_id: str
    ) -> None:
        self._spark = spark
        self._input_dir = input_dir
        self._output_dir = output_dir
        self._run_id = run_id
        self._extracts = cache(partial(read_extracts, spark, input_dir))

    def finish(self, job_names: Sequence[str]) -> None:
        for name in job_names:
            checkpoint = self._receipt(name)
            if checkpoint.exists():
                logger.info("Run %s has finished %s already", self._run_id, name)
                continue
            try:
                checkpoint.replace(getattr(self, name)())
            except Exception as error:
                error.add_note(f"{name} failed; restart with the run id {self._run_id}")
                raise

    def write_report(self) -> DataFrame:
        job_counts = union_by_name(
            self._receipt(name).read(_RUN_SUMMARY_SCHEMA) for name in JOB_NAMES
        )
        # Both deal jobs count the same incomplete extracts, so use max to avoid double counting.
        counts = job_counts.groupBy("account_id").agg(
            *[zeroifnull(F.max(name)).alias(name) for name in _COUNT_COLUMNS]
        )
        report = counts.selectExpr(
            "account_id",
            *_OUTPUT_COUNT_COLUMNS,
            "broken_contact_extracts + broken_deal_extracts AS broken_extracts",
        )
        return publish(report, f"{self._output_dir}/runs/{self._run_id}/report")

    def export_contacts(self) -> DataFrame:
        extracts = self._extracts("contacts")
        exported = write_contact_export(extracts, self._output_dir).result
        return _count_per_account(
            extracts.chains,
            exported_contacts=exported,
            broken_contact_extracts=extracts.incomplete(),
        )

    def export_deals(self) -> DataFrame:
        extracts = self._extracts("deals")
        exported = write_deal_export(extracts, self._output_dir).result
        return _summarize_deal_job(extracts, exported_deals=exported)

    def load_deals(self) -> DataFrame:
        extracts = self._extracts("deals")
        warehouse = Warehouse(self._spark, self._input_dir, self._output_dir)
        report = load_extracts_to_warehouse(
            extracts, warehouse, tag=f"run-{self._run_id}"
        )
        return _summarize_deal_job(extracts, staged_deals=report.staged)

    def build_property_catalog(self) -> DataFrame:
        catalog = write_catalog(self._spark, self._input_dir, self._output_dir).result
        responses = read_input(self._spark, self._input_dir, "property_responses")
        return _count_per_account(responses, catalog_rows=catalog)

    def _receipt(self, name: str) -> VersionedTable:
        return VersionedTable(
            self._spark, f"{self._output_dir}/runs/{self._run_id}/{name}"
        )


def _summarize_deal_job(extracts: Extracts, **named_dfs: DataFrame) -> DataFrame:
    return _count_per_account(
        extracts.chains, broken_deal_extracts=extracts.incomplete(), **named_dfs
    )


def _count_per_account(accounts: DataFrame, **named_dfs: DataFrame) -> DataFrame:
    """Return one row per account in ``accounts``, with its row count in each named DataFrame."""
    indicators = [
        df.select("account_id", lit(1).alias(name)) for name, df in named_dfs.items()
    ]
    return (
        union_by_name([accounts.select("account_id"), *indicators])
        .groupBy("account_id")
        .agg(*[count(name).alias(name) for name in named_dfs])
    )
