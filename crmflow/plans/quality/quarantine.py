"""Quarantine values that type coercion would silently convert to null."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from crmflow.functions.coerce import coerce_number, coerce_timestamp
from crmflow.functions.evaluation import with_column_no_pushdown
from crmflow.functions.text import is_blank
from crmflow.operators.records import filter_active
from crmflow.scratch import resolve_output_dir
from crmflow.sinks.tables import publish
from crmflow.sources.feeds import deduplicate_deliveries
from crmflow.sources.inputs import Inputs, read_input


def quarantine_bad_values(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """List unparseable values and missing ids or versions in the active deal deliveries.

    Invalid deliveries are written in full to ``quarantined_deliveries`` with their failed checks.
    """
    deliveries = filter_active(read_input(spark, input_dir, "deal_updates"))
    problems = array(
        _flag_problem("id", "missing", isnull("id")),
        _flag_problem("updated_at", "missing", is_blank("updated_at")),
        _flag_unparseable("created_at", coerce_timestamp),
        _flag_unparseable("updated_at", coerce_timestamp),
        _flag_unparseable("properties.amount", coerce_number),
        _flag_unparseable("properties.createdate", coerce_timestamp),
    )
    validated = with_column_no_pushdown(deliveries, "problems", array_compact(problems))
    # Deduplicate after filtering so that only the few invalid deliveries are shuffled.
    invalid = deduplicate_deliveries(validated.filter("size(problems) > 0"))
    written = publish(
        invalid, f"{resolve_output_dir(spark, output_dir)}/quarantined_deliveries"
    )
    return written.select("delivery_no", "account_id", "id", inline("problems")).select(
        "delivery_no", "field", "account_id", "id", "problem", "raw_value"
    )


def _flag_problem(path: str, problem: str, condition: Column) -> Column:
    details = struct(
        lit(path.removeprefix("properties.")).alias("field"),
        lit(problem).alias("problem"),
        col(path).alias("raw_value"),
    )
    return when(condition, details)


def _flag_unparseable(path: str, parser: Callable[[Column], Column]) -> Column:
    return _flag_problem(
        path, "unreadable", ~is_blank(path) & isnull(parser(col(path)))
    )
