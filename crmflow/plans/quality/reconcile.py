"""Reconcile the final table against the CRM extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from crmflow.operators.merge import plan_merge
from crmflow.plans.loads.deals import get_latest_extract_deals
from crmflow.sources.inputs import Inputs, read_input

_FINDING_SQL = """CASE
    WHEN action = 'insert' THEN 'missing'
    WHEN action = 'keep' THEN 'unlisted'
    WHEN old.updated_at IS NULL THEN 'frozen'
    WHEN new.updated_at IS NULL THEN 'unversioned'
    WHEN action = 'update' THEN 'stale'
    WHEN action = 'older' THEN 'ahead'
    WHEN old != new THEN 'drifted'
END"""


def reconcile_final_with_source(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return the deals that differ between the final table and the latest complete extracts.

    The next merge fixes ``missing`` and ``stale`` deals. It never fixes the others:
    ``unlisted`` (no longer in the CRM), ``frozen`` (null version in the table), ``unversioned``
    (null version in the CRM), ``ahead`` (newer than the CRM) and ``drifted`` (same version,
    different values).
    """
    plan = plan_merge(
        read_input(spark, input_dir, "deals_final"),
        get_latest_extract_deals(spark, input_dir),
    )
    return plan.selectExpr(
        "id",
        f"{_FINDING_SQL} AS finding",
        "new.updated_at AS source_updated_at",
        "old.updated_at AS final_updated_at",
        "new.amount AS source_amount",
        "old.amount AS final_amount",
    ).filter(isnotnull("finding"))
