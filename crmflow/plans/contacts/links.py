"""Join deals to their contacts. A contact with many deals, such as a reseller, can be a hot key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    sort_array,
    when,
)

from crmflow.functions import stages
from crmflow.functions.text import normalize_text
from crmflow.operators.joins import lookup_join
from crmflow.operators.nested import with_contact_links
from crmflow.operators.records import is_active
from crmflow.scratch import resolve_output_dir
from crmflow.sinks.tables import publish
from crmflow.sources.feeds import read_current_contacts, get_latest_records, read_feed
from crmflow.sources.inputs import Inputs
from crmflow.sources.staging import get_current_deals, read_staging


def deal_contact_links(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write the ``deal_contact_links`` table, flagging links to archived or unknown contacts."""
    links = (
        with_contact_links(get_current_deals(read_staging(spark, input_dir)))
        .selectExpr("id AS deal_id", "inline(links) AS (contact_id, link_type)")
        .filter(isnotnull("contact_id"))
        # Each group is bounded by the size of a single deal's links array.
        .groupBy("deal_id", "contact_id")
        .agg(sort_array(collect_set("link_type")).alias("link_types"))
    )
    contacts = get_latest_records(
        read_feed(spark, input_dir, "contacts"), ["email"]
    ).select(
        col("id").alias("contact_id"),
        when(is_active(), "active").otherwise("archived").alias("status"),
        "email",
    )
    links_with_status = lookup_join(links, contacts, ["contact_id"]).selectExpr(
        "deal_id",
        "contact_id",
        "link_types",
        "nvl(status, 'unknown') AS contact_status",
        "email",
    )
    return publish(
        links_with_status, f"{resolve_output_dir(spark, output_dir)}/deal_contact_links"
    )


def won_amount_by_company(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Attribute each won deal to the company of its first linked contact that has one.

    Deals without such a contact are grouped under a null account and company.
    """
    won_deals = get_current_deals(read_staging(spark, input_dir)).filter(
        stages.is_won()
    )
    links = with_contact_links(won_deals).selectExpr(
        "id AS deal_id", "amount", "posexplode_outer(links.id) AS (pos, contact_id)"
    )
    contact_companies = (
        read_current_contacts(spark, input_dir)
        .withColumn("company", normalize_text("company"))
        .filter("company != ''")
        .selectExpr("id AS contact_id", "struct(account_id, company) AS employer")
    )
    return (
        lookup_join(links, contact_companies, ["contact_id"])
        .groupBy("deal_id", "amount")
        .agg(expr("min_by(employer, nvl2(employer, pos, NULL)) AS employer"))
        .groupBy("employer.account_id", "employer.company")
        .agg(count("*").alias("won_deals"), F.sum("amount").alias("won_amount"))
    )
