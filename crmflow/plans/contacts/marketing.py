"""Marketing eligibility reports for contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    substring_index,
)

from crmflow.functions.coerce import coerce_boolean
from crmflow.functions.text import email_address, normalize_text
from crmflow.sources.feeds import read_current_contacts
from crmflow.sources.inputs import Inputs


def marketable_contacts_by_domain(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Count each account's contacts, distinct addresses and marketable contacts by email domain."""
    contacts = read_current_contacts(spark, input_dir).select(
        "account_id",
        email_address("email").alias("address"),
        coerce_boolean(normalize_text("hs_marketable_status")).alias("is_marketable"),
    )
    domain = substring_index("address", "@", -1).alias("domain")
    return contacts.groupBy("account_id", domain).agg(
        count("*").alias("contact_count"),
        count_distinct("address").alias("addresses"),
        count_if("is_marketable").alias("marketable"),
        count_if(~col("is_marketable")).alias("not_marketable"),
        count_if(isnull("is_marketable")).alias("undecided"),
    )
