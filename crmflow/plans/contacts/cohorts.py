"""Contact-to-customer conversion by monthly cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, explode, when

from crmflow.functions import stages
from crmflow.functions.coerce import coerce_timestamp
from crmflow.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    to_month,
)
from crmflow.operators.joins import lookup_join
from crmflow.operators.nested import with_contact_links
from crmflow.operators.records import parse_timestamps
from crmflow.scratch import materialize
from crmflow.sources.feeds import read_current_records
from crmflow.sources.inputs import Inputs
from crmflow.sources.staging import get_current_deals, read_staging


def contact_conversion_cohorts(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Report contacts with a deal, contacts with a won deal, and time to win by creation month.

    Time to win runs from a contact's creation to the first won deal closed at or after that time.
    """
    contacts = parse_timestamps(
        read_current_records(spark, input_dir, "contacts"), ["created_at"]
    )
    contacts = materialize(contacts.select("id", "account_id", "created_at"))
    links = with_contact_links(
        get_current_deals(read_staging(spark, input_dir))
    ).select(
        stages.is_won().alias("won"),
        coerce_timestamp(col("closedate")).alias("closed_at"),
        explode("links.id").alias("id"),
    )
    micros_to_close = micros_between("created_at", "closed_at")
    outcomes = (
        lookup_join(links, contacts.drop("account_id"), ["id"], "inner")
        .groupBy("id")
        .agg(
            count("*").alias("links"),
            bool_or("won").alias("is_customer"),
            F.min(when(col("won") & (micros_to_close >= 0), micros_to_close)).alias(
                "wait"
            ),
        )
    )
    return (
        contacts.join(outcomes, "id", "left")
        .groupBy("account_id", to_month("created_at").alias("cohort_month"))
        .agg(
            count("*").alias("contact_count"),
            count("links").alias("with_deal"),
            count_if("is_customer").alias("customers"),
            (count_if("is_customer") / count("*")).alias("conversion"),
            (avg("wait") / (SECONDS_PER_DAY * MICROS_PER_SECOND)).alias(
                "mean_days_to_win"
            ),
        )
    )
