"""Find and merge duplicate contacts and companies within an account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from crmflow.functions.text import email_address, normalize_text, is_blank, phone_digits
from crmflow.operators.components import connected_components
from crmflow.operators.joins import lookup_join
from crmflow.operators.similarity import find_similar_pairs
from crmflow.schemas import CONTACT_PROPERTIES
from crmflow.scratch import materialize
from crmflow.sources.feeds import FEED_ARRIVAL_ORDER, read_current_contacts
from crmflow.sources.inputs import Inputs

MIN_NAME_SIMILARITY = 0.6


def merge_contacts_by_email(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Merge contacts that share an email address, keeping each field's latest non-blank value."""
    recency = struct("updated_at", *FEED_ARRIVAL_ORDER)
    latest_values = [
        max_by(name, when(~is_blank(name), recency)).alias(name)
        for name in CONTACT_PROPERTIES
        if name != "email"
    ]
    return (
        read_current_contacts(spark, input_dir)
        .withColumn("email", email_address("email"))
        .filter(isnotnull("email"))
        .groupBy("account_id", "email")
        .agg(
            count("*").alias("contact_count"),
            max_by("id", recency).alias("surviving_id"),
            *latest_values,
        )
    )


def cluster_duplicate_contacts(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Cluster an account's contacts that are transitively linked by email or phone number.

    Emails and phone numbers are graph nodes, and each contact is an edge between the two. A
    placeholder shared by millions of contacts is then one high-degree node, avoiding a pairwise join.
    """
    account_id = col("account_id").cast("string")
    email_node = concat(account_id, lit(" mailto:"), email_address("email"))
    phone_node = concat(account_id, lit(" tel:"), phone_digits("phone"))
    contacts = materialize(
        read_current_contacts(spark, input_dir).select(
            "id", "account_id", email_node.alias("a"), phone_node.alias("b")
        )
    )
    components = connected_components(
        contacts.selectExpr("account_id AS scope", "a", "b").dropna()
    )

    nodes = contacts.selectExpr(
        "id", "account_id", "coalesce(a, b, 'id:' || id) AS node"
    )
    members = materialize(
        lookup_join(nodes, components, ["node"]).selectExpr(
            "id", "account_id", "coalesce(component, node) AS component"
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"], "inner").drop("component")


def similar_company_names(
    spark: SparkSession, input_dir: Inputs, min_similarity: float = MIN_NAME_SIMILARITY
) -> DataFrame:
    """Fuzzy-match company names within each account and return likely duplicate pairs."""
    names = read_current_contacts(spark, input_dir).select(
        "account_id", normalize_text("company").alias("name")
    )
    return find_similar_pairs(
        names.filter("length(name) >= 3").distinct(), "account_id", min_similarity
    )
