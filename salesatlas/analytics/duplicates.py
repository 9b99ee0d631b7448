"""Entity resolution: find customer records that refer to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    trim,
    when,
)

from salesatlas.functions.text import clean_text
from salesatlas.operators.components import with_component
from salesatlas.operators.joins import skew_safe_join


def build_shared_contact_edges(customers: DataFrame) -> DataFrame:
    """Build edges from each customer to the lowest customer ID with the same email or phone.

    This produces one edge per customer and shared contact, rather than one per pair. Emails are
    compared case-insensitively. Blank values and all-zero phones are ignored as placeholders.
    """
    phone = trim("telefono")
    contacts = array(
        concat(lit("email "), lower(clean_text("email"))),
        concat(lit("phone "), when(phone.rlike("[^0]"), phone)),
    )
    customer_contacts = customers.select(
        "clienteid", explode(contacts).alias("contact")
    ).dropna()
    shared_contacts = (
        customer_contacts.groupBy("contact")
        .agg(F.min("clienteid").alias("smallest"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    return skew_safe_join(customer_contacts, shared_contacts, "contact").select(
        "clienteid", "smallest"
    )


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Assign each customer to a connected component of the shared-contact graph."""
    return with_component(
        customers.select("clienteid", "ciudadid"),
        "clienteid",
        build_shared_contact_edges(customers),
        "group_id",
        group_size=count("*"),
        city_count=count_distinct("ciudadid"),
    )
