"""People who order under several emails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse
from orderlens.operators.components import linked_groups
from orderlens.plans.orders import order_fields


def customer_identities(lines: DataFrame) -> DataFrame:
    """One row per customer email with the person behind it, recognised by phone numbers.

    Emails whose orders share a phone number, however it is written, belong to one person, named by the
    least of these emails.  `hidden_repeat` marks emails with one order whose owner has ordered more often.
    """
    digits = F.regexp_replace("billing_phone", "[^0-9]", "")
    orders = order_fields(lines, ["email", "billing_phone"]).select(parse.email_key("email").alias("email"), F.when(digits != "", digits).alias("phone"))
    # Many orders have the same email and phone; from here on each pair is one row.
    pairs = orders.filter("email is not null").groupBy("email", "phone").agg(F.count(F.lit(1)).alias("orders"))
    groups = linked_groups(pairs.filter("phone is not null"), "email", "phone")
    people = (
        pairs.groupBy("email").agg(F.sum("orders").alias("email_orders"))
        .join(groups.withColumnRenamed("member", "email"), "email", "left").withColumn("person", F.coalesce("group", "email"))
    )
    totals = people.groupBy("person").agg(F.count(F.lit(1)).alias("person_emails"), F.sum("email_orders").alias("person_orders"))
    return people.join(totals, "person").select(
        "email", "person", "person_emails", "email_orders", "person_orders", ((F.col("email_orders") == 1) & (F.col("person_orders") > 1)).alias("hidden_repeat")
    )
