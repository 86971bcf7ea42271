"""A copy of the order export for people who may not see who bought what."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse, products
from orderlens.functions.pseudonym import customer_hash
from orderlens.plans.families import family_columns

# Export columns that say nothing about a person or a product.
SHARED_COLUMNS = [
    "line_uid", "source_file", "name", "email", "financial_status", "paid_at", "created_at", "accepts_marketing", "subtotal", "total",
    "refunded_amount", "discount_code", "discount_amount", "shipping_province", "source", "lineitem_quantity", "lineitem_price",
]


def shareable_export(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Every export line without contact details and product names.

    Emails become the whole SHA-256 of the customer key, so customers stay apart and the customer
    jobs give the same figures; blank emails become empty texts.  Discount codes, which may name
    people, become their operational bucket, and products their family.
    """
    excluded, family = family_columns(rules)
    email, code = F.col("email"), F.col("discount_code")
    hidden = {
        "email": F.when(email.isNotNull(), F.coalesce(customer_hash(parse.email_key(email), 64), F.lit(""))),
        "discount_code": F.when(code != "", products.discount_bucket(code)).otherwise(code),
    }
    return lines.select(*[hidden[c].alias(c) if c in hidden else c for c in SHARED_COLUMNS], excluded.alias("excluded"), family.alias("family"))
