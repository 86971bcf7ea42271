"""Line-item and order classification expressions.

All substring tests are case-insensitive (`ilike`), matching the storefront
reports where product and code names are typed by hand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark tax, fee and other non-product lines (case-insensitive).
# 'Fee' also catches 'Coffee': the rule is kept as the warehouse defines it.
JUNK_NAME_SUBSTRINGS = [
    "Tax", "Transit", "District", "Fee", "commission", "processing fee", "County",
    "City Tax", "State Tax", "Discount Cards",
]
# A bare number such as '12' or '12.5' is not a product.
BARE_NUMBER_PATTERN = r"^[0-9]+\.?[0-9]*$"
JUNK_EXACT_NAMES = ["Low"]

# Product categories, first case-insensitive substring match wins.
PRODUCT_CATEGORIES = [
    ("Bundle", "Bundle"),
    ("Product A", "Product A"),
    ("Product B", "Product B"),
    ("Product C", "Product C"),
    ("Product D", "Product D"),
    ("Product E", "Product E"),
    ("Package Protection", "Package Protection"),
    ("Gift Card", "Gift Card"),
    ("Sample", "Sample"),
]
OTHER_CATEGORY = "Other"

# Line names whose quantity does not count as products sold (ilike patterns).
UNCOUNTED_NAME_PATTERNS = ["Package Protection%", "%commission%", "%Sample%", "%Stuff%"]
# Line names that count as samples (ilike patterns).
SAMPLE_NAME_PATTERNS = ["%Sample%", "%Stuff%"]
# Discount codes that mark a seeded / sample line (ilike patterns).  '%PR%'
# also matches promotional codes such as 'PROMO10'.
SAMPLE_CODE_PATTERNS = ["%sample%", "%PR%", "%content%", "%campaign%", "%influencer%", "%affiliate%"]
PACKAGE_PROTECTION_PATTERN = "Package Protection%"

# Operational discount-code buckets, first match wins; codes are lower-cased.
DISCOUNT_BUCKETS = [
    ("influencer / UGC / brand collab",
     ["influencer", "ugc", "content", "collab", "brand", "social", "amc"], ["pr"]),
    ("affiliate", ["affiliate"], []),
    ("free sample / giveaway", ["sample", "free", "giveaway", "review"], []),
    ("gift", ["gift"], []),
    ("wholesale / physician / internal", ["wholesale", "physician", "owner", "program"], []),
]
DEFAULT_BUCKET = "(no code / other)"
NO_CODE = "(none)"

# Meteorological seasons by month number; other months are Fall.
SEASONS = [("Winter", [12, 1, 2]), ("Spring", [3, 4, 5]), ("Summer", [6, 7, 8])]
DEFAULT_SEASON = "Fall"


def _any_ilike(c: Column, patterns: list[str]) -> Column:
    cond = None
    for p in patterns:
        term = c.ilike(p)
        cond = term if cond is None else (cond | term)
    return cond


def is_product_name(name: Column) -> Column:
    """True for names that belong in the product dimension (null for null names)."""
    junk = _any_ilike(name, [f"%{s}%" for s in JUNK_NAME_SUBSTRINGS])
    return (
        (name != "")
        & ~junk
        & ~name.rlike(BARE_NUMBER_PATTERN)
        & ~name.isin(JUNK_EXACT_NAMES)
    )


def product_category(name: Column) -> Column:
    expr = None
    for substring, label in PRODUCT_CATEGORIES:
        cond = name.ilike(f"%{substring}%")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_CATEGORY))


def counted_quantity(name: Column, quantity: Column) -> Column:
    """Quantity that counts as products sold: 0 for protection, commission and sample lines."""
    return F.when(_any_ilike(name, UNCOUNTED_NAME_PATTERNS), F.lit(0)).otherwise(quantity)


def sample_quantity(name: Column, code: Column, quantity: Column) -> Column:
    """Quantity of a line that counts as samples, by its name or its row's discount code."""
    cond = _any_ilike(name, SAMPLE_NAME_PATTERNS) | _any_ilike(code, SAMPLE_CODE_PATTERNS)
    return F.when(cond, quantity).otherwise(F.lit(0))


def is_package_protection(name: Column) -> Column:
    return name.ilike(PACKAGE_PROTECTION_PATTERN)


def discount_bucket(code: Column) -> Column:
    """Operational bucket of a discount code ('(none)' when absent)."""
    c = F.lower(F.coalesce(code, F.lit(NO_CODE)))
    expr = None
    for label, substrings, exact in DISCOUNT_BUCKETS:
        cond = None
        for s in substrings:
            term = c.contains(s)
            cond = term if cond is None else (cond | term)
        if exact:
            cond = cond | c.isin(exact)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_BUCKET))


def season_of_month(month: Column) -> Column:
    expr = None
    for label, months in SEASONS:
        cond = month.isin(months)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_SEASON))
