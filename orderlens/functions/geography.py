"""US state rollups used by the location dimension and the modelling table.

Codes are compared exactly (upper-case two-letter postal codes); anything
else, including lower-case or padded codes, territories and Canadian
provinces, falls to 'Other' (or 'Tier 3' for the market tier).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US Census divisions by postal code (DC counted in South Atlantic).
CENSUS_DIVISIONS = {
    "New England": ["CT", "ME", "MA", "NH", "RI", "VT"],
    "Mid-Atlantic": ["NJ", "NY", "PA"],
    "East North Central": ["IL", "IN", "MI", "OH", "WI"],
    "West North Central": ["IA", "KS", "MN", "MO", "NE", "ND", "SD"],
    "South Atlantic": ["DE", "FL", "GA", "MD", "NC", "SC", "VA", "WV", "DC"],
    "East South Central": ["AL", "KY", "MS", "TN"],
    "West South Central": ["AR", "LA", "OK", "TX"],
    "Mountain": ["AZ", "CO", "ID", "MT", "NV", "NM", "UT", "WY"],
    "Pacific": ["AK", "CA", "HI", "OR", "WA"],
}

# US Census regions as unions of divisions.
CENSUS_REGIONS = {
    "Northeast": ["New England", "Mid-Atlantic"],
    "Midwest": ["East North Central", "West North Central"],
    "South": ["South Atlantic", "East South Central", "West South Central"],
    "West": ["Mountain", "Pacific"],
}

# Market tiers by state economy size; all other values are Tier 3.
MARKET_TIERS = {
    "Tier 1": ["CA", "TX", "NY", "FL"],
    "Tier 2": ["IL", "PA", "OH", "GA", "NJ", "WA", "NC", "VA", "MA", "MI", "MD", "CO",
               "AZ", "TN", "IN", "MN", "WI", "MO", "OR", "SC", "AL", "LA", "KY", "CT",
               "UT", "OK", "NV"],
}

# Shipping zones by postal code.
SHIPPING_ZONES = {
    "Pacific/Mountain": ["CA", "OR", "WA", "NV", "AZ", "UT", "ID", "MT", "WY", "CO",
                         "NM", "AK", "HI"],
    "South Central": ["TX", "OK", "AR", "LA", "MS", "AL", "TN", "KY"],
    "Southeast": ["FL", "GA", "SC", "NC", "VA", "WV", "MD", "DE", "DC"],
    "Northeast Corridor": ["NY", "NJ", "PA", "CT", "RI", "MA", "VT", "NH", "ME"],
    "Midwest": ["OH", "IN", "IL", "MI", "WI", "MN", "IA", "MO", "ND", "SD", "NE", "KS"],
}


def _lookup(state: Column, groups: dict[str, list[str]], default: str) -> Column:
    expr = None
    for label, codes in groups.items():
        cond = state.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def census_division(state: Column) -> Column:
    return _lookup(state, CENSUS_DIVISIONS, "Other")


def census_region(state: Column) -> Column:
    codes = {
        region: [code for division in divisions for code in CENSUS_DIVISIONS[division]]
        for region, divisions in CENSUS_REGIONS.items()
    }
    return _lookup(state, codes, "Other")


def market_tier(state: Column) -> Column:
    return _lookup(state, MARKET_TIERS, "Tier 3")


def shipping_zone(state: Column) -> Column:
    return _lookup(state, SHIPPING_ZONES, "Other")
