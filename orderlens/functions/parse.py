"""Text-to-type parsing as Column expressions.

Export and report fields arrive as text.  Every parser here validates the
text with a pattern first and only then casts with `try_cast`, so a value
either parses exactly or yields null (never a silently truncated number, as a
bare cast of '1.5' to int would give).  The same patterns drive the rejects
report, which lists values that are present but do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, digits.
INT_PATTERN = r"^[+-]?[0-9]+$"
# Export money text: optional minus, digits, optional dot and up to two digits.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{0,2})?$"
# Export timestamp text, e.g. '2023-01-05 23:00:00 -0500'.
EXPORT_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
EXPORT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss Z"
# Calendar date at the start of a text, e.g. the day of '2023-01-05 23:00:00 -0500'.
LEADING_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def blank_to_null(c: Column | str) -> Column:
    """Null for null, empty or all-blank text; the text unchanged otherwise."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def parse_int(c: Column | str, type_name: str = "int") -> Column:
    """Integer from text with optional sign; blanks around are allowed.

    Out-of-range values give null, as do decimals and thousands commas.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_PATTERN), _try_cast(t, type_name))


def decimal_pattern(scale: int) -> str:
    """Optional sign, digits, optional dot and at most `scale` decimals."""
    return rf"^[+-]?[0-9]+(\.[0-9]{{0,{scale}}})?$"


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal from text within the target scale; commas and overflow give null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(decimal_pattern(scale)), _try_cast(t, f"decimal({precision},{scale})"))


def parse_money(c: Column | str) -> Column:
    """Export money text ('41.00', '-3.5') as decimal(18,2); else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(MONEY_PATTERN), _try_cast(t, "decimal(18,2)"))


def parse_export_timestamp(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS +HHMM' as an instant; other forms give null.

    The offset is honoured, so the result is the UTC instant of the local
    wall-clock time written in the export.
    """
    t = F.trim(_col(c))
    return F.when(
        t.rlike(EXPORT_TS_PATTERN), F.try_to_timestamp(t, F.lit(EXPORT_TS_FORMAT))
    )


def leading_date(c: Column | str) -> Column:
    """The calendar date written at the start of the text, offset ignored.

    '2023-01-05 23:00:00 -0500' gives 2023-01-05 (the local day, not the UTC
    day).  Empty, other formats and impossible dates give null.
    """
    day = F.regexp_extract(_col(c), LEADING_DATE_PATTERN, 1)
    return F.when(day != "", _try_cast(day, "date"))


def email_key(c: Column | str) -> Column:
    """Customer key: email without surrounding white space, lower-cased.

    Empty or null gives null (no customer).  White space includes tabs and
    line breaks, not only blanks.
    """
    stripped = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(stripped != "", F.lower(stripped))
