"""Strict coercion of sales text into typed values.

All of these are built-in column expressions, so they stay inside whole-stage
code generation; an unparseable value becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens: a field exactly equal to one of these reads as null
# (case and surrounding white space matter).
NA_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# A plain decimal number: optional sign, digits with an optional fraction
# ("12." and ".5" allowed) and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ASCII white space trimmed around numbers: space, tab, LF, VT, FF, CR.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"

# Accepted load timestamp layouts (a fraction of a second is optional on the
# first two); the third has no seconds.
TIMESTAMP_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
TIMESTAMP_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}$"


def na_to_null(c: Column) -> Column:
    """Read a missing-value token as null, leaving every other text unchanged."""
    return F.when(~c.isin(NA_TOKENS), c)


def parse_number(c: Column) -> Column:
    """Exact decimal value of a numeric text, or null when it is not a number.

    Parsing goes through decimal(38,18): a double would accept ``NaN`` or
    ``Infinity`` and lose exactness; an int would reject ``3.7``.
    """
    t = F.regexp_replace(c, _EDGE_SPACE, "")
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,18)"))


def to_price(c: Column) -> Column:
    """Price rounded half away from zero to cents; null if it overflows decimal(10,2)."""
    return F.round(parse_number(c), 2).try_cast("decimal(10,2)")


def to_quantity(c: Column) -> Column:
    """Quantity truncated toward zero ("3.7" gives 3); null outside int range."""
    return parse_number(c).try_cast("int")


def to_date_strict(c: Column) -> Column:
    """A date written exactly as eight ASCII digits yyyyMMdd, else null."""
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def to_load_timestamp(c: Column) -> Column:
    """A timestamp in one of the accepted layouts, without time zone, else null."""
    iso = F.when(c.rlike(TIMESTAMP_ISO), F.regexp_replace(c, "T", " "))
    slash = F.when(c.rlike(TIMESTAMP_SLASH), F.concat(F.regexp_replace(c, "/", "-"), F.lit(":00")))
    return F.coalesce(iso, slash).try_cast("timestamp_ntz")
