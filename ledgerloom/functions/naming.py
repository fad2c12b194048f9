"""Header normalisation, the rule by which file columns bind to sales columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(c: Column) -> Column:
    """Lower-case a header name and turn every space and '-' into '_'.

    Nothing is trimmed, so " City" becomes "_city"; applying it twice changes
    nothing.
    """
    return F.regexp_replace(F.lower(c), "[ -]", "_")


def header_fields(header: Column) -> Column:
    """The header split on commas, empty fields kept."""
    return F.split(header, ",", -1)


def normalized_header(header: Column) -> Column:
    """Array of normalised names of a header line, in file order."""
    return F.transform(header_fields(header), lambda x: normalize_name(x))
