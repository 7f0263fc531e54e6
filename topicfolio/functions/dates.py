"""Publication-date parsing, JVM-side and strict about shape and calendar.

A date parses when it has the shape ``YYYY``, ``YYYY-MM``, ``YYYY-MM-DD`` or
``YYYYMMDD``, optionally followed by ``T`` and a time of day
(``HH[:MM[:SS[.fraction]]]`` or ``HH[MM[SS[.fraction]]]`` with an optional ``Z`` or ``+HH[:MM]`` offset),
and when month and day exist in the calendar.  A missing month or day counts
as the first.  Loose shapes such as ``2020-5-7`` and junk do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"(?:T([01][0-9]|2[0-3])" \
        r"(?::[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?|[0-5][0-9](?:[0-5][0-9](?:\.[0-9]+)?)?)?(?:Z|[+-][01][0-9](?::?[0-5][0-9])?)?)?"
# Groups: 1 year; 2 month and 3 day of the dashed form; 4 month and 5 day of the compact form.
# Anchored with \z (end of input): Java's $ would also accept a trailing line break.
DATE_SHAPE = r"^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?|([0-9]{2})([0-9]{2}))?" + _TIME + r"\z"
FULL_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_publication_date(text: Column) -> Column:
    """The calendar date a publication-date text denotes, or NULL if it does not parse."""
    shaped = F.coalesce(text, F.lit("")).rlike(DATE_SHAPE)
    year = F.regexp_extract(text, DATE_SHAPE, 1)
    month = F.coalesce(
        F.nullif(F.regexp_extract(text, DATE_SHAPE, 2), F.lit("")),
        F.nullif(F.regexp_extract(text, DATE_SHAPE, 4), F.lit("")),
        F.lit("01"),
    )
    day = F.coalesce(
        F.nullif(F.regexp_extract(text, DATE_SHAPE, 3), F.lit("")),
        F.nullif(F.regexp_extract(text, DATE_SHAPE, 5), F.lit("")),
        F.lit("01"),
    )
    iso = F.concat_ws("-", year, month, day)
    return F.when(shaped, iso.try_cast("date"))


def strict_full_date(text: Column) -> Column:
    """The date of an exact ``YYYY-MM-DD`` text with a valid calendar day, else NULL."""
    return F.when(F.coalesce(text, F.lit("")).rlike(FULL_DATE_SHAPE), text.try_cast("date"))
