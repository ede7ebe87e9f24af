"""Strict parsers for the shop's text formats. Malformed input yields null instead of failing the job."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.ratings import finite_or_null
from shelfwise.settings import RATING_MARKER

# Trim U+0000 through U+0020 (space). No-break and ideographic spaces are preserved.
TRIM_CHARS = "".join(map(chr, range(0x21)))

# ASCII decimal formats. Possessive quantifiers keep matching linear on long malformed input.
INTEGER_PATTERN = r"[+-]?+[0-9]++"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing ``TRIM_CHARS``."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def fields(text: Column | str, separator: str, num_fields: int) -> Column:
    """Split text into its first ``num_fields`` fields, followed by any remainder. Quotes are treated as literals."""
    return F.split(text, re.escape(separator), num_fields + 1)


def is_blank(text: Column) -> Column:
    """Return whether the text is null or empty after trimming."""
    return text.isNull() | _matches_pattern(text, "")


def integer(text: Column) -> Column:
    """Parse a 64-bit integer such as ``+7`` or ``007``, but not ``7.0``. Surrounding ``TRIM_CHARS`` are allowed."""
    return F.when(_matches_pattern(text, INTEGER_PATTERN), text.try_cast("bigint"))


def number(text: Column) -> Column:
    """Parse a finite double such as ``4``, ``.5`` or ``4.5e0``. Surrounding ``TRIM_CHARS`` are allowed."""
    return F.when(
        _matches_pattern(text, NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def extract_rating_payload(
    log_text: Column | str, marker: str = RATING_MARKER
) -> Column:
    """Extract the trimmed text between the first marker and the next marker or end of line; null without a marker."""
    return F.when(
        F.contains(log_text, F.lit(marker)),
        trimmed(F.split_part(log_text, F.lit(marker), F.lit(2))),
    )


def labels(delimited_text: Column | str) -> Column:
    """Split pipe-delimited text into distinct, trimmed, non-empty labels."""
    return F.array_distinct(
        F.array_remove(F.transform(F.split(delimited_text, r"\|"), trimmed), "")
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A[\x00-\x20]*+{pattern}[\x00-\x20]*+\z")
