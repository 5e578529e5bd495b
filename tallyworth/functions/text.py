"""Normalization of manually entered labels. Case conversion applies only to ASCII letters."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworth.functions.columns import ColumnOrName

# Space, tab and no-break space.
WHITESPACE_CHARS = " \t\N{NO-BREAK SPACE}"


def lower_without_whitespace(text: ColumnOrName) -> Column:
    """Convert to lowercase and remove all `WHITESPACE_CHARS`."""
    return F.translate(text, ascii_uppercase + WHITESPACE_CHARS, ascii_lowercase)


def trim_upper(text: ColumnOrName) -> Column:
    """Trim leading and trailing `WHITESPACE_CHARS` and convert to uppercase."""
    return F.translate(
        F.btrim(text, F.lit(WHITESPACE_CHARS)), ascii_lowercase, ascii_uppercase
    )
