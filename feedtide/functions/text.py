"""String expressions for names, URLs and user-entered numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A *[+-]?[0-9]+ *\z"


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign and surrounding spaces, returning null if invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def url_file_name(url: Column | str) -> Column:
    """Return the text after the last ``/``: the whole string if there is none, empty for a trailing slash."""
    return F.substring_index(url, "/", -1)


def url_account_name(url: Column | str) -> Column:
    """Return the first hostname label of an endpoint URL, or an empty string if it has no ``//``."""
    return F.substring_index(F.split_part(url, F.lit("//"), F.lit(2)), ".", 1)


def scope_owner(scope: Column | str) -> Column:
    """Extract the owner from ``owner/repo``. A scope without a slash is returned unchanged."""
    return F.substring_index(scope, "/", 1)


def single_line(text: Column | str) -> Column:
    """Replace each line feed with a space."""
    return F.replace(text, F.lit("\n"), F.lit(" "))
