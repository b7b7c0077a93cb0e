"""Text clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's str.strip() sees it (space, tab,
# carriage return, newline, vertical tab, form feed and Unicode spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space, tabs and line breaks included (``trim`` keeps tabs)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def text_or_empty(col: Column) -> Column:
    """Stripped text, with null read as the empty string."""
    return strip_ws(F.coalesce(col.cast("string"), F.lit("")))


def blank_to_null(col: Column) -> Column:
    """Null for empty text, the value otherwise."""
    return F.when(col != "", col)
