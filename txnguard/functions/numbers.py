"""Lenient number and label parsing for values that arrive as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Label text that counts as fraud, after trimming and lower-casing.
TRUE_LABEL_WORDS = ["1", "true", "yes"]


def parse_decimal(text: Column) -> Column:
    """The number written in ``text`` (surrounding white space ignored), else null.

    Only plain decimals with an optional exponent are numbers; ``12,50``, ``$5``,
    ``N/A``, ``NaN`` or ``1.5d`` are not.
    """
    t = F.trim(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def as_double(col: Column, dtype=None, default: float | None = None) -> Column:
    """A double from a numeric or text column; junk and null give ``default``."""
    value = col.cast("double") if isinstance(dtype, NumericType) else parse_decimal(col.cast("string"))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def as_truncated_long(col: Column, dtype=None, default: int | None = 0) -> Column:
    """An integer from a numeric or text column, decimals truncated toward zero."""
    value = as_double(col, dtype)
    value = F.when(F.abs(value) < 9.2e18, value.cast("long"))
    return value if default is None else F.coalesce(value, F.lit(default).cast("long"))


def label_from_text(col: Column) -> Column:
    """1 when the value, as trimmed lower-case text, is 1, true or yes; else 0."""
    t = F.lower(F.regexp_replace(col.cast("string"), r"(?U)^\s+|\s+$", ""))
    return F.when(t.isin(TRUE_LABEL_WORDS), 1).otherwise(0)


def finite(col: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != float("inf"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0.0 when the denominator is zero or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
