"""Column expressions for numeric parsing and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, when

INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*$"
NUMBER_PATTERN = (
    r"(?i)^\s*+[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf|infinity|nan)\s*$"
)


def to_number(text: Column) -> Column:
    """Parse a string as a double, ignoring surrounding whitespace; return null if not numeric.

    A plain cast would also accept Java literals, parsing a label such as ``12f`` as 12.
    """
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Check that the number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def share_true(flag: Column) -> Column:
    """Aggregate to the fraction of non-null flags that are true; null if all flags are null."""
    return avg(flag.cast("int"))
