"""Column expressions for cleaning text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    expr,
    size,
    struct,
    transform,
    when,
)

from kitchenwatch.schema import MISSING

# Characters with the Unicode White_Space property. Spark's trim() removes only spaces by default.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Strings that upstream tools produce when serializing a missing value.
MISSING_TOKENS = ("nan", "NaN")


def strip(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace from ``column``.

    Trimming by a character set is slow, so text that starts and ends with a visible ASCII
    character is returned unchanged.
    """
    text = f"`{column}`"
    last_byte = f"substring(binary({text}), -1)"
    is_trimmed = f"{text} >= '!' AND {text} <= '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return expr(f"if({is_trimmed}, {text}, btrim({text}, '{WHITE_SPACE}'))")


def mend_missing(column: str, otherwise: Column | None = None) -> Column:
    """Replace exact missing-value tokens with ``N/A``, and the rest with ``otherwise`` if given."""
    text = col(column)
    normalized = when(text.isin(*MISSING_TOKENS), MISSING)
    return normalized.otherwise(text if otherwise is None else otherwise)


def array_mode(values: Column) -> Column:
    """Return the most frequent non-null element of a short array, or the smallest on a tie.

    For many small groups this is much cheaper than the ``mode`` aggregate, whose cost is
    dominated by buffer serialization.
    """

    def sort_key(value: Column) -> Column:
        frequency = size(F.filter(values, lambda x: x == value))
        return struct(-frequency, value.alias("value"))

    return array_min(transform(array_distinct(values), sort_key))["value"]
