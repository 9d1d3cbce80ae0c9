"""Strict parsers for numbers and timestamps. Malformed input returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, regexp_extract, when

# A plain cast would also accept "NaN", "1d", hexadecimal numbers and dates without a time.
_DECIMAL_PATTERN = r"\A *+[+-]?+(\d++\.?+\d*+|\.\d++)([eE][+-]?+\d++)?+ *+\z"
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_TIMESTAMP_PATTERN = rf"\A{_PADDING_PATTERN}((?!0000)\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\d){_PADDING_PATTERN}\z"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    # Adding zero normalizes -0.0 to 0.0.
    number = text.try_cast("double") + 0.0
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss.SSS`` timestamp, ignoring surrounding whitespace."""
    return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so downstream operators do not recompute it.

    Spark inlines a column's expression into every filter on it, unless it comes from a generator.
    """
    return explode(array(expr))
