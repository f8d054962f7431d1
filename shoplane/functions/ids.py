"""Validation of numeric ids sent as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647

# Digits with surrounding white space; leading zeros are captured apart so
# that zero-padding never counts against the 32-bit range.
_ID_PATTERN = r"^\s*0*([0-9]+)\s*$"


def valid_int_id(text: Column) -> Column:
    """The INT value of an id, or null when it is not a valid one.

    Valid: after ignoring surrounding white space, one or more ASCII digits
    whose value fits a signed 32-bit int.  ``007`` and ``7`` are both 7;
    ``u1``, ``1.5``, empty text, null and ``3000000000`` are invalid.
    """
    digits = F.regexp_extract(text, _ID_PATTERN, 1)
    ok = text.rlike(_ID_PATTERN) & (F.length(digits) <= 10)
    value = digits.try_cast("bigint")
    return F.when(ok & (value <= F.lit(INT_MAX)), value.cast("int"))
