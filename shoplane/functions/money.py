"""Exact money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any real price with eight decimals of headroom.
AMOUNT_DECIMAL = "decimal(27,8)"


def scale_amount(amount: Column, factor: Column) -> Column:
    """``round(amount * factor, 2)`` in decimal arithmetic, half-up, as DOUBLE.

    Doing it in binary floating point makes ties such as 10.05 * 1.10 round
    the wrong way; decimals round them as written.  A null factor leaves the
    amount unchanged; a null amount stays null.  Amounts too large for the
    decimal, where cents mean nothing, are multiplied as they are.
    """
    exact = F.round(amount.try_cast(AMOUNT_DECIMAL) * factor.cast("decimal(10,6)"), 2).cast("double")
    scaled = F.coalesce(exact, amount * factor.cast("double"))
    return F.when(factor.isNull(), amount).otherwise(scaled)
