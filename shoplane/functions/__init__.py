"""Column-level building blocks, all built-in Spark expressions (no UDFs)."""

from shoplane.functions.ids import valid_int_id
from shoplane.functions.money import scale_amount
from shoplane.functions.times import parse_time

__all__ = ["valid_int_id", "scale_amount", "parse_time"]
