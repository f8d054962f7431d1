"""Strict parsing of event times carried as JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: yyyy-MM-dd, then 'T' or a space, HH:mm:ss, an optional
# fraction and an optional 'Z' or +HH:MM / -HH:MM offset.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_time(text: Column) -> Column:
    """Parse ISO-8601-like text to a UTC timestamp; anything else gives null.

    Text without a zone is read as UTC, whatever the session time zone.
    Impossible dates (2026-02-30) give null.  Spark's own cast also accepts a
    bare date or surrounding spaces, so the text is checked against
    ``TIME_PATTERN`` first.
    """
    zoned = F.when(text.rlike(ZONE_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIME_PATTERN), zoned.try_cast("timestamp"))
