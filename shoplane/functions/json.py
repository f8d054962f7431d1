"""Decoding JSON values once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

# A key that no message uses.
MARKER = "\u0001end"


def enclosed(text: Column) -> Column:
    """``text`` as the first element of a JSON array whose last element is a marker.

    The parser stops at the bracket that closes its array and ignores what
    follows, so text such as ``{"a": 1}] junk`` passes for one value.  Here it
    would cut off the marker: text is exactly one value if the array has two
    elements and the marker is the second.
    """
    return F.concat(F.lit("["), text, F.lit(',{"\\u0001end":true}]'))


def is_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object; false for a null text."""
    values = F.from_json(enclosed(text), ArrayType(StructType([StructField(MARKER, BooleanType())])), {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(values) == 2) & values[0].isNotNull() & values[1][MARKER], F.lit(False))


def decode_json(df: DataFrame, text: Column, schema: StructType, keep: tuple[str, ...] = (),
                names: dict[str, str] | None = None) -> DataFrame:
    """``keep`` columns plus one column per field of ``schema`` parsed from ``text``.

    The value is parsed exactly once per row.  Spark would otherwise push a
    filter on a decoded field below the decoding projection and substitute
    ``from_json`` into the predicate, parsing the text again for every field
    the filter names, and before any repartition meant to spread the parsing.
    Producing the fields through a generator (``inline`` of a one-element
    array) keeps such filters above the single parse.

    Decoding is permissive about fields: unknown keys are ignored and missing
    keys are null.  It is strict about the text: anything but exactly one JSON
    object (trailing text, two objects, single quotes) yields a row of nulls
    that is kept (``sole_value``).
    ``names`` renames fields (JSON key to column name).
    """
    renamed = StructType([StructField((names or {}).get(f.name, f.name), f.dataType) for f in schema.fields])
    marked = StructType([*schema.fields, StructField(MARKER, BooleanType())])
    values = F.from_json(enclosed(text), ArrayType(marked), {"allowSingleQuotes": "false"})

    def sole_value(found: Column) -> Column:
        alone = (F.size(found) == 2) & found[0][MARKER].isNull() & found[1][MARKER]
        return F.when(alone, F.struct(*[found[0][f.name].alias(f.name) for f in schema.fields])).cast(renamed)

    return df.select(*keep, F.inline(F.transform(F.array(values), sole_value)))
