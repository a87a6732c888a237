"""Strictly typed reads of JSON fields.

``from_json`` with a typed schema converts a JSON number to text for a string
column and reads a zone-less date-time in the session zone.  Event envelopes
need exact JSON types, so their loosely typed fields are parsed as ``variant``
and converted here, still inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 date-time that carries a zone designator (Z or a numeric offset).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Largest epoch second that is still a valid timestamp (9999-12-31T23:59:59Z).
MAX_EPOCH_SECONDS = 253402300799


def variant_type(v: Column) -> Column:
    """Type name of a scalar variant such as ``STRING`` or ``BIGINT``."""
    return F.schema_of_variant(v)


def json_string(v: Column) -> Column:
    """The value of a variant holding a JSON string; NULL for any other JSON type."""
    return F.when(variant_type(v) == "STRING", F.variant_get(v, "$", "string"))


def json_integer(v: Column) -> Column:
    """The value of a variant holding a JSON integer within 64 bits, else NULL."""
    return F.when(variant_type(v).isin(*INTEGER_TYPES), F.variant_get(v, "$", "bigint"))


def json_instant(v: Column) -> Column:
    """Event time from a JSON field.

    An ISO-8601 date-time with a zone designator is converted to UTC; a JSON number
    is read as epoch seconds; anything else (including zone-less text) is NULL.
    """
    kind = variant_type(v)
    text = F.variant_get(v, "$", "string")
    number = F.try_variant_get(v, "$", "double")
    is_number = kind.isin(*INTEGER_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    return (
        F.when(
            (kind == "STRING") & text.rlike(ISO_INSTANT_PATTERN),
            text.try_cast("timestamp"),
        )
        .when(
            is_number & (F.abs(number) <= F.lit(MAX_EPOCH_SECONDS)),
            F.timestamp_seconds(number),
        )
    )


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (surrounding white space allowed)."""
    # As an array's only element, an object cannot have other text or a second value after it.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(alone & text.rlike(r"^\s*\{"), F.lit(False))


def _loose_type(kind: T.DataType, keep: tuple[str, ...]) -> T.DataType:
    """``kind`` with ``variant`` in place of text, except for the fields named in ``keep``."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, f.dataType if f.name in keep else _loose_type(f.dataType, keep)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_loose_type(kind.elementType, keep))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _exact_sql(value: str, kind: T.DataType, keep: tuple[str, ...], depth: int = 0) -> str:
    """SQL that turns ``value``, read under the loose type of ``kind``, into ``kind``."""
    if isinstance(kind, T.StringType):
        return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN variant_get({value}, '$', 'string') END"
    if isinstance(kind, T.ArrayType) and _loose_type(kind, keep) != kind:
        return f"transform({value}, e{depth} -> {_exact_sql(f'e{depth}', kind.elementType, keep, depth + 1)})"
    if isinstance(kind, T.StructType) and _loose_type(kind, keep) != kind:
        fields = (f"'{f.name}', " + (f"{value}.{f.name}" if f.name in keep else _exact_sql(f"{value}.{f.name}", f.dataType, keep, depth)) for f in kind)
        return f"CASE WHEN {value} IS NOT NULL THEN named_struct({', '.join(fields)}) END"
    return value


def exact_json_sql(text: str, schema: str, keep: tuple[str, ...] = ()) -> str:
    """SQL that parses the JSON ``text`` under ``schema``, with NULL for every field of another JSON type.

    ``from_json`` alone gives a number or an object in a text field as its text; that is what the
    fields named in ``keep`` get.
    """
    kind = T.StructType.fromDDL(schema)
    loose = _loose_type(kind, keep).simpleString()
    # A lambda over one element keeps the parse from being repeated for every field.
    return f"transform(array(from_json({text}, '{loose}')), p -> {_exact_sql('p', kind, keep)})[0]"
