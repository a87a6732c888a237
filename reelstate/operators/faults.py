"""Fields of a payload whose value does not fit the declared schema, and is therefore lost in typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstate.functions.dates import lenient_date
from reelstate.functions.json import INTEGER_TYPES
from reelstate.specs import COLLECTION, PRESETS, EntitySpec

DATE_FIELDS = ("release_date", "first_air_date", "birthday", "deathday")
# Declared as text, because it comes as one object or as a list of them.
COLLECTION_FIELD = "belongs_to_collection"
INTEGER_BITS = {T.IntegerType: 32, T.LongType: 64}
TEXTS = "array<string>"


def checked_fields(spec: EntitySpec) -> T.StructType:
    """The declared payload without the detail's own ``id``, which no table reads, and with the collection as a list."""
    declared = T.StructType.fromDDL(spec.payload_ddl)
    listed = T.StructType.fromDDL(f"{COLLECTION_FIELD} array<{COLLECTION}>")[COLLECTION_FIELD]
    detail = T.StructType([listed if field.name == COLLECTION_FIELD else field for field in declared[spec.detail_field].dataType if field.name != "id"])
    return T.StructType([T.StructField(field.name, detail if field.name == spec.detail_field else field.dataType) for field in declared])


def value_faults(value: Column, kind: T.DataType, path: str) -> Column:
    """Paths of the faulty fields in ``value``, a variant declared as ``kind`` that lies at ``path``.

    A missing or NULL value is never faulty.  Nothing inside a faulty value is listed, and elements of
    an array have the array's path.  A collection may be a lone object.
    """
    name = path.rpartition(".")[2]
    found = F.schema_of_variant(value)
    faulty, none = F.array(F.lit(path)), F.array().cast(TEXTS)
    if isinstance(kind, T.StructType):
        inside = [value_faults(F.try_variant_get(value, f"$.{field.name}", "variant"), field.dataType, f"{path}.{field.name}") for field in kind]
        fits, inner = found.startswith("OBJECT"), F.concat(*inside)
    elif isinstance(kind, T.ArrayType):
        elements, fits = F.try_variant_get(value, "$", "array<variant>"), found.startswith("ARRAY")
        if name == COLLECTION_FIELD:
            alone = found.startswith("OBJECT")
            elements, fits = F.when(alone, F.array(value)).otherwise(elements), fits | alone
        inner = F.flatten(F.transform(elements, lambda element: value_faults(element, kind.elementType, path)))
    elif isinstance(kind, T.StringType):
        text = F.try_variant_get(value, "$", "string")
        fits, inner = found == "STRING", none
        if name in DATE_FIELDS:
            fits = fits & ((text == "") | lenient_date(text).isNotNull())
    elif isinstance(kind, T.DoubleType):
        fits, inner = found.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | found.startswith("DECIMAL"), none
    else:
        most = 2 ** (INTEGER_BITS[type(kind)] - 1) - 1
        fits, inner = found.isin(*INTEGER_TYPES) & F.try_variant_get(value, "$", "bigint").between(-most - 1, most), none
    return F.when(found.isNull() | (found == "VOID"), none).when(fits, inner).otherwise(faulty)


def payload_faults(rows: DataFrame, specs: Sequence[EntitySpec] = tuple(PRESETS.values())) -> DataFrame:
    """``rows`` of the types of ``specs`` (data_type, id_of_data_type, raw_df and others) with ``faults``.

    These are the distinct paths of faulty fields in order, such as ``movie_detail.genres.name``; an
    own id that differs from ``id_of_data_type`` is one of them.  A value in which an object repeats a
    name is not examined.
    """
    parts = []
    for spec in specs:
        fields = checked_fields(spec)
        own = rows.where(F.col("data_type") == spec.data_type)
        parsed = own.withColumn("_fields", F.from_json("raw_df", ", ".join(f"{field.name} variant" for field in fields)))
        found = [value_faults(F.col("_fields")[field.name], field.dataType, field.name) for field in fields]
        other_id = F.try_variant_get(F.col("_fields")[spec.id_field], "$", "bigint") != F.col("id_of_data_type")
        found.append(F.when(other_id, F.array(F.lit(spec.id_field))).otherwise(F.array().cast(TEXTS)))
        faults = F.array_sort(F.array_distinct(F.concat(*found)))
        # A generator keeps filters on the faults from repeating the search for them.
        parts.append(parsed.select(*rows.columns, F.inline(F.array(F.struct(faults.alias("faults"))))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
