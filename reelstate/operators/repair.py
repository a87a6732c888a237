"""Repair event envelopes whose fault leaves no doubt about what was meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstate.functions.json import is_json_object, json_integer, variant_type
from reelstate.operators.envelope import validate_envelope
from reelstate.specs import ID_FIELDS, PRESETS


def repaired_id(value: Column) -> Column:
    """The integer that a JSON integer, or a string of digits, stands for, within 64 bits."""
    text = F.when(variant_type(value) == "STRING", F.variant_get(value, "$", "string"))
    return F.coalesce(json_integer(value), F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint")))


def repair_envelopes(letters: DataFrame) -> DataFrame:
    """``letters`` (parsed envelopes with ``raw_df``) after repair, with ``valid_schema`` anew.

    Only texts of one JSON object are repaired: an id written as a string of digits becomes that
    integer, a missing type follows from the field that holds the id, and a missing label is ``change``.
    """
    whole = is_json_object(F.col("raw_df"))
    parsed = letters.withColumn("_ids", F.from_json(F.when(whole, F.col("raw_df")), ", ".join(f"{name} variant" for name in ID_FIELDS)))
    types = {spec.id_field: spec.data_type for spec in PRESETS.values()}
    found = [F.struct(repaired_id(F.col("_ids")[name]).alias("id"), F.lit(types[name]).alias("data_type")) for name in ID_FIELDS]
    first = F.filter(F.array(*found), lambda entry: entry["id"].isNotNull())
    known = parsed.withColumn("_first", F.when(F.size(first) > 0, first[0]))
    fixed = known.withColumns(
        {
            "id_of_data_type": F.coalesce("_first.id", "id_of_data_type"),
            "data_type": F.coalesce("data_type", "_first.data_type"),
            "data_label": F.coalesce("data_label", F.when(whole, F.lit("change"))),
        }
    )
    return validate_envelope(fixed.drop("_ids", "_first", "valid_schema"))
