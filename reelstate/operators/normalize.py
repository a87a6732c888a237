"""Flatten refined entities into relational tables: one entity table and two bridge tables per title type.

Input rows are refined (silver) rows of one ``data_type`` with at least ``raw_df``,
``id_of_data_type``, ``batch_version`` and, for titles, the change columns.  Ids
come from the payload's own top-level id field, which may differ from the
envelope's resolved id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstate.functions.dates import lenient_date
from reelstate.operators.payload import collection_list, parse_payload
from reelstate.specs import CAST_FIELDS, CREW_FIELDS, MOVIE, PERSON, TV_SERIES, EntitySpec


def diff_json(added: str, removed: str) -> Column:
    """A diff as JSON text: ``{"added":[...],"removed":[...]}``."""
    return F.to_json(F.struct(F.col(added).alias("added"), F.col(removed).alias("removed")))


def _entity_fields(spec: EntitySpec) -> list[Column]:
    d = F.col("payload")[spec.detail_field]
    if spec is MOVIE:
        return [
            d["original_title"].alias("original_title"),
            d["overview"].alias("overview"),
            d["tagline"].alias("tagline"),
            d["popularity"].alias("popularity"),
            lenient_date(d["release_date"]).alias("release_date"),
            d["vote_average"].alias("vote_average"),
            d["vote_count"].alias("vote_count"),
            d["genres"].alias("genres"),
            collection_list(d["belongs_to_collection"]).alias("belongs_to_collection"),
            d["production_countries"].alias("production_countries"),
        ]
    if spec is TV_SERIES:
        return [
            d["overview"].alias("overview"),
            d["tagline"].alias("tagline"),
            d["status"].alias("status"),
            d["popularity"].alias("popularity"),
            d["vote_average"].alias("vote_average"),
            d["vote_count"].alias("vote_count"),
            lenient_date(d["first_air_date"]).alias("first_air_date"),
            d["genres"].alias("genres"),
            d["production_countries"].alias("production_countries"),
            d["number_of_seasons"].cast("bigint").alias("number_of_seasons"),
        ]
    if spec is PERSON:
        return [
            d["name"].alias("name"),
            d["gender"].alias("gender"),
            d["also_known_as"].alias("also_known_as"),
            d["biography"].alias("biography"),
            lenient_date(d["birthday"]).alias("birthday"),
            lenient_date(d["deathday"]).alias("deathday"),
            d["place_of_birth"].alias("place_of_birth"),
            d["known_for_department"].alias("known_for_department"),
            d["popularity"].alias("popularity"),
        ]
    raise ValueError(f"no relational projection for {spec.data_type}")


def entity_table(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """One relational row per refined entity of ``spec``'s type; of an entity that is gone, its id alone."""
    own = rows.where(F.col("data_type") == spec.data_type)
    parsed = parse_payload(own, spec) if "payload" not in own.columns else own
    cols = [
        F.col("id_of_data_type"),
        F.col("payload")[spec.id_field].alias(spec.id_field),
        *_entity_fields(spec),
    ]
    if spec.tracks_credits:
        changes = {
            "content_changed": F.col("content_changed"),
            "casts_diff": diff_json("casts_added", "casts_removed"),
            "crews_diff": diff_json("crews_added", "crews_removed"),
        }
        cols += [F.when(F.col("raw_df").isNotNull(), change).alias(name) for name, change in changes.items()]
    return parsed.select(*cols, F.col("batch_version"))


def _bridge(rows: DataFrame, spec: EntitySpec, list_field: str, fields: tuple[str, ...]) -> DataFrame:
    own = rows.where(F.col("data_type") == spec.data_type)
    parsed = parse_payload(own, spec) if "payload" not in own.columns else own
    exploded = parsed.select(
        "id_of_data_type",
        F.col("payload")[spec.id_field].alias(spec.id_field),
        "batch_version",
        F.posexplode(F.col("payload")[list_field]).alias("_pos", "_e"),
    )
    ordered = [f for f in fields if f != "person_id"]
    if list_field == "casts_info":
        ordered = ["cast_id", "person_id", *[f for f in ordered if f != "cast_id"]]
    else:
        ordered = ["person_id", *ordered]
    return exploded.select(
        "id_of_data_type",
        (F.col("_pos") + 1).cast("int").alias("position"),
        spec.id_field,
        *[F.col("_e")[f].alias(f) for f in ordered],
        "batch_version",
    )


def cast_table(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per cast entry of each refined title of ``spec``'s type, with its position."""
    return _bridge(rows, spec, "casts_info", CAST_FIELDS)


def crew_table(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per crew entry of each refined title of ``spec``'s type, with its position."""
    return _bridge(rows, spec, "crews_info", CREW_FIELDS)


def relational_tables(rows: DataFrame, specs: tuple[EntitySpec, ...] = (MOVIE, PERSON, TV_SERIES)) -> dict[str, DataFrame]:
    """All relational tables of a batch of refined rows, by table name."""
    out: dict[str, DataFrame] = {}
    for spec in specs:
        out[spec.table_name] = entity_table(rows, spec)
        if spec.tracks_credits:
            out[spec.cast_table] = cast_table(rows, spec)
            out[spec.crew_table] = crew_table(rows, spec)
    return out
