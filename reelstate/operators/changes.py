"""Change tracking: fingerprints of embedded text and credit lists, and their diffs.

Titles (movies and series) track the text that is embedded and both credit lists;
people and unknown types track nothing.  Diffs compare whole entries by their
fingerprints, so stored state keeps only hashes, never the previous payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstate.functions.fingerprints import (
    changed_people_sql,
    content_hash_sql,
    element_hashes_sql,
    list_hash_sql,
    null_aware_hash,
)
from reelstate.functions.plan import fenced_select
from reelstate.specs import (
    CAST_FIELDS,
    CREDITS_DDL,
    CREW_FIELDS,
    TITLE_SPECS,
    EntitySpec,
)

TRACKING_COLUMNS = (
    "content_hash",
    "casts_elements",
    "casts_total_hash",
    "crews_elements",
    "crews_total_hash",
)
CHANGE_COLUMNS = ("content_changed", "casts_added", "casts_removed", "crews_added", "crews_removed")

EMPTY_IDS_SQL = "cast(array() AS array<bigint>)"


def empty_ids() -> Column:
    """An empty list of person ids."""
    return F.expr(EMPTY_IDS_SQL)


def tracking_schema(specs: Sequence[EntitySpec] = TITLE_SPECS) -> str:
    """One JSON schema covering the tracked fields of every title type."""
    details = []
    for s in specs:
        fields = ",".join(f"{f}:string" for f in s.content_fields)
        details.append(f"{s.detail_field} struct<{fields}>")
    return ", ".join([CREDITS_DDL, *details])


def is_tracked_sql(specs: Sequence[EntitySpec] = TITLE_SPECS) -> str:
    return "data_type IN (" + ", ".join(f"'{s.data_type}'" for s in specs) + ")"


def is_tracked(specs: Sequence[EntitySpec] = TITLE_SPECS) -> Column:
    return F.col("data_type").isin(*[s.data_type for s in specs])


def content_sql(parsed: str, specs: Sequence[EntitySpec] = TITLE_SPECS) -> list[str]:
    """SQL of the embedded text fields of the entity's own detail struct, in document order."""
    out = []
    for i in range(len(specs[0].content_fields)):
        branches = " ".join(
            f"WHEN data_type = '{s.data_type}' THEN {parsed}.{s.detail_field}.{s.content_fields[i]}" for s in specs
        )
        out.append(f"CASE {branches} END")
    return out


def content_columns(parsed: Column, specs: Sequence[EntitySpec] = TITLE_SPECS) -> list[Column]:
    """The embedded text fields of the entity's own detail struct, in document order."""
    cols = []
    for i in range(len(specs[0].content_fields)):
        expr = None
        for s in specs:
            value = parsed[s.detail_field][s.content_fields[i]]
            cond = F.col("data_type") == s.data_type
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        cols.append(expr)
    return cols


def track(df: DataFrame, raw_col: str = "raw_df", specs: Sequence[EntitySpec] = TITLE_SPECS) -> DataFrame:
    """Add content and credit fingerprints; tracked types only, NULL for the others.

    Only rows of tracked types are parsed, and only the tracked fields.
    """
    tracked = is_tracked_sql(specs)
    staged = df.withColumn(
        "_tracked", F.expr(f"CASE WHEN {tracked} THEN from_json({raw_col}, '{tracking_schema(specs)}') END")
    )
    fields = [
        F.expr(f"CASE WHEN {tracked} THEN {content_hash_sql(content_sql('_tracked', specs))} END").alias("content_hash"),
        F.expr(f"CASE WHEN {tracked} THEN {element_hashes_sql('_tracked.casts_info', CAST_FIELDS)} END").alias("casts_elements"),
        F.expr(f"CASE WHEN {tracked} THEN {element_hashes_sql('_tracked.crews_info', CREW_FIELDS)} END").alias("crews_elements"),
    ]
    out = fenced_select(staged, df.columns, fields)
    return out.select(
        *df.columns,
        "content_hash",
        "casts_elements",
        F.expr(f"CASE WHEN {tracked} THEN {list_hash_sql('casts_elements')} END").alias("casts_total_hash"),
        "crews_elements",
        F.expr(f"CASE WHEN {tracked} THEN {list_hash_sql('crews_elements')} END").alias("crews_total_hash"),
    )


def list_diff_sql(new_elems: str, new_total: str, old_elems: str, old_total: str) -> tuple[str, str]:
    """SQL of (added, removed) person ids between two fingerprinted lists.

    Equal totals skip the comparison.  A missing stored list counts as empty, so a
    new entity has every distinct entry added.
    """
    new_e = f"coalesce({new_elems}, array())"
    old_e = f"coalesce({old_elems}, array())"
    same = f"coalesce({new_total} = {old_total}, false)"
    added = f"CASE WHEN {same} THEN {EMPTY_IDS_SQL} ELSE {changed_people_sql(new_e, old_e)} END"
    removed = f"CASE WHEN {same} THEN {EMPTY_IDS_SQL} ELSE {changed_people_sql(old_e, new_e)} END"
    return added, removed


def change_columns(specs: Sequence[EntitySpec] = TITLE_SPECS) -> dict[str, Column]:
    """Change flag and credit diffs of an incoming row against its ``stored_*`` columns.

    Untracked types get ``false`` and empty lists.
    """
    tracked = is_tracked_sql(specs)
    changed = "(stored_time IS NULL OR NOT (content_hash <=> stored_content_hash))"
    ca, cr = list_diff_sql("casts_elements", "casts_total_hash", "stored_casts_elements", "stored_casts_total_hash")
    wa, wr = list_diff_sql("crews_elements", "crews_total_hash", "stored_crews_elements", "stored_crews_total_hash")
    out = {"content_changed": F.expr(f"CASE WHEN {tracked} THEN {changed} ELSE false END")}
    for name, sql in (("casts_added", ca), ("casts_removed", cr), ("crews_added", wa), ("crews_removed", wr)):
        out[name] = F.expr(f"CASE WHEN {tracked} THEN {sql} ELSE {EMPTY_IDS_SQL} END")
    return out


def credit_entries(df: DataFrame, raw_col: str = "raw_df", specs: Sequence[EntitySpec] = TITLE_SPECS) -> DataFrame:
    """One row per cast or crew entry of each tracked row, with its 1-based position.

    Output adds ``list`` ('cast' or 'crew'), ``position``, ``person_id``, the entry's
    own fields and ``element_hash`` (the whole-entry fingerprint).  NULL or missing
    lists give no rows.
    """
    parsed = df.where(is_tracked(specs)).withColumn(
        "_credits", F.from_json(F.col(raw_col), CREDITS_DDL)
    )
    keep = [F.col(c) for c in df.columns]

    def unnest(list_name: str, arr: str, fields: Sequence[str]) -> DataFrame:
        entries = parsed.select(*keep, F.posexplode(F.col("_credits")[arr]).alias("_pos", "_e"))
        return entries.select(
            *keep,
            F.lit(list_name).alias("list"),
            (F.col("_pos") + 1).cast("int").alias("position"),
            *[F.col("_e")[f].alias(f) for f in fields],
            null_aware_hash(*[F.col("_e")[f] for f in fields]).alias("element_hash"),
        )

    casts = unnest("cast", "casts_info", CAST_FIELDS)
    crews = unnest("crew", "crews_info", CREW_FIELDS)
    return casts.unionByName(crews, allowMissingColumns=True)
