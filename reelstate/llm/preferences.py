"""Format pairs of preferred and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def rendered(turn: Column) -> Column:
    """A turn with its role, in the ChatML layout."""
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"), F.coalesce(turn["text"], F.lit("")), F.lit(f"{TURN_END}\n"))


def segments(turns: Column) -> Column:
    """Text in order, with ``trained`` true for what the model is to learn: the assistant's words and their end."""

    def split(turn: Column) -> Column:
        own = F.coalesce(turn["role"] == "assistant", F.lit(False))
        header = F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"))
        body = F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))
        return F.array(*(F.struct(text.alias("text"), trained.alias("trained")) for text, trained in ((header, F.lit(False)), (body, own), (F.lit("\n"), F.lit(False)))))

    return F.flatten(F.transform(turns, split))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair of conversations from ``turns`` (pair_id, preferred boolean, turn, role, text).

    The longest run of first turns that both conversations share is rendered once as ``prompt``.
    What follows is ``chosen`` and ``rejected``, each a list of (text, trained).

    Rows without pair_id or preferred are left out.  A null turn number comes first, a null role is a
    user's and a null text is empty.  Repeated rows count once; unlike rows for one turn all stand,
    ordered by role and text.  If one conversation is missing, all turns of the other follow an
    empty prompt.  Other columns are ignored.
    """
    usable = turns.where("pair_id is not null and preferred is not null")

    def messages(wanted: Column) -> Column:
        unlike = F.collect_set(F.when(wanted, F.struct("role", "text")))
        return F.array_sort(F.transform(unlike, lambda row: F.struct(F.coalesce(row["role"], F.lit("user")).alias("role"), F.coalesce(row["text"], F.lit("")).alias("text"))))

    number = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    grouped = usable.groupBy("pair_id", number.alias("turn")).agg(messages(F.col("preferred")).alias("chosen"), messages(~F.col("preferred")).alias("rejected"))
    sides = grouped.select("pair_id", "turn", F.posexplode(F.arrays_zip("chosen", "rejected")).alias("place", "sides"))
    sides = sides.select("pair_id", F.struct("turn", "place").alias("at"), "sides.*")
    shared = F.col("chosen").eqNullSafe(F.col("rejected"))
    parting = sides.groupBy("pair_id").agg(F.min(F.when(~shared, F.col("at"))).alias("parting"))
    placed = sides.join(parting, "pair_id").withColumn("common", F.col("parting").isNull() | (F.col("at") < F.col("parting")))

    def in_order(name: str, wanted: Column) -> Column:
        entries = F.collect_list(F.when(wanted & F.col(name).isNotNull(), F.struct("at", F.col(name).alias("content"))))
        return F.transform(F.array_sort(entries), lambda entry: entry["content"])

    return placed.groupBy("pair_id").agg(
        F.array_join(F.transform(in_order("chosen", F.col("common")), rendered), "").alias("prompt"),
        segments(in_order("chosen", ~F.col("common"))).alias("chosen"),
        segments(in_order("rejected", ~F.col("common"))).alias("rejected"),
    )
