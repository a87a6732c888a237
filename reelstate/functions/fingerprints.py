"""64-bit fingerprints of text pairs, list entries and whole lists, and diffs between lists.

``xxhash64`` skips NULL inputs, so ``('a', NULL)`` and ``(NULL, 'a')`` would
collide.  Every field is therefore hashed together with its own NULL flag: the
flags act as separators, and equal values with NULLs in different places give
different fingerprints.

The expressions are written as Spark SQL text over column names: one parse per
expression instead of one Python-to-JVM call per function and lambda.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_aware_hash_sql(fields: Sequence[str]) -> str:
    """SQL for xxhash64 over the fields, distinguishing NULL from any value in every position."""
    return "xxhash64(" + ", ".join(f"{f}, {f} IS NULL" for f in fields) + ")"


def null_aware_hash(*cols: Column) -> Column:
    """xxhash64 over the columns, distinguishing NULL from any value in every position."""
    parts: list[Column] = []
    for c in cols:
        parts.extend([c, c.isNull()])
    return F.xxhash64(*parts)


def content_hash_sql(fields: Sequence[str]) -> str:
    """Fingerprint of the text that is embedded, such as (overview, tagline)."""
    return null_aware_hash_sql(fields)


def element_hashes_sql(entries: str, fields: Sequence[str]) -> str:
    """``array<struct<person_id, hash>>``: each list entry with the hash of the whole entry.

    A NULL list is treated as empty.
    """
    entry_hash = null_aware_hash_sql([f"e.{f}" for f in fields])
    return f"transform(coalesce({entries}, array()), e -> named_struct('person_id', e.person_id, 'hash', {entry_hash}))"


def list_hash_sql(elements: str) -> str:
    """Order-insensitive fingerprint of a list as a multiset of its entry hashes."""
    return f"xxhash64(array_sort(transform({elements}, e -> e.hash)))"


def changed_people_sql(incoming: str, stored: str) -> str:
    """Person ids of the distinct entries of ``incoming`` that ``stored`` lacks.

    Entries compare by their whole-entry hash; an edited entry therefore shows up in
    both directions, and a person with two changed entries appears twice.  NULL person
    ids are left out.

    Entries are compared as text, which Spark looks up in a hash set; it compares
    structs pair by pair, which takes minutes for a list of tens of thousands.
    """

    def entries(elements: str) -> str:
        known = f"filter({elements}, e -> e.person_id IS NOT NULL)"
        return f"transform({known}, e -> concat(cast(e.person_id AS string), ' ', cast(e.hash AS string)))"

    return f"transform(array_except({entries(incoming)}, {entries(stored)}), e -> cast(split_part(e, ' ', 1) AS bigint))"
