"""Export of relational tables to an external warehouse over JDBC.

Warehouses reached over JDBC generally lack nested types, so struct and array
columns travel as JSON text.  Writes are appends without transactions; errors are
raised, never swallowed, so a caller can keep its cursor where it was.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flat_for_jdbc(df: DataFrame) -> DataFrame:
    """The table with every struct, array or map column replaced by its JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_jdbc(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str] | None = None) -> None:
    """Append each table to the warehouse table of the same name."""
    for name, df in tables.items():
        flat_for_jdbc(df).write.jdbc(url, name, mode="append", properties=dict(properties or {}))


def export_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """What an export sends, one row per table row: table name, version and the flat row as JSON."""
    parts = []
    for name, df in tables.items():
        flat = flat_for_jdbc(df)
        parts.append(
            flat.select(
                F.lit(name).alias("table_name"),
                F.col("batch_version"),
                F.to_json(F.struct(*[F.col(c) for c in flat.columns])).alias("row"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
