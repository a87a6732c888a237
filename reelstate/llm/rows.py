"""Run a Python generator over the rows of each partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_rows(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: T.StructType, chunk_rows: int = 256) -> DataFrame:
    """Rows that ``function`` yields for the rows of each partition, both as plain tuples.

    Rows travel in Arrow batches.  Few are held as Python objects at a time, nulls are None and
    integers keep all their digits.
    """
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def incoming() -> Iterator[tuple]:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_rows):
                    yield from zip(*(column.to_pylist() for column in batch.slice(start, chunk_rows).columns), strict=True)

        def packed(chunk: list[tuple]) -> pa.RecordBatch:
            columns = zip(*chunk, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, target, strict=True)], schema=target)

        chunk: list[tuple] = []
        for row in function(incoming()):
            chunk.append(row)
            if len(chunk) == chunk_rows:
                yield packed(chunk)
                chunk = []
        if chunk:
            yield packed(chunk)

    return rows.mapInArrow(run, schema)
