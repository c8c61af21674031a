"""Small helpers for functions that Spark calls with Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text or binary ``column`` has about ``size`` bytes in each.

    A row is never cut, so one longer text makes a slice of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for row, length in enumerate(lengths):
            if total and total + length > size:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += int(length)
        if start < batch.num_rows:
            yield batch.slice(start)


def quoted(name: str) -> str:
    """A column name as a schema string takes it."""
    return "`" + name.replace("`", "``") + "`"


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a Spark schema string."""
    return to_arrow_schema(StructType.fromDDL(ddl))
