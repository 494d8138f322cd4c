"""Adding columns computed by an Arrow-batched Python function."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


# Texts, what is made of them and copies of both are in memory for so many rows at a time.
ROWS_AT_ONCE = 500


def without(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` whose names do not clash with ``names`` (case ignored)."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def with_python_columns(df: DataFrame, source: str, fields: list[T.StructField],
                        make: Callable[[], Callable[[list], list[pa.Array]]]) -> DataFrame:
    """``df`` plus ``fields``, computed per Arrow batch from the values of column ``source``.

    ``make`` runs once per task and returns the function that maps a batch's values to
    one array per field. Other columns pass through untouched; a column that has the
    name of a new field is replaced.
    """
    names = [f.name for f in fields]
    keep = without(df, names)
    passed = keep if source in keep else [*keep, source]

    def run(batches):
        compute = make()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                made = compute(batch.column(source).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + made,
                                                 names=keep + names)
            # Else this batch stays in memory while the next one is read.
            whole = batch = made = None

    schema = T.StructType([df.schema[c] for c in keep] + fields)
    return df.select(*[f"`{c}`" for c in passed]).mapInArrow(run, schema)
