"""Applying a Python function to a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from estatemill.operators.pages import ship_by_value

TextFunction = Callable[[list], tuple]


def add_columns(df: DataFrame, text: str, columns: str, start: Callable[[], TextFunction], keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``columns`` (a DDL list) computed from the text column, one row per row.

    ``start`` is called once per task and returns the function that maps a list of texts (None
    for null) to one sequence of values per added column.  ``keep`` names the columns to carry
    (default: all); they pass through untouched.  An input column named like an added one is
    replaced.
    """
    added = StructType.fromDDL(columns)
    names = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    carried = StructType([df.schema[c] for c in names])
    types = [to_arrow_type(f.dataType) for f in added.fields]
    where = None if text in names else len(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            texts = batch.column(names.index(text) if where is None else where).to_pylist()
            made = [pa.array(values, kind) for values, kind in zip(work(texts), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], *made], names=names + added.names)

    ship_by_value()
    return df.select(*[df[c] for c in names], *([] if where is None else [df[text]])).mapInArrow(run, StructType(carried.fields + added.fields))
