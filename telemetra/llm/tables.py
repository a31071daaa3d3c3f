"""Shared plumbing of the text operators: batch-wise Python work and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from telemetra.workspace import run_path

#: Rows whose values are Python objects at the same time.
SLICE_ROWS = 512


def add_columns(df: DataFrame, inputs: Sequence[str], make: Callable[[], Callable[..., Sequence]], fields: str) -> DataFrame:
    """Append columns that Python computes from slices of rows; they replace columns of the same name.

    ``inputs`` names columns, or fields of struct columns as ``column.field``.
    ``make`` runs once per task and returns the function; that function takes one
    list per input and returns one sequence per new field.  The other columns
    pass through as Arrow data, without becoming Python objects.
    """
    added = T.StructType.fromDDL(fields)
    arrow = to_arrow_schema(added)
    kept = [n for n, field in enumerate(df.schema.fields) if field.name not in added.names]
    schema = T.StructType([*[df.schema.fields[n] for n in kept], *added.fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                results = work(*[_values(part, path) for path in inputs])
                new = [pa.array(values, type=field.type) for values, field in zip(results, arrow)]
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in kept], *new], names=schema.names)

    return df.mapInArrow(run, schema)


def _values(batch: pa.RecordBatch, path: str) -> list:
    column, *inner = path.split(".")
    array = batch.column(batch.schema.get_field_index(column))
    for name in inner:
        array = array.field(name)
    return array.to_pylist()


def boxed(df: DataFrame) -> DataFrame:
    """Every row as one struct column ``row``, so that added columns can't clash with its own."""
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("row"))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later stages then restart from the files when an executor is lost, and the
    planner knows the table's real size when it chooses a join.
    """
    path = run_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``, inside one expression."""
    return F.transform(F.array(value), body)[0]
