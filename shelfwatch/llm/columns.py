"""Add columns that Python computes from one column, an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

_INPUT = "__input"


def add_columns(df: DataFrame, column: str, outputs: str, start: Callable[[], Callable[[list], list]],
                keep_input: bool = True) -> DataFrame:
    """Return `df` with the columns of the DDL string `outputs`, computed from `column`.

    `start` runs once per task and returns a function that takes the values of
    one batch and returns one list or Arrow array per output. Columns of `df`
    that bear the name of an output are replaced; all others pass through, but for
    `column` itself where `keep_input` is false.
    """
    added = _parse_datatype_string(outputs)
    left_out = {f.name.lower() for f in added} | (set() if keep_input else {column.lower()})
    kept = [f for f in df.schema if f.name.lower() not in left_out]
    arrow = to_arrow_schema(StructType(kept + added.fields))
    # A column that passes through is read where it is; only others are sent for the computation alone.
    place = next((i for i, f in enumerate(kept) if f.name.lower() == column.lower()), len(kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            made = compute(batch.column(place).to_pylist())
            made = [x if isinstance(x, pa.Array) else pa.array(x, t.type)
                    for x, t in zip(made, list(arrow)[len(kept):], strict=True)]
            passed = [batch.column(i).cast(arrow.field(i).type) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays(passed + made, schema=arrow)

    source = df.select(*[F.col(f"`{f.name}`") for f in kept],
                       *[F.col(column).alias(_INPUT)][:place == len(kept)])
    return source.mapInArrow(run, StructType(kept + added.fields))


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
