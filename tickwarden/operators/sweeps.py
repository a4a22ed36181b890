"""Sequential row processing where each step depends on earlier results, which window functions cannot express."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 10_000

Rows = Iterator[tuple]


def map_partition_rows(
    df: DataFrame, func: Callable[[Rows], Rows], schema: StructType | str
) -> DataFrame:
    """Apply a generator function to each partition's rows as tuples. Timestamps are epoch microseconds."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*map(_to_python_values, batch.columns))
        )
        for chunk in batched(func(rows), ROWS_PER_BATCH):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _to_python_values(column: pa.Array) -> list:
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
