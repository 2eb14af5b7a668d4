"""Apply a Python generator to rows that contain whole files."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 1 << 10


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterator[dict]],
    input_cols: Sequence[str],
    added_ddl: str,
) -> DataFrame:
    """Call ``func`` with each row's ``input_cols`` values and emit one row per yielded dictionary.

    The result has the remaining columns plus those declared in ``added_ddl``; keys missing from a
    yielded dictionary become null. Workers emit size-bounded batches, regardless of how much a
    single input row expands.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(added_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def generate_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                args = [row.pop(name) for name in input_cols]
                yield from (row | generated for generated in func(*args))

    return df.mapInArrow(
        lambda batches: _to_record_batches(generate_rows(batches), arrow_schema), schema
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += _ROW_OVERHEAD_BYTES + sum(
            len(value) for value in row.values() if isinstance(value, bytes | str)
        )
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
