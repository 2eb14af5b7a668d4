"""Estimate in-memory row sizes and parse byte-size settings."""

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfwise.functions.names import quoted

# Size in bytes of a fixed-width value, and the overhead of a string, array or struct.
_SLOT = "8L"
_HEADER = "16L"


def row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed in-memory size, in bytes, of each row with this schema."""
    return F.expr(
        " + ".join(
            [
                _HEADER,
                *[_value_bytes(quoted(field.name), field.dataType) for field in schema],
            ]
        )
    )


def bytes_setting(spark: SparkSession, name: str, default: str | None = None) -> int:
    """Parse a size setting such as ``64m`` or ``10MB`` into bytes. Built-in Spark settings need no default."""
    value = spark.conf.get(name, default) if default else spark.conf.get(name)
    if not (size_match := re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value.strip().lower())):
        raise ValueError(f"{name} must be a size such as 64m, not {value}.")
    return int(size_match[1]) * 1024 ** ["", "k", "m", "g", "t", "p"].index(
        size_match[2]
    )


def _value_bytes(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        payload_size = f"octet_length({expr})"
    elif isinstance(data_type, ArrayType):
        item_size = _value_bytes("item", data_type.elementType)
        total_size = f"aggregate({expr}, 0L, (total, item) -> total + {item_size})"
        payload_size = (
            f"array_size({expr}) * {_SLOT}" if item_size == _SLOT else total_size
        )
    elif isinstance(data_type, MapType):
        keys = ArrayType(data_type.keyType)
        values = ArrayType(data_type.valueType)
        payload_size = f"{_value_bytes(f'map_keys({expr})', keys)} + {_value_bytes(f'map_values({expr})', values)}"
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _value_bytes(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    else:
        return _SLOT
    return f"{_HEADER} + coalesce({payload_size}, 0)"
