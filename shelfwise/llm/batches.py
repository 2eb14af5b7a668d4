"""Helpers for running NumPy code over a text column in size-bounded slices of Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20
_BLOCK_CELLS = 1 << 14
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 12 MiB unless already configured, as Python workers use several times that in memory."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 12 * SLICE_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage.

    Arrow has its own allocator. NumPy and large Python objects use the C allocator, and glibc
    retains freed memory below a live allocation until ``malloc_trim`` is called.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_texts(
    func: Callable[..., pa.Array | list],
    return_type: str,
    *text_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to text columns as an Arrow UDF, producing a column of type ``return_type``.

    ``func`` takes one list of UTF-8 byte strings per column and returns one value per row. Each call
    receives rows of similar length totalling about ``slice_bytes``. Individual texts are never split.
    """
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def compute_slices(columns: Sequence[pa.Array]) -> pa.Array:
        slices = slice_batch(columns, slice_bytes)
        results = (
            func(*[column.take(indices).to_pylist() for column in columns])
            for indices in slices
        )
        values = pa.concat_arrays([pa.array(result, arrow_type) for result in results])
        return values.take(np.argsort(np.concatenate(slices)))

    def compute_batch(*columns: pa.Array) -> pa.Array:
        values = compute_slices(columns)
        release_memory()
        return values

    return F.arrow_udf(compute_batch, return_type)(*map(utf8, text_cols))


def slice_batch(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> list[np.ndarray]:
    """Sort a batch's row indices by ascending text length and split them into slices of about ``slice_bytes``."""
    row_sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) + 64 for column in columns
    )
    sorted_indices = np.argsort(row_sizes)
    return np.split(
        sorted_indices,
        np.flatnonzero(np.diff(np.cumsum(row_sizes[sorted_indices]) // slice_bytes))
        + 1,
    )


def list_array(arrays: Sequence[np.ndarray], item_type: type) -> pa.Array:
    """Build an Arrow list array with one list per input array. Hashes wrap around into the signed ``item_type``."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).astype(item_type))


def struct_array(**fields: pa.Array | np.ndarray | list) -> pa.Array:
    """Build an Arrow struct array from the given columns."""
    return pa.record_batch(fields).to_struct_array()


def compute_histogram(
    docs: DataFrame, bin_fn: Callable[[list[bytes]], np.ndarray], n_bins: int
) -> np.ndarray:
    """Compute a histogram with ``n_bins`` bins from the indices that ``bin_fn`` returns for the ``text`` column.

    Each task emits one array of partial counts, split into blocks that are summed in parallel. The
    shuffle size per task and the result size depend only on ``n_bins``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = "block int, counts binary"
    n_blocks = -(-n_bins // _BLOCK_CELLS)

    def compress_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        counts = [
            pa.compress(block.tobytes(), "zstd", asbytes=True)
            for block in blocks.values()
        ]
        return pa.record_batch(
            {
                "block": pa.array(blocks.keys(), pa.int32()),
                "counts": pa.array(counts, pa.binary()),
            }
        )

    def decompress_block(counts: pa.Scalar) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(counts.as_py(), 8 * _BLOCK_CELLS, "zstd"), np.int64
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        counts = np.zeros((n_blocks, _BLOCK_CELLS), np.int64)
        for batch in batches:
            for indices in slice_batch(batch.columns):
                np.add.at(
                    counts.ravel(),
                    bin_fn(batch[0].take(indices).to_pylist()).astype(np.intp),
                    1,
                )
        yield compress_blocks(
            {block_id: block for block_id, block in enumerate(counts) if block.any()}
        )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield compress_blocks(
            {
                key[0].as_py(): sum(
                    decompress_block(counts)
                    for batch in batches
                    for counts in batch["counts"]
                )
            }
        )

    merged = (
        docs.select(utf8("text"))
        .mapInArrow(count_partition, schema)
        .groupBy("block")
        .applyInArrow(merge_counts, schema)
        .toArrow()
    )
    totals = np.zeros((n_blocks, _BLOCK_CELLS), np.int64)
    for block_id, counts in zip(merged["block"], merged["counts"]):
        totals[block_id.as_py()] = decompress_block(counts)
    return totals.ravel()[:n_bins]
