"""MinHash signatures for finding similar sets without an all-pairs comparison.

Two sets have the same minimum hash with a probability equal to their Jaccard similarity. A signature uses
126 MinHash values in two ways: banded into LSH *buckets* that similar sets share, and reduced to one bit each
in a *sketch* that estimates the similarity (Li and König, "b-bit minwise hashing", 2010).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

# Two sets with a similarity of 0.8 share a bucket with a probability of 98.5%.
_BANDS = 18
_HASHES_PER_BAND = 7
_HASHES = _BANDS * _HASHES_PER_BAND

# More similar sets collide in earlier bands, so they need only enough bands to reach this false negative rate.
_MAX_MISS_RATE = 0.005

# The sketch filter rejects a pair only beyond this many standard deviations (about 1 false negative in 300).
_SKETCH_MARGIN = 3

_SIGNATURE_SCHEMA = (
    StructType()
    .add("buckets", ArrayType(LongType()))
    .add("sketch", ArrayType(LongType()))
)


def is_band_needed(band: Column, similarity: Column) -> Column:
    """Check whether, at this similarity, the miss rate of the bands before ``band`` (0-based) exceeds the limit."""
    return (
        F.pow(1 - F.pow(F.least(similarity, F.lit(1)), _HASHES_PER_BAND), band)
        > _MAX_MISS_RATE
    )


def may_meet_similarity(
    sketch: Column, other_sketch: Column, similarity: Column
) -> Column:
    """Check whether two sketches' Hamming distance is small enough for their sets to reach ``similarity``."""
    hamming_distance = sum(
        F.bit_count(sketch[i].bitwiseXOR(other_sketch[i])) for i in range(2)
    )
    expected_distance = _HASHES * F.greatest(1 - similarity, F.lit(0)) / 2
    return hamming_distance <= expected_distance + _SKETCH_MARGIN * F.sqrt(
        expected_distance
    )


@F.arrow_udf(_SIGNATURE_SCHEMA)
def minhash_summary(hashed_sets: pa.Array) -> pa.Array:
    """Compute the ``struct<buckets, sketch>`` signature of a non-empty array of distinct 64-bit hashes.

    Implemented as a UDF because Spark expressions would need 126 interpreted passes over every array.
    """
    values = hashed_sets.flatten().to_numpy().view(np.uint64)
    lengths = hashed_sets.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=_HASHES, dtype=np.uint64) | 1
    )
    minhashes = np.column_stack(
        [
            np.minimum.reduceat(values * multiplier, offsets)
            for multiplier in multipliers
        ]
    )

    buckets = minhashes.reshape(-1, _BANDS, _HASHES_PER_BAND).sum(axis=2)
    sketches = np.packbits((minhashes >> 32 & 1).astype(bool), axis=1)
    return pa.StructArray.from_arrays(
        [_to_list_array(buckets), _to_list_array(sketches)], _SIGNATURE_SCHEMA.names
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    values = matrix.view(np.int64)
    return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
        pa.list_(pa.int64())
    )
